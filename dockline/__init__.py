"""dockline: a Spark-native warehouse and analytics library for station-based trip data.

The library turns landed monthly ride files (in a legacy and a current layout) and
daily weather payloads into a star schema - staged trips, an inferred Type 2
station dimension, a weather calendar and a quality-flagged trip fact - and runs
the analyses on top of it. Every step is a DataFrame transformation, so Catalyst
plans and Spark executes it at any data size.
"""

__version__ = "0.1.0"
