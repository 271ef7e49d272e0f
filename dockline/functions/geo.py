"""Great-circle distance as a JVM-side column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance in the warehouse.
EARTH_RADIUS_M = 6_371_000.0
EARTH_RADIUS_KM = 6_371.0


def haversine(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float) -> Column:
    """Haversine distance between two points given in degrees, in the unit of ``radius``.

    Null when any coordinate is null.
    """
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlng = F.radians(lng2 - lng1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(half_dlng), 2
    )
    return F.lit(radius) * 2 * F.asin(F.sqrt(a))
