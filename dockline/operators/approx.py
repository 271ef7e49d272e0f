"""Sketch-based variants of exact statistics, for volumes where exactness costs too much.

``percentile_approx`` keeps a bounded quantile summary per group and returns an
actual input value whose rank is within ``1 / accuracy`` of the requested one;
``approx_count_distinct`` is HyperLogLog++ with the given relative standard
deviation. Both merge map-side partial states, so a hot group costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions import parse_timestamp
from dockline.operators.fact import valid_trips

# rank error of 1/10,000 of the group size, well inside a 1 % tolerance
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, QUANTILE_ACCURACY)


def approx_dock_positions(endpoints: DataFrame) -> DataFrame:
    """Dock position per station ID by approximate medians (dock-reported first, else all)."""
    dock = F.col("coords_are_dock")
    return endpoints.groupBy("source_id").agg(
        F.count(F.lit(1)).cast("long").alias("endpoint_events"),
        F.coalesce(approx_median(F.when(dock, F.col("lat"))), approx_median(F.col("lat"))).alias("lat"),
        F.coalesce(approx_median(F.when(dock, F.col("lng"))), approx_median(F.col("lng"))).alias("lng"),
    )


def approx_monthly_bikes(legacy_rides: DataFrame) -> DataFrame:
    """Approximate distinct legacy bike IDs and exact rows per start month."""
    started = parse_timestamp(F.col("starttime"))
    rows = legacy_rides.where(F.col("starttime").isNotNull() & F.col("bikeid").isNotNull()).select(
        F.trunc(started.cast("date"), "month").alias("month_start"), "bikeid"
    )
    return rows.groupBy("month_start").agg(
        F.approx_count_distinct("bikeid", DISTINCT_RSD).cast("long").alias("bikes"),
        F.count(F.lit(1)).cast("long").alias("trips"),
    )


def approx_rider_mix_medians(fact: DataFrame) -> DataFrame:
    """Yearly valid trips and approximate median minutes per bike type."""
    trips = valid_trips(fact)
    return trips.groupBy(F.year("started_at").cast("long").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        approx_median(F.when(F.col("bike_type") == "classic", F.col("duration_min"))).alias("median_min_classic"),
        approx_median(F.when(F.col("bike_type") == "electric", F.col("duration_min"))).alias("median_min_electric"),
    )
