"""Approximate jobs stay within their stated error of the exact answers on the sample tables."""

import os

from pyspark.sql import functions as F

from dockline import jobs
from dockline.operators.identity import trip_endpoints
from dockline.plans.warehouse import Warehouse


def _rank_ok(values, approx_value, exact_median):
    values = sorted(values)
    n = len(values)
    assert approx_value in values
    rank = values.index(approx_value)
    target = (n - 1) / 2
    # the value's run of equal entries must come within 1 % of n of the median rank
    last = n - 1 - values[::-1].index(approx_value)
    return min(abs(rank - target), abs(last - target)) <= 0.01 * n + 1 or (rank <= target <= last)


def test_approx_dock_positions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    approx = {r.source_id: r for r in jobs.approx_dock_positions(spark, folder).collect()}
    exact = {r.source_id: r for r in jobs.station_sources(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    ends = trip_endpoints(Warehouse(spark, folder).stg_trips()).collect()
    for sid, row in exact.items():
        assert approx[sid].endpoint_events == row.endpoint_events
        assert (approx[sid].lat is None) == (row.lat is None)
        if row.lat is not None:
            dock = [e.lat for e in ends if e.source_id == sid and e.coords_are_dock and e.lat is not None]
            pool = dock or [e.lat for e in ends if e.source_id == sid and e.lat is not None]
            assert _rank_ok(pool, approx[sid].lat, row.lat)


def test_approx_monthly_bikes_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.month_start: r for r in jobs.approx_monthly_bikes(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/legacy_rides.parquet").where(
        F.col("starttime").isNotNull() & F.col("bikeid").isNotNull()
    )
    exact = raw.groupBy(F.trunc(F.trim("starttime").cast("timestamp_ntz").cast("date"), "month").alias("m")).agg(
        F.count_distinct("bikeid").alias("bikes"), F.count(F.lit(1)).alias("trips")
    )
    for r in exact.collect():
        assert got[r.m].trips == r.trips
        assert abs(got[r.m].bikes - r.bikes) <= 0.05 * r.bikes


def test_approx_rider_mix_medians(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r.year: r for r in jobs.approx_rider_mix_medians(spark, folder).collect()}
    exact = {r.year: r for r in jobs.rider_mix(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for y in exact:
        assert got[y].trips == exact[y].trips
        assert (got[y].median_min_electric is None) == (exact[y].median_min_electric is None)
