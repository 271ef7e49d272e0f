"""Physical plan checks: the joins and limits that keep large inputs off a single task."""

import contextlib
import io
import os

from dockline.operators import fact, identity, staging
from dockline.plans.warehouse import Warehouse
from tests.rides import moving_docks

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_candidate_join_is_an_equi_join(spark):
    legacy, current = moving_docks(spark)
    stg = staging.stg_trips(legacy, current)
    placeable = identity.placeable_stations(identity.station_sources(identity.trip_endpoints(stg)))
    plan = _plan(identity.succession_candidates(placeable))
    assert not any(n in plan for n in NESTED)
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_republished_copies_are_limited_before_the_shuffle(spark):
    _, current = moving_docks(spark)
    plan = _plan(staging.stage_current_trips(current))
    assert "WindowGroupLimit" in plan
    first_limit = plan.index("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") >= 2 and first_limit < plan.rindex("Exchange")


def test_rides_published_once_are_neither_shuffled_nor_sorted(spark):
    _, current = moving_docks(spark)
    plan = _plan(staging.stage_current_trips(current))
    assert "LeftAnti" in plan and plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_fact_lookups_broadcast_the_stored_dimension(spark, tmp_path):
    legacy, current = moving_docks(spark)
    folder = str(tmp_path / "raw")
    legacy.write.parquet(f"{folder}/legacy_rides.parquet")
    current.write.parquet(f"{folder}/current_rides.parquet")
    wh_dir = str(tmp_path / "wh")
    stg = staging.stg_trips(legacy, current)
    stg.write.parquet(f"{wh_dir}/stg")
    stg = spark.read.parquet(f"{wh_dir}/stg")
    sources = identity.station_sources(identity.trip_endpoints(stg))
    placeable = identity.placeable_stations(sources)
    links = identity.station_links(identity.succession_candidates(placeable))
    dim = identity.dim_station(identity.station_chains(placeable, links), sources, links)
    dim.write.parquet(f"{wh_dir}/dim")
    plan = _plan(fact.fct_trips(stg, spark.read.parquet(f"{wh_dir}/dim")))
    assert plan.count("BroadcastHashJoin") >= 2
    assert not any(n in plan for n in NESTED)


def test_builds_are_reused_and_never_overwritten(spark, data_dir, tmp_path):
    raw = os.path.join(data_dir, "sf0.001")
    folder = str(tmp_path / "warehouse")
    first = Warehouse(spark, raw, folder=folder)
    first.build()
    again = Warehouse(spark, raw, folder=folder)
    assert again.build_dir == first.build_dir
    rebuilt = Warehouse(spark, raw, folder=folder)
    rebuilt.build()
    assert rebuilt.build_dir != first.build_dir
    assert os.path.isdir(first.build_dir) and os.path.isdir(rebuilt.build_dir)
    assert Warehouse(spark, raw, folder=folder).build_dir == rebuilt.build_dir


def test_changed_input_is_built_anew_within_a_session(spark, tmp_path):
    legacy, current = moving_docks(spark)
    raw = str(tmp_path / "raw")
    weather = "payload_id long, fetched_at timestamp, latitude double, longitude double, timezone string, daily struct<" \
        "time: array<string>, temperature_2m_max: array<double>, temperature_2m_min: array<double>, " \
        "precipitation_sum: array<double>, snowfall_sum: array<double>, wind_speed_10m_max: array<double>>"
    spark.createDataFrame([], weather).write.parquet(f"{raw}/weather_payloads.parquet")
    legacy.write.parquet(f"{raw}/legacy_rides.parquet")
    current.write.parquet(f"{raw}/current_rides.parquet")
    folder = str(tmp_path / "warehouse")
    assert Warehouse(spark, raw, folder=folder).table("fct_trips").count() == 32
    current.where("ride_id like 'h%'").write.mode("overwrite").parquet(f"{raw}/current_rides.parquet")
    assert Warehouse(spark, raw, folder=folder).table("fct_trips").count() == 25
