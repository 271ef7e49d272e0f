"""A standing fact that takes in files month by month equals a full build and leaves other months alone.

All rides are made up for the test.
"""

import datetime as dt

import pytest

from dockline.operators import fact, identity, staging
from dockline.plans.incremental import StandingFact, StandingRides, changed_stretches
from tests.rides import HARBOR, current_df, current_trip, legacy_df, moving_docks


def full_build(legacy, current):
    stg = staging.stg_trips(legacy, current)
    sources = identity.station_sources(identity.trip_endpoints(stg))
    placeable = identity.placeable_stations(sources)
    links = identity.station_links(identity.succession_candidates(placeable))
    return fact.fct_trips(stg, identity.dim_station(identity.station_chains(placeable, links), sources, links))


def same_rows(a, b):
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


@pytest.fixture(scope="module")
def files(spark):
    """The ride tables split by file, in order of their months, with rides that have no start, no ID or a late copy."""
    legacy, current = moving_docks(spark)
    odd = [current_trip("lost", "JC210", "Harbor", HARBOR, None, None, None, None, None),
           current_trip(None, "JC210", "Harbor", HARBOR, "JC210", "Harbor", HARBOR, "2021-02-03 08:00:00", "2021-02-03 08:20:00"),
           current_trip(None, "JC210", "Harbor", HARBOR, "JC210", "Harbor", HARBOR, "2021-03-03 08:00:00", "2021-03-03 08:20:00", file="JC-202103.csv"),
           current_trip("early", "JC210", "Harbor", HARBOR, "JC210", "Harbor", HARBOR, "2021-03-01 00:05:00", "2021-03-01 00:15:00"),
           current_trip("early", "JC210", "Harbor", HARBOR, "JC210", "Harbor", HARBOR, "2021-03-01 00:05:00", "2021-03-01 00:15:00", file="JC-202103.csv")]
    current = current.unionByName(current_df(spark, odd)).cache()
    none_l, none_c = legacy_df(spark, []), current_df(spark, [])
    return [(legacy.where(f"file_name = '{f}'") if f < "JC-202102" else none_l, current.where(f"file_name = '{f}'") if f > "JC-202101.csv" else none_c)
            for f in ("JC-202010.csv", "JC-201901.csv", "JC-202102.csv", "JC-202103.csv")]


def test_files_added_one_by_one_equal_a_full_build(spark, files, tmp_path):
    standing = StandingFact(spark, f"file:{tmp_path}/fact")
    legacy, current = files[0]
    standing.add(*files[0])
    for more_legacy, more_current in files[1:]:
        standing.add(more_legacy, more_current)
        legacy, current = legacy.unionByName(more_legacy), current.unionByName(more_current)
        same_rows(standing.fct_trips(), full_build(legacy, current))
    same_rows(StandingFact.open(spark, f"file:{tmp_path}/fact").fct_trips(), standing.fct_trips())


def test_unaffected_months_are_neither_read_nor_written(spark, files, tmp_path):
    standing = StandingFact(spark, f"file:{tmp_path}/fact")
    for one in files[:3]:
        standing.add(*one)
    places = {name: dict(held) for name, held in standing.places.items()}
    for name in ("rides", "legacy", "keyed"):
        standing.places[name]["202010"] = f"file:{tmp_path}/nowhere"  # reading it would fail
    done = standing.add(*files[3])
    assert "202010" not in done["staged"] | done["keyed"] and "202103" in done["staged"]
    for name in ("names", "positions", "ride_ids"):
        assert standing.places[name].get("202010") == places[name].get("202010")


def test_months_taken_in_together_are_written_once_and_not_dealt_out(spark, files, tmp_path):
    standing = StandingRides(spark, f"file:{tmp_path}/rides")
    current = files[2][1].unionByName(files[3][1])
    months = standing.take_in(staging.stage_legacy_trips(files[2][0]), current, "first")
    assert {"202102", "202103"} <= months == standing.places["rides"].keys()
    assert len(set(standing.places["rides"].values())) == 1
    same_rows(standing.current({"202103"}), staging.stage_current_trips(current).where("date_format(started_at, 'yyyyMM') = '202103'"))


def test_only_stretches_that_pass_to_another_version_change(spark):
    day = lambda y, m: dt.datetime(y, m, 1)
    schema = "source_id string, station_key int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    old = spark.createDataFrame([("same", 1, day(1900, 1), day(9999, 12)), ("ends", 2, day(1900, 1), day(9999, 12)), ("gone", 3, day(2020, 5), day(2020, 9))], schema)
    new = spark.createDataFrame([("same", 7, day(1900, 1), day(9999, 12)), ("ends", 8, day(1900, 1), day(2021, 2)), ("new", 9, day(2021, 2), day(9999, 12))], schema)
    assert {tuple(r) for r in changed_stretches(old, new).collect()} == {
        ("ends", "202102", "999912"), ("gone", "202005", "202009"), ("new", "202102", "999912")}
