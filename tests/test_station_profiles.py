"""Station profiles against values worked out by hand. All sightings are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from dockline.operators import identity

T = dt.datetime
SIGHTING = "system string, source_id string, station_name string, seen_at timestamp_ntz, lat double, lng double, coords_are_dock boolean"


def test_area_rules_in_order(spark):
    cases = [("HB101", "current", -74.5, "Hoboken"), ("JC001", "current", -70.0, "Jersey City"), ("3101", "legacy", -74.026, "Jersey City"),
             ("3102", "legacy", -74.025, "New York"), ("3103", "current", -74.5, "New York"), ("hb1", "legacy", None, "New York")]
    df = spark.createDataFrame([c[:3] for c in cases], "id string, system string, lng double")
    assert [r[0] for r in df.select(identity.classify_area(F.col("id"), F.col("system"), F.col("lng"))).collect()] == [c[3] for c in cases]


def test_operations_sites_are_not_public(spark):
    names = {"JC Depot": False, "WAREHOUSE 4": False, "De pot": True, None: None}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in df.select(identity.flag_public(F.col("name"))).collect()] == list(names.values())


def test_profile_takes_latest_name_and_dock_positions(spark):
    day = lambda d: T(2022, 1, d)
    sightings = spark.createDataFrame([
        ("current", "A", "Alpha", day(5), 1.0, 10.0, True), ("legacy", "A", "Beta", day(5), 3.0, 20.0, True),  # a tie: the greater name
        ("current", "A", None, day(9), 99.0, 99.0, False), ("current", "A", "Zulu", day(1), None, 30.0, None),
        ("current", "B", None, None, 5.0, 7.0, False), ("current", "B", None, day(2), 6.0, None, None), ("current", "B", None, day(3), 9.0, None, False),
    ], SIGHTING)
    got = {r.source_id: tuple(r)[1:] for r in identity.station_sources(sightings).collect()}
    assert got["A"] == ("current", "Beta", day(1), day(9), 4, 2.0, 15.0, "New York", True)
    assert got["B"] == ("current", None, day(2), day(3), 3, 6.0, 7.0, "New York", None)


def test_parts_of_a_profile_add_up(spark):
    rows = [("current", f"s{i % 3}", f"n{i % 5}", T(2022, 1 + i % 4, 1 + i % 28), float(i * 7 % 11), float(i * 5 % 13), i % 4 > 0) for i in range(60)]
    sightings = spark.createDataFrame(rows, SIGHTING).withColumn("month", F.month("seen_at"))
    parts = identity.profile_stations(identity.sighting_summary(sightings, "month"), identity.position_counts(sightings, "month"))
    assert sorted(parts.collect()) == sorted(identity.station_sources(sightings).collect())


def test_ten_sightings_make_a_station_placeable(spark):
    sources = spark.createDataFrame([("a", 9, 1.0), ("b", 10, 1.0), ("c", 10, None)], "source_id string, endpoint_events bigint, lat double")
    assert [r.source_id for r in identity.placeable_stations(sources).collect()] == ["b"]
