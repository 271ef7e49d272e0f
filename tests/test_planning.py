"""Planning jobs against results worked out by hand, on rides made up for the tests."""

import datetime as dt

import pytest

from dockline.operators.staging import number_legacy
from dockline.plans import planning
from tests.rides import HARBOR, MILL, legacy_df, legacy_trip

FACT = ("trip_id string, date_key date, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_key long, "
        "end_station_key long, start_station_sk long, end_station_sk long, is_dockless boolean, "
        "is_unresolved_station boolean, is_bad_duration boolean")


def at(text):
    return dt.datetime.fromisoformat(text) if text else None


def facts(spark, trips):
    """Trips (id, start key, start time, end key, end time[, bad duration]); version keys equal station keys."""
    return spark.createDataFrame(
        [(i, at(s).date() if s else None, at(s), at(e), a, b, a, b, False, False, bool(bad))
         for i, a, s, b, e, *bad in trips], FACT)


def test_daily_swing_follows_the_running_balance(spark):
    trips = facts(spark, [
        ("a", 1, "2024-05-01 08:00:00", 2, "2024-05-01 08:10:00"),
        ("b", 1, "2024-05-01 08:05:00", 2, "2024-05-01 08:20:00"),
        ("c", 2, "2024-05-01 08:20:00", 1, "2024-05-01 09:00:00"),  # leaves as b arrives: no change at 2
        ("d", 2, "2024-05-01 23:50:00", 1, "2024-05-02 00:10:00"),  # over midnight
        ("e", 1, "2024-05-01 07:00:00", 2, "2024-05-01 07:00:10", True),
    ])
    rows = {(r.station_key, r.day.day): (r.bikes_needed, r.docks_needed, r.net)
            for r in planning.station_daily_swing(trips).collect()}
    assert rows == {(1, 1): (2, 0, -1), (2, 1): (0, 1, 0), (1, 2): (0, 1, 1)}


def test_reroutes_need_both_ends_renumbered(spark):
    dim = spark.createDataFrame(
        [(1, 10, "old A", False), (2, 10, "new A", True), (3, 11, "old B", False), (4, 11, "new B", True), (5, 12, "C", True)],
        "station_sk long, station_key long, source_id string, is_latest_version boolean")
    day = "2020-03-01 10:00:00"
    trips = facts(spark, [("both", 1, day, 3, day), ("round", 3, day, 3, day), ("one end", 1, day, 5, day),
                          ("current", 2, day, 4, day), ("bad", 1, day, 3, day, True)])
    rows = {tuple(r)[:1] + tuple(r)[2:] for r in planning.station_pair_reroutes(trips, dim).collect()}
    assert rows == {("both", "old A", "old B", "new A", "new B"), ("round", "old B", "old B", "new B", "new B")}


def test_relocations_skip_repeats_overlaps_and_nameless_bikes(spark):
    def ride(bike, start, stop):
        return legacy_trip("1", "Harbor", HARBOR, "2", "Mill", MILL, start, stop, bike=bike)

    times = [("7", "2019-01-01 08:00:00", "2019-01-01 08:10:00"), ("7", "2019-01-01 09:00:00", "2019-01-01 09:10:00"),
             ("7", "2019-01-01 09:00:00", "2019-01-01 09:10:00"),  # the same line again
             ("7", "2019-01-01 09:05:00", "2019-01-01 09:30:00"),  # starts before the last one ended
             ("", "2019-01-01 10:00:00", "2019-01-01 10:10:00"), ("", "2019-01-01 11:00:00", "2019-01-01 11:10:00")]
    numbered = number_legacy(legacy_df(spark, [ride(*t) for t in times]))
    fact = facts(spark, [(r.trip_id, 1, r.starttime, 2, r.stoptime) for r in numbered.collect()])
    rows = [tuple(r) for r in planning.bike_relocations(numbered, fact).collect()]
    assert rows == [("L-201901-000002", "7", 2, 1, at("2019-01-01 08:10:00"), at("2019-01-01 09:00:00"))]


def test_station_keys_survive_merges_and_new_stations(spark):
    schema = "station_key long, version_no int, source_id string"
    old = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (2, 2, "c"), (9, 1, "gone"), (4, 1, "d")], schema)
    new = spark.createDataFrame([(1, 1, "0"), (2, 1, "b"), (2, 2, "a"), (3, 1, "d"), (4, 1, "c")], schema)
    rows = {r.station_key: (r.stable_key, r.is_new) for r in planning.stable_station_keys(old, new).collect()}
    # b comes before a in the merged station; c was only a later version, so it names no old station
    assert rows == {1: (10, True), 2: (2, False), 3: (4, False), 4: (11, True)}
    first = planning.stable_station_keys(old.limit(0), new)
    assert {r.station_key: r.stable_key for r in first.collect()} == {1: 1, 2: 2, 3: 3, 4: 4}


def seasons(spark, last_year_trips=None):
    """Four years of made-up daily counts: growth, weekly rhythm, and rain on irregular days."""
    rows = []
    for i in range(4 * 365):
        day = dt.date(2021, 1, 1) + dt.timedelta(i)
        rain = 9.0 if i * i % 7 == 2 else 0.0
        trips = int(300 * 1.1 ** (day.year - 2021) * (1.3 if day.isoweekday() < 6 else 1) * (0.6 if rain else 1))
        if day.year == 2024 and last_year_trips:
            trips = last_year_trips
        rows.append((day, day.year, day.month, day.isoweekday(), None if i % 50 == 0 else rain, 20.0, trips))
    return spark.createDataFrame(
        rows, "date_key date, year int, month int, iso_dow int, precip_mm double, temp_max_c double, trips long")


def test_forecast_beats_last_years_count_and_never_sees_the_test_year(spark):
    daily = seasons(spark)
    known = {r.date_key: r.trips for r in daily.collect()}
    rows = planning.ridership_forecast(daily).collect()
    assert len(rows) == sum(d.year == 2024 for d in known) and all(r.predicted_trips >= 0 for r in rows)
    error = sum(abs(r.predicted_trips - r.trips) for r in rows)
    assert error < sum(abs(known[r.date_key - dt.timedelta(364)] - r.trips) for r in rows)
    blind = {r.date_key: r.predicted_trips for r in planning.ridership_forecast(seasons(spark, 5)).collect()}
    assert all(blind[r.date_key] == pytest.approx(r.predicted_trips) for r in rows)
    with pytest.raises(ValueError, match="earlier|before"):
        planning.ridership_forecast(daily.where("year = 2022"))


def test_validation_reports_failures_and_missing_values(spark):
    def one(schema, *row):
        return spark.createDataFrame([row] if row else [], schema)

    checks = planning.validate_warehouse(
        one("staged_rows long, fact_rows long, duplicate_trip_ids long", 10, 9, 0), one("station_key long"),
        one("unflagged_misses long", 0), one("migration_links long, share_same double", 45, None),
        spark.createDataFrame([(2019, 100.0, 100.0, 100.0), (2024, 190.0, 150.0, 120.0)],
                              "year int, all_trips_index double, jersey_city_index double, same_stations_index double"),
        one("comparison string, pct_change_in_trips double", "wet day (>= 5 mm) vs dry day", -45.0))
    assert {r.check_name: (r.value, r.passed) for r in checks.collect()} == {
        "lost_trips": (1, False), "duplicate_trip_ids": (0, True), "version_overlaps": (0, True),
        "unflagged_misses": (0, True), "migration_links": (45, True), "same_name_share": (None, False),
        "latest_year": (2024, True), "naive_growth_excess": (30, True), "city_growth_excess": (30, True),
        "rain_effect": (-45, False)}
