"""Dashboard extracts and reports on shared counts, against figures worked out by hand. All trips are made up for the test."""

import datetime as dt

import pytest

from dockline.operators.fact import trip_counts
from dockline.plans import analyses, reports
from tests.test_reports import FACT, trip

D, T = dt.date, dt.datetime
CALENDAR = "date_key date, year bigint, month bigint, is_weekend boolean, precip_class string, temp_max_c double, precip_mm double"


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        trip(1, T(2022, 1, 3, 8, 10), 1, 2),                               # Monday
        trip(2, T(2022, 1, 3, 8, 59), 1, 1, rider="casual"),
        trip(3, T(2022, 1, 3, 9, 0), 2, 1, area="Hoboken", rider=None),
        trip(4, T(2022, 1, 4, 8, 0), 1, 2, bike="electric", minutes=20.0),  # Tuesday
        trip(5, T(2022, 1, 8, 8, 0), 2, 1, area="Hoboken", rider="casual"),  # Saturday
        trip(6, T(2024, 2, 1, 23, 59), 1, 3, minutes=30.0),
        trip(7, T(2030, 1, 1, 8, 0), 1, 2),                                # no day of the calendar
        (*trip(8, T(2022, 1, 3, 8, 0), 1, 2)[:16], True, False, False, False),   # dockless
        (*trip(9, T(2022, 1, 3, 8, 0), 1, 2)[:16], False, True, False, False),   # unresolved
        (*trip(10, T(2022, 1, 3, 8, 0), 1, 2)[:16], False, False, None, False),  # duration not known
    ]
    return spark.createDataFrame(rows, FACT)


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([
        (D(2022, 1, 3), 2022, 1, False, "dry", 5.0, 0.0), (D(2022, 1, 4), 2022, 1, False, "wet", None, 3.0),
        (D(2022, 1, 8), 2022, 1, True, "dry", 10.0, 0.5), (D(2022, 1, 9), 2022, 1, True, "dry", 1.0, 0.0),
        (D(2024, 2, 1), 2024, 2, False, None, None, None)], CALENDAR)


def stations(spark):
    """Station 1 was renumbered; 3 is an operations site; 4 has no position; 5 never had a trip."""
    day = T(2022, 1, 1)
    return spark.createDataFrame([
        (1, "Old Mill", "Jersey City", 40.7, -74.0, day, day, False, True, "a"), (1, "Mill", "Jersey City", 40.7, -74.0, day, day, True, True, "b"),
        (2, "Park", "Hoboken", 40.8, -74.1, day, day, True, True, "c"), (3, "Depot", "Jersey City", 40.9, -74.2, day, day, True, False, "d"),
        (4, "Lost", "Jersey City", None, None, day, day, True, True, "e"), (5, "New", "Hoboken", 40.6, -74.0, day, day, True, True, "f"),
    ], "station_key bigint, station_name string, area string, lat double, lng double, first_seen timestamp_ntz, last_seen timestamp_ntz, "
       "is_latest_version boolean, is_public boolean, source_id string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_counts_keep_days_with_trips_only(fact, calendar):
    got = rows(reports.daily_trip_counts(trip_counts(fact), calendar).orderBy("date_key"))
    assert got == [(D(2022, 1, 3), 2022, 1, False, "dry", 5.0, 3), (D(2022, 1, 4), 2022, 1, False, "wet", None, 1),
                   (D(2022, 1, 8), 2022, 1, True, "dry", 10.0, 1), (D(2024, 2, 1), 2024, 2, False, None, None, 1)]


def test_outages_of_public_new_jersey_stations(spark):
    days = {1: [D(2022, 1, 1), D(2022, 1, 16), D(2022, 1, 30)],  # 14 days dark, then 13
            2: [D(2022, 1, 1), D(2022, 3, 1)], 3: [D(2022, 1, 1), D(2022, 3, 1)]}
    trips = [trip(f"{key}-{n}", T(day.year, day.month, day.day, 12), key, 1, area="New York" if key == 2 else "Jersey City")
             for key, held in days.items() for n, day in enumerate(held)]
    got = reports.station_outages(trip_counts(spark.createDataFrame(trips, FACT)), stations(spark))
    assert rows(got) == [(1, "Mill", D(2022, 1, 2), D(2022, 1, 15), 14)]


def test_activity_span_has_the_longest_idle_stretch(fact):
    got = sorted(rows(analyses.station_activity_span(trip_counts(fact))))
    assert got == [(1, D(2022, 1, 3), D(2030, 1, 1), 4, 2160), (2, D(2022, 1, 3), D(2022, 1, 8), 2, 4)]


def test_flows_between_stations_and_areas(fact):
    daily = {(k, d): (dep, arr) for k, d, dep, arr in rows(analyses.station_daily_flows(fact)) if d == D(2022, 1, 3)}
    assert daily == {(1, D(2022, 1, 3)): (2, 2), (2, D(2022, 1, 3)): (1, 1)}
    od = {tuple(r)[:3]: tuple(r)[3:] for r in analyses.od_matrix(fact).collect()}
    assert od[2022, 1, 2] == (2, 15.0) and od[2022, 2, 1] == (2, 10.0) and od[2024, 1, 3] == (1, 30.0)
    areas = {tuple(r)[:3]: tuple(r)[3:] for r in analyses.area_flows(fact).collect()}
    assert areas[2022, "Jersey City", "Jersey City"] == (3, 0.6) and areas[2022, "Hoboken", "Hoboken"] == (2, 0.4)


def test_hourly_net_flow_is_per_weekday_with_trips(fact):
    # Weekdays with trips: 3 and 4 January 2022, 1 February 2024, 1 January 2030.
    got = {(k, h): (dep, arr, net) for k, h, dep, arr, net in rows(analyses.station_hourly_net_flow(fact))}
    assert got[1, 8] == (4, 1, -0.75) and got[2, 8] == (0, 3, 0.75) and got[1, 9] == (0, 1, 0.25)


def test_monthly_mix_and_quality(fact):
    mix = {r.month_start: tuple(r)[1:] for r in analyses.monthly_rider_mix(fact).collect()}
    assert mix[D(2022, 1, 1)] == (5, 40.0, 20.0, 10.0, 20.0)
    flags = {r.month_start: tuple(r)[2:] for r in analyses.monthly_quality_flags(fact).collect()}
    assert flags[D(2022, 1, 1)] == (8, 1, 1, 0, 0, 0, 5)


def test_staged_durations_dockless_ends_and_unmatched_ids(spark):
    schema = ("system string, started_at timestamp_ntz, duration_min double, bike_type string, start_station_source_id string, "
              "end_station_source_id string")
    at = T(2022, 5, 1, 8)
    stg = spark.createDataFrame([
        ("current", at, None, "electric", "A", None), ("current", at, -0.5, "electric", "A", "A"), ("current", at, 0.0, "electric", None, None),
        ("current", at, 0.99, "classic", "B", "A"), ("legacy", at, 1440.0, "classic", "A", "C"), ("legacy", at, 1440.1, "classic", "B", "B")], schema)
    assert sorted(rows(analyses.duration_quality(stg))) == [(2022, "current", 4, 1, 1, 2, 0), (2022, "legacy", 2, 0, 0, 0, 1)]
    assert sorted(rows(analyses.dockless_share_by_month(stg))) == [
        (D(2022, 5, 1), "classic", 1, 0, 0, 0.0), (D(2022, 5, 1), "electric", 3, 1, 2, 66.7)]
    dim = spark.createDataFrame([("A", T(1900, 1, 1), T(9999, 1, 1)), ("B", T(1900, 1, 1), at)], "source_id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert sorted(rows(analyses.unresolved_station_ids(stg, dim))) == [
        ("B", 3, True, "outside validity"), ("C", 1, False, "too rare or unplaced")]
