import datetime as dt

import pytest
from pyspark.errors import PySparkException

from dockline.operators import fact, staging
from tests.rides import current_df, current_trip, legacy_df, legacy_trip

A = (40.72, -74.04)
B = (40.73, -74.05)


def test_legacy_rows_are_numbered_by_text_and_padded(spark):
    rows = [
        legacy_trip("3", "S", A, "4", "T", B, "2019-01-02 08:00:00.0001", "2019-01-02 08:10:00.5000", bike="9"),
        legacy_trip("3", "S", A, "4", "T", B, "2019-01-02 08:00:00.0001", "2019-01-02 08:10:00.5000", bike="10"),
        legacy_trip("", "", A, "4", "T", B, "2019-01-01 07:00:00.0000", "2019-01-01 07:00:30.0000", user="Unknown"),
        legacy_trip("3", "S", A, "4", "T", B, "2019-01-02 08:00:00.0001", "2019-01-02 08:10:00.5000", bike="9"),
        legacy_trip("5", "U", A, None, None, None, "2019-02-01 07:00:00.0000", "2019-02-01 07:05:00.0000",
                    user="Customer", file="JC-201902.csv"),
    ]
    got = {r.trip_id: r for r in staging.stage_legacy_trips(legacy_df(spark, rows)).collect()}
    assert sorted(got) == ["L-201901-000001", "L-201901-000002", "L-201901-000003", "L-201901-000004", "L-201902-000001"]
    first = got["L-201901-000001"]
    assert first.start_station_source_id is None and first.start_station_name is None
    assert first.rider_type is None and first.duration_min == 0.5
    # text order: bikeid '10' sorts before '9'
    assert got["L-201901-000002"].duration_min == 10.0
    assert got["L-201902-000001"].rider_type == "casual" and got["L-201902-000001"].end_station_source_id is None


def test_current_copies_prefer_own_month_then_file(spark):
    rows = [
        current_trip("R1", "JC1", "S", A, "JC2", "T", B, "2021-03-31 23:50:00.123", "2021-04-01 00:10:00", file="JC-202104.csv"),
        current_trip("R1", "JC1", "S", A, "JC2", "T", B, "2021-03-31 23:50:00", "2021-04-01 00:10:00", file="JC-202103.csv"),
        # neither copy in its own month: the smaller file name wins
        current_trip("R2", "JC1", "S", A, "JC2", "T", B, "2021-05-31 23:00:00", "2021-05-31 23:30:00", file="JC-202107.csv"),
        current_trip("R2", "JC1", "S", A, "JC2", "T", B, "2021-05-31 23:00:00.5", "2021-05-31 23:30:00", file="JC-202106.csv"),
        # unknown start month ranks last
        current_trip("R3", "JC1", "S", A, "JC2", "T", B, None, None, file="JC-202101.csv"),
        current_trip("R3", "JC1", "S", A, "JC2", "T", B, "2021-08-01 10:00:00", "2021-08-01 10:20:00", file="JC-202109.csv"),
        # rows without a ride id collapse into one ride
        current_trip(None, "JC1", "S", A, "", "", None, "2021-06-01 10:00:00", "2021-06-01 10:01:00"),
        current_trip(None, "JC1", "S", A, "JC2", "T", B, "2021-06-02 10:00:00", "2021-06-02 10:01:00", file="JC-202106.csv"),
        # a missing bike type is classic but its coordinates are not trusted
        current_trip("R4", "JC1", "S", A, "", "", None, "2021-06-01 10:00:00", "2021-06-01 10:01:00", kind=None),
    ]
    got = {r.trip_id: r for r in staging.stage_current_trips(current_df(spark, rows)).collect()}
    assert set(got) == {"R1", "R2", "R3", "R4", None}
    assert got["R1"].started_at == dt.datetime(2021, 3, 31, 23, 50, 0)
    assert got["R2"].started_at == dt.datetime(2021, 5, 31, 23, 0, 0, 500000)
    assert got["R3"].started_at == dt.datetime(2021, 8, 1, 10, 0, 0)
    assert got[None].started_at == dt.datetime(2021, 6, 2, 10, 0, 0)
    assert got["R4"].end_station_source_id is None and got["R4"].bike_type == "classic"
    assert got["R4"].coords_are_dock is None


def test_republished_rides_report_the_kept_copy(spark):
    rows = [
        current_trip("R1", "JC1", "S", A, "JC2", "T", B, "2021-03-31 23:50:00.123", "2021-04-01 00:10:00", file="JC-202104.csv"),
        current_trip("R1", "JC1", "S", A, "JC2", "T", B, "2021-03-31 23:50:00", "2021-04-01 00:10:00", file="JC-202103.csv"),
        current_trip("R9", "JC1", "S", A, "JC2", "T", B, "2021-03-01 10:00:00", "2021-03-01 10:10:00", file="JC-202103.csv"),
    ]
    got = [tuple(r) for r in staging.republished_rides(current_df(spark, rows)).collect()]
    assert got == [("R1", 2, ["JC-202103.csv", "JC-202104.csv"], "JC-202103.csv", True)]


def test_malformed_number_fails_the_build(spark):
    rows = [legacy_trip("3", "S", ("forty", "-74"), "4", "T", B, "2019-01-02 08:00:00", "2019-01-02 08:10:00")]
    with pytest.raises(PySparkException):
        staging.stage_legacy_trips(legacy_df(spark, rows)).collect()


def test_cast_audit_counts_blank_and_bad_values(spark):
    rows = [
        legacy_trip("3", "S", (" 40.7 ", "1e-3"), "4", "T", B, "2019-01-02 08:00:00.1234567", "  ", bike="1"),
        legacy_trip("3", "S", ("+.5", "NaN"), "4", "T", None, "2019-01-02 08:00:00", "2019-13-02 08:00:00", bike="2"),
    ]
    got = {(r.column_name): (r.n_rows, r.n_null, r.n_blank, r.n_bad)
           for r in staging.raw_cast_audit("legacy_rides", legacy_df(spark, rows)).collect()}
    assert got["starttime"] == (2, 0, 0, 1)
    assert got["stoptime"] == (2, 0, 1, 1)
    assert got["start_station_latitude"] == (2, 0, 0, 0)
    assert got["start_station_longitude"] == (2, 0, 0, 1)
    assert got["end_station_latitude"] == (2, 1, 0, 0)


def test_malformed_values_fail_even_without_ansi_mode(spark):
    rows = [legacy_trip("3", "S", A, "4", "T", B, "2019-02-30 08:00:00", "2019-01-02 08:10:00")]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            staging.stage_legacy_trips(legacy_df(spark, rows)).collect()
        ok = [legacy_trip("3", "S", A, "4", "T", B, " 2019-01-02 08:00:00 ", "", bike="1")]
        row = staging.stage_legacy_trips(legacy_df(spark, ok)).first()
        assert row.started_at == dt.datetime(2019, 1, 2, 8, 0) and row.ended_at is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_rides_stay_where_they_are_read_whatever_the_limit_for_broadcasts(spark, capsys):
    at = A
    # Made-up rides, one of them published twice.
    rides = current_df(spark, [current_trip(i, "JC1", "S", at, "JC2", "T", at, "2021-03-31 23:50:00", "2021-04-01 00:05:00", file=f"JC-20210{m}.csv")
                               for i, m in (("a", 3), ("b", 3), ("b", 4), ("c", 4))])
    versions = spark.createDataFrame([], "source_id string, station_sk long, station_key long, area string, lat double, lng double,"
                                     " valid_from timestamp_ntz, valid_to timestamp_ntz")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trips = fact.fct_trips(staging.stage_current_trips(rides), versions)
        trips.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(r.trip_id for r in trips.collect()) == ["a", "b", "c"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_many_republished_rides_are_staged_alike(spark, monkeypatch):
    at = A
    # Made-up rides, all published twice.
    rides = current_df(spark, [current_trip(i, "JC1", "S", at, "JC2", "T", at, "2021-03-31 23:50:00", "2021-04-01 00:05:00", file=f"JC-20210{m}.csv")
                               for i in "abc" for m in (3, 4)])
    monkeypatch.setattr(staging, "FEW", 2)
    assert sorted(tuple(r) for r in staging.keep_preferred_copies(rides).select("ride_id", "file_name").collect()) == [
        (i, "JC-202103.csv") for i in "abc"]
