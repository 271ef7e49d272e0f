"""Rides read out of zip files that the test makes."""

import io
import zipfile

import pytest

from dockline.sources.archived_rides import read_archived_rides, rides_of


def archive(text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("rides.csv", text)
    return out.getvalue()


def records(spark, **texts):
    objects = spark.createDataFrame([(k, archive(t)) for k, t in texts.items()], "key string, content binary")
    plan = spark.createDataFrame([(k, k, f"{k}.csv", "rides.csv") for k in texts],
                                 "key string, layout string, file_name string, member string")
    return read_archived_rides(plan, objects)


def test_fields_go_to_columns_by_name_with_their_text_intact(spark):
    found = records(
        spark,
        current='member_casual,ride_id,extra,start_station_name\r\n"member",A1,x,"The ""Hub"", \neast "\r\n\r\n,A2,,""\r\n',
        legacy="bikeid,start station name,tripduration\n17, Mill  Rd ,60\n")
    rows = {r.ride_id: r for r in rides_of(found, "current").collect()}
    assert rows["A1"].start_station_name == 'The "Hub", \neast ' and rows["A1"].member_casual == "member"
    assert (rows["A2"].start_station_name, rows["A2"].member_casual, rows["A2"].started_at) == (None, None, None)
    assert len(rows) == 2 and rows["A1"].file_name == "current.csv"
    legacy = rides_of(found, "legacy").first()
    assert (legacy.bikeid, legacy.start_station_name, legacy.tripduration) == ("17", " Mill  Rd ", "60")


def test_a_record_of_another_width_fails(spark):
    with pytest.raises(Exception, match="expected 2"):
        records(spark, current="ride_id,started_at\nA1,b,c\n").collect()


def test_a_file_with_only_a_header_has_no_rides(spark):
    assert records(spark, current="ride_id,started_at\n").count() == 0
