"""Landed CSVs read back as text, aligned by column name whatever the header order."""

import os

from dockline.operators import staging
from dockline.sources import landing, sinks
from dockline.sources.tables import CURRENT_HEADER, LEGACY_HEADER


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(header + "\r\n")
        for r in rows:
            f.write(",".join(r) + "\r\n")


def test_reordered_and_missing_columns_align_by_name(spark, tmp_path):
    root = tmp_path / "landing"
    # made-up rides for the test
    current = list(CURRENT_HEADER)
    row = {"ride_id": "R1", "rideable_type": "electric_bike", "started_at": "2021-02-01 08:00:00",
           "ended_at": "2021-02-01 08:10:00", "start_station_name": "A", "start_station_id": "JC1",
           "end_station_name": "", "end_station_id": "", "start_lat": "40.7", "start_lng": "-74.0",
           "end_lat": "40.71", "end_lng": "-74.01", "member_casual": "member"}
    _write(root / "trips/current/JC-202102.csv", ",".join(current), [[row[c] for c in current]])
    reordered = ["member_casual", "ride_id"] + current[1:12]
    row2 = dict(row, ride_id="R2", member_casual="casual")
    _write(root / "trips/current/JC-202103.csv", ",".join(reordered), [[row2[c] for c in reordered]])
    without = [c for c in current if c != "member_casual"]
    row3 = dict(row, ride_id="R3")
    _write(root / "trips/current/JC-202104.csv", ",".join(without), [[row3[c] for c in without]])
    legacy_header = ",".join(f'"{c}"' for c in LEGACY_HEADER)
    _write(root / "trips/legacy/JC-201901.csv", legacy_header,
           [["60", "2019-01-01 00:00:00.0000", "2019-01-01 00:01:00.0000", "1", "A", "40.7", "-74.0", "2", "B",
             "40.71", "-74.01", "9", "Subscriber", "1980", "1"]])
    legacy, current_df = landing.read_landed_rides(spark, f"file://{root}")
    got = {r.ride_id: r for r in current_df.collect()}
    assert got["R1"].member_casual == "member" and got["R1"].file_name == "JC-202102.csv"
    assert got["R2"].member_casual == "casual" and got["R2"].rideable_type == "electric_bike"
    assert got["R3"].member_casual is None
    staged = {r.trip_id: r for r in staging.stage_current_trips(current_df).collect()}
    assert staged["R2"].bike_type == "electric" and staged["R2"].end_station_source_id is None
    leg = legacy.first()
    assert leg.start_station_id == "1" and leg.usertype == "Subscriber" and leg.file_name == "JC-201901.csv"
    out = tmp_path / "tables"
    landing.tables_from_landing(spark, f"file://{root}", f"file://{out}")
    assert spark.read.parquet(f"file://{out}/current_rides.parquet").count() == 3


def test_published_text_survives_a_round_trip(spark, tmp_path):
    names = ["The \"Hub\", east", " edge spaces ", "plain", "tab\tinside"]
    path = str(tmp_path / "names.csv")
    sinks.export_csv(spark.createDataFrame([(n, "end") for n in names], "name string, last string"), path)
    got = landing.read_text_csv(spark, path)
    assert [(r["name"], r["last"]) for r in got.collect()] == [(n, "end") for n in names]
