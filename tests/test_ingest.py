import datetime as dt
import io
import os
import zipfile

import pytest

from dockline.sources import archives
from dockline.sources.tables import CURRENT_HEADER, LEGACY_HEADER

LEGACY = ",".join(f'"{c}"' for c in LEGACY_HEADER)
CURRENT = ",".join(CURRENT_HEADER)
LISTING_SCHEMA = (
    "key string, size_bytes long, last_modified timestamp_ntz, "
    "members array<struct<name: string, header: string, size_bytes: long>>"
)
LANDED_SCHEMA = "layout string, file_name string, landed_at timestamp_ntz, size_bytes long"
T0 = dt.datetime(2024, 1, 1)


def listing(spark, entries):
    rows = [(k, 1, T0, [(n, h, 1) for n, h in ms]) for k, ms in entries]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_selection_keeps_misspelt_and_double_keys(spark):
    df = listing(spark, [
        ("JC-201901-bikeshare-trips.csv.zip", [("a.csv", LEGACY)]),
        ("JC-201901-trips.zip", [("b.csv", LEGACY)]),
        ("JC-201902-bikeshare-tirps.zip", [("c.csv", LEGACY)]),
        ("jc-201903-bikeshare-trips.zip", [("d.csv", LEGACY)]),
        ("JC-201904-bikeshare-trips.csv", []),
        ("JC-201812-bikeshare-trips.zip", []),
        ("index.html", []),
    ])
    got = sorted(tuple(r) for r in archives.select_archives(df).collect())
    assert got == [("JC-201901-bikeshare-trips.csv.zip", "201901"), ("JC-201901-trips.zip", "201901"),
                   ("JC-201902-bikeshare-tirps.zip", "201902")]


def test_pending_skips_landed_months_and_picks_first_key(spark):
    df = listing(spark, [
        ("JC-201901-b.zip", [("a.csv", LEGACY)]),
        ("JC-201901-a.zip", [("a.csv", LEGACY)]),
        ("JC-201902-a.zip", [("a.csv", LEGACY)]),
    ])
    landed = spark.createDataFrame([("current", "JC-201902.csv", T0, 1)], LANDED_SCHEMA)
    got = [tuple(r) for r in archives.pending_archives(archives.select_archives(df), landed).collect()]
    assert got == [("201901", "JC-201901-a.zip")]


def test_member_check_and_routing(spark):
    df = listing(spark, [
        ("JC-202101-a.zip", [("x.csv", LEGACY + "\r"), ("__MACOSX/._x.csv", None), ("readme.txt", None)]),
        ("JC-202102-a.zip", [("x.csv", CURRENT)]),
        ("JC-202103-a.zip", [("x.csv", CURRENT), ("y.csv", CURRENT)]),
        ("JC-202104-a.zip", [("readme.txt", None)]),
        ("JC-202105-a.zip", [("x.csv", "trip_uuid,t_start")]),
    ])
    landed = spark.createDataFrame([], LANDED_SCHEMA)
    pending = archives.pending_archives(archives.select_archives(df), landed)
    checked = {r.month: r for r in archives.check_archive_members(pending, df).collect()}
    assert (checked["202101"].n_csv_members, checked["202101"].ok) == (1, True)
    assert (checked["202103"].n_csv_members, checked["202103"].csv_member) == (2, None)
    assert checked["202104"].n_csv_members == 0
    routed = {r.month: r for r in archives.route_by_header(archives.check_archive_members(pending, df)).collect()}
    assert routed["202101"].layout == "legacy" and routed["202101"].dest_file == "trips/legacy/JC-202101.csv"
    assert routed["202102"].layout == "current"
    assert routed["202105"].layout is None and routed["202105"].dest_file is None
    with pytest.raises(archives.LandingError):
        archives.landing_plan(df, landed)


def test_header_audit_reports_missing_and_reordered_columns(spark):
    reordered = ",".join(["rideable_type", "ride_id"] + list(CURRENT_HEADER[2:-1]))
    df = listing(spark, [
        ("JC-202101-a.zip", [("x.csv", reordered)]),
        ("JC-202102-a.zip", [("y.csv", LEGACY), ("z.csv", "a,b")]),
    ])
    got = {(r.key, r.member): r for r in archives.header_layout_audit(df).collect()}
    first = got[("JC-202101-a.zip", "x.csv")]
    assert first.layout == "current" and first.missing_columns == ["member_casual"] and first.order_differs is True
    assert got[("JC-202102-a.zip", "y.csv")].missing_columns == []
    assert got[("JC-202102-a.zip", "z.csv")].layout is None


def _zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_landing_copies_bytes_once_and_resumes(spark, tmp_path):
    bucket = tmp_path / "bucket"
    landing = tmp_path / "landing"
    bucket.mkdir()
    # made-up trip rows for the test
    legacy_csv = (LEGACY + "\r\n1,2019-01-01 00:00:00,2019-01-01 00:01:00,1,a,40,-74,2,b,40,-74,9,Subscriber,1980,1\r\n").encode()
    current_csv = (CURRENT + "\nR1,classic_bike,2021-02-01 00:00:00,2021-02-01 00:05:00,a,JC1,b,JC2,40,-74,40,-74,member\n").encode()
    (bucket / "JC-201901-a.zip").write_bytes(_zip_bytes([("JC-201901.csv", legacy_csv), ("__MACOSX/._JC-201901.csv", b"x")]))
    (bucket / "JC-202102-a.zip").write_bytes(_zip_bytes([("JC-202102.csv", current_csv)]))
    df = listing(spark, [
        ("JC-201901-a.zip", [("JC-201901.csv", LEGACY), ("__MACOSX/._JC-201901.csv", None)]),
        ("JC-202102-a.zip", [("JC-202102.csv", CURRENT)]),
    ])
    landed = spark.createDataFrame([], LANDED_SCHEMA)
    plan = archives.landing_plan(df, landed)
    out = archives.land_archives(spark, plan, f"file://{bucket}", f"file://{landing}")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("201901", "JC-201901-a.zip", "legacy", "JC-201901.csv"),
        ("202102", "JC-202102-a.zip", "current", "JC-202102.csv"),
    ]
    assert (landing / "trips" / "legacy" / "JC-201901.csv").read_bytes() == legacy_csv
    assert (landing / "trips" / "current" / "JC-202102.csv").read_bytes() == current_csv
    record = archives.landed_record(spark, f"file://{landing}", landed)
    again = archives.landing_plan(df, landed.unionByName(record))
    assert again.count() == 0
    assert not any(p.name.startswith(".") for p in (landing / "trips" / "legacy").iterdir())
    assert os.path.getsize(landing / "trips" / "current" / "JC-202102.csv") == len(current_csv)


def test_landing_accepts_identical_existing_file_and_refuses_a_different_one(spark, tmp_path):
    bucket = tmp_path / "bucket"
    landing = tmp_path / "landing"
    bucket.mkdir()
    # made-up trip rows for the test
    csv = (CURRENT + "\nR1,classic_bike,2021-02-01 00:00:00,2021-02-01 00:05:00,a,JC1,b,JC2,40,-74,40,-74,member\n").encode()
    (bucket / "JC-202102-a.zip").write_bytes(_zip_bytes([("JC-202102.csv", csv)]))
    df = listing(spark, [("JC-202102-a.zip", [("JC-202102.csv", CURRENT)])])
    landed = spark.createDataFrame([], LANDED_SCHEMA)
    target = landing / "trips" / "current"
    target.mkdir(parents=True)
    (target / "JC-202102.csv").write_bytes(csv)
    plan = archives.landing_plan(df, landed)
    assert archives.land_archives(spark, plan, f"file://{bucket}", f"file://{landing}").count() == 1
    assert (target / "JC-202102.csv").read_bytes() == csv
    (target / "JC-202102.csv").write_bytes(b"something else")
    with pytest.raises(Exception):
        archives.land_archives(spark, plan, f"file://{bucket}", f"file://{landing}/")
    assert (target / "JC-202102.csv").read_bytes() == b"something else"
