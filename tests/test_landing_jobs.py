"""Landing jobs on the sample tables, against the archives' bytes read by Python's zipfile and csv modules."""

import csv
import io
import os
import random
import zipfile

import pytest

from dockline import jobs
from dockline.operators import weather
from dockline.plans import incremental
from dockline.sources import archives, read_raw
from tests.test_incremental import full_build
from tests.test_weather import payloads


@pytest.fixture(scope="module")
def raw(data_dir):
    return os.path.join(data_dir, "sf0.001")


def members(spark, raw):
    """{archive's key: bytes of its one CSV member}"""
    out = {}
    for row in read_raw(spark, raw, "archive_objects").collect():
        if zipfile.is_zipfile(io.BytesIO(row.content)):
            with zipfile.ZipFile(io.BytesIO(row.content)) as held:
                names = [n for n in held.namelist() if n.endswith(".csv") and not n.startswith("__MACOSX")]
                out[row.key] = held.read(names[0]) if len(names) == 1 else None
    return out


def test_pending_months_are_landed_once_from_the_table_of_archives(spark, raw, tmp_path):
    folder = f"file://{tmp_path}/landing"
    landed = jobs.land_trip_archives_into(spark, raw, folder).collect()
    held = members(spark, raw)
    assert landed and all((tmp_path / "landing/trips" / r.layout / r.file_name).read_bytes() == held[r.key] for r in landed)
    assert jobs.land_trip_archives_into(spark, raw, folder).count() == 0


def test_an_archive_without_content_fails(spark, raw, tmp_path):
    plan = archives.landing_plan(read_raw(spark, raw, "trip_archives"), read_raw(spark, raw, "landed_files"))
    objects = read_raw(spark, raw, "archive_objects").where(f"key <> '{plan.first().key}'")
    with pytest.raises(archives.LandingError):
        archives.land_archives(spark, plan, objects, f"file://{tmp_path}/landing")


def test_years_are_landed_with_their_weather(spark, raw):
    held = members(spark, raw)
    got = {r.file_name: (r.source_key, r.records) for r in jobs.ingest_years(spark, raw).collect()}
    source, days = got.pop("weather.csv")
    times = [r.time for r in weather.land_weather(read_raw(spark, raw, "weather_payloads")).collect()]
    assert source is None and days == sum("2023-01-01" <= t <= "2024-12-31" for t in times)
    want = {}
    for key in sorted(held, reverse=True):
        if key.startswith(("JC-2023", "JC-2024")):
            records = [r for r in csv.reader(io.StringIO(held[key].decode(), newline="")) if r]
            want[f"trips/current/JC-{key[3:9]}.csv"] = (key, len(records) - 1)
    assert got == want


def test_refresh_equals_a_warehouse_of_old_and_new_rides(spark, raw):
    landed = read_raw(spark, raw, "landed_files").select("file_name").distinct()
    old = [read_raw(spark, raw, n).join(landed, "file_name", "left_semi") for n in ("legacy_rides", "current_rides")]
    both = [a.unionByName(b) for a, b in zip(old, jobs._new_rides(spark, raw), strict=True)]
    count = lambda df: {r.month_start: r.trips for r in incremental.valid_by_month(df).collect()}
    before, after = count(full_build(*old)), count(full_build(*both))
    got = {r.month_start: (r.trips_before, r.trips_after) for r in jobs.monthly_refresh(spark, raw).collect()}
    assert got == {m: (before.get(m, 0), after.get(m, 0)) for m in before | after} and before != after


def test_fetches_merge_one_by_one_in_any_order(spark):
    fetches = payloads(spark)
    whole = sorted(weather.merge_weather_fetches(fetches).collect())
    ids = [r.payload_id for r in fetches.select("payload_id").collect()]
    for seed in range(2):
        random.Random(seed).shuffle(ids)
        stored = None
        for i in ids:
            stored = weather.merge_weather_fetches(fetches.where(f"payload_id = {i}"), stored)
        assert sorted(stored.collect()) == whole
