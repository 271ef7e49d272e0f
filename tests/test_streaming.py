"""Streamed staging ends equal to the batch build, whatever the file order and batch sizes."""

import os
import random

from pyspark.sql import functions as F

from dockline import jobs
from dockline.operators import identity, staging
from dockline.streaming.rides import RideStreams
from tests.rides import current_df, current_trip, legacy_df, legacy_trip

A = (40.72, -74.04)
B = (40.73, -74.05)


def _rides(spark):
    rng = random.Random(5)
    current, legacy = [], []
    for i in range(60):
        day = rng.randint(1, 28)
        start = f"2021-03-{day:02d} 10:00:00"
        row = current_trip(f"R{i % 40}", f"JC{i % 7}", f"S{i % 7}", A, f"JC{(i + 1) % 7}", None if i % 9 == 0 else "T", B,
                           start, f"2021-03-{day:02d} 10:20:00", file=rng.choice(["JC-202103.csv", "JC-202104.csv"]))
        current.append(row)
    current.append(dict(current[3]))  # a verbatim repeat
    current.append(current_trip(None, "JC1", "S", A, "JC2", "T", B, "2021-03-02 10:00:00", "2021-03-02 10:10:00"))
    current.append(current_trip(None, "JC1", "S", A, "JC2", "T", B, "2021-03-05 10:00:00", "2021-03-05 10:10:00",
                                file="JC-202103.csv"))
    for i in range(20):
        legacy.append(legacy_trip(f"3{i % 4}", f"L{i % 4}", A, "30", "L0", B, f"2019-01-{i + 1:02d} 08:00:00",
                                  f"2019-01-{i + 1:02d} 08:30:00", bike=str(i)))
    return current, legacy


def _write_split(spark, rows, make, folder, name, parts, seed):
    rng = random.Random(seed)
    rng.shuffle(rows)
    path = os.path.join(folder, f"{name}.parquet")
    for k in range(parts):
        chunk = rows[k::parts]
        if chunk:
            make(spark, chunk).coalesce(1).write.mode("append").parquet(path)


def test_stream_equals_batch_staging(spark, tmp_path):
    current, legacy = _rides(spark)
    raw = str(tmp_path / "raw")
    _write_split(spark, list(current), current_df, raw, "current_rides", 5, 1)
    _write_split(spark, list(legacy), legacy_df, raw, "legacy_rides", 3, 2)
    streams = RideStreams(spark, raw, str(tmp_path / "state"), files_per_batch=1)
    streams.run()

    batch_current = staging.stage_current_trips(current_df(spark, current))
    got = sorted(map(tuple, streams.staged_current().collect()), key=str)
    assert got == sorted(map(tuple, batch_current.collect()), key=str)

    stg = staging.stg_trips(legacy_df(spark, legacy), current_df(spark, current))
    want_daily = stg.groupBy(F.col("started_at").cast("date").alias("d"), "system").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, streams.daily_counts().collect()), key=str) == sorted(map(tuple, want_daily.collect()), key=str)

    want_profiles = identity.station_sources(identity.trip_endpoints(stg)).select(
        "source_id", "system", "station_name", "first_seen", "last_seen", "endpoint_events"
    )
    assert sorted(map(tuple, streams.profiles().collect()), key=str) == sorted(map(tuple, want_profiles.collect()), key=str)

    # a restart from the checkpoint processes nothing again
    RideStreams(spark, raw, str(tmp_path / "state"), files_per_batch=1).run()
    assert sorted(map(tuple, streams.daily_counts().collect()), key=str) == sorted(map(tuple, want_daily.collect()), key=str)


def test_replaced_input_file_is_answered_anew(spark, tmp_path):
    rides, _ = _rides(spark)
    raw = tmp_path / "raw"
    raw.mkdir()
    legacy_df(spark, [legacy_trip("31", "L1", A, "30", "L0", B, "2019-01-01 08:00:00", "2019-01-01 08:30:00", bike="1")]
              ).toPandas().to_parquet(raw / "legacy_rides.parquet")
    for kept in (rides, rides[:7]):
        current_df(spark, kept).toPandas().to_parquet(raw / "current_rides.parquet")
        want = staging.stage_current_trips(current_df(spark, kept)).count()
        assert jobs.stream_stage_current_rides(spark, str(raw)).count() == want
