"""The raw inputs, one Parquet table each under an input folder.

``legacy_rides`` and ``current_rides`` hold one row per line of a landed monthly
trip CSV, every field kept as text, plus the landed ``file_name``.
``weather_payloads`` holds the fetched daily weather responses, ``trip_archives``
the listing of the public trip bucket, ``archive_objects`` its objects' bytes and ``landed_files`` the trip files already
in the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("legacy_rides", "current_rides", "weather_payloads", "trip_archives", "archive_objects", "landed_files")

# Column order of the two trip layouts as published (field names of the CSV headers).
LEGACY_HEADER = (
    "tripduration",
    "starttime",
    "stoptime",
    "start station id",
    "start station name",
    "start station latitude",
    "start station longitude",
    "end station id",
    "end station name",
    "end station latitude",
    "end station longitude",
    "bikeid",
    "usertype",
    "birth year",
    "gender",
)
CURRENT_HEADER = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<raw_dir>/<name>.parquet``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
