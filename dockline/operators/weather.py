"""Weather: fetched daily payloads to staged daily rows, and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions import iso_weekday

# Daily measures of a payload, in payload order, with their staged names.
DAILY_MEASURES = (
    ("temperature_2m_max", "temp_max_c"),
    ("temperature_2m_min", "temp_min_c"),
    ("precipitation_sum", "precip_mm"),
    ("snowfall_sum", "snowfall_cm"),
    ("wind_speed_10m_max", "wind_max_kmh"),
)

CALENDAR_START = "2019-01-01"
CALENDAR_END = "2025-01-01"  # exclusive


def flatten_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload and position of ``daily.time``.

    Elements at the same position of the parallel arrays belong together; a
    position missing from a shorter array, or a null element, gives null.
    """
    exploded = payloads.select(
        "payload_id", "fetched_at", "daily", F.posexplode(F.col("daily.time")).alias("__pos", "time")
    )
    return exploded.select(
        "payload_id",
        "fetched_at",
        "time",
        *[F.get(F.col(f"daily.{m}"), F.col("__pos")).alias(m) for m, _ in DAILY_MEASURES],
    )


def latest_payload(payloads: DataFrame) -> DataFrame:
    """The payload with the greatest ``fetched_at`` (greatest payload_id on a tie)."""
    newest = payloads.agg(F.max(F.struct("fetched_at", "payload_id")).alias("m")).select(
        F.col("m.payload_id").alias("payload_id")
    )
    return payloads.join(newest, "payload_id", "left_semi")


def land_weather(payloads: DataFrame) -> DataFrame:
    """The daily rows of the latest fetch only; earlier fetches are ignored."""
    flat = flatten_weather_payloads(latest_payload(payloads))
    return flat.select("time", *[m for m, _ in DAILY_MEASURES])


def stg_weather(landed_weather: DataFrame) -> DataFrame:
    """Landed daily weather renamed and typed."""
    return landed_weather.select(
        F.col("time").cast("date").alias("weather_date"),
        *[F.col(m).cast("double").alias(s) for m, s in DAILY_MEASURES],
    )


def merge_weather_fetches(payloads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Daily weather after upserting fetches: each day comes whole from the newest fetch holding it.

    ``stored`` is an earlier result. Fetches may be merged at once or one by one, in any order;
    ``fetched_at`` tells later merges how new a day's values are.
    """
    measures = [s for _, s in DAILY_MEASURES]
    days = flatten_weather_payloads(payloads).select(
        F.col("time").cast("date").alias("weather_date"), *[F.col(m).alias(s) for m, s in DAILY_MEASURES], "payload_id", "fetched_at")
    if stored is not None:
        days = stored.unionByName(days)
    best = days.groupBy("weather_date").agg(F.max(F.struct("fetched_at", "payload_id", *measures)).alias("b"))
    return best.select("weather_date", *[f"b.{s}" for s in measures], "b.payload_id", "b.fetched_at")


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` (exclusive) with calendar attributes."""
    last = (dt.date.fromisoformat(end) - dt.timedelta(days=1)).isoformat()
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(last).cast("date"))).alias("date_key")
    )
    dow = iso_weekday(F.col("date_key"))
    return days.select(
        "date_key",
        F.year("date_key").cast("long").alias("year"),
        F.month("date_key").cast("long").alias("month"),
        dow.alias("iso_dow"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def classify_precip(precip_mm, wet_mm: float = 5.0, dry_mm: float = 0.5):
    """'wet' at or above ``wet_mm``, 'dry' below ``dry_mm``, else (null included) 'drizzle'."""
    return (
        F.when(precip_mm >= wet_mm, "wet").when(precip_mm < dry_mm, "dry").otherwise("drizzle")
    )


def dim_date(spark: SparkSession, weather: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar days with that day's weather; days without weather keep null measures."""
    cal = calendar(spark, start, end)
    joined = cal.join(weather.withColumnRenamed("weather_date", "date_key"), "date_key", "left")
    return joined.select(
        "date_key",
        "year",
        "month",
        "iso_dow",
        "is_weekend",
        *[s for _, s in DAILY_MEASURES],
        classify_precip(F.col("precip_mm")).alias("precip_class"),
    )
