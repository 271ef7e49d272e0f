"""The trip fact: staged trips keyed to the station versions live at their start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions import EARTH_RADIUS_KM, haversine, round_half_away

FACT_COLUMNS = (
    "trip_id",
    "system",
    "date_key",
    "started_at",
    "ended_at",
    "duration_min",
    "rider_type",
    "bike_type",
    "start_station_sk",
    "start_station_key",
    "end_station_sk",
    "end_station_key",
    "start_area",
    "end_area",
    "is_round_trip",
    "dock_distance_km",
    "is_dockless",
    "is_unresolved_station",
    "is_bad_duration",
    "is_out_of_window",
)

WINDOW_FIRST_DAY = "2019-01-01"
WINDOW_LAST_DAY = "2024-12-31"
MIN_MINUTES = 1.0
MAX_MINUTES = 1440.0


def _versions(dim: DataFrame, p: str) -> DataFrame:
    """The dimension for one end of a trip; a row per station ID, so it is sent to the trips and they stay where they are."""
    return F.broadcast(dim.select(
        F.col("source_id").alias(f"{p}_source_id"),
        F.col("station_sk").alias(f"{p}_station_sk"),
        F.col("station_key").alias(f"{p}_station_key"),
        F.col("area").alias(f"{p}_area"),
        F.col("lat").alias(f"{p}_lat"),
        F.col("lng").alias(f"{p}_lng"),
        F.col("valid_from").alias(f"{p}_from"),
        F.col("valid_to").alias(f"{p}_to"),
    ))


def _live_at(source_id: Column, p: str, at: Column) -> Column:
    return (
        (source_id == F.col(f"{p}_source_id"))
        & (F.col(f"{p}_from") <= at)
        & (at < F.col(f"{p}_to"))
    )


def with_versions(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged trips with the source ID of each end's version live at the start (``start_version``, ``end_version``), or null.

    A version has one source ID, so this key stays right when the dimension is numbered anew.
    """
    joined = stg
    for p, end in (("s", "start"), ("e", "end")):
        live = _versions(dim, p).select(f"{p}_source_id", f"{p}_from", f"{p}_to")
        joined = joined.join(live, _live_at(F.col(f"{end}_station_source_id"), p, F.col("started_at")), "left")
    return joined.select(*stg.columns, F.col("s_source_id").alias("start_version"), F.col("e_source_id").alias("end_version"))


def fact_of_versions(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """The fact from trips keyed by :func:`with_versions`; equals :func:`fct_trips` on the same dimension."""
    return _fact_rows(trips.join(_versions(dim, "s"), F.col("start_version") == F.col("s_source_id"), "left")
                      .join(_versions(dim, "e"), F.col("end_version") == F.col("e_source_id"), "left"))


def fct_trips(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Every staged trip once, with both ends keyed and four quality flags.

    Each end is looked up by source ID among the versions live at the trip's
    start (the end too). The lookups are equi-joins on the source ID with the
    validity interval as a residual; the dimension is small and always broadcast,
    so trips are not shuffled and the hub dock's many trips cause no skew.
    """
    started = F.col("started_at")
    return _fact_rows(
        stg.join(_versions(dim, "s"), _live_at(F.col("start_station_source_id"), "s", started), "left")
        .join(_versions(dim, "e"), _live_at(F.col("end_station_source_id"), "e", started), "left")
    )


def _fact_rows(joined: DataFrame) -> DataFrame:
    """The fact's columns from trips joined with both ends' versions."""
    date_key = F.col("started_at").cast("date")
    duration = F.col("duration_min")
    unresolved = (F.col("start_station_source_id").isNotNull() & F.col("s_station_sk").isNull()) | (
        F.col("end_station_source_id").isNotNull() & F.col("e_station_sk").isNull()
    )
    return joined.select(
        "trip_id",
        "system",
        date_key.alias("date_key"),
        "started_at",
        "ended_at",
        round_half_away(duration, 2).alias("duration_min"),
        "rider_type",
        "bike_type",
        F.col("s_station_sk").alias("start_station_sk"),
        F.col("s_station_key").alias("start_station_key"),
        F.col("e_station_sk").alias("end_station_sk"),
        F.col("e_station_key").alias("end_station_key"),
        F.col("s_area").alias("start_area"),
        F.col("e_area").alias("end_area"),
        (F.col("s_station_key") == F.col("e_station_key")).alias("is_round_trip"),
        round_half_away(
            haversine(F.col("s_lat"), F.col("s_lng"), F.col("e_lat"), F.col("e_lng"), EARTH_RADIUS_KM), 3
        ).alias("dock_distance_km"),
        (F.col("start_station_source_id").isNull() | F.col("end_station_source_id").isNull()).alias("is_dockless"),
        unresolved.alias("is_unresolved_station"),
        ((duration < MIN_MINUTES) | (duration > MAX_MINUTES)).alias("is_bad_duration"),
        (~date_key.between(F.lit(WINDOW_FIRST_DAY).cast("date"), F.lit(WINDOW_LAST_DAY).cast("date"))).alias(
            "is_out_of_window"
        ),
    )


def is_valid_trip() -> Column:
    """Valid: not dockless, not unresolved, not a bad duration (null flags are not valid)."""
    return ~F.col("is_dockless") & ~F.col("is_unresolved_station") & ~F.col("is_bad_duration")


def valid_trips(fact: DataFrame) -> DataFrame:
    return fact.where(is_valid_trip())


def trip_counts(fact: DataFrame) -> DataFrame:
    """Valid departures per day, start hour, station and area, and how many of them are casual riders'.

    Counts add up, so any report on days, hours or stations reads this small table
    and not the trips. Its size follows stations and days, not trips.
    """
    return valid_trips(fact).groupBy(
        "date_key", F.hour("started_at").alias("hour"), F.col("start_station_key").alias("station_key"), F.col("start_area").alias("area")
    ).agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("rider_type") == "casual").alias("casual"))
