"""Further analyses over the trip fact: flows, matrices, spans and data-quality trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import month_start, round_half_away
from dockline.operators.fact import is_valid_trip, valid_trips
from dockline.plans.reports import (
    bike_type_medians,
    _pct,
    activity_gaps,
    active_days,
    daily_trip_counts,
    matched_effect,
    matched_weather_cells,
    station_roles,
)


def station_hourly_net_flow(fact: DataFrame) -> DataFrame:
    """Weekday departures, arrivals and net flow per average weekday, per station and start hour."""
    weekday = valid_trips(fact).where(F.weekday("started_at") <= 4)
    days = weekday.agg(F.count_distinct("date_key").cast("double")).scalar()
    flows = (
        station_roles(weekday.select(F.hour("started_at").cast("long").alias("hour"), "start_station_key", "end_station_key"))
        .groupBy("station_key", "hour")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )
    return flows.select(
        "station_key", "hour", "departures", "arrivals",
        ((F.col("arrivals") - F.col("departures")) / days).alias("net_per_weekday"),
    )


def weather_effect_by_area(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The matched rain effect computed from each start area's own daily counts."""
    per_day = valid_trips(fact).groupBy("start_area", "date_key").agg(F.count(F.lit(1)).alias("trips"))
    daily = per_day.join(dim_date, "date_key", "inner").select(
        F.col("start_area").alias("area"), "year", "month", "is_weekend", "precip_class", "trips"
    )
    cells = matched_weather_cells(daily, ("area", "year", "month", "is_weekend"))
    effect = matched_effect(cells, ("area",))
    return effect.select(
        "area", round_half_away(F.col("pct_change"), 1).alias("pct_change_in_trips"), "cells", "wet_days"
    )


# Start-hour bands of the day, as (label, first hour, last hour); other hours are 'night'.
HOUR_BANDS = (("morning peak", 7, 9), ("midday", 10, 15), ("evening peak", 16, 19))


def hour_band(hour: Column) -> Column:
    band = F.lit("night")
    for label, first, last in reversed(HOUR_BANDS):
        band = F.when(hour.between(first, last), label).otherwise(band)
    return band


def weather_effect_by_hour_band(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The matched rain effect computed from each start-hour band's own daily counts.

    Commuting peaks and leisure hours react to rain differently; each band's
    daily valid trips are matched wet against dry within year, month and
    weekday class, as for the whole day.
    """
    per_day = valid_trips(fact).groupBy(hour_band(F.hour("started_at")).alias("hour_band"), "date_key").agg(
        F.count(F.lit(1)).alias("trips")
    )
    daily = per_day.join(dim_date, "date_key", "inner").select(
        "hour_band", "year", "month", "is_weekend", "precip_class", "trips"
    )
    cells = matched_weather_cells(daily, ("hour_band", "year", "month", "is_weekend"))
    effect = matched_effect(cells, ("hour_band",))
    return effect.select(
        "hour_band", round_half_away(F.col("pct_change"), 1).alias("pct_change_in_trips"), "cells", "wet_days"
    )


def rain_effect_regression(daily: DataFrame) -> DataFrame:
    """OLS of ln(trips) on a wet-day dummy with one intercept per (year, month, weekday class).

    With cell intercepts the slope is the within-cell estimator: demean ln(trips)
    and the dummy inside each cell, then b = sum(dx * dy) / sum(dx^2). Cells with a
    single class have dx = 0 and so add nothing.
    """
    used = daily.where(F.col("precip_class").isin("wet", "dry")).select(
        "year", "month", "is_weekend",
        F.ln(F.col("trips").cast("double")).alias("y"),
        F.when(F.col("precip_class") == "wet", 1.0).otherwise(0.0).alias("x"),
    )
    cell = Window.partitionBy("year", "month", "is_weekend")
    centred = used.select(
        (F.col("y") - F.avg("y").over(cell)).alias("dy"),
        (F.col("x") - F.avg("x").over(cell)).alias("dx"),
        (F.min("x").over(cell) < F.max("x").over(cell)).alias("both"),
        F.struct("year", "month", "is_weekend").alias("cell"),
    )
    fit = centred.agg(
        F.try_divide(F.sum(F.col("dx") * F.col("dy")), F.sum(F.when(F.col("both"), F.col("dx") * F.col("dx")))).alias("b"),
        F.count(F.lit(1)).cast("long").alias("days"),
        F.count_distinct(F.when(F.col("both"), F.col("cell"))).cast("long").alias("cells"),
    )
    return fit.select(
        F.when(F.col("cells") > 0, F.col("b")).alias("b"),
        F.when(F.col("cells") > 0, F.lit(100.0) * (F.exp("b") - 1)).alias("pct_change"),
        "days",
        "cells",
    )


def monthly_rider_mix(fact: DataFrame) -> DataFrame:
    """Per month: trips, casual and electric shares, median minutes per bike type."""
    trips = valid_trips(fact).select(
        month_start(F.col("date_key")).alias("month_start"), "rider_type", "bike_type", "duration_min"
    )
    mix = trips.groupBy("month_start").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count_if(F.col("rider_type") == "casual").alias("__casual"),
        F.count_if(F.col("bike_type") == "electric").alias("__electric"),
    )
    minutes = bike_type_medians(trips, ["month_start"], {"median_min": (F.col("duration_min"), 1)})
    return mix.join(minutes, "month_start", "left").select(
        "month_start",
        "trips",
        _pct(F.col("__casual"), F.col("trips"), 1).alias("pct_casual"),
        _pct(F.col("__electric"), F.col("trips"), 1).alias("pct_electric"),
        "median_min_classic",
        "median_min_electric",
    )


def station_activity_span(counts: DataFrame) -> DataFrame:
    """First and last active day, active days and the longest idle stretch per station."""
    days = active_days(counts, areas=None)
    span = days.groupBy("station_key").agg(
        F.min("date_key").alias("first_active"),
        F.max("date_key").alias("last_active"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
    )
    longest = activity_gaps(days, min_days=1).groupBy("station_key").agg(F.max("days_dark").alias("longest_dark"))
    return span.join(longest, "station_key", "left").select(
        "station_key", "first_active", "last_active", "active_days",
        F.coalesce(F.col("longest_dark"), F.lit(0)).cast("long").alias("longest_dark"),
    )


def duration_quality(stg: DataFrame) -> DataFrame:
    """Bad durations by start year and layout: missing, negative, under a minute, over a day.

    The fact holds exactly one row per staged trip with the same start and
    layout, so the unrounded staged durations are counted directly, without
    joining the fact back to staging.
    """
    d = F.col("duration_min")
    return stg.groupBy(F.year("started_at").cast("long").alias("year"), "system").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count_if(d.isNull()).cast("long").alias("null_duration"),
        F.count_if(d < 0).cast("long").alias("negative"),
        F.count_if((d >= 0) & (d < 1)).cast("long").alias("under_1_min"),
        F.count_if(d > 1440).cast("long").alias("over_24_h"),
    )


def monthly_quality_flags(fact: DataFrame) -> DataFrame:
    """Flag counts per start month and source layout."""
    return fact.groupBy(month_start(F.col("date_key")).alias("month_start"), "system").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count_if(F.col("is_dockless")).cast("long").alias("dockless"),
        F.count_if(F.col("is_unresolved_station")).cast("long").alias("unresolved_station"),
        F.count_if(F.col("is_bad_duration")).cast("long").alias("bad_duration"),
        F.count_if(F.col("is_out_of_window")).cast("long").alias("out_of_window"),
        F.count_if(F.col("duration_min").isNull()).cast("long").alias("null_duration"),
        F.count_if(is_valid_trip()).cast("long").alias("valid"),
    )


def unresolved_station_ids(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Station IDs that trip ends carry but no version matched, with the reason.

    The fact keeps only keys, so the unmatched ends are found again from the
    staged IDs with the same lookup the fact uses (source ID and a version live
    at the trip's start), against the small broadcastable dimension.
    """
    ends = stg.select(
        "started_at",
        F.explode(F.array("start_station_source_id", "end_station_source_id")).alias("source_id"),
    ).where(F.col("source_id").isNotNull())
    versions = dim.select(
        F.col("source_id").alias("v_id"), F.col("valid_from").alias("v_from"), F.col("valid_to").alias("v_to")
    )
    matched = ends.join(
        versions,
        (F.col("source_id") == F.col("v_id")) & (F.col("v_from") <= F.col("started_at")) & (F.col("started_at") < F.col("v_to")),
        "left_anti",
    )
    counts = matched.groupBy("source_id").agg(F.count(F.lit(1)).cast("long").alias("unresolved_ends"))
    known = dim.select(F.col("source_id"), F.lit(True).alias("__known")).distinct()
    out = counts.join(known, "source_id", "left")
    in_dim = F.coalesce(F.col("__known"), F.lit(False))
    return out.select(
        "source_id",
        "unresolved_ends",
        in_dim.alias("in_dimension"),
        F.when(in_dim, "outside validity").otherwise("too rare or unplaced").alias("reason"),
    )


def station_daily_flows(fact: DataFrame) -> DataFrame:
    """Valid departures and arrivals per station and (start) date."""
    return (
        station_roles(valid_trips(fact).select("date_key", "start_station_key", "end_station_key"))
        .groupBy("station_key", "date_key")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )


def od_matrix(fact: DataFrame) -> DataFrame:
    """Yearly trips and mean duration per (start station, end station)."""
    return (
        valid_trips(fact)
        .groupBy(F.year("started_at").cast("long").alias("year"), "start_station_key", "end_station_key")
        .agg(
            F.count(F.lit(1)).cast("long").alias("trips"),
            # durations carry two decimals: an exact decimal sum makes the mean independent of summation order
            (F.sum(F.col("duration_min").cast("decimal(20,2)")).cast("double") / F.count("duration_min")).alias(
                "avg_duration_min"
            ),
        )
    )


def area_flows(fact: DataFrame) -> DataFrame:
    """Yearly trips between start and end areas, with each flow's share of the year."""
    flows = (
        valid_trips(fact)
        .groupBy(F.year("started_at").cast("long").alias("year"), "start_area", "end_area")
        .agg(F.count(F.lit(1)).cast("long").alias("trips"))
    )
    year_total = F.sum("trips").over(Window.partitionBy("year"))
    return flows.select("year", "start_area", "end_area", "trips", (F.col("trips") / year_total).alias("share"))


def station_version_trips(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Valid departures and arrivals per station version, beside its validity window.

    Shows traffic handing over from one ID to the next when a dock is
    renumbered or moved; versions without trips count 0.
    """
    ends = fact.where(is_valid_trip()).select(
        F.inline(
            F.array(
                F.struct(F.col("start_station_sk").alias("station_sk"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_sk").alias("station_sk"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        )
    )
    counts = ends.groupBy("station_sk").agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr"))
    return dim.join(counts, "station_sk", "left").select(
        "station_sk", "station_key", "version_no", "source_id", "valid_from", "valid_to",
        F.coalesce(F.col("dep"), F.lit(0)).cast("long").alias("departures"),
        F.coalesce(F.col("arr"), F.lit(0)).cast("long").alias("arrivals"),
    )


def dockless_share_by_month(stg: DataFrame) -> DataFrame:
    """Current-layout trips per start month and bike type with a start or finish away from any dock."""
    current = stg.where(F.col("system") == "current")
    no_start = F.col("start_station_source_id").isNull()
    no_end = F.col("end_station_source_id").isNull()
    monthly = current.groupBy(month_start(F.col("started_at")).alias("month_start"), "bike_type").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count_if(no_start).cast("long").alias("dockless_starts"),
        F.count_if(no_end).cast("long").alias("dockless_ends"),
        F.count_if(no_start | no_end).alias("__either"),
    )
    return monthly.select(
        "month_start", "bike_type", "trips", "dockless_starts", "dockless_ends",
        _pct(F.col("__either"), F.col("trips"), 1).alias("pct_dockless"),
    )


__all__ = [
    "station_hourly_net_flow",
    "weather_effect_by_area",
    "rain_effect_regression",
    "monthly_rider_mix",
    "station_activity_span",
    "duration_quality",
    "monthly_quality_flags",
    "unresolved_station_ids",
    "station_daily_flows",
    "od_matrix",
    "area_flows",
    "daily_trip_counts",
]
