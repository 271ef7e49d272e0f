"""The seven warehouse analyses, each a function of stored models.

All counts are aggregated before anything is joined to a dimension, so the trip
fact is read once per report and only grouped rows meet the small dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import clear_negative_zero, round_half_away
from dockline.operators.fact import is_valid_trip, valid_trips
from dockline.operators.medians import exact_median

NEW_JERSEY_AREAS = ("Jersey City", "Hoboken")


def _pct(part: Column, whole: Column, places: int) -> Column:
    return round_half_away(F.try_divide(F.lit(100.0) * part, whole), places)


# ---- reconciliation ---------------------------------------------------------------------------


def reconciliation(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Per source layout: staged and fact rows, what each flag marks, and valid trips."""
    staged = stg.groupBy("system").agg(F.count(F.lit(1)).alias("staged"))
    flagged = fact.groupBy("system").agg(
        F.count(F.lit(1)).alias("in_fact"),
        F.count_if(F.col("is_dockless")).alias("dockless"),
        F.count_if(F.col("is_unresolved_station")).alias("unresolved_station"),
        F.count_if(F.col("is_bad_duration")).alias("bad_duration"),
        F.count_if(is_valid_trip()).alias("valid"),
    )
    return (
        flagged.join(staged, "system", "left")
        .select(
            "system",
            F.coalesce(F.col("staged"), F.lit(0)).cast("long").alias("staged"),
            *[F.col(c).cast("long").alias(c) for c in
              ("in_fact", "dockless", "unresolved_station", "bad_duration", "valid")],
        )
        .orderBy(F.col("system").desc())
    )


# ---- station history -------------------------------------------------------------------------


def changed_station_keys(dim: DataFrame, min_versions: int = 3, min_names: int = 2) -> DataFrame:
    """Durable keys with at least ``min_versions`` versions or ``min_names`` distinct names."""
    return (
        dim.groupBy("station_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("station_name").alias("names"))
        .where((F.col("n") >= min_versions) | (F.col("names") >= min_names))
        .select("station_key")
    )


def station_history(dim: DataFrame) -> DataFrame:
    """Every version of New Jersey stations whose identity changed, in order."""
    return (
        dim.where(F.col("area").isin(*NEW_JERSEY_AREAS))
        .join(changed_station_keys(dim), "station_key", "left_semi")
        .select(
            "station_key",
            "version_no",
            "source_id",
            "station_name",
            "moved_m_from_previous",
            F.col("first_seen").cast("date").alias("first_seen"),
            F.col("last_seen").cast("date").alias("last_seen"),
            "endpoint_events",
        )
        .orderBy("station_key", "version_no")
    )


# ---- like-for-like growth --------------------------------------------------------------------


def continuous_cohort(
    dim: DataFrame,
    area: str = "Jersey City",
    opened_before: str = "2019-02-01",
    alive_from: str = "2024-12-01",
) -> DataFrame:
    """Stations of ``area`` open before ``opened_before`` and still seen from ``alive_from``."""
    return (
        dim.where(F.col("area") == area)
        .groupBy("station_key")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        .where(
            (F.col("first_seen") < F.lit(opened_before).cast("timestamp_ntz"))
            & (F.col("last_seen") >= F.lit(alive_from).cast("timestamp_ntz"))
        )
    )


def index_to_first(df: DataFrame, order: str, measures: list[str]) -> DataFrame:
    """Add ``<m>_index`` = round(100 * m / m in the first row by ``order``); null on a zero base.

    Runs on a handful of yearly rows, so the unpartitioned window is harmless.
    """
    whole = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = df
    for m in measures:
        base = F.first(m).over(whole)
        out = out.withColumn(
            f"{m}_index", round_half_away(F.try_divide(F.lit(100.0) * F.col(m), base.cast("double")), 0)
        )
    return out


def like_for_like_growth(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Yearly valid trips three ways - all, Jersey City starts, the continuous cohort - with indices."""
    cohort = continuous_cohort(dim).select(F.col("station_key").alias("start_station_key"), F.lit(True).alias("in_cohort"))
    yearly = (
        valid_trips(fact)
        .select(F.year("started_at").cast("long").alias("year"), "start_area", "start_station_key")
        .join(cohort, "start_station_key", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("all_trips"),
            F.count_if(F.col("start_area") == "Jersey City").alias("jersey_city"),
            F.count_if(F.col("in_cohort")).alias("same_stations"),
        )
    )
    n_cohort = cohort.agg(F.count(F.lit(1)).cast("long")).scalar()
    indexed = index_to_first(
        yearly.withColumn("n_same_stations", n_cohort), "year", ["all_trips", "jersey_city", "same_stations"]
    )
    return indexed.select(
        "year",
        F.col("all_trips").cast("long"),
        F.col("jersey_city").cast("long"),
        F.col("same_stations").cast("long"),
        "n_same_stations",
        "all_trips_index",
        "jersey_city_index",
        "same_stations_index",
    ).orderBy("year")


# ---- weather effect --------------------------------------------------------------------------


def daily_trip_counts(counts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Valid trips per calendar day with the day's weather; days without trips drop."""
    per_day = counts.groupBy("date_key").agg(F.sum("trips").alias("trips"))
    return per_day.join(dim_date, "date_key", "inner").select(
        "date_key", "year", "month", "is_weekend", "precip_class", "temp_max_c", F.col("trips").cast("long")
    )


STRATA = ("year", "month", "is_weekend")


def matched_weather_cells(daily: DataFrame, strata: tuple[str, ...] = STRATA) -> DataFrame:
    """Per stratum with both a wet and a dry day: mean log trips of each and their day counts."""
    wet = F.col("precip_class") == "wet"
    dry = F.col("precip_class") == "dry"
    log_trips = F.ln(F.col("trips").cast("double"))
    return (
        daily.groupBy(*strata)
        .agg(
            F.avg(F.when(wet, log_trips)).alias("wet_log"),
            F.avg(F.when(dry, log_trips)).alias("dry_log"),
            F.count_if(wet).cast("long").alias("n_wet"),
            F.count_if(dry).cast("long").alias("n_dry"),
        )
        .where((F.col("n_wet") > 0) & (F.col("n_dry") > 0))
    )


def matched_effect(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Weighted mean wet-minus-dry log difference (weight: the smaller day count), as % change."""
    weight = F.least("n_wet", "n_dry").cast("double")
    agg = cells.groupBy(*by).agg(
        (F.sum((F.col("wet_log") - F.col("dry_log")) * weight) / F.sum(weight)).alias("x"),
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.sum("n_wet").cast("long").alias("wet_days"),
    )
    return agg.withColumn("pct_change", F.lit(100.0) * (F.exp("x") - 1))


def temperature_bins(daily: DataFrame, width: int = 5, lowest: int = -5) -> DataFrame:
    """Dry-day log trips relative to their stratum's dry-day mean, by band of maximum temperature."""
    dry = daily.where(F.col("precip_class") == "dry")
    log_trips = F.ln(F.col("trips").cast("double"))
    rel = log_trips - F.avg(log_trips).over(Window.partitionBy(*STRATA))
    band = F.greatest((F.floor(F.col("temp_max_c") / width) * width).cast("long"), F.lit(lowest).cast("long"))
    binned = dry.select(band.alias("bin"), rel.alias("rel_log"))
    per_bin = binned.groupBy("bin").agg(F.avg("rel_log").alias("m"), F.count(F.lit(1)).cast("long").alias("days"))
    label = F.when(F.col("bin") == lowest, F.lit("below 0")).otherwise(
        F.concat(F.col("bin").cast("string"), F.lit(" to "), (F.col("bin") + width).cast("string"))
    )
    return per_bin.select(
        "bin", label.alias("label"), (F.lit(100.0) * (F.exp("m") - 1)).alias("pct_change"), "days"
    ).orderBy("bin")


def weather_effect(daily: DataFrame) -> DataFrame:
    """The rain row, then one row per temperature band, in that order."""
    rain = matched_effect(matched_weather_cells(daily)).select(
        F.lit(-1_000_000).cast("long").alias("__order"),
        F.lit("wet day (>= 5 mm) vs dry day").alias("comparison"),
        round_half_away(F.col("pct_change"), 1).alias("pct_change_in_trips"),
        "cells",
        F.col("wet_days").alias("days"),
    )
    bins = temperature_bins(daily).select(
        F.col("bin").alias("__order"),
        F.concat(F.lit("dry day, max temp "), F.col("label"), F.lit(" C, vs its month")).alias("comparison"),
        round_half_away(F.col("pct_change"), 1).alias("pct_change_in_trips"),
        F.lit(None).cast("long").alias("cells"),
        "days",
    )
    return rain.unionByName(bins).orderBy("__order").drop("__order")


# ---- commuter flows --------------------------------------------------------------------------


def peak_trips(fact: DataFrame, years: tuple[int, ...] = (2023, 2024), hours: tuple[int, int] = (7, 9)) -> DataFrame:
    """Valid trips starting Monday to Friday within the hour range, in the given years.

    The date bounds let the scan skip row groups of other years.
    """
    first, last = min(years), max(years)
    return valid_trips(
        fact.where(
            F.col("date_key").between(F.lit(f"{first}-01-01").cast("date"), F.lit(f"{last}-12-31").cast("date"))
        )
    ).where(
        F.year("started_at").isin(*years)
        & (F.weekday("started_at") <= 4)
        & F.hour("started_at").between(*hours)
    )


def station_roles(trips: DataFrame) -> DataFrame:
    """One row per trip end with a durable station key: (station_key, departures, arrivals, ...)."""
    return trips.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.col("start_station_key").alias("station_key"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_key").alias("station_key"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ),
    ).where(F.col("station_key").isNotNull())


def latest_public_stations(dim: DataFrame, areas: tuple[str, ...] | None = None) -> DataFrame:
    """The latest version of each public station, optionally only in ``areas``."""
    latest = dim.where(F.col("is_latest_version") & F.col("is_public"))
    if areas:
        latest = latest.where(F.col("area").isin(*areas))
    return latest.select("station_key", "station_name", "area")


def commuter_flows(fact: DataFrame, dim: DataFrame, k: int = 6) -> DataFrame:
    """Stations that fill or drain most on an average weekday morning (top ``k`` each way)."""
    peak = peak_trips(fact)
    days = peak.agg(F.count_distinct("date_key").cast("double")).scalar()
    flows = (
        station_roles(peak.select("date_key", "start_station_key", "end_station_key"))
        .groupBy("station_key")
        .agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))
    )
    named = flows.join(latest_public_stations(dim, NEW_JERSEY_AREAS), "station_key", "inner")
    pattern = F.when(F.col("arrivals") > F.col("departures"), "fills").otherwise("drains")
    ranked = named.withColumn("morning_pattern", pattern).withColumn(
        "__rank",
        F.row_number().over(
            Window.partitionBy("morning_pattern").orderBy(
                F.abs(F.col("arrivals") - F.col("departures")).desc(), F.col("station_key")
            )
        ),
    )
    top = ranked.where(F.col("__rank") <= k)

    def per_day(c: Column) -> Column:
        return clear_negative_zero(round_half_away(c / days, 1))

    return top.select(
        "station_key",
        "station_name",
        "area",
        per_day(F.col("departures")).alias("departures_per_weekday"),
        per_day(F.col("arrivals")).alias("arrivals_per_weekday"),
        per_day(F.col("arrivals") - F.col("departures")).alias("net_per_weekday"),
        "morning_pattern",
    ).orderBy("net_per_weekday", "station_key")


# ---- station outages -------------------------------------------------------------------------


def active_days(counts: DataFrame, areas: tuple[str, ...] | None = NEW_JERSEY_AREAS) -> DataFrame:
    """Distinct (station_key, date_key) with a valid departure, optionally from ``areas`` only."""
    held = counts.where(F.col("area").isin(*areas)) if areas else counts
    return held.select("station_key", "date_key").distinct()


def activity_gaps(days: DataFrame, min_days: int = 14) -> DataFrame:
    """Idle stretches of at least ``min_days`` strictly between two active days of a station."""
    prev = F.lag("date_key").over(Window.partitionBy("station_key").orderBy("date_key"))
    gaps = days.select("station_key", "date_key", prev.alias("prev"))
    gap_days = (F.datediff(F.col("date_key"), F.col("prev")) - 1).cast("long")
    return gaps.where(gap_days >= min_days).select(
        "station_key",
        F.date_add(F.col("prev"), 1).alias("dark_from"),
        F.date_sub(F.col("date_key"), 1).alias("dark_to"),
        gap_days.alias("days_dark"),
    )


def station_outages(counts: DataFrame, dim: DataFrame, min_days: int = 14) -> DataFrame:
    """Gaps of ``min_days`` or more without departures at New Jersey stations."""
    gaps = activity_gaps(active_days(counts), min_days)
    named = gaps.join(latest_public_stations(dim).select("station_key", "station_name"), "station_key", "inner")
    return named.select("station_key", "station_name", "dark_from", "dark_to", "days_dark").orderBy(
        F.col("days_dark").desc(), "station_key", "dark_from"
    )


# ---- rider mix -------------------------------------------------------------------------------


def bike_type_medians(trips: DataFrame, keys: list[str], measures: dict[str, tuple[Column, int]]) -> DataFrame:
    """Interpolated medians per ``keys`` and bike type for several measures in one histogram pass.

    ``measures`` maps an output prefix to (value column, decimals); a null value
    is left out of its measure, so a filter is expressed as a null. Output
    columns are ``<prefix>_classic`` and ``<prefix>_electric``.
    """
    tagged = trips.select(
        *keys,
        "bike_type",
        F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("v")) for name, (value, _) in measures.items()])),
    )
    med = exact_median(tagged, [*keys, "bike_type", "measure"], F.col("v"), "m")

    def pick(name: str, bike: str, places: int) -> Column:
        hit = (F.col("measure") == name) & (F.col("bike_type") == bike)
        return round_half_away(F.max(F.when(hit, F.col("m"))), places).alias(f"{name}_{bike}")

    return med.groupBy(*keys).agg(
        *[pick(name, bike, places) for name, (_, places) in measures.items() for bike in ("classic", "electric")]
    )


def rider_mix(fact: DataFrame) -> DataFrame:
    """Per year: trips, casual and electric shares, median minutes and km per bike type."""
    trips = valid_trips(fact).select(
        F.year("started_at").cast("long").alias("year"),
        "rider_type",
        "bike_type",
        "duration_min",
        "dock_distance_km",
        "is_round_trip",
    )
    mix = trips.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count_if(F.col("rider_type") == "casual").alias("__casual"),
        F.count_if(F.col("bike_type") == "electric").alias("__electric"),
    )
    medians = bike_type_medians(
        trips,
        ["year"],
        {
            "median_min": (F.col("duration_min"), 1),
            "median_km": (F.when(~F.col("is_round_trip"), F.col("dock_distance_km")), 2),
        },
    )
    return (
        mix.join(medians, "year", "left")
        .select(
            "year",
            "trips",
            _pct(F.col("__casual"), F.col("trips"), 1).alias("pct_casual"),
            _pct(F.col("__electric"), F.col("trips"), 1).alias("pct_electric"),
            "median_min_classic",
            "median_min_electric",
            "median_km_classic",
            "median_km_electric",
        )
        .orderBy("year")
    )
