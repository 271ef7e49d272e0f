"""Planning jobs over a finished warehouse: dock sizes, truck moves, reroutes, forecasts and invariants."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.operators.fact import valid_trips


def station_daily_swing(fact: DataFrame) -> DataFrame:
    """Bikes and free docks each station needs at midnight to get through the day without a truck.

    Events at one moment are added up before the running balance is taken, so a window holds at
    most one row per second of one station's day.
    """
    trips = valid_trips(fact)
    events = trips.select(F.col("start_station_key").alias("station_key"), F.col("started_at").alias("at"), F.lit(-1).alias("change")).union(
        trips.select("end_station_key", "ended_at", F.lit(1)))
    moments = events.dropna().groupBy("station_key", "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    balance = F.sum("change").over(Window.partitionBy("station_key", "day").orderBy("at"))
    return moments.withColumn("balance", balance).groupBy("station_key", "day").agg(
        F.greatest(F.lit(0), -F.min("balance")).cast("long").alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("balance")).cast("long").alias("docks_needed"),
        F.sum("change").cast("long").alias("net"))


def peak_bikes_out(fact: DataFrame) -> DataFrame:
    """(day, peak_bikes, peak_at): the most bikes out at one moment of each day, and the first such moment.

    A ride that passes midnight is out from midnight on the next day. Changes at one moment are
    added up first, so a bike returned as another is taken is not counted with it, and a window holds
    at most one row per moment of a day.
    """
    rides = fact.where("NOT is_bad_duration AND started_at < ended_at").select("started_at", "ended_at")
    last_moment = F.col("ended_at") - F.expr("INTERVAL 0.000001 SECOND")
    days = rides.withColumn("day", F.explode(F.sequence(F.to_date("started_at"), F.to_date(last_moment))))
    midnight = F.col("day").cast("timestamp_ntz")
    changes = days.select("day", F.greatest("started_at", midnight).alias("at"), F.lit(1).alias("change")).union(
        days.where(F.to_date("ended_at") == F.col("day")).select("day", "ended_at", F.lit(-1)))
    moments = changes.groupBy("day", "at").agg(F.sum("change").alias("change"))
    out = moments.withColumn("out", F.sum("change").over(Window.partitionBy("day").orderBy("at")))
    return out.groupBy("day").agg(F.max("out").alias("peak_bikes"), F.min_by("at", F.struct(-F.col("out"), F.col("at"))).alias("peak_at"))


def station_pair_reroutes(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Valid trips whose two stations both got new IDs since, with the old and the current IDs."""
    latest = dim.where("is_latest_version").select("station_key", F.col("source_id").alias("current"))
    renumbered = dim.where("NOT is_latest_version").join(latest, "station_key")
    start, end = (renumbered.select(
        F.col("station_sk").alias(f"{side}_station_sk"), F.col("source_id").alias(f"{side}_source_id"),
        F.col("current").alias(f"current_{side}_source_id")) for side in ("start", "end"))
    return valid_trips(fact).join(start, "start_station_sk").join(end, "end_station_sk").select(
        "trip_id", "date_key", "start_source_id", "end_source_id", "current_start_source_id", "current_end_source_id")


def bike_relocations(numbered_rides: DataFrame, fact: DataFrame) -> DataFrame:
    """Rides that start at another station than the one where the same bike's last ride ended.

    ``numbered_rides`` are legacy-layout rows with their ``trip_id``; only that layout names bikes.
    Lines repeated verbatim count once. Stations are compared by durable key, so a renumbered dock
    is no relocation.
    """
    columns = [c for c in numbered_rides.columns if c != "trip_id"]
    bikes = (numbered_rides.where("bikeid <> ''").groupBy(*columns).agg(F.min("trip_id").alias("trip_id"))
             .select("trip_id", "bikeid"))
    rides = bikes.join(fact.where("started_at IS NOT NULL"), "trip_id")
    by_bike = Window.partitionBy("bikeid").orderBy("started_at", F.col("ended_at").asc_nulls_last(), "trip_id")
    return (rides.select(
        "trip_id", "bikeid", F.lag("end_station_key").over(by_bike).alias("from_station_key"),
        F.col("start_station_key").alias("to_station_key"), F.lag("ended_at").over(by_bike).alias("parked_at"),
        F.col("started_at").alias("next_start_at"))
        .where("from_station_key <> to_station_key AND parked_at <= next_start_at"))


def stable_station_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """The key each station of the ``new`` dimension keeps from the ``old`` one, or a fresh number.

    A key follows the source ID of the old station's first version. Where several old stations
    became one, the earliest of these IDs decides and the other keys retire for good.
    """
    firsts = old.where("version_no = 1").select("source_id", F.col("station_key").alias("old_key"))
    kept = new.join(firsts, "source_id").groupBy("station_key").agg(F.min_by("old_key", "version_no").alias("old_key"))
    stations = new.select("station_key").distinct().join(kept, "station_key", "left")
    used = F.coalesce(old.agg(F.max("station_key")).scalar(), F.lit(0))
    fresh = F.row_number().over(Window.partitionBy(F.col("old_key").isNull()).orderBy("station_key"))
    return stations.select("station_key", F.coalesce("old_key", used + fresh).cast("long").alias("stable_key"),
                           F.col("old_key").isNull().alias("is_new"))


def _dummies(column: str, values: list[int]) -> list[Column]:
    return [(F.col(column) == v).cast("double").alias(f"{column}_{v}") for v in values[1:]]


def ridership_forecast(daily: DataFrame) -> DataFrame:
    """Predicted trips for each day of the latest year, learned from all earlier years.

    ``daily`` has one row per day: date_key, year, month, iso_dow, precip_mm, temp_max_c, trips.
    A regression of log trips on year, month, weekday and weather gives the shape of a year; its
    level is that of the last known year plus half of that year's growth. Days without weather
    count as days of unknown weather.
    """
    years = sorted(r.year for r in daily.select("year").distinct().collect())
    if len(years) < 2:
        raise ValueError("a forecast needs at least one year before the latest")
    past, test = years[:-1], years[-1]
    rain, heat = F.coalesce("precip_mm", F.lit(0.0)), F.coalesce("temp_max_c", F.lit(15.0)) / 10
    inputs = [*_dummies("year", past), *_dummies("month", list(range(1, 13))), *_dummies("iso_dow", list(range(1, 8))),
              F.log1p(rain).alias("rain"), (rain >= 5).cast("double").alias("wet"), heat.alias("heat"), (heat * heat).alias("heat2"),
              F.col("precip_mm").isNull().cast("double").alias("no_rain_value"),
              F.col("temp_max_c").isNull().cast("double").alias("no_heat_value")]
    rows = daily.select("date_key", "trips", F.col("year").alias("of_year"), F.ln(F.col("trips").cast("double")).alias("label"),
                        F.least("year", F.lit(past[-1])).alias("year"), "month", "iso_dow", "precip_mm", "temp_max_c")
    rows = rows.select("date_key", "trips", "of_year", "label", *inputs)
    rows = VectorAssembler(inputCols=rows.columns[4:], outputCol="features").transform(rows)
    model = LinearRegression(regParam=1e-4).fit(rows.where(F.col("of_year") < test))
    levels = [0.0, *model.coefficients.toArray()[:len(past) - 1]]
    growth = float(levels[-1] - levels[-2]) / 2 if len(past) > 1 else 0.0
    return model.transform(rows.where(F.col("of_year") == test)).select(
        "date_key", "trips", F.exp(F.col("prediction") + growth).alias("predicted_trips"))


def validate_warehouse(grain: DataFrame, overlaps: DataFrame, misses: DataFrame, names: DataFrame,
                       growth: DataFrame, effect: DataFrame) -> DataFrame:
    """Ten invariants of a finished warehouse: check_name, value, passed (false without a value)."""
    last = growth.agg(F.max_by(F.struct(*growth.columns), "year").alias("last")).select("last.*")
    rain = effect.agg(F.max(F.when(F.col("comparison").startswith("wet day"), F.col("pct_change_in_trips"))).alias("rain"))

    def check(df: DataFrame, name: str, value: str, passes: Callable[[Column], Column]) -> DataFrame:
        number = F.expr(value).cast("double")
        return df.select(F.lit(name).alias("check_name"), number.alias("value"),
                         F.coalesce(passes(number), F.lit(False)).alias("passed"))

    checks = [
        check(grain, "lost_trips", "staged_rows - fact_rows", lambda v: v == 0),
        check(grain, "duplicate_trip_ids", "duplicate_trip_ids", lambda v: v == 0),
        check(overlaps.agg(F.count("*").alias("n")), "version_overlaps", "n", lambda v: v == 0),
        check(misses, "unflagged_misses", "unflagged_misses", lambda v: v == 0),
        check(names, "migration_links", "migration_links", lambda v: v >= 45),
        check(names, "same_name_share", "share_same", lambda v: v >= 0.9),
        check(last, "latest_year", "year", lambda v: v == 2024),
        check(last, "naive_growth_excess", "(all_trips_index - 100) - 3 * (same_stations_index - 100)", lambda v: v > 0),
        check(last, "city_growth_excess", "jersey_city_index - same_stations_index", lambda v: v > 0),
        check(rain, "rain_effect", "rain", lambda v: (v > -45) & (v < -20)),
    ]
    out = checks[0]
    for more in checks[1:]:
        out = out.union(more)
    return out
