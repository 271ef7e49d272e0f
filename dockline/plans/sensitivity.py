"""How sure the headline findings are: intervals by redrawing their units, and a sweep of the identity limits."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.operators.fact import fct_trips, valid_trips
from dockline.plans.incremental import store_dimension
from dockline.plans.reports import continuous_cohort
from dockline.sources import load_table

#: Enough draws to place the 2.5 % limits within 0.4 % of all draws, 99.9 % of the time.
DRAWS = 20_000


def ratio_interval(units: DataFrame, finding: str) -> DataFrame:
    """(finding, units, estimate, low, high) for sum(a) / sum(b) over ``units`` (a, b).

    ``low`` and ``high`` enclose the middle 95 % of the ratio over draws of as many units with
    replacement. Draws whose b adds up to 0 are left out. A hash of its number decides which unit a draw takes,
    and sums are exact, so reruns agree. The units are few (calendar cells, stations), unlike the draws.
    """
    exact = units.select(*(F.col(c).cast("decimal(28,12)").alias(c) for c in "ab"))
    numbered = exact.select("a", "b", (F.row_number().over(Window.orderBy("a", "b")) - 1).cast("long").alias("unit"))
    n = units.count()
    ratio = F.try_divide(F.sum("a").cast("double"), F.sum("b").cast("double"))
    whole = units.agg(F.count("*").alias("units"), F.try_divide(F.sum("a"), F.sum("b")).cast("double").alias("estimate"))
    taken = units.sparkSession.range(DRAWS * n).select(
        F.floor(F.col("id") / max(n, 1)).alias("draw"), F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).alias("unit"))
    drawn = taken.join(numbered, "unit").groupBy("draw").agg(ratio.alias("ratio"))
    limits = drawn.agg(F.percentile("ratio", [0.025, 0.975]).alias("q")).select(F.col("q")[0].alias("low"), F.col("q")[1].alias("high")).first()
    sure = F.col("estimate").isNotNull()
    return whole.select(F.lit(finding).alias("finding"), "units", "estimate", *(
        F.when(sure, F.lit(limits[name]).cast("double")).alias(name) for name in ("low", "high")))


def headline_intervals(cells: DataFrame, cohort: DataFrame, counts: DataFrame) -> DataFrame:
    """The rain effect over matched weather ``cells`` and the growth over ``cohort`` stations, each in percent with its interval."""
    weight = F.least("n_wet", "n_dry").cast("double")
    rain = ratio_interval(cells.select(((F.col("wet_log") - F.col("dry_log")) * weight).alias("a"), weight.alias("b")), "rain_effect")
    trips = lambda year: F.sum(F.when(F.year("date_key") == year, F.col("trips")).otherwise(0))
    per_station = counts.groupBy("station_key").agg(trips(2024).alias("a"), trips(2019).alias("b"))
    growth = ratio_interval(cohort.select("station_key").join(per_station, "station_key", "left").select(
        F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b")), "like_for_like_growth")
    percent = lambda df, change: df.select("finding", "units", *((100 * (change(F.col(c)) - 1)).alias(c) for c in ("estimate", "low", "high")))
    return percent(rain, F.exp).union(percent(growth, lambda ratio: ratio))


def identity_limits_sweep(stg: DataFrame, sources: DataFrame, folder: str, days: tuple[int, ...] = (30, 60, 120),
                          metres: tuple[int, ...] = (75, 150, 300)) -> DataFrame:
    """Like-for-like growth from 2019 to 2024 for each pair of limits on linking station IDs.

    Stations are linked, chained and dated anew for every pair, under ``folder``; trips of the two
    years are then looked up in that dimension.
    """
    spark = stg.sparkSession
    years = stg.where(F.year("started_at").isin(2019, 2024))

    def figures(limits: tuple[int, int]) -> tuple:
        gap, distance = limits
        place = f"{folder}/{gap}-{distance}"
        # The boxes only narrow the search: no pair within the distance lies outside, below 63 degrees latitude.
        dim = store_dimension(sources, place, max_gap_days=gap, max_m=float(distance), box_lat=distance / 110_000, box_lng=distance / 50_000)
        cohort = continuous_cohort(dim).select(F.col("station_key").alias("start_station_key"))
        trips = valid_trips(fct_trips(years, dim)).join(cohort, "start_station_key")
        first, last = trips.agg(*(F.count_if(F.year("started_at") == year) for year in (2019, 2024))).first()
        links = load_table(spark, f"{place}/station_links").count()
        return (gap, distance, links, dim.select("station_key").distinct().count(), cohort.count(), first, last,
                100 * (last / first - 1) if first else None)

    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(figures, [(gap, distance) for gap in days for distance in metres]))
    return spark.createDataFrame(rows, "max_gap_days int, max_distance_m int, links long, stations long, cohort_stations long, "
                                       "trips_2019 long, trips_2024 long, growth_pct double")
