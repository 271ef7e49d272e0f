"""A standing trip fact that takes in newly landed files without being rebuilt.

Everything that grows with trips is stored by the month a trip starts in: the kept copy of every
current ride, staged legacy trips, each month's share of the station profiles, and the trips keyed by
the station version that was live at their start. New files change a few months. The rest
is neither read nor written, because

* a ride published again is found in a table of ride IDs, and only its own month is opened;
* station profiles are sums, first and last times and counts of coordinates, so the months' parts add up;
* trips carry a version's source ID, not its number. Numbering stations anew changes no stored trip, and
  only trips in a stretch of time that passed to another version, or to none, are keyed again.

Each update writes new folders and then a new list of which folder holds which month, so readers
see all of an update or nothing, and no earlier file is changed. A folder may hold many months. Landed
files are monthly, so rows written in the order they are read let a scan skip the other months.
"""

from __future__ import annotations

import json
from functools import reduce
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockline.functions import month_start, parse_timestamp
from dockline.operators import fact as fact_ops
from dockline.operators import identity, staging
from dockline.plans.warehouse import new_run_id
from dockline.session import shared_folder
from dockline.sources import load_table, save_table
from dockline.sources.sinks import load_keys

MONTH = "start_month"
#: The month of trips without a start time.
UNDATED = "none"


def file_month_of(df: DataFrame) -> Column:
    return staging.file_month(F.col("file_name"))


def latest_file_month(legacy_rides: DataFrame, current_rides: DataFrame) -> str:
    """The greatest file month across both ride tables (one small aggregate)."""
    both = legacy_rides.select(file_month_of(legacy_rides).alias("m")).unionByName(
        current_rides.select(file_month_of(current_rides).alias("m"))
    )
    return both.agg(F.max("m")).first()[0]


def store_dimension(sources: DataFrame, folder: str, **limits: float) -> DataFrame:
    """Links (within the ``limits`` of candidates), chains and the station dimension of stored profiles; returns the last."""
    spark = sources.sparkSession
    placeable = identity.placeable_stations(sources)
    save_table(identity.station_links(identity.succession_candidates(placeable, **limits)), f"{folder}/station_links")
    links = load_table(spark, f"{folder}/station_links")
    save_table(identity.station_chains(placeable, links), f"{folder}/station_chains")
    save_table(identity.dim_station(load_table(spark, f"{folder}/station_chains"), sources, links), f"{folder}/dim_station")
    return load_table(spark, f"{folder}/dim_station")


def rebuild_identity(stg: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    """Station sources, links, chains and the dimension from staged trips; returns the stored dimension."""
    save_table(identity.station_sources(identity.trip_endpoints(stg)), f"{folder}/station_sources")
    return store_dimension(load_table(spark, f"{folder}/station_sources"), folder)


def _month(started: Column) -> Column:
    return F.coalesce(F.date_format(started, "yyyyMM"), F.lit(UNDATED))


def _months(df: DataFrame) -> set[str]:
    """The months present in ``df``; as many as the calendar has, whatever the number of trips."""
    return {r[0] for r in df.select(MONTH).distinct().collect()}


def changed_stretches(old: DataFrame, new: DataFrame) -> DataFrame:
    """(source_id, from_month, to_month): when a source ID has a live version in one dimension only."""
    sides = [dim.select("source_id", F.struct("valid_from", "valid_to").alias(name)) for name, dim in (("o", old), ("n", new))]
    both = sides[0].join(sides[1], "source_id", "full").where(~F.col("o").eqNullSafe(F.col("n")))
    whole = F.coalesce("o", "n")
    moved = lambda bound: F.struct(F.least(f"o.{bound}", f"n.{bound}").alias("a"), F.greatest(f"o.{bound}", f"n.{bound}").alias("b"))
    stretches = F.when(F.col("o").isNull() | F.col("n").isNull(),
                       F.array(F.struct(whole["valid_from"].alias("a"), whole["valid_to"].alias("b")))).otherwise(
        F.array(moved("valid_from"), moved("valid_to")))
    return both.select("source_id", F.explode(stretches).alias("s")).where("s.a < s.b").select(
        "source_id", _month(F.col("s.a")).alias("from_month"), _month(F.col("s.b")).alias("to_month"))


class StandingRides:
    """Staged trips and what adds up from them, in ``folder``, as of the latest finished update."""

    #: Tables stored by month.
    tables = ("rides", "ride_ids", "legacy", "names", "days")

    def __init__(self, spark: SparkSession, folder: str):
        shared_folder(spark)  # names the folder for checkpoints if nothing did
        self.spark, self.folder = spark, folder.rstrip("/")
        self.places: dict[str, dict[str, str]] = {name: {} for name in self.tables}
        self.schemas: dict[str, T.StructType] = {}
        self.dimension: str | None = None
        self.taken: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """The latest finished update stored in ``folder``, or an empty start."""
        rides = cls(spark, folder)
        try:
            log = load_table(spark, f"{rides.folder}/updates")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return rides  # nothing has been taken in yet
        rides.taken = {r[0] for r in log.select("source").distinct().collect()}
        for row in log.where(F.col("run") == log.agg(F.max("run")).first()[0]).collect():  # a row for each table and month
            rides.schemas[row.name] = T.StructType.fromJson(json.loads(row.schema))
            rides.dimension = row.dimension
            if row.month:
                rides.places[row.name][row.month] = row.path
        return rides

    def load(self, name: str, months: set[str] | None = None) -> DataFrame:
        """The rows of ``months`` (all by default); folders without them are not opened."""
        folders: dict[str, list[str]] = {}
        for month, path in sorted(self.places[name].items()):
            if months is None or month in months:
                folders.setdefault(path, []).append(month)
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        reader = self.spark.read.schema(self.schemas[name])
        return reduce(DataFrame.union, [reader.parquet(path).where(F.col(MONTH).isin(held)) for path, held in folders.items()])

    def current(self, months: set[str] | None = None) -> DataFrame:
        """Staged current rides of ``months``, one per ride ID."""
        return staging.normalize_current(self.load("rides", months).drop(MONTH))

    def trips(self, months: set[str] | None = None) -> DataFrame:
        """Staged trips of ``months``, both layouts."""
        return self.current(months).unionByName(self.load("legacy", months).drop(MONTH))

    def _place(self, name: str, folder: str, months: set[str]) -> None:
        """Let the rows stored in ``folder`` be all there is of ``months`` (a month may be left empty)."""
        rows = load_table(self.spark, folder)
        self.schemas.setdefault(name, T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]))
        for month in months:
            self.places[name].pop(month, None)
        self.places[name] |= dict.fromkeys(_months(rows), folder)

    def _replace(self, name: str, rows: DataFrame, months: set[str], run: str) -> None:
        """Store ``rows`` as all there is of ``months``."""
        save_table(rows, f"{self.folder}/{run}/{name}")
        self._place(name, f"{self.folder}/{run}/{name}", months)

    def take_in(self, staged_legacy: DataFrame, current_rides: DataFrame, run: str) -> set[str]:
        """Add staged legacy trips and raw current rides; returns the months that changed.

        Current rides may come in any portions: of all copies of a ride seen so far the preferred one is kept.
        """
        scratch = f"{self.folder}/{run}"
        candidates = current_rides.withColumn("is_new", F.lit(True))
        same = F.col("ride_id").eqNullSafe(F.col("id"))
        held = bool(self.places["rides"])
        if held:
            ids = current_rides.select(F.col("ride_id").alias("id")).distinct()
            # Rides that came before: their IDs and months.
            save_table(self.load("ride_ids").join(ids, same, "left_semi").withColumnRenamed("ride_id", "id"), f"{scratch}/again")
            again = load_keys(self.spark, f"{scratch}/again")
            earlier = self.load("rides", _months(again)).join(again.select("id"), same, "left_semi")
            candidates = earlier.drop(MONTH).withColumn("is_new", F.lit(False)).unionByName(candidates)
        chosen = staging.keep_preferred_copies(candidates).where("is_new").drop("is_new")
        save_table(chosen.withColumn(MONTH, _month(parse_timestamp(F.col("started_at")))), f"{scratch}/chosen")
        rides = load_table(self.spark, f"{scratch}/chosen")
        months = _months(rides)
        if held:
            save_table(rides.select("ride_id").join(again, same).select("id", MONTH), f"{scratch}/replaced")
            replaced = load_keys(self.spark, f"{scratch}/replaced")
            months |= _months(replaced)
        if months & self.places["rides"].keys():
            kept = self.load("rides", months).join(replaced.select("id"), same, "left_anti")
            self._replace("rides", kept.unionByName(rides), months, run)
        else:
            self._place("rides", f"{scratch}/chosen", months)
        self._replace("ride_ids", self.load("rides", months).select("ride_id", MONTH), months, run)

        save_table(staged_legacy.withColumn(MONTH, _month(F.col("started_at"))), f"{scratch}/new_legacy")
        legacy = load_table(self.spark, f"{scratch}/new_legacy")
        new_months = _months(legacy)
        if new_months & self.places["legacy"].keys():
            self._replace("legacy", self.load("legacy", new_months).unionByName(legacy), new_months, run)
        else:
            self._place("legacy", f"{scratch}/new_legacy", new_months)
        months |= new_months
        self._sum_up(self.trips(months).withColumn(MONTH, _month(F.col("started_at"))), months, run)
        return months

    def _sum_up(self, trips: DataFrame, months: set[str], run: str) -> None:
        """Store what adds up from the ``trips`` of ``months``."""
        self._replace("names", identity.sighting_summary(identity.trip_endpoints(trips, MONTH), MONTH), months, run)
        self._replace("days", trips.groupBy(MONTH, F.col("started_at").cast("date").alias("start_date"), "system").agg(
            F.count("*").alias("trips")), months, run)

    def finish(self, run: str, source: str | None = None) -> None:
        """Make the update of ``run`` the current one; ``source`` names what was taken in, see ``taken``."""
        rows = [(run, source, self.dimension, name, self.schemas[name].json(), month, path)
                for name in self.tables for month, path in (self.places[name] or {None: None}).items()]
        log = self.spark.createDataFrame(
            rows, "run string, source string, dimension string, name string, schema string, month string, path string")
        log.coalesce(1).write.mode("append").parquet(f"{self.folder}/updates")
        self.taken.add(source)


class StandingFact(StandingRides):
    """The trip fact in ``folder``, as of its latest finished update."""

    tables = (*StandingRides.tables, "positions", "keyed")

    def _sum_up(self, trips: DataFrame, months: set[str], run: str) -> None:
        super()._sum_up(trips, months, run)
        self._replace("positions", identity.position_counts(identity.trip_endpoints(trips, MONTH), MONTH), months, run)

    def dim_station(self) -> DataFrame:
        return load_table(self.spark, self.dimension)

    def fct_trips(self) -> DataFrame:
        """The whole fact, numbered by the present dimension."""
        return fact_ops.fact_of_versions(self.load("keyed"), self.dim_station())

    def add(self, legacy_rides: DataFrame, current_rides: DataFrame) -> dict[str, set[str]]:
        """Take in the rows of newly landed files; returns which months were staged and which keyed again.

        Each file may be added once, and whole, as legacy trip IDs count within a file. The result
        equals a full build over all rows added so far.
        """
        run = new_run_id()
        scratch = f"{self.folder}/{run}"
        months = self.take_in(staging.stage_legacy_trips(legacy_rides), current_rides, run)
        save_table(identity.profile_stations(self.load("names"), self.load("positions")), f"{scratch}/station_sources")
        old = self.dim_station() if self.dimension else None
        new = store_dimension(load_table(self.spark, f"{scratch}/station_sources"), scratch)
        self.dimension = f"{scratch}/dim_station"
        keyed = set(months)
        if old is not None:
            moved = changed_stretches(old, new)
            keyed |= _months(self.load("names").join(moved, "source_id").where(
                (F.col(MONTH) != UNDATED) & F.col(MONTH).between(F.col("from_month"), F.col("to_month"))))
        trips = fact_ops.with_versions(self.trips(keyed), new).withColumn(MONTH, _month(F.col("started_at")))
        self._replace("keyed", trips, keyed, run)
        self.finish(run)
        return {"staged": months, "keyed": keyed}


def valid_by_month(fact: DataFrame) -> DataFrame:
    """(month_start, trips): valid trips per month of their start."""
    return fact_ops.valid_trips(fact).groupBy(month_start(F.col("date_key")).alias("month_start")).agg(F.count("*").alias("trips"))


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """(month_start, trips_before, trips_after) for every month in either count."""
    sides = [side.withColumnRenamed("trips", name) for name, side in (("trips_before", before), ("trips_after", after))]
    return sides[0].join(sides[1], "month_start", "full").select(
        "month_start", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("trips_before", "trips_after"))).orderBy("month_start")


def upsert_fact_by_month(spark: SparkSession, legacy_rides: DataFrame, current_rides: DataFrame, folder: str) -> DataFrame:
    """A standing fact of all files but those of the latest file month, with that month added.

    Returns the merged fact table; it equals a full build over all rides.
    """
    month = F.lit(latest_file_month(legacy_rides, current_rides))
    latest = lambda rides: file_month_of(rides).eqNullSafe(month)
    standing = StandingFact(spark, folder)
    standing.add(legacy_rides.where(~latest(legacy_rides)), current_rides.where(~latest(current_rides)))
    standing.add(legacy_rides.where(latest(legacy_rides)), current_rides.where(latest(current_rides)))
    return standing.fct_trips()
