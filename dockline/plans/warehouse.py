"""The warehouse build: raw inputs to six stored models, rebuilt in full.

Every report reads the stored models, so the expensive steps (staging with its
shuffles, station identity, the trip fact) run once per input and build. Each
build writes its models as Parquet into a folder of its own under the
session's shared checkpoint folder and then appends one row to a build log.
The current build for an input is the newest logged build whose fingerprint
(input files and library code) matches, so a rebuild replaces the tables
readers see without deleting an earlier build's files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import fact as fact_ops
from dockline.operators import identity, staging, weather
from dockline.session import work_folder
from dockline.sources import load_table, read_raw, save_table

# Stored models in build order.
MODELS = ("stg_trips", "stg_weather", "station_sources", "dim_station", "dim_date", "fct_trips")
# Kept beside the models: intermediate results of the identity step, and the counts that reports share.
PARTS = ("station_links", "station_chains", "trip_counts")
TRIP_INPUTS = ("legacy_rides", "current_rides", "weather_payloads")
BUILD_LOG_SCHEMA = "build_id string, fingerprint string, finished_at timestamp"


def _code_version() -> str:
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for p in sorted(root.rglob("*.py")) + sorted(root.rglob("*.sql")):
        digest.update(p.relative_to(root).as_posix().encode())
        digest.update(p.read_bytes())
    return digest.hexdigest()[:16]


CODE_VERSION = _code_version()
_CURRENT: dict[str, tuple[str, str]] = {}


def new_run_id() -> str:
    """A unique, time-ordered name for one run's output folder."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    """The star schema built from one raw input folder."""

    def __init__(self, spark: SparkSession, raw_dir: str, folder: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.folder = (folder or work_folder(spark, raw_dir)).rstrip("/")
        self._build_dir: str | None = None

    # ---- locations -------------------------------------------------------
    @property
    def build_dir(self) -> str:
        if self._build_dir is None:
            self.ensure_built()
        return self._build_dir

    def path(self, name: str) -> str:
        return f"{self.build_dir}/tables/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.build_dir}/reports/{name}.csv"

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name)

    # ---- reuse -----------------------------------------------------------
    def fingerprint(self) -> str:
        """Identity of the inputs (file paths, sizes, modification times) and of the code.

        Only file listings are read, never file contents.
        """
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load([f"{self.raw_dir}/{name}.parquet" for name in TRIP_INPUTS])
            .select("path", "length", "modificationTime")
            .collect()
        )
        parts = [CODE_VERSION] + sorted(f"{r.path}|{r.length}|{r.modificationTime}" for r in listing)
        return hashlib.sha1("\n".join(parts).encode()).hexdigest()

    def _logged_build(self, fp: str) -> str | None:
        try:
            log = self.spark.read.parquet(f"{self.folder}/_builds")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no build has finished in this folder yet
        row = log.where(F.col("fingerprint") == fp).agg(F.max_by("build_id", "finished_at")).first()
        return row[0] if row else None

    def ensure_built(self) -> None:
        """Use the newest finished build of these inputs and this code, or build one.

        The input files are listed on every call, so a changed input is never answered from
        an old build.
        """
        fp = self.fingerprint()
        known, build_id = _CURRENT.get(self.folder, (None, None))
        if known != fp:
            build_id = self._logged_build(fp)
        if build_id is None:
            self.build(fp)
            return
        self._build_dir = f"{self.folder}/builds/{build_id}"
        _CURRENT[self.folder] = (fp, build_id)

    # ---- build -------------------------------------------------------------
    def build(self, fp: str | None = None, count: bool = False) -> dict[str, int]:
        """Build every model in order into a new build folder, then log it as current.

        With ``count``, returns each model's row count (read from the stored tables).
        """
        fp = fp or self.fingerprint()
        spark = self.spark
        build_id = new_run_id()
        self._build_dir = f"{self.folder}/builds/{build_id}"
        p = self.path

        # independent first steps run as concurrent jobs, so small stages share the cores
        def legacy() -> None:
            staged = staging.stage_legacy_trips(self.raw("legacy_rides"))
            save_table(staged.drop("system"), f"{p('stg_trips')}/system=legacy")

        def current() -> None:
            staged = staging.stage_current_trips(self.raw("current_rides"))
            save_table(staged.drop("system"), f"{p('stg_trips')}/system=current")

        def calendar() -> None:
            landed = weather.land_weather(self.raw("weather_payloads"))
            save_table(weather.stg_weather(landed), p("stg_weather"))
            save_table(weather.dim_date(spark, load_table(spark, p("stg_weather"))), p("dim_date"))

        with ThreadPoolExecutor(max_workers=3) as pool:
            for done in [pool.submit(legacy), pool.submit(current), pool.submit(calendar)]:
                done.result()
        stg = self.table("stg_trips")
        save_table(identity.station_sources(identity.trip_endpoints(stg)), p("station_sources"))
        sources = load_table(spark, p("station_sources"))
        placeable = identity.placeable_stations(sources)
        save_table(identity.station_links(identity.succession_candidates(placeable)), p("station_links"))
        links = load_table(spark, p("station_links"))
        save_table(identity.station_chains(placeable, links), p("station_chains"))
        chains = load_table(spark, p("station_chains"))
        save_table(identity.dim_station(chains, sources, links), p("dim_station"))
        dim = load_table(spark, p("dim_station"))
        # files sorted by start date keep row-group statistics tight, so date-bounded reports skip row groups
        save_table(fact_ops.fct_trips(stg, dim).sortWithinPartitions("date_key"), p("fct_trips"))
        save_table(fact_ops.trip_counts(load_table(spark, p("fct_trips"))), p("trip_counts"))
        counts = {name: self.table(name).count() for name in MODELS} if count else {}
        finished = spark.createDataFrame(
            [(build_id, fp, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], BUILD_LOG_SCHEMA
        )
        finished.coalesce(1).write.mode("append").parquet(f"{self.folder}/_builds")
        _CURRENT[self.folder] = (fp, build_id)
        return counts

    # ---- access ------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A stored model or part of the current build, building first if needed."""
        if name not in MODELS + PARTS:
            raise ValueError(f"unknown warehouse table {name!r}")
        table = load_table(self.spark, self.path(name))
        if name == "stg_trips":
            # stored in one folder per layout; the layout comes back as the partition column
            return table.select(*staging.STAGED_COLUMNS)
        return table

    def stg_trips(self) -> DataFrame:
        return self.table("stg_trips")

    def stg_weather(self) -> DataFrame:
        return self.table("stg_weather")

    def station_sources(self) -> DataFrame:
        return self.table("station_sources")

    def dim_station(self) -> DataFrame:
        return self.table("dim_station")

    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    def fct_trips(self) -> DataFrame:
        return self.table("fct_trips")

    def trip_counts(self) -> DataFrame:
        return self.table("trip_counts")

    def station_links(self) -> DataFrame:
        return self.table("station_links")

    def station_chains(self) -> DataFrame:
        return self.table("station_chains")
