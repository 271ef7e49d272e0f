"""Staged rides, daily trip counts and station profiles kept current from streamed ride files.

The current layout republishes rides, so the kept copy of a ride can change when a later file
arrives. Each micro-batch is taken into a standing set of staged trips, which compares new copies with
the ones kept so far and opens only the months they belong to. Counts and profiles are stored by month
and add up, so a replaced copy's share goes with its month's old part and no sighting is looked at again.

A batch is finished by one entry in the list of updates that names it. A batch that runs again
after a failure finds its name there, or starts over from the update before it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import identity, staging
from dockline.plans.incremental import StandingRides
from dockline.plans.warehouse import new_run_id


def stream_table(spark: SparkSession, raw_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a file stream: a folder of Parquet files, or a single file in ``raw_dir``."""
    path = f"{raw_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if single_file(spark, path):
        # a file stream reads folders: stream the input folder, restricted to this table's file
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(raw_dir)
    return reader.parquet(path)


def single_file(spark: SparkSession, path: str) -> str | None:
    """Identity (path, size, time of change) of a table stored as one file; None if it is a folder of files."""
    found = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .where(F.col("path").endswith("/" + path.rsplit("/", 1)[1]))
        .select("path", "length", "modificationTime").first()
    )
    return "|".join(map(str, found)) if found else None


def state_key(spark: SparkSession, raw_dir: str) -> str:
    """Name of the stream state that belongs to the ride tables of ``raw_dir``.

    A file stream reads each path once. New files in a table's folder continue the same state;
    a table that is one file can only be replaced, and a replaced file starts a new state.
    """
    files = [single_file(spark, f"{raw_dir.rstrip('/')}/{t}.parquet") or t for t in ("legacy_rides", "current_rides")]
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]


class RideStreams:
    """Streaming upkeep of staged rides and their derived counts under ``folder``."""

    def __init__(self, spark: SparkSession, raw_dir: str, folder: str, files_per_batch: int | None = None):
        self.spark, self.raw_dir, self.folder = spark, raw_dir, folder.rstrip("/")
        self.files_per_batch = files_per_batch
        self.rides = StandingRides.open(spark, f"{self.folder}/rides")
        self.nothing = {name: spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet").limit(0) for name in ("legacy_rides", "current_rides")}

    def _take_in(self, name: str, rows: DataFrame, batch_id: int) -> None:
        source = f"{name} {batch_id}"
        if source in self.rides.taken:
            return
        legacy, current = (rows if name == table else self.nothing[table] for table in ("legacy_rides", "current_rides"))
        run = new_run_id()
        # Legacy trip IDs count within a whole file, which a batch may not hold; no result here needs them.
        staged = staging.normalize_legacy(legacy.withColumn("trip_id", F.lit(None).cast("string")))
        self.rides.take_in(staged, current, run)
        self.rides.finish(run, source)

    def run(self) -> None:
        """Process everything available in both ride tables, then stop (restartable)."""
        for name in ("legacy_rides", "current_rides"):
            (stream_table(self.spark, self.raw_dir, name, self.files_per_batch).writeStream
             .foreachBatch(lambda rows, batch_id, name=name: self._take_in(name, rows, batch_id))
             .option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
             .trigger(availableNow=True).start().awaitTermination())

    def staged_current(self) -> DataFrame:
        """The preferred copy of every current ride."""
        return self.rides.current()

    def daily_counts(self) -> DataFrame:
        """Staged trips per start date and layout."""
        return self.rides.load("days").select("start_date", "system", "trips")

    def profiles(self) -> DataFrame:
        """Span, sightings and latest name of every station ID."""
        return identity.merge_summaries(self.rides.load("names"))
