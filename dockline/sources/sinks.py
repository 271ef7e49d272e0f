"""Built tables are Parquet folders; reports are single CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys that every executor can hold for a join: some 50 MB as text.
FEW = 500_000


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a new Parquet table at ``path``; fails if the path already holds one.

    Jobs write every table into a folder of their own run, so nothing written
    by an earlier run is ever replaced or deleted.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_keys(spark: SparkSession, path: str) -> DataFrame:
    """A stored list of keys to join with. Up to ``FEW`` are sent to the other side's rows, whatever limit the session has for that."""
    keys = load_table(spark, path)
    return F.broadcast(keys) if keys.count() <= FEW else keys


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header, rows in the report's order.

    Only for reports of bounded size: coalescing to one partition concatenates
    the sorted partitions in order, so the file keeps the report's ordering.
    Null is written as an empty field. Fails if ``path`` exists.
    """
    spark = df.sparkSession
    folder = f"{path}.{uuid.uuid4().hex}"
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    # Spark writes a folder; its one file becomes the report.
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(folder), hadoop.Path(path)
    store = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(target):
        raise FileExistsError(path)
    part = next(f.getPath() for f in store.listStatus(source) if f.getPath().getName().startswith("part-"))
    store.rename(part, target)
    store.delete(source, True)
