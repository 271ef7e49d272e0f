"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.session import shared_folder


def in_portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes from texts at one time stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names in any case, which the caller needs for its own."""
    taken = {name.lower() for name in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new shared table and read it back.

    Later steps then start from files, which a lost executor does not take along, and
    the planner knows the table's real size.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
