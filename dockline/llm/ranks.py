"""Ranks within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 512


def with_rank(rows: DataFrame, keys: list[str], order: list[str], out: str = "rank") -> DataFrame:
    """Add ``out``: 0, 1, ... within each combination of ``keys`` (nulls are a value like any other).

    A group is split by a hash of ``order`` into up to 512 parts that are numbered on their own
    and put one after the other. The numbering depends on the rows alone if ``order`` tells them
    apart. ``rows`` is read twice and should be a stored table.
    """
    part = [*keys, "__salt"]
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy(*part).count().select(
        *(F.col(c).alias(f"__{i}") for i, c in enumerate(part)),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    numbered = salted.withColumn("__at", F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1)
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(part)))
    return numbered.join(sizes, same).select(*rows.columns, (F.col("__at") + F.col("__before")).alias(out))
