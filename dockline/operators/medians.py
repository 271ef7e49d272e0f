"""Exact interpolated medians from value histograms.

``median`` / ``percentile`` hold every value of a group in one aggregation
buffer, so a busy station or a year of trips becomes one huge buffer. The values
here are first counted per (group, value) with an ordinary map-side-combined
aggregate; the median is then read off the running counts of that much smaller
histogram. The result equals the interpolated median
``v[lo] + (v[hi] - v[lo]) * frac`` with ``pos = (n - 1) / 2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: list[str], value: Column, weight: Column | None = None) -> DataFrame:
    """Histogram ``(keys..., __v, __c)`` of the non-null values of ``value``."""
    w = F.lit(1).cast("long") if weight is None else weight
    return (
        df.select(*keys, value.alias("__v"), w.alias("__w"))
        .where(F.col("__v").isNotNull())
        .groupBy(*keys, "__v")
        .agg(F.sum("__w").alias("__c"))
    )


def median_from_counts(hist: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Interpolated median per ``keys`` of a histogram made by :func:`value_counts`.

    Groups without values do not appear.
    """
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("__n", F.sum("__c").over(by_key))
        .withColumn("__upto", F.sum("__c").over(running))
        .withColumn("__from", F.col("__upto") - F.col("__c"))
    )
    # zero-based positions of the two middle values
    lo = F.floor((F.col("__n") - 1) / 2)
    hi = F.ceil((F.col("__n") - 1) / 2)
    picked = ranked.select(
        *keys,
        "__n",
        F.when((F.col("__from") <= lo) & (lo < F.col("__upto")), F.col("__v")).alias("__lo"),
        F.when((F.col("__from") <= hi) & (hi < F.col("__upto")), F.col("__v")).alias("__hi"),
    ).where(F.col("__lo").isNotNull() | F.col("__hi").isNotNull())
    agg = picked.groupBy(*keys).agg(
        F.max("__lo").alias("__lo"), F.max("__hi").alias("__hi"), F.max("__n").alias("__n")
    )
    frac = ((F.col("__n") - 1) / 2) - F.floor((F.col("__n") - 1) / 2)
    return agg.select(
        *keys, (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * frac).alias(out)
    )


def exact_median(df: DataFrame, keys: list[str], value: Column, out: str) -> DataFrame:
    """Interpolated median of ``value`` per ``keys`` (null values skipped)."""
    return median_from_counts(value_counts(df, keys, value), keys, out)
