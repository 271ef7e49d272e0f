"""Row numbers within large groups without funnelling a group through one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row of a
group to a single task; a monthly trip file can be a large share of all rows.
Here each group is cut into stretches that follow each other in the order. A small
table of their row counts gives the number at which each stretch starts.

Where the order begins with a text or time, its start (say, the hour) makes good
stretches, and :func:`number_by_stretch` needs nothing but counts. For any other order,
:func:`number_within` lets Spark sort the rows into ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_POS = "__pos"


def number_by_stretch(df: DataFrame, group: str, stretch: Column, order: list[Column], out: str = "row_no") -> DataFrame:
    """Add ``out``: 1, 2, ... within each value of ``group`` in the given order.

    ``stretch`` must never fall as the order goes on (null last), so that its values cut a group
    into stretches, each of which one task can sort. Only ``group`` and ``stretch`` are read to count
    them. ``order`` should be total up to rows that are identical in every column.
    """
    # Structs are equal where both have a null, so rows meet their count by the key they are sorted by, in one shuffle.
    cut = df.withColumn("__key", F.struct(F.col(group).alias("of"), stretch.alias("at")))
    earlier = Window.partitionBy("__key.of").orderBy(F.col("__key.at").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("__key").count().select("__key", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    return (cut.withColumn("__no", F.row_number().over(Window.partitionBy("__key").orderBy(*order))).join(starts, "__key")
            .select(*df.columns, (F.col("__before") + F.col("__no")).alias(out)))


def number_within(df: DataFrame, group: str, order: list[Column], out: str = "row_no") -> DataFrame:
    """Add ``out``: 1, 2, ... within each value of ``group`` in the given order.

    ``order`` should be total up to rows that are identical in every column, so
    the numbering is reproducible. The sorted, tagged rows are checkpointed to
    reliable storage so that a lost executor cannot renumber them.
    """
    tagged = (
        df.orderBy(F.col(group).asc_nulls_last(), *order)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id = partition index << 33 | position in partition
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
        .checkpoint(eager=True)
    )
    runs = tagged.groupBy(F.col(_PART).alias("__rpart"), F.col(group).alias("__rgroup")).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    before = Window.partitionBy("__rgroup").orderBy("__rpart").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    joined = tagged.join(
        runs, (F.col(_PART) == F.col("__rpart")) & F.col(group).eqNullSafe(F.col("__rgroup")), "inner"
    )
    return joined.select(
        *df.columns, (F.col("__offset") + F.col(_POS) - F.col("__first") + 1).alias(out)
    )
