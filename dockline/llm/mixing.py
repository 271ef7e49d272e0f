"""Mix sources to target weights by entropy balancing.

Every document starts with rate 1. Among all rates that give each source its target number
of words, those closest to the start in relative entropy are exponential in the document's
size: exp(t * size), with one multiplier t per source, and at most the repeat limit. Newton
steps on the dual find all multipliers at once. They need only the number of documents per
source and size, which Spark sums up beforehand. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.ranks import with_rank
from dockline.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
_CLOSE = 1e-4
_STEPS_A_ROUND, _ROUNDS = 4, 20


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """(source, source_size, target) for the ``sizes`` (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn and share the total size.
    No target exceeds ``limit`` times its source; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")).cast("double")
    # In order of size per weight, a prefix of the sources is at its limit and the rest share what is left.
    by = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onwards = by.rowsBetween(Window.unboundedPreceding, -1), by.rowsBetween(0, Window.unboundedFollowing)
    all_ = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sources.withColumn("weight", weight)
            .withColumn("full_at", limit * F.col("source_size") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(all_)
                                  - F.coalesce(limit * F.sum("source_size").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(all_)["level"])
            .select("source", "source_size",
                    F.least(limit * F.col("source_size"),
                            F.coalesce(F.col("weight") * F.col("level"), limit * F.col("source_size"))).alias("target")))


def _newton(classes: DataFrame, state: DataFrame, limit: int) -> DataFrame:
    """One step for every source: compare the words at the multiplier ``t`` with the target."""
    power = F.exp(F.least(F.col("t") * F.col("size") / F.col("scale"), F.lit(50.0)))
    rate = F.least(power, F.lit(float(limit)))
    words = F.col("n") * F.col("size") * rate
    slope = F.when(power < limit, words * F.col("size") / F.col("scale")).otherwise(0.0)
    got = (classes.join(state.select(F.col("source").alias("of"), "t", "scale"), F.col("source").eqNullSafe(F.col("of")))
           .groupBy("source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
           .withColumnRenamed("source", "of"))
    moved = F.col("t") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
    return (state.drop("words").join(got, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("low", F.when(F.col("words") < F.col("target"), F.col("t")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("words") >= F.col("target"), F.col("t")).otherwise(F.col("high")))
            .withColumn("t", F.when(F.abs(F.col("words") / F.col("target") - 1) < _CLOSE, F.col("t"))
                        .when((F.col("slope") > 0) & (F.col("words") > 0) & moved.between(F.col("low"), F.col("high")), moved)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", "scale", "low", "high", "t", "words"))


def document_rates(classes: DataFrame, targets: DataFrame, limit: int = 3) -> DataFrame:
    """(source, size, n, target, rate) for the ``classes`` (source, size, n) of documents."""
    state = saved(targets.where("target > 0").select(
        "source", "target", "source_size").join(
        classes.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
        .withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "target", "scale", F.lit(-1e4).alias("low"), F.lit(1e5).alias("high"),
                F.when(F.col("target") >= limit * F.col("source_size") * (1 - 1e-9), 1e5).otherwise(0.0).alias("t"),
                F.lit(0.0).alias("words")))
    for _ in range(_ROUNDS):
        for _ in range(_STEPS_A_ROUND):
            state = _newton(classes, state, limit)
        state = saved(state)
        if state.where(F.abs(F.col("words") / F.col("target") - 1) >= _CLOSE).isEmpty():
            break
    solved = state.select(F.col("source").alias("of"), "target", "scale", "t")
    rate = F.least(F.exp(F.least(F.col("t") * F.col("size") / F.col("scale"), F.lit(50.0))), F.lit(float(limit)))
    return (classes.join(solved, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "size", "n", F.coalesce("target", F.lit(0.0)).alias("target"),
                    F.coalesce(rate, F.lit(0.0)).alias("rate")))


def whole_copies(rates: DataFrame, limit: int = 3) -> DataFrame:
    """(source, size, n, copies): whole copies for each class of ``rates``, near each source's target.

    Copies follow the running sum of rates from the largest size down, which leaves a source off
    by less than its largest document. Then the one copy that closes the gap best is added or
    removed, a few times over.
    """
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    total = F.sum(F.col("n") * F.col("rate")).over(down)
    copies = rates.withColumn("upto", F.floor(total + 0.5)).withColumn(
        "copies", F.least(F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0)), limit * F.col("n"))).drop("upto")
    whole = Window.partitionBy("source")
    for _ in range(4):
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)
        able = F.when(F.col("gap") > 0, F.col("copies") < limit * F.col("n")).otherwise(F.col("copies") > 0)
        left = F.when(able & (F.col("size") > 0), F.abs(F.abs("gap") - F.col("size")))
        copies = (copies.withColumn("gap", gap).withColumn("left", left)
                  .withColumn("best", F.min(F.struct(F.coalesce("left", F.lit(1e300)), "size")).over(whole))
                  .withColumn("copies", F.when((F.col("best.size") == F.col("size")) & (F.col("left") < F.abs("gap")),
                                               F.col("copies") + F.signum("gap").cast("long")).otherwise(F.col("copies")))
                  .drop("gap", "left", "best"))
    return copies.select("source", "size", "n", "copies")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: int = 3, doc_id: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """(doc_id, size, source_size, target, copies) for each row of ``docs``.

    ``size`` is the number of words; null texts and texts without words have size 0 and one copy.
    A null source is a source of its own. Within a source and size, a hash of ``doc_id`` decides
    who gets the odd copies, so reruns agree; repeated rows count as documents of their own.
    """
    sizes = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")))
    classes = saved(sizes.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = saved(source_targets(sizes, weights, limit))
    copies = saved(whole_copies(document_rates(classes, targets, limit), limit))
    named = lambda df: df.withColumnRenamed("source", "of").withColumnRenamed("size", "at")
    return (with_rank(sizes, ["source", "size"], ["doc_id"])
            .join(named(copies), F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("at"))).drop("of", "at")
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                    F.when(F.col("size") == 0, 1).otherwise(
                        F.floor(F.col("copies") / F.col("n")) + (F.col("rank") < F.col("copies") % F.col("n")).cast("long"))
                    .cast("long").alias("copies")))
