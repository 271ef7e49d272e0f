"""A Merkle tree over a dataset: one root names all rows, and each row carries the proof that it belongs.

Every source is a tree of its own, so a changed source changes one subtree, and the sources'
roots form the tree on top. Each run of three neighbours becomes their parent.

A node stands on the row of its first leaf. Parents come from lead columns at a fixed offset
(1, 3, 9, ... rows), siblings from lag and lead, masked by the node's slot in its run, and the
other leaves below read them off the last node row before them. Seven levels share one shuffle,
by blocks of 3^7 rows, so the largest source is spread like any other; the blocks' top nodes are
the rows of the next seven levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.storage import saved
from dockline.operators.numbering import number_within
from dockline.session import shared_folder

WIDTH, LEVELS = 3, 7
BLOCK = WIDTH**LEVELS
_SIDES = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 length, a colon and the value; a null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's ``leaf`` digest and its stored ``proof``."""
    return F.aggregate(proof, leaf, lambda below, side: F.sha2(F.concat(side["left"], below, side["right"]), 256))


def _levels(nodes: DataFrame) -> DataFrame:
    """Add ``block``, the ``path`` of siblings inside it and, on its first row, its top ``node``.

    ``nodes`` (tree, at, digest) are numbered from 0 in each tree. A tree stops at the level
    that has one node left; in the first block that shows in its number of rows.
    """
    here = Window.partitionBy("tree", "block")
    order, so_far = here.orderBy("at"), here.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = (nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("size", F.count("*").over(here))
            .withColumn("node", F.col("digest")).withColumn("path", F.array().cast(_SIDES)))
    for level in range(LEVELS):
        step = WIDTH**level
        near = {k: F.coalesce((F.lag if k < 0 else F.lead)("node", abs(k) * step).over(order), F.lit("")) for k in (-2, -1, 1, 2)}
        slot = F.floor(F.col("at") / step) % WIDTH
        left = F.when(slot == 1, near[-1]).when(slot == 2, F.concat(near[-2], near[-1])).otherwise("")
        right = F.when(slot == 0, F.concat(near[1], near[2])).when(slot == 1, near[1]).otherwise("")
        open_ = (F.col("block") > 0) | (F.col("size") > step)
        rows = rows.withColumn("sides", F.when(open_ & (F.col("at") % step == 0), F.struct(left.alias("left"), right.alias("right"))))
        rows = (rows.withColumn("node", F.when(F.col("at") % (WIDTH * step) == 0, F.when(
                    open_, F.sha2(F.concat("node", "sides.right"), 256)).otherwise(F.col("node"))))
                .withColumn("sides", F.last("sides", ignorenulls=True).over(so_far))
                .withColumn("path", F.when(F.col("sides").isNull(), F.col("path")).otherwise(F.array_append("path", F.col("sides")))))
    return rows.drop("sides", "size")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of every tree, lowest first, and each tree's root as (tree, digest)."""
    tiers = []
    while True:
        tiers.append(_levels(nodes))
        nodes = saved(tiers[-1].where(F.col("at") % BLOCK == 0).select("tree", F.col("block").alias("at"), F.col("node").alias("digest")))
        if not nodes.where("at > 0").head(1):
            return tiers, nodes.select("tree", "digest")


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest rows with their whole path; ``above`` (tree, at, over, up) holds what lies over each root."""
    for rows in reversed(tiers):
        joined = rows.join(above.withColumnRenamed("at", "block"), ["tree", "block"])
        above = joined.withColumn("over", F.concat("path", "over")).drop("block", "node", "path")
    return above


def merkle_manifest(leaves: DataFrame, leaf: str = "leaf", order: str = "doc_id", source: str = "source") -> DataFrame:
    """Add ``subroot`` (of the row's source), ``root`` and ``proof`` to each row of ``leaves``.

    Rows of a source are ordered by ``order``, null first, then by ``leaf``; sources by their
    bytes, null first. A last run of fewer than three is hashed too, while its level has other
    nodes. ``proof`` lists, from the leaf up, what stands left and right of the row's ancestor
    in each run; see ``folded_root``. Repeated rows are leaves of their own. An empty table has no
    root. Other columns pass through, but for those named like a result; leave long texts out.
    """
    shared_folder(leaves.sparkSession)
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    # Names of sources get a mark in front, so that null (no mark) stays apart and first.
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
                         F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    numbered = number_within(rows, "tree", [F.col("key").asc_nulls_first(), F.col("digest")], "at").withColumn("at", F.col("at") - 1)
    tiers, subroots = _climb(numbered.drop("key"))
    sources = number_within(subroots.select(F.lit("").alias("all"), "tree", "digest"), "all", [F.col("tree")], "at")
    over, root = _climb(sources.select(F.col("all").alias("tree"), F.col("at") - 1, "digest", F.col("tree").alias("name"))
                        .toDF("tree", "at", "digest", "name"))
    top = root.select("tree", F.lit(0).cast("long").alias("at"), F.array().cast(_SIDES).alias("over"),
                      F.struct(F.lit("").alias("subroot"), F.col("digest").alias("root")).alias("up"))
    by_source = _descend(over, top).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "over",
        F.struct(F.col("digest").alias("subroot"), F.col("up.root").alias("root")).alias("up"))
    return _descend(tiers, saved(by_source)).select("row.*", "up.subroot", "up.root", F.col("over").alias("proof"))
