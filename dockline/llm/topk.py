"""Exact top-k inner products in three phases with one uniform threshold.

The dimensions are dealt to a few lists, so a score is the sum of one part per list. Rows
and queries meet in blocks that hold the parts of all lists, so pairs are weighed where they
lie and each block reports no more than k of them for a query.

1. Every list names its best rows for each query. The k-th best full score among them is a
   safe cutoff: the true k-th best is no lower.
2. A row that reaches the cutoff has a part of at least cutoff / lists in some list. Every
   list gives all entries from that uniform threshold on, and rows whose known parts plus
   the threshold for each missing one stay under the cutoff are dropped.
3. The missing parts of the remaining rows are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.storage import saved

#: Vector components in a block of rows or of queries, and scores that are worked out at one time.
_CELLS, _SCORES = 1 << 22, 1 << 20


def whole_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v): floor(256 * x) of every component; rows with a null id or vector, or with a null or
    non-finite component, are left out."""
    x = F.col(vector)
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return table.where(F.col(vec_id).isNotNull() & x.isNotNull() & fine).select(
        F.col(vec_id).cast("long").alias("id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * 256).cast("long")).alias("v"))


def _matrix(column: pa.ChunkedArray, wide: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    out = np.zeros((len(column), wide), np.int64)
    sizes = pc.list_value_length(column).to_numpy()
    out[np.arange(wide) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _parts(queries: pa.Table, rows: pa.Table, wide: int, lists: int) -> Iterator[tuple[slice, list[np.ndarray], np.ndarray]]:
    """Some queries at a time: their places, each list's parts of their scores with every row, and which rows are others."""
    q, v = _matrix(queries["v"], wide), _matrix(rows["v"], wide)
    most = wide * float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0))
    if most < 2**53:  # exact as floating-point numbers too, and much faster
        q, v = (x.astype(np.float32 if most < 2**24 else np.float64) for x in (q, v))
    own, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    cut, step = -(-wide // lists), max(1, _SCORES // max(1, len(v)))
    for at in range(0, len(q), step):
        some = slice(at, at + step)
        yield some, [q[some, d:d + cut] @ v[:, d:d + cut].T for d in range(0, wide, cut)], own[some, None] != ids


def _best(query: np.ndarray, row_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query; ties go to the smaller id."""
    order = np.lexsort((row_id, -score, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = 2) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` (id, v) with the highest inner product.

    ``queries`` has the same columns; a query never finds its own id. Ties go to the smaller id, and
    queries get fewer rows if there are fewer candidates. Vectors of different lengths are compared
    as if the shorter one went on with zeros. Of equal vectors only the k + 1 smallest ids can be
    found, so the rest is put aside at first.
    """
    same = Window.partitionBy("v").orderBy("id")
    rows = saved(vectors.withColumn("__n", F.row_number().over(same)).where(F.col("__n") <= k + 1).select("id", "v"))
    queries = saved(queries.select("id", "v"))

    def measured(df: DataFrame) -> tuple[int, int, int]:
        found = df.agg(F.count("*"), F.max(F.size("v")), F.max(F.greatest(F.array_max("v"), -1 - F.array_min("v")))).first()
        return found[0], found[1] or 1, found[2] or 0

    (size, wide, high), (asked, wide_too, high_too) = measured(rows), measured(queries)
    wide, high = max(wide, wide_too), max(high, high_too)
    lists = -(-wide // -(-wide // lists))  # no list is empty
    fits = _CELLS // wide or 1
    groups = -(-asked // fits) or 1
    # Queries are few, so they are sent to as many blocks as make them no more than the rows.
    blocks = max(-(-size // fits), min(size // max(asked, 1), -(-size // 1024)), 1)
    slim = F.col("v").cast(f"array<{'smallint' if high < 2**15 else 'int' if high < 2**31 else 'bigint'}>").alias("v")

    def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once for each block of the other side."""
        return (df.withColumn("v", slim).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    def met(aimed: DataFrame, fn: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        left, right = spread(aimed, "group", groups, "block", blocks), spread(rows, "block", blocks, "group", groups)
        return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(
            fn, "query_id long, id long, score long")

    def reported(q: pa.Table, r: pa.Table, found: list[tuple[np.ndarray, ...]]) -> pa.Table:
        """The ``k`` best of the (query place, row place, score) ``found`` for each query."""
        at, row, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
        ids = r["id"].to_numpy()[row]
        best = _best(at, ids, score, k)
        return pa.table({"query_id": q["id"].to_numpy()[at[best]], "id": ids[best], "score": score[best]})

    def named(q: pa.Table, r: pa.Table) -> pa.Table:
        found = []
        for some, parts, other in _parts(q, r, wide, lists) if q.num_rows and r.num_rows else ():
            chosen = np.zeros(other.shape, bool)
            n = min(k + 1, other.shape[1])  # one more, as the query itself may be among them
            for part in parts:
                np.put_along_axis(chosen, np.argpartition(part, -n, axis=1)[:, -n:], True, axis=1)
            at, row = np.nonzero(chosen & other)
            found.append((at + some.start, row, sum(p[at, row].astype(np.int64) for p in parts)))
        return reported(q, r, found)

    def reaching(q: pa.Table, r: pa.Table) -> pa.Table:
        found = []
        cutoff = np.array([-(1 << 62) if c is None else c for c in q["cutoff"].to_pylist()], np.int64)
        least = -(-cutoff // lists)
        for some, parts, other in _parts(q, r, wide, lists) if q.num_rows and r.num_rows else ():
            enters = np.zeros(other.shape, bool)
            for part in parts:
                enters |= part >= least[some, None].astype(part.dtype)
            at, row = np.nonzero(enters & other)
            entries = [p[at, row].astype(np.int64) for p in parts]
            at += some.start
            could = np.flatnonzero(sum(np.maximum(e, least[at]) for e in entries) >= cutoff[at])
            at, row, score = at[could], row[could], sum(e[could] for e in entries)
            whole = score >= cutoff[at]
            found.append((at[whole], row[whole], score[whole]))
        return reported(q, r, found)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    cutoff = saved(met(queries, named).withColumn("__n", F.row_number().over(order)).where(F.col("__n") == k)
                   .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")))
    return (met(queries.join(cutoff, "id", "left"), reaching).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
