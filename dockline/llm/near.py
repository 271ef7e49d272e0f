"""Groups of near-duplicate documents, by MinHash with tensored banding.

A table key needs several hashes to be selective, and many tables are needed to miss
nothing. Instead of hashing anew for every table, two small collections of half-keys are
made per document and every pair (one of each collection) is a table key: 16 x 16 = 256
tables of six hashes each for the price of 96 hashes instead of 1,536.

Two documents at the 0.8 limit share a half-key of three hashes with probability 0.51 per
slot, so they miss all tables with probability 2e-5; unrelated documents hardly ever meet.

Documents with the same shingle set count once. Each document is compared with the
smallest member of each of its buckets, on full sets. Where such a comparison
fails, however clearly, the bucket's documents are also compared with each other: first by
sketches, each with all that share the first places of one of many orders, then those that look alike on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm import chunks as ch
from dockline.llm.components import components
from dockline.llm.storage import in_portions, saved

SLOTS, HASHES = 16, 3
_RNG = np.random.default_rng(7)
_ODD = _RNG.integers(0, 1 << 63, 2 * SLOTS * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_XOR = _RNG.integers(0, 1 << 63, 2 * SLOTS * HASHES, dtype=np.uint64)
#: MinHashes of a sketch (two bits of each are kept), orders of them whose first seven, as whole bytes, bring sketches
#: together, and sketches in one part of those that an order brings together.
PLACES, ORDERS, HEAD, PART = 2048, 64, 7, 1024
_PLACE_ODD = _RNG.integers(0, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_XOR = _RNG.integers(0, 1 << 63, PLACES, dtype=np.uint64)
_HEADS = np.array([_RNG.permutation(PLACES)[:HEAD] for _ in range(ORDERS)])


def shingles(text: bytes | None, size: int = 2) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row; a shorter text is one shingle, an empty one none."""
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64)
    if not len(names):
        return names
    made = names[: max(1, len(names) - size + 1)]
    for k in range(1, min(size, len(names))):
        made = ch.mix(made, names[k:k + len(made)])
    return np.unique(made)


def _half_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 2 * SLOTS half-keys for each non-empty set."""
    start = np.cumsum([0] + [len(s) for s in sets[:-1]])
    joined = np.concatenate(sets)
    out = np.empty((len(sets), 2 * SLOTS), np.uint64)
    with np.errstate(over="ignore"):
        for slot in range(2 * SLOTS):
            key = np.full(len(sets), slot, np.uint64)
            for k in range(slot * HASHES, (slot + 1) * HASHES):
                key = ch.mix(key, np.minimum.reduceat((joined ^ _XOR[k]) * _ODD[k], start))
            out[:, slot] = key
    return out


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in in_portions(batches):
        sets = [shingles(t, size) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        full = [i for i, s in enumerate(sets) if len(s)]
        halves: list[bytes | None] = [None] * len(sets)
        if full:
            for i, keys in zip(full, _half_keys([sets[i] for i in full]), strict=True):
                halves[i] = keys.tobytes()
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array(halves, pa.binary())], ["id", "n_shingles", "digest", "halves"])


def _with_digest(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in in_portions(batches):
        digests = [xxhash.xxh3_128_digest(shingles(t, size).tobytes()) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield batch.append_column("digest", pa.array(digests, pa.binary()))


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in in_portions(batches):
        made = [shingles(t, size).view(np.int64) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.list_(pa.int64()))], ["id", "words"])


def _table_keys(halves: pa.ChunkedArray) -> np.ndarray:
    h = np.frombuffer(b"".join(halves.to_pylist()), np.uint64).reshape(-1, 2 * SLOTS)
    return ch.mix(h[:, :SLOTS, None], h[:, None, SLOTS:]).reshape(len(h), -1)


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """(key, id) for every table key that at least two of the ``sets`` (id, halves) have."""
    n = max(64, -(-sets.count() // 4000))
    parts = sets.withColumn(ch.CHUNK, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        found, count = np.unique(_table_keys(table["halves"]), return_counts=True)
        return ch.ask(table[ch.CHUNK][0].as_py(), 1, found, count > 1, n)

    def tell(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys = _table_keys(table["halves"])
        found, at = np.unique(keys, return_inverse=True)
        row, col = np.nonzero(ch.shared_keys(replies, 1, found, n)[at.reshape(keys.shape)])
        return pa.table({"key": keys[row, col].view(np.int64), "id": table["id"].to_numpy()[row]})

    return ch.with_answers(parts, ch.answers(ch.per_chunk(parts, ask, ch.ASK_SCHEMA)), tell, "key long, id long")


def _compared(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """(a, b, inter, total) of the full shingle sets of each pair of documents."""
    wanted = saved(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    sets = saved(docs.join(wanted, "id", "left_semi").select("id", "text")
                 .mapInArrow(lambda b: _sets(b, size), "id long, words array<long>").dropDuplicates(["id"]))
    left, right = (sets.select(F.col("id").alias(x), F.col("words").alias(f"w{x}")) for x in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("inter", F.size(F.array_intersect("wa", "wb")).cast("long"))
            .select("a", "b", "inter", (F.size("wa") + F.size("wb") - F.col("inter")).alias("total")))


def _named(groups: DataFrame, side: str) -> DataFrame:
    return groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Two bits of each of PLACES MinHashes, and the bytes that place the document in each order.

    Equal pairs of bits estimate how alike two documents are. Many short hashes tell more than few long ones.
    """
    for batch in in_portions(batches):
        sets = [shingles(t, size) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        start = np.cumsum([0] + [len(s) for s in sets[:-1]])
        joined = np.concatenate(sets)
        out = np.empty((len(sets), PLACES), np.uint8)
        with np.errstate(over="ignore"):
            for k in range(PLACES):
                out[:, k] = np.minimum.reduceat((joined ^ _PLACE_XOR[k]) * _PLACE_ODD[k], start) >> np.uint64(24)
        two = out & 3
        packed = two[:, ::4] | two[:, 1::4] << 2 | two[:, 2::4] << 4 | two[:, 3::4] << 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s.tobytes() for s in packed], pa.binary()),
             pa.array([h.tobytes() for h in out[:, _HEADS]], pa.binary())], ["id", "sketch", "heads"])


def _cells(heads: DataFrame) -> DataFrame:
    """(id, cell, order, side) so that any two of ``heads`` (id, group, heads) that share a head in some order share a cell.

    Those with one head are dealt to parts, and every two parts are a cell, so cells are small
    however many documents share a head. Two of one part meet in the one cell where their side is
    odd. Heads of a single group are left out.
    """
    each = heads.select("id", "group", F.posexplode(F.expr(
        f"transform(sequence(0, {ORDERS - 1}), k -> substring(heads, k * {HEAD} + 1, {HEAD}))")).alias("order", "head"))
    shared = (each.groupBy("order", "head").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
              .where("low <> high").select("order", "head", F.ceil(F.col("n") / PART).alias("parts")))
    return (each.join(shared, ["order", "head"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
            .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("parts = 1 OR part <> other")
            .select("id", F.xxhash64("order", "head", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                    F.col("order").cast("long"), F.expr("2 * part + IF(other = (part + 1) % parts, 1, 0)").cast("long").alias("side")))


def _in_cells(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """(a, b) of different groups that share a cell and ``least`` places; rows come sorted by cell.

    A pair is reported in the first order in which its heads are equal.
    """
    ids, group, cell, order, side = (np.empty(0, np.int64) for _ in range(5))
    heads = np.empty((0, ORDERS, HEAD), np.uint8)
    sketch = np.empty((0, PLACES // 32), np.uint64)
    one_of_two = np.uint64(0x5555555555555555)
    for batch in in_portions(batches, 4096):
        old = len(ids)
        ids, group, cell, order, side = (
            np.r_[x, batch.column(i).to_numpy()] for i, x in enumerate((ids, group, cell, order, side)))
        sketch = np.r_[sketch, np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint64).reshape(-1, PLACES // 32)]
        heads = np.r_[heads, np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint8).reshape(-1, ORDERS, HEAD)]
        found = [np.empty((2, 0), np.int64)]
        for step in range(1, len(ids)):
            begin = max(0, old - step)
            at = begin + np.flatnonzero(cell[begin:-step] == cell[begin + step:])
            if not len(at):
                break
            at = at[(group[at] != group[at + step]) & ((side[at] != side[at + step]) | (side[at] % 2 == 1))]
            other = sketch[at] ^ sketch[at + step]
            differ = np.bitwise_count((other | other >> np.uint64(1)) & one_of_two).sum(1, dtype=np.int64)
            at = at[PLACES - differ >= least]
            at = at[(heads[at] == heads[at + step]).all(2).argmax(1) == order[at]]
            found.append(np.sort([ids[at], ids[at + step]], axis=0))
        b, a = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        last = cell == cell[-1:]
        ids, group, cell, order, side, sketch, heads = (x[last] for x in (ids, group, cell, order, side, sketch, heads))


def _look_alikes(docs: DataFrame, ids: DataFrame, groups: DataFrame, percent: int, size: int) -> DataFrame:
    """(a, b) of different groups among ``ids`` whose sketches are about ``percent`` % alike or more.

    The more alike two documents are, the more first places they share in some order. All that
    share them are compared, so work grows with the square of a family of texts that are nearly
    alike enough, in cells of bounded size.
    """
    sketches = saved(docs.join(ids, "id", "left_semi").select("id", "text").mapInArrow(
        lambda b: _sketches(b, size), "id long, sketch binary, heads binary").dropDuplicates(["id"]))
    rows = sketches.join(_named(groups, "id").withColumnRenamed("group_id", "group"), "id", "left").withColumn(
        "group", F.coalesce("group", "id"))
    # A quarter of the other places are equal by chance. 3.5 standard deviations below the expected number:
    share = percent / 100 + (1 - percent / 100) / 4
    least = PLACES * share - 3.5 * (PLACES * share * (1 - share)) ** 0.5
    return (rows.join(_cells(rows.select("id", "group", "heads")), "id")
            .select("id", "group", "cell", "order", "side", "sketch", "heads")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda b: _in_cells(b, least), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    Texts are split at ASCII white space after lower-casing A-Z. Documents whose sets of
    ``size``-word shingles have an intersection of at least ``percent`` % of their union are
    linked; ``component_id`` is the smallest id reachable over links, and that document is
    ``kept``. A shorter text is one shingle. Null and empty texts have no shingles and stay on
    their own, as do rows with a null id, whose component is null and which are kept. Repeated
    rows are linked copies of one document: all rows with the smallest id are kept. Of several texts
    under one id, one stands for it (that with the smallest digest of its shingles); the others are
    linked with nothing.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = saved(docs.mapInArrow(lambda b: _signatures(b, size),
                                 "id long, n_shingles long, digest binary, halves binary"))
    # Texts are looked up by id later on, so rows without words and all but one text of an id take no part.
    docs = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    several = saved(rows.where("id IS NOT NULL").groupBy("id").agg(F.min("digest").alias("chosen"), F.max("digest").alias("last"))
                    .where("chosen <> last").drop("last"))
    if several.head(1):
        rows = saved(rows.join(several, "id", "left").withColumn("digest", F.expr("IF(digest <> chosen, NULL, digest)")).drop("chosen"))
        one = (docs.join(several, "id").select("id", "text").mapInArrow(lambda b: _with_digest(b, size), "id long, text string, digest binary")
               .join(several, "id").where("digest = chosen").dropDuplicates(["id"]).select("id", "text"))
        docs = docs.join(several, "id", "left_anti").union(one)
    sets = saved(rows.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
                 .agg(F.min("id").alias("id"), F.first("halves").alias("halves")))
    buckets = saved(_shared_buckets(sets.select("id", "halves")))
    first = buckets.groupBy("key").agg(F.min("id").alias("b"))
    tried = saved(_compared(buckets.withColumnRenamed("id", "a").join(first, "key").where("a <> b")
                            .select("a", "b").distinct(), docs, size))
    linked = F.expr(f"100 * inter >= {percent} * total")
    groups = saved(components(tried.where(linked)))

    # A bucket's smallest member can stand between two others that are linked with each other.
    apart = tried.where(~linked).select("a", "b").join(_named(groups, "a"), "a", "left").join(_named(groups, "b"), "b", "left").where(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    asked = buckets.join(apart.select(F.col("a").alias("id")).distinct(), "id", "left_semi").select("key").distinct()
    ids = saved(buckets.join(asked, "key", "left_semi").select("id").distinct())
    more = saved(_look_alikes(docs, ids, groups, percent, size).join(tried.select("a", "b"), ["a", "b"], "left_anti"))
    new = _compared(more, docs, size).where(linked).select("a", "b")
    groups = saved(components(tried.where(linked).select("a", "b").union(new)))
    named = sets.select("digest", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return (rows.drop("halves").join(named, "digest", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
            .select("id", "n_shingles", "component_id", F.coalesce(F.expr("id = component_id"), F.lit(True)).alias("kept")))
