"""Documents in bounded chunks that ask each other which 64-bit keys they share.

Finding what repeats across a corpus needs every key (a name of some stretch of
text) to meet its equals. Sending one row per occurrence would shuffle many times
the corpus and would pile a common key up in one task. Here each chunk of
documents sends each of its distinct keys once, packed by key range ("bucket");
each bucket answers every chunk with one bit per key. So a key held by a third of
all documents costs one entry per chunk, and an answer is 64 times smaller than
its question.

The chunked documents are one shuffle that every later step reads again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = "__chunk"
ASK_SCHEMA = f"{CHUNK} int, step int, bucket int, keys binary, again binary"
ANSWER_SCHEMA = f"{CHUNK} int, step int, bucket int, bits binary"

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, y: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit name of the pair (x, y); order matters."""
    with np.errstate(over="ignore"):
        z = (x * _A) ^ ((y + _B) * _B)
        z ^= z >> np.uint64(32)
        z *= _B
        z ^= z >> np.uint64(29)
    return z


def chunk_count(docs: DataFrame, text: str, chunk_bytes: int) -> int:
    """Chunks needed for about ``chunk_bytes`` of text each; at least 64, to keep all executors busy."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(64, -(-total // chunk_bytes))


def with_chunk(docs: DataFrame, doc_id: str, text: str, chunks: int) -> DataFrame:
    """Spread rows over chunks by a hash, so copies of one text do not gather in one chunk."""
    return docs.withColumn(CHUNK, F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).cast("int"))


def in_order(table: pa.Table, doc_id: str, text: str) -> pa.Table:
    """Rows of a chunk in an order that does not depend on how the shuffle delivered them."""
    ids, texts = table[doc_id].to_pylist(), table[text].cast(pa.binary()).to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or b""))
    return table.take(pa.array(order, pa.int64()))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of keys, so sorted keys are also sorted by bucket."""
    return ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def ask(chunk: int, step: int, keys: np.ndarray, again: np.ndarray, buckets: int) -> pa.Table:
    """Questions of one chunk: its sorted distinct ``keys``; ``again`` marks those it knows to repeat."""
    edges = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(edges))
    return pa.table({
        CHUNK: pa.array([chunk] * len(full), pa.int32()),
        "step": pa.array([step] * len(full), pa.int32()),
        "bucket": pa.array(full, pa.int32()),
        "keys": pa.array([keys[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary()),
        "again": pa.array([np.packbits(again[edges[b]:edges[b + 1]]).tobytes() for b in full], pa.binary()),
    })


def _answer(asked: pa.Table) -> pa.Table:
    keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    again = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k))
             for x, k in zip(asked["again"].to_pylist(), keys, strict=True)]
    _, at, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = ((count > 1) | (np.bincount(at, np.concatenate(again)) > 0))[at]
    parts = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({
        CHUNK: asked[CHUNK], "step": asked["step"], "bucket": asked["bucket"],
        "bits": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
    })


def answers(asked: DataFrame) -> DataFrame:
    """For each question, one bit per key: does it occur in another chunk, or again in its own?"""
    return asked.groupBy("bucket").applyInArrow(_answer, ANSWER_SCHEMA)


def shared_keys(replies: pa.Table, step: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The answers to ``ask`` as a mask over the same sorted distinct ``keys``."""
    mask = np.zeros(len(keys), bool)
    edges = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    for at, b, bits in zip(replies["step"].to_pylist(), replies["bucket"].to_pylist(),
                           replies["bits"].to_pylist(), strict=True):
        if at == step:
            lo, hi = edges[b], edges[b + 1]
            mask[lo:hi] = np.unpackbits(np.frombuffer(bits, np.uint8), count=hi - lo)
    return mask


def per_chunk(docs: DataFrame, fn: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return docs.groupBy(CHUNK).applyInArrow(fn, schema)


def with_answers(docs: DataFrame, replies: DataFrame,
                 fn: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Run ``fn`` on each chunk together with the answers it received."""
    return docs.groupBy(CHUNK).cogroup(replies.groupBy(CHUNK)).applyInArrow(fn, schema)
