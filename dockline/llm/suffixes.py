"""Remove byte strings that an earlier document already holds, by sorting suffixes.

Only suffixes that can matter are sorted. The smallest gram hash inside a string
depends on that string alone, so a string can only repeat where its smallest gram
does. Chunks first ask which of these grams other documents hold. Stretches of text
around the shared grams then meet by gram, and the suffixes that start in them are
sorted deep-shallow: multikey quicksort on a few machine words, then blind tries for
the groups whose long common prefix is left. A trie looks only at the bytes where
its strings branch. Suffixes that agree to the full length form one group, whose
smallest document keeps its copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockline.llm import chunks as ch
from dockline.llm.storage import without

GRAM = 20
SHALLOW = 16
_LAST = np.iinfo(np.int64).max
_BYTES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x5851F42D4C957F2D
_BLOCK_SCHEMA = f"{ch.CHUNK} int, step int, bucket int, texts binary, sizes binary, docs binary"


def _smallest_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For each start of ``length`` bytes, the smallest hash of the grams inside."""
    gram = min(GRAM, length)
    if len(data) < length:
        return np.empty(0, np.uint64)
    h, size = _BYTES[data], 1
    with np.errstate(over="ignore"):
        while size * 2 <= gram:
            h, size = h[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + h[size:], size * 2
        rest = gram - size
        h = ch.mix(h[: len(h) - rest], h[rest:])
    width, size = length - gram + 1, 1
    while size * 2 <= width:
        h, size = np.minimum(h[:-size], h[size:]), size * 2
    rest = width - size
    return np.minimum(h[: len(h) - rest], h[rest:])


def _stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts of one document that share their smallest gram.

    Returns the joined bytes and, for each run, its gram, document, first start and
    the end of its starts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    grams = _smallest_grams(data, length)
    if not len(grams):
        none = np.empty(0, np.int64)
        return data, grams, none, none, none
    whole = doc[: len(grams)] == doc[length - 1:]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1: len(grams)] != doc[: len(grams) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    end = np.r_[first[1:], len(grams)]
    good = whole[first]
    first, end = first[good], end[good]
    return data, grams[first], doc[first], first, end


def _grams_to_ask(grams: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams, where each run's gram stands among them, and which lie in several documents."""
    found, at = np.unique(grams, return_inverse=True)
    low, high = np.full(len(found), _LAST), np.full(len(found), -_LAST)
    np.minimum.at(low, at, ids)
    np.maximum.at(high, at, ids)
    return found, at, low != high


def _blocks(texts, ids, length, replies, buckets):
    """The distinct stretches around shared grams by bucket, and the runs that each of them covers.

    {bucket: {bytes: [smallest doc_id, [(document, first start), ...]]}}
    """
    data, grams, doc, first, end = _stretches(texts, length)
    found, at, _ = _grams_to_ask(grams, ids[doc])
    runs = np.flatnonzero(ch.shared_keys(replies, 1, found, buckets)[at])
    raw, out = data.tobytes(), {}
    for b, d, lo, hi in zip(ch.bucket_of(grams[runs], buckets).tolist(), doc[runs].tolist(),
                            first[runs].tolist(), (end[runs] + length - 1).tolist(), strict=True):
        block = out.setdefault(b, {}).setdefault(raw[lo:hi], [_LAST, []])
        block[0] = min(block[0], int(ids[d]))
        block[1].append((d, lo))
    return len(data), out


def _sorted_groups(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes; (order, group of each in that order)."""
    padded = np.r_[data, np.zeros(SHALLOW + 8, np.uint8)]
    word = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def split(members: np.ndarray, keys: np.ndarray) -> None:
        """Order ``members`` (positions in the current order) within their groups by ``keys``."""
        by = np.lexsort((keys, group[members]))
        order[members], keys, of = order[members][by], keys[by], group[members]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])]
        group[members] = members[np.maximum.accumulate(np.where(new, np.arange(len(members)), 0))]

    def tied() -> np.ndarray:
        same = group[1:] == group[:-1]
        return np.flatnonzero(np.r_[False, same] | np.r_[same, False])

    shallow = min(SHALLOW, length) // 8 * 8
    for depth in range(0, shallow, 8):
        members = tied() if depth else np.arange(len(starts))
        if len(members):
            split(members, word[starts[order[members]] + depth].astype(np.uint64))
    # Blind tries: each round finds, for every open node, the first byte at which its strings differ.
    members, strings = tied(), np.lib.stride_tricks.sliding_window_view(data, length)
    while len(members):
        tails = strings[starts[order[members]], shallow:]
        node = np.flatnonzero(np.r_[True, group[members][1:] != group[members][:-1]])
        of = np.repeat(np.arange(len(node)), np.diff(np.r_[node, len(members)]))
        differs = tails != tails[node][of]
        column = np.where(differs.any(1), differs.argmax(1), length)
        branch = np.minimum.reduceat(column, node)[of]
        open_ = branch < length
        split(members[open_], tails[open_, branch[open_]].astype(np.uint64))
        members = np.intersect1d(members[open_], tied(), assume_unique=True)
    return order, group


def _judge(asked: pa.Table, length: int) -> pa.Table:
    """For each stretch and each string start in it: does a smaller document than the stretch's first hold it?"""
    rows, owner = [], {}
    for texts, sizes, docs in zip(*(asked[c].to_pylist() for c in ("texts", "sizes", "docs")), strict=True):
        sizes, docs = np.frombuffer(sizes, np.int32).tolist(), np.frombuffer(docs, np.int64).tolist()
        at, blocks = 0, []
        for size, doc in zip(sizes, docs, strict=True):
            block = texts[at:at + size]
            at += size
            blocks.append((block, doc))
            owner[block] = min(owner.get(block, _LAST), doc)
        rows.append(blocks)
    sizes = np.array([len(b) for b in owner], np.int64)
    begin = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    at = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) + np.repeat(begin - at, counts)
    order, group = _sorted_groups(np.frombuffer(b"".join(owner), np.uint8), starts, length)
    smallest = np.full(len(starts), _LAST)
    np.minimum.at(smallest, group, np.repeat(np.array(list(owner.values()), np.int64), counts)[order])
    least = np.empty(len(starts), np.int64)
    least[order] = smallest[group]
    place = {b: (int(a), int(a + c)) for b, a, c in zip(owner, at, counts, strict=True)}
    bits = [np.packbits(np.concatenate([least[slice(*place[b])] < doc for b, doc in blocks])).tobytes()
            for blocks in rows]
    return pa.table({ch.CHUNK: asked[ch.CHUNK], "step": asked["step"], "bucket": asked["bucket"],
                     "bits": pa.array(bits, pa.binary())})


def remove_earlier_strings(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                           chunk_bytes: int = 3 << 19) -> DataFrame:
    """Add ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans`` to each row of ``docs``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes over it also starts in a
    document with a smaller ``doc_id``. Null texts are empty; texts shorter than ``length``
    stay whole; a null ``doc_id`` counts as larger than all others; rows with equal ids never
    cut each other. ``n_spans`` counts the removed runs. Kept bytes are binary, as a cut can
    fall inside a character. Other columns pass through, but for those named like a result or ``__chunk``.
    """
    docs = without(docs, "kept_bytes", "n_bytes", "n_removed", "n_spans", ch.CHUNK)
    n = ch.chunk_count(docs, text, chunk_bytes)
    parts = ch.with_chunk(docs, doc_id, text, n)

    def load(table: pa.Table) -> tuple[pa.Table, list[bytes], np.ndarray]:
        table = ch.in_order(table, doc_id, text)
        ids = np.array([_LAST if i is None else i for i in table[doc_id].to_pylist()], np.int64)
        return table, [t or b"" for t in table[text].cast(pa.binary()).to_pylist()], ids

    def ask_grams(table: pa.Table) -> pa.Table:
        chunk = table[ch.CHUNK][0].as_py()
        _, texts, ids = load(table)
        _, grams, doc, _, _ = _stretches(texts, length)
        found, _, again = _grams_to_ask(grams, ids[doc])
        return ch.ask(chunk, 1, found, again, n)

    def send_blocks(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = table[ch.CHUNK][0].as_py()
        _, texts, ids = load(table)
        _, blocks = _blocks(texts, ids, length, replies, n)
        held = sorted(blocks.items())
        return pa.table({
            ch.CHUNK: pa.array([chunk] * len(held), pa.int32()),
            "step": pa.array([2] * len(held), pa.int32()),
            "bucket": pa.array([b for b, _ in held], pa.int32()),
            "texts": pa.array([b"".join(x) for _, x in held], pa.binary()),
            "sizes": pa.array([np.array([len(t) for t in x], np.int32).tobytes() for _, x in held], pa.binary()),
            "docs": pa.array([np.array([v[0] for v in x.values()], np.int64).tobytes() for _, x in held], pa.binary()),
        })

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        table, texts, ids = load(table)
        total, blocks = _blocks(texts, ids, length, replies, n)
        bits = {b: x for s, b, x in zip(*(replies[c].to_pylist() for c in ("step", "bucket", "bits")), strict=True)
                if s == 2}
        # Every run of string starts: its first start, its length, where its answers begin, and whether all of it goes.
        flags, runs, at, own = [np.empty(0, np.uint8)], [], 0, ids.tolist()
        for b, held in blocks.items():
            flags.append(np.unpackbits(np.frombuffer(bits[b], np.uint8)))
            place = at
            for block, (least, places) in held.items():
                count = len(block) - length + 1
                # Where no smaller document holds the string, the stretch's own first document does.
                runs += [(lo, count, place, own[d] != least) for d, lo in places]
                place += count
            at += len(flags[-1])
        lo, count, place, whole = np.array(runs, np.int64).reshape(-1, 4).T
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hit = (np.repeat(lo, count) + step)[
            np.repeat(whole > 0, count) | (np.concatenate(flags)[np.repeat(place, count) + step] > 0)]
        starts = np.bincount(hit, minlength=total + 1)
        starts[length:] -= starts[:-length].copy() if total >= length else 0
        gone = np.cumsum(starts)[:total] > 0
        kept, removed, spans, start = [], [], [], 0
        for t in texts:
            out = gone[start:start + len(t)]
            start += len(t)
            removed.append(int(out.sum()))
            spans.append(int(np.count_nonzero(out[1:] & ~out[:-1]) + (len(out) > 0 and out[0])))
            kept.append(np.frombuffer(t, np.uint8)[~out].tobytes() if removed[-1] else t)
        return (table.drop_columns([ch.CHUNK])
                .append_column("kept_bytes", pa.array(kept, pa.binary()))
                .append_column("n_bytes", pa.array([len(t) for t in texts], pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64()))
                .append_column("n_spans", pa.array(spans, pa.int64())))

    schema = T.StructType([*docs.schema.fields, T.StructField("kept_bytes", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    grams = ch.answers(ch.per_chunk(parts, ask_grams, ch.ASK_SCHEMA))
    judged = (ch.with_answers(parts, grams, send_blocks, _BLOCK_SCHEMA)
              .groupBy("bucket").applyInArrow(lambda asked: _judge(asked, length), ch.ANSWER_SCHEMA))
    return ch.with_answers(parts, grams.unionByName(judged), cut, schema)
