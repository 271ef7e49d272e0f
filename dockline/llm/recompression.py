"""Remove long word sequences that repeat anywhere in a corpus, by recompression.

Words are named by hashes. Each compression round names every run of one symbol and
then every adjacent pair whose first symbol falls in one half of the alphabet and
whose second falls in the other. Names depend only on what they stand for, so equal
stretches of text get equal symbols everywhere except near their ends. Each symbol
keeps the stretch of words that fixed it (its context).

1. Chunks ask which high-level symbols occur more than once in the corpus. A window
   that holds the whole context of a symbol found only once cannot repeat.
2. The windows left over are named as a whole and asked for in the same way.

Windows are judged on the input, so the result does not depend on any order.
"""

from __future__ import annotations

from itertools import compress as compress_words

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockline.llm import chunks as ch
from dockline.llm.storage import without

ROUNDS = 4
_FAR = 1 << 40
_BASE = 0x5851F42D4C957F2D


def _names(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words (split at ASCII white space), and each word's document. No words are kept."""
    named = [np.fromiter(map(xxhash.xxh3_64_intdigest, (t or b"").split()), np.uint64) for t in texts]
    return np.concatenate(named), np.repeat(np.arange(len(named), dtype=np.int32), [len(n) for n in named])


def compress(names: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """High-level symbols and the word range [lo, hi) that fixed each of them.

    A symbol next to the edge of its document gets a range beyond all words: other
    occurrences may have neighbours there.
    """
    sym, at = names, doc
    lo = np.arange(len(sym), dtype=np.int64)
    hi = lo + 1
    for r in range(rounds):
        if not len(sym):
            break
        # Runs: a^k becomes one symbol. Where a run ends depends on its neighbours.
        first = np.flatnonzero(np.r_[True, (sym[1:] != sym[:-1]) | (at[1:] != at[:-1])])
        last = np.r_[first[1:], len(sym)] - 1
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(sym) - 1)
        inner_l = (first > 0) & (at[before] == at[first])
        inner_r = (last + 1 < len(sym)) & (at[after] == at[first])
        size = (last - first + 1).astype(np.uint64)
        lo, hi = (np.where(inner_l, np.minimum(lo[before], lo[first]), -_FAR),
                  np.where(inner_r, np.maximum(hi[after], hi[last]), _FAR))
        sym, at = np.where(size > 1, ch.mix(sym[first], size), sym[first]), at[first]
        # Pairs: a hash bit splits the alphabet anew in each round.
        right = (ch.mix(sym, np.uint64(r + 1)) >> np.uint64(63)).astype(bool)
        joined = np.zeros(len(sym), bool)
        joined[:-1] = ~right[:-1] & right[1:] & (at[:-1] == at[1:])
        taken = np.r_[False, joined[:-1]]
        prev_lo = np.r_[-_FAR, np.where(at[1:] == at[:-1], lo[:-1], -_FAR)]
        next_hi = np.r_[np.where(at[1:] == at[:-1], hi[1:], _FAR), _FAR]
        next_sym = np.r_[sym[1:], sym[:1]]
        lo = np.where(right & ~taken, np.minimum(lo, prev_lo), lo)
        hi = np.where(joined | ~right, np.maximum(hi, next_hi), hi)
        sym = np.where(joined, ch.mix(ch.mix(sym, next_sym), np.uint64(77)), sym)
        sym, at, lo, hi = (x[~taken] for x in (sym, at, lo, hi))
    return sym, lo, hi


def _symbol_keys(names: np.ndarray, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the symbols that some window can hold with their context: (key, lo, hi)."""
    sym, lo, hi = compress(names, doc)
    fits = (lo >= 0) & (hi <= len(names)) & (hi - lo <= window)
    sym, lo, hi = sym[fits], lo[fits], hi[fits]
    with np.errstate(over="ignore"):
        power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(names), _BASE, np.uint64)])
        back = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(names), pow(_BASE, -1, 1 << 64), np.uint64)])
        total = np.r_[np.uint64(0), np.add.accumulate(names * power[:-1])]
        held = (total[hi] - total[lo]) * back[lo]
    return ch.mix(sym, held), lo, hi


def window_keys(names: np.ndarray, window: int) -> np.ndarray:
    """A name for every sequence of ``window`` words, made by doubling."""
    if len(names) < window:
        return names[:0]
    size = 1
    while size * 2 <= window:
        names, size = ch.mix(names[:-size], names[size:]), size * 2
    rest = window - size
    return ch.mix(names[: len(names) - rest], names[rest:])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    return found, at, count > 1


def _open_windows(names, doc, window, replies, buckets) -> np.ndarray:
    """Starts of the windows that hold no symbol found only once."""
    whole = np.flatnonzero(doc[: len(doc) - window + 1] == doc[window - 1:]) if len(doc) >= window else doc[:0]
    keys, lo, hi = _symbol_keys(names, doc, window)
    found, at, _ = _repeats(keys)
    once = ~ch.shared_keys(replies, 1, found, buckets)[at]
    ruled_out = np.zeros(len(names) + 2, np.int64)
    np.add.at(ruled_out, np.maximum(hi[once] - window, 0), 1)
    np.add.at(ruled_out, lo[once] + 1, -1)
    return whole[np.cumsum(ruled_out)[whole] == 0]


def remove_repeats(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text",
                   chunk_bytes: int = 3 << 20) -> DataFrame:
    """Add ``kept_text``, ``n_words`` and ``n_removed`` to each row of ``docs``.

    A word goes if it lies in a run of ``window`` words of its document that also
    starts at any other place of the corpus, the same document included. Kept words
    are joined by one space. Null and empty texts have no words and an empty
    ``kept_text``; texts shorter than a window keep all words; repeated rows are
    copies of each other, so their long texts go entirely. Other columns pass through, but for
    those named like a result or ``__chunk``.
    """
    docs = without(docs, "kept_text", "n_words", "n_removed", ch.CHUNK)
    n = ch.chunk_count(docs, text, chunk_bytes)
    parts = ch.with_chunk(docs, doc_id, text, n)

    def load(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        table = ch.in_order(table, doc_id, text)
        return table, *_names(table[text].cast(pa.binary()).to_pylist())

    def ask_symbols(table: pa.Table) -> pa.Table:
        chunk = table[ch.CHUNK][0].as_py()
        _, names, doc = load(table)
        found, _, again = _repeats(_symbol_keys(names, doc, window)[0])
        return ch.ask(chunk, 1, found, again, n)

    def ask_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = table[ch.CHUNK][0].as_py()
        _, names, doc = load(table)
        starts = _open_windows(names, doc, window, replies, n)
        found, _, again = _repeats(window_keys(names, window)[starts])
        return ch.ask(chunk, 2, found, again, n)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        table, names, doc = load(table)
        starts = _open_windows(names, doc, window, replies, n)
        found, at, _ = _repeats(window_keys(names, window)[starts])
        hit = starts[ch.shared_keys(replies, 2, found, n)[at]]
        edge = np.zeros(len(names) + 1, np.int64)
        edge[hit] += 1
        edge[hit + window] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        del names, starts, found, at, hit, edge
        kept, sizes, removed, start = [], [], [], 0
        for t in table[text]:
            w = (t.as_py() or "").encode().split()
            out = gone[start:start + len(w)]
            start += len(w)
            sizes.append(len(w))
            removed.append(int(out.sum()))
            kept.append(b" ".join(compress_words(w, ~out) if removed[-1] else w))
        return (table.drop_columns([ch.CHUNK])
                .append_column("kept_text", pa.array(kept, pa.binary()).cast(pa.string()))
                .append_column("n_words", pa.array(sizes, pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())))

    schema = T.StructType([*docs.schema.fields, T.StructField("kept_text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    symbols = ch.answers(ch.per_chunk(parts, ask_symbols, ch.ASK_SCHEMA))
    windows = ch.answers(ch.with_answers(parts, symbols, ask_windows, ch.ASK_SCHEMA))
    return ch.with_answers(parts, symbols.unionByName(windows), cut, schema)
