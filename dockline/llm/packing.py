"""Pack tokenised documents into as few fixed-length sequences as possible.

Best-fit packing looks at one document after another. Here it looks at the histogram of
lengths instead, which never has more rows than a sequence has tokens: all documents of a
length are placed at once into the tightest groups of equally full sequences. The result is
a short list of slots, each for a range of ranks within a length, and every document finds
its slot by its own rank.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dockline.llm.ranks import with_rank
from dockline.llm.storage import in_portions, saved, without

#: Words whose ids a worker remembers; beyond that it starts again.
_REMEMBERED = 1_000_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(1)
def _encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def token_bytes(texts: list[bytes], path: str) -> Iterator[bytes]:
    """Each text's token ids as little-endian 32-bit numbers.

    The vocabulary drops white space and never joins words across it, so each distinct word
    is encoded once per worker.
    """
    tokenizer, known = _encoder(path)
    for text in texts:
        words = text.split()
        new = list({w for w in words if w not in known})
        if len(known) + len(new) > _REMEMBERED:
            known.clear()
            new = list(set(words))
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            for word, code in zip(some, tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False), strict=True):
                known[word] = np.array(code.ids, "<u4").tobytes()
        yield b"".join([known[w] for w in words])


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, with_ids: bool = False,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): token ids of each text and an ``end`` id, cut at ``size``.

    ``tokenizer`` is the path of a vocabulary that drops white space. Null and empty texts are
    just the ``end`` id; only documents of more than ``size`` ids are cut.
    """
    stop = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in in_portions(batches):
            rows: list[tuple] = []
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for key, ids in zip(batch.column(0).to_pylist(), token_bytes(texts, tokenizer), strict=True):
                ids += stop
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at:at + 4 * size]
                    rows.append((key, piece, at // 4, len(own) // 4, zlib.crc32(own),
                                 *([np.frombuffer(own, "<i4")] if with_ids else [])))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = list(zip(*rows, strict=True)) or [()] * (5 + with_ids)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=False)], names[:len(columns)])

    return docs.select(doc_id, text).mapInArrow(cut, _PIECES + (", ids array<int>" if with_ids else ""))


def plan_slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit of ``counts`` (length -> pieces) into sequences of ``size``, longest first.

    Rows: length, first rank, first sequence, pieces per sequence, offset of the first piece.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        free = length
        while left:
            while free < size and not room[free]:
                free += 1
            each = free // length
            if free < size:
                first, many = room[free].pop()
            else:
                first, many = opened, -(-left // each)
                opened += many
            full = min(many, left // each)
            slots.append((length, rank, first, each, size - free))
            placed = min(left, many * each)
            left, rank = left - placed, rank + placed
            rest = placed - full * each
            for start, count, used in ((first, full, each), (first + full, int(rest > 0), rest),
                                       (first + full + (rest > 0), many - full - (rest > 0), 0)):
                if count and free - used * length:
                    room[free - used * length].append((start, count))
    return np.array(slots, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length, ...).

    Pieces fill each sequence from 0 without gaps, and none is cut or dropped. Pieces longer
    than ``size`` are an error. An empty table packs into no sequence. Other columns pass through, but for
    those named like a result or with two underscores in front.
    """
    pieces = saved(without(pieces, "sequence_id", "offset", *(c for c in pieces.columns if c.startswith("__"))))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    if counts and max(counts) > size:
        raise ValueError(f"a piece of {max(counts)} tokens does not fit into {size}")
    slots = plan_slots(counts, size)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    place = slots[:, 0] << 48 | slots[:, 1]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "__rank"))
            own = slots[np.searchsorted(place, length << 48 | rank, "right") - 1]
            nth = rank - own[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(own[:, 2] + nth // own[:, 3]),
                 pa.array(own[:, 4] + nth % own[:, 3] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return with_rank(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "__rank").mapInArrow(take, schema)
