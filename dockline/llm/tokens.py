"""Count a byte-level BPE tokenizer's tokens without making them, by compiled transducers.

Two deterministic transducers read a text:

* one over character classes cuts it into words, as the tokenizer's split pattern does. Texts
  are laid out in equal chunks that are read side by side, each from every state at once; these
  state maps compose in a parallel prefix scan, which gives every chunk its true first state;
* one over bytes counts each word's tokens. Merges never cross words, and a byte can change how
  many tokens the word has so far, so each transition is annotated with that change. Its states
  are compiled when a text first needs them, as in lazy regular-expression automata, and
  forgotten when there are too many.

A state of the second transducer lists the tokens that may still be open: how far each has got
in the vocabulary's trie, the token before it, and the tokens counted up to there.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

#: Characters per side-by-side chunk and characters read at a time.
CHUNK, SLICE = 128, 1 << 18
#: Places for transitions of the byte transducer. A quarter full, they are emptied before the next slice is read,
#: whose bytes (four a character at most) add half of them at most.
PLACES = 8 * SLICE
_SPREAD = 0x9E3779B97F4A7C15

# Symbols: letters, with those that end or begin a clitic ('s, 're) apart; numbers; other marks; the apostrophe;
# the last white space before a word, which a blank joins; other white space. FIRST is added at the start of a text.
LETTER, ONE, TWO, NUMBER, MARK, QUOTE, JOINING, LAST, WHITE, FIRST = range(10)
# What has been read: a whole word, a joining blank, letters, numbers, marks, an apostrophe, "'r", white space.
DONE, BLANK, IN_WORD, IN_NUMBER, IN_MARKS, IN_QUOTE, IN_CLITIC, IN_WHITE = range(8)


def _split_tables() -> tuple[np.ndarray, np.ndarray]:
    """state * 32 + symbol -> next state, and whether a word starts at the symbol."""
    begins = {LETTER: IN_WORD, ONE: IN_WORD, TWO: IN_WORD, NUMBER: IN_NUMBER, MARK: IN_MARKS, QUOTE: IN_QUOTE,
              JOINING: BLANK, LAST: DONE, WHITE: IN_WHITE}
    goes_on = {(IN_WORD, s): IN_WORD for s in (LETTER, ONE, TWO)} | {(BLANK, s): IN_WORD for s in (LETTER, ONE, TWO)}
    goes_on |= {(IN_CLITIC, s): DONE for s in (LETTER, ONE, TWO)} | {(IN_QUOTE, ONE): DONE, (IN_QUOTE, TWO): IN_CLITIC}
    goes_on |= {(q, s): IN_MARKS for q in (BLANK, IN_MARKS, IN_QUOTE) for s in (MARK, QUOTE)}
    goes_on |= {(q, NUMBER): IN_NUMBER for q in (BLANK, IN_NUMBER)} | {(IN_WHITE, WHITE): IN_WHITE}
    state, cut = np.zeros((8, 32), np.uint8), np.ones((8, 32), bool)
    for symbol, first in begins.items():
        state[:, symbol] = state[:, FIRST + symbol] = first
    for at, to in goes_on.items():
        state[at], cut[at] = to, False
    return state.ravel(), cut.ravel()


_NEXT, _CUT = _split_tables()


def word_starts(symbols: np.ndarray, state: int = DONE) -> tuple[np.ndarray, int]:
    """Where words start in a run of symbols, and the state after it; ``state`` is the one before it."""
    lanes = -(-len(symbols) // CHUNK)
    rows = np.full(lanes * CHUNK, LETTER, np.uint8)
    rows[:len(symbols)] = symbols
    columns = np.ascontiguousarray(rows.reshape(lanes, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
    for column in columns:
        maps = _NEXT[maps * np.uint8(32) + column[:, None]]
    step = 1
    while step < lanes:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    now = np.r_[np.uint8(state), maps[:-1, state]]
    cut = np.empty((CHUNK, lanes), bool)
    after = state
    for k, column in enumerate(columns):
        at = now * np.uint8(32) + column
        cut[k], now = _CUT[at], _NEXT[at]
        if (lanes - 1) * CHUNK + k == len(symbols) - 1:
            after = int(now[-1])
    return cut.T.ravel()[:len(symbols)], after


@lru_cache(maxsize=1)
def _class_ranges() -> list[tuple[int, int, int]]:
    """[start, end) of the letters, numbers and white space, by the tokenizer library's own character tables."""
    planes = [range(0xD800), range(0xE000, 0x110000)]
    return [(p[0] + a, p[0] + b, symbol) for p in planes
            for symbol, kind in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+"))
            for _, (a, b) in Split(Regex(kind), "removed", invert=True).pre_tokenize_str("".join(map(chr, p)))]


def _byte_of() -> dict[str, int]:
    """The vocabulary file's letter for each byte: printable Latin-1 stands for itself, the rest follows from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenCounter:
    """The transducers of one vocabulary file's content; ``count`` gives the tokens of each text."""

    def __init__(self, vocabulary: str, ranges: list[tuple[int, int, int]]):
        file = json.loads(vocabulary)
        model, cut, added = file["model"], file["pre_tokenizer"], file["added_tokens"]
        if (model["type"] != "BPE" or model.get("ignore_merges") or file["normalizer"] or cut["type"] != "ByteLevel"
                or cut["add_prefix_space"] or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("only plain byte-level BPE vocabularies can be compiled")
        self.special = [t["content"] for t in added]
        self.kinds = np.full(0x110000, MARK, np.uint8)
        for start, end, symbol in ranges:
            self.kinds[start:end] = symbol
        self.kinds[list(map(ord, "stmd"))], self.kinds[ord("'")] = ONE, QUOTE
        letters = _byte_of()
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.byte_token = {b[0]: i for i, b in self.bytes_of.items() if len(b) == 1}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.children, self.token_at, self.inner = {}, [-1], [True]
        for token, content in self.bytes_of.items():
            node = 0
            for b in content:
                self.inner[node] = True
                node = self.children.setdefault(node << 8 | b, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
                    self.inner.append(False)
            self.token_at[node] = token
        self.joins: dict[tuple[int, int], bool] = {}
        # A hash table of transitions: state << 8 | byte, the next state, and the change in tokens.
        self.edge, self.to, self.change = np.empty(PLACES, np.int64), np.empty(PLACES, np.int32), np.empty(PLACES, np.int8)
        self._forget()

    def _forget(self) -> None:
        self.states, self.number, self.known = [((0, -1, 0),)], {((0, -1, 0),): 0}, 0
        self.edge.fill(-1)

    def _place(self, edge: int) -> int:
        """Where a transition is, compiled if it is new."""
        at = (edge * _SPREAD & (1 << 64) - 1) % PLACES
        while self.edge[at] != edge:
            if self.edge[at] < 0:
                self.edge[at] = edge
                self.to[at], self.change[at] = self._compile(edge >> 8, edge & 255)
                self.known += 1
                break
            at = (at + 1) % PLACES
        return at

    def _places(self, edges: np.ndarray) -> np.ndarray:
        at = (edges.astype(np.uint64) * np.uint64(_SPREAD) % np.uint64(PLACES)).astype(np.int64)
        other = np.flatnonzero(self.edge[at] != edges)
        while len(other):
            free = self.edge[at[other]] < 0
            if free.any():
                new, back = np.unique(edges[other[free]], return_inverse=True)
                at[other[free]] = np.array([self._place(e) for e in new.tolist()])[back]
                other = other[~free]
            at[other] = (at[other] + 1) % PLACES
            other = other[self.edge[at[other]] != edges[other]]
        return at

    def _stays_apart(self, a: int, b: int) -> bool:
        """Are these two tokens what the merges make of their joined bytes?"""
        known = self.joins.get((a, b))
        if known is None:
            ids = [self.byte_token[x] for x in self.bytes_of[a] + self.bytes_of[b]]
            while len(ids) > 1:
                (rank, merged), at = min((self.merges.get(p, (1 << 60, 0)), i) for i, p in enumerate(zip(ids, ids[1:])))
                if rank == 1 << 60:
                    break
                ids[at:at + 2] = [merged]
            known = self.joins[a, b] = ids == [a, b]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte``, and how many more tokens the word then has."""
        still_open, last, total = [], -1, 0
        for node, before, count in self.states[state]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if token >= 0 and (before < 0 or self._stays_apart(before, token)):
                last, total = token, count + 1
            if self.inner[node]:
                still_open.append((node, before, count))
        after = (*((node, before, count - total) for node, before, count in still_open), (0, last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        return self.number[after], total

    def _read(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, begun: int) -> tuple[np.ndarray, int]:
        """Change in tokens over each word's bytes, and the state after the last word; the first starts in ``begun``."""
        order = np.argsort(-size, kind="stable")
        at, state, tokens = start[order], np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        state[order == 0] = begun
        longer = len(size) - np.cumsum(np.bincount(size))  # words of more than k bytes
        for k, n in enumerate(longer[:-1].tolist()):
            if n <= 8:  # a few very long words are read one by one
                for i in range(n):
                    now, sum_ = int(state[i]), 0
                    for b in data[at[i] + k:at[i] + size[order[i]]].tobytes():
                        place = self._place(now << 8 | b)
                        sum_ += int(self.change[place])
                        now = int(self.to[place])
                    state[i] = now
                    tokens[i] += sum_
                break
            place = self._places(state[:n] << 8 | data[at[:n] + k])
            state[:n] = self.to[place]
            tokens[:n] += self.change[place]
        out = np.empty_like(tokens)
        out[order] = tokens
        return out, int(state[np.flatnonzero(order == len(size) - 1)[0]])

    def _parts(self, texts: list[str]) -> Iterator[tuple[int, str, bool, str]]:
        """Stretches of at most SLICE characters: (text's number, stretch, is it the first, character after it)."""
        for i, text in enumerate(texts):
            for a in range(0, len(text), SLICE):
                yield i, text[a:a + SLICE], a == 0, text[a + SLICE:a + SLICE + 1]

    def _slices(self, texts: list[str]) -> Iterator[list]:
        """Stretches read together; only the first may continue a text, and only the last may leave one unfinished."""
        held, size = [], 0
        for part in self._parts(texts):
            held.append(part)
            size += len(part[1])
            if size >= SLICE or part[3]:
                yield held
                held, size = [], 0
        if held:
            yield held

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special strings inside a text are one token each."""
        owner, plain = np.arange(len(texts)), texts
        total = np.zeros(len(texts), np.int64)
        if any(s in t for s in self.special for t in texts):
            marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
            split = [marks.split(t) for t in texts]
            total += [len(s) - 1 for s in split]
            owner, plain = np.repeat(owner, [len(s) for s in split]), [p for s in split for p in s]
        split_state = word_state = 0
        for held in self._slices(plain):
            if self.known > PLACES // 4:
                keep = self.states[word_state]
                self._forget()
                if keep not in self.number:
                    self.number[keep] = len(self.states)
                    self.states.append(keep)
                word_state = self.number[keep]
            points = np.frombuffer("".join(p[1] for p in held).encode("utf-32-le"), np.uint32)
            data = np.frombuffer("".join(p[1] for p in held).encode(), np.uint8)
            sizes = np.array([len(p[1]) for p in held])
            ends = np.cumsum(sizes)
            starts = ends - sizes
            symbols = self.kinds[points]
            white = symbols == WHITE
            following = np.r_[points[1:], np.uint32(0)]
            before_word = np.r_[~white[1:], False]
            before_word[ends - 1], following[ends - 1] = False, 0
            if held[-1][3]:
                following[-1] = ord(held[-1][3])
                before_word[-1] = self.kinds[following[-1]] != WHITE
            symbols[white & before_word] = LAST
            symbols[(points == 32) & before_word] = JOINING
            for pair in ("re", "ve", "ll"):
                symbols[(points == ord(pair[0])) & (following == ord(pair[1]))] = TWO
            symbols[starts[0 if held[0][2] else 1:]] += FIRST
            cut, split_state = word_starts(symbols, split_state)
            goes_on = not cut[0]
            cut[0] = True
            first = np.flatnonzero(cut)
            offset = np.cumsum(1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000))
            begin = np.r_[0, offset[first[1:] - 1]]
            tokens, word_state = self._read(data, begin, np.diff(np.r_[begin, len(data)]), word_state if goes_on else 0)
            of = owner[np.array([p[0] for p in held])][np.searchsorted(ends, first, side="right")]
            total += np.bincount(of, tokens, len(total)).astype(np.int64)
        return total


@lru_cache(maxsize=1)
def _counter(vocabulary: str, ranges: tuple[tuple[int, int, int], ...]) -> TokenCounter:
    return TokenCounter(vocabulary, ranges)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers`` library, on the driver; its content
    travels with the tasks. No tokens are added around a text, and a null text is empty. Repeated rows count each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), tuple(_class_ranges())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for batch in batches:
            n_tokens = []
            for at in range(0, len(batch), 256):
                n_tokens.append(counter.count([t or "" for t in batch.column(1).slice(at, 256).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.concatenate(n_tokens or [np.empty(0, np.int64)]), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
