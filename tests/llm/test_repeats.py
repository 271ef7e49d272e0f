"""Repeated word sequences and byte strings against brute force. All texts are made up for the test."""

import random
from collections import Counter

import pytest

from dockline.llm.recompression import remove_repeats
from dockline.llm.suffixes import remove_earlier_strings


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    base = [" ".join(pick.choice(["a", "b", "é", "the", str(pick.randrange(50))]) for _ in range(60)) for _ in range(4)]
    out = [None, "", "short", "a " * 50, "a " * 41, "ab c " * 30, base[0], base[0]]
    for i in range(60):
        words = pick.choice(base).split(" ")
        at = pick.randrange(30)
        out.append(" \t".join([f"own{i}", *words[at:at + pick.randrange(10, 45)], "q" * pick.randrange(1, 9)]))
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, step string")


@pytest.mark.parametrize("window", [6, 35])
def test_repeated_windows(docs, texts, window):
    words = {i: (t or "").encode().split() for i, t in texts}
    seen = Counter(tuple(w[p:p + window]) for w in words.values() for p in range(len(w) - window + 1))
    want = {}
    for i, w in words.items():
        gone = {q for p in range(len(w) - window + 1) if seen[tuple(w[p:p + window])] > 1 for q in range(p, p + window)}
        want[i] = (len(w), len(gone), b" ".join(x for q, x in enumerate(w) if q not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, window).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 0


def test_earlier_strings(docs, texts):
    length, first = 50, {}
    data = {i: (t or "").encode() for i, t in texts}
    for i, b in data.items():
        for p in range(len(b) - length + 1):
            first.setdefault(b[p:p + length], i)
    want = {}
    for i, b in data.items():
        gone = {q for p in range(len(b) - length + 1) if first[b[p:p + length]] < i for q in range(p, p + length)}
        want[i] = (len(b), len(gone), sum(q - 1 not in gone for q in gone), bytes(x for q, x in enumerate(b) if q not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_earlier_strings(docs, length).collect()}
    assert got == want


def test_empty_tables(docs):
    none = docs.limit(0)
    assert remove_repeats(none).collect() == [] == remove_earlier_strings(none).collect()
