"""Token counts against the tokenizer library. All texts are made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from dockline.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counters():
    with open(PATH, encoding="utf-8") as file:
        mine = tokens.TokenCounter(file.read(), tokens._class_ranges())
    library = Tokenizer.from_file(PATH)
    return mine, lambda texts: [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def mixed_texts(seed, count, longest):
    pick = random.Random(seed)
    parts = ["'", "s", "re", "ll", "'ve", " ", "  ", "\n", "\t", "the", " river", "<|endoftext|>", "<|", "1", "é", "漢字", "　", "...",
             "LL", "𝒳", "🙂", "\x85", "͸", "a" * 40]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(longest))) for _ in range(count)]


def test_counts_equal_the_library(counters):
    mine, library = counters
    pick = random.Random(2)
    texts = mixed_texts(1, 3000, 40) + ["".join(chr(pick.randrange(1, 0x3000)) for _ in range(30)) for _ in range(500)]
    assert mine.count(texts).tolist() == library(texts)


def test_long_texts_are_read_in_slices(counters, monkeypatch):
    mine, library = counters
    monkeypatch.setattr(tokens, "SLICE", 37)
    texts = mixed_texts(3, 300, 200) + ["", "=" * 5000, "ab" * 3000, " " * 999 + "x"]
    assert mine.count(texts).tolist() == library(texts)


def test_forgotten_transitions_are_compiled_again(counters, monkeypatch):
    mine, library = counters
    monkeypatch.setattr(tokens, "SLICE", 64)
    monkeypatch.setattr(mine, "known", tokens.PLACES)
    texts = mixed_texts(4, 50, 100)
    assert mine.count(texts).tolist() == library(texts)


def test_every_row_is_counted(spark):
    rows = [(1, "It's a river."), (1, "It's a river."), (2, None), (None, ""), (3, "a " * 1025)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS n_tokens", "'x' AS n_bytes")
    got = sorted(map(tuple, tokens.count_tokens(docs, PATH).collect()), key=str)
    assert got == sorted([(1, 13, 5, False), (1, 13, 5, False), (2, 0, 0, False), (None, 0, 0, False), (3, 2050, 1026, True)], key=str)
    assert tokens.count_tokens(docs.limit(0), PATH).collect() == []
