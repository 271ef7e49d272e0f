"""Near-duplicates within large families of less similar texts. All texts are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest

from dockline.llm import near
from dockline.llm.near import near_duplicates

BASE = [f"b{i}" for i in range(200)]


@pytest.mark.parametrize("extra", [60, 120])
def test_a_pair_is_linked_though_less_similar_texts_come_first_in_its_buckets(spark, extra):
    """800 long texts hold the words of two short ones, which are 83 % alike, but are less than 80 % like them."""
    texts = [BASE + [f"a{i}x{j}" for j in range(extra)] for i in range(800)]
    texts += [BASE + [f"t{i}x{j}" for j in range(20)] for i in (2, 3)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.id: r.component_id for r in near_duplicates(rows, 80, 2).collect()}
    assert got[801] == got[800] == 800 and all(got[i] == i for i in range(800))


@pytest.mark.parametrize("part", [16, 1024])
def test_all_that_look_alike_are_found_however_many_share_a_head(spark, monkeypatch, part):
    """300 texts are so alike that in every order most of them have the same first places."""
    monkeypatch.setattr(near, "PART", part)
    docs = spark.createDataFrame([(i, " ".join([*BASE, f"t{i}"])) for i in range(300)], "id long, text string")
    none = spark.createDataFrame([], "node long, component long")
    assert near._look_alikes(docs, docs.select("id"), none, 80, 2).count() == 300 * 299 // 2


def test_the_first_and_last_of_a_large_cell_are_compared():
    """Of 400 sketches in one cell, only those at its ends are alike."""
    pick = np.random.default_rng(5)
    sketches = [pick.bytes(near.PLACES // 4) for _ in range(399)]
    zeros, n = [0] * 400, pa.int64()
    batches = pa.table([
        pa.array(range(400), n), pa.array(range(400), n), pa.array(zeros, n), pa.array(zeros, n), pa.array([1] * 400, n),
        pa.array([*sketches, sketches[0]], pa.binary()), pa.array([bytes(near.ORDERS * near.HEAD)] * 400, pa.binary())],
        ["id", "group", "cell", "order", "side", "sketch", "heads"]).to_batches(max_chunksize=150)
    found = [(r["a"], r["b"]) for b in near._in_cells(iter(batches), near.PLACES * 0.8) for r in b.to_pylist()]
    assert found in ([(0, 399)], [(399, 0)])
