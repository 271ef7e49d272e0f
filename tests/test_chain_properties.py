"""Property test: the distributed chain walk equals a plain walk over random disjoint paths."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from dockline.operators import identity


def _paths(seed: int, n_ids: int):
    rng = random.Random(seed)
    ids = [f"S{i:04d}" for i in range(n_ids)]
    rng.shuffle(ids)
    links, pos = [], 0
    while pos < len(ids):
        length = rng.randint(1, 9)
        path = ids[pos:pos + length]
        links += list(zip(path, path[1:]))
        pos += length
    return ids, links


def _walk(ids, links):
    pred = {b: a for a, b in links}
    out = {}
    for i in ids:
        root, n = i, 1
        while root in pred:
            root, n = pred[root], n + 1
        out[i] = (root, n)
    return out


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), n_ids=st.integers(1, 60))
def test_chain_walk_matches_plain_walk(spark, seed, n_ids):
    ids, links = _paths(seed, n_ids)
    placeable = spark.createDataFrame([(i,) for i in ids], "source_id string")
    link_df = spark.createDataFrame(
        [(a, b, 1.0, 1) for a, b in links], "pred_id string, succ_id string, distance_m double, gap_days long"
    )
    got = {r.source_id: (r.root_id, r.version_no) for r in identity.station_chains(placeable, link_df).collect()}
    assert got == _walk(ids, links)
