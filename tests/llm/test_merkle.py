"""Merkle manifests against trees built in plain Python. All rows are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from dockline.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def proof(levels, at):
    out = []
    for level in levels[:-1]:
        run = at // 3 * 3
        out.append(("".join(level[run:at]), "".join(level[at + 1:run + 3])))
        at //= 3
    return out


def test_roots_and_proofs_equal_a_tree_built_by_hand(spark):
    # One large source that needs a second tier of levels, a lone row, a null source, an empty name and repeated rows.
    rows = [(i, "big", f"text {i}") for i in range(2500)] + [(7, "one", None), (1, None, "a"), (1, None, "a"), (None, None, "b"), (3, "", "c"), (4, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("*", merkle.leaf_digest("doc_id", "text").alias("leaf"), F.lit("x").alias("Root"), F.lit(1).alias("tree"))
    got = merkle.merkle_manifest(leaves).withColumn("again", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    value = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    by_source = {}
    for i, source, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_source.setdefault(source, []).append(((i, text), digest(value(i), value(text))))
    names = sorted(by_source, key=lambda s: (s is not None, s or ""))
    trees = {s: tree([leaf for _, leaf in by_source[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    want = [(s, key, leaf, trees[s][-1][0], top[-1][0], str(proof(trees[s], i) + proof(top, k)))
            for k, s in enumerate(names) for i, (key, leaf) in enumerate(by_source[s])]
    found = [(r.source, (r.doc_id, r.text), r.leaf, r.subroot, r.root, str([tuple(x) for x in r.proof])) for r in got]
    order = lambda r: str(r)
    assert sorted(found, key=order) == sorted(want, key=order)
    assert all(r.again == r.root and r.tree == 1 for r in got)


def test_a_changed_text_breaks_only_its_own_proof(spark):
    docs = spark.createDataFrame([(i, "s", f"t{i}") for i in range(10)], "doc_id long, source string, text string")
    now = F.when(F.col("doc_id") == 4, F.lit("other")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.leaf_digest("doc_id", "text").alias("leaf"), merkle.leaf_digest("doc_id", now).alias("now"))
    checked = merkle.merkle_manifest(leaves).where(merkle.folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in checked.collect()] == [4]


def test_an_empty_table_has_no_root(spark):
    none = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.merkle_manifest(none).collect() == []
