"""Repeated ids, nulls and columns named like results. All rows are made up for the test."""

from pyspark.sql import functions as F

from dockline.llm.near import near_duplicates
from dockline.llm.packing import pack
from dockline.llm.recompression import remove_repeats
from dockline.llm.suffixes import remove_earlier_strings
from dockline.llm.winnowing import with_chosen_grams

LONG = " ".join(f"w{i}" for i in range(60))


def test_an_id_with_several_texts_has_one_that_links(spark):
    rows = [(1, None), (1, LONG), (1, " \n"), (2, LONG + " more"), (3, "a b c d e f"), (3, LONG + " even more"), (3, None), (None, LONG), (4, None), (4, "")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80, 2).collect()
    assert len(got) == len(rows)
    assert {r.component_id for r in got if r.id == 2} == {1} and {r.component_id for r in got if r.id == 1} == {1}
    assert {r.component_id for r in got if r.id == 3} <= {1, 3} and {r.component_id for r in got if r.id == 4} == {4}


def test_copies_of_a_text_left_out_keep_their_links(spark):
    other = " ".join(f"z{i}" for i in range(60))
    rows = [(1, LONG), (1, other), (2, LONG), (3, LONG + " end"), (4, other), (5, other + " end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80, 2).collect()
    found = {r.id: r.component_id for r in got if r.id > 1}
    assert {r.component_id for r in got if r.id == 1} == {1}
    assert found in ({2: 1, 3: 1, 4: 4, 5: 4}, {2: 2, 3: 2, 4: 1, 5: 1})


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(1, LONG, "own"), (2, LONG + " x", None), (3, None, "own")], "doc_id long, text string, other string")
    clash = docs.selectExpr("*", *(f"'old' AS {c}" for c in ("kept_text", "n_words", "N_removed", "__chunk", "n_bytes", "n_spans", "kept_bytes")))
    words = {r.doc_id: r for r in remove_repeats(clash).collect()}
    assert (words[2].kept_text, words[2].n_words, words[2].n_removed, words[2].other, words[2].n_bytes) == ("x", 61, 60, None, "old")
    found = {r.doc_id: r for r in remove_earlier_strings(clash).collect()}
    assert found[2].kept_bytes == b" x" and found[1].n_removed == 0 and found[3].n_bytes == 0 and found[1].other == "own"
    pieces = spark.createDataFrame([(1, 0, 5, "old"), (2, 0, 3, "old")], "doc_id long, piece int, length long, sequence_id string")
    packed = pack(pieces.selectExpr("*", "0L AS ids_crc32", "'old' AS offset", "'old' AS __rank"), 8).collect()
    assert {(r.sequence_id, r.offset) for r in packed} == {(0, 0), (0, 5)}
    grams = with_chosen_grams(docs.withColumn("__g", F.lit("old")).withColumn("__few_g", F.lit("old")), "text", "g").first()
    assert grams["__g"] == grams["__few_g"] == "old" and grams.g
