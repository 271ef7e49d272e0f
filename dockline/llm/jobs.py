"""One function (spark, input folder) -> DataFrame per corpus job.

Each job applies an operator of this package to its whole table and reports per row
what the operator decided; texts are reported by their SHA-256.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.dialogue import rotate_perspectives
from dockline.llm.mixing import mix_sources
from dockline.llm.near import near_duplicates
from dockline.llm.packing import pack, token_pieces
from dockline.llm.quality import judge_quality
from dockline.llm.recompression import remove_repeats
from dockline.llm.suffixes import remove_earlier_strings
from dockline.llm.tokens import count_tokens
from dockline.llm.topk import top_k, whole_vectors
from dockline.llm.toxicity import grade_toxicity, train


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The vocabulary file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """The vocabulary file for counting tokens, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because 35 words in a row around them occur elsewhere too."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, placed in as few sequences of 2,048 tokens as possible."""
    return pack(token_pieces(table(spark, folder, "documents"), word_tokenizer()))


def perspective_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with the ranges to train on."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How severe each document's toxicity is expected to be, learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    return grade_toxicity(docs, train(docs, table(spark, folder, "labels")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of good text, and whether it is within its language's limits."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles overlap by at least 80 %."""
    return near_duplicates(table(spark, folder, "documents"), 80, 2).withColumnRenamed("id", "doc_id")


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses because an earlier document holds the 50 bytes around them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_earlier_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("id % 50 = 0"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which ones exceed a context of 1,024."""
    return count_tokens(table(spark, folder, "documents"), byte_tokenizer())
