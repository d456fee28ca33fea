"""One ready-to-run job per corpus operator; each takes ``(spark, folder)``.

The folder holds the tables ``documents``, ``pages``, ``labels`` and
``embeddings``. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import (
    alignment,
    exact_duplicates,
    infilling,
    main_text,
    near_duplicates,
    packing,
    pieces,
    quality,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
    vector_search,
)

SHARDS = 24
DROPOUT = 0.1
SEED = 20

#: A score from here on counts as a yes.
YES = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def segment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document under merge dropout, checked by decoding them again."""
    encoded = pieces.encode_texts(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), DROPOUT, SEED)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "lossless")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one with the same text that stays."""
    return exact_duplicates.text_groups(table(spark, folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def _scored(docs: DataFrame, model, held_out: Column) -> DataFrame:
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= YES).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic. A third of the labels is held out to measure the model by."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return _scored(docs, toxicity.learn_toxicity(docs, table(spark, folder, "labels"), ~held_out), held_out)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the smallest identifier among those that it nearly equals, itself included."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality. A quarter of the labels is held out to measure the model by."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return _scored(docs, quality.learn_quality(docs, table(spark, folder, "labels"), ~held_out), held_out)


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; counts of shards differ by one at most."""
    return sharding.shard_documents(table(spark, folder, "documents"), SHARDS, SEED).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4096."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document's bytes."""
    aligned = alignment.align_texts(
        table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups"), 256)).otherwise("")
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for filling in the middle, with digests of the output and of the text rebuilt from it."""
    rebuilt = infilling.restored(F.col("output"), F.col("form"))
    return infilling.fill_in_middle(table(spark, folder, "documents"), seed=1).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(rebuilt, 256).alias("restored_sha256"))


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What quality rules measure of every document, and whether it stays."""
    judged = quality_rules.judge_texts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
