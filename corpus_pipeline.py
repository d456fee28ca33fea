"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame; all but the last keep the columns of ``documents``.
``run`` applies them to a folder's documents and writes each step's result to
the cluster's shared folder before the next one reads it, so a lost executor
never costs more than one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import exact_duplicates, jobs, near_duplicates, packing, quality, toxicity
from callscope.sources.store import shared_folder

#: A document goes when it is toxic, or of poor quality, with at least this probability.
SURE = 0.7


def _scored(docs: DataFrame, model, keep) -> DataFrame:
    """The documents whose score ``keep`` accepts. The score's name is longer than that of any column."""
    score = "_" * (1 + max(map(len, docs.columns)))
    return toxicity.score_texts(docs, model, score).where(keep(F.col(score))).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not toxic, by a model learned from the folder's labels."""
    model = toxicity.learn_toxicity(docs, jobs.table(spark, folder, "labels"))
    return _scored(docs, model, lambda toxic: toxic < SURE)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not of poor quality, by a model learned from the folder's labels."""
    model = quality.learn_quality(docs, jobs.table(spark, folder, "labels"))
    return _scored(docs, model, lambda good: good > 1 - SURE)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' tokens in sequences of one length."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    root = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    result = jobs.table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, result, folder).write.parquet(path)
        result = spark.read.parquet(path)
    return result
