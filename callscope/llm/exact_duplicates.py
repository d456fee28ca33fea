"""Exact duplicates: groups of documents whose texts are equal.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space. Only a digest of each text (SHA-256 and byte length)
travels through the cluster, never the text.

Documents are dealt over the leaves of a tree by a hash of their identifier.
Each leaf reduces its documents to a run: one row per digest with the smallest
identifier and the number of documents. In every following round each node
takes over the runs of ``FAN_IN`` nodes and merges them digest by digest,
until the root holds one row per distinct text. The answer then walks back
through the leaves. A text that makes up a third of the corpus is thus at most
one row per leaf after the first step, so no task ever gathers its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAVES = 64
FAN_IN = 4

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document, the one of its group of equal texts that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Null texts are
    equal to empty ones. Rows that repeat a document's identifier and text
    count as one document. An empty table gives an empty result.
    """
    normal = normal_text(F.col(text_column))
    digests = (
        docs.select(F.col(id_column).alias("doc_id"), normal.alias("_text"))
        .select(
            "doc_id",
            F.unhex(F.sha2("_text", 256)).alias("digest"),
            F.octet_length("_text").alias("n_bytes"),
            F.pmod(F.xxhash64("doc_id"), F.lit(LEAVES)).cast("int").alias("node"),
        )
        .distinct()
        .checkpoint()
    )
    text = ["digest", "n_bytes"]
    leaves = digests.groupBy("node", *text).agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    runs, nodes = leaves, LEAVES
    while nodes > 1:
        runs = runs.groupBy(F.floor(F.col("node") / FAN_IN).cast("int").alias("node"), *text).agg(
            F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        nodes = -(-nodes // FAN_IN)
    answers = leaves.select("node", *text).join(runs.drop("node"), text)
    return digests.join(answers, ["node", *text]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of equal texts, the one with the smallest identifier.

    All columns are kept as they are. Of rows that repeat an identifier, one stays.
    """
    keep = text_groups(docs, id_column, text_column).where("kept").select(F.col("doc_id").alias("_keep"))
    return docs.join(keep, docs[id_column] == keep["_keep"], "left_semi").dropDuplicates([id_column])
