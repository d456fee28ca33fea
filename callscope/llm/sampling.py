"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = 2**31


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The same rows are chosen in every run and on every partitioning.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(RANGE)) < int(share * RANGE))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, per_class: int,
                   longest: int) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """Texts with their labels (0 or 1) to learn from, and how many labels there are of each.

    About ``per_class`` rows of each label, among those where ``learn_from``
    holds; texts over ``longest`` characters are not learned from, which
    bounds what reaches the driver. Labels may miss documents or be null.
    """
    known = labels.where(learn_from & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    chosen = None
    for kind in counts:
        part = hash_sample(known.where(F.col("_label") == kind), "doc_id", per_class)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return [], counts
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).where(F.length("_text") <= longest)
    # A sample of bounded size, so it is broadcast.
    rows = texts.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").orderBy("doc_id").collect()
    return [(r["_text"], r["_label"]) for r in rows], counts
