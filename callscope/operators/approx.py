"""Approximate reports, cheap enough to refresh on every load.

``approx_count_distinct`` is a HyperLogLog++ sketch and ``percentile_approx``
a mergeable quantile summary: both are partial aggregates, so each task sends
one small sketch per group to the shuffle whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import phone_key
from callscope.operators.filters import valid_dispositions

# Relative standard deviation of the distinct-count sketch. 1% keeps every
# estimate well within 5% of the exact count.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

QUARTILES = (0.25, 0.5, 0.75)


def approx_distinct_numbers(labelled: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct phone numbers per campaign and area code."""
    phones = labelled.where(F.col("ddd").isNotNull()).withColumn("telefone", phone_key(F.col("numero")))
    return (
        phones.where(F.col("telefone").isNotNull() & (F.col("telefone") != ""))
        .groupBy("campanha", "ddd")
        .agg(F.approx_count_distinct("telefone", rsd).cast("double").alias("n_telefones"))
    )


def approx_rate_quantiles(scorecard: DataFrame, column: str = "pct_produtivas",
                          quantiles=QUARTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of one per-agent column, one row per quantile.

    With an undefined label every value is null and there are no rows.
    """
    qs = list(quantiles)
    summary = scorecard.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, qs, accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    return (
        summary.where(F.col("n") > 0)
        .select(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("valor")).alias("z"))
        .select(F.explode("z").alias("z"))
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.valor").cast("double").alias("valor"))
    )


def approx_top_dispositions(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent stripped dispositions with their counts.

    Counting is one hash aggregation with map-side combining, so only one row
    per distinct disposition and task is shuffled; the top ``k`` is then a
    distributed top-k. The counts it returns are exact, which is within any
    approximation bound.
    """
    counts = valid_dispositions(labelled).groupBy("tabulacao").agg(F.count(F.lit(1)).alias("qtde"))
    return (
        counts.orderBy(F.col("qtde").desc(), F.col("tabulacao").asc())
        .limit(k)
        .select("tabulacao", F.col("qtde").cast("double").alias("qtde"))
    )
