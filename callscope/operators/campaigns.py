"""Campaign-page reports: volumes, positive rates and disposition counts.

Every report is one grouped aggregation over labelled calls (see
``labels.with_labels``), so Spark plans a partial aggregation before the
shuffle: only one row per group and task crosses the network, however skewed
the groups are. Rates divide positive calls by all calls of the group (blank
dispositions stay in the denominator) and are rounded to one decimal with
halves to even. When the label is undefined, ``y`` is null everywhere, the
positive count is null, and rate reports drop every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import iso_weekday, pct1, ratio_pct, strip_ws, week_start
from callscope.operators.filters import business_hours, valid_dispositions


# Column holding the number of calls a row stands for, in a call summary.
WEIGHT = "_calls"

# Grain of the summary behind the campaign page: every campaign-page report
# groups by a subset of these columns (the disposition kept raw).
SUMMARY_KEYS = ("campanha", "ddd", "data_ligacao_data", "hora_ligacao", "tabulacao")


def call_summary(labelled: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Labelled calls reduced to one row per combination of ``keys``.

    Each row carries its number of calls, positive calls (null when the label
    is undefined), follow-ups and unclassified calls. Every report of this
    module accepts the summary in place of call rows and gives the same
    result, while the summary is far smaller than the calls: one scan and one
    (partially aggregated) shuffle can then feed many reports.
    """
    return labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(WEIGHT),
        F.sum("y").alias("y"),
        count_flag(labelled, "follow_up").alias("follow_up"),
        count_flag(labelled, "nao_classificada").alias("nao_classificada"),
    )


def _weighted(df: DataFrame) -> bool:
    return WEIGHT in df.columns


def n_calls(df: DataFrame) -> Column:
    """Number of calls: rows of call data, or summed weights of a summary."""
    return F.sum(WEIGHT).cast("bigint") if _weighted(df) else F.count(F.lit(1))


def count_flag(df: DataFrame, flag: str) -> Column:
    """Calls with a boolean flag set (summaries hold the count instead)."""
    return F.sum(flag).cast("bigint") if _weighted(df) else F.count_if(flag)


def n_positive() -> Column:
    """Calls with y = 1; null when the label is undefined."""
    return F.sum("y").cast("bigint")


def positive_rate(df: DataFrame) -> Column:
    return pct1(F.sum("y"), n_calls(df))


def _rate_by(labelled: DataFrame, keys: list[str], name: str = "taxa_positiva") -> DataFrame:
    return (
        labelled.groupBy(*keys)
        .agg(positive_rate(labelled).alias(name))
        .where(F.col(name).isNotNull())
    )


def overview_kpis(labelled: DataFrame) -> DataFrame:
    """Calls, positive rate (null when undefined) and distinct raw dispositions."""
    return labelled.agg(
        n_calls(labelled).alias("total_ligacoes"),
        positive_rate(labelled).alias("taxa_positiva"),
        F.count_distinct("tabulacao").alias("tabulacoes_distintas"),
    )


def hourly_volume(labelled: DataFrame) -> DataFrame:
    return (
        business_hours(labelled)
        .groupBy("hora_ligacao", "campanha")
        .agg(n_calls(labelled).alias("qtde"))
    )


def hourly_positive_rate(labelled: DataFrame) -> DataFrame:
    """Rate per business hour, campaigns pooled; label decided before the hour filter."""
    return _rate_by(business_hours(labelled), ["hora_ligacao"])


def campaign_hour_rate(labelled: DataFrame) -> DataFrame:
    return (
        business_hours(labelled)
        .groupBy("campanha", "hora_ligacao")
        .agg(n_calls(labelled).alias("n_calls"), positive_rate(labelled).alias("taxa_positiva"))
        .where(F.col("taxa_positiva").isNotNull())
    )


def campaign_positive_rate(labelled: DataFrame) -> DataFrame:
    return _rate_by(labelled, ["campanha"])


def area_code_positive_rate(labelled: DataFrame) -> DataFrame:
    return _rate_by(labelled.where(F.col("ddd").isNotNull()), ["ddd"])


def area_campaign_rate(labelled: DataFrame) -> DataFrame:
    return _rate_by(labelled.where(F.col("ddd").isNotNull()), ["ddd", "campanha"])


def rate_heatmap(labelled: DataFrame, campaigns: list[str]) -> DataFrame:
    """Area code by campaign rate matrix; absent cells are 0, like a true 0%.

    ``campaigns`` fixes the pivot columns, so no extra pass discovers them.
    """
    cells = area_campaign_rate(labelled)
    return (
        cells.groupBy("ddd")
        .pivot("campanha", campaigns)
        .agg(F.first("taxa_positiva"))
        .na.fill(0.0)
    )


def dispositions_by_campaign(labelled: DataFrame) -> DataFrame:
    return (
        valid_dispositions(labelled)
        .groupBy("campanha", "tabulacao")
        .agg(n_calls(labelled).alias("qtde"))
    )


def dispositions_by_area_code(labelled: DataFrame) -> DataFrame:
    return (
        valid_dispositions(labelled.where(F.col("ddd").isNotNull()))
        .groupBy("ddd", "tabulacao")
        .agg(n_calls(labelled).alias("qtde"))
    )


def daily_volume(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("data_ligacao_data", "campanha").agg(n_calls(labelled).alias("qtde"))


def daily_positive_rate(labelled: DataFrame) -> DataFrame:
    """Unrounded daily rate, the series the anomaly alerts test."""
    return (
        labelled.groupBy("data_ligacao_data")
        .agg(ratio_pct(F.sum("y"), n_calls(labelled)).alias("taxa_positiva"))
        .where(F.col("taxa_positiva").isNotNull())
    )


def dialed_volume(labelled: DataFrame, by: tuple[str, ...] = ("ddd",)) -> DataFrame:
    """All calls dialled per key, whatever their disposition."""
    return (
        labelled.where(F.col("ddd").isNotNull())
        .groupBy(*by)
        .agg(n_calls(labelled).alias("discado"))
    )


def follow_up_rate(labelled: DataFrame, by: tuple[str, ...] = ("ddd",)) -> DataFrame:
    """Follow-ups over all calls dialled, for keys with at least one follow-up.

    One aggregation carries both counts, so the dialled denominator needs no
    separate grouping and no join.
    """
    return (
        labelled.where(F.col("ddd").isNotNull())
        .groupBy(*by)
        .agg(
            count_flag(labelled, "follow_up").alias("qtde_follow_up"),
            n_calls(labelled).alias("discado"),
        )
        .where(F.col("qtde_follow_up") > 0)
        .withColumn("pct_sobre_discado", pct1(F.col("qtde_follow_up"), F.col("discado")))
    )


def campaign_disposition_extremes(labelled: DataFrame) -> DataFrame:
    """Most and least frequent valid disposition per campaign.

    Ties go to the smallest text: ``min_by`` over (-count, text) and
    (count, text) orderings, one aggregation over the disposition counts.
    """
    counts = dispositions_by_campaign(labelled)
    return counts.groupBy("campanha").agg(
        F.min_by("tabulacao", F.struct((-F.col("qtde")).alias("k"), F.col("tabulacao"))).alias("maior_tabulacao"),
        F.max("qtde").alias("qtde_maior"),
        F.min_by("tabulacao", F.struct(F.col("qtde"), F.col("tabulacao"))).alias("menor_tabulacao"),
        F.min("qtde").alias("qtde_menor"),
    )


def top_disposition_by_area_code(labelled: DataFrame) -> DataFrame:
    counts = dispositions_by_area_code(labelled)
    return counts.groupBy("ddd").agg(
        F.min_by("tabulacao", F.struct((-F.col("qtde")).alias("k"), F.col("tabulacao"))).alias("tabulacao"),
        F.max("qtde").alias("qtde"),
    )


def status_disposition_crosstab(labelled: DataFrame) -> DataFrame:
    """Calls and positives per (status, classification, stripped disposition)."""
    return (
        labelled.withColumn("tabulacao", strip_ws(F.col("tabulacao")))
        .groupBy("status", "classificacao", "tabulacao")
        .agg(n_calls(labelled).alias("n_calls"), n_positive().alias("n_positivas"))
    )


def monthly_campaign_summary(labelled: DataFrame) -> DataFrame:
    return (
        labelled.withColumn("mes", F.trunc("data_ligacao_data", "month"))
        .groupBy("campanha", "mes")
        .agg(
            n_calls(labelled).alias("n_calls"),
            n_positive().alias("n_positivas"),
            count_flag(labelled, "follow_up").alias("n_follow_up"),
            count_flag(labelled, "nao_classificada").alias("n_nao_classificadas"),
        )
        .withColumn("taxa_positiva", pct1(F.col("n_positivas"), F.col("n_calls")))
    )


def weekly_positive_rate(labelled: DataFrame) -> DataFrame:
    return (
        labelled.withColumn("semana", week_start("data_ligacao_data"))
        .groupBy("campanha", "semana")
        .agg(n_calls(labelled).alias("n_calls"), positive_rate(labelled).alias("taxa_positiva"))
        .where(F.col("taxa_positiva").isNotNull())
    )


def mailing_positive_rate(labelled: DataFrame) -> DataFrame:
    return (
        labelled.where(F.col("mailing").isNotNull())
        .groupBy("campanha", "mailing")
        .agg(n_calls(labelled).alias("n_calls"), positive_rate(labelled).alias("taxa_positiva"))
    )


def shift_positive_rate(labelled: DataFrame) -> DataFrame:
    return (
        labelled.where(F.col("faixa_horaria").isNotNull())
        .groupBy("campanha", "faixa_horaria")
        .agg(n_calls(labelled).alias("n_calls"), positive_rate(labelled).alias("taxa_positiva"))
    )


def weekday_hour_volume(labelled: DataFrame) -> DataFrame:
    return (
        labelled.withColumn("dia_semana", iso_weekday("data_ligacao_data").cast("int"))
        .groupBy("dia_semana", "hora_ligacao")
        .agg(n_calls(labelled).alias("n_calls"), n_positive().alias("n_positive"))
    )


def best_of(rates: DataFrame, key: str, rate: str = "taxa_positiva") -> DataFrame:
    """The row with the highest rounded rate; ties to the smallest key.

    A distributed top-1 (TakeOrderedAndProject), never a full sort.
    """
    return rates.orderBy(F.col(rate).desc(), F.col(key).asc()).limit(1)


def best_time_to_call(labelled: DataFrame) -> DataFrame:
    return best_of(hourly_positive_rate(labelled), "hora_ligacao")


def best_campaign(labelled: DataFrame) -> DataFrame:
    return best_of(campaign_positive_rate(labelled), "campanha")


def best_area_code(labelled: DataFrame) -> DataFrame:
    return best_of(area_code_positive_rate(labelled), "ddd")


def best_time_to_call_by_campaign(labelled: DataFrame) -> DataFrame:
    """Per campaign, the business hour with the highest rounded rate (earliest on ties)."""
    rates = campaign_hour_rate(labelled)
    best = F.min_by(
        F.struct("hora_ligacao", "taxa_positiva", "n_calls"),
        F.struct((-F.col("taxa_positiva")).alias("k"), F.col("hora_ligacao")),
    )
    return rates.groupBy("campanha").agg(best.alias("b")).select(
        "campanha", "b.hora_ligacao", "b.taxa_positiva", "b.n_calls")


def campaign_funnel(labelled: DataFrame, terms: DataFrame) -> DataFrame:
    """Per campaign and day: calls dialled, answered, contacted and positive.

    ``terms`` holds, for a ``stage``, the ``term`` that a ``source_column`` has
    in calls that reached it; it is a fixed table of a few rows. A call that
    reached a stage counts in all earlier ones.
    """
    reached = {"answered": F.lit(False), "contacted": F.lit(False)}
    for r in terms.collect():
        value = F.upper(strip_ws(F.col(r["source_column"])))
        reached[r["stage"]] = reached[r["stage"]] | F.coalesce(value == r["term"], F.lit(False))
    positive = F.coalesce(F.col("y") == 1, F.lit(False))
    contacted = reached["contacted"] | positive
    return labelled.groupBy("campanha", "data_ligacao_data").agg(
        F.count(F.lit(1)).alias("discadas"),
        F.count_if(reached["answered"] | contacted).alias("atendidas"),
        F.count_if(contacted).alias("contatadas"),
        F.sum("y").cast("bigint").alias("positivas"),
    )
