"""Whom to call again: the yield of promised follow-ups, and a plan for the next day."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import FIRST_BUSINESS_HOUR, LAST_BUSINESS_HOUR, pct1
from callscope.functions.joins import join_small
from callscope.functions.ranking import global_row_number
from callscope.operators.filters import business_hours
from callscope.operators.labels import normalized
from callscope.operators.model import files_with_outcomes, split
from callscope.operators.quality import with_phone

PLANNED_DAY = dt.date(2026, 2, 1)

#: Calls at the average rate that each hour and area code starts with, so that rare ones stay near it.
PRIOR_CALLS = 200


def follow_up_conversion(labelled: DataFrame) -> DataFrame:
    """Per area code and kind of promise: how many follow-ups are called again and succeed, and how soon.

    A number's promise is its earliest follow-up call. Only strictly later calls,
    of any campaign, answer it; it is converted by a positive one that is not
    again a follow-up. There is no row when the label is undefined.

    Calls are combined to one row for each number and instant before they meet
    the promises, of which there is one for each number.
    """
    calls = with_phone(labelled.where(F.col("y").isNotNull()))
    at = F.col("data_ligacao_datetime")
    promises = calls.where("follow_up").groupBy("telefone").agg(
        F.min(F.struct(at.alias("at"), normalized().alias("promessa"), "ddd")).alias("_promise"))
    instants = calls.groupBy("telefone", at).agg(F.max((F.col("y") == 1) & ~F.col("follow_up")).alias("_won"))
    answers = instants.join(promises, "telefone").where(at > F.col("_promise.at")).groupBy("telefone").agg(
        F.lit(True).alias("_redialled"), F.min(F.when(F.col("_won"), at)).alias("_won_at"))
    converted = F.count("_won_at")
    return promises.join(answers, "telefone", "left").groupBy("_promise.ddd", "_promise.promessa").agg(
        F.count(F.lit(1)).alias("n_promessas"),
        F.count("_redialled").alias("n_rediscadas"),
        converted.alias("n_convertidas"),
        pct1(converted, F.count(F.lit(1))).alias("taxa_conversao"),
        F.avg(F.datediff(F.to_date("_won_at"), F.to_date("_promise.at"))).alias("dias_medios"),
    )


def _log_odds(positive: int, calls: int, rate: float, prior: int) -> float:
    """Log odds of a positive call, starting from ``prior`` calls at ``rate``."""
    p = (positive + prior * rate) / (calls + prior)
    return math.log(p / (1 - p))


def _chance(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def dial_plan(labelled: DataFrame, day: dt.date = PLANNED_DAY) -> DataFrame:
    """Every number not won before ``day``, by its best chance of a positive call, with the hour for it.

    The chance comes from the number's area code and the hour, by naive Bayes
    over the calls before ``day``: odds of the hour times odds of the area code,
    against those of all calls. Calls of files that record no disposition teach
    nothing. Which campaign called a number before says nothing about its next
    call, so it is not used. There is no row when the label is undefined.

    Only counts for each area code and hour reach Spark's driver, about a
    thousand at most.
    """
    earlier, _ = split(labelled, day)
    before = with_phone(earlier.where(F.col("y").isNotNull())).withColumn("area", F.substring("telefone", 1, 2))
    taught = join_small(business_hours(before), files_with_outcomes(earlier), "file_id", "left_semi", salt=F.col("line_no"))
    counts = taught.groupBy("area", "hora_ligacao").agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n")).collect()

    def log_odds(rows, rate, prior):
        return _log_odds(sum(r.p for r in rows), sum(r.n for r in rows), rate, prior)

    average = log_odds(counts, 0.5, 2)
    rate = _chance(average)
    hours = [log_odds([r for r in counts if r.hora_ligacao == hour], rate, PRIOR_CALLS)
             for hour in range(FIRST_BUSINESS_HOUR, LAST_BUSINESS_HOUR + 1)]
    chances = []
    for area in sorted({r.area for r in counts}):
        shift = log_odds([r for r in counts if r.area == area], rate, PRIOR_CALLS) - average
        chances.append((area, [_chance(hour + shift) for hour in hours]))
    areas = labelled.sparkSession.createDataFrame(chances, "area string, _chances array<double>")
    unknown = F.array(*(F.lit(_chance(hour)) for hour in hours))

    open_numbers = before.groupBy("telefone", "area").agg(F.count(F.lit(1)).alias("n_calls"), F.max("y").alias("_won")).where("_won = 0")
    planned = open_numbers.join(F.broadcast(areas), "area", "left").select(
        "telefone", "n_calls", F.coalesce("_chances", unknown).alias("p_por_hora"))
    best = F.array_max("p_por_hora")
    first_best = F.array_position("p_por_hora", best) + (FIRST_BUSINESS_HOUR - 1)
    return global_row_number(
        planned.withColumn("melhor_hora", first_best.cast("int")).checkpoint(), [best.desc(), F.col("telefone")], "posicao")
