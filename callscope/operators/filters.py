"""The dashboard's row filters: period, campaigns, area codes, valid
dispositions and business hours.

All are plain predicates, so Catalyst pushes them down; on the stored call
table, which is partitioned by call date, period bounds prune partitions.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import FIRST_BUSINESS_HOUR, LAST_BUSINESS_HOUR, strip_ws

FILTER_COLUMNS = (
    "file_id", "line_no", "numero", "operador", "data_ligacao", "data_ligacao_datetime",
    "data_ligacao_data", "hora_ligacao", "faixa_horaria", "ddd", "campanha", "tabulacao",
)


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def filter_period(calls: DataFrame, start=None, end=None, keep_undated: bool = False) -> DataFrame:
    """Calls dated within [start, end]; absent bounds mean the data's own range.

    Undated calls always drop, unless ``keep_undated`` (for data with no date
    column at all).
    """
    d = F.col("data_ligacao_data")
    cond = d.isNotNull()
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    if keep_undated:
        cond = cond | d.isNull()
    return calls.where(cond)


def filter_segments(calls: DataFrame, campaigns: Iterable[str] = (), ddds: Iterable[str] = ()) -> DataFrame:
    """Keep the chosen campaigns and area codes; an empty list means no filter."""
    campaigns, ddds = list(campaigns), list(ddds)
    if campaigns:
        calls = calls.where(F.col("campanha").isin(campaigns))
    if ddds:
        calls = calls.where(F.col("ddd").isin(ddds))
    return calls


def filter_calls(calls: DataFrame, start=None, end=None, campaigns: Iterable[str] = (),
                 ddds: Iterable[str] = ()) -> DataFrame:
    """The dashboard's period, campaign and area-code filters together."""
    return filter_segments(filter_period(calls, start, end), campaigns, ddds)


def valid_dispositions(labelled: DataFrame) -> DataFrame:
    """Calls with a real disposition, ``tabulacao`` stripped with case kept."""
    return (
        labelled.withColumn("tabulacao", strip_ws(F.col("tabulacao")))
        .where(~F.col("tabulacao").isin("", "-"))
    )


def business_hours(calls: DataFrame, first: int = FIRST_BUSINESS_HOUR,
                   last: int = LAST_BUSINESS_HOUR) -> DataFrame:
    """Calls placed from ``first``:00 to ``last``:59, any day of the week."""
    return calls.where(F.col("hora_ligacao").between(first, last))
