"""Whole dashboard pages as single jobs.

``campaign_page`` runs every section of the campaign page for one set of
filters and returns them together, one row per section row, with the row's
columns as JSON. The sections all read one summary of the labelled calls
(one row per campaign, area code, day, hour and raw disposition), computed
once and checkpointed; the reports accept it in place of call rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators import campaigns as C
from callscope.operators.agents import agent_page, agent_scorecard
from callscope.operators import insights as I
from callscope.operators.labels import with_labels
from callscope.operators.filters import filter_calls
from callscope.functions.vocabulary import Vocabulary


def campaign_sections(labelled: DataFrame, campaigns: list[str], start=None, end=None) -> dict[str, DataFrame]:
    follow_ups = C.follow_up_rate(labelled, ("ddd",))
    return {
        "overview_kpis": C.overview_kpis(labelled),
        "hourly_volume": C.hourly_volume(labelled),
        "hourly_positive_rate": C.hourly_positive_rate(labelled),
        "best_time_to_call": C.best_time_to_call(labelled),
        "period_summary": I.period_summary(labelled, start, end),
        "dispositions_by_campaign": C.dispositions_by_campaign(labelled),
        "dispositions_by_area_code": C.dispositions_by_area_code(labelled),
        "rate_heatmap": C.rate_heatmap(labelled, campaigns),
        "campaign_disposition_extremes": C.campaign_disposition_extremes(labelled),
        "top_disposition_by_area_code": C.top_disposition_by_area_code(labelled),
        "daily_volume": C.daily_volume(labelled),
        "daily_positive_rate": C.daily_positive_rate(labelled),
        "daily_anomalies": I.daily_anomalies(labelled),
        "follow_up_rate": follow_ups,
        "rank_follow_ups": I.rank_follow_ups(follow_ups),
    }


def campaign_page(calls: DataFrame, vocab: Vocabulary, start=None, end=None,
                  campaigns=(), ddds=(), defined: bool | None = None) -> DataFrame:
    """Every campaign-page section for the filters, as (secao, linha) rows.

    ``defined`` may pass the label's definedness when it is already known for
    exactly the filtered calls; otherwise one scalar subquery decides it.
    """
    filtered = filter_calls(calls, start, end, campaigns, ddds)
    labelled = with_labels(filtered, vocab, defined=defined)
    # Every section reads one compact summary of the calls. Each section
    # prunes it differently, so Spark would not share it between them; a
    # reliable checkpoint computes it once (one scan of the calls) and cuts
    # the lineage, and the sections then read only the small summary.
    summary = C.call_summary(labelled).checkpoint(eager=True)
    parts = [
        df.select(F.lit(name).alias("secao"), F.to_json(F.struct(*df.columns)).alias("linha"))
        for name, df in campaign_sections(summary, sorted(vocab.campaigns), start, end).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Columns that identify a report's rows; all others are its measures.
REPORT_KEYS = {
    "overview_kpis": (),
    "hourly_volume": ("hora_ligacao", "campanha"),
    "hourly_positive_rate": ("hora_ligacao",),
    "dispositions_by_campaign": ("campanha", "tabulacao"),
    "dispositions_by_area_code": ("ddd", "tabulacao"),
    "area_campaign_rate": ("ddd", "campanha"),
    "campaign_disposition_extremes": ("campanha",),
    "top_disposition_by_area_code": ("ddd",),
    "daily_volume": ("data_ligacao_data", "campanha"),
    "daily_positive_rate": ("data_ligacao_data",),
    "daily_anomalies": ("data_ligacao_data",),
    "follow_up_rate": ("ddd",),
    "agent_page": ("operador",),
}

KEY_COLUMNS = {"data_ligacao_data": "date", "hora_ligacao": "int", "campanha": "string", "ddd": "string",
               "operador": "string", "tabulacao": "string"}


#: What the reports read of the labelled calls.
REPORTED = ("campanha", "ddd", "data_ligacao_data", "hora_ligacao", "tabulacao", "operador", "y", "nao_classificada", "follow_up")


def _measures(name: str, report: DataFrame) -> DataFrame:
    """One row per row and measure of a report."""
    keys = REPORT_KEYS[name]
    text = {f.name for f in report.schema.fields if f.dataType.simpleString() == "string"}
    cells = [
        F.struct(F.lit(c).alias("medida"),
                 (F.lit(None) if c in text else F.col(c)).cast("double").alias("valor"),
                 (F.col(c) if c in text else F.lit(None)).cast("string").alias("texto"))
        for c in report.columns if c not in keys
    ]
    return report.select(
        F.lit(name).alias("relatorio"),
        *((F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c) for c, kind in KEY_COLUMNS.items()),
        F.inline(F.array(*cells)))


def filtered_reports(calls: DataFrame, vocab: Vocabulary, start=None, end=None, campaigns=(), ddds=()) -> DataFrame:
    """The reports of both pages for one choice of period, campaigns and area codes.

    The label is decided on the chosen calls, so a choice without positive
    calls has no rates. One row per report row and measure.
    """
    labelled = with_labels(filter_calls(calls, start, end, campaigns, ddds), vocab).select(*REPORTED).checkpoint()
    sections = campaign_sections(C.call_summary(labelled).checkpoint(), sorted(vocab.campaigns), start, end)
    sections["area_campaign_rate"] = C.area_campaign_rate(labelled)
    sections["agent_page"] = agent_page(agent_scorecard(labelled))
    return reduce(DataFrame.unionByName, (_measures(name, sections[name]) for name in REPORT_KEYS))
