"""The command-line runner."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.__main__ import available_jobs, main
from callscope.plans.pages import campaign_page

from helpers import as_counter


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "load_calls" in listed and "agent_page" in listed and "open_folder" not in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, data_dir, scratch):
    out = f"{scratch}/best_campaign"
    assert main(["best_campaign", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["campanha", "taxa_positiva"]


def test_reports_on_chosen_calls(spark, data_dir, scratch):
    folder, out = f"{data_dir}/sf0.01", f"{scratch}/volume"
    assert main(["daily_volume", folder, "--out", out, "--start", "2026-01-05", "--end", "2026-01-30",
                 "--campaign", "URA", "--campaign", "Recadastro", "--area-code", "11"]) == 0
    kept = jobs.load_calls(spark, folder).where(
        "data_ligacao_data BETWEEN '2026-01-05' AND '2026-01-30' AND campanha IN ('URA', 'Recadastro') AND ddd = '11'")
    expected = kept.groupBy("data_ligacao_data", "campanha").agg(F.count(F.lit(1)))
    found = as_counter(spark.read.parquet(out).select("data_ligacao_data", "campanha", "qtde").collect())
    assert found and found == as_counter(expected.collect())


def test_jobs_about_files_refuse_filters(data_dir):
    with pytest.raises(SystemExit):
        main(["export_manifest", f"{data_dir}/sf0.001", "--campaign", "URA"])


def test_pages_follow_the_choice(spark, data_dir):
    opened = jobs.open_folder(spark, f"{data_dir}/sf0.01")
    choice = {"start": "2026-01-05", "end": "2026-01-30", "campaigns": ["URA"], "ddds": ["11", "21"]}
    chosen = opened.chosen(**choice)
    agents = {r["operador"]: r["total_ligacoes"] for r in jobs.agent_page(spark, chosen).collect()}
    counted = chosen.calls().where("operador IS NOT NULL").groupBy("operador").count()
    assert agents == dict(map(tuple, counted.collect()))
    expected = campaign_page(opened.calls(), opened.vocab, **choice).where("secao != 'period_summary'")
    assert as_counter(jobs.campaign_page(spark, chosen).where("secao != 'period_summary'").collect()) == as_counter(expected.collect())
    # A choice without a positive call has no rates; all calls together have.
    none = opened.chosen(start="1999-01-01", end="1999-01-02")
    assert jobs.daily_positive_rate(spark, none).isEmpty() and not jobs.daily_positive_rate(spark, opened).isEmpty()
