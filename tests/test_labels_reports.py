"""Labels, definedness and report semantics on small made-up call tables."""

from __future__ import annotations

import datetime as dt

from callscope import jobs
from callscope.functions.vocabulary import read_vocabulary
from callscope.operators import campaigns as C
from callscope.operators.filters import filter_calls, filter_period, valid_dispositions
from callscope.operators.labels import label_calls, label_definedness, with_labels
from callscope.sources.binding import CALLS_SCHEMA


def _calls(spark, rows):
    """rows: (campanha, ddd, operador, tabulacao, date, hour)."""
    out = []
    for i, (camp, ddd, op, tab, d, h) in enumerate(rows):
        ts = dt.datetime.combine(d, dt.time(h)) if d is not None else None
        out.append((i, i, None, None, op, None, None, None, None, tab, None, ts, d, h if d else None,
                    None, ddd, camp, None, None, None, tab if tab is not None else ""))
    return spark.createDataFrame(out, CALLS_SCHEMA)


D1 = dt.date(2026, 2, 2)
CAMPAIGNS = ["Recadastro", "URA"]


def test_improdutiva_counts_as_positive_and_blanks_stay_in_denominator(spark, vocabulary):
    v = read_vocabulary(vocabulary)
    rows = [("URA", "11", "ana", "Improdutiva", D1, 9), ("URA", "11", "ana", "Caixa postal", D1, 9),
            ("URA", "11", "ana", "", D1, 9), ("URA", "11", "ana", " - ", D1, 9)]
    lab = {r["line_no"]: r for r in label_calls(_calls(spark, rows), v).collect()}
    assert [lab[i]["y"] for i in range(4)] == [1, 0, 0, 0]
    assert [lab[i]["nao_classificada"] for i in range(4)] == [False, False, True, False]
    rate = C.campaign_positive_rate(with_labels(_calls(spark, rows), v)).collect()
    assert rate[0]["taxa_positiva"] == 25.0


def test_label_decided_before_hour_filter(spark, vocabulary):
    v = read_vocabulary(vocabulary)
    rows = [("URA", "11", "ana", "Venda", D1, 9), ("URA", "11", "ana", "Caixa postal", D1, 20)]
    lab = with_labels(_calls(spark, rows), v)
    assert [(r["hora_ligacao"], r["taxa_positiva"]) for r in C.hourly_positive_rate(lab).collect()] == [(9, 100.0)]


def test_ties_go_to_smallest_key(spark, vocabulary):
    v = read_vocabulary(vocabulary)
    rows = [("URA", "21", "bia", "Venda", D1, 9), ("URA", "11", "ana", "Venda", D1, 10),
            ("URA", "21", "bia", "Caixa postal", D1, 9), ("URA", "11", "ana", "Caixa postal", D1, 10),
            ("Recadastro", "", "caio", "Sem interesse", D1, 9), ("Recadastro", "", "caio", "Agendado", D1, 9)]
    lab = with_labels(_calls(spark, rows), v)
    assert C.best_time_to_call(lab).first()["hora_ligacao"] == 9
    assert C.best_area_code(lab).first()["ddd"] == ""
    ext = {r["campanha"]: r for r in C.campaign_disposition_extremes(lab).collect()}
    assert (ext["URA"]["maior_tabulacao"], ext["URA"]["menor_tabulacao"]) == ("Caixa postal", "Caixa postal")
    assert (ext["Recadastro"]["maior_tabulacao"], ext["Recadastro"]["menor_tabulacao"]) == ("Agendado", "Agendado")


def test_filters_exact_and_empty_lists(spark, vocabulary):
    rows = [("URA", "11", "ana", "Venda", D1, 9), ("Recadastro", "21", "bia", "Venda", D1, 9),
            ("URA", "31", "bia", "Venda", None, None)]
    calls = _calls(spark, rows)
    assert filter_calls(calls).count() == 2
    assert filter_calls(calls, campaigns=["Recad"]).count() == 0
    assert filter_calls(calls, campaigns=["URA"], ddds=["11", "21"]).count() == 1
    assert filter_calls(calls, start="2026-02-03").count() == 0
    assert filter_period(calls, keep_undated=True).count() == 3
    assert filter_period(calls, start="2026-02-03", keep_undated=True).count() == 1


def test_positive_terms_can_be_excluded(spark, vocabulary):
    v = read_vocabulary(vocabulary).without_positive(("PRODUTIVA",))
    rows = [("URA", "11", "ana", "Improdutiva", D1, 9), ("URA", "11", "ana", "Venda", D1, 9),
            ("URA", "11", "ana", "Caixa postal", D1, 9)]
    lab = {r["line_no"]: r["y"] for r in label_calls(_calls(spark, rows), v).collect()}
    assert lab == {0: 0, 1: 1, 2: 0}


def test_valid_dispositions_drop_padded_dash(spark, vocabulary):
    v = read_vocabulary(vocabulary)
    rows = [("URA", "11", "ana", " - ", D1, 9), ("URA", "11", "ana", "\tVenda ", D1, 9), ("URA", "11", "ana", "", D1, 9)]
    got = [r["tabulacao"] for r in valid_dispositions(with_labels(_calls(spark, rows), v)).collect()]
    assert got == ["Venda"]


def test_reports_from_a_call_summary_equal_reports_from_calls(spark, data_dir):
    from collections import Counter

    from callscope import jobs
    from callscope.plans import pages as P

    lab = jobs.open_folder(spark, f"{data_dir}/odd").labelled()
    summary = C.call_summary(lab)
    from_rows = P.campaign_sections(lab, CAMPAIGNS)
    from_summary = P.campaign_sections(summary, CAMPAIGNS)
    for name, df in from_rows.items():
        assert Counter(map(tuple, df.collect())) == Counter(map(tuple, from_summary[name].collect())), name
    page = jobs.campaign_page(spark, f"{data_dir}/odd")
    assert set(r["secao"] for r in page.select("secao").distinct().collect()) <= set(from_rows)


def test_heatmap_has_a_column_for_every_campaign_of_the_vocabulary(spark, vocabulary):
    extra = spark.createDataFrame([(999, "campaign_folder", "Ocorrências Quinta", "Quinta")], vocabulary.schema)
    v = read_vocabulary(vocabulary.union(extra))
    lab = with_labels(_calls(spark, [("Quinta", "11", "ana", "Venda", D1, 9), ("URA", "11", "ana", "Caixa postal", D1, 9),
                                     ("URA", "21", "ana", "Venda", D1, 9)]), v)
    rows = {r["ddd"]: r for r in C.rate_heatmap(lab, sorted(v.campaigns)).collect()}
    assert (rows["11"]["Quinta"], rows["11"]["URA"], rows["21"]["Quinta"], rows["21"]["URA"]) == (100.0, 0.0, 0.0, 100.0)


def test_heatmap_holds_the_rates_by_area_and_campaign(spark, data_dir):
    folder = f"{data_dir}/odd"
    heat = {(r["ddd"], c): r[c] for r in jobs.rate_heatmap(spark, folder).collect() for c in r.asDict() if c != "ddd"}
    rates = {(r["ddd"], r["campanha"]): r["taxa_positiva"] for r in jobs.area_campaign_rate(spark, folder).collect()}
    assert rates and {k: v for k, v in heat.items() if v} == {k: v for k, v in rates.items() if v}


def test_funnel_counts_later_stages_in_earlier_ones(spark, data_dir):
    rows = jobs.campaign_funnel(spark, f"{data_dir}/odd").collect()
    volume = {(r["campanha"], r["data_ligacao_data"]): r["qtde"] for r in jobs.daily_volume(spark, f"{data_dir}/odd").collect()}
    assert {(r["campanha"], r["data_ligacao_data"]): r["discadas"] for r in rows} == volume
    assert all(r["discadas"] >= r["atendidas"] >= r["contatadas"] >= r["positivas"] for r in rows)
    assert sum(r["contatadas"] for r in rows) > sum(r["positivas"] for r in rows) > 0


def test_filtered_reports_decide_the_label_on_the_chosen_calls(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = jobs.filtered_reports(spark, folder).collect()
    chosen = filter_calls(jobs.load_calls(spark, folder), "2026-01-05", "2026-01-30", ["Recadastro", "URA"], ["11", "21", "31"])
    assert chosen.count() == next(r["valor"] for r in found if r["medida"] == "total_ligacoes")
    assert {r["relatorio"] for r in found} >= {"agent_page", "hourly_positive_rate", "area_campaign_rate", "daily_volume"}
    none = jobs.filtered_reports(spark, folder, campaigns=("no such campaign",)).collect()
    assert {r["relatorio"] for r in none} == {"overview_kpis"}
