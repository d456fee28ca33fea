"""Binding lines to canonical columns, on small made-up exports with odd rows."""

from __future__ import annotations

import datetime as dt

from callscope.functions.vocabulary import read_vocabulary
from callscope.sources import binding as B
from callscope.sources.manifest import export_manifest, header_mapping

from helpers import export_file, landed, std_line


def _vocab(vocabulary):
    return read_vocabulary(vocabulary)


def test_manifest_path_fields(spark, vocabulary):
    files = [
        export_file(1, "Ocorrências Recadastro/2026/Fevereiro/a+b 1.csv"),
        export_file(2, "Ocorrências URA/Fevereiro/lote_1/export.csv"),
        export_file(3, "Relatórios/2026/Janeiro/x.csv"),
        export_file(4, "Ocorrencias Recadastro/2026/Janeiro/x.csv"),
        # the same folder name in decomposed Unicode is a different name
        export_file(5, "Ocorrências URA/2026/MARÇO/x[1].csv"),
        export_file(6, "Ocorrências Recadastro/2025/dezembro/notes.txt"),
        export_file(7, "Ocorrências Repescagem/2024/2025/MARÇO/x.csv", header=None, size=0, encoding=None),
    ]
    ld = landed(spark, files, [], vocabulary)
    rows = {r["file_id"]: r for r in export_manifest(ld.export_files, _vocab(vocabulary)).collect()}
    assert sorted(rows) == [1, 2, 7]
    assert (rows[1]["campanha"], rows[1]["ano_pasta"], rows[1]["mes_pasta"], rows[1]["arquivo_origem"]) == (
        "Recadastro", "2026", "Fevereiro", "a+b 1.csv")
    assert (rows[2]["campanha"], rows[2]["ano_pasta"], rows[2]["mes_pasta"]) == ("URA", None, "Fevereiro")
    assert (rows[7]["ano_pasta"], rows[7]["mes_pasta"]) == ("2025", "MARÇO")


def test_header_mapping_cleans_and_flags_collisions(spark, vocabulary):
    header = ["﻿ Número ", "Numero", "SubclassificaÃ§Ã£o", "Data que ligou ", "Ramal"]
    ld = landed(spark, [export_file(1, "Ocorrências URA/Fevereiro/x.csv", header=header)], [], vocabulary)
    v = _vocab(vocabulary)
    rows = sorted(header_mapping(export_manifest(ld.export_files, v, keep_layout=True), v).collect(),
                  key=lambda r: r["position"])
    assert [(r["clean_name"], r["canonical"], r["collides"]) for r in rows] == [
        ("Número", "numero", True), ("Numero", "numero", True),
        ("SubclassificaÃ§Ã£o", "subclassificacao", False), ("Data que ligou", "data_ligacao", False),
        ("Ramal", None, False),
    ]


def test_binding_tokens_short_long_and_collisions(spark, vocabulary):
    header = ["Número", "Numero", "Operador", "Subclassificação", "Data que ligou", "Mailing"]
    files = [export_file(1, "Ocorrências URA/Fevereiro/x.csv", header=header)]
    lines = [
        (1, 1, ["-", "11900000001", "ana", "Venda", "02/02/2026 08:00:00", "m1"]),   # first non-null wins
        (1, 2, ["21900000002", "11900000002", " - ", "nan", "02/02/2026 09:00:00", ""]),  # untrimmed tokens
        (1, 3, ["31900000003", "", "bia"]),                                              # short line
        (1, 4, ["1", "2", "3", "4", "5", "6", "surplus"]),                               # over-long line
        (1, 4, ["1", "2", "3", "4", "5", "6", "surplus"]),                               # repeated landing
        (1, 5, ["", "", "", "", "", ""]),
    ]
    v = _vocab(vocabulary)
    ld = landed(spark, files, lines, vocabulary)
    bound = {r["line_no"]: r for r in B.loaded(B.bind_landed(ld, v)).collect()}
    assert sorted(bound) == [1, 2, 3, 5]
    assert bound[1]["numero"] == "11900000001" and bound[1]["mailing"] == "m1"
    assert bound[2]["numero"] == "21900000002" and bound[2]["operador"] == " - "
    assert bound[2]["subclassificacao"] is None and bound[2]["mailing"] is None
    assert bound[3]["operador"] == "bia" and bound[3]["data_ligacao"] is None
    assert all(bound[5][c] is None for c in ("numero", "operador", "subclassificacao", "data_ligacao"))
    q = B.quarantined(B.bind_landed(ld, v)).collect()
    assert [(r["line_no"], r["n_fields"], r["n_header"]) for r in q] == [(4, 7, 6), (4, 7, 6)]


def test_enrichment_and_per_file_fallback(spark, vocabulary):
    no_phone = ["Operador", "Subclassificação", "Data que ligou"]
    no_date = ["Número", "Operador", "Subclassificação"]
    files = [
        export_file(1, "Ocorrências URA/Fevereiro/a.csv"),
        export_file(2, "Ocorrências URA/Fevereiro/b.csv"),
        export_file(3, "Ocorrências URA/Fevereiro/c.csv", header=no_phone),
        export_file(4, "Ocorrências URA/Fevereiro/d.csv", header=no_date),
    ]
    lines = [
        std_line(1, 1, when="02/02/2026 08:00:00"),
        std_line(1, 2, when="2026-02-02 09:00:00", numero=None),  # file 1 has primary rows: no fallback
        std_line(2, 1, when="2026-02-03 17:59:59"),               # file 2 has none: fallback layouts
        std_line(2, 2, when="03/02/2026 18:00"),
        (3, 1, ["ana", " Venda ", "03/02/2026 07:59:59"]),
        (4, 1, ["+55 11 90000-0007", "caio", ""]),
    ]
    v = _vocab(vocabulary)
    calls = {(r["file_id"], r["line_no"]): r for r in B.calls_from_bound(B.bind_landed(landed(spark, files, lines, vocabulary), v)).collect()}
    assert calls[(1, 1)]["hora_ligacao"] == 8 and calls[(1, 1)]["faixa_horaria"] == "Manhã (8-11)"
    assert calls[(1, 2)]["data_ligacao_datetime"] is None and calls[(1, 2)]["ddd"] == ""
    assert calls[(1, 2)]["faixa_horaria"] == "Fora do expediente"
    assert calls[(2, 1)]["data_ligacao_datetime"] == dt.datetime(2026, 2, 3, 17, 59, 59)
    assert calls[(2, 1)]["faixa_horaria"] == "Tarde (12-17)"
    assert calls[(2, 2)]["data_ligacao_datetime"] == dt.datetime(2026, 2, 3, 18, 0)
    assert calls[(3, 1)]["ddd"] is None and calls[(3, 1)]["tabulacao"] == " Venda "
    assert calls[(4, 1)]["faixa_horaria"] is None and calls[(4, 1)]["ddd"] == "55"
    assert calls[(4, 1)]["tabulacao"] == ""
    triage = {r["file_id"]: r for r in B.file_triage(landed(spark, files, lines, vocabulary), v).collect()}
    assert [triage[i]["fallback_format"] for i in (1, 2, 3, 4)] == [False, True, False, False]
    assert triage[1]["n_undated"] == 1 and triage[4]["n_undated"] == 1


def test_triage_statuses(spark, vocabulary):
    files = [
        export_file(1, "Ocorrências URA/Janeiro/empty.csv", header=None, size=0, encoding=None),
        export_file(2, "Ocorrências URA/Janeiro/header_only.csv"),
        export_file(3, "Ocorrências URA/Janeiro/ok.csv"),
    ]
    lines = [std_line(3, 1), (3, 2, ["x"] * 12)]
    v = _vocab(vocabulary)
    rows = {r["file_id"]: r for r in B.file_triage(landed(spark, files, lines, vocabulary), v).collect()}
    assert [rows[i]["status"] for i in (1, 2, 3)] == ["empty", "header_only", "ok"]
    assert (rows[3]["n_lines"], rows[3]["n_overlong"], rows[3]["n_loaded"]) == (2, 1, 1)


def test_latest_files_cap_and_ties(spark, vocabulary):
    t = dt.datetime(2026, 1, 1)
    files = [export_file(i, f"Ocorrências URA/Janeiro/f{i:03d}.csv", modified=t + dt.timedelta(hours=i // 2))
             for i in range(7)]
    v = _vocab(vocabulary)
    ld = landed(spark, files, [], vocabulary)
    got = [r["file_id"] for r in B.latest_files(export_manifest(ld.export_files, v), 3).collect()]
    assert got == [6, 4, 5]
