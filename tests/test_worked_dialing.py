"""Consolidated calls, follow-ups, the dial plan and causes of anomalies, on made-up calls worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from callscope.functions.vocabulary import read_vocabulary
from callscope.operators.consolidation import agent_shift_handover, consolidated_calls
from callscope.operators.dialing import dial_plan, follow_up_conversion

LABELLED = ("numero string, ddd string, campanha string, operador string, tabulacao string, subclassificacao string, file_id long, "
            "line_no long, data_ligacao_data date, data_ligacao_datetime timestamp_ntz, hora_ligacao int, y int, follow_up boolean")
VERSIONS = ("file_id long, line_no long, campanha string, numero string, data_ligacao_datetime timestamp_ntz, operador string, "
            "mailing string, texto_integracao string, finalizado string, status string, classificacao string, subclassificacao string")


def labelled(spark, *rows):
    def row(numero="1130000001", ddd="11", campanha="URA", operador="ana", text="Venda", day=1, hour=9, y=0, follow_up=False):
        when = dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=day - 1)
        return numero, ddd, campanha, operador, text, text, 1, 1, when.date(), when, hour, y, follow_up

    return spark.createDataFrame([row(**r) for r in rows], LABELLED)


def at(hour, day=2):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture
def consolidated(spark):
    def call(file_id, line_no, when, numero="(11) 3000-0001", agent=None, mailing=None, text=None):
        return file_id, line_no, "URA", numero, when, agent, mailing, None, None, None, None, text

    rows = [
        call(1, 1, at(9), agent="ana", mailing="a", text="Venda"),
        call(2, 5, at(9), "5511 30000001", mailing="b"),  # modified first, although its id is larger
        call(3, 2, at(9), agent="bia", text=" Venda"), call(3, 2, at(9), agent="bia", text=" Venda"),
        call(1, 2, None, agent="ana"), call(1, 3, None, agent="ana"),
        call(1, 4, at(10), "-", agent="ana"), call(1, 5, at(10), None, agent="ana", text="Venda"),
        call(1, 6, at(10), "--", agent="ana", text="  "), call(2, 6, at(20), agent="ana"),
    ]
    files = spark.createDataFrame([(1, at(1)), (2, at(0)), (3, at(2))], "file_id long, modified_at timestamp_ntz")
    return consolidated_calls(spark.createDataFrame(rows, VERSIONS), files)


def test_versions_of_a_call_become_one_record(consolidated):
    found = {(r.file_id, r.line_no): r for r in consolidated.collect()}
    assert set(found) == {(3, 2), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 6)}
    merged = found[3, 2]
    assert (merged.operador, merged.mailing, merged.subclassificacao) == ("bia", "a", " Venda")
    assert (merged.telefone, merged.n_versoes, merged.corrigida) == ("1130000001", 3, True)
    assert all(r.n_versoes == 1 and not r.corrigida for key, r in found.items() if key != (3, 2))
    assert found[1, 4].telefone is None


def test_unclassified_calls_are_handed_over_by_shift(consolidated, vocabulary):
    found = agent_shift_handover(consolidated, read_vocabulary(vocabulary)).collect()
    assert {(r.file_id, r.line_no, r.faixa_horaria, r.n_pendentes) for r in found} == {
        (1, 4, "Manhã (8-11)", 2), (1, 6, "Manhã (8-11)", 2), (2, 6, "Fora do expediente", 1)}


def test_promised_follow_ups_are_converted_by_later_calls(spark):
    promise = dict(text=" em análise ", follow_up=True, y=1)
    rows = [
        dict(numero="1", day=1, y=1), dict(numero="1", day=2, **promise), dict(numero="1", day=3, **promise),
        dict(numero="1", day=6, y=1), dict(numero="1", day=9, y=1),
        dict(numero="2", day=2, **promise), dict(numero="2", day=2, y=1),  # at the same instant, not later
        dict(numero="3", day=2, **promise), dict(numero="3", day=5),
        dict(numero="4", day=2, ddd="21", **promise), dict(numero="", day=2, **promise), dict(numero="5", y=1),
    ]
    found = follow_up_conversion(labelled(spark, *rows)).orderBy("ddd").collect()
    assert [tuple(r) for r in found] == [("11", "EM ANÁLISE", 3, 2, 1, 33.3, 4.0), ("21", "EM ANÁLISE", 1, 0, 0, 0.0, None)]
    assert follow_up_conversion(labelled(spark, dict(y=None, follow_up=True))).isEmpty()


def test_numbers_are_dialled_where_and_when_calls_succeed(spark):
    many = [dict(numero=f"{area}3000{i:04}", hour=hour, y=int(i % 10 < wins))
            for area, hour, wins in (("11", 9, 6), ("11", 15, 4), ("21", 9, 3), ("21", 15, 1)) for i in range(300)]
    later = [dict(numero="1139999999", day=20, y=1), dict(numero="3130000000", day=9, hour=22)]
    plan = dial_plan(labelled(spark, *many, *later), dt.date(2026, 1, 15)).orderBy("posicao").collect()
    # Numbers ending in 6 to 9 never won in area 11, those in 3 to 9 in area 21.
    assert len(plan) == 30 * 4 + 30 * 7 + 1
    assert [r.posicao for r in plan] == list(range(1, len(plan) + 1))
    assert [r.telefone[:2] for r in plan] == ["11"] * 120 + ["31"] + ["21"] * 210
    assert all(r.melhor_hora == 9 and len(r.p_por_hora) == 10 and 0 < min(r.p_por_hora) for r in plan)
    assert plan[0].n_calls == 2 and plan[0].telefone == "1130000006"


@pytest.mark.parametrize("rows", [[], [dict(y=None)], [dict(y=0, day=20)]])
def test_nothing_to_plan(spark, rows):
    assert dial_plan(labelled(spark, *rows), dt.date(2026, 1, 15)).isEmpty()
