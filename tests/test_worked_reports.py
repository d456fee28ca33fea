"""Reports against results worked out by hand, on made-up calls."""

from __future__ import annotations

import datetime as dt

import pytest
from callscope.operators.quality import callback_queue, mailing_overlap

CALL = ("numero string, mailing string, operador string, campanha string, hora_ligacao int, data_ligacao_data date, "
        "data_ligacao_datetime timestamp_ntz, file_id long, line_no long, y int, follow_up boolean")


def calls(spark, *rows):
    def row(numero="11 1", mailing=None, operador="ana", campanha="URA", hour=9, day=1, file_id=1, y=0, follow_up=False):
        when = dt.datetime(2026, 1, day, hour)
        return numero, mailing, operador, campanha, hour, when.date(), when, file_id, 1, y, follow_up

    return spark.createDataFrame([row(**r) for r in rows], CALL)


def test_lists_that_share_numbers(spark):
    rows = [dict(numero=str(n), mailing=m) for n, m in [
        (1, "a"), (1, " B "), (1, "b"), (1, "c"), (2, "A"), (2, "b"), (3, "b"), (4, ""), (4, "c"), (5, None)]]
    found = {tuple(r) for r in mailing_overlap(calls(spark, *rows, dict(numero="-", mailing="a"))).collect()}
    assert found == {("A", "B", 2, 2, 3), ("A", "C", 1, 2, 2), ("B", "C", 1, 3, 2)}


def test_a_number_in_every_list(spark):
    rows = [dict(numero="1", mailing=f"m{i:03}") for i in range(60)]
    assert mailing_overlap(calls(spark, *rows)).where("n_comuns = 1 AND n_a = 1 AND n_b = 1").count() == 60 * 59 // 2


def test_callbacks_wait_until_they_are_called_again(spark):
    rows = [
        dict(numero="1", day=2, follow_up=True), dict(numero="1", day=2, follow_up=True, campanha="Ativo"), dict(numero="1", day=1),
        dict(numero="2", day=2, follow_up=True), dict(numero="2", day=3),  # settled
        dict(numero="3", day=2, follow_up=True), dict(numero="3", day=4, follow_up=True, campanha="Outra"),
        dict(numero="4", day=2, follow_up=True), dict(numero="4", day=2, campanha="Ativo"),  # another call at the same time
        dict(numero="", day=5, follow_up=True),
    ]
    best = spark.createDataFrame([("URA", 10), ("Ativo", 15)], "campanha string, hora_ligacao int")
    found = callback_queue(calls(spark, *rows), ("URA", "Outra", "Ativo"), best).orderBy("telefone").collect()
    at = lambda day: dt.datetime(2026, 1, day, 9)
    assert [tuple(r) for r in found] == [("1", at(2), "Ativo", 3, 3, 15), ("3", at(4), "Outra", 2, 1, None), ("4", at(2), "URA", 2, 3, 10)]
