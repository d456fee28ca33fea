"""Row-level expressions on small built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callscope.functions.datetimes import parse_fallback, parse_primary
from callscope.functions.expressions import (WHITE_SPACE, area_code, collapse_ws, phone_key, pct1, round1, shift_of,
                                             strip_ws)


def test_strip_covers_unicode_white_space(spark):
    df = spark.createDataFrame([(" \tVenda  ",), ("　- ",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == ["Venda", "-", "", None]


def test_strip_takes_white_space_only_and_needs_no_regular_expression(spark):
    kept = "\u180e\u200b\ufeff\x1f"
    df = spark.createDataFrame([(WHITE_SPACE + "a" + WHITE_SPACE + "b" + WHITE_SPACE[::-1],), (kept,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["a" + WHITE_SPACE + "b", kept]
    assert "regexp" not in str(strip_ws("s"))


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (3, 16), (1, 3), (2, 3), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(pct1(F.col("a"), F.col("b"))).collect()]
    assert got == [6.2, 18.8, 33.3, 66.7, 0.0]
    assert spark.range(1).select(round1(F.lit(0.25))).first()[0] == 0.2


def test_area_code_is_not_validated(spark):
    rows = [("(11) 90000-0001",), ("+55 11 90000-0007",), ("021900000009",), (None,), ("-",)]
    df = spark.createDataFrame(rows, "n string")
    assert [r[0] for r in df.select(area_code("n")).collect()] == ["11", "55", "02", "", ""]


def test_phone_key_drops_country_code_then_trunk_zero(spark):
    rows = [("+55 11 90000-0007",), ("021900000009",), ("5511900000001",), ("(11) 3000-1717",), (None,), ("-",)]
    df = spark.createDataFrame(rows, "n string")
    got = [r[0] for r in df.select(phone_key("n")).collect()]
    assert got == ["11900000007", "21900000009", "11900000001", "1130001717", None, ""]


def test_phone_key_works_out_the_number_once(spark):
    rows = [("5501190000000",), ("550119000000",), ("00119000000",), ("0119000000",), ("551190000000000",), ("5511900000",)]
    df = spark.createDataFrame(rows, "n string")
    got = [r[0] for r in df.select(phone_key("n")).collect()]
    assert got == ["1190000000", "0119000000", "0119000000", "0119000000", "551190000000000", "5511900000"]
    assert str(phone_key("numero")).count("numero") == 1


def test_primary_call_time_layout(spark):
    rows = [("02/02/2026 08:00:00",), ("02/02/2026  08:30:00",), ("3/2/2026 12:5:0",), ("31/02/2026 10:00:00",),
            ("sem data",), ("",), (" 07/02/2026 11:23:16 ",), ("02/02/26 08:00:00",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_primary(collapse_ws(F.col("s")))).collect()]
    assert got == [
        dt.datetime(2026, 2, 2, 8, 0, 0), dt.datetime(2026, 2, 2, 8, 30, 0), dt.datetime(2026, 2, 3, 12, 5, 0),
        None, None, None, dt.datetime(2026, 2, 7, 11, 23, 16), None,
    ]


def test_fallback_layouts_in_order(spark):
    rows = [("02/02/2026 08:30",), ("02/02/2026",), ("2-2-2026 8:30:15",), ("2026-02-02 08:30:15",),
            ("2026-2-2 08:30:15",), ("02/02/2026 08:30:00",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_fallback(F.col("s"))).collect()]
    assert got == [
        dt.datetime(2026, 2, 2, 8, 30), dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 2, 8, 30, 15),
        dt.datetime(2026, 2, 2, 8, 30, 15), None, None,
    ]


def test_shift_boundaries(spark):
    df = spark.createDataFrame([(7,), (8,), (11,), (12,), (17,), (18,), (None,)], "h int")
    got = [r[0] for r in df.select(shift_of("h")).collect()]
    assert got == ["Fora do expediente", "Manhã (8-11)", "Manhã (8-11)", "Tarde (12-17)", "Tarde (12-17)",
                   "Fora do expediente", "Fora do expediente"]


def test_second_60_and_year_0_are_no_call_times(spark):
    times = ["02/02/2026 08:00:59", "02/02/2026 08:00:60", "02/02/0000 08:00:00"]
    df = spark.createDataFrame([(t, t.replace("/", "-")) for t in times], "a string, b string")
    found = df.select(parse_primary(F.col("a")), parse_fallback(F.col("b"))).collect()
    assert [[x is None for x in r] for r in found] == [[False] * 2, [True] * 2, [True] * 2]
