"""Checked broadcast joins and their salted fallback, against plain joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from callscope.functions.joins import join_small

from helpers import as_counter


def test_salted_fallback_equals_plain_join(spark):
    # One hot key holds most rows; key 9 has no match; a null key never matches.
    big_rows = [(1, i) for i in range(300)] + [(2, i) for i in range(20)] + [(9, 0), (None, 1)]
    big = spark.createDataFrame(big_rows, "k long, line_no long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = as_counter(big.join(small, "k", how).collect())
        salted = join_small(big, small, "k", how, max_rows=0, salt=F.col("line_no"), buckets=7)
        assert as_counter(salted.collect()) == want, how
        broadcast = join_small(big, small, "k", how)
        assert as_counter(broadcast.collect()) == want, how


def test_call_table_build_without_broadcasts(spark, data_dir, monkeypatch):
    import callscope.functions.joins as joins
    from callscope.functions.vocabulary import read_vocabulary
    from callscope.sources.binding import bind_landed, calls_from_bound, quarantined
    from callscope.sources.tables import read_landed

    landed = read_landed(spark, f"{data_dir}/odd")
    vocab = read_vocabulary(landed.vocabulary)
    want_calls = as_counter(calls_from_bound(bind_landed(landed, vocab)).collect())
    want_quarantine = as_counter(quarantined(bind_landed(landed, vocab)).collect())
    monkeypatch.setattr(joins, "has_at_most", lambda df, n: False)
    assert as_counter(calls_from_bound(bind_landed(landed, vocab)).collect()) == want_calls
    assert as_counter(quarantined(bind_landed(landed, vocab)).collect()) == want_quarantine
