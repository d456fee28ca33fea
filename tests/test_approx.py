"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from callscope import jobs
from callscope.functions.expressions import phone_key
from callscope.operators.filters import valid_dispositions


def test_distinct_numbers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lab = jobs.open_folder(spark, folder).labelled()
    exact = (
        lab.where(F.col("ddd").isNotNull()).withColumn("t", phone_key(F.col("numero")))
        .where(F.col("t").isNotNull() & (F.col("t") != ""))
        .groupBy("campanha", "ddd").agg(F.count_distinct("t").alias("n"))
    )
    want = {(r["campanha"], r["ddd"]): r["n"] for r in exact.collect()}
    got = {(r["campanha"], r["ddd"]): r["n_telefones"] for r in jobs.approx_distinct_numbers(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_top_dispositions_cover_heavy_hitters(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    valid = valid_dispositions(jobs.open_folder(spark, folder).labelled()).select("tabulacao").collect()
    exact = Counter(r[0] for r in valid)
    n = len(valid)
    got = {r["tabulacao"]: r["qtde"] for r in jobs.approx_top_dispositions(spark, folder).collect()}
    assert len(got) <= 10
    assert all(t in got for t, c in exact.items() if c > 0.05 * n)
    assert all(abs(got[t] - exact[t]) <= 0.001 * n for t in got)
