"""The outcome model on held-out later calls: ranking quality and calibration."""

from __future__ import annotations

from pyspark.sql import functions as F

from callscope import jobs


def test_model_ranks_and_calibrates_on_later_calls(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    row = jobs.positive_outcome_model(spark, folder).first()
    assert row["n_treino"] > 0 and row["n_teste"] > 0
    assert row["auc"] >= 0.55
    scores = jobs.call_outcome_scores(spark, folder)
    stats = scores.agg(F.avg("p_positiva").alias("p"), F.avg("y").alias("y"), F.count(F.lit(1)).alias("n"),
                       F.min("p_positiva").alias("lo"), F.max("p_positiva").alias("hi")).first()
    assert stats["n"] == row["n_teste"]
    assert 0.0 <= stats["lo"] and stats["hi"] <= 1.0
    assert abs(stats["p"] - stats["y"]) <= 0.05
