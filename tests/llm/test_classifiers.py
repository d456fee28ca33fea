import pickle
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm.quality import QualityModel, learn_quality, word_shares
from callscope.llm.toxicity import learn_toxicity, score_texts, toxic_wording


@pytest.mark.parametrize("learn, label", [(learn_toxicity, "toxic"), (learn_quality, "quality")])
def test_held_out_documents_are_told_apart(spark, data_dir, learn, label):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scored = score_texts(docs.select("doc_id", "text"), learn(docs, labels, ~held_out))
    found = scored.where(held_out).join(labels, "doc_id").select("score", label).collect()
    score, y = np.array([r[0] for r in found]), np.array([r[1] for r in found])
    better = np.mean(score[y == 1][:, None] > score[y == 0]) + np.mean(score[y == 1][:, None] == score[y == 0]) / 2
    assert scored.count() == docs.count() and better > 0.9
    assert np.mean((score >= 0.5) == y) > 0.93


@pytest.mark.parametrize("learn, label", [(learn_toxicity, "toxic"), (learn_quality, "quality")])
def test_odd_rows_and_missing_labels(spark, learn, label):
    docs = spark.createDataFrame([(1, None, 3.0), (2, "", None), (3, "a b c", 1.0), (3, "a b c", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 1), (3, 1), (9, None)], f"doc_id long, {label} int")
    model = learn(docs, labels)
    found = score_texts(docs, model).collect()
    assert len(found) == 4 and all(r["score"] == 1.0 for r in found)  # every known label is 1
    none = learn(docs, labels.limit(0))
    assert {r["score"] for r in score_texts(docs, pickle.loads(pickle.dumps(none))).collect()} == {0.0}
    assert score_texts(docs.limit(0), model).count() == 0


def test_shares_know_shapes_and_repetition():
    assert (word_shares("THE!! CAT!!") != word_shares("the cat")).any()
    assert word_shares("a a a a")[-1] == 0.75 and word_shares(None).sum() == 0


def test_words_are_forgotten_with_the_model():
    # Made-up texts
    model = QualityModel([(f"good text {i}", 1) for i in range(9)] + [(f"POOR!! {i}", 0) for i in range(9)], {0: 9, 1: 9})
    model.score(["a good text"])
    words = weakref.ref(model.places)
    assert "good" in words() and not pickle.loads(pickle.dumps(model)).places
    del model
    assert words() is None


def test_one_ordinary_text_does_not_clear_toxic_wording():
    # Made-up texts; "blorp" and "you there" stand for toxic wording, and one ordinary text quotes it.
    toxic = [f"a{i} blorp b{i} you there c{i} the end" for i in range(20)]
    ordinary = ["someone said blorp to you there", *(f"d{i} you e{i} there f{i} the end" for i in range(99))]
    assert set(toxic_wording(toxic, ordinary)) == {b" blorp ", b" you there "}
