import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callscope.llm.quality_rules import apply_rules, at_most, judge_texts, learn_cutoffs, measure_texts

WORDS = [f"w{i}" for i in range(40)]

# Made-up texts: repeated passages that overlap, lines that differ in white space only, marks, nulls, a very long text.
TEXTS = ["a b a b a b a b a b a b a b", " ".join(WORDS[:9] + WORDS[:9]), " ".join(WORDS[:8] + ["x"] + WORDS[:8] + WORDS[:8]),
         "same line\nsame line\n\n \nsame line \nsame line", "# $ 5% |<>| é&é *", None, "", " \t\n", "\x0bone\x0ctwo\rthree",
         " odd space ", " ".join(WORDS * 3), " ".join(WORDS), "long text " * 30_000, "x" * 100_000]


def by_brute_force(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            sum(a == b for a, b in zip(words, words[1:])))


def test_measures_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    found = measure_texts(docs).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes")
    assert [tuple(r[n] for n in names) for r in found] == [by_brute_force(t) for t in TEXTS]


def test_binomial_probabilities_are_exact(spark):
    cases = [(0, 10), (3, 50), (5, 5), (20, 4000), (70, 5000)]
    found = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", at_most(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in found:
        exact = sum(math.comb(r["n"], j) * 0.01**j * 0.99 ** (r["n"] - j) for j in range(r["k"] + 1))
        assert r["p"] == pytest.approx(exact, rel=1e-9)


@pytest.fixture
def corpus(spark):
    """Made-up texts of 40 words: of the good ones, 1 in 1,000 has marks; of the poor ones, all. A rare language has 20 texts."""
    rows = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 20, "rare").when(F.col("id") % 2 == 0, "even").alias("lang"),
        F.when(F.col("id") % 3 == 0, 0).otherwise(1).alias("quality"))
    marked = (F.col("quality") == 0) | (F.col("doc_id") % 1000 == 1)
    text = F.concat(F.lit(" ".join(WORDS)), F.when(marked, " ## ## ## ## ## ##").otherwise(""))
    return rows.withColumn("text", text)


def test_few_good_texts_are_rejected(corpus):
    judged = judge_texts(corpus.drop("quality"), corpus).join(corpus.select("doc_id", "quality"), "doc_id")
    kept = {(r["lang"], r["quality"]): r["k"] for r in judged.groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
    assert kept["even", 0] == kept[None, 0] == 0  # a null language is one of its own
    assert kept["even", 1] > 0.98 and kept[None, 1] > 0.98
    assert kept["rare", 0] == kept["rare", 1] == 1  # too few labels to show that a cutoff is safe


def test_cutoffs_keep_the_promise_where_good_texts_have_marks(corpus):
    """Where 1 good text in 10 has marks, no cutoff may reject them."""
    docs = corpus.withColumn("text", F.when(F.col("doc_id") % 10 == 1, F.concat("text", F.lit(" ## ## ## ##"))).otherwise(F.col("text")))
    measured = measure_texts(docs)
    kept = apply_rules(measured, learn_cutoffs(measured, docs)).where("quality = 1 and kept").count()
    assert kept >= 0.98 * docs.where("quality = 1").count()


def test_without_labels_and_empty_tables(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = judge_texts(corpus, none)
    assert judged.where("kept").count() == corpus.count()
    assert judge_texts(corpus.limit(0), none).count() == 0
