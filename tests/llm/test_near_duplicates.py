import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from callscope.llm.exact_duplicates import drop_exact_duplicates
from callscope.llm.near_duplicates import (HASH_OF, _distinct_shingles, _pairs_between_groups, _shingle_sets, _signatures, connected,
                                           drop_near_duplicates, may_be_similar, near_duplicate_groups, near_parity, outline, parity,
                                           shingles, signature)


def brute_force(texts):
    """Smallest identifier of each document's group, from all pairs."""
    sets = {i: set(shingles(t).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common, total = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if common >= 0.8 * total and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    # Made-up texts: families of edited copies, one of them large, texts of their own, and odd rows.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts, n = {}, 0
    for size in (60, 5, 3, 2, *[1] * 20):
        source = rng.choices(words, k=150)
        for _ in range(size):
            copy = list(source)
            for at in rng.sample(range(150), rng.choice([0, 0, 1, 2])):
                copy[at] = "edited"
            texts[(n := n + 1)] = " ".join(copy)
    texts |= {1001: None, 1002: "", 1003: " \n", 1004: "one two", 1005: "one  two", 1006: "one two three"}
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, bucket string")
    expected = brute_force(texts)
    assert dict(map(tuple, near_duplicate_groups(docs).collect())) == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def groups_of(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return dict(map(tuple, near_duplicate_groups(docs).collect()))


def test_near_copies_among_many_that_share_a_passage(spark):
    # Made-up texts: all share most of their words but are not similar enough; every tenth has a near copy.
    passage, texts = " ".join(f"p{i}" for i in range(267)), []
    for i in range(400):
        own = [f"d{i}w{k}" for k in range(37)]
        texts.append(f"{passage} {' '.join(own)}")
        if i % 10 == 0:
            texts.append(f"{passage} {' '.join(own[:10])} {' '.join(f'e{i}w{k}' for k in range(27))}")
    assert groups_of(spark, texts) == brute_force(dict(enumerate(texts)))


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    x, y = rng.integers(0, 5, 300).astype(float), rng.integers(0, 5, 300).astype(float)
    both = np.flatnonzero((x > 0) & (y > 0))
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in both)
    a, b = (signature(elements[w > 0], w[w > 0], 4096) for w in (x, y))
    assert abs(np.mean(a == b) - exact) < 0.04


def test_long_chains_are_connected(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert dict(map(tuple, connected(links).collect())) == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_all_pairs_just_similar_enough_are_found(spark):
    # Made-up texts: 3,000 pairs with a similarity of 0.802.
    texts = []
    for i in range(3000):
        words = [f"d{i}w{k}" for k in range(150)]
        texts += [" ".join(words), " ".join([*words[:-16], *(f"e{i}w{k}" for k in range(16))])]
    assert groups_of(spark, texts) == {i: i - i % 2 for i in range(6000)}


def test_repeated_lines_do_not_hide_copies(spark):
    # Made-up texts: of each pair, one repeats a line 20 times.
    texts = []
    for i in range(60):
        words = [f"d{i}w{k}" for k in range(300)]
        texts += [" ".join(words), " ".join(words + 20 * words[:20])]
    assert groups_of(spark, texts) == {i: i - i % 2 for i in range(120)}


def test_outlines_never_rule_out_similar_documents():
    rng = np.random.default_rng(3)
    ruled_out = 0
    for size in (1, 2, 5, 60, 1000, 5000):
        for share in (0, 0.5, 0.8, 0.89, 0.9, 1):
            a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
            own = rng.integers(0, 2**63, size - int(share * len(a))).astype(np.uint64) * np.uint64(2)
            b = np.unique(np.concatenate([a[:int(share * len(a))], own]))
            common = len(np.intersect1d(a, b))
            possible = may_be_similar(outline(a), outline(b))
            assert possible or common < 0.8 * (len(a) + len(b) - common)
            ruled_out += not possible
    assert ruled_out >= 4
    assert may_be_similar(outline(a[:0]), outline(a[:0]))


def test_parities_rule_out_shared_passages_but_no_similar_documents(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 2, 5, 60, 300, 1000, 5000):
        for share in (0, 0.5, 0.8, 0.89, 0.9, 1):
            a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            b = np.unique(np.concatenate([a[:int(share * size)], rng.integers(0, 2**63, size - int(share * size)).astype(np.uint64)]))
            common = len(np.intersect1d(a, b))
            rows.append((parity(a).tolist(), parity(b).tolist(), len(a) + len(b), common / (len(a) + len(b) - common)))
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>, size long, similarity double")
    near = pairs.select("size", "similarity", near_parity(F.col("a"), F.col("b"), F.col("size")).alias("near")).collect()
    assert all(r["near"] for r in near if r["similarity"] >= 0.8)
    assert not any(r["near"] for r in near if r["similarity"] <= 0.5 and 100 < r["size"] < 1000)


def test_documents_with_one_passage_are_not_paired(spark):
    # Made-up texts: all begin with the same passage, a third of their words.
    texts = [" ".join([*(f"p{k}" for k in range(100)), *(f"d{i}w{k}" for k in range(200))]) for i in range(60)]
    sets = [np.unique(shingles(t)) for t in texts]
    groups = spark.createDataFrame([(i, i, len(x), parity(x).tolist()) for i, x in enumerate(sets)],
                                   "doc long, group long, n long, parity array<long>")
    # The shared shingles come first here, as those of a passage that looks rare.
    shared = set.intersection(*(set(x.tolist()) for x in sets))
    first = [(i, [e - 2**63 for e in sorted(x.tolist(), key=lambda e: (e not in shared, e))][:60]) for i, x in enumerate(sets)]
    assert _pairs_between_groups(groups, spark.createDataFrame(first, "doc long, first array<long>")).isEmpty()


def test_rows_that_stay_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "x"), (2, "a b c", 6, "y"), (3, None, 7, None)],
                                 "doc_id long, text string, _keep long, _copy string")
    for drop in (drop_near_duplicates, drop_exact_duplicates):
        assert sorted(map(tuple, drop(docs).collect())) == [(1, "a b c", 5, "x"), (3, None, 7, None)]


def test_size_estimates_stay_short_over_many_rounds(spark, capsys):
    roots = connected(spark.range(300).selectExpr("id AS a", "id + 1 AS b"))
    assert roots.count() == 301 and roots.where("root != 0").isEmpty()
    capsys.readouterr()
    roots.explain(mode="cost")
    shown = capsys.readouterr().out
    assert "sizeInBytes" in shown and max(map(int, re.findall(r"E\+(\d+)", shown)), default=0) < 50


def test_words_are_forgotten_after_each_task():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["one two three four five six", None]})
    none = np.empty(0, np.uint64)
    for step in (_distinct_shingles, _shingle_sets, _signatures(none, none)):
        assert len(list(step(iter([batch])))) > 0 and not HASH_OF
