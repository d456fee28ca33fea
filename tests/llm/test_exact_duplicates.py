import hashlib
import re

from callscope.llm.exact_duplicates import drop_exact_duplicates, text_groups

# Made-up texts: copies that differ in white space only, nulls, and a text of its own.
TEXTS = ["a b", "a \t\n b", None, "", "a  b ", "A b", "a b", "a b", "x" * 100_000, "x" * 100_000]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), set()).add(i)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def test_groups_equal_those_of_normalised_texts(spark):
    rows = list(enumerate(TEXTS, 5))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keep_id string")
    assert {tuple(r) for r in text_groups(docs).collect()} == expected(rows)


def test_large_group_of_copies(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 1, 'same text', concat('text ', id)) as text")
    found = {r["doc_id"]: r for r in text_groups(docs).collect()}
    assert len(found) == 3000
    assert all(found[i]["keep_id"] == 1 and found[i]["group_size"] == 1000 for i in range(1, 3000, 3))
    assert all(found[i]["kept"] for i in range(0, 3000, 3))


def test_dropping_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(2, "a", "s"), (1, "a", "t"), (1, "a", "t"), (3, None, None)],
                                 "doc_id long, text string, node string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[0]) == [(1, "a", "t"), (3, None, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert text_groups(docs).count() == 0 and drop_exact_duplicates(docs).count() == 0
