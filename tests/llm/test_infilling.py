import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from callscope.llm.infilling import MultibyteIndex, fill_in_middle, restored

# Made-up texts: multibyte characters, marks, nulls, nearly marks at a cut, and a very long text.
TEXTS = ["The cat sat.", "Größe über 漢字 😀 x", None, "", "a <P> b", "<S", "<<S>", "< P > <", "é" * 5, "a\n\tb  c",
         "The cat sat.", "word é " * 30_000, "x" * 100_000]


def by_brute_force(doc_id, text, seed=1):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_brute_force_and_is_restored(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert {tuple(r)[:-1] for r in found} == {by_brute_force(i, text) for i, text, _ in rows}
    assert {(r["doc_id"], r["restored"]) for r in found} == {(i, text or "") for i, text, _ in rows}
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_cuts_by_characters_are_restored(spark):
    docs = spark.createDataFrame([(i, "aé漢😀b" * 3) for i in range(60)], "doc_id long, text string")
    found = fill_in_middle(docs, by_characters=True).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert all(r["restored"] == "aé漢😀b" * 3 and r["n"] == 15 for r in found)
    assert len({r["prefix_chars"] for r in found}) > 8


def test_index_converts_both_ways():
    text = "aé漢b😀😀c"
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    starts = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.to_characters(starts).tolist() == [*range(len(text) + 1)]
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == starts.tolist()


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
