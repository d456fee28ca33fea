import os
from bisect import bisect_right
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from callscope.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts: multibyte signs cut by tokens, runs of white space, names of special tokens, the sign for a space.
TEXTS = ["The cat sat on the mat.", "Größe 漢字 😀🦄 don't", " two  spaces \n\n and\ttabs  ", "<|endoftext|> <s> </s>", None, "",
         "a▁b", "The cat sat on the mat.", "x", " odd spaces here", "नमस्ते दुनिया", "long" * 700, "é ​ z"]


def by_brute_force(texts):
    """Whole texts, token by token, with every pair of tokens compared through the ends of their bytes."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    entries, pieces = alignment.token_bytes(open(A).read()), alignment.Pieces(open(B, "rb").read()).bytes
    rows = []
    for text in texts:
        data = f" {text}".encode() if text else b""
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[entries[i] for i in ids[0]], [pieces[i] for i in ids[1]]]
        if any(b"".join(t) != data for t in tokens):
            ids, tokens = [[], []], [[], []]
        spans = []
        for t in tokens:
            end, own = 0, []
            for x in t:
                own.append((end, end := end + len(x)))
            spans.append(own)
        starts = [s for s, _ in spans[1]]
        links = []
        for i, (first, last) in enumerate(spans[0]):
            j = bisect_right(starts, first) - 1
            while j < len(starts) and starts[j] < last:
                links.append((ids[0][i], ids[1][j]))
                j += 1
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, before = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(x, y) if before <= s and e <= cut) for x, y in zip(ids, spans)))
            before = cut
        rows.append((len(ids[0]), len(ids[1]), len(cuts), ";".join(groups), links))
    counts = Counter(link for row in rows for link in row[4])
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(*row[:4], len(row[4]), sum(counts[x] == highest[x[1]] for x in row[4]), sum(counts[x] for x in row[4])) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")


@pytest.mark.parametrize("at_once", [alignment.PAIRS_AT_ONCE, 40])
def test_equals_brute_force(docs, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    found = alignment.count_links(alignment.align_texts(docs, A, B)).orderBy("doc_id").collect()
    names = ("n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")
    for row, expected in zip(found, by_brute_force(TEXTS), strict=True):
        assert tuple(row[n] for n in names) == expected


def test_given_documents_equal_brute_force(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").limit(150)
    rows = texts.collect()
    found = alignment.count_links(alignment.align_texts(spark.createDataFrame(rows, texts.schema), A, B)).collect()
    expected = {r["doc_id"]: (x[0], x[1], x[2], *x[4:]) for r, x in zip(rows, by_brute_force([r["text"] for r in rows]))}
    assert {r["doc_id"]: tuple(r[n] for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")) for r in found} == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(alignment.align_texts(docs, A, B)).count() == 0


def test_new_words_of_several_texts_are_aligned_together(monkeypatch):
    with open(A, encoding="utf-8") as a, open(B, "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    calls, align = [], aligner._align
    monkeypatch.setattr(aligner, "_align", lambda words: (calls.append(len(words)), align(words)))
    texts = [f"word{i} and some others{i}" for i in range(100)]
    found = aligner.texts(texts)
    assert calls == [202] and aligner.texts(texts) == found and calls == [202]
    assert [(*x[:3], x[3].decode()) for x in found] == [x[:4] for x in by_brute_force(texts)]
