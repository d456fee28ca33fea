import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from callscope.llm.pieces import Encoder, decode_texts, encode_texts
from callscope.llm.token_counts import TokenCounter, count_tokens, vocabulary

ODD = ["a", " ", "  a  b ", "\n\n a\tb", "日本語 텍스트 🎉", "<s> </s> <0x41>", "x" * 3000 + " " * 41, "a b"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(60).collect()]


def test_without_dropout_ids_equal_the_library_s(model_file, texts):
    library = SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as f:
        encoder = Encoder(f.read())
    for text in texts + ODD:
        assert encoder.encode(text).tolist() == library.encode(text), text[:60]


def test_dropout_varies_and_decodes_losslessly(spark, model_file, texts):
    rows = [*enumerate([*texts, *ODD, "▁ literal ▁▁ sign", "nul \0", "", None, "again and again " * 30])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, decoded string")
    found = decode_texts(encode_texts(docs, model_file, 0.1, seed=1), model_file).collect()
    texts = dict(rows)
    assert len(found) == len(rows) and all(r["decoded"] == texts[r["doc_id"]] and r["lossless"] for r in found)
    first = {r["doc_id"]: r["ids"] for r in found}
    again = {r["doc_id"]: r["ids"] for r in encode_texts(docs, model_file, 0.1, seed=1).collect()}
    other = {r["doc_id"]: r["ids"] for r in encode_texts(docs, model_file, 0.1, seed=2).collect()}
    assert again == first and other != first
    plain = sum(len(r["ids"] or []) for r in encode_texts(docs, model_file, 0.0).collect())
    assert plain < sum(len(ids or []) for ids in first.values()) < 2 * plain
    assert encode_texts(docs.limit(0), model_file).count() == 0


def test_every_occurrence_is_cut_anew(model_file):
    with open(model_file, "rb") as f:
        encoder = Encoder(f.read(), 0.1, seed=3)
    for word in ("the", "people", "government"):
        plain, merges = encoder.pieces.merge(word)
        cut = [tuple(encoder.encode(word, key).tolist()) for key in range(4000)]
        whole = cut.count(tuple(plain)) / len(cut)
        assert len(set(cut)) > 3 and 0.9**merges - 0.03 < whole < 0.95, word


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_words_merged_side_by_side_equal_single_ones(model_file, texts, dropout):
    with open(model_file, "rb") as f:
        encoder = Encoder(f.read(), dropout, seed=4)
    words = sorted({w for t in texts + ODD for w in t.split() if encoder.pieces.merge(w)[1]})
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(2**50 + 7)
    gaps = np.arange(len(words)) % 3
    single = [encoder.pieces.merge(w, encoder._gaps(int(g), int(k)))[0] for w, g, k in zip(words, gaps, keys)]
    assert encoder.side_by_side.known(words).sum() > 100
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder._cut(words, gaps, keys)] == single


def test_counts_equal_a_plain_greedy_search(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        entries = vocabulary(f.read())
    counter, known = TokenCounter(entries), set(entries)
    longest = max(map(len, known))

    def greedy(data):
        n = 0
        while data:
            data = data[next((k for k in range(min(len(data), longest), 0, -1) if data[:k] in known), 1):]
            n += 1
        return n

    for word in {w for t in texts[:20] + ODD for w in t.split()}:
        assert counter[word] == greedy(b" " + word.encode()), word[:60]


def test_links_are_followed_through_several_tokens():
    counter = TokenCounter([b" ab", b"abcdx", b"bc", b"cdy", b"ab"])
    assert counter.count(b"abcdy") == 2  # ab, cdy
    assert counter.count(b"abcdz") == 4  # ab, c, d, z
    assert counter.count(b"") == 0


def test_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, " \n ", 5), (4, "the the", 5), (4, "the the", 5)],
                                 "doc_id long, text string, n_words int")
    found = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 2, 2), (4, 2, 2)]
