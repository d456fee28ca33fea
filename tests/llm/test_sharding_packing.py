import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm.numbering import number_rows
from callscope.llm.packing import WordEncoder, pack_documents, place_lengths
from callscope.llm.sharding import Shuffle, shard_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1000, 4097])
def test_shuffle_is_a_permutation_that_can_be_inverted(n):
    shuffle = Shuffle(n, seed=3)
    at = shuffle.position(np.arange(n))
    assert sorted(at) == list(range(n))
    assert (shuffle.row(at) == np.arange(n)).all()


def test_numbers_are_gapless_within_groups(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 0, id % 7) as kind")
    numbers = defaultdict(list)
    for r in number_rows(df, ["id"], "n", within=["kind"]).collect():
        numbers[r["kind"]].append(r["n"])
    assert all(sorted(found) == list(range(len(found))) for found in numbers.values())


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = [(i, None if i % 10 == 0 else "é" * (i % 5), "c") for i in range(1003)] + [(5, "x", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = shard_documents(docs, 24, seed=1).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(found) == 1004 and set(slots) == set(range(24)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    one = next(r for r in found if r["doc_id"] == 3)
    assert (one["size"], one["text_crc32"]) == (8 + 6, zlib.crc32("ééé".encode()))
    assert sorted(map(tuple, shard_documents(docs, 24, seed=1).collect())) == sorted(map(tuple, found))
    assert shard_documents(docs.limit(0), 24).count() == 0


def test_remembered_words_give_the_tokenizer_s_ids(spark, data_dir, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(60).collect()]
    odd = ["Don't!! it's", "ÉCOLE Σ ΑΣ, İstanbul", "a\x1cb c", "été 1234", "<|endoftext|> a<|endoftext|>.",
           "日本語。 🎉🎉", "a b　c", "x," * 300, "(a) |b| #c# the%%%"]
    for text in texts + odd:
        assert encoder.encode(text) == encoder.ids(text), text[:60]


def test_letters_and_marks_of_any_kind_give_the_tokenizer_s_ids(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    rng = np.random.default_rng(3)
    signs = [*"aZİıßΣςéǅ\u0301\u0307\u0308,.!?#)1²ª漢ŉ  "]
    for text in ("".join(rng.choice(signs, 12)) for _ in range(3000)):
        assert encoder.encode(text) == encoder.ids(text), text


def test_lengths_are_packed_without_gaps_or_overlap():
    histogram = {4096: 3, 2000: 7, 1500: 5, 700: 11, 90: 400, 3: 50, 1: 9}
    spans, placed = defaultdict(list), Counter()
    for length, rank, n, first, each, offset in place_lengths(histogram, 4096):
        assert rank == placed[length]
        placed[length] += n
        for i in range(n):
            spans[first + i // each].append((offset + i % each * length, length))
    assert placed == histogram and set(spans) == set(range(len(spans)))
    for found in spans.values():
        ends = np.cumsum([length for _, length in sorted(found)])
        assert [at for at, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(spans) <= 1.1 * sum(k * v for k, v in histogram.items()) / 4096 + 1


def test_packed_pieces_hold_every_token_once(spark, tokenizer_file):
    texts = {1: "the cat " * 5000, 2: None, 3: "", 4: "a b c", 5: "dog " * 4095, 6: "cat"}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packs, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer_file).collect():
        packs[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert sorted(pieces[i]) == [(at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()), len(ids))
                                     for at in range(0, len(ids), 4096)]
    for found in packs.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 4096
    assert pack_documents(docs.limit(0), tokenizer_file).count() == 0
