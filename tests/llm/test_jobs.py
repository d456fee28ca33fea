"""Every corpus job over a small folder with nulls, empty texts and copies, against plain Python."""

import hashlib
import os
import re
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm import jobs

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in jobs.table(spark, folder, "documents").collect()}


def by_document(df, texts):
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    return {r["doc_id"]: r for r in rows}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equal_texts(spark, folder, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    for i, r in by_document(jobs.find_exact_duplicates(spark, folder), texts).items():
        group = groups[plain[i]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(group), len(group), i == min(group), sha(plain[i]))


def test_near_duplicates_name_the_smallest_of_their_group(spark, folder, texts):
    found = by_document(jobs.find_near_duplicates(spark, folder), texts)
    groups = defaultdict(list)
    for i, r in found.items():
        groups[r.group_id].append(i)
    assert all(min(members) == group for group, members in groups.items()) and len(groups) < len(texts)


@pytest.mark.parametrize("job, parts, held", [(jobs.score_toxicity, 3, 1), (jobs.score_quality, 4, 2)])
def test_scores(spark, folder, texts, job, parts, held):
    for i, r in by_document(job(spark, folder), texts).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_shards(spark, folder, texts):
    found = by_document(jobs.shard_corpus(spark, folder), texts)
    for i, r in found.items():
        assert (r.size, r.text_crc32) == (len(texts[i].encode()) + 8, zlib.crc32(texts[i].encode()))
        assert r.law == "rows" and r.grown_shard is None
    counts = Counter(r.shard for r in found.values())
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in found.values()} == {(s, slot) for s, n in counts.items() for slot in range(n)}


def test_packed_sequences_hold_every_token_once(spark, folder, texts):
    tokenizer = Tokenizer.from_file(jobs.tokenizer("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_corpus(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, parts in pieces.items():
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096


def test_infilling_is_undone(spark, folder, texts):
    for i, r in by_document(jobs.rearrange_for_infilling(spark, folder), texts).items():
        assert r.restored_sha256 == sha(texts[i]) and r.n == len(re.findall("[A-Za-z]+|[^A-Za-z]", texts[i]))
        assert (r.output_sha256 == r.restored_sha256) == (r.form == "plain") == (r.prefix_chars is None)


def test_quality_measures(spark, folder, texts):
    for i, r in by_document(jobs.judge_by_rules(spark, folder), texts).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i])
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in texts[i].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[i])))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_tokens(spark, folder, texts):
    for i, r in by_document(jobs.segment_documents(spark, folder), texts).items():
        assert r.lossless and (r.n_ids == len(r.ids) if r.ids is not None else not texts[i]), i
    by_document(jobs.count_document_tokens(spark, folder), texts)
    for i, r in by_document(jobs.align_tokenizers(spark, folder), texts).items():
        assert r.n_best <= r.n_links and r.n_groups <= min(r.n_a, r.n_b) <= max(r.n_a, r.n_b) <= max(r.n_links, 0)
        assert (r.groups_sha256 == "") == (r.n_groups == 0) and (texts[i] or not r.n_a)


def test_articles_and_vectors(spark, folder):
    pages = jobs.extract_articles(spark, folder).collect()
    assert len(pages) == jobs.table(spark, folder, "pages").count()
    assert all(p.n_chars == len(p.text) and p.text == p.text.strip() for p in pages)
    ranks = defaultdict(list)
    for r in jobs.search_vectors(spark, folder).collect():
        assert r.query_id % 100 == 0 and r.vec_id != r.query_id
        ranks[r.query_id].append((r["rank"], -r.score, r.vec_id))
    for found in ranks.values():
        assert [rank for rank, *_ in sorted(found)] == list(range(1, 11))
        assert [x[1:] for x in sorted(found)] == sorted(x[1:] for x in found)


def test_whole_pipeline(spark, folder, texts):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert kept < set(texts) and len({re.sub(r"\s+", " ", texts[i]) for i in kept}) == len(kept)
