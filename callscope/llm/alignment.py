"""Alignment of two tokenizers: which tokens of one cover the bytes of which tokens of the other.

Each text is encoded by a byte-level tokenizer (A) and by a SentencePiece model
(B). Both report the characters that a token covers. These spans are coarse:
several tokens may share one character, as the parts of a multibyte sign do.
Where tokens share a character, the bytes that they decode to tell where each
one ends. Two tokens are linked when their bytes overlap, and places where
tokens of both end cut the text into groups.

Neither tokenizer joins what a single space parts, so texts are aligned word by
word and alignments are remembered. How often a pair of ids is linked in the
whole corpus is counted by Spark; each text's links are then looked up in the
counts, a bounded block of them at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm.packing import HIDDEN_BYTES
from callscope.llm.pieces import SPACE, Pieces
from callscope.sources.store import shared_folder

#: The length of all words whose alignment a task remembers; beyond that it starts afresh.
REMEMBERED_CHARACTERS = 2_000_000

#: New words that are aligned together.
WORDS_AT_ONCE = 500

#: Pairs of ids whose counts are sent to every executor at a time, 16 bytes each.
PAIRS_AT_ONCE = 4_000_000

#: Texts in one batch of results.
TEXTS_AT_ONCE = 200

#: A link is one number: B's id times this, and A's id.
OF_B = 2**32

#: The alignment of a text without tokens.
NOTHING = 0, 0, 0, b"", b""

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def token_bytes(definition: str | Tokenizer) -> dict[int, bytes]:
    """The bytes that each id of a byte-level tokenizer stands for."""
    visible = {chr(shown): b for b, shown in HIDDEN_BYTES.items()}
    visible |= {chr(b): b for b in range(256) if b not in HIDDEN_BYTES}
    tokenizer = Tokenizer.from_str(definition) if isinstance(definition, str) else definition
    entries = tokenizer.get_vocab(with_added_tokens=True)
    return {i: bytes(visible[c] for c in entry) if all(c in visible for c in entry) else entry.encode()
            for entry, i in entries.items()}


def byte_ends(spans: np.ndarray, decoded: list[bytes], at: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes. ``at`` gives the byte at which each character starts, and the end."""
    first, last = spans.T
    ends = at[last]
    # A token that covers no whole character, or shares its last one, ends where its bytes do.
    for i in np.flatnonzero((first == last) | (np.append(first[1:], len(at)) < last)).tolist():
        ends[i] = (ends[i - 1] if i else 0) + len(decoded[i])
    return ends


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


class Aligner(dict):
    """Alignments of words: each word's place in the lists of tokens of A and B, groups, the ids in these, and links.

    A word that either tokenizer does not give back byte by byte is ``changed`` and has none.
    """

    def __init__(self, definition: str, model: bytes):
        super().__init__()
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a_bytes = token_bytes(self.a)
        pieces = Pieces(model)
        self.b, self.b_bytes = pieces.sp, pieces.bytes
        self.by_words = not any(
            SPACE in self.b.id_to_piece(i).lstrip(SPACE) for i in range(self.b.vocab_size()))
        # How each id is written in groups: before another one, before those of B, and at the end.
        self.written = [f"{i}{sign}" for i in range(1 + max(*self.a_bytes, len(self.b_bytes))) for sign in ",|;"]
        self.lengths = np.fromiter(map(len, self.written), np.int64, len(self.written))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.n_a, self.n_b, self.n_groups, self.groups, self.links = [], [], [], [], []
        self.changed, self.characters = set(), 0

    def _align(self, words: list[str]) -> None:
        """Align words that follow each other, each after a space."""
        text = " ".join(["", *words])
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="offset_mapping")
        a_ids, b_ids = a.ids, b["ids"]
        a_decoded, b_decoded = [*map(self.a_bytes.__getitem__, a_ids)], [*map(self.b_bytes.__getitem__, b_ids)]
        data = text.encode()
        if b"".join(a_decoded) != data or b"".join(b_decoded) != data:
            if len(words) == 1:
                self.changed.update(words)
            else:
                self._align(words[:len(words) // 2])
                self._align(words[len(words) // 2:])
            return
        at, sizes = np.arange(len(data) + 1), map(len, words)
        if not text.isascii():
            at = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
            sizes = (len(word.encode()) for word in words)
        a_ends = byte_ends(_spans(a.offsets), a_decoded, at)
        # B adds the first space itself and does not count it.
        b_spans = _spans(b["offsets"])
        b_ends = byte_ends(b_spans + np.column_stack([b_spans[:, 0] > 0, np.ones(len(b_ids), bool)]), b_decoded, at)

        # Between neighbouring ends lie the bytes that one token of A and one of B share.
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = np.diff(both, prepend=-1) == 0
        shared, cuts = both[~again], both[again]
        links = (b_ids[np.searchsorted(b_ends, shared)] * OF_B + a_ids[np.searchsorted(a_ends, shared)]).tobytes()
        # The ids of each group in turn, first those of A, each followed by a sign.
        place = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        order = np.argsort(place, kind="stable")
        place = place[order]
        signs = np.where(np.diff(place, append=-1) == 0, 0, np.where(place % 2 == 0, 1, 2))
        written = 3 * np.concatenate([a_ids, b_ids])[order] + signs
        groups = "".join(map(self.written.__getitem__, written.tolist())).encode()

        ends = np.cumsum(np.fromiter(sizes, np.int64, len(words)) + 1)
        of_a, of_b, of_groups, of_links = (
            np.append(0, np.searchsorted(x, ends, "right")) for x in (a_ends, b_ends, cuts, shared))
        in_groups = np.append(0, np.cumsum(self.lengths[written]))[of_a + of_b].tolist()
        in_links = (8 * of_links).tolist()
        self.update(zip(words, range(len(self.n_a), len(self.n_a) + len(words))))
        for known, of in ((self.n_a, of_a), (self.n_b, of_b), (self.n_groups, of_groups)):
            known += np.diff(of).tolist()
        self.groups += [groups[i:j - 1] for i, j in zip(in_groups, in_groups[1:])]
        self.links += [links[i:j] for i, j in zip(in_links, in_links[1:])]

    def _learn(self, words: set[str]) -> None:
        """Align new words together, but for those with white space at an end, which could join a neighbour's."""
        plain = [word for word in words if word and not (word[0].isspace() or word[-1].isspace())]
        for i in range(0, len(plain), WORDS_AT_ONCE):
            self._align(plain[i:i + WORDS_AT_ONCE])
        for word in words.difference(plain):
            self._align([word])
        self.characters += sum(map(len, words))

    def _text(self, words: list[str]) -> tuple[int, int, int, bytes, bytes]:
        if not words or not self.changed.isdisjoint(words):
            return NOTHING
        at = [*map(self.__getitem__, words)]
        n_a, n_b, n_groups = (sum(map(n.__getitem__, at)) for n in (self.n_a, self.n_b, self.n_groups))
        return n_a, n_b, n_groups, b";".join(map(self.groups.__getitem__, at)), b"".join(map(self.links.__getitem__, at))

    def texts(self, texts: list[str | None]) -> list[tuple[int, int, int, bytes, bytes]]:
        """The alignments of some whole texts."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        cut = BETWEEN_WORDS.split if self.by_words else lambda text: [text]
        words = [cut(text) if text else [] for text in texts]
        self._learn({word for own in words for word in own if word not in self and word not in self.changed})
        return [*map(self._text, words)]


def align_texts(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align every text: ``doc_id, n_a, n_b, n_groups, groups, links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and of B, in order.
    ``links`` has a number for each pair of tokens that share bytes (see
    ``OF_B``). Null and empty texts, and those that a tokenizer changes, have
    none of these. Repeated rows are aligned each for itself; an empty table
    gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                *counts, groups, links = zip(*aligner.texts(batch.column(1).to_pylist()))
                ends = np.cumsum([0, *map(len, links)]) // 8
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(n, pa.int64()) for n in counts), pa.array(groups, pa.binary()).cast(pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int64)))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def _add_counts(aligned: DataFrame, pairs: DataFrame, last: bool) -> DataFrame:
    """Add the counts of ``pairs``, which hold all pairs of some ids of B, to each text's sums.

    The ``last`` time, links are left out.
    """
    done = aligned.drop("links") if last else aligned
    columns = done.columns
    found = pairs.toArrow()
    links, counts = found["link"].to_numpy(), found["count"].to_numpy()
    order = np.argsort(links)
    links, counts = links[order], counts[order]
    starts = np.flatnonzero(np.diff(links // OF_B, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(links)))
    known = aligned.sparkSession.sparkContext.broadcast((links, counts, counts == highest))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = known.value
        for batch in batches:
            n_best, sums = [], []
            for own, before_best, before_sum in zip(*map(batch.column, ("links", "n_best", "count_sum"))):
                own = own.values.to_numpy()
                at = np.minimum(np.searchsorted(links, own), len(links) - 1)
                at = at[links[at] == own]
                n_best.append(before_best.as_py() + int(best[at].sum()))
                sums.append(before_sum.as_py() + int(counts[at].sum()))
            for name, values in (("n_best", n_best), ("count_sum", sums)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
            yield batch.select(columns)

    return aligned.mapInArrow(add, done.schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_links, n_best, count_sum`` to the result of ``align_texts`` and leave out its ``links``.

    A link's count is how many links of the whole corpus join the same two ids.
    ``count_sum`` adds the counts of a text's links, and ``n_best`` tells how
    many of them have the highest count of their id of B. The aligned texts are
    written to the shared folder once, since both steps read them.
    """
    spark = aligned.sparkSession
    path = f"{shared_folder(spark)}/alignment-{uuid.uuid4().hex}"
    aligned.write.parquet(path)
    stored = spark.read.schema(aligned.schema).parquet(path)
    pairs = stored.select(F.explode("links").alias("link")).groupBy("link").count().checkpoint()
    of_b = F.floor(F.col("link") / OF_B)
    # One row for each id of B's vocabulary.
    sizes = pairs.groupBy(of_b.alias("b")).agg(F.count(F.lit(1)).alias("pairs")).orderBy("b").collect()
    scored = stored.withColumns({"n_links": F.size("links").cast("long"), "n_best": F.lit(0).cast("long"),
                                 "count_sum": F.lit(0).cast("long")})
    first, held = 0, 0
    for row, following in zip(sizes, [*sizes[1:], None]):
        held += row["pairs"]
        if following is None or held + following["pairs"] > PAIRS_AT_ONCE:
            scored = _add_counts(scored, pairs.where(of_b.between(first, row["b"])), following is None)
            first, held = row["b"] + 1, 0
    return scored.drop("links")
