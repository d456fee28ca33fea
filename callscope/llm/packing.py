"""Packing: documents cut and joined into token sequences of one length.

Each document becomes its token ids and an end mark. Documents longer than a
sequence are cut into pieces. Packing works on the histogram of piece lengths,
which has as many entries as a sequence has tokens, however large the corpus:
lengths are placed longest first, each into the shortest packs that have room,
and all packs in the same state are filled in one step. Every placement covers
a range of ranks among the pieces of its length, and a join by length and rank
gives each piece its sequence and offset.
"""

from __future__ import annotations

import heapq
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm.numbering import number_rows

SEQUENCE_TOKENS = 4096
END_ID = 2

#: Words whose ids a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000

#: Python's str.split() parts words at these, tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"

MARKS = ".,;:!?#$%&*()|"

#: Byte-level vocabularies write bytes without a visible Latin-1 character as those from U+0100 on.
HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

PLACEMENT = "length int, first_rank long, n long, first_sequence long, each long, first_offset long"


class WordEncoder(dict):
    """Token ids of whole texts as little-endian 32-bit bytes, remembered word by word.

    Right for byte-level vocabularies of lower-case words that drop white
    space, so that a text's ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        stem = word.rstrip(MARKS)
        # Letters and marks never share a token. In lower case, some letters bring a combining sign, which is a mark.
        if stem != word and unicodedata.normalize("NFC", stem).lower().isalpha():
            found = self[stem] + self[word[len(stem):]]
        elif (lower := unicodedata.normalize("NFC", word).lower()).isalpha() and "Σ" not in word:
            # A word by itself goes straight to its merges.
            letters = lower.encode().decode("latin-1").translate(HIDDEN_BYTES)
            found = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        else:
            found = self.ids(word)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in SEPARATORS):
            return self.ids(text)
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Cut every document's ids, end mark included, into pieces of a sequence at most.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``. A null or empty
    text is its end mark alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.asarray([end_id], "<u4").tobytes()
    step = 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    piece = ids[at:at + step]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later steps

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def place_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack pieces, given only how many there are of each length.

    A placement ``(length, first_rank, n, first_sequence, each, first_offset)``
    puts the ``n`` pieces from ``first_rank`` on into consecutive sequences,
    ``each`` to a sequence, from ``first_offset`` on.
    """
    placements = []
    open_packs: list[tuple[int, int, int]] = []  # (used tokens, first sequence, sequences)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, first, packs = heapq.heappop(open_packs)
            else:
                used, first, packs = 0, sequences, -(-left // (size // length))
                sequences += packs
            # As many pieces to a pack as fill it up to the next shortest one.
            each = 1 if used else min(size // length, left)
            filled = min(packs, left // each)
            placements.append((length, rank, filled * each, first, each, used))
            rank, left = rank + filled * each, left - filled * each
            if used + each * length < size:
                heapq.heappush(open_packs, (used + each * length, first, filled))
            if filled < packs:
                heapq.heappush(open_packs, (used, first + filled, packs - filled))
    return placements


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Give every piece of every document its sequence and the offset in it.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and
    ``offset``. Sequences are filled from offset 0 without gaps. Repeated rows
    are packed each for itself. An empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer_file, sequence_tokens, end_id).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placements = docs.sparkSession.createDataFrame(place_lengths(histogram, sequence_tokens), PLACEMENT)
    ranked = number_rows(pieces, ["doc_id", "start"], "rank", within=["length"])
    behind = F.col("rank") - F.col("first_rank")
    # At most a few placements for each possible length, so they are broadcast.
    return (
        ranked.join(F.broadcast(placements), "length")
        .where((behind >= 0) & (behind < F.col("n")))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("first_sequence") + F.floor(behind / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + behind % F.col("each") * F.col("length")).alias("offset"),
        )
    )

