"""Fill-in-the-middle: texts cut in three and put in an order that teaches a model to fill gaps.

A text is cut at two places between units (by default words of ASCII letters
and single other characters) into prefix, middle and suffix. The parts are
written with a mark before each: ``psm`` puts prefix, suffix and middle in this
order, ``spm`` the suffix first. A keyed hash of the document's identifier
chooses the cuts and the form, so a run can be repeated exactly. Some texts stay
plain, among them all that hold a mark themselves, so every text can be
rebuilt from its output.

Cuts are found in UTF-8 bytes and reported in characters. An index of a text
holds only its multibyte characters, with the bytes that they have beyond one;
everything between them is plain arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Of 100 texts, how many are cut, and of 100 that are cut, how many have their suffix first.
CUT, SUFFIX_FIRST = 90, 20

#: Texts in one batch of results.
TEXTS_AT_ONCE = 1000


class MultibyteIndex:
    """Converts places between characters of a text, given in bytes or in characters.

    ``data`` is UTF-8. ``excess[i]`` is how many bytes more than characters the
    first ``i`` multibyte characters have.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.excess[np.searchsorted(self.characters, places)]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """The bytes at which units start: runs of ASCII letters, and every other character."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def draws(doc_id: int, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the identifier alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(data: bytes, doc_id: int, seed: int, by_characters: bool = False,
               ) -> tuple[int, str, int | None, int | None, bytes]:
    """A text's units, its form, the characters of prefix and middle, and the text in that form."""
    values = np.frombuffer(data, np.uint8)
    index = MultibyteIndex(values)
    starts = None if by_characters else unit_starts(values)
    n = index.length if by_characters else len(starts)
    one, two, cut, order = draws(doc_id, seed)
    if not n or cut % 100 >= CUT or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, data
    cuts = np.sort([one % (n + 1), two % (n + 1)])
    places = index.to_bytes(cuts) if by_characters else np.append(starts, len(data))[cuts]
    first, second = places.tolist()
    prefix_chars, both_chars = index.to_characters(places).tolist()
    prefix, middle, suffix = data[:first], data[first:second], data[second:]
    suffix_first = order % 100 < SUFFIX_FIRST
    parts = [(PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)]
    if suffix_first:
        parts = [parts[1], parts[0], parts[2]]
    output = b"".join(mark.encode() + part for mark, part in parts)
    return n, "spm" if suffix_first else "psm", prefix_chars, both_chars - prefix_chars, output


def fill_in_middle(docs: DataFrame, seed: int = 1, by_characters: bool = False) -> DataFrame:
    """Rearrange every text: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's units; with ``by_characters``, each character is one. Plain texts have no ``prefix_chars`` and
    ``middle_chars``. A null text counts as empty and is plain; a null
    identifier draws as 0 does. Repeated rows give equal results, an empty
    table an empty one.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                found = [rearranged(text.as_py() or b"", key or 0, seed, by_characters)
                         for key, text in zip(batch.column(0).to_pylist(), batch.column(1))]
                n, form, prefix, middle, output = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    size = len(PREFIX)
    # Parts hold no mark, so the first mark of a kind is the one that was written.
    second = F.when(form == "psm", F.instr(output, SUFFIX)).otherwise(F.instr(output, PREFIX))
    third = F.instr(output, MIDDLE)
    one = F.substring(output, F.lit(size + 1), second - size - 1)
    two = F.substring(output, second + size, third - second - size)
    last = F.substring(output, third + size, F.length(output))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, last, two)).otherwise(F.concat(two, last, one))
