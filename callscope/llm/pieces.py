"""SentencePiece encoding with seeded merge dropout, and decoding.

Encoding merges neighbouring symbols of a word in the order of the model's
scores. With dropout, each candidate merge taken from the agenda is skipped
when a keyed hash says so, which gives other, finer segmentations of the same
text; training on them makes a model robust. The hash depends on the seed, the
document and the place of the word in it, so a run can be repeated exactly
while every occurrence of a word draws its own dropped merges. Words that lose
none are remembered; the others of many texts are merged side by side, one merge
of each at a time.
Every segmentation decodes to the text it came from.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

#: Words up to this length are remembered, and how many a task remembers; beyond that it starts afresh.
REMEMBERED_LENGTH, REMEMBERED_WORDS = 20, 250_000

#: Words up to this length are merged side by side, and so many of them at once.
SIDE_BY_SIDE_LENGTH, SIDE_BY_SIDE = 24, 8192

#: Texts in one batch of results.
TEXTS_AT_ONCE = 200

#: Words up to this length are merged without a heap.
SHORT = 200

SPACE = "▁"
NEVER = float("inf")
MASK = 2**64 - 1

#: The next number of a sequence of random ones is this times the last one, and this more.
FACTOR, STEP = 6364136223846793005, 1442695040888963407

#: The rank of neighbours that do not merge.
LAST = np.iinfo(np.int32).max

#: Without dropout, the first merge to be dropped never comes.
NO_DROPS = repeat(-1)


class Pieces:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.sp = sp = SentencePieceProcessor(model_proto=model)
        self.ids, self.scores, self.byte_ids, self.bytes = {}, {}, [0] * 256, []
        for i in range(sp.vocab_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes.append(bytes([value]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.bytes.append(b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = -sp.get_score(i)
                self.bytes.append(piece.replace(SPACE, " ").encode())

    def merge(self, word: str, gaps: Iterator[int] = NO_DROPS) -> tuple[list[int], int]:
        """The ids of a space and ``word``, and the number of merges. ``gaps`` tells how many merges are made before each dropped one."""
        symbols = [SPACE, *word]
        if " " in word or SPACE in word:
            # The space's own sign in a text is spelled in bytes, so that it stays what it is.
            symbols = [SPACE, *(SPACE if c == " " else "\0" + c if c == SPACE else c for c in word)]
        merged = self._merge_short(symbols, gaps) if len(word) <= SHORT else self._merge_long(symbols, gaps)
        out = []
        for symbol in merged:
            if (found := self.ids.get(symbol)) is not None:
                out.append(found)
            else:
                out += [self.byte_ids[b] for b in symbol.removeprefix("\0" if len(symbol) > 1 else "").encode()]
        return out, len(word) + 1 - len(merged)

    def _merge_short(self, symbols: list[str], gaps: Iterator[int]) -> list[str]:
        """The agenda is the list of neighbours' scores; for short words no heap is faster."""
        score, gap = self.scores.get, next(gaps)
        agenda = [score(pair, NEVER) for pair in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            if not gap:
                agenda[i], gap = NEVER, next(gaps)
                continue
            gap -= 1
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = score(symbols[i - 1] + symbols[i], NEVER)
            if i < len(agenda):
                agenda[i] = score(symbols[i] + symbols[i + 1], NEVER)
        return symbols

    def _merge_long(self, symbols: list[str], gaps: Iterator[int]) -> list[str]:
        """The agenda is a heap, so that the time stays near the word's length."""
        scores, gap = self.scores.get, next(gaps)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(score, i, pair) for i, pair in enumerate(map(add, symbols, symbols[1:]))
                  if (score := scores(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            symbol, j = symbols[i], after[i]
            if j >= n or not symbol or symbol + symbols[j] != pair:
                continue
            if not gap:
                gap = next(gaps)
                continue
            gap -= 1
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                right = pair + symbols[k]
                if (score := scores(right)) is not None:
                    heappush(agenda, (score, i, right))
            if (h := before[i]) >= 0:
                left = symbols[h] + pair
                if (score := scores(left)) is not None:
                    heappush(agenda, (score, h, left))
        return [symbol for symbol in symbols if symbol]


class Undropped(dict):
    """Ids of words without dropout, as bytes, and how many merges lead to them."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        # Bytes that continue a character are no symbols of their own.
        self.symbols = [1] * len(pieces.bytes)
        for value in range(0x80, 0xC0):
            self.symbols[pieces.byte_ids[value]] = 0

    def of(self, words: list[str]) -> list[tuple]:
        """The ids of each word, and the numbers of merges. New words go to the library's own encoder at once."""
        new = [word for word in set(words) if word not in self]
        for word, ids in zip(new, self.pieces.sp.encode(new, num_threads=1) if new else []):
            merges = len(word) + 1 - sum(map(self.symbols.__getitem__, ids))
            if b"".join(map(self.pieces.bytes.__getitem__, ids)) != b" " + word.encode():
                ids, merges = self.pieces.merge(word)  # it holds the sign for a space
            self[word] = array("i", ids).tobytes(), merges
        found = [*zip(*map(self.__getitem__, words))]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        else:
            for word in new:
                if len(word) > REMEMBERED_LENGTH:
                    del self[word]
        return found


class SideBySide:
    """Merges many words that lose merges at the same time; the result is that of ``Pieces.merge``."""

    def __init__(self, pieces: Pieces, log_kept: float):
        self.log_kept, self.space, ids = log_kept, pieces.ids.get(SPACE, -1), pieces.ids
        self.of_character = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.of_character[ord(piece)] = i
        self.base = len(pieces.bytes) + 1
        pairs = [(left * self.base + right, i, pieces.scores[piece]) for piece, i in ids.items() for k in range(1, len(piece))
                 if (left := ids.get(piece[:k])) is not None and (right := ids.get(piece[k:])) is not None]
        keys, merged, scores = zip(*sorted(pairs)) if pairs else ([-1], [0], [0.0])
        self.keys, self.merged = np.array(keys, np.int64), np.array(merged, np.int32)
        self.ranks = np.unique(scores, return_inverse=True)[1].astype(np.int32)

    def known(self, words: list[str]) -> np.ndarray:
        """Which of the words, none of them empty, are short and have a piece for every character."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        characters = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        return np.logical_and.reduceat(characters >= 0, np.cumsum(sizes) - sizes) & (sizes <= SIDE_BY_SIDE_LENGTH) & (self.space >= 0)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of neighbours, and what they merge to."""
        wanted = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], LAST), self.merged[at]

    def merge(self, words: list[str], gaps: np.ndarray, keys: np.ndarray) -> list[bytes]:
        """The ids of known words, as bytes. ``gaps`` merges are made before the first lost one; ``keys`` draw the next numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # The first column is the space, and the last one stands for what lies outside a word.
        width = int(sizes.max()) + 2
        symbols = np.full((len(words), width), -1, np.int32)
        symbols[:, 0] = self.space
        inside = np.arange(width - 1) < sizes[:, None]
        symbols[:, 1:][inside] = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        ranks, merged = np.full(symbols.shape, LAST, np.int32), np.zeros(symbols.shape, np.int32)
        known = symbols[:, 1:] >= 0
        ranks[:, :-1][known], merged[:, :-1][known] = self._pairs(symbols[:, :-1][known], symbols[:, 1:][known])
        after = np.tile(np.append(np.arange(1, width), width - 1), (len(words), 1))
        before = np.tile(np.append(width - 1, np.arange(width - 1)), (len(words), 1))
        after[np.arange(len(words)), sizes] = width - 1
        gaps, keys, rows = gaps.copy(), keys.copy(), np.arange(len(words))
        while len(rows):
            i = ranks[rows].argmin(axis=1)
            open_ = ranks[rows, i] != LAST
            rows, i = rows[open_], i[open_]
            lost = gaps[rows] == 0
            gaps[rows] -= 1
            if lost.any():
                own = rows[lost]
                ranks[own, i[lost]] = LAST
                keys[own] = keys[own] * np.uint64(FACTOR) + np.uint64(STEP)
                gaps[own] = drawn_gaps(keys[own], self.log_kept)
            own, i = rows[~lost], i[~lost]
            symbol, j = merged[own, i], after[own, i]
            symbols[own, i], symbols[own, j], ranks[own, j] = symbol, -1, LAST
            after[own, i] = k = after[own, j]
            before[own, k] = i
            h = before[own, i]
            ranks[own, i], merged[own, i] = self._pairs(symbol, symbols[own, k])
            ranks[own, h], merged[own, h] = self._pairs(symbols[own, h], symbol)
        left = symbols >= 0
        ends = [0, *(4 * np.cumsum(left.sum(axis=1))).tolist()]
        ids = symbols[left].tobytes()
        return [ids[start:end] for start, end in zip(ends, ends[1:])]


def drawn_gaps(keys: np.ndarray, log_kept: float) -> np.ndarray:
    """How many merges are made before a lost one, drawn by random numbers."""
    gaps = np.log(((keys >> np.uint64(11)) + np.uint64(1)) * 2**-53) / log_kept
    return np.minimum(gaps, LAST).astype(np.int64)


class Encoder:
    """Encodes whole texts; ``seed``, a text and its own key fix its segmentation."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        self.pieces = Pieces(model)
        self.undropped = Undropped(self.pieces)
        self.dropout, self.seed = dropout, seed & MASK
        self.log_kept = math.log1p(-dropout) if dropout < 1 else -math.inf
        self.side_by_side = SideBySide(self.pieces, self.log_kept) if dropout else None

    def _gaps(self, gap: int, key: int) -> Iterator[int]:
        """How many merges are made before each dropped one: ``gap`` first, then numbers drawn by ``key``."""
        while True:
            yield gap
            key = (key * FACTOR + STEP) & MASK
            gap = int(math.log(((key >> 11) + 1) * 2**-53) / self.log_kept)

    def _cut(self, words: list[str], gaps: np.ndarray, keys: np.ndarray) -> list[bytes]:
        """The ids of words that lose at least one merge each."""
        known = self.side_by_side.known(words)
        found = [b""] * len(words)
        for i in np.flatnonzero(~known).tolist():
            found[i] = array("i", self.pieces.merge(words[i], self._gaps(int(gaps[i]), int(keys[i])))[0]).tobytes()
        places = np.flatnonzero(known)
        for start in range(0, len(places), SIDE_BY_SIDE):
            at = places[start:start + SIDE_BY_SIDE]
            for i, ids in zip(at.tolist(), self.side_by_side.merge([words[i] for i in at.tolist()], gaps[at], keys[at])):
                found[i] = ids
        return found

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        return self.encode_all([text], [key])[0]

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """The ids of some texts, each with its own key."""
        found, cut, drawn = [], [], []
        for text, key in zip(texts, keys):
            if not text:
                found.append([])
                continue
            if "  " in text or text[0] == " " or text[-1] == " ":
                words = [run[1:] for run in re.findall(r" *[^ ]+| +", " " + text)]
            else:
                words = text.split(" ")
            ids, merges = self.undropped.of(words)
            found.append(ids := list(ids))
            if self.dropout:
                start = xxhash.xxh64_intdigest(b"%d " % key + text.encode(), self.seed)
                numbers = np.random.Generator(np.random.SFC64(start)).integers(0, 2**64, len(words), np.uint64)
                gaps = drawn_gaps(numbers, self.log_kept)
                lose = np.flatnonzero(gaps < merges)
                drawn.append((gaps[lose], numbers[lose]))
                cut += [(ids, i, words[i]) for i in lose.tolist()]
        if cut:
            gaps, numbers = map(np.concatenate, zip(*drawn))
            for (ids, i, _), own in zip(cut, self._cut([word for *_, word in cut], gaps, numbers)):
                ids[i] = own
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]


class Decoder:
    """Gives back the text of any segmentation."""

    def __init__(self, pieces: Pieces):
        self.bytes = pieces.bytes

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode("utf-8", "replace")


def _model(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Segment every text: its identifier as ``doc_id``, its piece ``ids``, and whether they are ``lossless``.

    The ids are decoded again at once, to tell whether they give back the text.
    Null texts have null ids, empty texts none; both are lossless. Equal rows
    get equal ids, and an empty table gives an empty result.
    """
    model = _model(docs, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value, dropout, seed)
        decoder = Decoder(encoder.pieces)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                texts = batch.column(1).to_pylist()
                found = encoder.encode_all([text or "" for text in texts], [key or 0 for key in batch.column(0).to_pylist()])
                found = [None if text is None else ids for text, ids in zip(texts, found)]
                lossless = [text is None or decoder.decode(ids.tolist()) == text for text, ids in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.list_(pa.int32())), pa.array(lossless)],
                    names=["doc_id", "ids", "lossless"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")


def decode_texts(encoded: DataFrame, model_file: str, name: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; null ids give null."""
    model = _model(encoded, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Pieces(model.value))
        for batch in batches:
            texts = [None if ids is None else decoder.decode(ids.tolist()) for ids in
                     (x.values.to_numpy() if x.is_valid else None for x in batch.column("ids"))]
            yield batch.append_column(name, pa.array(texts, pa.string()))

    encoded = encoded.drop(name)
    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField(name, StringType())]))
