"""Toxicity scores from compression lengths.

Text compresses best with a dictionary of text like it. One zstandard
dictionary is trained on ordinary text, a second one on the words and pairs of
words that toxic texts say again and again in changing surroundings, and many
times as often as ordinary texts do. Each
window of a few words is compressed with the ordinary dictionary alone and
with both; the bytes that the toxic one saves tell how toxic the window is.
A logistic curve over the windows' savings, fitted on labelled texts that the
dictionaries have not seen, gives a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.sampling import labelled_texts

#: Labelled texts of each kind to learn from, and the longest of them in characters.
TEXTS_OF_A_KIND = 4000
LONGEST_TEXT = 50_000

WINDOW_WORDS = 6
ORDINARY_BYTES, TOXIC_BYTES = 64_000, 2_000

#: Toxic wording must occur after this many different words, and after this share of the toxic texts' number.
LEAST_SURROUNDINGS, SHARE_OF_TEXTS = 3, 0.006

#: In how many times as large a share of the toxic texts it must be as of the ordinary ones.
TIMES_AS_COMMON = 10

LEVEL = 3

#: Texts scored at a time. Spark's batches hold thousands, which take much memory as Python strings.
TEXTS_AT_ONCE = 256

#: Parts the hash of a pair of words from that of the pair turned round.
PAIR = np.uint64(0x9E3779B97F4A7C15)
MARKS = ".,;:!?#$%&*()|\"'"


def _windows(text: str) -> list[bytes]:
    words = text.lower().split()
    return [f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode() for i in range(0, max(1, len(words)), WINDOW_WORDS)]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def _words(text: str) -> list[str]:
    return [word.strip(MARKS) for word in text.lower().split()]


def _phrases(words: list[str]) -> np.ndarray:
    """Hashes of the words, then of the pairs of neighbouring words."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.concatenate([hashes, hashes[:-1] * PAIR + hashes[1:]])


def _counted(found: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in some arrays, and how many of the arrays hold each."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *map(np.unique, found)]), return_counts=True)


def _places(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each number stands in the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(found), -1)
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return np.where(known[at] == found, at, -1)


def toxic_wording(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Words and pairs of words that recur in several toxic texts, in changing surroundings, and are rarer in ordinary ones.

    Phrases are counted by their hashes. Their surroundings are looked at only
    where several toxic texts hold them, so little more than the texts is held.
    """
    phrases, holders = _counted(_phrases(_words(text)) for text in toxic)
    phrases, holders = phrases[holders > 1], holders[holders > 1]

    def surroundings() -> Iterator[np.ndarray]:
        """The place of each known phrase with 40 bits of the word before it."""
        for text in toxic:
            found = _phrases(_words(text))
            n = (len(found) + 1) // 2
            last = np.concatenate([np.zeros(1, np.uint64), found[:max(0, n - 1)]])[:n]
            at = _places(found, phrases)
            yield np.unique((at.astype(np.uint64) << np.uint64(40) | np.concatenate([last, last[:-1]]) >> np.uint64(24))[at >= 0])

    met, _ = _counted(surroundings())
    least = max(LEAST_SURROUNDINGS, SHARE_OF_TEXTS * len(toxic))
    changing = np.bincount((met >> np.uint64(40)).astype(np.int64), minlength=len(phrases)) >= least
    phrases, holders = phrases[changing], holders[changing]
    usual, times = _counted(found[_places(found, phrases) >= 0] for found in map(_phrases, map(_words, ordinary)))
    usually = np.zeros(len(phrases), np.int64)
    usually[np.searchsorted(phrases, usual)] = times
    chosen = phrases[holders * len(ordinary) >= TIMES_AS_COMMON * usually * len(toxic)]

    wording = []
    for text in toxic:
        words = _words(text)
        for i in np.flatnonzero(_places(_phrases(words), chosen) >= 0).tolist():
            phrase = words[i] if i < len(words) else " ".join(words[i - len(words):i - len(words) + 2])
            wording.append(f" {phrase} ".encode())
    return wording


class ToxicityModel:
    """Scores texts from 0 to 1. Without labels of both kinds, the score is the share of toxic labels."""

    def __init__(self, texts: list[tuple[str, int]], counts: dict[int, int]):
        kinds = [[text for text, label in texts if label == kind] for kind in (0, 1)]
        self.share = counts.get(1, 0) / max(1, sum(counts.values()))
        self.weights = None
        if min(map(len, kinds)) < 4:
            return
        learned, rest = zip(*((kind[len(kind) // 3:], kind[:len(kind) // 3]) for kind in kinds))
        self._train(*learned)
        x = np.array([self.savings(text) for kind in rest for text in kind])
        y = np.repeat([0.0, 1.0], [*map(len, rest)])
        # Both kinds count as often as they are labelled, not as often as they are sampled.
        importance = np.repeat([counts[k] / len(rest[k]) for k in (0, 1)], [*map(len, rest)])
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        self.weights = _logistic(self._standard(x), y, importance / importance.mean())

    def _train(self, ordinary: list[str], toxic: list[str]) -> None:
        self.ordinary = _dictionary([w for text in ordinary for w in _windows(text)], ORDINARY_BYTES)
        self.toxic = _dictionary(toxic_wording(toxic, ordinary), TOXIC_BYTES)
        self.__dict__.pop("compressors", None)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])

    def savings(self, text: str) -> list[float]:
        """What the toxic dictionary saves: at most, on average, in the best windows, and in how many windows."""
        if "compressors" not in self.__dict__:
            self.compressors = []
            for content in (self.ordinary, self.ordinary + self.toxic):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=known, write_checksum=False, write_content_size=False,
                    write_dict_id=False).compress)
        plain, both = self.compressors
        saved = np.sort([len(plain(w)) - len(both(w)) for w in _windows(text)])[::-1]
        clear = np.clip(saved - 1, 0, None)
        return [saved[0], saved[:3].mean(), clear.mean(), np.log1p(clear.sum()), np.log(len(saved))]

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None or not texts:
            return np.full(len(texts), self.share)
        z = self._standard(np.array([self.savings(text or "") for text in texts])) @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - y)) + ridge * w
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> ToxicityModel:
    """Fit a model to ``labels.toxic``, using the labels where ``learn_from`` holds."""
    use = F.lit(True) if learn_from is None else learn_from
    return ToxicityModel(*labelled_texts(docs, labels, "toxic", use, TEXTS_OF_A_KIND, LONGEST_TEXT))


def score_texts(docs: DataFrame, model, name: str = "score") -> DataFrame:
    """Add the model's score of each whole text; a null text counts as empty.

    The other columns stay as they are; one that is called ``name`` is replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                found = shared.value.score(batch.column("text").to_pylist())
                yield batch.append_column(name, pa.array(found, pa.float64()))
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later steps

    return docs.mapInArrow(score, f"{_ddl(docs)}, `{name}` double")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
