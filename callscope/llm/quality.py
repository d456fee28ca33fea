"""Quality scores from word vectors and a small neural network.

Words get vectors by random indexing: every text learned from has a random
sparse vector, and a word's vector is the sum over the texts that hold it, so
words of the same kind of text point the same way. A word is known by itself
and by its shape (letters, capitals, digits and marks), which words never seen
before share; a word that repeats the one before it has a sign of its own. A
document is the mean of its words' vectors. A network of two layers turns it
into a probability, whose temperature is set on texts held back from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.sampling import labelled_texts

#: Labelled texts of each kind to learn from, and the longest of them in characters.
TEXTS_OF_A_KIND = 4000
LONGEST_TEXT = 50_000

#: Words and shapes are known by their hash; the last place is that of repeated words.
WORDS, SHAPES = 4096, 1024
PLACES = WORDS + SHAPES + 1

DIMENSIONS, SIGNS, HIDDEN = 128, 8, 32
REMEMBERED_WORDS = 300_000


class Places(dict):
    """A word's two places in one number: its own and that of its shape."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        kinds = ("x" if c.islower() else "X" if c.isupper() else "9" if c.isdigit() else c for c in word)
        shape = "".join(kind for kind, _ in groupby(kinds))
        self[word] = found = (xxhash.xxh32_intdigest(word) % WORDS) * SHAPES + xxhash.xxh32_intdigest(shape) % SHAPES
        return found


def word_shares(text: str | None, places: Places | None = None) -> np.ndarray:
    """How often words, shapes and repetitions occur, as shares of the text's words. ``places`` remembers words."""
    words = (text or "").split()
    if not words:
        return np.zeros(PLACES, np.float32)
    both = np.fromiter(map((Places() if places is None else places).__getitem__, words), np.int64, len(words))
    counts = np.bincount(both // SHAPES, minlength=PLACES)
    counts += np.bincount(both % SHAPES + WORDS, minlength=PLACES)
    counts[-1] = np.count_nonzero(both[1:] == both[:-1])
    return (counts / len(words)).astype(np.float32)


def _blocks(texts: list[str | None], places: Places) -> Iterator[np.ndarray]:
    """The shares of a few texts at a time, since each has a place for every word."""
    for i in range(0, len(texts), 256):
        yield np.array([word_shares(text, places) for text in texts[i:i + 256]])


class QualityModel:
    """Scores texts from 0 to 1. Without labels of both kinds, the score is the share of good labels.

    The words that it remembers are its own, so their memory is free once the model is.
    """

    def __init__(self, texts: list[tuple[str, int]], counts: dict[int, int], seed: int = 1):
        y = np.array([label for _, label in texts], float)
        self.share = counts.get(1, 0) / max(1, sum(counts.values()))
        self.vectors, self.places = None, Places()
        if min(y.sum(), len(y) - y.sum()) < 4:
            return
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(texts))
        y = y[order]
        ordered = [texts[i][0] for i in order]
        held = np.arange(len(y)) % 5 == 0
        # Both kinds count as often as they are labelled, not as often as they are sampled.
        importance = np.where(y == 1, counts[1] / y.sum(), counts[0] / (len(y) - y.sum()))
        importance /= importance.mean()
        self.vectors = self._index([text for text, out in zip(ordered, held) if not out], rng)
        x = self._pool(ordered)
        self.mean, self.scale = x[~held].mean(axis=0), x[~held].std(axis=0) + 1e-6
        x = (x - self.mean) / self.scale
        self._train(x[~held], y[~held], importance[~held], rng)
        self.temperature = min(np.geomspace(0.3, 10, 60), key=lambda t: _loss(self._logits(x[held]) / t, y[held], importance[held]))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"places": Places()}

    def _index(self, texts: list[str], rng: np.random.Generator) -> np.ndarray:
        """Word vectors: sums of the random vectors of the texts that hold a word, all of one length."""
        vectors = np.zeros((PLACES, DIMENSIONS), np.float32)
        for shares in _blocks(texts, self.places):
            signs = np.zeros((len(shares), DIMENSIONS), np.float32)
            for row in signs:
                row[rng.choice(DIMENSIONS, SIGNS, replace=False)] = rng.choice([-1, 1], SIGNS)
            vectors += np.sqrt(shares).T @ signs
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)

    def _pool(self, texts: list[str | None]) -> np.ndarray:
        """The mean of each text's word vectors."""
        return np.concatenate([shares @ self.vectors for shares in _blocks(texts, self.places)])

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def _train(self, x: np.ndarray, y: np.ndarray, importance: np.ndarray, rng: np.random.Generator) -> None:
        """Gradient descent with momentum and adaptive steps (Adam)."""
        p = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
        step = 0
        for _ in range(max(40, 20_000 // len(x))):
            for batch in np.array_split(rng.permutation(len(x)), -(-len(x) // 128)):
                hidden = np.maximum(x[batch] @ p[0] + p[1], 0)
                error = importance[batch] * (1 / (1 + np.exp(-np.clip(hidden @ p[2] + p[3], -30, 30))) - y[batch]) / len(batch)
                back = np.outer(error, p[2]) * (hidden > 0)
                step += 1
                for i, slope in enumerate((x[batch].T @ back + 1e-3 * p[0], back.sum(axis=0), hidden.T @ error + 1e-3 * p[2], error.sum(keepdims=True))):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.99 * second[i] + 0.01 * slope**2
                    p[i] = p[i] - 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
        self.w1, self.b1, self.w2, self.b2 = p

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.vectors is None or not texts:
            return np.full(len(texts), self.share)
        z = self._logits((self._pool(texts) - self.mean) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _loss(z: np.ndarray, y: np.ndarray, importance: np.ndarray) -> float:
    return float((importance * np.logaddexp(0, np.where(y == 1, -z, z))).sum())


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> QualityModel:
    """Fit a model to ``labels.quality``, using the labels where ``learn_from`` holds."""
    use = F.lit(True) if learn_from is None else learn_from
    return QualityModel(*labelled_texts(docs, labels, "quality", use, TEXTS_OF_A_KIND, LONGEST_TEXT))
