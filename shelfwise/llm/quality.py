"""Quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed, nearly orthogonal vector of a few signs, made
from its hash.  The vector of a word's meaning is the sum of those of its neighbours, so
words used alike get similar vectors without a training run.  A document is the mean of
its word vectors, scored by a small network.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import fit, folds, labelled, load

#: Most documents of either label to fit on, and the longest of them in characters.
SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 20_000
DIMENSIONS = 128
#: Words seen in fewer sampled documents are known by their shape only.
LEAST_DOCUMENTS = 5
#: Marks a word that repeats the word before it.
AGAIN = "\N{ANTICLOCKWISE OPEN CIRCLE ARROW}"
#: A score from here on means good quality.
GOOD_FROM = 0.3

_SHAPES = ((re.compile(r"[^\W\d_]*[a-zà-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "9"))


def shape(word: str) -> str:
    """A word with its letters and digits reduced to their kind: ``Tree!!`` gives ``a!!``, ``TREE`` gives ``A``."""
    for pattern, kind in _SHAPES:
        word = pattern.sub(kind, word)
    return word[:8]


def index_vector(word: str, dimensions: int, signs: int = 8) -> np.ndarray:
    """Fixed sparse vector of a word: ``signs`` positions hold 1 or -1."""
    draw = np.random.default_rng(xxhash.xxh64_intdigest(word))
    vector = np.zeros(dimensions, dtype=np.float32)
    vector[draw.choice(dimensions, signs, replace=False)] = draw.choice([-1, 1], signs)
    return vector


@dataclass
class WordVectors:
    """Vectors of known words and shapes, one row each."""

    row: dict[str, int]
    vectors: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], dimensions: int = DIMENSIONS) -> "WordVectors":
        seen = Counter(chain.from_iterable(set(t.split()) for t in texts))
        names = {w for w, n in seen.items() if n >= LEAST_DOCUMENTS}
        names |= {shape(w) for w in seen} | {AGAIN}
        model = cls({w: i for i, w in enumerate(sorted(names))}, np.zeros((0, dimensions), dtype=np.float32))
        index = np.stack([index_vector(w, dimensions) for w in model.row])
        sums = np.zeros_like(index)
        for text in texts:
            rows = np.array([model.find(w) for w in text.split()], dtype=np.int64)
            np.add.at(sums, rows[:-1], index[rows[1:]])
            np.add.at(sums, rows[1:], index[rows[:-1]])
        # A word's own index vector keeps apart words with the same neighbours.
        sums = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1) + index / np.sqrt(8)
        model.vectors = sums.astype(np.float32)
        return model

    def find(self, word: str) -> int:
        """Row of a word, of its shape if the word is unknown, or -1 if that is unknown as well."""
        row = self.row.get(word)
        return self.row.get(shape(word), -1) if row is None else row

    def pool(self, text: str | None) -> np.ndarray:
        """Mean vector of a text's words; zero if it has none that is known."""
        words = (text or "").split()
        counts = Counter(words)
        rows = np.fromiter(map(self.find, counts), dtype=np.int64, count=len(counts))
        weights = np.fromiter(counts.values(), dtype=np.float32, count=len(counts)) * (rows >= 0)
        pooled = weights @ self.vectors[rows] + sum(map(eq, words, words[1:])) * self.vectors[self.row[AGAIN]]
        return pooled / max(len(words), 1)


@dataclass
class Network:
    """Two layers, and the temperature that makes its outputs probabilities."""

    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    scale: tuple[np.ndarray | float, np.ndarray | float]
    temperature: float = 1.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 600, decay: float = 1e-4) -> "Network":
        """Train on four fifths of the rows by full-batch Adam, and set the temperature on the rest.

        With too few rows for that, every score is one half.
        """
        if len(x) < 5:
            return cls((np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.zeros(1)), (0.0, 1.0))
        draw = np.random.default_rng(7)
        scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        held = np.arange(len(x)) % 5 == 4
        net = cls((draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                   draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)), scale)
        z, t = (x[~held] - scale[0]) / scale[1], y[~held]
        first = [np.zeros_like(w) for w in net.weights]
        second = [np.zeros_like(w) for w in net.weights]
        for step in range(1, steps + 1):
            a, b, c, d = net.weights
            layer = np.maximum(z @ a + b, 0)
            error = (1 / (1 + np.exp(-(layer @ c + d))) - t) / len(t)
            back = np.outer(error, c) * (layer > 0)
            slopes = z.T @ back + decay * a, back.sum(axis=0), layer.T @ error + decay * c, error.sum(keepdims=True)
            first = [0.9 * m + 0.1 * g for m, g in zip(first, slopes)]
            second = [0.999 * v + 0.001 * g * g for v, g in zip(second, slopes)]
            net.weights = tuple(w - 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                                for w, m, v in zip(net.weights, first, second))
        out = net.outputs(x[held])
        loss = [np.logaddexp(0, np.where(y[held] == 1, -out, out) / t).mean() for t in TEMPERATURES]
        net.temperature = float(TEMPERATURES[int(np.argmin(loss))])
        return net

    def outputs(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.scale[0]) / self.scale[1] @ a + b, 0) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.outputs(x) / self.temperature))


TEMPERATURES = np.geomspace(0.25, 16, 49)


def fit_quality(docs: DataFrame, labels: DataFrame, where: Column) -> tuple[WordVectors, Network]:
    """Fit on a bounded sample of the labelled documents allowed by ``where``."""
    return fit(labelled(docs, labels, "quality", where, SAMPLE_PER_CLASS, SAMPLE_CHARS), train)


def train(sample: list[tuple[str, int]]) -> tuple[WordVectors, Network]:
    """Word vectors and the network, from (text, label) pairs."""
    words = WordVectors.fit([text for text, _ in sample])
    x = np.stack([words.pool(text) for text, _ in sample]) if sample else np.zeros((0, DIMENSIONS))
    return words, Network.fit(x, np.array([label for _, label in sample], dtype=float))


def score_quality(docs: DataFrame, words: WordVectors, network: Network) -> DataFrame:
    """doc_id and score of every row: the probability of good quality.

    The whole text is read.  A null text counts as empty, and an empty text gets the score
    of a document without known words.  Rows that repeat an id each get a score.  Other
    columns of ``docs`` are ignored, and no rows give no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pooled = np.stack([words.pool(text.as_py()) for text in batch["text"]])
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": network.probability(pooled).astype(float)})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out from training to judge the scores by."""
    docs = load(spark, tables, "documents")
    held_out = folds(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, load(spark, tables, "labels"), ~held_out)
    return score_quality(docs, *model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
