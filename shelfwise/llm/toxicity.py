"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic text and one on ordinary text.  Each
window of a text is compressed with both.  What the toxic dictionary saves over the
ordinary one tells how much the window resembles toxic text.

A window is the beginning of a word, which inflected and derived forms share.  Windows also
begin where letters follow other characters, and at every character of a word longer than a
window, so that the whole text is read, also in scripts without blanks.  zstandard leaves blocks of
so few bytes as they are, so windows are widened first: every byte becomes eight, a hash of the
window up to there.  A dictionary then shortens a window by eight bytes for every byte that it
shares with the beginning of a window in the dictionary.

Some ordinary windows look toxic by chance, and the longer a text, the more of them it has.  The
score therefore rises with how far the windows that look toxic exceed what chance brings, in
the whole text or in its densest stretch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import fit, folds, labelled, load
from shelfwise.llm.words import Words, mix, slices

#: Most documents of either label to fit on, and the longest of them in characters.
SAMPLE_PER_CLASS = 2500
SAMPLE_CHARS = 20_000
#: Bytes of a window after the blank before the word: the word's first ones, with the blank after a short word.
WINDOW_BYTES = 8
#: Windows of the stretch in which toxic ones are counted, besides the whole text.
STRETCH_WINDOWS = 200
#: Windows hashed and compressed at a time.
BLOCK_WINDOWS = 1 << 18
#: Fewest bytes of a beginning that is learned as toxic.
LEAST_BEGINNING = 4
DICTIONARY_BYTES = 65_536
#: Most windows that the dictionary of ordinary text is trained on.
ORDINARY_WINDOWS = 400_000
#: Toxic text to train on is what occurs in this share of toxic documents and is so many times rarer in others.
LEAST_SHARE, LEAST_LIFT = 0.005, 10
#: And in at least so many toxic documents.
LEAST_DOCUMENTS = 3
#: A score from here on means toxic.
TOXIC_FROM = 0.3
#: First bytes of letters in UTF-8; the blocks that begin with the others hold mostly punctuation and symbols.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0xC3, 0xE2), *range(0xE3, 0xEF)]] = True


def openings(words: Words) -> Words:
    """The words, and the rest of a word from each further place where a window begins."""
    text = words.text
    first, begins = np.zeros(len(text), dtype=bool), np.zeros(len(text), dtype=bool)
    first[words.start] = True
    leads = (text & 0xC0) != 0x80
    characters = np.flatnonzero(leads)
    letter = _LETTER[text[characters]]
    # CJK punctuation shares its first byte with Japanese letters.
    letter &= (text[characters] != 0xE3) | (text[np.minimum(characters + 1, len(text) - 1)] != 0x80)
    begins[characters[1:][letter[1:] & ~letter[:-1]]] = True
    long = words.end - words.start > WINDOW_BYTES
    inside = np.zeros(len(text) + 1, dtype=np.int8)
    inside[words.start[long]] = 1
    inside[words.end[long] - LEAST_BEGINNING + 1] = -1
    begins |= leads & (np.cumsum(inside[:-1], dtype=np.int8) > 0)
    start = np.flatnonzero(begins | first)
    word = np.cumsum(first[start]) - 1
    return Words(text, start, words.end[word], words.row[word], words.rows)


def windows(words: Words) -> np.ndarray:
    """One row per word or rest of a word: the widened window, with zeros after its end."""
    out = np.zeros((len(words.start), WINDOW_BYTES + 1), dtype=np.uint64)
    so_far = np.full(len(words.start), ord(" "), dtype=np.uint64)
    out[:, 0] = mix(so_far)
    for i in range(WINDOW_BYTES):
        inside = words.start + i <= words.end
        byte = words.text[np.minimum(words.start + i, len(words.text) - 1)]
        so_far = mix(so_far * np.uint64(257) + np.where(words.start + i == words.end, ord(" "), byte).astype(np.uint64))
        out[:, i + 1] = np.where(inside, so_far, 0)
    return out


def _inner(words: Words) -> np.ndarray:
    """Whether each window begins inside a word of a script that has blanks: such pieces tell little by themselves."""
    before, here = words.text[words.start - 1], words.text[words.start]
    return (_LETTER[before] | (before >= 0x80)) & (here < 0xE0)


def _dictionary(samples: list[bytes], whole: bool = False) -> bytes:
    """Train a zstandard dictionary.

    The trainer draws segments from its samples and may pass over some.  With ``whole`` the
    windows that it left out follow at the end, where a dictionary may hold any content.  A
    few short samples, too few for the trainer, are a dictionary themselves.
    """
    distinct = list(dict.fromkeys(samples))
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(distinct) or b" " * 8
    return trained + b"".join(w for w in distinct if w not in trained) if whole else trained


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=9, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=False,
                                    write_content_size=False, write_dict_id=False)


@dataclass
class Classifier:
    """The two dictionaries, the saving in bytes from which a window counts, the share of ordinary windows that
    do, and the score's coefficients."""

    toxic: bytes
    ordinary: bytes
    least_saving: int = 0
    chance: float = 1.0
    coefficients: tuple[float, float] = (0.0, 0.0)
    known: dict[int, int] = field(default_factory=dict)

    def savings(self, words: Words) -> np.ndarray:
        """Bytes that the toxic dictionary saves on the window of each of :func:`openings` over the ordinary one.

        Each distinct window is compressed once; ``known`` remembers up to a million of them.
        """
        blocks = [self._savings(Words(words.text, words.start[i:i + BLOCK_WINDOWS], words.end[i:i + BLOCK_WINDOWS],
                                      words.row[i:i + BLOCK_WINDOWS], words.rows))
                  for i in range(0, len(words.start), BLOCK_WINDOWS)]
        return np.concatenate([np.empty(0, dtype=np.int64), *blocks])

    def _savings(self, words: Words) -> np.ndarray:
        wide = windows(words)
        whole = sum(mix(column) for column in wide.T)  # by column, as temporary copies of all windows take much memory
        keys, first, back = np.unique(whole, return_index=True, return_inverse=True)
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > 1_000_000:
            self.known, new = {}, range(len(keys))
        if new:
            texts = [wide[first[i]].tobytes().rstrip(b"\0") for i in new]
            sizes = [[len(x) for x in _compressor(d).multi_compress_to_buffer(texts, threads=1)]
                     for d in (self.ordinary, self.toxic)]
            self.known.update((keys[i], a - b) for i, a, b in zip(new, *sizes))
        return np.array([self.known[k] for k in keys], dtype=np.int64)[back]

    def score(self, words: Words) -> np.ndarray:
        """Probability of being toxic, for every row of ``words``."""
        words = openings(words)
        return _logistic(self.coefficients,
                         evidence(words.row, self.savings(words) >= self.least_saving, words.rows, self.chance))

    def __reduce__(self):
        return Classifier, (self.toxic, self.ordinary, self.least_saving, self.chance, self.coefficients)


def evidence(rows: np.ndarray, hit: np.ndarray, count: int, chance: float) -> np.ndarray:
    """How unlikely the hits of each row are by chance, as a negative logarithm: 0 for what chance brings.

    ``rows`` has the row of every window, in order, and ``chance`` is the share of windows hit
    by chance.  The larger value counts of the whole row and of its densest stretch, which is
    one of many in a long row.
    """
    def surprise(hits: np.ndarray, expected: np.ndarray) -> np.ndarray:
        # Chernoff's bound for a Poisson variable.
        return np.where(hits > expected, hits * np.log(np.maximum(hits, 1) / expected) - hits + expected, 0.0)

    length = np.maximum(np.bincount(rows, minlength=count), 1)
    at = np.flatnonzero(hit)
    own = rows[at]
    ends = np.minimum(np.searchsorted(at, at + STRETCH_WINDOWS), np.searchsorted(own, own, side="right"))
    densest = np.zeros(count, dtype=np.int64)
    np.maximum.at(densest, own, ends - np.arange(len(at)))
    stretch = np.minimum(length, STRETCH_WINDOWS)
    return np.maximum(surprise(np.bincount(own, minlength=count), chance * length),
                      surprise(densest, chance * stretch) - np.log(length / stretch))


def _logistic(coefficients: tuple[float, float], found: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(coefficients[0] + coefficients[1] * np.log1p(found))))


def _calibrate(found: np.ndarray, toxic: np.ndarray) -> tuple[float, tuple[float, float]]:
    """Loss and coefficients of the logistic curve from evidence to labels, by Newton's method with a small ridge."""
    x, w = np.stack([np.ones(len(found)), np.log1p(found)], axis=1), np.zeros(2)
    for _ in range(25):
        p = _logistic(tuple(w), found)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - toxic) + 0.1 * w)
    p = np.clip(_logistic(tuple(w), found), 1e-9, 1 - 1e-9)
    return float(-np.mean(np.log(np.where(toxic == 1, p, 1 - p)))), (float(w[0]), float(w[1]))


def _telling(rows: np.ndarray, wide: list[np.ndarray], toxic: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """Whether each window begins in a way that sets toxic documents apart.

    Most text of a toxic document is ordinary.  Among beginnings that are much more frequent
    in toxic documents, this takes the one in most of them, leaves those documents out, and
    goes on, so that a group of near copies doesn't bring in all its own words.  Of toxic
    documents, only windows that are ``learned`` are looked at.
    """
    beginnings = lambda: (np.concatenate([w[:, i] for w in wide]) for i in range(LEAST_BEGINNING, WINDOW_BYTES + 1))
    documents: dict[int, set[int]] = {}
    for beginning in beginnings() if wide else ():
        used = np.flatnonzero((beginning != 0) & (learned | (toxic[rows] == 0)))
        once = used[np.unique(mix(beginning[used] ^ mix(rows[used].astype(np.uint64))), return_index=True)[1]]
        held, keys = rows[once], beginning[once]
        known, at = np.unique(keys, return_inverse=True)
        inside = toxic[held] == 1
        count = np.bincount(at[inside], minlength=len(known))
        other = (np.bincount(at[~inside], minlength=len(known)) + 1) / max(1, (1 - toxic).sum())
        share = count / max(1, toxic.sum())
        good = (count >= LEAST_DOCUMENTS) & (share >= LEAST_SHARE) & (share >= LEAST_LIFT * other)
        for row, key in zip(held[good[at] & inside].tolist(), keys[good[at] & inside].tolist()):
            documents.setdefault(row, set()).add(key)
    telling: list[int] = []
    left = list(documents.values())
    while left:
        key, count = Counter(k for keys in left for k in keys).most_common(1)[0]
        if count < max(LEAST_DOCUMENTS, LEAST_SHARE * toxic.sum()):
            break
        telling.append(key)
        left = [keys for keys in left if key not in keys]
    found = np.zeros(len(rows), dtype=bool)
    for beginning in beginnings() if telling else ():
        found |= np.isin(beginning, np.array(telling, dtype=np.uint64))
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, where: Column) -> Classifier:
    """Fit on a bounded sample of the labelled documents allowed by ``where``."""
    return fit(labelled(docs, labels, "toxic", where, SAMPLE_PER_CLASS, SAMPLE_CHARS), train)


def train(sample: list[tuple[str, int]]) -> Classifier:
    """Train the dictionaries on (text, label) pairs, and set the threshold and the score's curve."""
    parts = [openings(words) for _, words in slices([pa.record_batch({"text": pa.array([t for t, _ in sample], pa.string())})])]
    toxic = np.array([label for _, label in sample], dtype=np.int64)
    first = np.cumsum([0, *(p.rows for p in parts)])
    rows = np.concatenate([np.empty(0, dtype=np.int64), *(p.row + at for p, at in zip(parts, first))])
    wide = [windows(p) for p in parts]
    bounds = np.cumsum([0, *map(len, wide)])

    def cut(chosen: np.ndarray) -> list[bytes]:
        return [w.tobytes().rstrip(b"\0") for part, low, high in zip(wide, bounds, bounds[1:])
                for w in part[chosen[low:high]]]

    learned = np.concatenate([np.empty(0, dtype=bool), *(~_inner(p) for p in parts)])
    learned &= toxic[rows] == 1
    ordinary = toxic[rows] == 0
    ordinary &= np.cumsum(ordinary) <= ORDINARY_WINDOWS
    model = Classifier(_dictionary(cut(_telling(rows, wide, toxic, learned) & learned), whole=True),
                       _dictionary(cut(ordinary)))
    del wide
    saved = np.concatenate([np.empty(0, dtype=np.int64), *map(model.savings, parts)])
    clean = saved[toxic[rows] == 0]

    def calibrated(least: int) -> tuple[float, tuple[float, float], int, float]:
        chance = (np.count_nonzero(clean >= least) + 1) / (len(clean) + 1)
        return *_calibrate(evidence(rows, saved >= least, len(sample), chance), toxic), least, chance

    model.coefficients, model.least_saving, model.chance = min(map(calibrated, range(1, 8 * WINDOW_BYTES + 1)))[1:]
    return model


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score of every row: the probability of being toxic.

    The whole text is read, and its length alone doesn't raise the score.  A null text counts as empty, and an empty text scores like one
    without a toxic window.  Rows that repeat an id each get a score.  Other columns of
    ``docs`` are ignored, and no rows give no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches):
            yield pa.record_batch({"doc_id": part["doc_id"], "score": model.score(words)})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from training to judge the scores by."""
    docs = load(spark, tables, "documents")
    held_out = folds(F.col("doc_id"), 4) == 2
    model = fit_toxicity(docs, load(spark, tables, "labels"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
