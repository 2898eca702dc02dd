"""Find passages of benchmark items in training documents.

Word n-grams that are rare in the corpus serve as seeds: where a document has one, the
item it comes from is aligned with the words around it, so edited copies are found too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import load
from shelfwise.llm.words import Words, ngram_hashes, runs, slices

#: Words of a seed.
SEED_WORDS = 3
#: Of so many neighbouring n-grams of an item, the rarest is a seed.
SEED_EVERY = 3
#: Alignment score, as a share of the item's words, from which a passage counts as a copy.
LEAST_SCORE = 0.6
#: A passage with this score counts whatever share of a long item it is: so many words aren't alike by chance.
COPIED_WORDS = 32
#: Items searched for at a time, and characters in them; more items take more passes over the documents.
BLOCK_ITEMS, BLOCK_CHARS = 20_000, 1 << 25
#: Longest item in words that is aligned in one piece; longer ones are searched for in pieces of nearly equal length.
PIECE_WORDS = 256
#: Items of up to so many words are short: they count only word for word, as a part of them can be any text.
SHORT_WORDS = 5

@dataclass
class Seeds:
    """Pieces of items, and the n-grams that lead to them, sorted by hash."""

    item: np.ndarray
    words: list[np.ndarray]
    hashes: np.ndarray
    piece: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> "Seeds":
        """All n-grams of all items."""
        batch = pa.record_batch({"item": pa.array([i for i, _ in items], pa.int64()),
                                 "text": pa.array([t for _, t in items], pa.string())})
        owner, pieces = [], []
        for part, words in slices([batch]):
            hashes = words.hashes()
            for row, low, high in zip(*_rows(words)):
                cut = np.array_split(hashes[low:high], math.ceil((high - low) / PIECE_WORDS))
                owner += [part["item"][int(row)].as_py()] * len(cut)
                pieces += cut
        grams = [ngram_hashes(p, _seed_words(p)) for p in pieces]
        piece = np.repeat(np.arange(len(pieces)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, dtype=np.int64)])
        hashes = np.concatenate(grams or [np.empty(0, dtype=np.uint64)])
        return cls(np.array(owner, dtype=np.int64), pieces, hashes, piece, at)._take(
            np.argsort(hashes, kind="stable"))

    def _take(self, rows: np.ndarray) -> "Seeds":
        return Seeds(self.item, self.words, self.hashes[rows], self.piece[rows], self.at[rows])

    def rare(self, seen: dict[int, int]) -> "Seeds":
        """Keep, of every ``SEED_EVERY`` neighbouring n-grams, the one that ``seen`` counts least.

        Any copied run of ``SEED_WORDS + SEED_EVERY - 1`` words therefore still holds a seed,
        however common its words are.
        """
        order = np.lexsort((self.at, self.piece))
        count = np.array([seen.get(int(h), 0) for h in self.hashes.view(np.int64)[order]], dtype=np.int64)
        chosen = np.zeros(len(order), dtype=bool)
        bounds = np.searchsorted(self.piece[order], np.arange(len(self.words) + 1))
        for low, high in zip(bounds, bounds[1:]):
            for start in range(low, max(low + 1, high - SEED_EVERY + 1)):
                chosen[start + int(np.argmin(count[start:min(start + SEED_EVERY, high)]))] = True
        return self._take(np.sort(order[chosen]))


def _seed_words(piece: np.ndarray) -> int:
    """Words of the seeds of a piece: a short item is one seed."""
    return len(piece) if len(piece) <= SHORT_WORDS else SEED_WORDS


def _rows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that have words, with the first and the end of their words' positions."""
    row, low = np.unique(words.row, return_index=True)
    return row, low, np.append(low[1:], len(words.row))


def _hits(words: Words, seeds: Seeds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, and each position at which a seed begins with the seed's first place."""
    hashes = words.hashes()
    at, place = [], []
    lengths = {_seed_words(p) for p in seeds.words}
    for n in sorted(lengths):
        start = runs(words, n)
        grams = ngram_hashes(hashes, n)[start]
        found = np.minimum(np.searchsorted(seeds.hashes, grams), len(seeds.hashes) - 1)
        match = seeds.hashes[found] == grams
        at.append(start[match])
        place.append(found[match])
    return hashes, np.concatenate(at), np.concatenate(place)


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of pairs of word sequences, and where in the passage each best alignment ends.

    Rows are pairs, padded with 0 (items) and 1 (passages).  A match adds 1, a changed,
    missing or extra word takes 1 away.
    """
    places = np.arange(passages.shape[1] + 1)
    score = np.zeros((len(items), passages.shape[1] + 1), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for i in range(items.shape[1]):
        same = np.where(passages == items[:, i, None], 1, -1)
        row = np.maximum(score - 1, 0)
        row[:, 1:] = np.maximum(row[:, 1:], score[:, :-1] + same)
        # A gap in the item costs 1 a word: the best start to the left, less the distance.
        score = np.maximum.accumulate(row + places, axis=1) - places
        top = score.max(axis=1)
        end = np.where(top > best, score.argmax(axis=1), end)
        best = np.maximum(best, top)
    return best, end


def _matches(words: Words, seeds: Seeds) -> tuple[np.ndarray, ...]:
    """Row, piece, score and end word of every passage that aligns well enough with a piece."""
    hashes, at, place = _hits(words, seeds)
    copies = np.searchsorted(seeds.hashes, seeds.hashes[place], side="right") - place
    at, place = np.repeat(at, copies), np.repeat(place, copies)
    place += np.arange(len(place)) - np.repeat(np.cumsum(copies) - copies, copies)
    lengths = np.array([len(p) for p in seeds.words], dtype=np.int64)
    rows, low, high = _rows(words)
    # The seed of a short item is the whole item: there is nothing to align.
    short = lengths[seeds.piece[place]] <= SHORT_WORDS
    piece, row = seeds.piece[place[short]], words.row[at[short]]
    found = [(row, piece, np.ones(len(row)), at[short] + lengths[piece] - low[np.searchsorted(rows, row)])]
    at, place = at[~short], place[~short]
    piece, begin = seeds.piece[place], at - seeds.at[place]
    # Seeds of one copy suggest nearly the same begin; one alignment serves them all.
    step = 16
    tries = np.unique(np.stack([piece, words.row[at], begin // step]), axis=1)
    for size in np.unique(np.ceil(np.log2(np.maximum(lengths[tries[0]], 8)))):
        width = int(2 ** size)
        group = tries[:, np.ceil(np.log2(np.maximum(lengths[tries[0]], 8))) == size]
        for start in range(0, group.shape[1], 512):
            piece, row, begin = group[:, start:start + 512]
            items = np.zeros((len(piece), width), dtype=np.uint64)
            for i, p in enumerate(piece):
                items[i, :lengths[p]] = seeds.words[p]
            spot = np.searchsorted(rows, row)
            first = np.maximum(begin * step - width // 4, low[spot])
            window = first[:, None] + np.arange(width + width // 2 + step)
            inside = window < high[spot][:, None]
            passages = np.where(inside, hashes[np.minimum(window, len(hashes) - 1)], np.uint64(1))
            score, end = align(items, passages)
            good = score >= np.minimum(LEAST_SCORE * lengths[piece], COPIED_WORDS)
            found.append((row[good], piece[good], score[good] / lengths[piece[good]],
                          (first + end - low[spot])[good]))
    return tuple(map(np.concatenate, zip(*found)))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks small enough to send to every task."""
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.count("*").alias("items"), F.sum(F.length("text")).alias("chars")).first()
    count = math.ceil(max(size.items / BLOCK_ITEMS, (size.chars or 0) / BLOCK_CHARS))
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        yield [(r.item_id, r.text) for r in rows.orderBy("item_id", "text").collect()]


def contaminated_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that copy an item (item_id, text), edited copies included.

    Returns one row per document and item found in it: doc_id, item_id, score (1 for an
    exact copy; matches less edits, as a share of the item's words), end_word (the number of
    words up to the end of the best passage), item_words and doc_words.  Words are compared in
    lower case.  A passage counts from ``LEAST_SCORE`` of the item on, or with ``COPIED_WORDS``
    matching words.  Items of more than ``PIECE_WORDS`` words are found by their pieces, each
    over half that long; the score is then that of the best piece.

    Items of up to ``SHORT_WORDS`` words are found only word for word, and wherever they stand,
    everyday phrases too: ``item_words`` and ``doc_words`` let the caller decide on those.  A null
    text or item matches nothing.  Other columns are ignored.  No documents or no items give
    no rows.
    """
    found = None
    for block in _blocks(items):
        seeds = Seeds.of(block)
        if not len(seeds.hashes):
            continue

        def count(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(seeds.hashes), dtype=np.int64)
            for _, words in slices(batches):
                total += np.bincount(_hits(words, seeds)[2], minlength=len(total))
            seen = np.flatnonzero(total)
            yield pa.record_batch({"seed": seeds.hashes.view(np.int64)[seen], "n": total[seen]})

        counts = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
        seeds = seeds.rare({r.seed: r.n for r in counts.collect()})
        item_words = np.bincount(np.searchsorted(np.unique(seeds.item), seeds.item), [len(p) for p in seeds.words])
        item_words = item_words[np.searchsorted(np.unique(seeds.item), seeds.item)].astype(np.int64)

        def search(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds,
                   item_words: np.ndarray = item_words) -> Iterator[pa.RecordBatch]:
            for part, words in slices(batches):
                row, piece, score, end = _matches(words, seeds)
                if len(row):
                    yield pa.record_batch({
                        "doc_id": part["doc_id"].take(pa.array(row)), "item_id": seeds.item[piece], "score": score,
                        "end_word": end, "item_words": item_words[piece],
                        "doc_words": np.bincount(words.row, minlength=words.rows)[row]})

        block = docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, score double, end_word long, item_words long, doc_words long")
        found = block if found is None else found.unionByName(block)
    if found is None:
        return docs.limit(0).selectExpr("doc_id", "doc_id as item_id", "0D as score", "0L as end_word", "0L as item_words",
                                        "0L as doc_words")
    best = F.max(F.struct("score", "end_word", "item_words", "doc_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in any document."""
    return contaminated_passages(load(spark, tables, "documents"), load(spark, tables, "benchmark"))
