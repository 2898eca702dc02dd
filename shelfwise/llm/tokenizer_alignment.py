"""Align the tokens that two tokenizers make of the same texts.

A is a byte-level BPE, B a SentencePiece model.  Both cover the same bytes, so their tokens
fall into groups, cut wherever a token of each ends.  Most groups are one token of each with
the same bytes: those are kept as the id in A alone and counted in one vector per task.  Only
pairs from other groups are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import arrow_rows, keep, load
from shelfwise.llm.tokens import byte_level_encoder, encoder_bytes, piece_bytes, split_at_blanks

#: Bytes of text aligned at a time; a longer single text makes a slice of its own.
SLICE_BYTES = 2 << 20
#: Documents whose links are sent to Python at a time.
LIST_ROWS = 256
#: Counts of this many of the most frequent pairs are sent to all tasks, 17 bytes each.
FREQUENT = 1 << 18
#: A pair of ids is one number: the id in A times this, plus the id in B.
SHIFT = 1 << 32

ALIGNED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same array<int>,
    others array<long>"""
SUMS = "row long, n_best long, count_sum long, rare array<long>"


@dataclass
class Alignment:
    """Tokens of distinct words, one word after the other, and the links between tokens that share bytes."""

    a: np.ndarray
    b: np.ndarray
    a_word: np.ndarray
    b_word: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    link_word: np.ndarray
    pairs: np.ndarray
    #: Whether a link is a whole group whose two tokens are the same text.
    same: np.ndarray
    #: Whether both tokenizers give back a word's bytes; other words have no tokens.
    exact: np.ndarray


class Aligner:
    """The two tokenizers, and for each id in A the id in B with the same bytes."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.encoder = byte_level_encoder(definition)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes, self.b_bytes = encoder_bytes(self.encoder), piece_bytes(self.processor)
        self.a_length, self.b_length = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Where a byte piece and an ordinary one are the same, texts are encoded with the ordinary one.
        ids = sorted(range(len(self.b_bytes)), key=self.processor.is_byte, reverse=True)
        b_id = {self.b_bytes[i]: i for i in ids}
        self.same = np.array([b_id.get(token, -1) for token in self.a_bytes])
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    def align(self, words: list[str]) -> Alignment:
        """Align words that each begin with a blank."""
        a = [self.encoder.encode_ordinary(w) for w in words]
        b = self.processor.encode([w[1:] for w in words], num_threads=1)
        exact = np.ones(len(words), dtype=bool)
        text = "".join(words).encode()
        if any(b"".join(map(tokens.__getitem__, chain.from_iterable(ids))) != text
               for ids, tokens in ((a, self.a_bytes), (b, self.b_bytes))):
            for i, word in enumerate(words):
                if any(b"".join(map(tokens.__getitem__, ids)) != word.encode()
                       for ids, tokens in ((a[i], self.a_bytes), (b[i], self.b_bytes))):
                    exact[i], a[i], b[i] = False, [], []
        (a, a_word), (b, b_word) = (
            (np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(np.arange(len(words)), list(map(len, ids))))
            for ids in (a, b))
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        # A token of A is linked to all tokens of B from the first that ends after it starts to the one it ends in.
        first = np.searchsorted(b_end, a_end - self.a_length[a], side="right")
        links = np.searchsorted(b_end, a_end) - first + 1
        left = np.repeat(np.arange(len(a)), links)
        right = np.arange(links.sum()) + np.repeat(first - np.cumsum(links) + links, links)
        alone = np.bincount(a_group, minlength=len(cuts)) + np.bincount(b_group, minlength=len(cuts)) == 2
        return Alignment(a, b, a_word, b_word, a_group, b_group, a_word[left], a[left] * SHIFT + b[right],
                         alone[a_group[left]] & (self.same[a[left]] == b[right]), exact)

    def group_texts(self, found: Alignment) -> list[str]:
        """Per word its groups as ``a1,a2|b1;``: ids in A, then in B."""
        groups = found.a_group.max(initial=-1) + 1
        a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=groups))])
                              for g in (found.a_group, found.b_group))
        size = len(self.names) // 3
        names = np.empty(len(found.a) + len(found.b), dtype=np.int64)
        last = lambda group: np.append(group[1:] != group[:-1], True)[:len(group)]
        names[np.arange(len(found.a)) + b_before[found.a_group]] = found.a + size * last(found.a_group)
        names[np.arange(len(found.b)) + a_before[found.b_group + 1]] = found.b + 2 * size * last(found.b_group)
        texts = list(map(self.names.__getitem__, names.tolist()))
        ends = np.cumsum(np.bincount(found.a_word, minlength=len(found.exact))
                         + np.bincount(found.b_word, minlength=len(found.exact))).tolist()
        return ["".join(texts[low:high]) for low, high in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


@dataclass
class Slice:
    """Some documents: the distinct words in them, and word ``words[code]`` for each code of document i
    in ``codes[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    words: list[str]
    codes: np.ndarray
    bounds: np.ndarray

    def sums(self, of_words: np.ndarray) -> np.ndarray:
        """Per document the sum of a number that each word has."""
        return sums_between(of_words[self.codes], self.bounds)

    def lists(self, values: np.ndarray, word: np.ndarray, kept: np.ndarray) -> pa.Array:
        """Per document a list of what its words have: ``values``, in the order of their ``word``.

        Documents that aren't ``kept`` get none.
        """
        first = np.searchsorted(word, np.arange(len(self.words) + 1))
        held = np.diff(first)[self.codes] * np.repeat(kept, np.diff(self.bounds))
        entries = np.arange(held.sum()) + np.repeat(first[self.codes] - np.cumsum(held) + held, held)
        offsets = np.concatenate([[0], np.cumsum(held)])[self.bounds]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[entries]))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        size = np.cumsum(np.asarray(pc.binary_length(batch["text"]).fill_null(0), dtype=np.int64)) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
        for low, high in zip(edges, edges[1:]):
            rows = batch.slice(low, high - low)
            words = [split_at_blanks(f" {text}") if text else [] for text in rows["text"].to_pylist()]
            number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
            codes = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
            yield Slice(rows, list(number), codes, np.cumsum([0, *map(len, words)]))


def read_tokenizers(byte_level_file: str, piece_file: str) -> Callable[[], Aligner]:
    """What tasks call to get the aligner; the files are read here only."""
    with open(os.path.abspath(byte_level_file), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.abspath(piece_file), "rb") as file:
        model = file.read()
    return lambda: aligner(definition, model)


def tokens_and_links(docs: DataFrame, tokenizers: Callable[[], Aligner]) -> DataFrame:
    """Per document its numbers of tokens, groups and links, and the links themselves: ``same`` has the
    ids in A of groups of two equal tokens, ``others`` all other pairs."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers()
        for part in slices(batches):
            found = tools.align(part.words)
            exact = part.sums(~found.exact) == 0
            ends = np.flatnonzero(np.append(found.a_group[1:] != found.a_group[:-1], True)[:len(found.a)])
            numbers = [np.where(exact, part.sums(np.bincount(word, minlength=len(part.words))), 0)
                       for word in (found.a_word, found.b_word, found.a_word[ends], found.link_word)]
            texts = tools.group_texts(found)
            digests = [hashlib.sha256("".join(map(texts.__getitem__, part.codes[low:high].tolist()))[:-1].encode())
                       .hexdigest() if good and high > low else ""
                       for good, low, high in zip(exact.tolist(), part.bounds.tolist(), part.bounds[1:].tolist())]
            same, other = found.same, ~found.same
            yield pa.record_batch(
                [part.rows["doc_id"], *map(pa.array, numbers), pa.array(digests, pa.string()),
                 part.lists((found.pairs[same] // SHIFT).astype(np.int32), found.link_word[same], exact),
                 part.lists(found.pairs[other], found.link_word[other], exact)],
                [column.split()[0] for column in ALIGNED.split(",")])

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """(pair, n, best): how often two tokens are linked in all documents, and whether no other token of A
    is linked more often with this token of B.  ``same`` has for each id in A its equal in B."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal = np.zeros(len(same), dtype=np.int64)
        for batch in batches:
            equal += np.bincount(batch["same"].flatten().to_numpy(), minlength=len(same))
            pairs, n = np.unique(batch["others"].flatten().to_numpy(), return_counts=True)
            yield pa.record_batch({"pair": pairs, "n": n})
        used = np.flatnonzero(equal)
        yield pa.record_batch({"pair": used * SHIFT + same[used], "n": equal[used]})

    counted = aligned.select("same", "others").mapInArrow(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))
    # Such a window has at most as many rows as there are ids in A.
    most = F.max("n").over(Window.partitionBy(F.col("pair") % SHIFT))
    return counted.select("pair", "n", (F.col("n") == most).alias("best"))


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of A and B match in every document, and how usual those matches are.

    A is a byte-level ``tokenizer.json``, B a SentencePiece model whose pieces don't go across
    words.  A encodes a blank and the text, B adds that blank itself.  Returns doc_id, n_a and
    n_b (tokens), n_groups, n_links (pairs of tokens that share bytes), count_sum (over links,
    how often the two ids are linked in all documents), n_best (links whose ids are linked at
    least as often as any others with that id of B), and groups_sha256, a digest of the groups
    written as ``a1,a2|b1;a3|b2``.

    A null or empty text, or one that either tokenizer doesn't give back byte by byte, has no
    tokens: its numbers are 0 and its digest is empty.  Repeated rows count as often as they
    occur; other columns are ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    tokenizers = read_tokenizers(byte_level_file, piece_file)
    same = tokenizers().same
    aligned = keep(tokens_and_links(docs, tokenizers).withColumn("row", F.monotonically_increasing_id()),
                   "aligned_documents")
    with arrow_rows(spark, LIST_ROWS):
        counts = keep(pair_counts(aligned, same), "token_pairs")
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            equal = batch["same"].flatten().to_numpy().astype(np.int64)
            others = batch["others"].flatten().to_numpy()
            for column, links in (("same", equal * SHIFT + same[equal]), ("others", others)):
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch[column]))])
                at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                common = pairs[at] == links
                rare = np.concatenate([[0], np.cumsum(~common)])[ends]
                yield pa.record_batch(
                    [batch["row"], pa.array(sums_between(best[at] & common, ends)),
                     pa.array(sums_between(n[at] * common, ends)),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(links[~common]))],
                    [name.split()[0] for name in SUMS.split(",")])

    with arrow_rows(spark, LIST_ROWS):
        found = keep(aligned.select("row", "same", "others").mapInArrow(look_up, SUMS), "token_pair_sums")
    # Rare pairs are looked up by a join; none of them has more than a small share of all links.
    rest = (found.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
            .select("row", F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum")))
    sums = found.drop("rare").unionByName(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of two public vocabularies, found in the folder ``tokenizers``, over all documents."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(load(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
