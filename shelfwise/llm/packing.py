"""Pack the tokens of documents into training sequences of one length, related documents together.

A document first fills windows of its own.  What remains of it, less than a window, shares
windows with documents that use the same words: an index finds those by BM25.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.tables import keep, load
from shelfwise.llm.tokens import byte_level_encoder

WINDOW = 1024
#: Tokens whose documents are searched for neighbours together, in one part of the index.
SHARD_TOKENS = 1 << 18
#: Documents are sorted by this many of their rarest tokens.
RARE = 4
#: Tokens in an Arrow batch, unless one document has more.
BATCH_TOKENS = 1 << 20
#: Id that ends every document.
END = 0
K1, B = 1.2, 0.75

TOKENIZED = pa.schema({"doc_id": pa.int64(), "doc_tokens": pa.int64(), "window_crc32": pa.list_(pa.int64()),
                       "rest": pa.list_(pa.int32()), "rare": pa.list_(pa.int32())})
PIECES = pa.schema(dict.fromkeys(
    ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"), pa.int64()))


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Assign every token of ``docs`` to a place in a sequence.

    ``tokenizer_file`` is a byte-level ``tokenizer.json``; id 0 ends each document.  Returns one
    row per piece of a document: doc_id, start and length in its tokens, the CRC-32 of the ids
    (as little-endian 32-bit numbers), doc_tokens, and sequence_id and offset, where it goes.
    Sequences have ``window`` tokens.  The last ones of a shard have a smaller power of two
    each, so nothing is padded.

    Shards are cut from the documents in the order of their rarest tokens, so those that share
    some meet; a shard holds ``shard_tokens`` at most, however many documents are alike.

    A null or empty text is the end token alone.  Repeated rows are documents of their own, also
    without a doc_id.  Other columns are ignored, and no rows give no rows.
    """
    with open(os.path.abspath(tokenizer_file), encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(definition)
        rows, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
                whole = len(ids) - len(ids) % window
                rest = ids[whole:]
                rows.append((doc_id, len(ids), [zlib.crc32(ids[i:i + window]) for i in range(0, whole, window)],
                             # Vocabularies are numbered by frequency: the highest ids are the rarest.
                             rest.astype(np.int32), np.unique(rest)[:-RARE - 1:-1].astype(np.int32)))
                tokens += len(ids)
                if tokens >= BATCH_TOKENS:
                    yield _batch(rows, TOKENIZED)
                    rows, tokens = [], 0
        yield _batch(rows, TOKENIZED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        shard, tokens = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "doc_tokens", "window_crc32")), batch["rest"]):
                shard.append((*row[:3], row[3].values.to_numpy().astype("<u4")))
                tokens += len(shard[-1][3])
                if tokens >= shard_tokens:
                    pieces, sequence = pack_shard(shard, window, sequence)
                    yield pieces
                    shard, tokens = [], 0
        yield pack_shard(shard, window, sequence)[0]

    tokenized = keep(docs.select("doc_id", "text").mapInArrow(encode, from_arrow_schema(TOKENIZED)), "tokenized")
    order = ("rare", "doc_id", "doc_tokens", "rest")
    return (tokenized.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(pack, from_arrow_schema(PIECES)))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def pack_shard(docs: list[tuple], window: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of the documents of one shard, and the first free sequence id after them."""
    pieces = []
    for doc_id, doc_tokens, checksums, rest in docs:
        for i, checksum in enumerate(checksums):
            pieces.append((doc_id, i * window, window, checksum, doc_tokens, sequence, 0))
            sequence += 1
    docs = [d for d in docs if len(d[3])]
    if docs:
        # Side by side in the order found, the documents are cut wherever a sequence is full.
        docs = [docs[i] for i in neighbour_order([d[3] for d in docs], window)]
        begins = np.cumsum([0, *(len(d[3]) for d in docs)])
        sequences = np.cumsum([0, *sequence_lengths(int(begins[-1]), window)])
        cuts = np.union1d(begins, sequences)
        owner = np.searchsorted(begins, cuts[:-1], side="right") - 1
        place = np.searchsorted(sequences, cuts[:-1], side="right") - 1
        for low, high, d, s in zip(cuts.tolist(), cuts[1:].tolist(), owner.tolist(), place.tolist()):
            doc_id, doc_tokens, checksums, rest = docs[d]
            at = low - int(begins[d])
            pieces.append((doc_id, len(checksums) * window + at, high - low, zlib.crc32(rest[at:at + high - low]),
                           doc_tokens, sequence + s, low - int(sequences[s])))
        sequence += len(sequences) - 1
    return _batch(pieces, PIECES), sequence


def sequence_lengths(tokens: int, window: int) -> list[int]:
    """Full windows, then the powers of two that add up to what is left."""
    left = tokens % window
    return [window] * (tokens // window) + [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]


def neighbour_order(docs: list[np.ndarray], window: int) -> list[int]:
    """The order in which documents fill windows, each shorter than one.

    A window begins with the document that didn't fit into the last one, or the next unused
    one.  The unused documents nearest to it by BM25 follow, until the window is full.
    """
    index = Index(docs)
    order, unused, tokens, following = [], np.ones(len(docs), dtype=bool), 0, 0
    while len(order) < len(docs):
        if tokens % window == 0:
            while not unused[following]:
                following += 1
            order.append(following)
            unused[following] = False
            tokens += len(docs[following])
        full = tokens - tokens % window + window
        scores = np.where(unused, index.scores(docs[order[-1]]), -1.0)
        for near in np.argsort(-scores, kind="stable").tolist():
            if tokens >= full or not unused[near]:
                break
            order.append(near)
            unused[near] = False
            tokens += len(docs[near])
    return order


class Index:
    """Inverted index over token ids with BM25 weights."""

    def __init__(self, docs: list[np.ndarray]) -> None:
        lengths = np.array([len(d) for d in docs])
        entries, counts = np.unique(np.concatenate(docs).astype(np.int64) * len(docs)
                                    + np.repeat(np.arange(len(docs)), lengths), return_counts=True)
        tokens, self.docs = np.divmod(entries, len(docs))
        self.tokens, self.first, df = np.unique(tokens, return_index=True, return_counts=True)
        self.df = df
        idf = np.log(1 + (len(docs) - df + 0.5) / (df + 0.5))
        short = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = np.repeat(idf, df) * counts * (K1 + 1) / (counts + short[self.docs])
        self.size = len(docs)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Relevance of every document to the distinct tokens of ``query``, all of which are in the index."""
        at = np.searchsorted(self.tokens, np.unique(query))
        df = self.df[at]
        entries = np.arange(df.sum()) + np.repeat(self.first[at] - np.cumsum(df) + df, df)
        return np.bincount(self.docs[entries], self.weights[entries], minlength=self.size)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Sequences of all documents, tokenized with ``byte_bpe_50k.json`` of the folder ``tokenizers``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(load(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
