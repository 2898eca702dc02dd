"""Near-duplicate detection on SimHash fingerprints with Golay-code keys.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit word lies within
three bits of exactly one.  Decoding a word and its 23 neighbours gives one to six
codeword indices, and two words that differ in at most two bits share at least one.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in at most
four bits, the errors fall on the segments in one of two ways:

- some segment has none.  Of the other two, one has at most two errors, so the pair
  shares the exact segment and a codeword index of another one;
- every segment has one or two errors, and at least two segments have exactly one.  One
  bit away, a word's own codeword is among the indices of the other word.

A key is made for each case, so fingerprints that link always meet under some key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import keep, load

SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4
_GENERATOR = 0b101011100011
#: Keys with more fingerprints than this are linked by search instead of by comparing at each distance.
_SHORT_RUN = 32


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the code's generator polynomial."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (_GENERATOR << (bit - 11)), words)
    return words


def _error_patterns() -> np.ndarray:
    """For each of the 2,048 syndromes, the only error of at most three bits that has it."""
    bits = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table = np.zeros(2048, dtype=np.int64)
    table[_syndrome(errors)] = errors
    return table


_ERRORS = _error_patterns()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Codeword indices of 23-bit words and of all words one bit away: 24 columns, the own index first."""
    near = words[:, None] ^ np.array([0, *(1 << i for i in range(23))])
    return (near ^ _ERRORS[_syndrome(near)]) >> 11


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A text with fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = min(shingle_words, len(words))
    begins = np.concatenate([[0], ends[:-1] + 1])[:len(words) - n + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(begins.tolist(), ends[n - 1:].tolist())),
                         dtype=np.uint64, count=len(begins))
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, len(hashes), 1 << 16):  # a long text needs no more memory than its hashes
        part = hashes[low:low + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and the fingerprint of its text as a signed long."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": made.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(of, "doc_id long, bits long")


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per fingerprint and key; see the module's description."""
    for whole in batches:
        for low in range(0, whole.num_rows, 4096):
            bits = whole["bits"].slice(low, 4096).to_numpy(zero_copy_only=False)
            segments = [(bits.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1)
                        for at, width in SEGMENTS]
            near = [codeword_indices(s) for s in segments]
            made = [np.int64(i * 3 + j) << 56 | segments[i][:, None] << 12 | near[j]
                    for i in range(3) for j in range(3) if i != j]
            for i, j in ((0, 1), (0, 2), (1, 2)):
                pair = np.int64(16 + i * 3 + j) << 56
                made += [pair | near[i][:, :1] << 12 | near[j], pair | near[i] << 12 | near[j][:, :1]]
            keys = np.sort(np.concatenate(made, axis=1), axis=1)
            new = np.concatenate([np.ones((len(keys), 1), dtype=bool), np.diff(keys, axis=1) != 0], axis=1)
            yield pa.record_batch({"key": keys[new], "bits": np.repeat(bits, new.sum(axis=1))})


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the magnitude's bits


def _forest(bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what links within ``most`` bits connect, one fewer than the members of each component."""
    queue, parent = np.zeros(len(bits), dtype=np.int64), np.arange(len(bits))
    rest, filled = np.arange(1, len(bits)), 1
    for done in range(len(bits)):
        if not len(rest):
            break
        if done == filled:
            queue[filled], rest, filled = rest[0], rest[1:], filled + 1
        node = queue[done]
        near = _distance(bits[rest], bits[node]) <= most
        found, rest = rest[near], rest[~near]
        parent[found] = node
        queue[filled:filled + len(found)] = found
        filled += len(found)
    linked = np.flatnonzero(parent != np.arange(len(bits)))
    return parent[linked], linked


def _links(most: int):
    """Compare the fingerprints under each key of a sorted stream, and report who is connected."""
    def links(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
        sizes = np.diff(np.concatenate([starts, [len(keys)]]))
        left, right = [], []
        for low, size in zip(starts[sizes > _SHORT_RUN].tolist(), sizes[sizes > _SHORT_RUN].tolist()):
            a, b = _forest(bits[low:low + size], most)
            left.append(a + low)
            right.append(b + low)
        at = np.flatnonzero(np.repeat(sizes <= _SHORT_RUN, sizes))
        for lag in range(1, _SHORT_RUN):
            at = at[at + lag < len(keys)]
            at = at[keys[at] == keys[at + lag]]
            near = at[_distance(bits[at], bits[at + lag]) <= most]
            left.append(near)
            right.append(near + lag)
        pairs = np.stack([bits[np.concatenate(left)], bits[np.concatenate(right)]])
        pairs = np.unique(np.sort(pairs, axis=0), axis=1)
        return pa.record_batch({"a": pairs[0], "b": pairs[1]})

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A key may go on in the next batch, so its rows wait for the end of the key.
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, bits = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "bits"))
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if held and (last or keys[0] != held[-1][0][-1]):
                held.append((keys[:last], bits[:last]))
                yield links(*map(np.concatenate, zip(*held)))
                held = []
            elif last:
                yield links(keys[:last], bits[:last])
            held.append((keys[last:], bits[last:]))
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    return stream


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents connected by links between similar fingerprints.

    Two documents link if their fingerprints differ in at most ``most_bits`` bits (4 or
    fewer).  Documents with the same fingerprint are handled as one, so copies cost
    nothing, and what leaves a task is a spanning forest of the links that it finds, never
    all pairs of a group.

    Returns one row per input row: doc_id, bits (the fingerprint as a signed long) and
    component_id, the smallest doc_id of the group.  A null text counts as empty; texts
    without words share fingerprint 0.  Rows that repeat an id each count.  Other columns of
    ``docs`` are ignored, and no rows give no rows.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the keys find fingerprints up to {MOST_BITS} bits apart")
    made = keep(fingerprints(docs, shingle_words), "simhash")
    classes = made.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = (classes.select("bits").mapInArrow(_keys, "key long, bits long")
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links(most_bits), "a long, b long").distinct())
    groups = connected_components(links)
    placed = (classes.join(groups, F.col("bits") == F.col("node"), "left")
              .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = placed.join(smallest, "component").select("bits", "component_id")
    return made.join(labels, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups among all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(load(spark, tables, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
