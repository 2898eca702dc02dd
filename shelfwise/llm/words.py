"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer single text makes a slice of its own.
SLICE_BYTES = 4 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Words:
    """``text`` holds lower-cased UTF-8 bytes; word i is ``text[start[i]:end[i]]`` in row ``row[i]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal for equal bytes wherever they stand.

        The hash is a polynomial in the bytes.  Prefix sums over the whole slice give it
        for all words without a loop; dividing by the power at its start makes it
        independent of the position.
        """
        up, down = _powers(_MULTIPLIER, len(self.text)), _powers(_INVERSE, len(self.text))
        sums = np.zeros(len(self.text) + 1, dtype=np.uint64)
        np.cumsum((self.text.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    """1, base, base**2, ... base**n modulo 2**64."""
    if len(cache.get(base, ())) <= n:
        row = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        row[0] = 1
        cache[base] = np.cumprod(row)
    return cache[base][:n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text, and find their words.

    Words are what stands between ASCII white space, with A-Z in lower case.  A null text
    has none.
    """
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch[text]).fill_null(0), dtype=np.int64)
        piece = np.cumsum(lengths) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for low, high in zip(bounds, bounds[1:]):
            if high > low:
                part = batch.slice(low, high - low)
                yield part, _split(part[text], lengths[low:high])


def _split(texts: pa.Array, lengths: np.ndarray) -> Words:
    # A line end after each text keeps words of neighbouring rows apart.
    joined = b"\n".join([b"", *(x if x is not None else b"" for x in texts.cast(pa.binary()).to_pylist()), b""])
    data = _LOWER[np.frombuffer(joined, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
    start, end = edges[0::2], edges[1::2]
    begins = 1 + np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    return Words(data, start, end, np.searchsorted(begins, start, side="right") - 1, len(lengths))


def runs(words: Words, n: int) -> np.ndarray:
    """Positions at which ``n`` consecutive words of one row begin."""
    if len(words.row) < n:
        return np.empty(0, dtype=np.int64)
    return np.flatnonzero(words.row[:len(words.row) - n + 1] == words.row[n - 1:])


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; order counts."""
    count = max(0, len(word_hashes) - n + 1)
    h = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        h = mix(h * np.uint64(31) + word_hashes[i:i + count])
    return h
