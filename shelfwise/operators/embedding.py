"""Text encoders producing ``array<float>`` vectors for titles and queries.

The default encoder is feature hashing (Weinberger et al., 2009) of the
standard-analyzer tokens into ``dim`` signed buckets, scaled to unit length.
It is deterministic: tokens and hashes come from Spark expressions, and the
bucket sums from NumPy on Arrow batches.  It captures
shared words, not meaning: for semantic search supply a sentence model
through :func:`pandas_encoder`, which runs it on Arrow batches.  Where some vectors of such a
model are stored, :func:`title_encoder` learns to place other texts among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import tokens
from shelfwise.functions.vectors import usable

DIM = 384


def hashing_encoder(dim: int = DIM) -> Callable[[Column], Column]:
    """Encoder: each token's xxhash64 ``h`` adds ``+1`` or ``-1`` (by ``(h // dim) % 2``)
    to bucket ``h % dim``; the vector is L2-normalized, and null for text without tokens.

    Tokenizing and hashing run in Spark; the per-row bucket sums run in NumPy
    on Arrow batches (a per-bucket Spark lambda would be interpreted, not
    code-generated).
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def fold(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            if h is None or len(h) == 0:
                out.append(None)
                continue
            hs = np.asarray(h, dtype=np.int64)
            v = np.zeros(dim, dtype=np.float64)
            np.add.at(v, np.mod(hs, dim), np.where(np.mod(np.floor_divide(hs, dim), 2) == 0, 1.0, -1.0))
            n = np.linalg.norm(v)
            out.append((v / n).astype(np.float32) if n > 0 else None)
        return pd.Series(out, dtype=object)

    def encode(text: Column) -> Column:
        return fold(F.transform(tokens(text, "standard"), lambda t: F.xxhash64(t)))
    return encode


def title_encoder(known: DataFrame, features: int = 1024, ridge: float = 1.0,
                  dim: int = DIM) -> Callable[[Column], Column]:
    """Encoder into the space of given vectors: a ridge regression from a text's words to its vector.

    ``known`` has text and vec, a usable vector of ``dim`` values.  Each word is one of
    ``features`` by its hash, and its weights are added up over the text, so texts that share
    words lie close to each other and to the known vectors of such texts.  Tasks send sums of
    ``features`` rows, whatever the number of texts, and those sums are solved here.

    A text without known words gets the mean direction of all known vectors.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 1 + dim))
        for batch in batches:
            counts = np.zeros((batch.num_rows, features + 1))
            counts[:, features] = 1
            words = batch["words"]
            text = np.repeat(np.arange(batch.num_rows), np.asarray(pc.list_value_length(words)))
            np.add.at(counts, (text, words.flatten().to_numpy()), 1)
            vectors = batch["vec"].flatten().to_numpy().reshape(-1, dim)
            total += counts.T @ np.hstack([counts, vectors])
        yield pa.record_batch([pa.array(np.arange(features + 1)), pa.array(list(total))], ["feature", "sums"])

    def hashed(text: Column) -> Column:
        return F.transform(tokens(text, "standard"), lambda word: F.pmod(F.xxhash64(word), F.lit(features)).cast("int"))

    rows = (known.select(hashed(F.col("text")).alias("words"), "vec")
            .mapInArrow(sums, "feature long, sums array<double>")
            .groupBy("feature").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("feature").collect())
    total = np.array([row["sums"].toArray() for row in rows]).reshape(-1, features + 1 + dim)
    weights = np.zeros((features + 1, dim))
    if len(total):
        weights = np.linalg.solve(total[:, :features + 1] + ridge * np.eye(features + 1), total[:, features + 1:])
    if not weights[features].any():
        weights[features, 0] = 1e-6
    shared = known.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def project(words: pa.Array) -> pa.Array:
        # Row by row, so that equal texts get equal vectors whatever stands beside them.
        vectors = [shared.value[[*found, features]].sum(axis=0) for found in words.to_pylist()]
        return pa.array([(v / np.linalg.norm(v)).astype(np.float32) for v in vectors], pa.list_(pa.float32()))

    return lambda text: project(hashed(text))


def complete_vectors(catalog: DataFrame) -> DataFrame:
    """``catalog`` with a vector for every row that has a title, and its ``origin``.

    ``stored`` vectors stay; rows without a usable one get one ``encoded`` from the title.
    """
    stored = F.coalesce(usable(F.col("vec")), F.lit(False))
    titled = F.col("title").isNotNull()
    encode = title_encoder(catalog.where(stored & titled).select(F.col("title").alias("text"), "vec"))
    missing = catalog.where(~stored & titled)
    return (catalog.where(stored | ~titled).withColumn("origin", F.when(stored, F.lit("stored")))
            .unionByName(missing.withColumns({"vec": encode(F.col("title")), "origin": F.lit("encoded")})))


def pandas_encoder(embed: Callable[[list[str]], np.ndarray], dim: int = DIM) -> Callable[[Column], Column]:
    """Wrap a batch function (texts -> ``(n, dim)`` array) as an Arrow-batched encoder.

    The function is called once per Arrow batch on the executors; load model
    weights lazily inside it so each Python worker loads them once.
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def run(texts: pd.Series) -> pd.Series:
        mask = texts.notna()
        out = pd.Series([None] * len(texts), dtype=object)
        if mask.any():
            m = np.asarray(embed(texts[mask].tolist()), dtype=np.float32).reshape(-1, dim)
            out[mask.to_numpy()] = list(m)
        return out

    return lambda text: run(text)


def embed_text(df, column: str, encoder: Callable[[Column], Column] | None = None, out: str = "vec"):
    """Add ``out``, the vector of ``column`` under ``encoder`` (hashing by default)."""
    enc = encoder or hashing_encoder()
    return df.withColumn(out, enc(F.col(column)))
