"""Schemas of the corpus tables, and intermediate tables in the shared folder."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table, table_path, work_folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one corpus table with its declared schema."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name])


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the written rows: nothing upstream runs twice, row
    numbers stay as they are, and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = work_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send tasks' Python code so many rows at a time in what runs inside: fewer, where rows are long lists."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def folds(doc_id: Column, parts: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled(docs: DataFrame, labels: DataFrame, label: str, where: Column,
             per_class: int, max_chars: int) -> DataFrame:
    """(text, label) of a bounded sample to fit a classifier on: per label value the
    ``per_class`` documents with the smallest hash among those allowed by ``where``,
    none longer than ``max_chars``.

    The sample is drawn from ids alone, so only the texts drawn leave their tasks.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    fits = where & F.col("text").isNotNull() & (F.length("text") <= max_chars)
    rows = (docs.where(fits).select("doc_id").distinct().join(known, "doc_id")
            .withColumn("draw", F.xxhash64("doc_id")))
    picked = [rows.where(F.col("label") == value).orderBy("draw", "doc_id").limit(per_class) for value in (0, 1)]
    # At most 2 * per_class rows are broadcast.
    return docs.where(fits).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("draw", "text", "label")


def fit(sample: DataFrame, train: Callable[[list[tuple[str, int]]], Any]) -> Any:
    """``train`` on the rows of :func:`labelled`, in one task, as the sample is bounded; the model comes back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*(b[c].to_pylist() for c in ("draw", "text", "label"))))
        yield pa.record_batch({"model": [pickle.dumps(train([(text, label) for _, text, label in rows]))]})

    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else train([])
