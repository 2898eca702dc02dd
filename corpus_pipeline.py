"""Prepare a document corpus for language-model training, from raw documents to shards.

Each stage takes the documents that the one before it kept, and is written before the next
one starts, so a lost executor or a restart costs one stage at most.

Every row is a document of its own: rows without a doc_id, and rows that share one, are judged
one by one.  A null text counts as empty: it is never toxic nor a leak, and all empty texts are near
duplicates of each other.  Columns besides those of the documents table come along unchanged.
No documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import contaminated_passages
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.sharding import shard_documents
from shelfwise.llm.simhash import near_duplicates
from shelfwise.llm.tables import keep, load
from shelfwise.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity

SHARDS = 8


#: A document that holds a benchmark item of fewer words, and more besides, isn't a leak.
LEAK_WORDS = 5
ROW = "_document_row"


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for each row, and the same with that number as doc_id for operators to report."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    return rows, rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows.join(rejected.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    model = fit_toxicity(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"), F.lit(True))
    rows, asked = numbered(docs)
    return without(rows, score_toxicity(asked, model).where(F.col("score") >= TOXIC_FROM))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows, asked = numbered(docs)
    groups = near_duplicates(asked).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = rows.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(first.alias(ROW))
    return rows.join(kept, ROW, "left_semi").drop(ROW)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item of at least ``LEAK_WORDS`` words, or are one."""
    rows, asked = numbered(docs)
    leaks = contaminated_passages(asked, load(spark, sf_dir, "benchmark"))
    return without(rows, leaks.where((F.col("item_words") >= LEAK_WORDS) | (F.col("item_words") == F.col("doc_words"))))


def in_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source has its target share of the words.

    The choice follows from the ids, so reruns agree.  Documents that share one are taken equally often.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    wanted = copies.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    same = F.col("document.doc_id").eqNullSafe(F.col("wanted.doc_id"))
    return docs.alias("document").join(wanted.alias("wanted"), same).select("document.*")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard of every document of the mix, and its place there."""
    return shard_documents(docs, leaves=SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("source mix", in_target_mix),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus-pipeline/{name.replace(' ', '-')}")
    return docs
