"""Mix the sources of a corpus to target weights, counted in words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.prefix_sums import totals_before
from shelfwise.llm.tables import load

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Words wanted from each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in code
    point order, null last, take ``weights`` in turn and share the sum of all sizes by
    them.  No target exceeds ``most`` times its source; the excess is shared again by
    weight.  That ends where every source takes ``level * weight`` words or its limit,
    whichever is less, so one pass over the sources sorted by limit per weight finds it.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (sizes
              .withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    earlier, everywhere = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")))
                        .over(everywhere))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("place", "source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document a mix with the wanted source weights takes.

    Within a source, documents come in the order of a random key made from their id and
    ``seed``.  The mix reads the source in that order until the target is reached,
    starting again at its end, so ``taken`` sums exactly to the rounded target; the last
    document may count in part.  ``copies`` rounds that to whole documents.

    Returns one row per input row: doc_id, size, source_size, target, taken, copies.
    A null text has size 0, a null source is a source of its own.  Rows that repeat an id
    each count.  Other columns of ``docs`` are ignored, and no rows give no rows.
    """
    rows = docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id").alias("key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rows = (rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "key", "size", "place", "source_size", "target"))
    rounds = F.coalesce(F.floor(F.round("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = F.round("target").cast("long") - F.col("rounds") * F.col("source_size")
    return (totals_before(rows, "place", "key", "size", "before", ties=("doc_id", "size"))
            .withColumn("rounds", rounds).withColumn("rest", rest)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("rounds")
                     + F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))).alias("taken"),
                    (F.col("rounds") + (F.col("before") + F.col("size") / 2 < F.col("rest")).cast("long"))
                    .alias("copies")))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The share of every document in a mix that weighs the corpus sources 5, 2, 1 in turn."""
    return mix_sources(load(spark, tables, "documents"))
