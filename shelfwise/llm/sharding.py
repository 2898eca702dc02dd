"""Cut a corpus into shards of equal bytes whose documents have similar metadata."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.prefix_sums import totals_before
from shelfwise.llm.tables import keep, load

#: Positions along each dimension, and parts into which documents at one position are cut.
STEPS = 1 << 16
#: The metadata dimensions.  A category has no order, so a hash of its value is its position.
DIMENSIONS = {
    "by_source": f"pmod(xxhash64(source), {STEPS})",
    "by_lang": f"pmod(xxhash64(lang), {STEPS})",
    "by_length": f"floor(log2(size) * {STEPS // 64})",
}


def _cut(rows: DataFrame, at: str, half: str) -> DataFrame:
    """Per node the first position ``at`` where the running weight reaches ``half``: the
    position, the weight before it, and the weight up to it."""
    upto = Window.partitionBy("node").orderBy(at)
    return (rows.groupBy("node", at).agg(F.sum("weight").alias("weight"), F.first(half).alias(half))
            .withColumn("upto", F.sum("weight").over(upto))
            .where((F.col("upto") >= F.col(half)) & (F.col("upto") - F.col("weight") < F.col(half)))
            .select("node", F.col(at).alias("cut"), (F.col("upto") - F.col("weight")).alias("before"), "upto"))


def _split(groups: DataFrame) -> DataFrame:
    """Cut every node in two at the weighted median of its widest dimension.

    A first histogram finds the position of the median, a second one, over the hashes of
    the texts at that position, the cut between them, so one value may hold most rows.
    What is broadcast has one row per node, so no more rows than there are shards.
    """
    spans = groups.groupBy("node").agg(
        (F.sum("weight") / 2).alias("half"),
        *((F.max(d) - F.min(d)).alias(f"{d}_span") for d in DIMENSIONS))
    widest = F.greatest(*(F.col(f"{d}_span") for d in DIMENSIONS))
    position = F.coalesce(*(F.when(F.col(f"{d}_span") == widest, F.col(d)) for d in DIMENSIONS))
    placed = (groups.join(F.broadcast(spans), "node").withColumn("at", position)
              .withColumn("part", F.pmod("text_key", F.lit(STEPS)))
              .drop(*(f"{d}_span" for d in DIMENSIONS)))
    coarse = _cut(placed, "at", "half").select("node", F.col("cut").alias("at_cut"), "before")
    placed = placed.join(F.broadcast(coarse), "node").withColumn("rest", F.col("half") - F.col("before"))
    fine = (_cut(placed.where(F.col("at") == F.col("at_cut")), "part", "rest")
            .join(placed.groupBy("node").agg(F.first("rest").alias("rest")), "node")
            # The part that holds the median goes to the side that it leaves more even.
            .select("node", F.when(F.col("upto") - F.col("rest") <= F.col("rest") - F.col("before"), F.col("cut"))
                    .otherwise(F.col("cut") - 1).alias("part_cut")))
    right = (F.col("at") > F.col("at_cut")) | ((F.col("at") == F.col("at_cut")) & (F.col("part") > F.col("part_cut")))
    return (placed.join(F.broadcast(fine), "node").withColumn("node", F.col("node") * 2 + right.cast("int"))
            .select(*groups.columns))


def shard_documents(docs: DataFrame, leaves: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Assign every row to a shard by k-d tree partitioning on source, language and length.

    The tree halves the corpus, by bytes, until leaves are no larger than
    ``target_bytes``, or until there are ``leaves`` of them (a power of two).  Equal
    texts stay in one shard; a group of copies larger than the target is not cut.

    Returns one row per input row: doc_id, size (UTF-8 bytes plus 1), text_crc32, shard,
    and slot, the row's place in its shard, from 0 without gaps.  A null text counts as
    empty and a null source or language as a value of its own.  Rows that repeat an id
    each get a slot.  Other columns of ``docs`` are ignored, and no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = keep(docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")),
                "sharding")
    if leaves is None:
        total = rows.agg(F.sum("size")).first()[0] or 1
        leaves = 1 << max(0, math.ceil(math.log2(total / target_bytes)))
    groups = (rows.groupBy("text_key").agg(F.sum("size").alias("weight"), F.max("size").alias("size"),
                                           F.min("source").alias("source"), F.min("lang").alias("lang"))
              .select("text_key", "weight", F.lit(0).alias("node"),
                      *(F.expr(place).cast("long").alias(name) for name, place in DIMENSIONS.items())))
    groups = keep(groups, "sharding")
    for _ in range(int(math.log2(leaves))):
        groups = keep(_split(groups), "sharding")
    placed = (rows.join(groups.select("text_key", F.col("node").alias("shard")), "text_key")
              .withColumn("key", F.xxhash64("doc_id", "text_key")).withColumn("one", F.lit(1)))
    return (totals_before(placed, "shard", "key", "one", "slot", ties=("doc_id",))
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))


def eight_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = shard_documents(load(spark, tables, "documents"), leaves=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
