"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.sinks import store
from shelfwise.sources.tables import work_folder

#: The products of a larger basket are paired in several tasks, about this many with this many in each.
PART = 500


def bought_together(purchases: DataFrame, k: int = 10, part: int = PART) -> DataFrame:
    """(id, rank, other_id, carts, share): the ``k`` products that share most baskets with each product.

    ``purchases`` has cart_id and id; repeated rows count once.  Pairs are only counted among
    products of at least two baskets.  Any other pair shares one basket, so it comes after
    all pairs that share more, and only the ``k + 1`` first ids of the basket can be in a list.
    A product that is never bought with another gives no row.
    """
    items = purchases.select("cart_id", "id").distinct()
    baskets = F.count("*").over(Window.partitionBy("id"))
    items = store(items.withColumn("baskets", baskets), work_folder(purchases.sparkSession, "baskets"))

    usual = items.where("baskets > 1").select("cart_id", "id")
    parts = usual.groupBy("cart_id").agg(F.ceil(F.count("*") / part).cast("int").alias("parts")).where("parts > 0")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = usual.join(parts, "cart_id")
    left = placed.select("cart_id", "id", own.alias("p"), every.alias("q"))
    right = placed.select("cart_id", F.col("id").alias("other_id"), own.alias("q"), every.alias("p"))
    counted = (left.join(right, ["cart_id", "p", "q"]).where("id < other_id")
               .groupBy("id", "other_id").agg(F.count("*").alias("carts")))
    both = counted.unionByName(counted.select(F.col("other_id").alias("id"), F.col("id").alias("other_id"), "carts"))

    first = Window.partitionBy("cart_id").orderBy("id")
    heads = (items.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
             .select("cart_id", F.col("id").alias("other_id"), F.col("baskets").alias("others")))
    once = (items.join(heads, "cart_id").where("id != other_id AND least(baskets, others) = 1")
            .select("id", "other_id", F.lit(1).cast("bigint").alias("carts")))

    best = Window.partitionBy("id").orderBy(F.desc("carts"), "other_id")
    ranked = (both.unionByName(once).withColumn("rank", F.row_number().over(best).cast("int"))
              .where(F.col("rank") <= k))
    sizes = items.groupBy("id").agg(F.max("baskets").alias("baskets"))
    return ranked.join(sizes, "id").select("id", "rank", "other_id", "carts",
                                           (F.col("carts") / F.col("baskets")).alias("share"))
