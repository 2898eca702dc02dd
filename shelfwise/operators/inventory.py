"""Stock: matching purchases to the opening snapshot and running decrements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.scalar import parse_event_time, stock_flag

# Rows with an order key in one block of this width share a window partition,
# so even a product with a third of all purchases is cut into bounded tasks.
RUNNING_BLOCK = 1 << 16

# A side joined by broadcast must have at most this many rows (checked first).
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a row count shows it is small enough.

    Beyond the bound the plain DataFrame is returned, and the planner uses a
    shuffle join, with AQE splitting skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def purchases(clicks: DataFrame) -> DataFrame:
    """Purchase clicks (exact type) with ``units`` = count, or 1 when missing."""
    return (clicks.where(F.col("event_type") == "purchase")
            .withColumn("units", F.coalesce(F.col("count"), F.lit(1)).cast("bigint")))


def match_stock(bought: DataFrame, stock: DataFrame, key: str = "product_id"):
    """Split purchases into those matching a stock row (exact id) and rejects.

    Returns ``(matched, rejects)``; ``matched`` carries ``id`` and
    ``opening_count``.
    """
    opening = broadcast_if_small(stock.select(F.col("id"), F.col("count").alias("opening_count")))
    matched = bought.join(opening, bought[key] == opening["id"], "inner")
    rejects = bought.join(opening, bought[key] == opening["id"], "left_anti")
    return matched, rejects


def flag_stock_matches(bought: DataFrame, stock: DataFrame, key: str = "product_id") -> DataFrame:
    """Purchases with their stock row when one matches (exact id), and a ``matched`` flag."""
    opening = broadcast_if_small(stock.select(F.col("id"), F.col("count").alias("opening_count")))
    joined = bought.join(opening, bought[key] == opening["id"], "left")
    return joined.withColumn("matched", opening["id"].isNotNull())


def running_total(df: DataFrame, key: str, order: list[str], value: str, out: str,
                  block: int = RUNNING_BLOCK) -> DataFrame:
    """Running sum of ``value`` per ``key`` in ``order``, split into bounded blocks.

    Rows are grouped into blocks of the first order column (``order[0] //
    block``).  Block sums are aggregated (map-side combined), prefix-summed per
    key over blocks, and added to a running sum inside each block, so no
    window partition holds more than one block of a key.
    """
    blk = F.floor(F.col(order[0]) / block)
    b = df.withColumn("_blk", blk)
    sums = b.groupBy(key, "_blk").agg(F.sum(value).alias("_bsum"))
    prior = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, "_blk", F.coalesce(F.sum("_bsum").over(prior), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(key, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = b.withColumn("_in", F.sum(value).over(inner))
    return (within.join(offsets, [key, "_blk"])
            .withColumn(out, F.col("_off") + F.col("_in")).drop("_blk", "_off", "_in"))


def stock_ledger(matched: DataFrame, order: list[str]) -> DataFrame:
    """Count and availability after each matched purchase (running decrement)."""
    r = running_total(matched, "id", order, "units", "sold")
    count = F.col("opening_count") - F.col("sold")
    return r.withColumn("count", count).withColumn("atp", stock_flag(F.col("count")))


def final_stock(bought: DataFrame, stock: DataFrame, key: str = "product_id") -> DataFrame:
    """Per stock id with a matched purchase: opening count minus all its units, and availability.

    Units are summed per product before the join (map-side combined), so the
    hot product reaches the join as a single row.
    """
    sold = bought.groupBy(F.col(key).alias("id")).agg(F.sum("units").alias("sold"))
    opening = stock.select("id", F.col("count").alias("opening"))
    count = F.col("opening") - F.col("sold")
    return sold.join(opening, "id").select("id", count.alias("count"), stock_flag(count).alias("atp"))


def days_of_stock(clicks: DataFrame, mapping: DataFrame, stock: DataFrame, days: int = 7) -> DataFrame:
    """(id, count, daily_units, days_left) of each product in ``stock`` sold in the last ``days`` days.

    The last days end with the newest click of any kind.  Units are summed per click id before the mapping
    is joined, so a product that sells most is one row per task.
    """
    at = F.unix_seconds(parse_event_time(F.col("event_time")))
    newest = clicks.select(F.max(at)).scalar()
    sold = (purchases(clicks.select("event_seq", "event_time", "event_type", "product_id", "count").distinct())
            .where(at > newest - days * 86400).groupBy("product_id").agg(F.sum("units").alias("units")))
    daily = (sold.join(mapping, "product_id").groupBy(F.col("product_uid").alias("id"))
             .agg((F.sum("units") / days).alias("daily_units")))
    left = F.when(F.col("daily_units") > 0, F.when(F.col("count") > 0, F.col("count") / F.col("daily_units"))
                  .when(F.col("count") <= 0, 0.0))
    return stock.select("id", "count").join(daily, "id").select("id", "count", "daily_units", left.alias("days_left"))
