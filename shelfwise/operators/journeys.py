"""What visitors were shown: prices in force at a click, and searches that led to clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.scalar import parse_event_time
from shelfwise.operators.catalog import decode_doc
from shelfwise.operators.events import FUNNEL_TYPES
from shelfwise.sources.sinks import store
from shelfwise.sources.tables import work_folder

#: Clicks and changes of a product are brought together for this many minutes at a time.
BLOCK_MINUTES = 10
#: Minutes after a search in which a click can belong to it.
SEARCH_MINUTES = 30


def _minutes(time, length: int):
    return F.floor(F.unix_seconds(time) / (60 * length))


def _with_prices_in_force(seen: DataFrame, changes: DataFrame) -> DataFrame:
    """``seen`` (id, at, event_seq and more) with the list price and the multiplier in force at that moment.

    The change in force is the one with the highest ``seq`` among those captured by then.  A
    product's timeline is cut into blocks: what was in force when a block began comes from the
    blocks before it, one row each, so not even the busiest product is one task.
    """
    own = [c for c in seen.columns if c not in ("id", "at")]
    change = changes.where(F.col("feed").isin("descriptions", "prices"))
    listed, factor = (
        F.when(F.col("feed") == feed, F.struct("seq", decode_doc(F.col("doc"), feed)[field].alias("value")))
        for feed, field in (("descriptions", "price"), ("prices", "pred_price")))
    changed = change.select("id", F.col("captured_at").alias("at"), listed.alias("listed"), factor.alias("factor"))
    rows = changed.unionByName(seen, allowMissingColumns=True).withColumn("block", _minutes(F.col("at"), BLOCK_MINUTES))
    rows = store(rows, work_folder(seen.sparkSession, "prices_in_force"))

    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy("id", "block").agg(F.max("listed").alias("listed"), F.max("factor").alias("factor"))
              .select("id", "block", *(F.max(c).over(earlier).alias(f"{c}_before") for c in ("listed", "factor"))))
    # A change counts for clicks of the same instant.
    inside = (Window.partitionBy("id", "block").orderBy("at", F.col("event_seq").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_force = rows.select("id", "block", *own, *(F.max(c).over(inside).alias(c) for c in ("listed", "factor")))
    latest = (F.greatest(F.col(c), F.col(f"{c}_before"))["value"].alias(c) for c in ("listed", "factor"))
    return in_force.where("event_seq IS NOT NULL").join(begins, ["id", "block"]).select("id", *own, *latest)


def _timed(clicks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Clicks, each once, whose time and catalog product are known."""
    return (clicks.distinct().withColumn("at", parse_event_time(F.col("event_time"))).where("at IS NOT NULL")
            .join(mapping, "product_id").withColumnRenamed("product_uid", "id").drop("product_id", "event_time"))


def shown_prices(clicks: DataFrame, mapping: DataFrame, changes: DataFrame) -> DataFrame:
    """(event_seq, id, price, catalog_price, difference) of each click whose price, time and product are known."""
    seen = clicks.select("event_seq", "event_time", "product_id", "price").where("price IS NOT NULL")
    return (_with_prices_in_force(_timed(seen, mapping), changes)
            .withColumn("catalog_price", F.col("listed") * F.col("factor"))
            .select("event_seq", "id", "price", "catalog_price",
                    (F.col("price") - F.col("catalog_price")).alias("difference")))


def price_response(clicks: DataFrame, mapping: DataFrame, changes: DataFrame) -> DataFrame:
    """Views, purchases, units and revenue of each product under each price multiplier it has had.

    Every view, cart add and purchase counts for the multiplier in force at its time, and is left
    out where there was none.  A multiplier that returns later adds to the same row.
    """
    seen = (clicks.select("event_seq", "event_time", "event_type", "product_id", "price", "count")
            .where(F.col("event_type").isin(*FUNNEL_TYPES)))
    bought, units = F.col("event_type") == "purchase", F.coalesce("count", F.lit(1))
    return (_with_prices_in_force(_timed(seen, mapping), changes).where("factor IS NOT NULL")
            .groupBy("id", F.col("factor").alias("pred_price"))
            .agg(F.count("*").alias("total_views"), F.count_if(bought).alias("purchases"),
                 F.coalesce(F.sum(F.when(bought, units)), F.lit(0)).alias("units"),
                 F.coalesce(F.sum(F.when(bought, F.col("price") * units)), F.lit(0.0)).alias("revenue"))
            .withColumn("purchase_rate", F.col("purchases") / F.col("total_views")))


def search_click_through(searches: DataFrame, clicks: DataFrame, visitors: DataFrame, mapping: DataFrame) -> DataFrame:
    """(text, searches, clicked, purchased, mrr) per typed text, in lower case and without blanks around it.

    A click belongs to the visitor's latest search of the last 30 minutes that showed the product.
    Searches are joined by visitor, product and half hour, so only those that can have led to a
    click meet it.
    """
    at = F.col("at")
    made = (clicks.select("event_seq", "event_time", "event_type", "product_id")
            .where(F.col("event_type").isin(*FUNNEL_TYPES)).distinct()
            .withColumn("at", parse_event_time(F.col("event_time"))).where("at IS NOT NULL")
            .join(visitors, "event_seq").join(mapping, "product_id")
            .select("event_seq", "event_type", "visitor", "at", F.col("product_uid").alias("id"),
                    _minutes(at, SEARCH_MINUTES).alias("half_hour")))
    block = _minutes(F.col("searched_at"), SEARCH_MINUTES)
    shown = (searches.select("search_id", "searched_at", "visitor", F.posexplode("shown").alias("place", "id"))
             .groupBy("search_id", "searched_at", "visitor", "id").agg(F.min("place").alias("place"))
             .withColumn("half_hour", F.explode(F.array(block, block + 1))))
    led = (made.join(shown, ["visitor", "id", "half_hour"])
           .where((F.col("searched_at") <= at)
                  & (F.unix_micros(at) - F.unix_micros("searched_at") <= SEARCH_MINUTES * 60_000_000))
           .groupBy("event_seq", "event_type")
           .agg(F.max(F.struct("searched_at", "search_id", "place")).alias("search")))
    found = (led.groupBy("search.search_id")
             .agg(F.min("search.place").alias("place"), F.max(F.col("event_type") == "purchase").alias("bought")))
    return (searches.select("search_id", F.trim(F.lower(F.coalesce("text", F.lit("")))).alias("text"))
            .join(found, "search_id", "left").groupBy("text")
            .agg(F.count("*").alias("searches"), F.count("place").alias("clicked"),
                 F.count_if("bought").alias("purchased"),
                 F.avg(F.coalesce(1 / (F.col("place") + 1), F.lit(0.0))).alias("mrr")))
