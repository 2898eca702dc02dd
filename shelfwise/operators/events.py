"""Click events: redelivery removal, time parsing, validation and funnel counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scalar import event_time_text, parse_event_time

FUNNEL_TYPES = ("view", "cart", "purchase")
KNOWN_TYPES = ("view", "cart", "purchase", "remove", "wishlist")


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """One row per delivery offset: redelivered copies repeat the whole row.

    Because copies are equal in every column, a whole-row ``distinct`` keeps
    exactly one row per ``event_seq`` (also after a projection).  It plans as
    a hash aggregation with map-side partial deduplication, where a
    key-only ``dropDuplicates`` would need a sort-based ``first`` aggregate
    over the string columns.
    """
    return clicks.distinct()


def parse_event_times(clicks: DataFrame) -> DataFrame:
    """``event_ts`` parsed from the text time and ``event_text`` written back from it."""
    ts = parse_event_time(F.col("event_time"))
    return (clicks.select("event_seq", "event_time")
            .withColumn("event_ts", ts)
            .withColumn("event_text", event_time_text(F.col("event_ts"))))


def click_reason(event_time=None, product_id=None, event_type=None):
    """First failing check of a landed click, or null when it is usable."""
    et = F.col("event_time") if event_time is None else event_time
    pid = F.col("product_id") if product_id is None else product_id
    typ = F.col("event_type") if event_type is None else event_type
    return (F.when(parse_event_time(et).isNull(), F.lit("bad_time"))
            .when(pid.isNull(), F.lit("no_product"))
            .when(~F.coalesce(typ.isin(*KNOWN_TYPES), F.lit(False)), F.lit("unknown_type")))


def quarantine_clicks(clicks: DataFrame) -> DataFrame:
    """Whole records that cannot be used, with the first reason each fails."""
    return clicks.withColumn("reason", click_reason()).where(F.col("reason").isNotNull())


def funnel_counts(clicks: DataFrame, key: str = "product_id") -> DataFrame:
    """Per product: funnel events, purchases and cart adds, counting events.

    ``event_type`` must match exactly; other types still create the group
    with zeros.  A single hash aggregation with partial (map-side) combine,
    so a hot product costs one row per map task in the shuffle.
    """
    typ = F.col("event_type")
    return clicks.groupBy(key).agg(
        F.count_if(F.coalesce(typ.isin(*FUNNEL_TYPES), F.lit(False))).alias("total_views"),
        F.count_if(F.coalesce(typ == "purchase", F.lit(False))).alias("purchase"),
        F.count_if(F.coalesce(typ == "cart", F.lit(False))).alias("cart"),
    )


def funnel_by_catalog_product(clicks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Funnel counts per catalog product, click ids resolved through the mapping.

    Counts are aggregated per click id first, so the join only sees one row
    per click id and the hot product cannot skew it.
    """
    counts = funnel_counts(clicks)
    uids = mapping.select("product_uid").distinct()
    resolved = (mapping.join(counts, "product_id", "inner")
                .groupBy("product_uid")
                .agg(F.sum("total_views").alias("total_views"), F.sum("purchase").alias("purchase"),
                     F.sum("cart").alias("cart")))
    return (uids.join(resolved, "product_uid", "left")
            .select("product_uid",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_views", "purchase", "cart")]))


def unmapped_click_products(clicks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Click product ids that no mapping row covers, with their event counts."""
    counts = (clicks.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count("*").alias("events"),
                   F.count_if(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchases")))
    return counts.join(mapping.select("product_id"), "product_id", "left_anti")
