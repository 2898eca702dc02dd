"""Upkeep of the change log and the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.scalar import event_time_text
from shelfwise.plans import carts
from shelfwise.sources import load, work_folder
from shelfwise.sources.sinks import store
from shelfwise.sources.tables import latest_version

CLICK = """event_seq bigint, ingested_at timestamp, event_time string, event_type string, product_id string,
    price double, user_session string, count bigint, checkout_seq bigint"""


def compact_feed_changes(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Only the latest change per feed and product, written as a new version of the compacted log.

    Readers take the newest complete version, so they see the old table or the new one.
    The log itself stays: changes that arrive meanwhile are in it for the next run.
    """
    latest = (load(spark, tables, "feed_changes").groupBy("feed", "id")
              .agg(F.max_by(F.struct("seq", "captured_at", "doc"), "seq").alias("last"))
              .select("feed", "id", "last.*"))
    return store(latest, target or work_folder(spark, "compact_feed_changes"))


def checkout_clicks(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The click log with the purchases of cart checkouts appended.

    Appended purchases are a table of their own in ``target``, so the log is never copied.
    A later run with the same ``target`` adds only checkouts that aren't there yet.
    Their ``event_seq`` are negative, so clicks delivered later never have the same ones.
    """
    target = target or work_folder(spark, "checkout_clicks")
    clicks = load(spark, tables, "click_log").withColumn("checkout_seq", F.lit(None).cast("bigint"))
    clicks = clicks.select(spark.createDataFrame([], CLICK).columns)
    version = latest_version(spark, target)
    appended = spark.read.schema(CLICK).parquet(version) if version else spark.createDataFrame([], CLICK)

    times = (load(spark, tables, "cart_actions").where("action = 'checkout'")
             .select(F.col("seq").alias("checkout_seq"), "acted_at").distinct())
    lowest = appended.agg(F.min("event_seq").alias("n")).first().n or 0
    new = (carts.checkout_events(spark, tables).join(appended.select("checkout_seq"), "checkout_seq", "left_anti")
           .join(times, "checkout_seq")
           .select((F.lit(lowest - 1) - F.monotonically_increasing_id()).alias("event_seq"),
                   F.col("acted_at").alias("ingested_at"),
                   event_time_text(F.col("acted_at")).alias("event_time"), F.lit("purchase").alias("event_type"),
                   F.col("id").alias("product_id"), "price", F.uuid().alias("user_session"), "count", "checkout_seq"))
    return clicks.unionByName(store(appended.unionByName(new), target))


# The compacted log stated in SQL (DuckDB), used by the tests to check the job.

COMPACT_FEED_CHANGES_SQL = """
SELECT DISTINCT feed, id, seq, captured_at, doc FROM feed_changes
QUALIFY rank() OVER (PARTITION BY feed, id ORDER BY seq DESC) = 1
"""
