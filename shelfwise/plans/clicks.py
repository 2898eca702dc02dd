"""Jobs over the landed click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import events
from shelfwise.sources import load, work_folder, write_rejects


def dedupe_click_events(spark: SparkSession, tables: str) -> DataFrame:
    """The click log with redelivered copies removed, one row per ``event_seq``."""
    return events.dedupe_clicks(load(spark, tables, "click_log"))


def parse_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """Text event times parsed to UTC instants and written back, per delivery offset."""
    clicks = events.dedupe_clicks(load(spark, tables, "click_log").select("event_seq", "event_time"))
    return events.parse_event_times(clicks).select("event_seq", "event_ts", "event_text")


def quarantine_click_events(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Unusable landed clicks with their first failing check; whole records go to quarantine."""
    bad = events.quarantine_clicks(events.dedupe_clicks(load(spark, tables, "click_log")))
    target = quarantine or work_folder(spark, "quarantine_click_events") + "/quarantine"
    write_rejects(bad, target)
    return spark.read.parquet(target).select("event_seq", "reason")


def funnel_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel counts per clicked product id."""
    return events.funnel_counts(events.dedupe_clicks(
        load(spark, tables, "click_log").select("event_seq", "product_id", "event_type")))


def funnel_by_catalog_product(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel counts per catalog product through the id mapping, zeros included."""
    clicks = events.dedupe_clicks(load(spark, tables, "click_log").select("event_seq", "product_id", "event_type"))
    return events.funnel_by_catalog_product(clicks, load(spark, tables, "id_mapping"))


def unmapped_click_products(spark: SparkSession, tables: str) -> DataFrame:
    """Click product ids without a mapping row, with their event and purchase counts."""
    clicks = events.dedupe_clicks(load(spark, tables, "click_log").select("event_seq", "product_id", "event_type"))
    return events.unmapped_click_products(clicks, load(spark, tables, "id_mapping"))


# The results of the jobs above stated in SQL (DuckDB), over views named after the input tables;
# the tests check each job against its statement.

DEDUPE_CLICK_EVENTS_SQL = "SELECT DISTINCT * FROM click_log"

EVENT_TIME_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"

PARSE_EVENT_TIMES_SQL = f"""
WITH c AS (SELECT DISTINCT event_seq, event_time FROM click_log),
t AS (SELECT event_seq,
             CASE WHEN regexp_matches(event_time, '{EVENT_TIME_REGEX}')
                  THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS event_ts
      FROM c)
SELECT event_seq, event_ts, strftime(event_ts, '%Y-%m-%d %H:%M:%S') || ' UTC' AS event_text FROM t
"""

QUARANTINE_CLICK_EVENTS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM click_log),
r AS (SELECT event_seq,
             CASE WHEN event_time IS NULL OR NOT regexp_matches(event_time, '{EVENT_TIME_REGEX}')
                       OR try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NULL THEN 'bad_time'
                  WHEN product_id IS NULL THEN 'no_product'
                  WHEN event_type IS NULL
                       OR event_type NOT IN ('view', 'cart', 'purchase', 'remove', 'wishlist') THEN 'unknown_type'
             END AS reason
      FROM c)
SELECT event_seq, reason FROM r WHERE reason IS NOT NULL
"""

FUNNEL_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE event_type IN ('view', 'cart', 'purchase')) AS total_views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
       count(*) FILTER (WHERE event_type = 'cart') AS cart
FROM (SELECT DISTINCT event_seq, product_id, event_type FROM click_log)
GROUP BY product_id
"""

FUNNEL_COUNTS_SQL = FUNNEL_SQL

FUNNEL_BY_CATALOG_PRODUCT_SQL = f"""
WITH f AS ({FUNNEL_SQL}),
r AS (SELECT m.product_uid, sum(f.total_views) AS tv, sum(f.purchase) AS p, sum(f.cart) AS c
      FROM id_mapping m JOIN f ON m.product_id = f.product_id GROUP BY m.product_uid)
SELECT u.product_uid, CAST(coalesce(tv, 0) AS BIGINT) AS total_views, CAST(coalesce(p, 0) AS BIGINT) AS purchase,
       CAST(coalesce(c, 0) AS BIGINT) AS cart
FROM (SELECT DISTINCT product_uid FROM id_mapping) u LEFT JOIN r USING (product_uid)
"""

UNMAPPED_CLICK_PRODUCTS_SQL = """
SELECT product_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM (SELECT DISTINCT event_seq, product_id, event_type FROM click_log)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM id_mapping)
GROUP BY product_id
"""
