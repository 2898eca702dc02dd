"""Reports on how the shop does: prices shown, searches that sell, baskets, and the price model's errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import baskets, inventory, journeys, pricing
from shelfwise.operators.catalog import merge_changes
from shelfwise.plans import carts
from shelfwise.plans.catalog import MAINTAIN_CATALOG_SQL
from shelfwise.sources import load


def audit_shown_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The price each click showed beside the catalog price in force at that moment."""
    return journeys.shown_prices(*(load(spark, tables, name) for name in ("click_log", "id_mapping", "feed_changes")))


def search_click_through(spark: SparkSession, tables: str) -> DataFrame:
    """How often searches for each text lead to clicks and purchases, and how high the clicked products stood."""
    return journeys.search_click_through(*(load(spark, tables, name) for name in (
        "search_log", "click_log", "click_visitors", "id_mapping")))


def bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products most often bought in the same cart as each product."""
    return baskets.bought_together(carts.checkout_events(spark, tables))


def backtest_price_model(spark: SparkSession, tables: str) -> DataFrame:
    """The price model's error on each week when it is fitted on the weeks before."""
    return pricing.backtest_price_model(load(spark, tables, "sales_periods"))


def price_response(spark: SparkSession, tables: str) -> DataFrame:
    """What each product sold and earned under each price multiplier it has had."""
    return journeys.price_response(*(load(spark, tables, name) for name in ("click_log", "id_mapping", "feed_changes")))


def forecast_stockouts(spark: SparkSession, tables: str) -> DataFrame:
    """How many days the stock of each product lasts at last week's pace."""
    return inventory.days_of_stock(load(spark, tables, "click_log"), load(spark, tables, "id_mapping"),
                                   merge_changes(load(spark, tables, "feed_changes")))


# Results stated in SQL (DuckDB), used by the tests to check the jobs.

_CLICK_TIMES_SQL = """
SELECT DISTINCT event_seq, event_type, product_id, price, "count", try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS t
FROM click_log
WHERE regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$')
"""

AUDIT_SHOWN_PRICES_SQL = f"""
WITH c AS (SELECT event_seq, price, t, product_uid AS id FROM ({_CLICK_TIMES_SQL}) JOIN id_mapping USING (product_id)
           WHERE t IS NOT NULL AND price IS NOT NULL),
f AS (SELECT event_seq, arg_max(doc, seq) FILTER (WHERE feed = 'descriptions') AS d,
             arg_max(doc, seq) FILTER (WHERE feed = 'prices') AS p
      FROM c JOIN feed_changes f ON f.id = c.id AND f.captured_at <= c.t GROUP BY event_seq),
r AS (SELECT event_seq, TRY_CAST(json_extract_string(d, '$.price') AS DOUBLE)
                        * TRY_CAST(json_extract_string(p, '$.pred_price') AS DOUBLE) AS catalog_price FROM f)
SELECT event_seq, id, price, catalog_price, price - catalog_price AS difference FROM c LEFT JOIN r USING (event_seq)
"""

SEARCH_CLICK_THROUGH_SQL = f"""
WITH c AS (SELECT event_seq, event_type, t, visitor, product_uid AS id
           FROM ({_CLICK_TIMES_SQL}) JOIN click_visitors USING (event_seq) JOIN id_mapping USING (product_id)
           WHERE t IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')),
led AS (SELECT s.search_id, c.event_type, list_position(s.shown, c.id) AS place
        FROM c JOIN search_log s ON s.visitor = c.visitor AND s.searched_at <= c.t
          AND s.searched_at >= c.t - INTERVAL 30 MINUTE AND list_contains(s.shown, c.id)
        QUALIFY row_number() OVER (PARTITION BY c.event_seq ORDER BY s.searched_at DESC, s.search_id DESC) = 1),
f AS (SELECT search_id, min(place) AS place, bool_or(event_type = 'purchase') AS bought FROM led GROUP BY search_id)
SELECT trim(lower(coalesce(text, '')), ' ') AS text, count(*) AS searches, count(place) AS clicked,
       count(*) FILTER (WHERE bought) AS purchased, avg(coalesce(1.0 / place, 0)) AS mrr
FROM search_log LEFT JOIN f USING (search_id) GROUP BY 1
"""

PRICE_RESPONSE_SQL = f"""
WITH c AS (SELECT event_seq, event_type, price, coalesce("count", 1) AS units, t, product_uid AS id
           FROM ({_CLICK_TIMES_SQL}) JOIN id_mapping USING (product_id)
           WHERE t IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')),
p AS (SELECT event_seq, TRY_CAST(json_extract_string(arg_max(doc, seq), '$.pred_price') AS DOUBLE) AS pred_price
      FROM c JOIN feed_changes f ON f.id = c.id AND f.captured_at <= c.t AND feed = 'prices' GROUP BY event_seq)
SELECT id, pred_price, count(*) AS total_views, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(units) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS units,
       coalesce(sum(price * units) FILTER (WHERE event_type = 'purchase'), 0) AS revenue,
       count(*) FILTER (WHERE event_type = 'purchase') / count(*) AS purchase_rate
FROM c JOIN p USING (event_seq) WHERE pred_price IS NOT NULL GROUP BY id, pred_price
"""

FORECAST_STOCKOUTS_SQL = f"""
WITH c AS ({_CLICK_TIMES_SQL}),
s AS (SELECT product_uid AS id, sum(coalesce("count", 1)) / 7 AS daily_units
      FROM c JOIN id_mapping USING (product_id)
      WHERE event_type = 'purchase' AND t > (SELECT max(t) FROM c) - INTERVAL 7 DAY GROUP BY 1)
SELECT id, "count", daily_units,
       CASE WHEN "count" IS NULL OR daily_units <= 0 THEN NULL WHEN "count" <= 0 THEN 0
            ELSE "count" / daily_units END AS days_left
FROM ({MAINTAIN_CATALOG_SQL}) JOIN s USING (id)
"""
