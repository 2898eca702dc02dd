"""Stock jobs: purchase matching, ledgers and stock after checkouts or requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.scalar import stock_flag
from shelfwise.operators import carts, envelopes, events, inventory
from shelfwise.sources import load, work_folder, write_rejects
from shelfwise.sources.sinks import store


def _click_purchases(spark: SparkSession, tables: str) -> DataFrame:
    clicks = load(spark, tables, "click_log").select("event_seq", "event_type", "product_id", "count")
    return inventory.purchases(events.dedupe_clicks(clicks))


def match_stock(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Purchases matched to their stock row; unmatched purchases go to a reject output.

    One pass: a left join flags each purchase, and a single write lays the
    matches out under ``matched=true`` and the rejects under ``matched=false``.
    """
    flagged = inventory.flag_stock_matches(_click_purchases(spark, tables), load(spark, tables, "stock_feed"))
    target = target or work_folder(spark, "match_stock") + "/purchases"
    return store(flagged, target, ["matched"]).where("matched").select("event_seq", "id", "units", "opening_count")


def _matched_table(spark: SparkSession, bought: DataFrame, stock: DataFrame, target: str) -> DataFrame:
    """Write the flagged purchases once and read back the matched ones.

    The running total reads its input in two branches (block sums and rows);
    reading a written table keeps the large source to a single scan.
    """
    return store(inventory.flag_stock_matches(bought, stock), target, ["matched"]).where("matched").drop("matched")


def stock_ledger(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Count and availability after each matched click purchase, in event_seq order."""
    target = target or work_folder(spark, "stock_ledger") + "/purchases"
    matched = _matched_table(spark, _click_purchases(spark, tables), load(spark, tables, "stock_feed"), target)
    return inventory.stock_ledger(matched, ["event_seq"]).select("event_seq", "id", "count", "atp")


def checkout_stock_update(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Opening stock minus all checkout purchases, per affected product; unknown ids rejected.

    The checkout purchases are computed once and written flagged
    (``matched=true`` / ``matched=false``, the rejects); the stock update
    aggregates the matched ones.
    """
    from shelfwise.plans.carts import line_states_table

    states = line_states_table(spark, tables, "checkout_stock_update")
    bought = (carts.checkout_events(load(spark, tables, "cart_actions"), states)
              .withColumn("units", F.coalesce(F.col("count"), F.lit(1)).cast("bigint"))
              .withColumnRenamed("id", "product_id"))
    stock = load(spark, tables, "stock_feed")
    target = target or work_folder(spark, "checkout_stock_update") + "/purchases"
    matched = store(inventory.flag_stock_matches(bought, stock), target, ["matched"]).where("matched")
    sold = matched.groupBy("id").agg(F.sum("units").alias("sold"), F.max("opening_count").alias("opening"))
    count = F.col("opening") - F.col("sold")
    return sold.select("id", count.alias("count"), stock_flag(count).alias("atp"))


def route_push_requests(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """One record per message element, tagged with its topic; invalid bodies rejected.

    Records go to the ``status=routed`` partition of the target, with their topic as a
    column: senders choose the topics, so a folder for each could mean any number of
    folders.  Invalid bodies, with request_id and reason, go to ``status=rejected``.
    """
    requests = load(spark, tables, "push_requests")
    target = target or work_folder(spark, "route_push_requests")
    records = store(envelopes.route_or_reject(requests), target + "/records", ["status"])
    return records.where(F.col("status") == "routed").select("request_id", "pos", "topic", "value")


def quarantine_push_requests(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Bodies that cannot be routed, with the reason; whole bodies go to quarantine."""
    bad = envelopes.invalid_requests(load(spark, tables, "push_requests"))
    target = quarantine or work_folder(spark, "quarantine_push_requests") + "/quarantine"
    write_rejects(bad, target)
    return spark.read.schema(bad.schema).parquet(target).select("request_id", "reason")


def _request_purchases(spark: SparkSession, tables: str) -> DataFrame:
    msgs = envelopes.click_messages(load(spark, tables, "push_requests"))
    return inventory.purchases(msgs)


def publish_stock_updates(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """One stock message per request purchase: count and availability right after it.

    Messages are written as JSON values keyed by product id.
    """
    root = work_folder(spark, "publish_stock_updates")
    matched = _matched_table(spark, _request_purchases(spark, tables).drop("received_at"),
                             load(spark, tables, "stock_feed"), root + "/purchases")
    ledger = inventory.stock_ledger(matched, ["request_id", "pos"]).select("request_id", "pos", "id", "count", "atp")
    target = target or root + "/atp"
    messages = ledger.select(F.col("id").alias("key"), F.to_json(F.struct("id", "count", "atp")).alias("value"),
                             "request_id", "pos", "id", "count", "atp")
    return store(messages, target).select("request_id", "pos", "id", "count", "atp")


# The results above stated in SQL (DuckDB), used by the tests to check the jobs.

MATCH_STOCK_SQL = """
SELECT p.event_seq, s.id, CAST(coalesce(p."count", 1) AS BIGINT) AS units, s."count" AS opening_count
FROM (SELECT DISTINCT event_seq, product_id, "count" FROM click_log WHERE event_type = 'purchase') p
JOIN stock_feed s ON p.product_id = s.id
"""

STOCK_LEDGER_SQL = f"""
WITH l AS (SELECT event_seq, id,
                  opening_count - CAST(sum(units) OVER (PARTITION BY id ORDER BY event_seq
                                                        ROWS UNBOUNDED PRECEDING) AS BIGINT) AS c
           FROM ({MATCH_STOCK_SQL}))
SELECT event_seq, id, c AS "count", CAST(CASE WHEN c > 0 THEN 1 WHEN c <= 0 THEN 0 END AS INTEGER) AS atp FROM l
"""

QUARANTINE_PUSH_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id,
         CASE WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(body, '$.topic'), '') <> 'VARCHAR' THEN 'no_topic'
              WHEN json_type(body, '$.message') = 'OBJECT' THEN NULL
              WHEN json_type(body, '$.message') = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(body, '$.message[*]'),
                                                             lambda e: json_type(e) = 'OBJECT')), true) THEN NULL
              ELSE 'bad_message' END AS reason
  FROM push_requests)
SELECT request_id, reason FROM r WHERE reason IS NOT NULL
"""
