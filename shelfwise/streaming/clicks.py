"""Streaming click jobs: request ingest and live funnel and sales aggregates.

Redelivered clicks repeat the ``event_seq`` of the first delivery.  By default every
``event_seq`` is kept in state, so each click counts once in whatever order files arrive.
Where records are sure to land in ``ingested_at`` order, give or take a ``delay``, passing
that delay keeps only keys that recent; clicks read later than that are then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import envelopes, events, pricing
from shelfwise.sources import stream_table
from shelfwise.streaming.common import Workspace, append_version, finish, read_latest, resolve, run

CLICK_TABLE = "clicks"
QUARANTINE_TABLE = "quarantine"


def deduped_clicks(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None,
                   delay: str | None = None) -> DataFrame:
    """The click log as a stream with redelivered copies dropped."""
    clicks = stream_table(spark, tables, "click_log", max_files_per_trigger)
    if delay is None:
        return clicks.dropDuplicates(["event_seq"])
    return clicks.withWatermark("ingested_at", delay).dropDuplicatesWithinWatermark(["event_seq"])


# -------------------------------------------------------------------- ingest

def start_ingest(spark: SparkSession, tables: str, ws: Workspace, max_files_per_trigger: int | None = None,
                 processing_time: str | None = None):
    """Two queries over the request stream: typed clicks and quarantined bodies (file sinks).

    File sinks commit each micro-batch exactly once, so a downstream stream
    reading the click table sees every event once across restarts.
    """
    requests = stream_table(spark, tables, "push_requests", max_files_per_trigger)
    clicks = envelopes.click_messages(requests)
    bad = envelopes.invalid_requests(requests)
    q1 = run(clicks.writeStream.format("parquet").option("path", ws.table(CLICK_TABLE))
             .option("checkpointLocation", ws.checkpoint("ingest_clicks")), processing_time=processing_time)
    q2 = run(bad.writeStream.format("parquet").option("path", ws.table(QUARANTINE_TABLE))
             .option("checkpointLocation", ws.checkpoint("ingest_quarantine")), processing_time=processing_time)
    return q1, q2


def ingest_click_events(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest everything available; the click table, one row per message element."""
    ws = resolve(spark, workspace, "ingest_click_events")
    finish(*start_ingest(spark, tables, ws, max_files_per_trigger))
    return spark.read.parquet(ws.table(CLICK_TABLE)).select(
        "request_id", "pos", "event_time", "event_type", "product_id", "price", "user_session", "count")


# ------------------------------------------------------------ live funnel

FUNNEL_LOG = "funnel_changes"


def live_funnel_counts(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                       max_files_per_trigger: int | None = None,
                       delay: str | None = None) -> DataFrame:
    """Funnel counts per product kept by a streaming aggregation; the current counts."""
    ws = resolve(spark, workspace, "live_funnel_counts")
    counts = events.funnel_counts(deduped_clicks(spark, tables, max_files_per_trigger, delay))
    target = ws.table(FUNNEL_LOG)
    q = run(counts.writeStream.outputMode("update")
            .foreachBatch(lambda b, i: append_version(b, i, target, ["product_id"]))
            .option("checkpointLocation", ws.checkpoint("funnel")))
    finish(q)
    return read_latest(spark, target, ["product_id"]).select("product_id", "total_views", "purchase", "cart")


# ------------------------------------------------------------ live sales

SALES_LOG = "daily_sales_changes"


def live_sales_features(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                        max_files_per_trigger: int | None = None,
                        delay: str | None = None) -> DataFrame:
    """Daily sales aggregates kept by a streaming aggregation; features with previous-day values.

    Late events update their own day's row; the previous-day columns are
    derived when the table is read, so a late event that creates an earlier
    day also changes the next day's ``old_`` values.
    """
    ws = resolve(spark, workspace, "live_sales_features")
    daily = pricing.daily_sales(deduped_clicks(spark, tables, max_files_per_trigger, delay))
    target = ws.table(SALES_LOG)
    q = run(daily.writeStream.outputMode("update")
            .foreachBatch(lambda b, i: append_version(b, i, target, ["id", "day"]))
            .option("checkpointLocation", ws.checkpoint("daily_sales")))
    finish(q)
    return pricing.with_previous_day(read_latest(spark, target, ["id", "day"]))


__all__ = ["deduped_clicks", "ingest_click_events", "live_funnel_counts", "live_sales_features", "start_ingest"]
