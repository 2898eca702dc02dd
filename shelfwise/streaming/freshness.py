"""How far the streaming catalog merge lags behind the changes that have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import stream_table
from shelfwise.streaming.common import Workspace, append_version, finish, read_latest, resolve, run

FEEDS = ("stock", "images", "descriptions", "scores", "prices")
MERGED = "feed string, id string, seq bigint, merged_at timestamp, newest_at timestamp, version bigint"


def freshness(merged: DataFrame) -> DataFrame:
    """Per feed the newest change merged, and its lag behind the newest change of all."""
    feeds = merged.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string")
    newest = merged.agg(F.max("newest_at").alias("newest_at"))
    held = merged.groupBy("feed").agg(F.max("merged_at").alias("merged_at"))
    lag = (F.unix_micros("newest_at") - F.unix_micros("merged_at")) / 1e6
    # ``newest`` is one row.
    return (feeds.join(held, "feed", "left").join(F.broadcast(newest))
            .select("feed", "merged_at", "newest_at", lag.alias("lag_seconds")))


def catalog_freshness(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the change stream to its end; the lag of each feed.

    The state keeps, per feed and product, when the change that the catalog holds was
    captured.  After each batch the lags are added to the table ``lags`` of the workspace.
    """
    ws = resolve(spark, workspace, "catalog_freshness")
    log = ws.table("merged_changes")
    changes = stream_table(spark, tables, "feed_changes", max_files_per_trigger)
    latest = changes.groupBy("feed", "id").agg(
        F.max(F.struct("seq", "captured_at")).alias("last"), F.max("captured_at").alias("newest_at"))

    def report(batch: DataFrame, batch_id: int) -> None:
        append_version(batch.select("feed", "id", "last.seq", F.col("last.captured_at").alias("merged_at"),
                                    "newest_at"), batch_id, log, ["feed", "id"])
        append_version(freshness(read_latest(spark, log, ["feed", "id"], MERGED)), batch_id, ws.table("lags"), ["feed"])

    finish(run(latest.writeStream.outputMode("update").foreachBatch(report)
               .option("checkpointLocation", ws.checkpoint("freshness"))))
    return freshness(read_latest(spark, log, ["feed", "id"], MERGED))


# The result stated in SQL (DuckDB), used by the tests to check the job.

CATALOG_FRESHNESS_SQL = """
WITH held AS (SELECT feed, id, arg_max(captured_at, seq) AS captured_at FROM feed_changes GROUP BY feed, id),
     merged AS (SELECT feed, max(captured_at) AS merged_at FROM held GROUP BY feed)
SELECT f.feed, m.merged_at, n.newest_at,
       (epoch_us(n.newest_at) - epoch_us(m.merged_at)) / 1e6 AS lag_seconds
FROM (VALUES ('stock'), ('images'), ('descriptions'), ('scores'), ('prices')) f(feed)
LEFT JOIN merged m USING (feed) CROSS JOIN (SELECT max(captured_at) AS newest_at FROM feed_changes) n
"""
