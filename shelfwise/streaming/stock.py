"""Streaming stock tracking from clicks or from storefront requests.

The opening stock is a fixed snapshot.  Each batch of purchases is subtracted from
the stock published so far, so late purchases always count, and the only state is what
recognises redelivered clicks.  Feeding the published stock back in as opening
stock would subtract each purchase twice, so the snapshot must stay fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.scalar import stock_flag
from shelfwise.operators import inventory
from shelfwise.sources import ensure_folder, load
from shelfwise.streaming import clicks as click_streams
from shelfwise.streaming.common import Workspace, append_version, finish, read_latest, resolve, run

STOCK_LOG = "stock_changes"
REJECTS = "rejects"
STOCK_ROW = "id string, count bigint, atp int, version bigint"


def _start_stock(spark: SparkSession, purchases: DataFrame, stock: DataFrame, ws: Workspace,
                 processing_time: str | None = None):
    """One stream that subtracts each batch's units from the stock published before, and rejects unknown products.

    Units are summed per product before anything is joined, so a product that
    sells most is one row per task.  A retried batch starts from the stock before
    it, so its purchases count once.
    """
    opening = stock.select("id", F.col("count").alias("opening"))
    target = ws.table(STOCK_LOG)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            unknown = batch.join(stock.select(F.col("id").alias("product_id")), "product_id", "left_anti")
            unknown.withColumn("version", F.lit(batch_id)).write.mode("append").parquet(ws.table(REJECTS))
            sold = batch.groupBy(F.col("product_id").alias("id")).agg(F.sum("units").alias("sold"))
            before = read_latest(spark, target, ["id"], STOCK_ROW, before=batch_id).select("id", "count")
            count = F.coalesce("count", "opening") - F.col("sold")
            changed = (sold.join(opening, "id").join(before, "id", "left")
                       .select("id", count.alias("count"), stock_flag(count).alias("atp")))
            append_version(changed, batch_id, target, ["id"])
        finally:
            batch.unpersist()

    return run(purchases.writeStream.foreachBatch(publish).option("checkpointLocation", ws.checkpoint("stock")),
               processing_time=processing_time)


def read_stock(spark: SparkSession, ws: Workspace) -> DataFrame:
    return read_latest(spark, ws.table(STOCK_LOG), ["id"], STOCK_ROW)


def read_rejects(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Purchases of products without a stock row; a retried batch may have written its own twice."""
    return spark.read.parquet(ws.table(REJECTS)).distinct().drop("version")


def track_stock(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                max_files_per_trigger: int | None = None,
                delay: str | None = None) -> DataFrame:
    """Stock after all click purchases, per product with a matched purchase."""
    ws = resolve(spark, workspace, "track_stock")
    bought = inventory.purchases(click_streams.deduped_clicks(spark, tables, max_files_per_trigger, delay))
    finish(_start_stock(spark, bought, load(spark, tables, "stock_feed"), ws))
    return read_stock(spark, ws)


def stream_purchases_to_stock(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests -> click table (ingest) -> purchases -> stock, as chained streams."""
    ws = resolve(spark, workspace, "stream_purchases_to_stock")
    finish(*click_streams.start_ingest(spark, tables, ws, max_files_per_trigger))
    schema = (spark.read.parquet(ws.table(click_streams.CLICK_TABLE)).schema
              if _has_files(spark, ws.table(click_streams.CLICK_TABLE)) else None)
    if schema is None:
        return spark.createDataFrame([], "id string, count bigint, atp int")
    clicks = spark.readStream.schema(schema).parquet(ensure_folder(spark, ws.table(click_streams.CLICK_TABLE)))
    bought = inventory.purchases(clicks)
    finish(_start_stock(spark, bought, load(spark, tables, "stock_feed"), ws))
    return read_stock(spark, ws)


def _has_files(spark: SparkSession, path: str) -> bool:
    from shelfwise.sources.tables import is_directory
    return is_directory(spark, path)


__all__ = ["read_rejects", "read_stock", "stream_purchases_to_stock", "track_stock"]
