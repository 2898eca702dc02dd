"""Streaming catalog merge and serving-catalog enrichment.

Stage 1 (``maintain_catalog``) merges the five feeds' change stream into one
row per product id.  Its state per id is, for every feed, the winning
document and its ``seq`` (``max_by``), so a feed patches only its own
columns, stale or replayed changes never win, and arrival order does not
matter.  Each micro-batch appends the ids it changed to the catalog change
log.

Stage 2 (``maintain_serving_catalog``) streams that change log, adds the
discounted price, the 0/1 stock flag and the stored title vector
(stream-static join), and upserts by id into the serving catalog's change
log, keeping the stage-1 version so the latest change of an id wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.operators import catalog
from shelfwise.sources import load, stream_table
from shelfwise.streaming.common import (Workspace, append_changes, append_version, finish, read_latest, resolve, run,
                                        stream_changes)

CATALOG_LOG = "catalog_changes"
SERVING_LOG = "serving_changes"

_SEQ_COLUMNS = tuple(f"{f}_seq" for f in catalog.FEEDS)


def catalog_log_schema() -> T.StructType:
    types = {"id": T.StringType(), "count": T.LongType(), "atp": T.IntegerType(), "price": T.DoubleType(),
             "score": T.DoubleType(), "pred_price": T.DoubleType(), "price_elasticity": T.DoubleType()}
    fields = [T.StructField(c, types.get(c, T.StringType())) for c in catalog.CATALOG_COLUMNS]
    fields += [T.StructField(c, T.LongType()) for c in _SEQ_COLUMNS]
    fields.append(T.StructField("version", T.LongType()))
    return T.StructType(fields)


def start_catalog_merge(spark: SparkSession, tables: str, ws: Workspace,
                        max_files_per_trigger: int | None = None, processing_time: str | None = None):
    changes = stream_table(spark, tables, "feed_changes", max_files_per_trigger)
    state = changes.groupBy("id").agg(*catalog.state_aggregates())
    target = ws.table(CATALOG_LOG)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_version(catalog.catalog_rows(batch, keep_seq=True), batch_id, target, ["id"])

    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", ws.checkpoint("catalog_merge")))
    return run(writer, processing_time=processing_time)


def read_catalog(spark: SparkSession, ws: Workspace, keep_seq: bool = False) -> DataFrame:
    cur = read_latest(spark, ws.table(CATALOG_LOG), ["id"], catalog_log_schema())
    return cur.select(*catalog.CATALOG_COLUMNS, *(_SEQ_COLUMNS if keep_seq else ()))


def maintain_catalog(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the catalog merge over everything available; the merged catalog, one row per id."""
    ws = resolve(spark, workspace, "maintain_catalog")
    finish(start_catalog_merge(spark, tables, ws, max_files_per_trigger))
    return read_catalog(spark, ws)


def start_serving_enrichment(spark: SparkSession, tables: str, ws: Workspace,
                             processing_time: str | None = None):
    changes = (stream_changes(spark, ws.table(CATALOG_LOG), catalog_log_schema())
               .withColumnRenamed("version", "catalog_version"))
    enriched = catalog.enrich(changes.drop(*_SEQ_COLUMNS), load(spark, tables, "title_embeddings"))
    enriched = enriched.select(*catalog.SERVING_COLUMNS, "catalog_version")
    target = ws.table(SERVING_LOG)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.withColumnRenamed("catalog_version", "version"), batch_id, target, ["id"])

    writer = (enriched.writeStream.outputMode("append").foreachBatch(upsert)
              .option("checkpointLocation", ws.checkpoint("serving_enrichment")))
    return run(writer, processing_time=processing_time)


def read_serving(spark: SparkSession, ws: Workspace) -> DataFrame:
    return read_latest(spark, ws.table(SERVING_LOG), ["id"]).select(*catalog.SERVING_COLUMNS)


def maintain_serving_catalog(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both stages over everything available; the serving catalog, one row per id."""
    ws = resolve(spark, workspace, "maintain_serving_catalog")
    finish(start_catalog_merge(spark, tables, ws, max_files_per_trigger))
    finish(start_serving_enrichment(spark, tables, ws))
    return read_serving(spark, ws)
