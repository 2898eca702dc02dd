"""A full-text index that follows the catalog while its changes stream in.

The first stream merges the feeds' changes into catalog rows.  The second takes each changed row
apart into its terms and replaces the product's row in a saved table, so terms it no longer
holds are gone.  Only the buckets of changed products are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import FIELD_ANALYZER, tokens
from shelfwise.operators import catalog, search
from shelfwise.sources import read_buckets, upsert_buckets
from shelfwise.streaming.catalog import CATALOG_LOG, catalog_log_schema, start_catalog_merge
from shelfwise.streaming.common import Workspace, finish, resolve, run, stream_changes

INDEX = "search_index"
ENTRIES = "array<struct<field: string, term: string, tf: bigint, len: bigint>>"


def _schema(spark: SparkSession):
    log = spark.createDataFrame([], catalog_log_schema())
    return log.select(*catalog.CATALOG_COLUMNS, "version", F.lit(None).cast(ENTRIES).alias("entries")).schema


def product_terms() -> Column:
    """All (field, term, tf, len) of a catalog row; none for fields without text."""
    def of_field(field: str, analyzer: str) -> Column:
        found = tokens(F.col(field), analyzer)
        return F.transform(F.array_distinct(found), lambda term: F.struct(
            F.lit(field).alias("field"), term.alias("term"),
            F.size(F.filter(found, lambda other: other == term)).cast("bigint").alias("tf"),
            F.size(found).cast("bigint").alias("len")))

    return F.concat(*(of_field(field, analyzer) for field, analyzer in FIELD_ANALYZER.items())).cast(ENTRIES)


def start_indexing(spark: SparkSession, ws: Workspace, processing_time: str | None = None):
    """Keep the saved index up to date with the catalog's change log."""
    changes = stream_changes(spark, ws.table(CATALOG_LOG), catalog_log_schema())
    rows = changes.select(*catalog.CATALOG_COLUMNS, "version", product_terms().alias("entries"))
    return run(rows.writeStream.foreachBatch(lambda batch, _: upsert_buckets(batch, ws.table(INDEX), "version"))
               .option("checkpointLocation", ws.checkpoint("search_index")), processing_time=processing_time)


def open_search_index(spark: SparkSession, workspace: str | Workspace) -> tuple[DataFrame, DataFrame]:
    """The saved catalog and its postings (field, id, term, tf, len), in this or a later session."""
    saved = read_buckets(spark, resolve(spark, workspace, INDEX).table(INDEX), _schema(spark))
    entry = F.explode("entries").alias("entry")
    return (saved.select(*catalog.CATALOG_COLUMNS),
            saved.select("id", entry).select("entry.field", "id", "entry.term", "entry.tf", "entry.len"))


def search_saved_index(spark: SparkSession, workspace: str | Workspace, requests: DataFrame) -> DataFrame:
    """BM25 relevance of the saved products for each request (query_id, text)."""
    _, postings = open_search_index(spark, workspace)
    return search.text_search(postings, search.term_statistics(postings), requests)


def maintain_search_index(spark: SparkSession, tables: str, workspace: str | Workspace | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Index every change that has arrived; one row per product, field and term.

    Called again with the same ``workspace``, it goes on where it stopped.
    """
    ws = resolve(spark, workspace, "maintain_search_index")
    finish(start_catalog_merge(spark, tables, ws, max_files_per_trigger))
    finish(start_indexing(spark, ws))
    _, postings = open_search_index(spark, ws)
    return postings.select("id", "field", "term", "tf", F.col("len").alias("field_len"))


# The finished index stated in SQL (DuckDB), used by the tests to check the job.

def _index_sql() -> str:
    from shelfwise.plans.search import POSTINGS_SQL

    return f"SELECT id, field, term, tf, CAST(len AS BIGINT) AS field_len FROM ({POSTINGS_SQL})"


MAINTAIN_SEARCH_INDEX_SQL = _index_sql()
