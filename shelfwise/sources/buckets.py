"""Keyed tables of which a write replaces only the parts that hold changed keys.

Rows lie in buckets by the hash of their key.  A write stores the changed buckets in a folder of
its own, then a new version of a small table that says where each bucket's newest files are.
Readers take the newest complete version of that, so they see the old table or the new one, and
reading costs the same after ten writes as after a thousand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.sinks import write_snapshot
from shelfwise.sources.tables import latest_version

BUCKETS = 64
PLACES = "bucket bigint, path string"


def _places(spark: SparkSession, target: str) -> dict[int, str]:
    newest = latest_version(spark, f"{target}/places")
    rows = spark.read.schema(PLACES).parquet(newest).collect() if newest else []  # one row per bucket
    return {r["bucket"]: r["path"] for r in rows}


def read_buckets(spark: SparkSession, target: str, schema: T.StructType, only: set[int] | None = None) -> DataFrame:
    """The current rows of the table, or of ``only`` some of its buckets; no rows if it was never written."""
    paths = [path for bucket, path in _places(spark, target).items() if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_buckets(changes: DataFrame, target: str, order: str, key: str = "id", buckets: int = BUCKETS) -> None:
    """Insert new keys and replace the rows of known ones, where ``order`` is at least as high.

    Applying the same changes again, or older ones, changes nothing.  All writes to a table
    must use the same number of ``buckets``.
    """
    spark, schema = changes.sparkSession, changes.schema
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    touched = {r["bucket"] for r in changes.select(bucket.alias("bucket")).distinct().collect()}
    if not touched:
        return
    rows = read_buckets(spark, target, schema, touched).unionByName(changes)
    others = [c for c in changes.columns if c != key]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("row")).select(key, "row.*")
    folder = f"{target}/data/{uuid.uuid4().hex}"
    newest.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
    places = _places(spark, target) | {b: f"{folder}/bucket={b}" for b in touched}
    write_snapshot(spark.createDataFrame(sorted(places.items()), PLACES).coalesce(1), f"{target}/places")
