"""Sinks: versioned snapshot tables, keyed tables and reject outputs.

Replacing a table writes a new version folder ``<target>/v=<n>`` next to the
old ones and readers take the newest committed version, so no write ever
deletes data: an interrupted write leaves the previous version in place, and
old versions can be expired by whoever owns the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import latest_version, versions


def next_version(spark: SparkSession, target: str) -> str:
    """Path of the version after the newest one under ``target`` (``v=0`` for a new table).

    What an interrupted write left behind keeps its number.
    """
    found = versions(spark, target)
    return f"{target.rstrip('/')}/v={found[0][0] + 1 if found else 0}"


def write_snapshot(df: DataFrame, target: str, columns: list[str] | None = None,
                   partition_by: list[str] | None = None) -> str:
    """Replace a result table (scores, prices, ...) by a new version; returns its path."""
    out = df.select(*columns) if columns else df
    path = next_version(df.sparkSession, target)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table by ``df`` and read it back, with the same columns even if it has no rows."""
    path = write_snapshot(df, target, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_keyed(df: DataFrame, target: str, key: str = "id", partitions: int | None = None) -> str:
    """Replace a table keyed by ``key`` by a new version: rows of a key in one file, sorted.

    Hash-partitioning on the key lets later joins and lookups on it read only
    the matching files' row groups (min/max statistics on a sorted column).
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return write_snapshot(df.repartition(int(n), key).sortWithinPartitions(key), target)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed version of a table written by :func:`write_snapshot`."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(path)


def write_rejects(df: DataFrame, target: str) -> None:
    """Append rejected records to a reject or quarantine output."""
    df.write.mode("append").parquet(target)
