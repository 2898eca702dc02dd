"""Keyed writes as DataFrame functions: replace-on-key and patch-on-key.

Both are deterministic functions of (current table, changes), keep only the
highest ``seq`` change per key, and are idempotent: applying the same
changes again, or in another arrival order, gives the same table.  Writers
store the result as a new table version; on a table format with ``MERGE
INTO`` the same logic maps onto a merge statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(changes: DataFrame, key: str = "id", seq: str = "seq") -> DataFrame:
    """The highest-``seq`` row per key (a hash aggregation with partial combine)."""
    cols = [c for c in changes.columns if c != key]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("_row"))
    return latest.select(key, *[F.col("_row").getField(c).alias(c) for c in cols])


def upsert_replace(current: DataFrame, changes: DataFrame, key: str = "id", seq: str = "seq") -> DataFrame:
    """Insert new keys and replace whole rows of changed keys by their latest change."""
    latest = latest_by_key(changes, key, seq)
    if seq not in current.columns:
        latest = latest.drop(seq)
    kept = current.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*current.columns))


def _newer(new_seq: Column, old_seq: Column) -> Column:
    return new_seq.isNotNull() & (old_seq.isNull() | (new_seq > old_seq))


def upsert_patch(current: DataFrame, changes: DataFrame, feeds: dict[str, tuple[str, ...]],
                 key: str = "id") -> DataFrame:
    """Insert new keys and set only the columns of the feeds that changed.

    ``changes`` has one row per key with, for each feed ``f``, its columns and
    ``f_seq`` (null when the feed did not change the key).  ``current`` may
    carry ``f_seq`` columns from earlier patches; a change applies only when
    its seq is newer, so stale and replayed changes are rejected.  A null in
    an applied change clears the column.
    """
    cur = current
    for f in feeds:
        if f"{f}_seq" not in cur.columns:
            cur = cur.withColumn(f"{f}_seq", F.lit(None).cast("bigint"))
    old = cur.alias("old")
    new = changes.alias("new")
    joined = old.join(new, F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")
    out = [F.coalesce(F.col(f"new.{key}"), F.col(f"old.{key}")).alias(key)]
    patched = set()
    for f, cols in feeds.items():
        take = _newer(F.col(f"new.{f}_seq"), F.col(f"old.{f}_seq"))
        for c in cols:
            old_c = F.col(f"old.{c}") if c in current.columns else F.lit(None)
            out.append(F.when(take, F.col(f"new.{c}")).otherwise(old_c).alias(c))
            patched.add(c)
        out.append(F.when(take, F.col(f"new.{f}_seq")).otherwise(F.col(f"old.{f}_seq")).alias(f"{f}_seq"))
    for c in current.columns:
        if c != key and c not in patched and not c.endswith("_seq"):
            out.append(F.col(f"old.{c}").alias(c))
    return joined.select(*out)
