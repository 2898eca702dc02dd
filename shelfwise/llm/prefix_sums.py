"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which a group's keys are cut, as a power of two.
BLOCK_BITS = 12


def totals_before(rows: DataFrame, group: str, key: str, value: str, name: str,
                  ties: tuple[str, ...] = (), block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    Rows are ordered by ``key``, a 64-bit hash, then by ``ties``.  Hashes spread
    evenly, so equal ranges of them are blocks of equal size: a total over the
    blocks before a row's own, plus a running total inside its block, needs no
    task to see a whole group.  ``group`` must not be null.
    """
    block, earlier = f"_{name}_block", f"_{name}_earlier"
    rows = rows.withColumn(block, F.shiftrightunsigned(key, 64 - block_bits))
    before = lambda window: F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = (rows.groupBy(group, block).agg(F.sum(value).alias(value))
              .select(group, block, before(Window.partitionBy(group).orderBy(block)).alias(earlier)))
    inside = before(Window.partitionBy(group, block).orderBy(key, *ties))
    return (rows.withColumn(name, inside).join(blocks, [group, block])
            .withColumn(name, F.col(name) + F.col(earlier)).drop(block, earlier))
