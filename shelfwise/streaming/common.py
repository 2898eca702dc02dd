"""Workspace layout, change-log tables and trigger helpers shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources import ensure_folder, work_folder
from shelfwise.sources.tables import latest_version, versions


@dataclass(frozen=True)
class Workspace:
    """Folder of one streaming job: ``checkpoints/<query>`` and ``tables/<table>``."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Workspace":
        return cls(work_folder(spark, job))

    def checkpoint(self, query: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{query}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"


def resolve(spark: SparkSession, workspace: str | Workspace | None, job: str) -> Workspace:
    if isinstance(workspace, Workspace):
        return workspace
    return Workspace(workspace) if workspace else Workspace.fresh(spark, job)


#: Micro-batches after which a change log starts anew from a full table.
COMPACT_EVERY = 100


def append_version(batch: DataFrame, batch_id: int, target: str, keys: list[str]) -> None:
    """Append a micro-batch's changed rows to a change log, tagged with the batch id."""
    append_changes(batch.withColumn("version", F.lit(int(batch_id)).cast("bigint")), batch_id, target, keys)


def append_changes(batch: DataFrame, batch_id: int, target: str, keys: list[str]) -> None:
    """Append rows that carry a ``version`` to a change log.

    A retried batch appends identical rows with the same version; readers
    take one row per key, so the retry changes nothing.  Every
    ``COMPACT_EVERY`` batches the current table is written out once, and readers
    start from there.  Older files stay for streams that still follow the log.
    """
    part = int(batch_id) // COMPACT_EVERY
    if part > _newest_table(batch.sparkSession, target)[0]:
        log = _log(batch.sparkSession, target)
        if log is not None:
            _latest(log, keys).write.mode("append").parquet(f"{target}/tables/v={part}")
    batch.write.mode("append").parquet(f"{target}/changes/v={part}")


def _newest_table(spark: SparkSession, target: str) -> tuple[int, list[str]]:
    path = latest_version(spark, f"{target}/tables")
    return (int(path.rsplit("v=", 1)[1]), [path]) if path else (0, [])


def _log(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    """The newest full table of a change log with all changes since; None before the first write."""
    start, paths = _newest_table(spark, target)
    paths += [path for part, path in versions(spark, f"{target}/changes") if part >= start]
    if not paths:
        return None
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(*paths)


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    others = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("_row")).select(*keys, "_row.*")


def read_latest(spark: SparkSession, target: str, keys: list[str], schema=None, before: int | None = None) -> DataFrame:
    """Current table of a change log: the highest-version row per key, of versions under ``before`` if given.

    A hash aggregation with partial combine.  It reads the last full table and at
    most ``COMPACT_EVERY`` batches, however long the log is.
    """
    log = _log(spark, target, schema)
    if log is None:
        if schema is None:
            raise FileNotFoundError(f"nothing was written to {target} yet")
        log = spark.createDataFrame([], schema)
    return _latest(log if before is None else log.where(F.col("version") < before), keys).drop("version")


def stream_changes(spark: SparkSession, target: str, schema) -> DataFrame:
    """Follow a change log as a stream, from its first batch on."""
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .parquet(ensure_folder(spark, f"{target}/changes")))


#: Where streams keep their state: on the executors' disks instead of their heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would otherwise reserve more disk than their state takes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def run(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``.

    By default it processes everything available and stops; with
    ``processing_time`` it keeps running on that trigger.
    """
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    # A stream copies the session's settings when it starts; the session itself gets back its own.
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def finish(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to stop; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
