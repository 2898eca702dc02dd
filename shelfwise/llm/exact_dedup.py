"""Exact deduplication of texts as a stream with keyed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import SCHEMAS, keep
from shelfwise.sources.tables import is_directory, table_path, work_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUPS = "digest string, copies long, last struct<doc_id: long, file: string, row: long>"

#: Where a text lies: its file and its row there.  Unlike an id, no two rows share one.
LOCATOR = {"file": "_metadata.file_path", "row": "_metadata.row_index"}


def _digested(docs: DataFrame, digest_bits: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"), F.sha2(text, digest_bits).alias("digest"),
                        *(F.col(place).alias(name) for name, place in LOCATOR.items())))


def update_digests(spark: SparkSession, documents: str, state: str, digest_bits: int = 256) -> DataFrame:
    """Bring the digest table in the folder ``state`` up to date with the files of ``documents``.

    A stream keeps, for every digest ever seen, the number of its copies and the id and
    locator of the copy with the largest id.  That state lies in RocksDB on the executors'
    disks, is checkpointed in ``state`` and never expires, so a later call reads only new
    files and still finds copies of old texts.  Copies are counted within each task before
    they are sent on, so a text that fills a third of the corpus is no bottleneck.

    Returns one row per digest: digest, copies, last (doc_id, file, row).
    """
    # A session of its own: the choice of state store is not the caller's concern.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    # Many small stores would otherwise reserve more disk than their state takes.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = session.readStream.schema(SCHEMAS["documents"])
    if is_directory(spark, documents):
        stream = reader.parquet(documents)
    else:
        folder, name = documents.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    groups = (_digested(stream, digest_bits).groupBy("digest")
              .agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "file", "row")).alias("last")))
    query = (groups.writeStream.outputMode("update")
             .foreachBatch(lambda changed, batch: changed.write.mode("append").parquet(f"{state}/digests"))
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    # Both values only ever rise, so their maxima are the latest ones, also after a repeated batch.
    return (spark.read.schema(GROUPS).parquet(f"{state}/digests")
            .groupBy("digest").agg(F.max("copies").alias("copies"), F.max("last").alias("last")))


def mark_copies(spark: SparkSession, documents: str, state: str | None = None, digest_bits: int = 256) -> DataFrame:
    """For every document, the copy of its text that stays.

    Texts are equal when all their bytes are.  The digest table proposes the groups.  The
    full texts of each proposed group are then read at their locators and compared, and a
    group whose texts differ after all is divided by text.

    Returns one row per row of the Parquet table ``documents``: doc_id, keep_id (the largest
    doc_id with that text), group_size, kept, text_sha256.  A null text counts as empty.
    Where the largest doc_id occurs twice in a group, one of the two rows stays.  Other
    columns are ignored, and an empty table gives no rows.  ``state`` is the folder of an
    earlier call to continue from; ``digest_bits`` may be 224, 256, 384 or 512.
    """
    digests = update_digests(spark, documents, state or work_folder(spark, "exact-dedup"), digest_bits)
    docs = _digested(spark.read.schema(SCHEMAS["documents"]).parquet(documents), digest_bits)
    members = keep(docs.select("doc_id", "digest", "file", "row").join(digests, "digest"), "exact-dedup-members")

    hits = docs.join(members.where("copies > 1").select("file", "row"), ["file", "row"], "left_semi")
    differing = keep(hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                     .where("low != high").select("digest"), "exact-dedup-collisions")
    if not differing.isEmpty():
        members = _divide_by_text(members, hits.join(differing, "digest"), differing)
    return members.select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        ((F.col("file") == F.col("last.file")) & (F.col("row") == F.col("last.row"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def _divide_by_text(members: DataFrame, rows: DataFrame, differing: DataFrame) -> DataFrame:
    """Replace the groups of ``differing`` digests by groups of equal texts."""
    exact = rows.groupBy("digest", "text").agg(F.count("*").alias("copies"),
                                               F.max(F.struct("doc_id", "file", "row")).alias("last"))
    divided = rows.join(exact, ["digest", "text"]).select(members.columns)
    return members.join(differing, "digest", "left_anti").unionByName(divided)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of identical texts among all documents, with the copy of each that stays."""
    return mark_copies(spark, table_path(tables, "documents"))
