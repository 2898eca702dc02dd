"""Content-addressed archive of web records.

An archive folder holds two tables.  ``payloads`` stores each distinct payload once,
under its SHA-256 digest.  ``headers`` stores the exact header block of every record with
the digest of its payload.  Joining the two gives back the original records.
"""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import load
from shelfwise.sources.tables import work_folder

HEADERS = "record_id string, page_id long, digest binary, header string"
PAYLOADS = "digest binary, payload binary"
#: The profile of revisit records whose payload equals that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32 (RFC 4648), as WARC headers write it.

    Five hexadecimal digits make four base-32 digits; ``conv`` writes those as 0-9, A-V.
    """
    sha1 = F.sha1(payload)
    quads = (F.lpad(F.conv(F.substring(sha1, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5))
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str) -> Column:
    """Value of a header field, null where the record has none."""
    return F.nullif(F.regexp_extract("header", rf"\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, captured_at: datetime | None = None) -> None:
    """Archive one record per row of ``pages`` (page_id, url, html) in ``folder``.

    All records are dated ``captured_at``, by default now; a time without a zone is taken as UTC.  Their ids
    differ from those of every other archive, so archives can be merged.

    Of rows with equal payloads, that with the largest page_id becomes a response record
    and the others revisit it.  Payloads under ``least_bytes`` are all responses.  A null
    html is an empty payload, a null url an empty address.  If the largest page_id occurs
    twice with one payload, one of the two rows is the response.  Line ends in an address
    are percent-encoded.  Other columns are ignored, and no rows give an empty archive.
    """
    spark, archive = pages.sparkSession, uuid4().hex
    moment = captured_at or datetime.now(timezone.utc)
    date = (moment.astimezone(timezone.utc) if moment.tzinfo else moment).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")),
                                             F.lit("\n"), F.lit("%0A")).alias("url"), payload.alias("payload"))
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    rows.select(digest, "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")

    # Row numbers differ between runs of a plan, so the rows that use them are written first.
    rows.select("page_id", "url", digest, F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload"))
                .alias("sha1"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # The digits 3 and 8 mark a UUID made from an MD5 digest.
    uuid = lambda row: F.regexp_replace(F.md5(F.concat(F.lit(archive), row.cast("string")).cast("binary")),
                                        "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>")
    last = rows.groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("last"))
    rows = rows.join(last, "digest").withColumns({
        "revisits": (F.col("row") != F.col("last.row")) & (F.col("bytes") >= least_bytes),
        "record_id": uuid(F.col("row"))})
    end = F.lit("\r\n")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisits"), F.lit("revisit")).otherwise(F.lit("response")), end,
        F.lit("WARC-Record-ID: "), F.col("record_id"), end, F.lit(f"WARC-Date: {date}"), end,
        F.lit("WARC-Target-URI: "), F.col("url"), end,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1"), end,
        F.when(F.col("revisits"), F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}"), end,
                                           F.lit("WARC-Refers-To: "), uuid(F.col("last.row")), end,
                                           F.lit("WARC-Refers-To-Page: "),
                                           F.coalesce(F.col("last.page_id").cast("string"), F.lit("")), end))
        .otherwise(F.lit("")),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.when(F.col("revisits"), F.lit(0)).otherwise(F.col("bytes")).cast("string"), F.lit("\r\n\r\n"))
    rows.select("record_id", "page_id", "digest", header.alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records, one row each.

    ``record`` holds the bytes of the record as a WARC file has them: header, content and
    end.  ``payload`` is the full payload, also of revisits.  ``intact`` tells whether the
    stored bytes still have their digest.  Columns that a reader doesn't select are not read
    or moved: lengths and digests are computed beside the stored payloads, before the join.
    """
    stored = (spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads")
              .withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                            "payload_digest": base32_sha1(F.col("payload")),
                            "intact": F.unhex(F.sha2("payload", 256)) == F.col("digest")}))
    content = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (spark.read.schema(HEADERS).parquet(f"{folder}/headers").join(stored, "digest")
            .withColumns({"record_type": _field("WARC-Type"), "refers_to": _field("WARC-Refers-To-Page").cast("long")})
            .withColumn("record", F.concat(F.col("header").cast("binary"), content, F.lit(b"\r\n\r\n"))))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archive back, and list what each record holds."""
    folder = work_folder(spark, "warc")
    write_archive(load(spark, tables, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                              "intact")
