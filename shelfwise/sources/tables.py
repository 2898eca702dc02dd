"""Batch and streaming scans of the input tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files).  Every read passes the declared
schema from :mod:`shelfwise.schemas`, so Parquet column pruning and filter
pushdown apply and no job infers types.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, schema: T.StructType | None = None,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Batch scan of one collection with an optional declared schema."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of a named input table with its declared schema."""
    return read_table(spark, table_path(folder, name), TABLES[name])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_changes(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Streaming scan of a change stream (full row image per change) with a declared schema.

    ``fmt`` and ``options`` pass through to the streaming source (a file format
    here; a message-bus source takes its connection options the same way).
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) if it does not exist yet; returns it."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)
    return path


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a named input table.

    A table stored as a directory is streamed file by file; a table stored as
    one file is streamed from its folder with a file-name filter, since a file
    source needs a directory.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables.

    That is the SparkContext's checkpoint folder if one is set, else the one that
    ``spark.checkpoint.dir`` names.  A private temporary folder serves a local
    master only, where all tasks run in this process; on a cluster the job stops.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="shelfwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` in the shared folder."""
    return f"{shared_folder(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Number and path of each ``v=<n>`` folder under ``folder``, complete or not, newest first."""
    p, fs = _hadoop_path(spark, folder)
    paths = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []
    return sorted(((int(path.getName()[2:]), path.toString()) for path in paths if path.getName().startswith("v=")),
                  reverse=True)


def latest_version(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the highest committed ``v=<n>`` version under ``folder``, if any.

    A version counts as committed once its ``marker`` entry exists.
    """
    for _, path in versions(spark, folder):
        done, fs = _hadoop_path(spark, f"{path}/{marker}")
        if fs.exists(done):
            return path
    return None
