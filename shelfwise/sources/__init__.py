"""Scans, change streams and sinks."""

from shelfwise.sources.tables import (
    ensure_folder,
    is_directory,
    latest_version,
    load,
    read_changes,
    read_table,
    stream_table,
    table_path,
    work_folder,
)
from shelfwise.sources.buckets import read_buckets, upsert_buckets
from shelfwise.sources.sinks import next_version, read_snapshot, write_keyed, write_rejects, write_snapshot

__all__ = [
    "ensure_folder",
    "is_directory",
    "latest_version",
    "load",
    "read_changes",
    "read_table",
    "stream_table",
    "table_path",
    "work_folder",
    "next_version",
    "read_buckets",
    "read_snapshot",
    "upsert_buckets",
    "write_keyed",
    "write_rejects",
    "write_snapshot",
]
