"""Structured Streaming jobs: catalog merges, click ingest, live aggregates and stock tracking.

Every job runs from a checkpoint in its workspace folder, so a stopped job
resumes where it left off.  Keyed results are kept as a *change log*: each
micro-batch appends the rows it changed with a ``version`` (its batch id),
and the current table is the latest row per key.
"""
