"""Streams equal batch: split inputs, restarts from checkpoints and replayed files."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog, events, inventory, pricing
from shelfwise.plans import clicks as click_jobs
from shelfwise.sources import load
from shelfwise.streaming import catalog as catalog_streams
from shelfwise.streaming import clicks as click_streams
from shelfwise.streaming import common
from shelfwise.streaming import stock as stock_streams
from shelfwise.streaming.common import Workspace

STATIC = ("stock_feed", "title_embeddings", "id_mapping", "image_feed", "product_feed")


def _split(spark, src: str, dst: Path, table: str, parts: int, order: str, replay: bool = False):
    """Copy ``table`` into ``dst`` as a directory of ``parts`` files in ``order``; optionally replay one."""
    df = load(spark, src, table)
    out = dst / f"{table}.parquet"
    (df.repartitionByRange(parts, order).sortWithinPartitions(order)
       .write.mode("overwrite").parquet(str(out)))
    # Parts land one after another, in key order, as a landing folder fills up.
    files = sorted(out.glob("part-*.parquet"))
    for n, f in enumerate(files):
        os.utime(f, (1_700_000_000 + 10 * n, 1_700_000_000 + 10 * n))
    if replay:
        copy = out / ("part-99999-replayed" + files[0].name[10:])
        shutil.copy(files[0], copy)
        os.utime(copy, (1_700_000_000 + 10 * len(files), 1_700_000_000 + 10 * len(files)))
    return out


@pytest.fixture()
def split_tables(spark, sf001, tmp_path):
    for t in STATIC:
        shutil.copy(Path(sf001) / f"{t}.parquet", tmp_path / f"{t}.parquet")
    return tmp_path


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and v is not None:
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def test_catalog_stream_equals_batch_across_restart(spark, sf001, split_tables, tmp_path):
    _split(spark, sf001, split_tables, "feed_changes", 4, "seq", replay=True)
    ws = Workspace(str(tmp_path / "ws"))
    # First run sees two files per batch, then stops; the second resumes from the checkpoint.
    q = catalog_streams.start_catalog_merge(spark, str(split_tables), ws, max_files_per_trigger=2)
    q.awaitTermination()
    again = catalog_streams.maintain_serving_catalog(spark, str(split_tables), ws, max_files_per_trigger=1)
    batch = catalog.serving_catalog(load(spark, sf001, "feed_changes"), load(spark, sf001, "title_embeddings"))
    cols = [c for c in catalog.SERVING_COLUMNS if c != "vec"]
    _close(_sorted(again, cols), _sorted(batch, cols))
    assert again.count() == batch.count()


def test_live_funnel_counts_equal_batch(spark, sf001, split_tables, tmp_path):
    _split(spark, sf001, split_tables, "click_log", 5, "event_seq", replay=True)
    ws = Workspace(str(tmp_path / "ws"))
    first = click_streams.live_funnel_counts(spark, str(split_tables), ws, max_files_per_trigger=2)
    live = click_streams.live_funnel_counts(spark, str(split_tables), ws, max_files_per_trigger=2)
    batch = click_jobs.funnel_counts(spark, sf001)
    cols = ["product_id", "total_views", "purchase", "cart"]
    assert _sorted(live, cols) == _sorted(batch, cols) == _sorted(first, cols)


def test_exact_dedupe_needs_no_arrival_order(spark, sf001, split_tables, tmp_path):
    out = _split(spark, sf001, split_tables, "click_log", 5, "event_seq", replay=True)
    files = sorted(out.glob("part-*.parquet"))
    for n, f in enumerate(reversed(files)):
        os.utime(f, (1_700_000_000 + 10 * n, 1_700_000_000 + 10 * n))
    ws = Workspace(str(tmp_path / "ws"))
    live = click_streams.live_funnel_counts(spark, str(split_tables), ws, max_files_per_trigger=2, delay=None)
    cols = ["product_id", "total_views", "purchase", "cart"]
    assert _sorted(live, cols) == _sorted(click_jobs.funnel_counts(spark, sf001), cols)


def test_live_sales_features_equal_batch(spark, sf001, split_tables, tmp_path):
    _split(spark, sf001, split_tables, "click_log", 4, "event_seq")
    live = click_streams.live_sales_features(spark, str(split_tables), str(tmp_path / "ws"), max_files_per_trigger=1)
    clicks = events.dedupe_clicks(load(spark, sf001, "click_log"))
    batch = pricing.sales_features(clicks)
    cols = list(pricing.SALES_COLUMNS)
    _close(_sorted(live, cols), _sorted(batch, cols))


def test_track_stock_equals_batch(spark, sf001, split_tables, tmp_path):
    _split(spark, sf001, split_tables, "click_log", 4, "event_seq", replay=True)
    live = stock_streams.track_stock(spark, str(split_tables), str(tmp_path / "ws"), max_files_per_trigger=1)
    bought = inventory.purchases(events.dedupe_clicks(load(spark, sf001, "click_log")))
    batch = inventory.final_stock(bought, load(spark, sf001, "stock_feed"))
    assert _sorted(live, ["id", "count", "atp"]) == _sorted(batch, ["id", "count", "atp"])
    known = {r.id for r in load(spark, sf001, "stock_feed").collect()}
    rejected = stock_streams.read_rejects(spark, Workspace(str(tmp_path / "ws")))
    assert _sorted(rejected, ["event_seq"]) == sorted(
        ((r.event_seq,) for r in bought.collect() if r.product_id not in known), key=repr)


def test_change_log_reads_the_last_table_and_what_follows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 3)
    target, current = str(tmp_path / "log"), {}
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7, 9]:  # 3 and 6 are retried, 8 never came
        rows = {f"k{batch % 4}": batch, f"only {batch}": batch, None: batch}
        current |= rows
        common.append_version(spark.createDataFrame(list(rows.items()), "k string, v int").coalesce(1), batch, target, ["k"])
        assert {r.k: r.v for r in common.read_latest(spark, target, ["k"]).collect()} == current
    read = common.read_latest(spark, target, ["k"]).inputFiles()
    assert len([f for f in read if "/changes/" in f]) == 1
    before = common.read_latest(spark, target, ["k"], before=9).collect()
    assert "only 9" not in {r.k for r in before} and "only 7" in {r.k for r in before}


def test_request_stream_to_stock_equals_batch(spark, sf001, split_tables, tmp_path):
    _split(spark, sf001, split_tables, "push_requests", 3, "request_id")
    ws = Workspace(str(tmp_path / "ws"))
    live = stock_streams.stream_purchases_to_stock(spark, str(split_tables), ws, max_files_per_trigger=1)
    from shelfwise.operators import envelopes
    bought = inventory.purchases(envelopes.click_messages(load(spark, sf001, "push_requests")))
    batch = inventory.final_stock(bought, load(spark, sf001, "stock_feed"))
    assert _sorted(live, ["id", "count", "atp"]) == _sorted(batch, ["id", "count", "atp"])
    ingested = spark.read.parquet(ws.table("clicks"))
    assert ingested.count() == envelopes.click_messages(load(spark, sf001, "push_requests")).count()
    assert ingested.groupBy("request_id", "pos").count().where(F.col("count") > 1).count() == 0


def test_generic_change_scan_reads_every_change_once(spark, sf001, split_tables, tmp_path):
    from shelfwise.schemas import FEED_CHANGES
    from shelfwise.sources import read_changes

    out = _split(spark, sf001, split_tables, "feed_changes", 3, "seq")
    stream = read_changes(spark, str(out), FEED_CHANGES, max_files_per_trigger=1)
    sink = str(tmp_path / "copy")
    q = (stream.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(sink).count() == load(spark, sf001, "feed_changes").count()
