"""Restarts with work left, arrival in any order, empty inputs, shared folders, search recall and log upkeep."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import events, inventory, pricing, search
from shelfwise.plans import changes, inventory as stock_jobs
from shelfwise.plans import catalog as catalog_jobs
from shelfwise.plans import clicks as click_jobs
from shelfwise.plans import pricing as pricing_jobs
from shelfwise.plans.nightly import nightly_catalog_refresh
from shelfwise.schemas import TABLES
from shelfwise.sources import load
from shelfwise.sources.tables import shared_folder
from shelfwise.streaming import clicks as click_streams
from shelfwise.streaming import freshness
from shelfwise.streaming import stock as stock_streams


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture
def landing(spark, sf001, tmp_path):
    """A tables folder whose click log fills up newest first, in two halves."""
    shutil.copy(Path(sf001) / "stock_feed.parquet", tmp_path / "stock_feed.parquet")
    clicks = load(spark, sf001, "click_log")
    middle = clicks.approxQuantile("event_seq", [0.5], 0)[0]

    def land(half):
        part = clicks.where(F.col("event_seq") >= middle if half == 0 else F.col("event_seq") <= middle + 20)
        part.repartition(2).write.mode("append").parquet(str(tmp_path / "click_log.parquet"))
        return str(tmp_path)

    return land


@pytest.mark.parametrize("job", ["funnel", "sales", "stock"])
def test_live_jobs_resume_and_count_clicks_in_any_order(spark, sf001, landing, tmp_path, job):
    clicks = events.dedupe_clicks(load(spark, sf001, "click_log"))
    live, batch = {
        "funnel": (click_streams.live_funnel_counts, lambda: click_jobs.funnel_counts(spark, sf001)),
        "sales": (click_streams.live_sales_features, lambda: pricing.sales_features(clicks)),
        "stock": (stock_streams.track_stock,
                  lambda: inventory.final_stock(inventory.purchases(clicks), load(spark, sf001, "stock_feed"))),
    }[job]
    workspace = str(tmp_path / "work")
    first = rounded(live(spark, landing(0), workspace, max_files_per_trigger=1))
    second = live(spark, landing(1), workspace, max_files_per_trigger=1)
    expected = batch()
    assert rounded(second.select(expected.columns)) == rounded(expected) != first


@pytest.fixture
def nothing(spark, tmp_path):
    """A tables folder without any rows."""
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [
    stock_jobs.match_stock, stock_jobs.stock_ledger, stock_jobs.publish_stock_updates, stock_jobs.checkout_stock_update,
    stock_jobs.route_push_requests, stock_jobs.quarantine_push_requests, catalog_jobs.decode_feed_changes,
    changes.compact_feed_changes, changes.checkout_clicks])
def test_jobs_without_input_give_no_rows(spark, nothing, job):
    assert job(spark, nothing).count() == 0


@pytest.mark.parametrize("job", [pricing_jobs.train_price_model, pricing_jobs.product_prices, nightly_catalog_refresh])
def test_pricing_without_sales_gives_no_rows(spark, nothing, job):
    assert job(spark, nothing).count() == 0


def test_sources_without_rows_are_counted_as_empty(spark, nothing):
    exact, approximate = (job(spark, nothing).collect() for job in (catalog_jobs.feed_counts,
                                                                    catalog_jobs.feed_counts_approx))
    assert sorted(exact) == [(source, 0, 0) for source in (
        "catalog", "image_feed", "prices", "product_feed", "scores", "stock_feed", "title_embeddings")]
    assert len(approximate) == 6 and all((r.rows, r.distinct_estimate) == (0, 0.0) for r in approximate)


def test_topics_stay_as_given(spark, tmp_path):
    """Made up: request bodies with an empty topic and one that looks like a path."""
    topics = ["", "a/b=c", "7", "clicks"]
    bodies = [(i, None, f'{{"topic": "{t}", "message": {{"product_id": 1}}}}') for i, t in enumerate(topics)]
    spark.createDataFrame(bodies, TABLES["push_requests"]).write.parquet(str(tmp_path / "push_requests.parquet"))
    routed = stock_jobs.route_push_requests(spark, str(tmp_path))
    assert {r.request_id: r.topic for r in routed.collect()} == dict(enumerate(topics))


CASE = """
from pyspark.sql import SparkSession
from shelfwise.sources.tables import work_folder
import sys
builder = SparkSession.builder.master(sys.argv[1]).config("spark.ui.enabled", "false")
if sys.argv[2] == "setting":
    builder = builder.config("spark.checkpoint.dir", sys.argv[3])
spark = builder.getOrCreate()
if sys.argv[2] == "context":
    spark.sparkContext.setCheckpointDir(sys.argv[3])
print("FOLDER", work_folder(spark, "job"))
"""


@pytest.mark.parametrize("master, source", [("local[1]", "setting"), ("local[1]", "context"), ("local[1]", "none")])
def test_work_folder(tmp_path, master, source):
    """The shared folder comes from the context or the setting; without one, a local master gets a private one."""
    (tmp_path / "conf").mkdir()
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": str(Path(__file__).resolve().parents[1]),
                        "SPARK_LOCAL_IP": "127.0.0.1", "SPARK_SCALA_VERSION": "2.13"}
    shared = tmp_path / "shared"
    said = subprocess.run([sys.executable, "-c", CASE, master, source, str(shared)], env=env, capture_output=True, text=True)
    assert (str(shared) in said.stdout.split("FOLDER ")[1]) == (source != "none")


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_no_private_work_folder_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkout_clicks_are_appended_once(spark, sf001, tmp_path):
    target = str(tmp_path / "appended")
    log = changes.checkout_clicks(spark, sf001, target)
    clicks, new = load(spark, sf001, "click_log"), log.where("checkout_seq is not null")
    assert rows(log.where("checkout_seq is null").select(clicks.columns)) == rows(clicks)
    from shelfwise.plans import carts
    wanted = carts.checkout_events(spark, sf001)
    assert rows(new.select("checkout_seq", "product_id", "price", "count")) == rows(
        wanted.select("checkout_seq", "id", "price", "count"))
    assert new.join(clicks, "event_seq", "left_semi").isEmpty()
    assert new.select("event_seq").distinct().count() == new.count() > 0
    before = {r.product_id: r.purchase for r in events.funnel_counts(events.dedupe_clicks(clicks)).collect()}
    after = {r.product_id: r.purchase for r in events.funnel_counts(
        events.dedupe_clicks(log.select(clicks.columns))).collect()}
    assert sum(after.values()) == sum(before.values()) + new.count()
    assert changes.checkout_clicks(spark, sf001, target).count() == log.count()
    # Clicks that are delivered later continue the log's own numbers.
    assert new.agg(F.max("event_seq")).first()[0] < 0


def test_compacting_changes_keeps_the_catalog(spark, sf001, tmp_path):
    compact = changes.compact_feed_changes(spark, sf001)
    compact.select(load(spark, sf001, "feed_changes").columns).write.parquet(str(tmp_path / "feed_changes.parquet"))
    assert rows(changes.compact_feed_changes(spark, str(tmp_path))) == rows(compact)
    from shelfwise.operators import catalog
    same = [catalog.catalog_rows(catalog.catalog_state(load(spark, t, "feed_changes"))) for t in (sf001, str(tmp_path))]
    assert rows(same[0]) == rows(same[1])


def test_freshness_is_reported_after_each_batch_and_resumes(spark, sf001, tmp_path):
    log = load(spark, sf001, "feed_changes")
    for half in (0, 1):
        log.where(F.col("seq") % 2 == half).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_changes.parquet"))
        result = freshness.catalog_freshness(spark, str(tmp_path), str(tmp_path / "work"))
    assert rows(result) == rows(freshness.catalog_freshness(spark, sf001))
    lags = spark.read.parquet(str(tmp_path / "work" / "tables" / "lags"))
    assert lags.select("version").distinct().count() == 2
    assert lags.where("lag_seconds < 0").isEmpty()
