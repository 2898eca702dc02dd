"""The index that follows the catalog: restarts, replays, removed terms, and searches without the change log."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import search
from shelfwise.schemas import TABLES
from shelfwise.sources import load, read_buckets, upsert_buckets
from shelfwise.sources.tables import versions
from shelfwise.streaming.search_index import maintain_search_index, open_search_index, search_saved_index


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_index_resumes_and_answers_searches(spark, sf001, tmp_path):
    changes, work = load(spark, sf001, "feed_changes"), str(tmp_path / "work")
    tables = tmp_path / "tables"
    middle = changes.approxQuantile("seq", [0.5], 0)[0]
    # The second half comes with changes that were there before.
    for part in ("seq < {0}", "seq >= {0} OR seq % 7 = 0"):
        half = changes.where(part.format(middle)).coalesce(1)
        half.write.mode("append").parquet(str(tables / "feed_changes.parquet"))
        index = maintain_search_index(spark, str(tables), work)
    assert rows(index) == rows(maintain_search_index(spark, sf001))
    requests = load(spark, sf001, "search_requests").where("mode = 'text' AND text IS NOT NULL")
    found = {(r.query_id, r.id): r.irscore for r in search_saved_index(spark, work, requests).collect()}
    assert found == pytest.approx({(r.query_id, r.id): r.irscore for r in search.text_search(spark, sf001).collect()})
    assert open_search_index(spark, work)[0].count() == changes.select("id").distinct().count()
    # The state of the merge lies in RocksDB.
    assert list(Path(work).glob("checkpoints/catalog_merge/state/0/0/*.changelog")) or list(
        Path(work).glob("checkpoints/catalog_merge/state/0/0/*.zip"))


def test_terms_that_a_product_no_longer_holds_disappear(spark, tmp_path):
    """Made up: one product gets a new title, then loses it; an older change arrives last."""
    def arrive(seq, title):
        doc = '{"id": "1", "productDisplayName": %s}' % title
        change = spark.createDataFrame([(seq, "descriptions", "1", None, doc)], TABLES["feed_changes"])
        change.write.mode("append").parquet(str(tmp_path / "feed_changes.parquet"))
        return rows(maintain_search_index(spark, str(tmp_path), str(tmp_path / "work")))

    assert arrive(1, '"red Red hat"') == [("1", "title", "hat", 1, 3), ("1", "title", "red", 2, 3)]
    assert arrive(3, '"blue hat"') == [("1", "title", "blue", 1, 2), ("1", "title", "hat", 1, 2)]
    assert arrive(2, '"green hat"') == [("1", "title", "blue", 1, 2), ("1", "title", "hat", 1, 2)]
    assert arrive(4, "null") == []


def test_only_changed_buckets_are_written(spark, tmp_path):
    target = str(tmp_path / "table")
    table = spark.range(1000).select(F.col("id").cast("string"), F.lit("old").alias("text"), F.lit(1).alias("version"))
    upsert_buckets(table, target, "version")
    changed = table.where("id IN ('5', '77')").withColumns({"text": F.lit("new"), "version": F.lit(2)})
    upsert_buckets(changed, target, "version")
    upsert_buckets(table.where("id = '5'"), target, "version")
    upsert_buckets(table.limit(0), target, "version")
    found = {r.id: r.text for r in read_buckets(spark, target, table.schema).collect()}
    assert found == {str(i): "new" if i in (5, 77) else "old" for i in range(1000)}
    written = [len(list(path.glob("bucket=*"))) for path in (tmp_path / "table" / "data").iterdir()]
    assert sorted(written) == [1, 2, 64] or sorted(written) == [1, 1, 64]
    assert len(versions(spark, f"{target}/places")) == 3
