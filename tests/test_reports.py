"""Baskets, the price model's errors and encoded titles against plain computations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import baskets, embedding
from shelfwise.operators.pricing import MODEL_FEATURES, summarize_sales
from shelfwise.plans import carts, reports, search
from shelfwise.plans.catalog import serving
from shelfwise.sources import load


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    return str(data_root / request.param)


def count_pairs(purchases, k=10):
    held = defaultdict(set)
    for cart, item in purchases:
        held[cart].add(item)
    sizes = Counter(item for items in held.values() for item in items)
    pairs = Counter(pair for items in held.values() for pair in permutations(items, 2))
    lists = defaultdict(list)
    for (item, other), n in pairs.items():
        lists[item].append((-n, other))
    return {(item, rank + 1, other, -n, -n / sizes[item])
            for item, others in lists.items() for rank, (n, other) in enumerate(sorted(others)[:k])}


def test_bought_together(spark, folder):
    purchases = [(r.cart_id, r.id) for r in carts.checkout_events(spark, folder).collect()]
    assert set(map(tuple, reports.bought_together(spark, folder).collect())) == count_pairs(purchases)


def test_large_baskets_are_paired_in_parts(spark):
    rows = [(f"c{c}", f"p{i:03}") for c, step in ((0, 1), (1, 2), (2, 3), (3, 50)) for i in range(0, 200, step)]
    rows += [("c1", "only here"), ("c4", "alone"), ("c0", "p000")]
    table = spark.createDataFrame(rows, "cart_id string, id string")
    assert set(map(tuple, baskets.bought_together(table, part=30).collect())) == count_pairs(rows)


def test_backtest_equals_separate_fits(spark, folder):
    periods = load(spark, folder, "sales_periods").withColumn("week", F.date_trunc("week", "day").cast("date"))
    weeks = defaultdict(list)
    for r in summarize_sales(periods, ("id", "week")).collect():
        weeks[r.week].append([1.0, *(r[c] for c in MODEL_FEATURES), r.label])
    found = {r.week: r for r in reports.backtest_price_model(spark, folder).collect()}
    assert sorted(found) == sorted(weeks)[1:]
    for week, r in found.items():
        past = np.array([x for w, rows in weeks.items() if w < week for x in rows])
        now = np.array(weeks[week])
        assert r.products == len(now)
        assert r.baseline_rmse == pytest.approx(np.sqrt(np.mean((past[:, -1].mean() - now[:, -1]) ** 2)))
        fit, _, rank, _ = np.linalg.lstsq(past[:, :-1], past[:, -1], rcond=None)
        if rank == past.shape[1] - 1:
            assert r.rmse == pytest.approx(np.sqrt(np.mean((now[:, :-1] @ fit - now[:, -1]) ** 2)), rel=1e-5)


def test_every_title_gets_a_vector(spark, folder):
    products = {r.id: r for r in serving(spark, folder).collect()}
    found = search.complete_title_vectors(spark, folder).collect()
    assert {r.id for r in found} == {i for i, r in products.items() if r.title is not None}
    assert len({r.id for r in found}) == len(found)
    for r in found:
        stored = products[r.id].vec
        if stored and any(stored):
            assert (r.origin, r.vec) == ("stored", stored)
        else:
            assert r.origin == "encoded" and len(r.vec) == 384 and np.linalg.norm(r.vec) == pytest.approx(1, abs=1e-3)


def test_encoded_titles_lie_among_their_own_kind(spark, sf001):
    """A fifth of the products lose their vector; what they get is closest to products of their type."""
    lost = F.when(F.xxhash64("title") % 5 != 0, F.col("vec"))
    rows = [r for r in embedding.complete_vectors(serving(spark, sf001).withColumn("vec", lost)).collect()
            if r.origin and r.articleType]
    stored = [r for r in rows if r.origin == "stored"]
    matrix, types = np.array([r.vec for r in stored]), np.array([r.articleType for r in stored])
    closer = []
    by_title = {}
    for r in rows:
        if r.origin == "encoded" and (types == r.articleType).any():
            cosine = matrix @ np.array(r.vec) / np.linalg.norm(matrix, axis=1)
            closer.append(cosine[types == r.articleType].mean() - cosine[types != r.articleType].mean())
            assert by_title.setdefault(r.title, r.vec) == r.vec
    assert len(closer) > 10 and np.mean(closer) > 0.1


def test_suggestions_count_each_visitor_once(spark, sf001, tmp_path):
    """The search log arrives in two parts, one of them twice; the result is that of all searches at once."""
    searches, phrases = load(spark, sf001, "search_log"), load(spark, sf001, "suggestion_log")
    target = str(tmp_path / "suggestions")
    for part in (0, 1, 1):
        folder = tmp_path / str(part)
        searches.where(F.col("search_id") % 2 == part).write.mode("ignore").parquet(f"{folder}/search_log.parquet")
        phrases.write.mode("ignore").parquet(f"{folder}/suggestion_log.parquet")
        found = search.refresh_suggestions(spark, str(folder), target)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, search.refresh_suggestions(spark, sf001).collect()))
    offered = {r.suggestion for r in search.autocomplete(spark, sf001, suggestions=target).collect()}
    assert offered and offered <= {r["query"] for r in found.collect()}
