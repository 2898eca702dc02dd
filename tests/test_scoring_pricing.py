"""Worked examples of scoring and pricing, on rows built here."""

from __future__ import annotations

import math

import pytest

from shelfwise.operators import events, pricing, scoring
from shelfwise.schemas import CLICK_LOG


def _clicks(spark, spec):
    """spec: product -> list of event types; one row per event."""
    rows, seq = [], 0
    for pid, types in spec.items():
        for t in types:
            rows.append((seq, None, "2026-03-01 00:00:00 UTC", t, pid, 1.0, "s", 1))
            seq += 1
    return spark.createDataFrame(rows, CLICK_LOG)


FUNNEL = {
    "1": ["view"] * 5 + ["cart"] * 3 + ["purchase"] * 2,
    "2": ["view"] * 16 + ["cart"] * 4,
    "3": ["view"] * 7 + ["cart"] + ["purchase"] * 2,
    "4": ["signup"],
}


def test_scores_match_closed_form(spark):
    counts = events.funnel_counts(_clicks(spark, FUNNEL))
    priors = scoring.funnel_priors(counts)
    got = {r["product_id"]: r for r in scoring.score_products(priors).collect()}
    # Priors are Beta(1, 9) and Beta(2, 8).
    assert got["1"]["purchase_alpha"] == pytest.approx(1.0) and got["1"]["purchase_beta"] == pytest.approx(9.0)
    assert got["1"]["cart_alpha"] == pytest.approx(2.0) and got["1"]["cart_beta"] == pytest.approx(8.0)
    expected = {"1": 70.7006, "2": 21.9191, "3": 70.7006, "4": 59.7943}
    for pid, score in expected.items():
        assert got[pid]["score"] == pytest.approx(score, abs=1e-4)
    assert got["1"]["purchase_pct"] == pytest.approx(0.15) and got["1"]["cart_pct"] == pytest.approx(0.2)


def test_cart_corrected_scores(spark):
    counts = events.funnel_counts(_clicks(spark, FUNNEL))
    got = {r["product_id"]: r["score"] for r in
           scoring.score_products(scoring.funnel_priors(counts, cart_numerator="cart")).collect()}
    for pid, score in {"1": 74.7767, "2": 35.3210, "3": 65.8024, "4": 59.7943}.items():
        assert got[pid] == pytest.approx(score, abs=1e-4)


def test_mapping_keeps_mapped_products_only(spark):
    clicks = _clicks(spark, FUNNEL)
    mapping = spark.createDataFrame([(p, p) for p in ("1", "2", "3", "5")], "product_id string, product_uid string")
    got = {r["product_uid"]: r["score"] for r in scoring.product_scores(clicks, mapping).collect()}
    assert set(got) == {"1", "2", "3", "5"}
    assert got["5"] is None and got["1"] == pytest.approx(70.7006, abs=1e-4)


def test_degenerate_priors_give_null_scores(spark):
    clicks = _clicks(spark, {"1": ["view", "view"], "2": ["cart"]})
    got = scoring.score_products(scoring.funnel_priors(events.funnel_counts(clicks))).collect()
    assert all(r["score"] is None for r in got)


def test_funnel_counts_exact_types_and_copies(spark):
    # Clicks made up for the test: a redelivered copy, mis-cased and padded types, null ids.
    rows = [(1, None, "t", "view", "a", 1.0, "s", 1), (1, None, "t", "view", "a", 1.0, "s", 1),
            (2, None, "t", "View", "a", 1.0, "s", 1), (3, None, "t", "purchase ", "a", 1.0, "s", 1),
            (4, None, "t", None, None, 1.0, "s", 1), (5, None, "t", "cart", None, 1.0, "s", 1)]
    clicks = events.dedupe_clicks(spark.createDataFrame(rows, CLICK_LOG))
    got = {r["product_id"]: (r["total_views"], r["purchase"], r["cart"])
           for r in events.funnel_counts(clicks).collect()}
    assert got == {"a": (1, 0, 0), None: (1, 0, 1)}


def _periods(spark, rows):
    schema = ("id string, day date, total_sales double, avg_price double, max_price double, min_price double, "
              "old_avg_price double, old_sales double, price_ratio double")
    import datetime
    out = [(i, datetime.date(2026, 3, 1 + n), ts, ap, ap, ap, oap, os_, 0.8)
           for n, (i, ts, os_, ap, oap) in enumerate(rows)]
    return spark.createDataFrame(out, schema)


def test_summary_and_elasticity(spark):
    periods = _periods(spark, [("a", 10.0, None, 100.0, None), ("a", 20.0, 10.0, 60.0, 100.0),
                               ("b", 5.0, None, 50.0, None), ("c", 20.0, 10.0, 50.0, 50.0),
                               ("d", 20.0, 10.0, 51.0, 50.0), ("e", None, None, 50.0, 50.0)])
    summary = pricing.summarize_sales(periods)
    s = {r["id"]: r for r in summary.collect()}
    assert (s["a"]["total_sales"], s["a"]["old_sales"], s["a"]["avg_price"], s["a"]["old_avg_price"]) == \
        (30.0, 10.0, 80.0, 100.0)
    assert (s["b"]["old_sales"], s["b"]["old_avg_price"]) == (0.0, 0.0)
    e = {r["id"]: r["price_elasticity"] for r in pricing.price_elasticity(summary).collect()}
    assert e["a"] == pytest.approx(-4.2857, abs=1e-4)
    assert e["b"] == pytest.approx(1.0204, abs=1e-4)
    assert e["c"] == pytest.approx(-33.3333, abs=1e-4)
    assert e["d"] is None and e["e"] is None


def test_repeated_periods_count_once(spark):
    periods = _periods(spark, [("a", 10.0, None, 100.0, None)])
    doubled = periods.unionByName(periods)
    assert pricing.summarize_sales(doubled).first()["total_sales"] == 10.0


def test_discounts_follow_double_ceil(spark):
    prices = spark.createDataFrame([("w", 0.9, 0.0), ("x", 0.85, 0.0), ("y", 0.7, 0.0), ("z", 1.05, 0.0),
                                    ("n", None, 0.0)], "id string, pred_price double, price_elasticity double")
    got = {r["id"]: (r["rank"], r["discount"]) for r in pricing.top_discounts(prices).collect()}
    assert got == {"y": (1, 31), "x": (2, 16), "w": (3, 10), "z": (4, -5)}


def test_price_model_round_trip(spark, tmp_path):
    from pyspark.ml import PipelineModel

    rows = [(f"p{i}", float(i), float(i % 3), 10.0 + i, 12.0 + i, 8.0 + i, 9.0 + (i % 5), 0.5 + 0.01 * i)
            for i in range(30)]
    summary = spark.createDataFrame(rows, "id string, total_sales double, old_sales double, avg_price double, "
                                          "max_price double, min_price double, old_avg_price double, label double")
    model = pricing.train_price_model(summary)
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    a = {r["id"]: r["pred_price"] for r in pricing.predict_price(summary, model).collect()}
    b = {r["id"]: r["pred_price"] for r in pricing.predict_price(summary, PipelineModel.load(path)).collect()}
    assert a == b
    fitted = [a[f"p{i}"] for i in range(30)]
    assert sum(fitted) / 30 == pytest.approx(sum(r[-1] for r in rows) / 30, abs=1e-9)


def test_sales_features_previous_day(spark):
    rows = [(1, None, "2026-03-01 10:00:00 UTC", "purchase", "a", 10.0, "s", 2),
            (2, None, "2026-03-01 11:00:00 UTC", "view", "a", 20.0, "s", 1),
            (3, None, "2026-03-03 23:59:59 UTC", "purchase", "a", 30.0, "s", None),
            (4, None, "2026-03-03T01:00:00Z", "purchase", "a", 99.0, "s", 1),
            (5, None, "2026-03-02 00:00:00 UTC", "view", None, 5.0, "s", 1)]
    got = pricing.sales_features(spark.createDataFrame(rows, CLICK_LOG)).orderBy("day").collect()
    assert [(r["total_sales"], r["avg_price"], r["old_sales"], r["old_avg_price"]) for r in got] == \
        [(2.0, 15.0, None, None), (1.0, 30.0, 2.0, 15.0)]
    assert str(got[1]["day"]) == "2026-03-03"
    assert not math.isnan(got[0]["max_price"])
