"""Worked examples of catalog assembly, views and search, on rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog, search
from shelfwise.plans import search as plans
from shelfwise.schemas import FEED_CHANGES, IMAGE_FEED, PRODUCT_FEED, STOCK_FEED, TITLE_EMBEDDINGS


def _changes(spark, rows):
    """rows: (seq, feed, id, doc dict or raw text)."""
    import datetime
    t = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(s, f, i, t, d if isinstance(d, str) else json.dumps(d)) for s, f, i, d in rows], FEED_CHANGES)


def _desc_row(i, title, atype="Shirts"):
    return (i, title, "Brand", 100.0, atype, "Blue", None, "Men", "Apparel", "Topwear", "Fall", "Casual",
            2020, "<p>x</p>")


def test_inner_outer_and_complete(spark):
    stock = spark.createDataFrame([("1", 5, 0), ("2", 3, 1), ("3", 0, -3)], STOCK_FEED)
    images = spark.createDataFrame([("1", "1", "1.jpg", "l1"), ("3", "3.0", "3.jpg", "l3")], IMAGE_FEED)
    desc = spark.createDataFrame([_desc_row(1, "One"), _desc_row(2, "Two"), _desc_row(3, "null")], PRODUCT_FEED)
    scores = spark.createDataFrame([("1", 10.0), ("2", 20.0), ("3", 30.0)], "id string, score double")
    prices = spark.createDataFrame([("1", 0.75, -1.0), ("2", 0.5, 1.0), ("3", 0.9, 0.0)],
                                   "id string, pred_price double, price_elasticity double")
    vecs = spark.createDataFrame([("1", [1.0, 0.0])], TITLE_EMBEDDINGS)
    inner = catalog.rebuild_catalog(stock, images, desc, scores, prices, vecs)
    got = {r["id"]: r for r in inner.collect()}
    assert set(got) == {"1", "3"}
    assert got["1"]["discountedPrice"] == pytest.approx(75.0) and got["1"]["vec"] == [1.0, 0.0]
    assert (got["1"]["atp"], got["3"]["atp"]) == (0, 1) and got["3"]["vec"] is None
    assert [r["id"] for r in catalog.complete_products(inner).collect()] == ["1"]
    outer = catalog.assemble_catalog(catalog.conform_stock(stock), catalog.conform_images(images),
                                     catalog.conform_descriptions(desc), scores, prices, "full_outer")
    assert sorted(r["id"] for r in outer.collect()) == ["1", "2", "3"]


def test_availability_flag(spark):
    from shelfwise.functions.scalar import availability_flag

    df = spark.createDataFrame([(0,), (1,), (-3,), (None,)], "atp int")
    assert [r[0] for r in df.select(availability_flag(F.col("atp"))).collect()] == [0, 1, 1, None]


def test_featured_order_puts_unpriced_first(spark):
    rows = [("1", 1, "Shirts", -2.0, 0.9, 10.0), ("2", 1, "Watches", -2.0, 0.8, 5.0),
            ("3", 1, "Shirts", -2.0, 0.9, 50.0), ("4", 0, "Shirts", -9.0, 0.5, 99.0),
            ("5", 1, "Socks", -9.0, 0.5, 99.0), ("6", 1, "Handbags", None, None, 1.0)]
    df = spark.createDataFrame(rows, "id string, atp int, articleType string, price_elasticity double, "
                                     "pred_price double, score double")
    assert [r["id"] for r in catalog.featured_products(df).orderBy("rank").collect()] == ["6", "2", "3", "1"]


def test_latest_change_wins_whatever_the_arrival_order(spark):
    rows = [(1, "stock", "a", {"id": "a", "count": 5, "atp": 1}),
            (3, "stock", "a", {"id": "a", "count": 2, "atp": 1}),
            (2, "stock", "a", {"id": "a", "count": 4, "atp": 1}),
            (1, "descriptions", "a", {"id": 7, "productDisplayName": "T", "brandName": "B", "price": 2.0}),
            (5, "scores", "a", {"id": "a", "score": None})]
    merged = catalog.merge_changes(_changes(spark, rows)).first()
    assert (merged["count"], merged["title"], merged["mfg_brand_name"], merged["score"]) == (2, "T", "B", None)


SEARCH_ROWS = [("1", "Blue Shirt", "Blue", 10.0, [0.0, 1.0]),
               ("2", "Blue Denim Shirt Blue Trim", "Navy Blue", 20.0, [0.6, 0.8]),
               ("3", "Red Shirt", "Red", 30.0, [-1.0, 0.0]),
               ("4", "Steel Watch", None, 40.0, [1.0, 0.0]),
               ("5", "Red Shirt", "Red", 90.0, None)]
FIELDS = {"title": "standard", "baseColour": "simple"}


def _search_catalog(spark):
    df = spark.createDataFrame(SEARCH_ROWS, "id string, title string, baseColour string, score double, "
                                            "vec array<float>")
    return (df.withColumn("price_elasticity", F.lit(None).cast("double"))
            .withColumn("discountedPrice", F.lit(None).cast("double")))


def _hits(spark, cat, text="blue shirt"):
    post = search.postings(cat, FIELDS)
    stats = search.term_statistics(post)
    reqs = spark.createDataFrame([(1, text, [1.0, 0.0])], "query_id bigint, text string, qvec array<float>")
    return search.text_search(post, stats, reqs, fields=FIELDS), reqs


def test_bm25_values(spark):
    cat = _search_catalog(spark)
    hits, _ = _hits(spark, cat)
    got = {r["id"]: r["irscore"] for r in hits.collect()}
    assert set(got) == {"1", "2", "3", "5"}
    for pid, v in {"1": 2.7809, "2": 2.3469, "3": 0.4332, "5": 0.4332}.items():
        assert got[pid] == pytest.approx(v, abs=1e-4)


def test_results_page_cut_comes_before_business_order(spark):
    cat = _search_catalog(spark)
    hits, _ = _hits(spark, cat)
    page4 = [r["id"] for r in search.results_page(hits, cat, n=4).orderBy("rank").collect()]
    page3 = [r["id"] for r in search.results_page(hits, cat, n=3).orderBy("rank").collect()]
    assert page4 == ["1", "2", "5", "3"] and page3 == ["1", "2", "3"]


def test_text_facets(spark):
    cat = _search_catalog(spark)
    hits, _ = _hits(spark, cat)
    got = {(r["value"], r["count"], r["total_hits"]) for r in
           search.facet_counts(hits, cat, fields=("baseColour",)).collect()}
    assert got == {("Red", 2, 4), ("Blue", 1, 4), ("Navy Blue", 1, 4)}


def test_vector_hybrid_and_vector_facets(spark):
    cat = _search_catalog(spark)
    hits, reqs = _hits(spark, cat)
    exact = [(r["id"], round(r["vscore"], 6)) for r in search.vector_search(cat, reqs, k=2).orderBy("rank").collect()]
    assert exact == [("4", 1.0), ("2", 0.8)]
    hybrid = [(r["id"], round(r["vscore"], 6)) for r in
              search.hybrid_search(hits, cat, reqs, k=2).orderBy("rank").collect()]
    assert hybrid == [("2", 0.8), ("1", 0.5)]
    facets = search.facet_counts(search.vector_search(cat, reqs, k=2), cat, fields=("baseColour",)).collect()
    assert [(r["value"], r["count"], r["total_hits"]) for r in facets] == [("Navy Blue", 1, 2)]


def test_requests_in_several_blocks_get_the_same_answers(spark):
    cat = _search_catalog(spark)
    vectors = [[1.0, 0.0], [0.0, 1.0], [0.6, 0.8], [0.0, 0.0], None, [-1.0, 0.5]]
    reqs = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] + [(0, [0.0, 1.0])],
                                 "query_id bigint, qvec array<float>")
    whole = sorted(search.vector_search(cat, reqs, k=3).collect())
    assert {r["query_id"] for r in whole} == {0, 1, 2, 5}
    assert sorted(search.vector_search(cat, reqs, k=3, block=2).collect()) == whole


def test_searches_on_a_saved_index_leave_the_change_stream_alone(spark, sf001, tmp_path):
    index = plans.build_search_index(spark, sf001, str(tmp_path / "index"))
    for job in (plans.search_results_page, plans.text_facets, plans.vector_facets, plans.hybrid_search,
                plans.autocomplete):
        saved = job(spark, sf001, index)
        assert not [f for f in saved.inputFiles() if "feed_changes" in f]
        digits = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in saved.dtypes]
        assert sorted(map(str, saved.select(digits).collect())) == sorted(
            map(str, job(spark, sf001).select(digits).collect()))


def test_hybrid_search_without_text_matches(spark):
    cat = _search_catalog(spark)
    hits, reqs = _hits(spark, cat, "zeppelin")
    assert search.hybrid_search(hits, cat, reqs).collect() == []


def test_autocomplete_examples(spark):
    sugg = spark.createDataFrame([("shirt", 50), ("blue shirts", 80), ("shiny belt", 90), ("shoes", 70),
                                  ("sunglasses", 10), ("café bag", 5), ("Shirt ", None)],
                                 "query string, count bigint")
    texts = ["sh", "shi", "shirt", "shitr", "whirt", "sunglasses", "cafe"]
    reqs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "query_id bigint, text string")
    grams = search.suggestion_grams(sugg)
    got = {}
    for r in search.autocomplete(grams, sugg, reqs).orderBy("query_id", "rank").collect():
        got.setdefault(texts[r["query_id"]], []).append((r["suggestion"], round(r["irscore"], 4)))
    assert "sh" not in got and "whirt" not in got
    assert got["shi"][:3] == [("shiny belt", 1.0), ("blue shirts", 1.0), ("shirt", 1.0)]
    assert got["shirt"][:2] == [("blue shirts", 1.0), ("shirt", 1.0)] and ("shiny belt", 0.3333) in got["shirt"]
    assert got["shitr"][:2] == [("blue shirts", 0.5), ("shirt", 0.5)]
    assert got["sunglasses"] == [("sunglasses", 1.0)]
    assert got["cafe"] == [("café bag", 0.5)]


def test_edge_grams_keep_accents(spark):
    sugg = spark.createDataFrame([("  Café  au lait",), ("ab",)], "query string")
    grams = {r["gram"] for r in search.suggestion_grams(sugg).collect()}
    assert grams == {"caf", "café", "lai", "lait"}
