"""Every job with a SQL statement of its result returns what DuckDB returns for it.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
Rows are compared as multisets; doubles to 1e-6 relative.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from shelfwise.plans import carts, catalog, changes, clicks, inventory, pricing, reports, scoring, search
from shelfwise.streaming import catalog as catalog_streams
from shelfwise.streaming import clicks as click_streams
from shelfwise.streaming import freshness, search_index

CASES = {
    "dedupe_click_events": (clicks.dedupe_click_events, clicks.DEDUPE_CLICK_EVENTS_SQL),
    "parse_event_times": (clicks.parse_event_times, clicks.PARSE_EVENT_TIMES_SQL),
    "quarantine_click_events": (clicks.quarantine_click_events, clicks.QUARANTINE_CLICK_EVENTS_SQL),
    "funnel_counts": (clicks.funnel_counts, clicks.FUNNEL_COUNTS_SQL),
    "live_funnel_counts": (click_streams.live_funnel_counts, clicks.FUNNEL_COUNTS_SQL),
    "funnel_by_catalog_product": (clicks.funnel_by_catalog_product, clicks.FUNNEL_BY_CATALOG_PRODUCT_SQL),
    "unmapped_click_products": (clicks.unmapped_click_products, clicks.UNMAPPED_CLICK_PRODUCTS_SQL),
    "funnel_priors": (scoring.funnel_priors, scoring.FUNNEL_PRIORS_SQL),
    "product_scores": (scoring.product_scores, scoring.PRODUCT_SCORES_SQL),
    "product_scores_cart_corrected": (scoring.product_scores_cart_corrected,
                                      scoring.PRODUCT_SCORES_CART_CORRECTED_SQL),
    "summarize_sales": (pricing.summarize_sales, pricing.SUMMARIZE_SALES_SQL),
    "price_elasticity": (pricing.price_elasticity, pricing.PRICE_ELASTICITY_SQL),
    "sales_features": (pricing.sales_features, pricing.SALES_FEATURES_SQL),
    "live_sales_features": (click_streams.live_sales_features, pricing.SALES_FEATURES_SQL),
    "top_discounts": (pricing.top_discounts, pricing.TOP_DISCOUNTS_SQL),
    "maintain_catalog": (catalog_streams.maintain_catalog, catalog.MAINTAIN_CATALOG_SQL),
    "maintain_serving_catalog": (catalog_streams.maintain_serving_catalog, catalog.MAINTAIN_SERVING_CATALOG_SQL),
    "maintain_search_index": (search_index.maintain_search_index, search_index.MAINTAIN_SEARCH_INDEX_SQL),
    "audit_shown_prices": (reports.audit_shown_prices, reports.AUDIT_SHOWN_PRICES_SQL),
    "search_click_through": (reports.search_click_through, reports.SEARCH_CLICK_THROUGH_SQL),
    "price_response": (reports.price_response, reports.PRICE_RESPONSE_SQL),
    "forecast_stockouts": (reports.forecast_stockouts, reports.FORECAST_STOCKOUTS_SQL),
    "validate_scores": (scoring.validate_scores, scoring.VALIDATE_SCORES_SQL),
    "refresh_suggestions": (search.refresh_suggestions, search.REFRESH_SUGGESTIONS_SQL),
    "complete_products": (catalog.complete_products, catalog.COMPLETE_PRODUCTS_SQL),
    "available_products": (catalog.available_products, catalog.AVAILABLE_PRODUCTS_SQL),
    "featured_products": (catalog.featured_products, catalog.FEATURED_PRODUCTS_SQL),
    "lookup_products": (catalog.lookup_products, catalog.LOOKUP_PRODUCTS_SQL),
    "product_cards": (catalog.product_cards, catalog.PRODUCT_CARDS_SQL),
    "conform_product_feed": (catalog.conform_product_feed, catalog.CONFORM_PRODUCT_FEED_SQL),
    "assemble_catalog_outer": (catalog.assemble_catalog_outer, catalog.ASSEMBLE_CATALOG_OUTER_SQL),
    "rebuild_catalog": (catalog.rebuild_catalog, catalog.REBUILD_CATALOG_SQL),
    "feed_counts": (catalog.feed_counts, catalog.FEED_COUNTS_SQL),
    "duplicate_feed_keys": (catalog.duplicate_feed_keys, catalog.DUPLICATE_FEED_KEYS_SQL),
    "catalog_gaps": (catalog.catalog_gaps, catalog.CATALOG_GAPS_SQL),
    "compact_feed_changes": (changes.compact_feed_changes, changes.COMPACT_FEED_CHANGES_SQL),
    "catalog_freshness": (freshness.catalog_freshness, freshness.CATALOG_FRESHNESS_SQL),
    "decode_feed_changes": (catalog.decode_feed_changes, catalog.DECODE_FEED_CHANGES_SQL),
    "upsert_replace_stock": (catalog.upsert_replace_stock, catalog.UPSERT_REPLACE_STOCK_SQL),
    "upsert_patch_catalog": (catalog.upsert_patch_catalog, catalog.UPSERT_PATCH_CATALOG_SQL),
    "match_stock": (inventory.match_stock, inventory.MATCH_STOCK_SQL),
    "stock_ledger": (inventory.stock_ledger, inventory.STOCK_LEDGER_SQL),
    "quarantine_push_requests": (inventory.quarantine_push_requests, inventory.QUARANTINE_PUSH_REQUESTS_SQL),
    "wishlist_items": (carts.wishlist_items, carts.WISHLIST_ITEMS_SQL),
    "wishlist_to_cart_adds": (carts.wishlist_to_cart_adds, carts.WISHLIST_TO_CART_ADDS_SQL),
    "term_statistics": (search.term_statistics, search.TERM_STATISTICS_SQL),
    "text_search": (search.text_search, search.TEXT_SEARCH_SQL),
    "search_results_page": (search.search_results_page, search.SEARCH_RESULTS_PAGE_SQL),
    "text_facets": (search.text_facets, search.TEXT_FACETS_SQL),
    "vector_search": (search.vector_search, search.VECTOR_SEARCH_SQL),
    "hybrid_search": (search.hybrid_search, search.HYBRID_SEARCH_SQL),
    "vector_facets": (search.vector_facets, search.VECTOR_FACETS_SQL),
    "edge_grams": (search.edge_grams, search.EDGE_GRAMS_SQL),
    "autocomplete": (search.autocomplete, search.AUTOCOMPLETE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v + 0.0:.6g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _views(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _compare(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols = df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    rel = _views(folder).sql(sql)
    want_cols = rel.columns
    want = rel.fetchall()
    assert [c.lower() for c in want_cols] == [c.lower() for c in cols], (want_cols, cols)
    key = lambda row: repr(tuple(_norm(v) for v in row))
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL has {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{name}: {len(bad)} rows differ, first {bad[0]}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf001, name):
    _compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql_on_odd_rows(spark, odd, name):
    _compare(spark, odd, name)
