"""Plan checks: pruned scans, no row-at-a-time Python, no cartesian joins, partial top-k."""

from __future__ import annotations

import pytest

from shelfwise.plans import carts, catalog, clicks, inventory, pricing, scoring, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = {
    "funnel_counts": clicks.funnel_counts,
    "funnel_priors": scoring.funnel_priors,
    "score_table": scoring.score_table,
    "sales_features": pricing.sales_features,
    "summarize_sales": pricing.summarize_sales,
    "top_discounts": pricing.top_discounts,
    "assemble_catalog_outer": catalog.assemble_catalog_outer,
    "feed_counts": catalog.feed_counts,
    "catalog_gaps": catalog.catalog_gaps,
    "featured_products": catalog.featured_products,
    "product_cards": catalog.product_cards,
    "cart_lines": carts.cart_lines,
    "checkout_totals": carts.checkout_totals,
    "stock_ledger": inventory.stock_ledger,
    "text_search": search.text_search,
    "search_results_page": search.search_results_page,
    "autocomplete": search.autocomplete,
}

ARROW_BATCHED = {
    "embed_titles": search.embed_titles,
    "vector_search": search.vector_search,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(JVM_ONLY[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", sorted(ARROW_BATCHED))
def test_python_runs_only_on_arrow_batches(spark, sf001, name):
    plan = _plan(ARROW_BATCHED[name](spark, sf001))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "ArrowEvalPython" in plan or "MapInPandas" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(clicks.funnel_counts(spark, sf001))
    assert "ReadSchema: struct<event_seq:bigint,event_type:string,product_id:string>" in plan


def test_priors_are_one_reused_subquery(spark, sf001):
    df = scoring.score_table(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text
    assert text.count("ReusedSubquery") >= 4


def test_top_k_per_request_limits_before_the_shuffle(spark, sf001):
    df = search.search_results_page(spark, sf001)
    assert "WindowGroupLimit" in _plan(df)


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(catalog.featured_products(spark, sf001))


def test_running_stock_windows_are_split_into_blocks(spark, sf001):
    plan = _plan(inventory.stock_ledger(spark, sf001))
    assert "_blk" in plan
