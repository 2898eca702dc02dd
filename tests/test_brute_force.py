"""Jobs without a SQL statement of their result, checked against brute-force loops and laws on the tables."""

from __future__ import annotations

import json
import math

import duckdb
import numpy as np
import pytest

from shelfwise.plans import carts, catalog, inventory, nightly, pricing, scoring, search


def _rows(folder, table, sql="SELECT * FROM t"):
    assert sql.count("FROM t") == 1
    return duckdb.sql(sql.replace("FROM t", f"FROM '{folder}/{table}.parquet'")).fetchall()


def _loop_carts(folder):
    rows = _rows(folder, "cart_actions",
                 "SELECT DISTINCT seq, cart_id, list, action, id, quantity, discountedPrice FROM t ORDER BY seq")
    lines, at_checkout = {}, {}
    for seq, cart, lst, act, pid, qty, price in rows:
        if lst != "cart":
            continue
        if act == "checkout":
            mine = [(i, q, p) for (c, i), (q, p) in lines.items() if c == cart]
            at_checkout[seq] = (cart, sorted(mine, key=repr))
            continue
        if pid is None:
            continue
        k = (cart, pid)
        if act == "add":
            lines[k] = (qty, price)
        elif act == "remove":
            lines.pop(k, None)
        elif act == "inc" and k in lines:
            q, p = lines[k]
            lines[k] = (None if q is None else q + 1, p)
        elif act == "dec" and k in lines:
            q, p = lines[k]
            if q is not None and q > 1:
                lines[k] = (q - 1, p)
    return lines, at_checkout


def _total(lines):
    vals = [q * p for _, q, p in lines if q is not None and p is not None]
    return sum(vals) if vals else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cart_jobs_equal_a_sequential_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    lines, at_checkout = _loop_carts(folder)
    got = {(r["cart_id"], r["id"]): (r["quantity"], r["discountedPrice"]) for r in carts.cart_lines(spark, folder).collect()}
    assert got == lines
    totals = {r["checkout_seq"]: r for r in carts.checkout_totals(spark, folder).collect()}
    assert set(totals) == set(at_checkout)
    for seq, (cart, ls) in at_checkout.items():
        r, t = totals[seq], _total(ls)
        assert (r["cart_id"], r["lines"]) == (cart, len(ls))
        assert (r["total"] is None and t is None) or math.isclose(r["total"], t, rel_tol=1e-9)
        assert r["emitted"] == (t is not None and t > 0)
    events = sorted((r["checkout_seq"], r["id"], r["count"], r["price"]) for r in carts.checkout_events(spark, folder).collect())
    want = sorted((seq, i, q, p) for seq, (_, ls) in at_checkout.items()
                  if (_total(ls) or 0) > 0 for i, q, p in ls)
    assert events == want
    stock = dict(_rows(folder, "stock_feed", "SELECT id, count FROM t"))
    sold = {}
    for _, i, q, _ in want:
        if i in stock:
            sold[i] = sold.get(i, 0) + (1 if q is None else q)
    upd = {r["id"]: (r["count"], r["atp"]) for r in inventory.checkout_stock_update(spark, folder).collect()}
    exp = {}
    for i, n in sold.items():
        c = None if stock[i] is None else stock[i] - n
        exp[i] = (c, None if c is None else (1 if c > 0 else 0))
    assert upd == exp


def _parse(body):
    try:
        v = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(v, dict):
        return "not_object", None
    if not isinstance(v.get("topic"), str):
        return "no_topic", None
    m = v.get("message")
    if isinstance(m, dict):
        return None, (v["topic"], [m])
    if isinstance(m, list) and all(isinstance(e, dict) for e in m):
        return None, (v["topic"], m)
    return "bad_message", None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_request_routing_equals_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    bodies = _rows(folder, "push_requests", "SELECT request_id, body FROM t")
    want_routes, want_bad = {}, {}
    for rid, body in bodies:
        reason, ok = _parse(body)
        if reason:
            want_bad[rid] = reason
        else:
            for pos, e in enumerate(ok[1]):
                want_routes[(rid, pos)] = (ok[0], e)
    got = {(r["request_id"], r["pos"]): (r["topic"], json.loads(r["value"]))
           for r in inventory.route_push_requests(spark, folder).collect()}
    assert got == want_routes
    bad = {r["request_id"]: r["reason"] for r in inventory.quarantine_push_requests(spark, folder).collect()}
    assert bad == want_bad
    # Stock messages: running decrement over request purchases in (request_id, pos) order.
    stock = dict(_rows(folder, "stock_feed", "SELECT id, count FROM t"))
    running, want = {}, {}
    for (rid, pos), (topic, e) in sorted(want_routes.items()):
        if topic != "clogs" or e.get("event_type") != "purchase":
            continue
        pid = e.get("product_id")
        pid = None if pid is None else (pid if isinstance(pid, str) else json.dumps(pid))
        if pid not in stock:
            continue
        units = e.get("count") if isinstance(e.get("count"), int) else 1
        running[pid] = running.get(pid, 0) + units
        c = None if stock[pid] is None else stock[pid] - running[pid]
        want[(rid, pos)] = (pid, c, None if c is None else (1 if c > 0 else 0))
    got = {(r["request_id"], r["pos"]): (r["id"], r["count"], r["atp"])
           for r in inventory.publish_stock_updates(spark, folder).collect()}
    assert got == want


def test_price_model_least_squares_laws(spark, sf001):
    fitted = {r["id"]: r["fitted"] for r in pricing.train_price_model(spark, sf001).collect()}
    rows = duckdb.sql(f"""
        SELECT id, sum(coalesce(total_sales, 0)), sum(coalesce(old_sales, 0)), coalesce(avg(avg_price), 0),
               coalesce(avg(max_price), 0), coalesce(avg(min_price), 0), coalesce(avg(old_avg_price), 0),
               avg(price_ratio)
        FROM (SELECT DISTINCT * FROM '{sf001}/sales_periods.parquet') GROUP BY id""").fetchall()
    ids = [r[0] for r in rows]
    x = np.array([[r[2], r[1], r[5], r[4], r[3], r[6]] for r in rows])
    y = np.array([r[7] for r in rows])
    design = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    exact = design @ coef
    got = np.array([fitted[i] for i in ids])
    assert np.allclose(got, exact, rtol=1e-6, atol=1e-8)
    resid = y - got
    assert abs(resid.mean()) < 1e-8
    for j in range(x.shape[1]):
        assert abs(np.dot(resid, x[:, j] - x[:, j].mean())) < 1e-5 * max(1.0, np.abs(x[:, j]).sum())
    prices = {r["id"]: r["pred_price"] for r in pricing.product_prices(spark, sf001).collect()}
    assert all(math.isclose(prices[i], fitted[i], rel_tol=1e-9) for i in ids)


def test_approximate_search_recall(spark, sf001):
    exact = search.vector_search(spark, sf001).collect()
    approx = search.approx_vector_search(spark, sf001).collect()
    by_q = {}
    for r in exact:
        by_q.setdefault(r["query_id"], set()).add(r["id"])
    got = {}
    for r in approx:
        got.setdefault(r["query_id"], set()).add(r["id"])
    assert set(got) == set(by_q)
    recalls = [len(got[q] & by_q[q]) / len(got[q]) for q in by_q]
    assert sum(recalls) / len(recalls) >= 0.9
    assert all(len(got[q]) >= len(by_q[q]) for q in by_q)


def test_encoder_gives_unit_vectors(spark, sf001):
    rows = search.embed_titles(spark, sf001).collect()
    again = {(r["kind"], r["key"], r["text"]): r["vec"] for r in search.embed_titles(spark, sf001).collect()}
    for r in rows:
        if r["vec"] is None:
            continue
        v = np.asarray(r["vec"], dtype=np.float64)
        assert len(v) == 384 and abs(np.linalg.norm(v) - 1.0) < 1e-5
        assert again[(r["kind"], r["key"], r["text"])] == r["vec"]
    assert sum(r["vec"] is not None for r in rows if r["kind"] == "title") > 0


def test_feed_count_estimates_within_five_percent(spark, sf001):
    exact = {r["source"]: r["distinct_ids"] for r in catalog.feed_counts(spark, sf001).collect()}
    est = {r["source"]: r["distinct_estimate"] for r in catalog.feed_counts_approx(spark, sf001).collect()}
    sessions = duckdb.sql(f"SELECT count(DISTINCT user_session) FROM '{sf001}/click_log.parquet'").fetchall()[0][0]
    products = duckdb.sql(f"SELECT count(DISTINCT product_id) FROM '{sf001}/click_log.parquet'").fetchall()[0][0]
    for src in ("stock_feed", "image_feed", "product_feed", "title_embeddings"):
        assert abs(est[src] - exact[src]) <= 0.05 * exact[src]
    assert abs(est["click_log_sessions"] - sessions) <= 0.05 * sessions
    assert abs(est["click_log_products"] - products) <= 0.05 * products


def test_replay_answers_each_mode_like_its_own_job(spark, sf001):
    replay = search.replay_search_requests(spark, sf001)
    text = {(r["query_id"], r["rank"], r["item"]) for r in replay.where("mode = 'text'").collect()}
    page = {(r["query_id"], r["rank"], r["id"]) for r in search.search_results_page(spark, sf001).collect()}
    assert text == page
    sug = {(r["query_id"], r["rank"], r["item"]) for r in replay.where("mode = 'suggest'").collect()}
    auto = {(r["query_id"], r["rank"], r["suggestion"]) for r in search.autocomplete(spark, sf001).collect()}
    assert sug == auto
    featured = [r["id"] for r in catalog.featured_products(spark, sf001).orderBy("rank").collect()]
    per_request = {}
    for r in replay.where("mode = 'featured'").orderBy("query_id", "rank").collect():
        per_request.setdefault(r["query_id"], []).append(r["item"])
    assert per_request and all(v == featured for v in per_request.values())


def test_nightly_refresh_uses_the_new_scores(spark, sf001, tmp_path):
    out = nightly.nightly_catalog_refresh(spark, sf001, workspace=str(tmp_path / "night"))
    scores = {}
    for r in scoring.score_table(spark, sf001).collect():
        scores.setdefault(r["product_uid"], set()).add(r["score"])
    rows = out.collect()
    assert rows and all(r["score"] in scores[r["id"]] for r in rows)
    assert all((r["discountedPrice"] is None) == (r["price"] is None or r["pred_price"] is None) for r in rows)


def test_unanswered_requests_are_exactly_those_missing_from_the_replay(spark, sf001):
    replay = {r["query_id"] for r in search.replay_search_requests(spark, sf001).select("query_id").collect()}
    unanswered = {r["query_id"]: (r["mode"], r["reason"]) for r in
                  search.unanswered_search_requests(spark, sf001).collect()}
    log = _rows(sf001, "search_requests", "SELECT query_id, mode, text, qvec FROM t")
    assert set(unanswered) == {q for q, *_ in log} - replay
    for q, mode, text, qvec in log:
        if q not in unanswered:
            continue
        blank = text is None or not text.split()
        no_vec = qvec is None or not any(x != 0 for x in qvec)
        reason = unanswered[q][1]
        if mode in ("text", "facets", "suggest", "hybrid") and blank:
            assert reason == "no_text"
        elif mode in ("vector", "hybrid") and no_vec:
            assert reason == "no_vector"
        else:
            assert reason == "no_match"
