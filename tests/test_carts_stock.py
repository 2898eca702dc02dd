"""Worked examples and properties of carts, stock, request routing and keyed upserts."""

from __future__ import annotations

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import carts, envelopes, inventory, upserts
from shelfwise.schemas import CART_ACTIONS, CLICK_LOG, PUSH_REQUESTS, STOCK_FEED

T0 = datetime.datetime(2026, 3, 1)


def _actions(spark, rows):
    """rows: (seq, cart, list, action, id, quantity, price)."""
    return spark.createDataFrame([(s, T0, c, li, a, i, q, p) for s, c, li, a, i, q, p in rows], CART_ACTIONS)


F10 = [(1, "u", "cart", "add", "a", 2, 10.0), (2, "u", "cart", "dec", "a", None, None),
       (3, "u", "cart", "dec", "a", None, None), (4, "u", "cart", "inc", "a", None, None),
       (5, "u", "cart", "add", "b", 3, 5.0), (6, "u", "cart", "inc", "b", None, None),
       (7, "u", "cart", "add", "b", 1, 5.0), (8, "u", "cart", "add", "c", 1, 7.0),
       (9, "u", "cart", "remove", "c", None, None), (10, "u", "cart", "inc", "c", None, None),
       (11, "u", "cart", "checkout", None, None, None), (11, "u", "cart", "checkout", None, None, None),
       (12, "u", "wish", "add", "a", None, None), (13, "u", "wish", "add", "a", None, None),
       (14, "u", "wish", "add", "b", None, None), (15, "u", "wish", "remove", "b", None, None),
       (16, "u", "wish", "to_cart", "a", None, None)]


def test_cart_examples(spark):
    acts = _actions(spark, F10)
    lines = {r["id"]: (r["quantity"], r["discountedPrice"]) for r in carts.cart_lines(acts).collect()}
    assert lines == {"a": (2, 10.0), "b": (1, 5.0)}
    total = carts.cart_totals(carts.cart_lines(acts)).first()
    assert (total["total"], total["lines"]) == (25.0, 2)
    ev = sorted((r["id"], r["count"], r["price"]) for r in carts.checkout_events(acts).collect())
    assert ev == [("a", 2, 10.0), ("b", 1, 5.0)]
    tot = carts.checkout_totals(acts).first()
    assert (tot["lines"], tot["total"], tot["emitted"]) == (2, 25.0, True)
    wished = [(r["id"], r["moved"]) for r in carts.wishlist_items(acts).collect()]
    assert wished == [("a", 1)]
    adds = [(r["id"], r["quantity"]) for r in carts.wishlist_to_cart_adds(acts).collect()]
    assert adds == [("a", 1)]


def test_empty_checkout_and_second_checkout(spark):
    rows = [(1, "u", "cart", "checkout", None, None, None), (2, "u", "cart", "add", "a", 1, None),
            (3, "u", "cart", "checkout", None, None, None), (4, "u", "cart", "add", "b", 0, 4.0),
            (5, "u", "cart", "inc", "b", None, None), (6, "u", "cart", "checkout", None, None, None),
            (7, "u", "cart", "checkout", None, None, None)]
    got = {r["checkout_seq"]: (r["lines"], r["total"], r["emitted"]) for r in
           carts.checkout_totals(_actions(spark, rows)).collect()}
    assert got == {1: (0, None, False), 3: (1, None, False), 6: (2, 4.0, True), 7: (2, 4.0, True)}
    assert carts.checkout_events(_actions(spark, rows)).count() == 4


def _loop_lines(rows):
    lines = {}
    for seq, cart, lst, act, pid, qty, price in sorted(set(rows)):
        if lst != "cart" or pid is None:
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
    return lines


_action = st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["add", "inc", "dec", "remove", "clear"]),
                    st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-1, 4)))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_action, min_size=1, max_size=30))
def test_cart_lines_equal_a_plain_loop(spark, acts):
    rows = [(i, c, "cart", a, p, q if a == "add" else None, 2.0 if a == "add" else None)
            for i, (c, a, p, q) in enumerate(acts)]
    got = {(r["cart_id"], r["id"]): (r["quantity"], r["discountedPrice"])
           for r in carts.cart_lines(_actions(spark, rows)).collect()}
    assert got == _loop_lines(rows)


def _clicks(spark, rows):
    return spark.createDataFrame(rows, CLICK_LOG)


def test_stock_ledger_example(spark):
    rows = [(1, T0, "t", "purchase", "p", 1.0, "s", 2), (2, T0, "t", "purchase", "p", 1.0, "s", None),
            (3, T0, "t", "cart", "p", 1.0, "s", 1), (4, T0, "t", "purchase", "p", 1.0, "s", 1),
            (5, T0, "t", "purchase", "zz", 1.0, "s", 1)]
    stock = spark.createDataFrame([("p", 3, 1)], STOCK_FEED)
    bought = inventory.purchases(_clicks(spark, rows))
    matched, rejects = inventory.match_stock(bought, stock)
    ledger = [(r["event_seq"], r["count"], r["atp"]) for r in
              inventory.stock_ledger(matched, ["event_seq"]).orderBy("event_seq").collect()]
    assert ledger == [(1, 1, 1), (2, 0, 0), (4, -1, 0)]
    assert [r["event_seq"] for r in rejects.collect()] == [5]
    final = inventory.final_stock(bought, stock).collect()
    assert [(r["id"], r["count"], r["atp"]) for r in final] == [("p", -1, 0)]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 200), st.sampled_from(["x", "y"]), st.integers(1, 5)),
                min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_block_split_running_total_equals_cumsum(spark, rows):
    df = spark.createDataFrame(rows, "seq long, id string, units long")
    got = {r["seq"]: r["run"] for r in inventory.running_total(df, "id", ["seq"], "units", "run", block=7).collect()}
    acc = {}
    for seq, key, units in sorted(rows):
        acc[key] = acc.get(key, 0) + units
        assert got[seq] == acc[key]


def _requests(spark, bodies):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], PUSH_REQUESTS)


def test_request_routing_and_reasons(spark):
    # Request bodies made up for the test, including malformed and truncated JSON.
    bodies = ['{"topic":"clogs","message":{"product_id":7}}',
              '{"topic":"clogs","message":[{"product_id":"8","count":2},{"product_id":9}]}',
              '{"topic":"clogs","message":[]}', '{"topic":"atp","message":{"id":"7"}}',
              '[1, 2]', '{"message":{}}', '{"topic":"clogs","message":[{"a":1}, 3]}', '{"topic": "clogs", "mess']
    reqs = _requests(spark, bodies)
    reasons = {r["request_id"]: r["reason"] for r in envelopes.invalid_requests(reqs).collect()}
    assert reasons == {4: "not_object", 5: "no_topic", 6: "bad_message", 7: "invalid_json"}
    routed = {(r["request_id"], r["pos"]): (r["topic"], json.loads(r["value"]))
              for r in envelopes.route_requests(reqs).collect()}
    assert routed == {(0, 0): ("clogs", {"product_id": 7}), (1, 0): ("clogs", {"product_id": "8", "count": 2}),
                      (1, 1): ("clogs", {"product_id": 9}), (3, 0): ("atp", {"id": "7"})}
    clicks = {(r["request_id"], r["pos"]): (r["product_id"], r["count"])
              for r in envelopes.click_messages(reqs).collect()}
    assert clicks == {(0, 0): ("7", None), (1, 0): ("8", 2), (1, 1): ("9", None)}


def test_event_time_round_trip_in_any_session_zone(spark):
    # Event times made up for the test, including an ISO form and an empty text.
    from shelfwise.functions.scalar import event_time_text, parse_event_time

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("1970-01-02 00:00:00 UTC",), ("2026-03-03T05:09:35Z",), ("",), (None,)],
                                       "t string")
            out = df.select(F.unix_seconds(parse_event_time(F.col("t"))).alias("s"),
                            event_time_text(parse_event_time(F.col("t"))).alias("x")).collect()
            assert [(r["s"], r["x"]) for r in out] == [(86400, "1970-01-02 00:00:00 UTC"), (None, None),
                                                      (None, None), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


UPSERT_FEEDS = {"stock": ("count", "atp"), "scores": ("score",)}


def _patch_changes(spark, rows):
    """rows: (feed, seq, value) for one id; returns the per-id state of those changes."""
    from shelfwise.operators import catalog
    docs = []
    for feed, seq, value in rows:
        doc = {"id": "a", "count": value, "atp": 1} if feed == "stock" else {"id": "a", "score": value}
        docs.append((seq, feed, "a", T0, json.dumps(doc)))
    ch = spark.createDataFrame(docs, "seq long, feed string, id string, captured_at timestamp, doc string")
    return catalog.catalog_rows(catalog.catalog_state(ch), keep_seq=True).select(
        "id", "count", "atp", "stock_seq", "score", "scores_seq")


def test_patch_follows_the_worked_example(spark):
    empty = spark.createDataFrame([], "id string, count bigint, atp int, score double")
    steps = [("stock", 1, 5), ("scores", 1, 40.0), ("stock", 3, 2), ("stock", 2, 4), ("scores", 2, None)]
    expected = [(5, None), (5, 40.0), (2, 40.0), (2, 40.0), (2, None)]
    current = empty
    for step, want in zip(steps, expected):
        current = upserts.upsert_patch(current, _patch_changes(spark, [step]), UPSERT_FEEDS)
        current = spark.createDataFrame(current.collect(), current.schema)
        row = current.first()
        assert (row["count"], row["score"]) == want
    again = upserts.upsert_patch(current, _patch_changes(spark, steps), UPSERT_FEEDS).first()
    assert (again["count"], again["score"]) == (2, None)


def test_replace_takes_the_latest_whole_document(spark):
    current = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], STOCK_FEED)
    changes = spark.createDataFrame([("a", 3, 9, 1), ("a", 1, 7, 1), ("c", 2, None, None), ("a", 3, 9, 1)],
                                    "id string, seq long, count bigint, atp int")
    once = sorted(upserts.upsert_replace(current, changes).collect())
    assert [tuple(r) for r in once] == [("a", 9, 1), ("b", 2, 1), ("c", None, None)]
    reordered = changes.orderBy(F.rand(3))
    assert sorted(upserts.upsert_replace(current, reordered).collect()) == once
