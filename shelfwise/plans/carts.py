"""Cart and wishlist jobs over the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import carts
from shelfwise.sources import load, work_folder, write_snapshot


def _actions(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "cart_actions").select(
        "seq", "cart_id", "list", "action", "id", "quantity", "discountedPrice")


def cart_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Current cart lines: quantity and captured price per (cart, product)."""
    return carts.cart_lines(_actions(spark, tables))


def cart_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per cart with lines: total value and number of lines."""
    return carts.cart_totals(carts.cart_lines(_actions(spark, tables)))


def line_states_table(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """The line state after every cart action, written once and read back.

    The checkout snapshot reads the states in several branches; a written
    table keeps the action log to one scan and cuts the lineage.
    """
    states = carts.line_states(carts.cart_actions(_actions(spark, tables)))
    return spark.read.parquet(write_snapshot(states, work_folder(spark, job) + "/line_states"))


def checkout_events(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase events emitted at each checkout of a cart worth more than 0."""
    return carts.checkout_events(_actions(spark, tables), line_states_table(spark, tables, "checkout_events"))


def checkout_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Order value and line count of the cart at each checkout."""
    return carts.checkout_totals(_actions(spark, tables), line_states_table(spark, tables, "checkout_totals"))


def wishlist_items(spark: SparkSession, tables: str) -> DataFrame:
    """Current wishlist per owner with the number of moves of each item to the cart."""
    return carts.wishlist_items(_actions(spark, tables))


def wishlist_to_cart_adds(spark: SparkSession, tables: str) -> DataFrame:
    """Cart adds of quantity 1 emitted by wishlist moves."""
    return carts.wishlist_to_cart_adds(_actions(spark, tables))


# The results above stated in SQL (DuckDB), used by the tests to check the jobs.

WISHLIST_ITEMS_SQL = """
WITH w AS (SELECT DISTINCT seq, cart_id, action, id FROM cart_actions WHERE list = 'wish' AND id IS NOT NULL)
SELECT cart_id, id, count(*) FILTER (WHERE action = 'to_cart') AS moved
FROM w GROUP BY cart_id, id
HAVING arg_max(action, seq) FILTER (WHERE action IN ('add', 'remove')) = 'add'
"""

WISHLIST_TO_CART_ADDS_SQL = """
SELECT DISTINCT cart_id, seq, id, CAST(1 AS BIGINT) AS quantity
FROM cart_actions WHERE list = 'wish' AND action = 'to_cart' AND id IS NOT NULL
"""
