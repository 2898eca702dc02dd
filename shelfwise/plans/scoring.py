"""Scoring jobs: funnel priors and the sellability score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import events, scoring
from shelfwise.sources import load, work_folder, write_snapshot


def _clicks(spark: SparkSession, tables: str) -> DataFrame:
    return events.dedupe_clicks(load(spark, tables, "click_log").select("event_seq", "product_id", "event_type"))


def funnel_priors(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel counts with Beta prior parameters and smoothed rates per clicked product id."""
    return scoring.funnel_priors(events.funnel_counts(_clicks(spark, tables)))


def score_table(spark: SparkSession, tables: str, cart_numerator: str = "purchase") -> DataFrame:
    """Score per mapping row, as a lazy plan."""
    return scoring.product_scores(_clicks(spark, tables), load(spark, tables, "id_mapping"), cart_numerator)


def product_scores(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Sellability scores per mapped catalog product; replaces the scores table."""
    target = target or work_folder(spark, "product_scores") + "/scores"
    return spark.read.parquet(write_snapshot(score_table(spark, tables), target, ["product_uid", "score"]))


def product_scores_cart_corrected(spark: SparkSession, tables: str) -> DataFrame:
    """Score variant whose cart rate uses each product's own cart count."""
    return score_table(spark, tables, cart_numerator="cart")


def validate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the score predicts sales: last week's purchases by the score from the clicks before."""
    return scoring.validate_scores(events.dedupe_clicks(
        load(spark, tables, "click_log").select("event_seq", "event_time", "event_type", "product_id")))


# The results above stated in SQL (DuckDB), used by the tests.  DuckDB has no Beta CDF; I_x(a, b) is summed as the
# series  x^a (1-x)^b  sum_j  Gamma(a+b+j) / (Gamma(a+1+j) Gamma(b))  x^j.

def _priors_sql(cart_numerator: str) -> str:
    from shelfwise.plans.clicks import FUNNEL_SQL

    return f"""
WITH f AS ({FUNNEL_SQL}),
m AS (SELECT avg(total_views) AS v, avg(purchase) AS ap, avg(cart) AS ac FROM f)
SELECT product_id, total_views, purchase, cart,
       ap AS purchase_alpha, v - ap AS purchase_beta, ac AS cart_alpha, v - ac AS cart_beta,
       (purchase + ap) / nullif(total_views + v, 0) AS purchase_pct,
       ({cart_numerator} + ac) / nullif(total_views + v, 0) AS cart_pct
FROM f, m
"""


def _beta_sql(x: str, a: str, b: str) -> str:
    return (f"(SELECT sum(exp(({a} + j) * ln({x}) + {b} * ln(1 - {x}) + lgamma({a} + {b} + j)"
            f" - lgamma({a} + 1 + j) - lgamma({b}))) FROM range(2000) t(j))")


def _scores_sql(cart_numerator: str) -> str:
    return f"""
WITH p AS ({_priors_sql(cart_numerator)}),
s AS (SELECT product_id,
             CASE WHEN purchase_alpha > 0 AND purchase_beta > 0 AND cart_alpha > 0 AND cart_beta > 0
                  THEN 70 * {_beta_sql('purchase_pct', 'purchase_alpha', 'purchase_beta')}
                     + 30 * {_beta_sql('cart_pct', 'cart_alpha', 'cart_beta')} END AS score
      FROM p)
SELECT m.product_uid, s.score FROM id_mapping m LEFT JOIN s ON m.product_id = s.product_id
"""


FUNNEL_PRIORS_SQL = _priors_sql("purchase")
PRODUCT_SCORES_SQL = _scores_sql("purchase")
PRODUCT_SCORES_CART_CORRECTED_SQL = _scores_sql("cart")

VALIDATE_SCORES_SQL = f"""
WITH e AS (SELECT DISTINCT event_seq, event_type, product_id, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS t
           FROM click_log WHERE product_id IS NOT NULL
             AND regexp_matches(event_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC$')),
l AS (SELECT product_id, event_type, t > (SELECT max(t) FROM e) - INTERVAL 7 DAY AS later FROM e WHERE t IS NOT NULL),
f AS (SELECT product_id,
             count(*) FILTER (WHERE NOT later AND event_type IN ('view', 'cart', 'purchase')) AS total_views,
             count(*) FILTER (WHERE NOT later AND event_type = 'purchase') AS purchase,
             count(*) FILTER (WHERE NOT later AND event_type = 'cart') AS cart,
             count(*) FILTER (WHERE later AND event_type IN ('view', 'cart', 'purchase')) AS later_views,
             count(*) FILTER (WHERE later AND event_type = 'purchase') AS later_purchases
      FROM l GROUP BY product_id HAVING count(*) FILTER (WHERE NOT later) > 0),
m AS (SELECT avg(total_views) AS v, avg(purchase) AS a, avg(cart) AS c FROM f),
s AS (SELECT later_views, later_purchases, 70 * {_beta_sql('(purchase + a) / (total_views + v)', 'a', '(v - a)')}
             + 30 * {_beta_sql('(purchase + c) / (total_views + v)', 'c', '(v - c)')} AS score
      FROM f, m WHERE a > 0 AND v > a AND c > 0 AND v > c)
SELECT CAST(least(floor(score / 10) * 10, 90) AS INTEGER) AS band, count(*) AS products,
       CAST(sum(later_views) AS BIGINT) AS later_views, CAST(sum(later_purchases) AS BIGINT) AS later_purchases,
       sum(later_purchases) / nullif(sum(later_views), 0) AS purchase_rate
FROM s GROUP BY 1
"""
