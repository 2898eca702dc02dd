"""Sellability score: funnel counts smoothed by all-product Beta priors.

    V  = mean(total_views)   ap = mean(purchase)   ac = mean(cart)
    purchase_pct = (purchase + ap) / (total_views + V)
    cart_pct     = (purchase + ac) / (total_views + V)     # cart numerator optional
    score = 70 * I(purchase_pct; ap, V - ap) + 30 * I(cart_pct; ac, V - ac)

The means are scalar subqueries over the aggregated counts (one row), so no
window over all products runs in a single partition and no cross join is
planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scalar import beta_percentile, blend_score, parse_event_time, smoothed_rate


def funnel_priors(counts: DataFrame, cart_numerator: str = "purchase") -> DataFrame:
    """Attach the Beta prior parameters and the smoothed purchase and cart rates.

    ``cart_numerator="purchase"`` keeps the purchase count as the numerator of
    the cart rate (the published score definition); ``"cart"`` uses each
    product's own cart count.
    """
    means = counts.select(F.struct(F.avg("total_views").alias("v"), F.avg("purchase").alias("ap"),
                                   F.avg("cart").alias("ac"))).scalar()
    v, ap, ac = means.getField("v"), means.getField("ap"), means.getField("ac")
    numerator = F.col("cart") if cart_numerator == "cart" else F.col("purchase")
    return (counts
            .withColumn("purchase_alpha", ap)
            .withColumn("purchase_beta", v - ap)
            .withColumn("cart_alpha", ac)
            .withColumn("cart_beta", v - ac)
            .withColumn("purchase_pct", smoothed_rate(F.col("purchase"), F.col("total_views"),
                                                      F.col("purchase_alpha"), F.col("purchase_beta")))
            .withColumn("cart_pct", smoothed_rate(numerator, F.col("total_views"),
                                                  F.col("cart_alpha"), F.col("cart_beta"))))


def score_products(priors: DataFrame) -> DataFrame:
    """Blend of the purchase and cart Beta percentiles, 0 to 100; null for degenerate priors."""
    purchase = beta_percentile(F.col("purchase_pct"), F.col("purchase_alpha"), F.col("purchase_beta"))
    cart = beta_percentile(F.col("cart_pct"), F.col("cart_alpha"), F.col("cart_beta"))
    return priors.withColumn("score", blend_score(purchase, cart))


def map_scores(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per mapping row with its catalog id and the score of its click id.

    Mapped products without events get a null score; unmapped click ids are
    dropped.  An outer equi-join; the planner picks broadcast or sort-merge.
    """
    return (mapping.select("product_id", "product_uid")
            .join(scores.select("product_id", "score"), "product_id", "left")
            .select("product_uid", "score"))


def product_scores(clicks: DataFrame, mapping: DataFrame, cart_numerator: str = "purchase") -> DataFrame:
    """Sellability score per mapped catalog product from deduplicated clicks."""
    from shelfwise.operators.events import funnel_counts

    counts = funnel_counts(clicks)
    return map_scores(score_products(funnel_priors(counts, cart_numerator)), mapping)


def validate_scores(clicks: DataFrame, days: int = 7) -> DataFrame:
    """How much products of each score band sold in the last ``days`` days, scored by the clicks before.

    ``clicks`` holds each click once.  Those without a valid time or a product are left out.  Both
    periods are counted in one aggregation per product.
    """
    from shelfwise.operators.events import FUNNEL_TYPES

    timed = (clicks.withColumn("at", F.unix_seconds(parse_event_time(F.col("event_time"))))
             .where("at IS NOT NULL AND product_id IS NOT NULL"))
    later = F.col("at") > timed.select(F.max("at")).scalar() - days * 86400
    seen, bought, carted = (F.coalesce(F.col("event_type").isin(*types), F.lit(False))
                            for types in (FUNNEL_TYPES, ("purchase",), ("cart",)))
    counts = timed.groupBy("product_id").agg(
        F.count_if(~later).alias("earlier"), F.count_if(~later & seen).alias("total_views"),
        F.count_if(~later & bought).alias("purchase"), F.count_if(~later & carted).alias("cart"),
        F.count_if(later & seen).alias("later_views"), F.count_if(later & bought).alias("later_purchases"))
    scored = score_products(funnel_priors(counts.where("earlier > 0"))).where("score IS NOT NULL")
    band = F.least(F.floor(F.col("score") / 10) * 10, F.lit(90)).cast("int")
    return (scored.groupBy(band.alias("band"))
            .agg(F.count("*").alias("products"), F.sum("later_views").alias("later_views"),
                 F.sum("later_purchases").alias("later_purchases"))
            .withColumn("purchase_rate", F.try_divide("later_purchases", "later_views")))
