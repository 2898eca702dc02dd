"""Pricing jobs: sales features, summaries, the price model and the prices table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, events, pricing
from shelfwise.sources import load, next_version, work_folder, write_keyed
from shelfwise.sources.tables import latest_version

PRICE_MODEL = "price_model"


def sales_features(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sales features per product from the click log."""
    clicks = events.dedupe_clicks(load(spark, tables, "click_log").select(
        "event_seq", "event_time", "event_type", "product_id", "price", "count"))
    return pricing.sales_features(clicks)


def summarize_sales(spark: SparkSession, tables: str) -> DataFrame:
    """The six model inputs per product from the daily sales periods."""
    return pricing.summarize_sales(load(spark, tables, "sales_periods")).drop("label")


def price_elasticity(spark: SparkSession, tables: str) -> DataFrame:
    """Arc price elasticity per product."""
    return pricing.price_elasticity(pricing.summarize_sales(load(spark, tables, "sales_periods")))


def fit_and_save_model(spark: SparkSession, tables: str, models: str, name: str = PRICE_MODEL):
    """Fit the price model on the summarized sales periods and save it as a new version of ``name``.

    Without any labelled period there is nothing to fit: nothing is saved, and the result is None.

    Versions live in ``models/name/v=<n>``; the feature order is saved inside
    the version, so a caller can check it before scoring.
    """
    summary = pricing.summarize_sales(load(spark, tables, "sales_periods"))
    if summary.where("label IS NOT NULL").isEmpty():
        return None
    model = pricing.train_price_model(summary)
    path = next_version(spark, f"{models.rstrip('/')}/{name}")
    model.write().save(path)
    spark.createDataFrame([(json.dumps(list(pricing.MODEL_FEATURES)),)], "features string") \
        .write.json(path + "/feature_order")
    return path


def load_model(spark: SparkSession, models: str, name: str = PRICE_MODEL):
    """Load the newest saved version of a price model by name, checking its feature order."""
    from pyspark.ml import PipelineModel

    path = latest_version(spark, f"{models.rstrip('/')}/{name}", marker="metadata")
    if path is None:
        raise FileNotFoundError(f"no saved model {name} under {models}")
    recorded = json.loads(spark.read.json(path + "/feature_order").first()["features"])
    if tuple(recorded) != pricing.MODEL_FEATURES:
        raise ValueError(f"model {name} expects features {recorded}")
    return PipelineModel.load(path)


def train_price_model(spark: SparkSession, tables: str, models: str | None = None) -> DataFrame:
    """Fit, save and reload the price model; fitted value per product."""
    models = models or work_folder(spark, "train_price_model") + "/models"
    summary = pricing.summarize_sales(load(spark, tables, "sales_periods"))
    if fit_and_save_model(spark, tables, models) is None:
        return summary.select("id", F.lit(None).cast("double").alias("fitted"))
    model = load_model(spark, models)
    return model.transform(summary).select("id", F.col("prediction").alias("fitted"))


def product_prices(spark: SparkSession, tables: str, models: str | None = None,
                   target: str | None = None, name: str = PRICE_MODEL) -> DataFrame:
    """Price multiplier from the named model and elasticity per product; replaces the prices table.

    When ``models`` is not given, the model is first fitted and saved in a
    fresh folder.  Also prints the ten largest discounts.
    """
    fitted = True
    if models is None:
        models = work_folder(spark, "product_prices") + "/models"
        fitted = fit_and_save_model(spark, tables, models, name)
    model = load_model(spark, models, name) if fitted else None
    summary = pricing.summarize_sales(load(spark, tables, "sales_periods"))
    prices = pricing.product_prices(summary, model)
    target = target or work_folder(spark, "product_prices") + "/prices"
    written = spark.read.parquet(write_keyed(prices, target))
    pricing.top_discounts(written).show(10, truncate=False)
    return written


def top_discounts(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest discounts from the latest price multiplier of each product."""
    prices = catalog.latest_feed(load(spark, tables, "feed_changes"), "prices")
    return pricing.top_discounts(prices)


# The results above stated in SQL (DuckDB), used by the tests to check the jobs.

SUMMARY_SQL = """
SELECT id, sum(coalesce(total_sales, 0)) AS total_sales, sum(coalesce(old_sales, 0)) AS old_sales,
       coalesce(avg(avg_price), 0) AS avg_price, coalesce(avg(max_price), 0) AS max_price,
       coalesce(avg(min_price), 0) AS min_price, coalesce(avg(old_avg_price), 0) AS old_avg_price
FROM (SELECT DISTINCT * FROM sales_periods) GROUP BY id
"""

SUMMARIZE_SALES_SQL = SUMMARY_SQL

PRICE_ELASTICITY_SQL = f"""
SELECT id, CASE WHEN old_sales + total_sales = 0 OR old_avg_price + avg_price = 0
                     OR old_avg_price - avg_price + 1 = 0 THEN NULL
                ELSE ((old_sales - total_sales) / (old_sales + total_sales))
                     / ((old_avg_price - avg_price + 1) / (old_avg_price + avg_price)) END AS price_elasticity
FROM ({SUMMARY_SQL})
"""

SALES_FEATURES_SQL = """
WITH v AS (SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts
           FROM (SELECT DISTINCT * FROM click_log)
           WHERE product_id IS NOT NULL
             AND regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$')),
d AS (SELECT product_id AS id, CAST(ts AS DATE) AS day,
             CAST(sum(CASE WHEN event_type = 'purchase' THEN coalesce("count", 1) END) AS DOUBLE) AS total_sales,
             avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
      FROM v WHERE ts IS NOT NULL GROUP BY ALL)
SELECT id, day, total_sales, avg_price, max_price, min_price,
       lag(avg_price) OVER w AS old_avg_price, lag(total_sales) OVER w AS old_sales
FROM d WINDOW w AS (PARTITION BY id ORDER BY day)
"""

TOP_DISCOUNTS_SQL = """
WITH l AS (SELECT id, arg_max(doc, seq) AS doc FROM feed_changes WHERE feed = 'prices' GROUP BY id),
p AS (SELECT id, TRY_CAST(json_extract_string(doc, '$.pred_price') AS DOUBLE) AS pred_price FROM l),
d AS (SELECT id, pred_price, CAST(ceil((1 - pred_price) * 100) AS BIGINT) AS discount FROM p
      WHERE pred_price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY discount DESC, id) AS INTEGER) AS rank, id, pred_price, discount
FROM d ORDER BY discount DESC, id LIMIT 10
"""
