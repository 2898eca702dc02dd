"""Pricing: daily sales features, their per-product summary, elasticity and the price model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.scalar import discount_percent, event_day, parse_event_time
from shelfwise.functions.scalar import price_elasticity as elasticity

# Model inputs, in the order the price model expects them.
MODEL_FEATURES = ("old_sales", "total_sales", "min_price", "max_price", "avg_price", "old_avg_price")

SALES_COLUMNS = ("id", "day", "total_sales", "avg_price", "max_price", "min_price",
                 "old_avg_price", "old_sales")


def daily_sales(clicks: DataFrame) -> DataFrame:
    """Per (product, UTC day): units purchased and price statistics of the day's events.

    Rows without a product or a parseable event time are ignored; late rows
    count in their event day.  ``total_sales`` is null on days without a
    purchase.
    """
    ts = parse_event_time(F.col("event_time"))
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return (clicks.where(F.col("product_id").isNotNull())
            .withColumn("ts", ts).where(F.col("ts").isNotNull())
            .withColumn("day", event_day(F.col("ts")))
            .groupBy(F.col("product_id").alias("id"), "day")
            .agg(F.sum(F.when(purchase, F.coalesce(F.col("count"), F.lit(1)))).cast("double").alias("total_sales"),
                 F.avg("price").alias("avg_price"), F.max("price").alias("max_price"),
                 F.min("price").alias("min_price")))


def with_previous_day(daily: DataFrame) -> DataFrame:
    """Attach the previous active day's mean price and units of the same product.

    The window runs over one row per product and day, so even the hottest
    product contributes one row per day.
    """
    w = Window.partitionBy("id").orderBy("day")
    return (daily.withColumn("old_avg_price", F.lag("avg_price").over(w))
            .withColumn("old_sales", F.lag("total_sales").over(w))
            .select(*SALES_COLUMNS))


def sales_features(clicks: DataFrame) -> DataFrame:
    """Daily sales features per product from deduplicated clicks."""
    return with_previous_day(daily_sales(clicks))


def summarize_sales(periods: DataFrame, by: tuple[str, ...] = ("id",)) -> DataFrame:
    """The six model inputs per product, or per group ``by``: summed units, unweighted means of daily prices.

    Null units count as 0 in the sums; means skip nulls and a null mean
    becomes 0.  Repeated (id, day) rows are whole copies and count once.
    """
    p = periods.select(*{"id", "day", *by}, "total_sales", "old_sales", "avg_price", "max_price",
                       "min_price", "old_avg_price", *(["price_ratio"] if "price_ratio" in periods.columns else []))
    return (p.distinct().groupBy(*by)
            .agg(F.sum(F.coalesce("total_sales", F.lit(0.0))).alias("total_sales"),
                 F.sum(F.coalesce("old_sales", F.lit(0.0))).alias("old_sales"),
                 *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c)
                   for c in ("avg_price", "max_price", "min_price", "old_avg_price")],
                 *([F.avg("price_ratio").alias("label")] if "price_ratio" in p.columns else [])))


def price_elasticity(summary: DataFrame) -> DataFrame:
    """Arc price elasticity per product from its summarized sales."""
    return summary.select("id", elasticity(F.col("old_sales"), F.col("total_sales"),
                                           F.col("old_avg_price"), F.col("avg_price")).alias("price_elasticity"))


def train_price_model(summary: DataFrame, label: str = "label", max_iter: int = 100):
    """Fit an ordinary least-squares model of ``label`` on the six model inputs.

    A ``Pipeline`` of ``VectorAssembler`` (which records the feature order)
    and ``LinearRegression`` without regularization.  The normal-equation
    solver aggregates the Gram matrix across the cluster; it falls back to
    L-BFGS on a singular matrix, whose fitted values are still the
    least-squares ones.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                                  regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                                  standardization=False, solver="auto", maxIter=max_iter, tol=1e-12)
    return Pipeline(stages=[assembler, regression]).fit(summary.where(F.col(label).isNotNull()))


def backtest_price_model(periods: DataFrame) -> DataFrame:
    """Per week the error of the price model fitted on all earlier weeks, and that of their mean label.

    An example is a product's week.  The sums that determine a least-squares fit are taken per
    week and added up over the weeks, so no week is fitted again: one row per week is solved here.
    """
    week = F.trunc("day", "week")
    examples = (summarize_sales(periods.withColumn("week", week), ("id", "week")).where(F.col("label").isNotNull())
                .withColumn("x", F.array(F.lit(1.0), *MODEL_FEATURES)))
    terms = len(MODEL_FEATURES) + 1
    pairs = [(i, j) for i in range(terms) for j in range(i, terms)]
    sums = examples.groupBy("week").agg(
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).alias("xx"),
        F.array(*(F.sum(F.col("x")[i] * F.col("label")) for i in range(terms))).alias("xy")).orderBy("week").collect()

    fits, xx, xy = [], np.zeros((terms, terms)), np.zeros(terms)
    for row in sums:
        if fits or xx.any():
            # Columns of one scale; columns that depend on each other may have any fit.
            scale = np.sqrt(np.diag(xx)) + (np.diag(xx) == 0)
            solved = np.linalg.pinv(xx / np.outer(scale, scale), rcond=1e-13, hermitian=True) @ (xy / scale) / scale
            fits.append((row["week"], solved.tolist(), float(xy[0] / xx[0, 0])))
        for (i, j), value in zip(pairs, row["xx"]):
            xx[i, j] += value
            xx[j, i] = xx[i, j]
        xy += row["xy"]

    fitted = periods.sparkSession.createDataFrame(fits, "week date, fit array<double>, mean double")
    predicted = sum((F.col("x")[i] * F.col("fit")[i] for i in range(1, terms)), F.col("fit")[0])
    error = lambda prediction: F.sqrt(F.avg(F.pow(prediction - F.col("label"), F.lit(2.0))))
    # One row per week is broadcast.
    return (examples.join(F.broadcast(fitted), "week").groupBy("week")
            .agg(F.count("*").alias("products"), error(predicted).alias("rmse"),
                 error(F.col("mean")).alias("baseline_rmse")))


def predict_price(summary: DataFrame, model) -> DataFrame:
    """``pred_price`` per product: the model's multiplier on list price, null without a model."""
    if model is None:
        return summary.withColumn("pred_price", F.lit(None).cast("double"))
    return model.transform(summary).withColumnRenamed("prediction", "pred_price").drop("features")


def product_prices(summary: DataFrame, model) -> DataFrame:
    """Price multiplier and elasticity per product."""
    priced = predict_price(summary, model)
    return priced.select("id", F.col("pred_price").cast("double").alias("pred_price"),
                         elasticity(F.col("old_sales"), F.col("total_sales"),
                                    F.col("old_avg_price"), F.col("avg_price")).alias("price_elasticity"))


def top_discounts(prices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest discounts implied by the price multipliers, ranked.

    ``orderBy().limit()`` plans as a global top-k where every partition keeps
    only its own best ``n`` rows before the single final merge.
    """
    d = (prices.where(F.col("pred_price").isNotNull())
         .withColumn("discount", discount_percent(F.col("pred_price")))
         .orderBy(F.col("discount").desc(), F.col("id").asc()).limit(n))
    return d.select(F.row_number().over(Window.orderBy(F.col("discount").desc(), F.col("id").asc()))
                    .cast("int").alias("rank"), "id", "pred_price", "discount")
