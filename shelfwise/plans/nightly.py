"""The nightly chain: score products, price them, then rebuild the serving catalog.

Each step writes its table before the next starts, so pricing runs only
after scoring succeeded and the rebuild reads the freshly written tables
(which also cuts the lineage between steps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import catalog as catalog_jobs
from shelfwise.plans import pricing as pricing_jobs
from shelfwise.plans import scoring as scoring_jobs
from shelfwise.sources import work_folder

NIGHTLY_COLUMNS = ("id", "count", "atp", "title", "price", "score", "pred_price", "price_elasticity",
                   "discountedPrice", "vec")


def nightly_catalog_refresh(spark: SparkSession, tables: str, workspace: str | None = None,
                            models: str | None = None) -> DataFrame:
    """Run scoring, pricing and the catalog rebuild in order; the rebuilt serving catalog."""
    root = workspace or work_folder(spark, "nightly_catalog_refresh")
    scores = scoring_jobs.product_scores(spark, tables, target=f"{root}/scores")
    prices = pricing_jobs.product_prices(spark, tables, models=models, target=f"{root}/prices")
    served = catalog_jobs.rebuild_catalog(spark, tables, target=f"{root}/serving_catalog",
                                          scores=scores, prices=prices)
    return served.select(*NIGHTLY_COLUMNS)
