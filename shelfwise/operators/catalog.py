"""Catalog assembly: feed conforming, latest changes per key, joins and catalog views.

The catalog has one row per product id.  Five feeds contribute columns:

    stock         count, atp
    images        link
    descriptions  title, mfg_brand_name, price, articleType, baseColour, gender,
                  masterCategory, subCategory, season
    scores        score
    prices        pred_price, price_elasticity

The latest change of a (feed, id) is found with ``max_by(doc, seq)``, which
each map task aggregates before the shuffle, so a product that owns a large
share of the change stream still shuffles one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.scalar import availability_flag, discounted_price
from shelfwise.schemas import FEED_DOCS

FEEDS = ("stock", "images", "descriptions", "scores", "prices")

# Catalog column -> field of its feed's document.
FEED_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    "stock": (("count", "count"), ("atp", "atp")),
    "images": (("link", "link"),),
    "descriptions": (("title", "productDisplayName"), ("mfg_brand_name", "brandName"),
                     ("price", "price"), ("articleType", "articleType"),
                     ("baseColour", "baseColour"), ("gender", "gender"),
                     ("masterCategory", "masterCategory"), ("subCategory", "subCategory"),
                     ("season", "season")),
    "scores": (("score", "score"),),
    "prices": (("pred_price", "pred_price"), ("price_elasticity", "price_elasticity")),
}

CATALOG_COLUMNS = ("id",) + tuple(c for f in FEEDS for c, _ in FEED_FIELDS[f])
SERVING_COLUMNS = CATALOG_COLUMNS + ("discountedPrice", "vec")

REBUILD_COLUMNS = ("id", "count", "atp", "link", "title", "mfg_brand_name", "price", "articleType",
                   "baseColour", "colour1", "gender", "masterCategory", "subCategory", "season",
                   "usage", "year", "product_description", "score", "pred_price", "price_elasticity",
                   "discountedPrice", "vec")

FEATURED_TYPES = ("Tshirts", "Shirts", "Casual Shoes", "Watches", "Handbags")
COMPLETE_REQUIRED = ("articleType", "mfg_brand_name", "title", "score", "price")


def decode_doc(doc: Column, feed: str) -> Column:
    """The document of a ``feed`` change as a struct of its declared fields.

    The mode is the default one.  Naming it keeps the optimizer from splitting the call
    into one parse of the document per field.
    """
    return F.from_json(doc, FEED_DOCS[feed], {"mode": "PERMISSIVE"})


def feed_columns(doc: Column, feed: str) -> list[Column]:
    """Catalog columns carried by a decoded ``feed`` document."""
    return [doc.getField(field).alias(col) for col, field in FEED_FIELDS[feed]]


# ---------------------------------------------------------------- conforming

def conform_stock(stock: DataFrame) -> DataFrame:
    return stock.select(F.col("id").cast("string").alias("id"), "count", "atp")


def conform_images(images: DataFrame) -> DataFrame:
    return images.select(F.col("id").cast("string").alias("id"), "link")


def conform_descriptions(descriptions: DataFrame) -> DataFrame:
    """Id as decimal text, display name copied to ``title``, brand to ``mfg_brand_name``."""
    rest = [c for c in descriptions.columns if c != "id"]
    return descriptions.select(F.col("id").cast("string").alias("id"),
                               F.col("productDisplayName").alias("title"),
                               F.col("brandName").alias("mfg_brand_name"), *rest)


def conform_scores(scores: DataFrame) -> DataFrame:
    key = "product_uid" if "product_uid" in scores.columns else "id"
    return scores.select(F.col(key).cast("string").alias("id"), F.col("score").cast("double"))


def conform_prices(prices: DataFrame) -> DataFrame:
    return prices.select(F.col("id").cast("string").alias("id"), "pred_price", "price_elasticity")


# ---------------------------------------------------------- change streams

def latest_feed(changes: DataFrame, feed: str) -> DataFrame:
    """Per id, the columns of the highest-``seq`` change of ``feed``."""
    latest = (changes.where(F.col("feed") == feed).groupBy("id")
              .agg(F.max_by("doc", "seq").alias("doc"), F.max("seq").alias("seq")))
    doc = decode_doc(F.col("doc"), feed)
    return latest.select("id", *feed_columns(doc, feed))


def state_aggregates() -> list[Column]:
    """Per-id aggregates holding each feed's winning document and its ``seq``.

    Shared by the batch merge and the streaming merge (where they are the
    state kept per id): the highest ``seq`` wins, so late and replayed
    changes never override a newer one and arrival order does not matter.
    """
    aggs = []
    for f in FEEDS:
        mine = F.col("feed") == f
        aggs.append(F.max_by(F.when(mine, F.col("doc")), F.when(mine, F.col("seq"))).alias(f"{f}_doc"))
        aggs.append(F.max(F.when(mine, F.col("seq"))).alias(f"{f}_seq"))
    return aggs


def catalog_state(changes: DataFrame) -> DataFrame:
    """One row per id with each feed's winning document and seq."""
    return changes.groupBy("id").agg(*state_aggregates())


def catalog_rows(state: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Decode the winning documents into catalog columns."""
    cols = [F.col("id")]
    for f in FEEDS:
        cols += feed_columns(decode_doc(F.col(f"{f}_doc"), f), f)
    if keep_seq:
        cols += [F.col(f"{f}_seq") for f in FEEDS]
    return state.select(*cols)


def merge_changes(changes: DataFrame) -> DataFrame:
    """Batch form of the streaming catalog merge: one row per id with any change."""
    return catalog_rows(catalog_state(changes))


def enrich(catalog: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Serving columns: discounted price, 0/1 stock flag and the stored title vector."""
    vecs = embeddings.select(F.col("id").cast("string").alias("id"), "vec")
    return (catalog.withColumn("discountedPrice", discounted_price(F.col("price"), F.col("pred_price")))
            .withColumn("atp", availability_flag(F.col("atp")))
            .join(vecs, "id", "left"))


def serving_catalog(changes: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Serving catalog from the whole change stream and the title vectors."""
    return enrich(merge_changes(changes), embeddings).select(*SERVING_COLUMNS)


# ---------------------------------------------------------------- assembly

def assemble_catalog(stock: DataFrame, images: DataFrame, descriptions: DataFrame,
                     scores: DataFrame, prices: DataFrame, how: str = "inner") -> DataFrame:
    """Five-way equi-join of conformed feeds on ``id``.

    ``how="inner"`` drops a product missing from any feed; ``"full_outer"``
    keeps every id of any feed with nulls for absent feeds.  Repeated rows of
    an id multiply.  No broadcast hints: every feed is product-sized, so the
    planner (with AQE) picks the strategy from runtime sizes.
    """
    out = stock
    for side in (images, descriptions, scores, prices):
        out = out.join(side, "id", how)
    return out


def rebuild_catalog(stock: DataFrame, images: DataFrame, descriptions: DataFrame,
                    scores: DataFrame, prices: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Full rebuild of the serving catalog from batch feeds (inner join)."""
    joined = assemble_catalog(conform_stock(stock), conform_images(images),
                              conform_descriptions(descriptions), conform_scores(scores),
                              conform_prices(prices), "inner")
    return enrich(joined, embeddings).select(*REBUILD_COLUMNS)


# ------------------------------------------------------------------- views

def complete_products(catalog: DataFrame, required: tuple[str, ...] = COMPLETE_REQUIRED) -> DataFrame:
    """Rows whose required columns are present and not the text ``null``."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull() & (F.col(c).cast("string") != "null")
    return catalog.where(cond)


def available_products(catalog: DataFrame, types: tuple[str, ...] = FEATURED_TYPES) -> DataFrame:
    """In-stock rows of the featured article types (exact match)."""
    return catalog.where((F.col("atp") == 1) & F.col("articleType").isin(*types))


def lookup_products(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole catalog rows of the asked ids; unknown ids give nothing."""
    return catalog.join(ids.select(F.col("id").cast("string").alias("id")).distinct(), "id", "left_semi")


def product_cards(catalog: DataFrame) -> DataFrame:
    """Display fields of a product card."""
    e = F.col("price_elasticity")
    return catalog.select(
        "id",
        F.substring("title", 1, 30).alias("title_short"),
        F.substring("mfg_brand_name", 1, 25).alias("brand_short"),
        F.coalesce(F.round(e * 100.0, 2), F.lit(0.0)).alias("elasticity_pct"),
        F.coalesce(e < 0, F.lit(False)).alias("elasticity_negative"),
        F.when(F.col("discountedPrice").isNotNull(),
               F.format_string("%.2f", F.round(F.col("discountedPrice"), 2))).alias("price_text"),
        (~F.coalesce(F.col("atp") > 0, F.lit(False))).alias("sold_out"),
    )


def featured_order() -> list[Column]:
    return [F.col("price_elasticity").asc_nulls_first(), F.col("pred_price").asc_nulls_first(),
            F.col("score").desc_nulls_last(), F.col("id").asc()]


def featured_products(catalog: DataFrame, n: int = 20, types: tuple[str, ...] = FEATURED_TYPES) -> DataFrame:
    """The ``n`` featured products, ranked; a global top-k (partial per partition)."""
    top = available_products(catalog, types).orderBy(*featured_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*featured_order())).cast("int").alias("rank"),
                      "id", "price_elasticity", "pred_price", "score")


# -------------------------------------------------------------- validation

def key_sources(stock: DataFrame, images: DataFrame, descriptions: DataFrame,
                scores_ids: DataFrame | None = None, prices_ids: DataFrame | None = None) -> DataFrame:
    """``(source, id)`` rows of the catalog feeds given, ids as text."""
    parts = [("stock", stock), ("images", images), ("descriptions", descriptions),
             ("scores", scores_ids), ("prices", prices_ids)]
    parts = [(n, df) for n, df in parts if df is not None]
    out = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("source"), F.col("id").cast("string").alias("id"))
        out = one if out is None else out.unionByName(one)
    return out


def catalog_gaps(keys: DataFrame) -> DataFrame:
    """Per id seen in any feed, which feeds carry it and whether all five do."""
    flags = [F.max(F.col("source") == f).alias(f"in_{f}") for f in FEEDS]
    out = keys.where(F.col("id").isNotNull()).groupBy("id").agg(*flags)
    complete = F.lit(True)
    for f in FEEDS:
        complete = complete & F.col(f"in_{f}")
    return out.withColumn("complete", complete)


def duplicate_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Every key value occurring in two or more rows of its source, with the row count."""
    out = None
    for name, df in sources.items():
        d = (df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("copies"))
             .where(F.col("copies") >= 2).select(F.lit(name).alias("source"), "id", "copies"))
        out = d if out is None else out.unionByName(d)
    return out


def id_counts(sources: dict[str, DataFrame], exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Rows and distinct non-null ids per source; ``exact=False`` uses HyperLogLog++.

    The sources' ids are tagged and unioned into one grouped aggregation, so
    all counts come from a single aggregation stage.
    """
    tagged = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"), F.col("id").cast("string").alias("id"))
        tagged = part if tagged is None else tagged.unionByName(part)
    distinct = (F.count_distinct("id").alias("distinct_ids") if exact
                else F.approx_count_distinct("id", rsd).cast("double").alias("distinct_estimate"))
    return every_source(tagged.groupBy("source").agg(F.count("*").alias("rows"), distinct), tuple(sources))


def every_source(counts: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """``counts`` with a row of zeros for each of the ``sources`` that has none."""
    names = counts.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    return names.join(counts, "source", "left").fillna(0)
