"""Catalog jobs: conforming, assembly, validation, the serving catalog and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, upserts
from shelfwise.sources import load, work_folder, write_keyed, write_snapshot
from shelfwise.sources.sinks import store


def serving(spark: SparkSession, tables: str) -> DataFrame:
    """The serving catalog computed in batch from the whole change stream.

    Equal to the final table of the streaming merge and enrichment.
    """
    return catalog.serving_catalog(load(spark, tables, "feed_changes"), load(spark, tables, "title_embeddings"))


def conform_product_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The description feed ready for joining: id as text, title and brand copies."""
    out = catalog.conform_descriptions(load(spark, tables, "product_feed"))
    return out.select("id", "title", "mfg_brand_name", "productDisplayName", "brandName", "price",
                      "articleType", "baseColour", "colour1", "gender", "masterCategory", "subCategory",
                      "season", "usage", "year", "product_description")


def _batch_feeds(spark: SparkSession, tables: str, scores: DataFrame | None = None,
                 prices: DataFrame | None = None):
    if scores is None or prices is None:
        changes = load(spark, tables, "feed_changes").where(F.col("feed").isin("scores", "prices"))
        latest = catalog.catalog_rows(catalog.catalog_state(changes), keep_seq=True)
        if scores is None:
            scores = latest.where(F.col("scores_seq").isNotNull()).select("id", "score")
        if prices is None:
            prices = latest.where(F.col("prices_seq").isNotNull()).select("id", "pred_price", "price_elasticity")
    return (load(spark, tables, "stock_feed"), load(spark, tables, "image_feed"),
            load(spark, tables, "product_feed"), scores, prices)


def assemble_catalog_outer(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join of the five feeds: partial products are kept."""
    stock, images, descriptions, scores, prices = _batch_feeds(spark, tables)
    joined = catalog.assemble_catalog(
        catalog.conform_stock(stock), catalog.conform_images(images),
        catalog.conform_descriptions(descriptions).select("id", "title", "price"),
        catalog.conform_scores(scores), catalog.conform_prices(prices).select("id", "pred_price"),
        "full_outer")
    return joined.select("id", "count", "atp", "link", "title", "price", "score", "pred_price")


def rebuild_plan(spark: SparkSession, tables: str, scores: DataFrame | None = None,
                 prices: DataFrame | None = None) -> DataFrame:
    stock, images, descriptions, scores, prices = _batch_feeds(spark, tables, scores, prices)
    return catalog.rebuild_catalog(stock, images, descriptions, scores, prices,
                                   load(spark, tables, "title_embeddings"))


def rebuild_catalog(spark: SparkSession, tables: str, target: str | None = None,
                    scores: DataFrame | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Full rebuild of the serving catalog (inner join); writes it keyed by id and reports counts."""
    target = target or work_folder(spark, "rebuild_catalog") + "/serving_catalog"
    written = spark.read.parquet(write_keyed(rebuild_plan(spark, tables, scores, prices), target))
    stock, images, descriptions, scores_df, prices_df = _batch_feeds(spark, tables, scores, prices)
    catalog.id_counts({"stock_feed": stock, "image_feed": images, "product_feed": descriptions,
                       "scores": catalog.conform_scores(scores_df), "prices": catalog.conform_prices(prices_df),
                       "catalog": written}).show(truncate=False)
    return written


def feed_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and exact distinct ids per feed and of the inner-joined catalog.

    The scores and prices counts come from one pass over the change stream,
    grouped by feed; replayed changes (same seq) count once.
    """
    feeds = catalog.id_counts({
        "stock_feed": load(spark, tables, "stock_feed"),
        "image_feed": load(spark, tables, "image_feed"),
        "product_feed": load(spark, tables, "product_feed"),
        "title_embeddings": load(spark, tables, "title_embeddings"),
        "catalog": rebuild_plan(spark, tables),
    })
    changes = (load(spark, tables, "feed_changes").select("seq", "feed", "id")
               .where(F.col("feed").isin("scores", "prices")).distinct()
               .groupBy(F.col("feed").alias("source"))
               .agg(F.count("*").alias("rows"), F.count_distinct("id").alias("distinct_ids")))
    return feeds.unionByName(catalog.every_source(changes, ("scores", "prices")))


def feed_counts_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and HyperLogLog++ distinct estimates of the feed ids, click products and sessions."""
    rsd = 0.01
    feeds = catalog.id_counts({name: load(spark, tables, name) for name in
                               ("stock_feed", "image_feed", "product_feed", "title_embeddings")}, exact=False, rsd=rsd)
    # The click log is the largest table: both of its estimates come from one scan.
    clicks = load(spark, tables, "click_log").agg(
        F.count("product_id").alias("p_rows"), F.approx_count_distinct("product_id", rsd).alias("p_est"),
        F.count("user_session").alias("s_rows"), F.approx_count_distinct("user_session", rsd).alias("s_est"))
    both = clicks.select(F.explode(F.array(
        F.struct(F.lit("click_log_products").alias("source"), F.col("p_rows").alias("rows"),
                 F.col("p_est").cast("double").alias("distinct_estimate")),
        F.struct(F.lit("click_log_sessions").alias("source"), F.col("s_rows").alias("rows"),
                 F.col("s_est").cast("double").alias("distinct_estimate")))).alias("r")).select("r.*")
    return feeds.unionByName(both)


def duplicate_feed_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Key values that occur more than once in a feed, with their row counts."""
    return catalog.duplicate_keys({
        "product_feed": load(spark, tables, "product_feed").select(F.col("id").cast("string").alias("id")),
        "image_feed": load(spark, tables, "image_feed").select("id"),
        "stock_feed": load(spark, tables, "stock_feed").select("id"),
        "id_mapping": load(spark, tables, "id_mapping").select(F.col("product_id").alias("id")),
        "title_embeddings": load(spark, tables, "title_embeddings").select("id"),
    })


def catalog_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Which of the five feeds carry each product id."""
    changes = (load(spark, tables, "feed_changes").where(F.col("feed").isin("scores", "prices"))
               .select(F.col("feed").alias("source"), "id"))
    keys = catalog.key_sources(load(spark, tables, "stock_feed"), load(spark, tables, "image_feed"),
                               load(spark, tables, "product_feed")).unionByName(changes)
    out = catalog.catalog_gaps(keys)
    return out.select("id", *[F.col(f"in_{f}") for f in catalog.FEEDS], "complete")


def complete_products(spark: SparkSession, tables: str) -> DataFrame:
    """Serving products with article type, brand, title, score and price all present."""
    return catalog.complete_products(serving(spark, tables)).select(
        "id", "title", "mfg_brand_name", "articleType", "score", "price")


def available_products(spark: SparkSession, tables: str) -> DataFrame:
    """In-stock serving products of the five featured article types."""
    return catalog.available_products(serving(spark, tables)).select("id", "articleType")


def lookup_products(spark: SparkSession, tables: str) -> DataFrame:
    """Detail rows for every product id named in the cart and wishlist log."""
    asked = load(spark, tables, "cart_actions").where(F.col("id").isNotNull()).select("id")
    return catalog.lookup_products(serving(spark, tables), asked).select(
        "id", "title", "price", "discountedPrice", "atp", "score")


def product_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Product-card display fields of every serving product."""
    return catalog.product_cards(serving(spark, tables))


def featured_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 featured products."""
    return catalog.featured_products(serving(spark, tables))


def decode_feed_changes(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Typed columns of each change, by feed; changes whose doc is not a JSON object are rejected.

    One pass: every distinct change is written once with its typed columns and
    a ``valid`` flag; rejects are the ``valid=false`` part, kept whole.
    """
    changes = load(spark, tables, "feed_changes").distinct()
    docs = {f: catalog.decode_doc(F.col("doc"), f) for f in catalog.FEEDS}
    wanted = {"stock": ("count", "atp"), "images": ("link",),
              "descriptions": ("title", "mfg_brand_name", "price", "articleType"),
              "scores": ("score",), "prices": ("pred_price", "price_elasticity")}
    typed = [F.from_json(F.col("doc"), "id string").getField("id").alias("doc_id")]
    for f, names in wanted.items():
        fields = dict(catalog.FEED_FIELDS[f])
        for name in names:
            typed.append(F.when(F.col("feed") == f, docs[f].getField(fields[name])).alias(name))
    flagged = changes.select("*", *typed, F.json_object_keys(F.col("doc")).isNotNull().alias("valid"))
    target = target or work_folder(spark, "decode_feed_changes") + "/changes"
    good = store(flagged, target, ["valid"]).where("valid")
    return good.select("seq", "feed", "id", "doc_id", *[n for names in wanted.values() for n in names])


def upsert_replace_stock(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Stock table with its change stream applied as whole-row replacements."""
    changes = load(spark, tables, "feed_changes").where(F.col("feed") == "stock")
    doc = catalog.decode_doc(F.col("doc"), "stock")
    typed = changes.select("id", "seq", doc.getField("count").alias("count"), doc.getField("atp").alias("atp"))
    out = upserts.upsert_replace(load(spark, tables, "stock_feed"), typed)
    target = target or work_folder(spark, "upsert_replace_stock") + "/stock"
    return spark.read.parquet(write_keyed(out, target))


def upsert_patch_catalog(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Catalog (stock plus score) patched by the stock and scores changes."""
    changes = load(spark, tables, "feed_changes").where(F.col("feed").isin("stock", "scores"))
    state = catalog.catalog_state(changes)
    typed = catalog.catalog_rows(state, keep_seq=True).select(
        "id", "count", "atp", "stock_seq", "score", "scores_seq")
    current = load(spark, tables, "stock_feed").withColumn("score", F.lit(None).cast("double"))
    out = upserts.upsert_patch(current, typed, {"stock": ("count", "atp"), "scores": ("score",)})
    target = target or work_folder(spark, "upsert_patch_catalog") + "/catalog"
    return spark.read.parquet(write_keyed(out, target)).select("id", "count", "atp", "score")


# The results above stated in SQL (DuckDB), used by the tests to check the jobs.

def _json(doc: str, field: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return f"json_extract_string({doc}, '$.{field}')"
    return f"TRY_CAST(json_extract_string({doc}, '$.{field}') AS {sql_type})"


_DOC_TYPES = {"count": "BIGINT", "atp": "INTEGER", "price": "DOUBLE", "score": "DOUBLE",
              "pred_price": "DOUBLE", "price_elasticity": "DOUBLE"}


def _merged_columns() -> str:
    cols = []
    for feed in catalog.FEEDS:
        for col, field in catalog.FEED_FIELDS[feed]:
            expr = _json("doc", field, _DOC_TYPES.get(col, "VARCHAR"))
            cols.append(f'max(CASE WHEN feed = \'{feed}\' THEN {expr} END) AS "{col}"')
    return ",\n       ".join(cols)


MAINTAIN_CATALOG_SQL = f"""
SELECT id,
       {_merged_columns()}
FROM (SELECT feed, id, arg_max(doc, seq) AS doc FROM feed_changes GROUP BY feed, id)
GROUP BY id
"""

SERVING_SQL = f"""
SELECT c.id, c."count", CASE WHEN c.atp IS NULL THEN NULL WHEN c.atp = 0 THEN 0 ELSE 1 END AS atp,
       link, title, mfg_brand_name, price, articleType, baseColour, gender, masterCategory, subCategory, season,
       score, pred_price, price_elasticity, price * pred_price AS discountedPrice, e.vec
FROM ({MAINTAIN_CATALOG_SQL}) c LEFT JOIN title_embeddings e ON c.id = e.id
"""

MAINTAIN_SERVING_CATALOG_SQL = SERVING_SQL

COMPLETE_PRODUCTS_SQL = f"""
SELECT id, title, mfg_brand_name, articleType, score, price FROM ({SERVING_SQL})
WHERE articleType IS NOT NULL AND mfg_brand_name IS NOT NULL AND title IS NOT NULL AND score IS NOT NULL
  AND price IS NOT NULL AND articleType <> 'null' AND mfg_brand_name <> 'null' AND title <> 'null'
"""

FEATURED_TYPES_SQL = "('Tshirts', 'Shirts', 'Casual Shoes', 'Watches', 'Handbags')"

AVAILABLE_PRODUCTS_SQL = f"""
SELECT id, articleType FROM ({SERVING_SQL}) WHERE atp = 1 AND articleType IN {FEATURED_TYPES_SQL}
"""

FEATURED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price_elasticity ASC NULLS FIRST, pred_price ASC NULLS FIRST,
                                        score DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, price_elasticity, pred_price, score
FROM ({SERVING_SQL}) WHERE atp = 1 AND articleType IN {FEATURED_TYPES_SQL}
ORDER BY rank LIMIT 20
"""

LOOKUP_PRODUCTS_SQL = f"""
SELECT id, title, price, discountedPrice, atp, score FROM ({SERVING_SQL})
WHERE id IN (SELECT id FROM cart_actions WHERE id IS NOT NULL)
"""

PRODUCT_CARDS_SQL = f"""
SELECT id, substr(title, 1, 30) AS title_short, substr(mfg_brand_name, 1, 25) AS brand_short,
       coalesce(round(price_elasticity * 100, 2), 0) AS elasticity_pct,
       coalesce(price_elasticity < 0, false) AS elasticity_negative,
       printf('%.2f', round(discountedPrice, 2)) AS price_text, NOT coalesce(atp > 0, false) AS sold_out
FROM ({SERVING_SQL})
"""

_LATEST_SQL = "SELECT id, arg_max(doc, seq) AS doc FROM feed_changes WHERE feed = '{feed}' GROUP BY id"

LATEST_SCORES_SQL = f"SELECT id, {_json('doc', 'score', 'DOUBLE')} AS score FROM ({_LATEST_SQL.format(feed='scores')})"
LATEST_PRICES_SQL = (f"SELECT id, {_json('doc', 'pred_price', 'DOUBLE')} AS pred_price, "
                     f"{_json('doc', 'price_elasticity', 'DOUBLE')} AS price_elasticity "
                     f"FROM ({_LATEST_SQL.format(feed='prices')})")

CONFORM_PRODUCT_FEED_SQL = """
SELECT CAST(id AS VARCHAR) AS id, productDisplayName AS title, brandName AS mfg_brand_name, productDisplayName,
       brandName, price, articleType, baseColour, colour1, gender, masterCategory, subCategory, season, usage, year,
       product_description
FROM product_feed
"""

ASSEMBLE_CATALOG_OUTER_SQL = f"""
WITH d AS (SELECT CAST(id AS VARCHAR) AS id, productDisplayName AS title, price FROM product_feed),
sc AS ({LATEST_SCORES_SQL}), pr AS ({LATEST_PRICES_SQL})
SELECT coalesce(s.id, i.id, d.id, sc.id, pr.id) AS id, s."count", s.atp, i.link, d.title, d.price, sc.score,
       pr.pred_price
FROM stock_feed s
FULL JOIN image_feed i ON s.id = i.id
FULL JOIN d ON coalesce(s.id, i.id) = d.id
FULL JOIN sc ON coalesce(s.id, i.id, d.id) = sc.id
FULL JOIN pr ON coalesce(s.id, i.id, d.id, sc.id) = pr.id
"""

REBUILD_CATALOG_SQL = f"""
WITH sc AS ({LATEST_SCORES_SQL}), pr AS ({LATEST_PRICES_SQL})
SELECT s.id, s."count", CASE WHEN s.atp IS NULL THEN NULL WHEN s.atp = 0 THEN 0 ELSE 1 END AS atp, i.link,
       d.productDisplayName AS title, d.brandName AS mfg_brand_name, d.price, d.articleType, d.baseColour, d.colour1,
       d.gender, d.masterCategory, d.subCategory, d.season, d.usage, d.year, d.product_description, sc.score,
       pr.pred_price, pr.price_elasticity, d.price * pr.pred_price AS discountedPrice, e.vec
FROM stock_feed s
JOIN image_feed i ON s.id = i.id
JOIN product_feed d ON s.id = CAST(d.id AS VARCHAR)
JOIN sc ON s.id = sc.id
JOIN pr ON s.id = pr.id
LEFT JOIN title_embeddings e ON s.id = e.id
"""

FEED_COUNTS_SQL = f"""
SELECT 'stock_feed' AS source, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM stock_feed
UNION ALL SELECT 'image_feed', count(*), count(DISTINCT id) FROM image_feed
UNION ALL SELECT 'product_feed', count(*), count(DISTINCT CAST(id AS VARCHAR)) FROM product_feed
UNION ALL SELECT 'title_embeddings', count(*), count(DISTINCT id) FROM title_embeddings
UNION ALL SELECT 'scores', count(DISTINCT seq), count(DISTINCT id) FROM feed_changes WHERE feed = 'scores'
UNION ALL SELECT 'prices', count(DISTINCT seq), count(DISTINCT id) FROM feed_changes WHERE feed = 'prices'
UNION ALL SELECT 'catalog', count(*), count(DISTINCT id) FROM ({REBUILD_CATALOG_SQL})
"""

DUPLICATE_FEED_KEYS_SQL = """
SELECT 'product_feed' AS source, CAST(id AS VARCHAR) AS id, count(*) AS copies FROM product_feed
  WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'image_feed', id, count(*) FROM image_feed WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'stock_feed', id, count(*) FROM stock_feed WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'id_mapping', product_id, count(*) FROM id_mapping WHERE product_id IS NOT NULL GROUP BY 2
  HAVING count(*) >= 2
UNION ALL SELECT 'title_embeddings', id, count(*) FROM title_embeddings WHERE id IS NOT NULL GROUP BY 2
  HAVING count(*) >= 2
"""

CATALOG_GAPS_SQL = """
WITH k AS (SELECT 'stock' AS s, id FROM stock_feed
           UNION ALL SELECT 'images', id FROM image_feed
           UNION ALL SELECT 'descriptions', CAST(id AS VARCHAR) FROM product_feed
           UNION ALL SELECT 'scores', id FROM feed_changes WHERE feed = 'scores'
           UNION ALL SELECT 'prices', id FROM feed_changes WHERE feed = 'prices')
SELECT id, bool_or(s = 'stock') AS in_stock, bool_or(s = 'images') AS in_images,
       bool_or(s = 'descriptions') AS in_descriptions, bool_or(s = 'scores') AS in_scores,
       bool_or(s = 'prices') AS in_prices,
       bool_or(s = 'stock') AND bool_or(s = 'images') AND bool_or(s = 'descriptions') AND bool_or(s = 'scores')
         AND bool_or(s = 'prices') AS complete
FROM k WHERE id IS NOT NULL GROUP BY id
"""

DECODE_FEED_CHANGES_SQL = f"""
SELECT seq, feed, id, json_extract_string(doc, '$.id') AS doc_id,
       CASE WHEN feed = 'stock' THEN {_json('doc', 'count', 'BIGINT')} END AS "count",
       CASE WHEN feed = 'stock' THEN {_json('doc', 'atp', 'INTEGER')} END AS atp,
       CASE WHEN feed = 'images' THEN {_json('doc', 'link', 'VARCHAR')} END AS link,
       CASE WHEN feed = 'descriptions' THEN {_json('doc', 'productDisplayName', 'VARCHAR')} END AS title,
       CASE WHEN feed = 'descriptions' THEN {_json('doc', 'brandName', 'VARCHAR')} END AS mfg_brand_name,
       CASE WHEN feed = 'descriptions' THEN {_json('doc', 'price', 'DOUBLE')} END AS price,
       CASE WHEN feed = 'descriptions' THEN {_json('doc', 'articleType', 'VARCHAR')} END AS articleType,
       CASE WHEN feed = 'scores' THEN {_json('doc', 'score', 'DOUBLE')} END AS score,
       CASE WHEN feed = 'prices' THEN {_json('doc', 'pred_price', 'DOUBLE')} END AS pred_price,
       CASE WHEN feed = 'prices' THEN {_json('doc', 'price_elasticity', 'DOUBLE')} END AS price_elasticity
FROM (SELECT DISTINCT * FROM feed_changes) WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
"""

UPSERT_REPLACE_STOCK_SQL = f"""
WITH n AS (SELECT id, {_json('doc', 'count', 'BIGINT')} AS "count", {_json('doc', 'atp', 'INTEGER')} AS atp
           FROM ({_LATEST_SQL.format(feed='stock')}))
SELECT id, "count", atp FROM n
UNION ALL SELECT id, "count", atp FROM stock_feed WHERE id NOT IN (SELECT id FROM n)
"""

UPSERT_PATCH_CATALOG_SQL = f"""
WITH st AS (SELECT id, {_json('doc', 'count', 'BIGINT')} AS "count", {_json('doc', 'atp', 'INTEGER')} AS atp
            FROM ({_LATEST_SQL.format(feed='stock')})),
sc AS ({LATEST_SCORES_SQL})
SELECT coalesce(s.id, st.id, sc.id) AS id,
       CASE WHEN st.id IS NOT NULL THEN st."count" ELSE s."count" END AS "count",
       CASE WHEN st.id IS NOT NULL THEN st.atp ELSE s.atp END AS atp,
       sc.score
FROM stock_feed s FULL JOIN st ON s.id = st.id FULL JOIN sc ON coalesce(s.id, st.id) = sc.id
"""
