"""Declared schemas of the input tables and of the JSON documents they carry.

Readers always pass these schemas, so no job depends on schema inference and
a streaming source can be opened before any file exists.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLICK_LOG = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("count", T.LongType()),
])

PUSH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PRODUCT_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("productDisplayName", T.StringType()),
    T.StructField("brandName", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("articleType", T.StringType()),
    T.StructField("baseColour", T.StringType()),
    T.StructField("colour1", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("masterCategory", T.StringType()),
    T.StructField("subCategory", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("usage", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("product_description", T.StringType()),
])

IMAGE_FEED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("link", T.StringType()),
])

STOCK_FEED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("atp", T.IntegerType()),
])

ID_MAPPING = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_uid", T.StringType()),
])

VECTOR = T.ArrayType(T.FloatType())

TITLE_EMBEDDINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vec", VECTOR),
])

SALES_PERIODS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("old_avg_price", T.DoubleType()),
    T.StructField("old_sales", T.DoubleType()),
    T.StructField("price_ratio", T.DoubleType()),
])

SUGGESTION_LOG = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("count", T.LongType()),
])

CART_ACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("acted_at", T.TimestampType()),
    T.StructField("cart_id", T.StringType()),
    T.StructField("list", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("discountedPrice", T.DoubleType()),
])

FEED_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("qvec", VECTOR),
    T.StructField("asked_at", T.TimestampType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("searched_at", T.TimestampType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("shown", T.ArrayType(T.StringType())),
])

CLICK_VISITORS = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("visitor", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "click_log": CLICK_LOG,
    "push_requests": PUSH_REQUESTS,
    "product_feed": PRODUCT_FEED,
    "image_feed": IMAGE_FEED,
    "stock_feed": STOCK_FEED,
    "id_mapping": ID_MAPPING,
    "title_embeddings": TITLE_EMBEDDINGS,
    "sales_periods": SALES_PERIODS,
    "suggestion_log": SUGGESTION_LOG,
    "cart_actions": CART_ACTIONS,
    "feed_changes": FEED_CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "search_log": SEARCH_LOG,
    "click_visitors": CLICK_VISITORS,
}

# Documents of the change stream, one schema per feed.  Ids are declared as
# text so that a JSON number id decodes to its decimal text.
STOCK_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("atp", T.IntegerType()),
])

IMAGES_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("link", T.StringType()),
])

DESCRIPTIONS_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("productDisplayName", T.StringType()),
    T.StructField("brandName", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("articleType", T.StringType()),
    T.StructField("baseColour", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("masterCategory", T.StringType()),
    T.StructField("subCategory", T.StringType()),
    T.StructField("season", T.StringType()),
])

SCORES_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

PRICES_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pred_price", T.DoubleType()),
    T.StructField("price_elasticity", T.DoubleType()),
])

FEED_DOCS: dict[str, T.StructType] = {
    "stock": STOCK_DOC,
    "images": IMAGES_DOC,
    "descriptions": DESCRIPTIONS_DOC,
    "scores": SCORES_DOC,
    "prices": PRICES_DOC,
}

# One click message inside a storefront request body.
CLICK_MESSAGE = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("count", T.LongType()),
])
