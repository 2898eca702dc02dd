"""Storefront request bodies: validation, routing to topics and click decoding.

A body is ``{"topic": <string>, "message": <object or array of objects>}``.
Bodies are parsed once into VARIANT for the structural checks; click
messages are decoded with the declared message schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.scalar import parse_event_time
from shelfwise.schemas import CLICK_MESSAGE

CLICK_TOPIC = "clogs"

_ENVELOPE = T.StructType([T.StructField("topic", T.StringType()), T.StructField("message", T.StringType())])


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def with_reason(requests: DataFrame) -> DataFrame:
    """Add ``reason``, the first failing check of the body, null for a routable body.

    ``invalid_json``: not JSON; ``not_object``: not a JSON object; ``no_topic``:
    topic missing or not a string; ``bad_message``: message missing or neither
    an object nor an array of objects.
    """
    v = F.try_parse_json(F.col("body"))
    topic = F.try_variant_get(v, "$.topic", "variant")
    message = F.try_variant_get(v, "$.message", "variant")
    elements = F.try_variant_get(v, "$.message", "array<variant>")
    msg_kind = _kind(message)
    good_message = (msg_kind.startswith("OBJECT<")
                    | (msg_kind.startswith("ARRAY<")
                       & F.forall(elements, lambda e: _kind(e).startswith("OBJECT<"))))
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
              .when(~_kind(v).startswith("OBJECT<"), F.lit("not_object"))
              .when(~F.coalesce(_kind(topic) == "STRING", F.lit(False)), F.lit("no_topic"))
              .when(~F.coalesce(good_message, F.lit(False)), F.lit("bad_message")))
    return requests.withColumn("reason", reason)


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Whole bodies that cannot be routed, with their reason."""
    return with_reason(requests).where(F.col("reason").isNotNull())


def _elements(body: Column) -> Column:
    v = F.try_parse_json(body)
    message = F.try_variant_get(v, "$.message", "variant")
    return F.when(_kind(message).startswith("OBJECT<"), F.array(message)).otherwise(
        F.try_variant_get(v, "$.message", "array<variant>"))


def route_requests(requests: DataFrame) -> DataFrame:
    """One record per message element of every routable body: topic and compact JSON value."""
    ok = with_reason(requests).where(F.col("reason").isNull())
    return (ok.select("request_id", F.try_variant_get(F.try_parse_json("body"), "$.topic", "string").alias("topic"),
                      F.posexplode(_elements(F.col("body"))).alias("pos", "elem"))
            .select("request_id", F.col("pos").cast("int").alias("pos"), "topic",
                    F.to_json(F.col("elem")).alias("value")))


def route_or_reject(requests: DataFrame) -> DataFrame:
    """Routed records and rejects in one pass over the bodies.

    Each routable body yields its elements (``status = "routed"``: request_id,
    pos, topic, value); each other body yields one record (``status =
    "rejected"``: request_id, reason, body).  One scan feeds both outputs.
    """
    r = with_reason(requests)
    v = F.try_parse_json(F.col("body"))
    topic = F.try_variant_get(v, "$.topic", "string")
    routed = F.transform(_elements(F.col("body")), lambda e, i: F.struct(
        F.lit("routed").alias("status"), i.cast("int").alias("pos"), topic.alias("topic"),
        F.to_json(e).alias("value"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("body")))
    rejected = F.array(F.struct(
        F.lit("rejected").alias("status"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("string").alias("value"),
        F.col("reason").alias("reason"), F.col("body").alias("body")))
    out = r.select("request_id", F.explode(F.when(F.col("reason").isNull(), routed).otherwise(rejected)).alias("o"))
    return out.select("request_id", "o.*")


def click_messages(requests: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Typed click events, one per message element of routable bodies of ``topic``.

    The message is decoded with the declared click schema: a JSON number
    product id becomes its decimal text, an absent count is null.
    """
    ok = with_reason(requests).where(F.col("reason").isNull())
    env = F.from_json(F.col("body"), _ENVELOPE)
    msgs = (ok.withColumn("env", env).where(F.col("env.topic") == topic)
            .select("request_id", *[c for c in ("received_at",) if c in requests.columns],
                    F.posexplode(F.from_json(F.col("env.message"), T.ArrayType(CLICK_MESSAGE))).alias("pos", "m")))
    return msgs.select("request_id", *[c for c in ("received_at",) if c in requests.columns],
                       F.col("pos").cast("int").alias("pos"),
                       parse_event_time(F.col("m.event_time")).alias("event_time"),
                       F.col("m.event_type").alias("event_type"), F.col("m.product_id").alias("product_id"),
                       F.col("m.price").alias("price"), F.col("m.user_session").alias("user_session"),
                       F.col("m.count").alias("count"))
