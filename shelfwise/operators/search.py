"""Search over the serving catalog as DataFrame joins.

A *requests* DataFrame (``query_id``, ``text``, optional ``qvec``) is answered
in one job, so replaying a whole request log costs one scan of the index.

Text relevance is BM25 (k1 = 1.2, b = 0.75, boost 3) summed over indexed
fields and distinct query terms; ``N``, ``df`` and ``avg_len`` are per field
over products with at least one token in it.  Query terms are equi-joined
to a postings table on ``(field, term)``.

Vector relevance is ``(1 + cosine) / 2`` in double; null and all-zero
vectors never match.  Exact nearest neighbours keep a per-partition top-k
(NumPy inside ``mapInPandas``) before one shuffle on ``query_id``, so the
query-product score matrix never becomes rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import FIELD_ANALYZER, edge_grams, tokens, words
from shelfwise.functions.vectors import usable
from shelfwise.sources.sinks import store
from shelfwise.sources.tables import work_folder

K1, B, BOOST = 1.2, 0.75, 3.0
FACET_FIELDS = ("mfg_brand_name", "articleType")

# Requests answered per exact vector pass; larger request sets run in blocks.
# A block's score matrix per Arrow batch is QUERY_BLOCK x batch rows doubles.
QUERY_BLOCK = 1024


# ------------------------------------------------------------------ index

def postings(catalog: DataFrame, fields: dict[str, str] = FIELD_ANALYZER) -> DataFrame:
    """``(field, id, term, tf, len)``: term frequency and field length per product."""
    per_field = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f), a).alias("toks"))
                                    for f, a in fields.items()]))
    x = (catalog.select("id", per_field.alias("f"))
         .select("id", F.col("f.field").alias("field"), F.col("f.toks").alias("toks"))
         .where(F.size("toks") > 0).withColumn("len", F.size("toks")))
    return (x.select("field", "id", "len", F.explode("toks").alias("term"))
            .groupBy("field", "id", "term", "len").agg(F.count("*").alias("tf")))


def term_statistics(post: DataFrame) -> DataFrame:
    """``(field, term, df, occurrences, docs, avg_len)`` from the postings."""
    terms = post.groupBy("field", "term").agg(F.count("*").alias("df"), F.sum("tf").alias("occurrences"))
    fields = (post.select("field", "id", "len").distinct().groupBy("field")
              .agg(F.count("*").alias("docs"), F.avg("len").alias("avg_len")))
    # One row per indexed field: a bounded broadcast.
    return terms.join(F.broadcast(fields), "field")


def query_terms(requests: DataFrame, fields: dict[str, str] = FIELD_ANALYZER) -> DataFrame:
    """Distinct ``(query_id, field, term)`` of each request text under each field's analyzer."""
    per_field = F.explode(F.array(*[F.struct(F.lit(f).alias("field"),
                                             F.array_distinct(tokens(F.col("text"), a)).alias("toks"))
                                    for f, a in fields.items()]))
    return (requests.where(F.col("text").isNotNull()).select("query_id", per_field.alias("f"))
            .select("query_id", F.col("f.field").alias("field"), F.explode("f.toks").alias("term")))


def text_search(post: DataFrame, stats: DataFrame, requests: DataFrame, boost: float = BOOST,
                broadcast_rows: int = 1_000_000, fields: dict[str, str] = FIELD_ANALYZER) -> DataFrame:
    """``(query_id, id, irscore)`` for every product matching at least one query term.

    Query terms are joined to the term statistics first (small), then to the
    postings; the query side is broadcast when a count shows it fits, so a
    very common term (``men`` in ``gender``) does not skew a shuffle.
    """
    q = query_terms(requests, fields).join(stats, ["field", "term"])
    if q.count() <= broadcast_rows:
        q = F.broadcast(q)
    idf = F.log(1.0 + (F.col("docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm_tf = F.col("tf") / (F.col("tf") + K1 * (1.0 - B + B * F.col("len") / F.col("avg_len")))
    return (post.join(q, ["field", "term"])
            .groupBy("query_id", "id").agg(F.sum(F.lit(boost) * idf * norm_tf).alias("irscore")))


def round_significant(x: Column, digits: int = 9) -> Column:
    """``x`` rounded to ``digits`` significant digits, so summation order cannot reorder ties."""
    return F.format_string(f"%.{digits - 1}e", x).cast("double")


def results_page(hits: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """Best ``n`` hits by relevance, then reordered by relevance, score and elasticity.

    The business score only reorders within the cut.  Both rankings are
    ``row_number`` windows per query whose rank filter Spark turns into a
    partial group limit before the shuffle.
    """
    h = hits.withColumn("irscore", round_significant(F.col("irscore")))
    cut = Window.partitionBy("query_id").orderBy(F.col("irscore").desc(), F.col("id").asc())
    top = h.withColumn("_r", F.row_number().over(cut)).where(F.col("_r") <= n).drop("_r")
    cards = catalog.select("id", "score", "price_elasticity", "discountedPrice", "title")
    page = top.join(cards, "id", "left")
    order = Window.partitionBy("query_id").orderBy(
        F.col("irscore").desc(), F.col("score").desc_nulls_last(),
        F.col("price_elasticity").asc_nulls_first(), F.col("id").asc())
    return page.select("query_id", F.row_number().over(order).cast("int").alias("rank"), "id", "irscore",
                       "score", "price_elasticity", "discountedPrice", "title")


# ------------------------------------------------------------------ facets

def facet_counts(hits: DataFrame, catalog: DataFrame, fields: tuple[str, ...] = FACET_FIELDS,
                 buckets: int = 10) -> DataFrame:
    """``(query_id, facet, value, count, total_hits)``: top values among each request's hits."""
    h = hits.select("query_id", "id").join(catalog.select("id", *fields), "id")
    total = h.groupBy("query_id").agg(F.count("*").alias("total_hits"))
    long = h.select("query_id", F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value"))
                                                    for f in fields])).alias("fv"))
    counts = (long.select("query_id", "fv.facet", "fv.value").where(F.col("value").isNotNull())
              .groupBy("query_id", "facet", "value").agg(F.count("*").alias("count")))
    w = Window.partitionBy("query_id", "facet").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= buckets).drop("_r")
    return top.join(total, "query_id").select("query_id", "facet", "value", "count", "total_hits")


# ------------------------------------------------------------------ vectors

def vector_candidates(catalog: DataFrame) -> DataFrame:
    """Products with a usable vector."""
    return catalog.select("id", "vec").where(usable(F.col("vec")))


_TOPK_SCHEMA = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("id", T.StringType()),
                             T.StructField("vscore", T.DoubleType())])
_ANSWERS = "query_id bigint, rank int, id string, vscore double"


def _topk_body(shared, k: int):
    """``mapInPandas`` body: each partition's best ``k`` products per request.

    Arrow batches are scored one at a time and merged into a running top-k
    per request, so memory stays at one batch's score matrix plus ``k``
    candidates per request, whatever the partition size.  Everything the
    executors run is defined inside this factory, so it ships with the task.
    """
    def best_k(ids, scores):
        # Per row, the k best entries by (score desc, id asc); a vectorized
        # k-th-value cut keeps the survivors (ties included), ordered exactly.
        m, n = scores.shape
        take = min(k, n)
        kth = np.partition(-scores, take - 1, axis=1)[:, take - 1] if n > take else None
        out_ids = np.empty((m, take), dtype=object)
        out_scores = np.empty((m, take))
        for i in range(m):
            row_ids = ids if ids.ndim == 1 else ids[i]
            cand = np.nonzero(-scores[i] <= kth[i])[0] if kth is not None else np.arange(n)
            order = sorted(cand.tolist(), key=lambda j: (-scores[i, j], row_ids[j]))[:take]
            out_ids[i] = row_ids[order]
            out_scores[i] = scores[i, order]
        return out_ids, out_scores

    def run(batches):
        qids, qmat = shared.value
        best = None
        for pdf in batches:
            if pdf.empty:
                continue
            v = np.asarray([np.asarray(x, dtype=np.float64) for x in pdf["vec"]])
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            top = best_k(np.asarray(pdf["id"].tolist(), dtype=object), (1.0 + qmat @ v.T) / 2.0)
            if best is not None:
                top = best_k(np.concatenate([best[0], top[0]], axis=1), np.concatenate([best[1], top[1]], axis=1))
            best = top
        if best is None:
            return
        take = best[0].shape[1]
        yield pd.DataFrame({"query_id": np.repeat(qids, take), "id": best[0].reshape(-1),
                            "vscore": best[1].reshape(-1).astype(np.float64)})
    return run


def _rank_top(scored: DataFrame, k: int, score: str = "vscore") -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col(score).desc(), F.col("id").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", score))


def vector_search(catalog: DataFrame, requests: DataFrame, k: int = 100,
                  block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest products of every request by ``(1 + cosine) / 2``, ranked, ties by id.

    Requests are answered in blocks of at most ``block``, whose vectors are
    broadcast.  Each product partition keeps its own top ``k`` per request, and
    one window per request merges those.  Where one block isn't enough, the
    answers of each are written before the next starts, so neither the plan nor
    the driver's memory grows with the number of requests.
    """
    spark = catalog.sparkSession

    def nearest(products: DataFrame, asked: tuple[np.ndarray, np.ndarray]) -> DataFrame:
        shared = spark.sparkContext.broadcast(asked)
        return _rank_top(products.mapInPandas(_topk_body(shared, k), _TOPK_SCHEMA), k)

    products = vector_candidates(catalog)
    blocks = _request_blocks(requests.select("query_id", "qvec").where(usable(F.col("qvec"))), block)
    first, second = next(blocks, None), next(blocks, None)
    if first is None:
        return spark.createDataFrame([], _ANSWERS)
    if second is None:
        return nearest(products, first)
    folder = work_folder(spark, "vector_search")
    products = store(products, f"{folder}/products")
    for asked in chain((first, second), blocks):
        nearest(products, asked).write.mode("append").parquet(f"{folder}/answers")
    # Ranked again, as rows that repeat a query_id may lie in different blocks.
    return _rank_top(spark.read.schema(_ANSWERS).parquet(f"{folder}/answers"), k)


def _request_blocks(requests: DataFrame, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors of up to ``block`` requests at a time, fetched partition by partition."""
    rows = requests.toLocalIterator()
    while chunk := list(islice(rows, block)):
        vectors = np.asarray([r["qvec"] for r in chunk], dtype=np.float64)
        yield (np.asarray([r["query_id"] for r in chunk], dtype=np.int64),
               vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def scored_pairs(pairs: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """``vscore`` of given ``(query_id, id)`` pairs, computed by Arrow batch."""
    @F.arrow_udf("double")
    def relevance(asked: pa.Array, product: pa.Array) -> pa.Array:
        a, b = (x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(x), -1)
                for x in (asked, product))
        cosine = np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
        return pa.array((1.0 + cosine) / 2.0)

    reqs = requests.select("query_id", "qvec").where(usable(F.col("qvec")))
    s = pairs.select("query_id", "id").join(vector_candidates(catalog), "id").join(reqs, "query_id")
    return s.select("query_id", "id", relevance("qvec", "vec").alias("vscore"))


def hybrid_search(text_hits: DataFrame, catalog: DataFrame, requests: DataFrame, k: int = 100) -> DataFrame:
    """Nearest ``k`` among each request's text matches: text only filters, the vector scores."""
    return _rank_top(scored_pairs(text_hits, catalog, requests), k)


# ------------------------------------------------------------ autocomplete

def suggestion_grams(suggestions: DataFrame, min_len: int = 3, max_len: int = 7) -> DataFrame:
    """Distinct ``(query, gram)``: word prefixes of 3 to 7 code points, accents kept."""
    w = suggestions.select("query", F.explode(words(F.col("query"))).alias("word"))
    return (w.select("query", F.explode(edge_grams(F.col("word"), min_len, max_len)).alias("gram"))
            .distinct())


def autocomplete(grams: DataFrame, suggestions: DataFrame, requests: DataFrame, n: int = 10,
                 max_edits: int = 2, prefix_len: int = 3, max_len: int = 7) -> DataFrame:
    """Top ``n`` fuzzy prefix suggestions per request.

    Query words are cut to ``max_len`` characters.  A word matches a suggestion
    when they share the first ``prefix_len`` characters and the smallest edit
    distance to one of its grams is at most ``max_edits``.  Each distinct word is
    compared once with each distinct gram, however many requests and
    suggestions have them; only matches are joined back.
    ``irscore`` sums ``1 / (1 + d)`` over matching words; ranking is
    ``irscore`` desc, ``count`` desc (nulls last), ``query`` asc.
    """
    asked = (requests.where(F.col("text").isNotNull())
             .select("query_id", F.explode(words(F.col("text"))).alias("word"))
             .where(F.length("word") >= prefix_len)
             .select("query_id", F.substring("word", 1, max_len).alias("w")))
    typed = asked.select("w").distinct().withColumn("p", F.substring("w", 1, prefix_len))
    known = grams.select("gram").distinct().withColumn("p", F.substring("gram", 1, prefix_len))
    near = (typed.join(known, "p").where(F.abs(F.length("w") - F.length("gram")) <= max_edits)
            .withColumn("d", F.levenshtein(F.col("w"), F.col("gram"), max_edits)).where(F.col("d") >= 0))
    best = near.join(grams, "gram").groupBy("w", "query").agg(F.min("d").alias("d"))
    scored = (asked.join(best, "w").groupBy("query_id", "query").agg(F.sum(1.0 / (1.0 + F.col("d"))).alias("irscore"))
              .join(suggestions.select("query", "count").distinct(), "query"))
    w = Window.partitionBy("query_id").orderBy(F.col("irscore").desc(), F.col("count").desc_nulls_last(),
                                               F.col("query").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("query_id", "rank", F.col("query").alias("suggestion"), "count", "irscore"))


def phrase(text: str) -> Column:
    """A typed text in lower case, with single spaces for white space inside and none around it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def searched_phrases(searches: DataFrame) -> DataFrame:
    """Distinct (query, visitor) of the searches that showed a product."""
    return (searches.where(F.exists("shown", lambda item: item.isNotNull()))
            .select(phrase("text").alias("query"), "visitor").where("query != ''").distinct())


def popular_phrases(suggestions: DataFrame, searched: DataFrame) -> DataFrame:
    """Suggestions with one more count for each visitor who searched for the phrase."""
    visitors = searched.groupBy("query").agg(F.count("visitor").alias("count"))
    known = suggestions.select(phrase("query").alias("query"), F.coalesce("count", F.lit(0)).alias("count"))
    return known.where("query != ''").unionByName(visitors).groupBy("query").agg(F.sum("count").alias("count"))
