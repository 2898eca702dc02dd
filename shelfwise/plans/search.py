"""Search jobs: index building, text, vector and hybrid search, facets and autocomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import catalog, embedding, neighbours, search
from shelfwise.plans.catalog import serving
from shelfwise.sources import ensure_folder, load, work_folder, write_snapshot
from shelfwise.sources.sinks import read_snapshot, store


def _requests(spark: SparkSession, tables: str, mode: str, need_text: bool = True,
              need_vec: bool = False) -> DataFrame:
    r = load(spark, tables, "search_requests").where(F.col("mode") == mode)
    if need_text:
        r = r.where(F.col("text").isNotNull())
    if need_vec:
        r = r.where(F.col("qvec").isNotNull())
    return r.select("query_id", "text", "qvec")


def build_search_index(spark: SparkSession, tables: str, index: str | None = None) -> str:
    """Save what searches read in the folder ``index``, and return that folder.

    It holds the serving catalog, its postings and terms, and the prefixes of the
    suggestion phrases.  Searches that get the folder as ``index`` don't read the
    change stream again; the others build what they need for themselves.  A later
    call with the same folder replaces the tables by a new version.
    """
    index = index or work_folder(spark, "search_index")
    _write_text_index(store(serving(spark, tables), f"{index}/catalog"), index)
    edge_grams(spark, tables, f"{index}/grams")
    return index


def _write_text_index(products: DataFrame, index: str) -> tuple[DataFrame, DataFrame]:
    post = store(search.postings(products), f"{index}/postings")
    return post, store(search.term_statistics(post), f"{index}/terms")


def _catalog(spark: SparkSession, tables: str, index: str | None) -> DataFrame:
    return read_snapshot(spark, f"{index}/catalog") if index else serving(spark, tables)


def _text_index(spark: SparkSession, tables: str, index: str | None) -> tuple[DataFrame, DataFrame]:
    """Postings and terms of the saved index, or new ones."""
    if index:
        return read_snapshot(spark, f"{index}/postings"), read_snapshot(spark, f"{index}/terms")
    return _write_text_index(serving(spark, tables), work_folder(spark, "text_index"))


def term_statistics(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Document frequency and occurrences per (field, term), with field doc counts and mean lengths."""
    _, terms = _text_index(spark, tables, index)
    return terms.select("field", "term", "df", "occurrences", "docs", "avg_len")


def text_search(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """BM25 relevance of every matching product for every text request."""
    return search.text_search(*_text_index(spark, tables, index), _requests(spark, tables, "text"))


def search_results_page(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Result page of every text request: best 20, reordered by business fields."""
    return search.results_page(text_search(spark, tables, index), _catalog(spark, tables, index))


def text_facets(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Brand and article-type facets over all text matches of each facet request."""
    hits = search.text_search(*_text_index(spark, tables, index), _requests(spark, tables, "facets"))
    return search.facet_counts(hits, _catalog(spark, tables, index))


def vector_search(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """The 100 nearest products of every vector request."""
    return search.vector_search(_catalog(spark, tables, index), _requests(spark, tables, "vector", False, True))


def vector_facets(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Brand and article-type facets over the 100 nearest products of each vector request."""
    return search.facet_counts(vector_search(spark, tables, index), _catalog(spark, tables, index))


def hybrid_search(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Nearest 100 among the text matches of every hybrid request."""
    reqs = _requests(spark, tables, "hybrid", True, True)
    hits = search.text_search(*_text_index(spark, tables, index), reqs)
    return search.hybrid_search(hits, _catalog(spark, tables, index), reqs)


def approx_vector_search(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Approximate 100 nearest products per vector request, for request sets too large to compare exhaustively."""
    asked = _requests(spark, tables, "vector", False, True)
    return neighbours.approx_vector_search(_catalog(spark, tables, index), asked)


def complete_title_vectors(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """A vector for every titled product: the stored one, or one encoded from the title.

    The completed catalog replaces the one in the folder ``index``, so that later searches
    there find new products too.
    """
    target = index or work_folder(spark, "complete_title_vectors")
    products = _catalog(spark, tables, index)
    if index is None:
        products = store(products, f"{target}/catalog")
    completed = store(embedding.complete_vectors(products), f"{target}/catalog")
    return completed.where("title IS NOT NULL").select("id", "origin", "vec")


def related_products(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """The ten products in stock that are most similar to each product, for its page."""
    in_stock = F.coalesce(F.col("atp") == 1, F.lit(False))
    return neighbours.related(_catalog(spark, tables, index).select("id", "vec", in_stock.alias("available")))


def edge_grams(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Prefix index of the suggestion phrases, saved for autocomplete."""
    target = target or work_folder(spark, "edge_grams") + "/grams"
    return spark.read.parquet(write_snapshot(search.suggestion_grams(load(spark, tables, "suggestion_log")), target))


def refresh_suggestions(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Add what visitors search for to the suggestion table, and write it for :func:`autocomplete`.

    The folder ``target`` also remembers who searched for what, so a later run with it, on the same
    or on newer searches, counts no visitor twice.
    """
    target = target or work_folder(spark, "suggestions")
    seen = spark.read.schema("query string, visitor string").parquet(ensure_folder(spark, f"{target}/visitors"))
    found = search.searched_phrases(load(spark, tables, "search_log"))
    same = found["query"].eqNullSafe(seen["query"]) & found["visitor"].eqNullSafe(seen["visitor"])
    found.join(seen, same, "left_anti").write.mode("append").parquet(f"{target}/visitors")
    # An interrupted run may have left some pairs twice.
    seen = spark.read.schema(seen.schema).parquet(f"{target}/visitors").distinct()
    return store(search.popular_phrases(load(spark, tables, "suggestion_log"), seen), f"{target}/phrases")


def autocomplete(spark: SparkSession, tables: str, index: str | None = None,
                 suggestions: str | None = None) -> DataFrame:
    """Top 10 fuzzy prefix suggestions for every suggest request.

    ``suggestions`` is a folder of :func:`refresh_suggestions`, to be used instead of the suggestion log.
    """
    if suggestions:
        phrases = read_snapshot(spark, f"{suggestions}/phrases")
        grams = search.suggestion_grams(phrases)
    else:
        phrases = load(spark, tables, "suggestion_log")
        grams = read_snapshot(spark, f"{index}/grams") if index else edge_grams(spark, tables)
    return search.autocomplete(grams, phrases, _requests(spark, tables, "suggest"))


def embed_titles(spark: SparkSession, tables: str) -> DataFrame:
    """384-value vectors of every catalog title and every request text, one shared encoder."""
    enc = embedding.hashing_encoder()
    titles = (catalog.conform_descriptions(load(spark, tables, "product_feed"))
              .select(F.lit("title").alias("kind"), F.col("id").alias("key"), F.col("title").alias("text")))
    texts = (load(spark, tables, "search_requests")
             .select(F.lit("query").alias("kind"), F.col("query_id").cast("string").alias("key"), "text"))
    return embedding.embed_text(titles.unionByName(texts), "text", enc)


def replay_search_requests(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Every request of the search log answered by its mode, in one result table.

    Rows: ``query_id, mode, rank, item, score, facet, count``; ``item`` is a
    product id, a suggestion phrase or a facet value.
    """
    # The serving catalog feeds every mode, so it is written once.
    index = index or build_search_index(spark, tables)
    s = _catalog(spark, tables, index)
    post, terms = _text_index(spark, tables, index)
    all_reqs = load(spark, tables, "search_requests").select("query_id", "mode", "text", "qvec")

    def reqs(mode, text=True, vec=False):
        r = all_reqs.where(F.col("mode") == mode)
        if text:
            r = r.where(F.col("text").isNotNull())
        if vec:
            r = r.where(F.col("qvec").isNotNull())
        return r

    def shape(df, mode, item, score, rank="rank", facet=None, count=None):
        return df.select("query_id", F.lit(mode).alias("mode"), F.col(rank).cast("int").alias("rank"),
                         F.col(item).cast("string").alias("item"), F.col(score).cast("double").alias("score"),
                         (F.col(facet) if facet else F.lit(None)).cast("string").alias("facet"),
                         (F.col(count) if count else F.lit(None)).cast("bigint").alias("count"))

    text_r = reqs("text")
    page = search.results_page(search.text_search(post, terms, text_r), s)
    vec = search.vector_search(s, reqs("vector", text=False, vec=True))
    hyb_r = reqs("hybrid", vec=True)
    hyb = search.hybrid_search(search.text_search(post, terms, hyb_r), s, hyb_r)
    fac = search.facet_counts(search.text_search(post, terms, reqs("facets")), s)
    fac = fac.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id", "facet").orderBy(F.col("count").desc(), F.col("value").asc())))
    sug = search.autocomplete(read_snapshot(spark, f"{index}/grams"), load(spark, tables, "suggestion_log"),
                              reqs("suggest"))
    # The featured list (at most 20 rows) is one scalar subquery, exploded per request.
    top = catalog.featured_products(s)
    listed = top.select(F.sort_array(F.collect_list(F.struct("rank", "id", "score")))).scalar()
    feat = (reqs("featured", text=False).select("query_id", F.explode(listed).alias("f"))
            .select("query_id", "f.rank", "f.id", "f.score"))
    return (shape(page, "text", "id", "irscore")
            .unionByName(shape(vec, "vector", "id", "vscore"))
            .unionByName(shape(hyb, "hybrid", "id", "vscore"))
            .unionByName(shape(fac, "facets", "value", "count", facet="facet", count="total_hits"))
            .unionByName(shape(sug, "suggest", "suggestion", "irscore", count="count"))
            .unionByName(shape(feat, "featured", "id", "score")))


# The results above stated in SQL (DuckDB), used by the tests.  The analyzers are the same regular expressions
# (RE2 and Java agree on these classes), generated per indexed field.

def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _tokens_sql(expr: str, analyzer: str) -> str:
    from shelfwise.functions.text import SIMPLE_TOKEN, STANDARD_TOKEN

    pattern = STANDARD_TOKEN if analyzer == "standard" else SIMPLE_TOKEN
    return f"regexp_extract_all(lower({expr}), {_sql_literal(pattern)})"


def _postings_sql() -> str:
    from shelfwise.functions.text import FIELD_ANALYZER
    from shelfwise.plans.catalog import SERVING_SQL

    per_field = "\n  UNION ALL ".join(f"SELECT id, '{f}' AS field, {_tokens_sql(f, a)} AS toks FROM s"
                                      for f, a in FIELD_ANALYZER.items())
    return f"""
WITH s AS ({SERVING_SQL}),
x AS (SELECT field, id, toks, len(toks) AS n FROM ({per_field}) WHERE len(toks) > 0)
SELECT field, id, term, n AS len, count(*) AS tf FROM (SELECT field, id, n, unnest(toks) AS term FROM x) GROUP BY ALL
"""


POSTINGS_SQL = _postings_sql()

TERM_STATISTICS_SQL = f"""
WITH p AS ({POSTINGS_SQL}),
t AS (SELECT field, term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS occurrences FROM p GROUP BY ALL),
f AS (SELECT field, count(*) AS docs, avg(len) AS avg_len FROM (SELECT DISTINCT field, id, len FROM p) GROUP BY field)
SELECT t.field, t.term, t.df, t.occurrences, f.docs, f.avg_len FROM t JOIN f USING (field)
"""


def _requests_sql(mode: str, text: bool = True, vec: bool = False) -> str:
    cond = [f"mode = '{mode}'"] + (["text IS NOT NULL"] if text else []) + (["qvec IS NOT NULL"] if vec else [])
    return f"SELECT query_id, text, qvec FROM search_requests WHERE {' AND '.join(cond)}"


def _text_hits_sql(mode: str, vec: bool = False) -> str:
    from shelfwise.functions.text import FIELD_ANALYZER

    per_field = "\n  UNION ALL ".join(
        f"SELECT query_id, '{f}' AS field, unnest({_tokens_sql('text', a)}) AS term FROM q"
        for f, a in FIELD_ANALYZER.items())
    return f"""
WITH t AS ({TERM_STATISTICS_SQL}),
p AS ({POSTINGS_SQL}),
q AS ({_requests_sql(mode, True, vec)}),
qt AS (SELECT DISTINCT query_id, field, term FROM ({per_field}))
SELECT qt.query_id, p.id,
       sum(3 * ln(1 + (t.docs - t.df + 0.5) / (t.df + 0.5)) * p.tf
           / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.len / t.avg_len))) AS irscore
FROM qt JOIN p USING (field, term) JOIN t USING (field, term)
GROUP BY qt.query_id, p.id
"""


TEXT_SEARCH_SQL = _text_hits_sql("text")


def _serving():
    from shelfwise.plans.catalog import SERVING_SQL

    return SERVING_SQL


SEARCH_RESULTS_PAGE_SQL = f"""
WITH h AS (SELECT query_id, id, CAST(printf('%.8e', irscore) AS DOUBLE) AS irscore FROM ({TEXT_SEARCH_SQL})),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY irscore DESC, id) AS r FROM h)
        WHERE r <= 20),
s AS ({_serving()})
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY irscore DESC, score DESC NULLS LAST,
                                                      price_elasticity ASC NULLS FIRST, id) AS INTEGER) AS rank,
       top.id, irscore, score, price_elasticity, discountedPrice, title
FROM top LEFT JOIN s USING (id)
"""


def _facets_sql(hits: str) -> str:
    return f"""
WITH h AS ({hits}), s AS ({_serving()}),
j AS (SELECT h.query_id, s.mfg_brand_name, s.articleType FROM h JOIN s USING (id)),
tot AS (SELECT query_id, count(*) AS total_hits FROM j GROUP BY ALL),
c AS (SELECT query_id, 'mfg_brand_name' AS facet, mfg_brand_name AS value, count(*) AS "count" FROM j
      WHERE mfg_brand_name IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT query_id, 'articleType', articleType, count(*) FROM j WHERE articleType IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id, facet ORDER BY "count" DESC, value) AS rn FROM c)
SELECT query_id, facet, value, "count", total_hits FROM r JOIN tot USING (query_id) WHERE rn <= 10
"""


TEXT_FACETS_SQL = _facets_sql(_text_hits_sql("facets"))

_USABLE = "{v} IS NOT NULL AND list_max(list_transform({v}, lambda x: abs(x))) > 0"


def _vector_top_sql(pairs: str) -> str:
    return f"""
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, vscore FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY vscore DESC, id) AS rank FROM ({pairs}))
WHERE rank <= 100
"""


VECTOR_SEARCH_SQL = _vector_top_sql(f"""
  WITH s AS ({_serving()}),
  c AS (SELECT id, CAST(vec AS DOUBLE[]) AS vec FROM s WHERE {_USABLE.format(v='vec')}),
  q AS (SELECT query_id, CAST(qvec AS DOUBLE[]) AS qvec FROM ({_requests_sql('vector', False, True)})
        WHERE {_USABLE.format(v='qvec')})
  SELECT q.query_id, c.id, (1 + list_cosine_similarity(q.qvec, c.vec)) / 2 AS vscore FROM q, c""")

HYBRID_SEARCH_SQL = _vector_top_sql(f"""
  WITH h AS ({_text_hits_sql('hybrid', vec=True)}), s AS ({_serving()}),
  c AS (SELECT id, CAST(vec AS DOUBLE[]) AS vec FROM s WHERE {_USABLE.format(v='vec')}),
  q AS (SELECT query_id, CAST(qvec AS DOUBLE[]) AS qvec FROM ({_requests_sql('hybrid', True, True)})
        WHERE {_USABLE.format(v='qvec')})
  SELECT h.query_id, h.id, (1 + list_cosine_similarity(q.qvec, c.vec)) / 2 AS vscore
  FROM h JOIN c USING (id) JOIN q USING (query_id)""")

VECTOR_FACETS_SQL = _facets_sql(VECTOR_SEARCH_SQL)

EDGE_GRAMS_SQL = """
WITH w AS (SELECT query, unnest(string_split_regex(lower(query), '\\s+')) AS word FROM suggestion_log)
SELECT DISTINCT query, substr(word, 1, n) AS gram FROM w, range(3, 8) t(n)
WHERE length(word) >= 3 AND n <= length(word)
"""

AUTOCOMPLETE_SQL = f"""
WITH g AS ({EDGE_GRAMS_SQL}),
s AS (SELECT DISTINCT query, "count" FROM suggestion_log),
q AS ({_requests_sql('suggest')}),
w AS (SELECT query_id, pos, substr(word, 1, 7) AS w FROM (
        SELECT query_id, unnest(string_split_regex(lower(text), '\\s+')) AS word,
               generate_subscripts(string_split_regex(lower(text), '\\s+'), 1) AS pos FROM q)
      WHERE length(word) >= 3),
m AS (SELECT w.query_id, w.pos, g.query, min(levenshtein(w.w, g.gram)) AS d
      FROM w JOIN g ON substr(w.w, 1, 3) = substr(g.gram, 1, 3) GROUP BY ALL HAVING min(levenshtein(w.w, g.gram)) <= 2),
sc AS (SELECT m.query_id, s.query, s."count", sum(1.0 / (1 + d)) AS irscore FROM m JOIN s USING (query) GROUP BY ALL)
SELECT query_id, CAST(rank AS INTEGER) AS rank, query AS suggestion, "count", irscore FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY irscore DESC, "count" DESC NULLS LAST, query) AS rank
  FROM sc) WHERE rank <= 10
"""


def unanswered_search_requests(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Requests of the search log that get no answer in their mode, with the reason.

    ``no_text`` (a text mode without usable text), ``no_vector`` (a vector mode
    without a usable query vector), ``unknown_mode``, or ``no_match`` (nothing
    matched).  Answers come from :func:`replay_search_requests`, so the report
    agrees with what the log replay returns.
    """
    from shelfwise.functions.text import words
    from shelfwise.functions.vectors import usable

    answered = replay_search_requests(spark, tables, index).select("query_id").distinct()
    reqs = load(spark, tables, "search_requests").select("query_id", "mode", "text", "qvec")
    mode = F.col("mode")
    needs_text = mode.isin("text", "facets", "suggest", "hybrid")
    needs_vec = mode.isin("vector", "hybrid")
    has_text = F.coalesce(F.size(words(F.col("text"))) > 0, F.lit(False))
    has_vec = F.coalesce(usable(F.col("qvec")), F.lit(False))
    reason = (F.when(~F.coalesce(mode.isin("text", "facets", "suggest", "hybrid", "vector", "featured"),
                                 F.lit(False)), F.lit("unknown_mode"))
              .when(needs_text & ~has_text, F.lit("no_text"))
              .when(needs_vec & ~has_vec, F.lit("no_vector"))
              .otherwise(F.lit("no_match")))
    return reqs.join(answered, "query_id", "left_anti").select("query_id", "mode", reason.alias("reason"))

_PHRASE_SQL = r"trim(regexp_replace(lower({0}), '[\s\x0B\x{{85}}\pZ]+', ' ', 'g'))"
REFRESH_SUGGESTIONS_SQL = f"""
WITH s AS (SELECT {_PHRASE_SQL.format('text')} AS query, count(DISTINCT visitor) AS n FROM search_log
           WHERE list_count(shown) > 0 GROUP BY 1),
p AS (SELECT {_PHRASE_SQL.format('query')} AS query, coalesce("count", 0) AS n FROM suggestion_log
      UNION ALL SELECT query, n FROM s)
SELECT query, CAST(sum(n) AS BIGINT) AS count FROM p WHERE query <> '' GROUP BY query
"""
