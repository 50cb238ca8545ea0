"""Search jobs over a data folder holding ``hotel_docs`` and ``search_log``.

The index is built from the stored documents, written under the shared work
folder (postings sorted by term) and read back, as a serving system would; the
search jobs then run against that stored index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.operators import display
from lodgeline.operators import search as se
from lodgeline.operators import searchlog as sl
from lodgeline.operators.corrections import corrections, searched_words
from lodgeline.session import derived_path, materialize
from lodgeline.sources.tables import read_hotel_docs, read_search_log, table_version

DEFAULT_QUERY = "valmora beach"


def stored_index(spark: SparkSession, data_dir: str) -> se.SearchIndex:
    """The index of ``hotel_docs`` in the work folder, built once per version of the
    documents and then shared by every search of the session."""
    version = f"{data_dir}:{table_version(spark, data_dir, 'hotel_docs')}"
    path = derived_path(spark, "index", version,
                        lambda out: se.write_index(read_hotel_docs(spark, data_dir), out))
    return se.read_index(spark, path)


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term postings (doc_id, field, term, tf, dl) of every stored hotel document."""
    return stored_index(spark, data_dir).postings.select(*se.POSTING_COLUMNS)


def search_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched field: documents with a token, total tokens, average length."""
    return stored_index(spark, data_dir).field_stats.select("field", "n", "tokens", "avgdl")


def search_score(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """BM25 score of every stored document holding a token of ``q``."""
    return se.search_score(stored_index(spark, data_dir), q)


def search_top_k(spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY, offset: int = 0,
                 size: int = se.DEFAULT_SIZE) -> DataFrame:
    """The hits at positions offset+1 .. offset+size for ``q`` with their full stored rows."""
    docs = read_hotel_docs(spark, data_dir)
    return se.search_top_k(stored_index(spark, data_dir), docs, q, offset, size)


def search_batch(spark: SparkSession, data_dir: str, size: int = se.DEFAULT_SIZE) -> DataFrame:
    """The top hits of every logged request, keystroke repeats included."""
    return se.search_batch(stored_index(spark, data_dir), read_search_log(spark, data_dir), size=size)


def _visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, visible): whether the result list shows a document, which it doesn't for blank rows."""
    return read_hotel_docs(spark, data_dir).select("doc_id", (F.col("url") != "#").alias("visible"))


def visible_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-50 hits minus blank rows, hidden after the limit (ranks keep their gaps)."""
    return se.search_batch(stored_index(spark, data_dir), read_search_log(spark, data_dir),
                           docs=_visibility(spark, data_dir).filter("visible"),
                           doc_columns=["visible"]).drop("visible")


def top_hit_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map position of each request's first hit, before blank rows are hidden."""
    first = se.search_batch(stored_index(spark, data_dir), read_search_log(spark, data_dir), size=1,
                            docs=read_hotel_docs(spark, data_dir), doc_columns=["latitude", "longitude"])
    return first.select("query_id", "doc_id", "latitude", "longitude")


def search_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, visible hits and which empty state each request's page shows.

    Hits are counted once per distinct text, so only counts are passed on to the requests.
    """
    log = read_search_log(spark, data_dir)
    keyed, answers = se.answer_texts(stored_index(spark, data_dir), log, docs=_visibility(spark, data_dir),
                                     doc_columns=["visible"])
    per_text = answers.groupBy("qkey").agg(F.count(F.lit(1)).alias("hits"),
                                           F.count(F.when(F.col("visible"), True)).alias("visible"))
    per_query = (keyed.join(per_text, "qkey").groupBy(F.col("_rid").alias("query_id"))
                 .agg(F.sum("hits").cast("int").alias("hits"), F.sum("visible").cast("int").alias("visible")))
    joined = log.select("query_id", "session_id").join(per_query, "query_id", "left")
    hits_n = F.coalesce(F.col("hits"), F.lit(0))
    visible_n = F.coalesce(F.col("visible"), F.lit(0))
    return joined.select("query_id", "session_id", hits_n.alias("hits"), visible_n.alias("visible"),
                         (hits_n == 0).alias("no_results"),
                         ((hits_n > 0) & (visible_n == 0)).alias("empty_list"))


def search_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cards each request shows: visible hits with name, address, stars, price, cover.

    Cards are made before hits are joined to them, so no hit carries its document's whole list of pictures.
    """
    cards = display.result_cards(read_hotel_docs(spark, data_dir))
    columns = [c for c in cards.columns if c != "doc_id"]
    return se.search_batch(stored_index(spark, data_dir), read_search_log(spark, data_dir), docs=cards,
                           doc_columns=columns).drop("score")


def search_session_final_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per search session: requests, first and last time, final text, distinct texts."""
    return sl.session_final_query(read_search_log(spark, data_dir))


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most searched continuations of every text typed into the search box."""
    return sl.suggestions(read_search_log(spark, data_dir))


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely meant indexed word for every searched word that no stored hotel contains."""
    words = searched_words(sl.session_final_query(read_search_log(spark, data_dir)))
    return corrections(words, stored_index(spark, data_dir).postings)


def search_popular_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most common normalised final texts by sessions."""
    return sl.popular_queries(read_search_log(spark, data_dir))


def search_popular_queries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter normalised final texts from bounded per-partition summaries."""
    return sl.popular_queries_approx(read_search_log(spark, data_dir))


def search_distinct_queries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised texts and exact requests per UTC day."""
    return sl.distinct_queries_approx(read_search_log(spark, data_dir))


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the search jobs return, over the tables registered as
# views under their own names. Tests compare the jobs with these.

POSTINGS_SQL = r"""
SELECT doc_id, field, term, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(dl) AS INTEGER) AS dl
FROM (
    SELECT doc_id, field, len(toks) AS dl, unnest(toks) AS term
    FROM (
        SELECT doc_id, field, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS toks
        FROM (
            SELECT doc_id, 'city' AS field, city AS text FROM hotel_docs
            UNION ALL SELECT doc_id, 'country', country FROM hotel_docs
            UNION ALL SELECT doc_id, 'name', name FROM hotel_docs
            UNION ALL SELECT doc_id, 'description', description FROM hotel_docs
        )
    )
    WHERE len(toks) > 0
)
GROUP BY doc_id, field, term
"""

FIELD_STATS_SQL = f"""
SELECT field, CAST(count(*) AS BIGINT) AS n, CAST(sum(dl) AS BIGINT) AS tokens,
       sum(dl) / count(*) AS avgdl
FROM (SELECT DISTINCT doc_id, field, dl FROM ({POSTINGS_SQL}))
GROUP BY field
"""

# Scores of every (request, document) pair; requests come from ``requests(rid, q)``.
_SCORES_SQL = f"""
WITH postings AS ({POSTINGS_SQL}),
stats AS ({FIELD_STATS_SQL}),
qtok AS (SELECT rid, unnest(regexp_extract_all(lower(q), '[\\p{{L}}\\p{{N}}_]+')) AS term FROM requests),
qtf AS (SELECT rid, term, count(*) AS qtf FROM qtok GROUP BY rid, term),
df AS (SELECT field, term, count(*) AS df FROM postings GROUP BY field, term)
SELECT qtf.rid, p.doc_id,
       sum(qtf.qtf * ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
           / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl))) AS score
FROM qtf JOIN postings p USING (term) JOIN df d USING (field, term) JOIN stats s USING (field)
GROUP BY qtf.rid, p.doc_id
"""

SEARCH_SCORE_SQL = f"""
WITH requests AS (SELECT 0 AS rid, '{DEFAULT_QUERY}' AS q),
scores AS ({_SCORES_SQL})
SELECT doc_id, score FROM scores
"""

SEARCH_TOP_K_SQL = f"""
WITH requests AS (SELECT 0 AS rid, '{DEFAULT_QUERY}' AS q),
scores AS ({_SCORES_SQL}),
ranked AS (SELECT doc_id, score,
                  row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank FROM scores)
SELECT CAST(r.rank AS INTEGER) AS rank, r.score, h.*
FROM ranked r JOIN hotel_docs h USING (doc_id)
WHERE r.rank <= 50
"""

SEARCH_BATCH_SQL = f"""
WITH requests AS (SELECT query_id AS rid, query AS q FROM search_log),
scores AS ({_SCORES_SQL}),
ranked AS (SELECT rid, doc_id, score,
                  row_number() OVER (PARTITION BY rid ORDER BY round(score, 6) DESC, doc_id) AS rank
           FROM scores)
SELECT rid AS query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 50
"""

VISIBLE_HITS_SQL = f"""
SELECT b.query_id, b.rank, b.doc_id, b.score
FROM ({SEARCH_BATCH_SQL}) b JOIN hotel_docs h USING (doc_id)
WHERE h.url <> '#'
"""

TOP_HIT_LOCATION_SQL = f"""
SELECT b.query_id, b.doc_id, h.latitude, h.longitude
FROM ({SEARCH_BATCH_SQL}) b JOIN hotel_docs h USING (doc_id)
WHERE b.rank = 1
"""

SEARCH_HIT_SUMMARY_SQL = f"""
WITH hits AS (
    SELECT b.query_id, count(*) AS hits, count(*) FILTER (WHERE h.url <> '#') AS visible
    FROM ({SEARCH_BATCH_SQL}) b JOIN hotel_docs h USING (doc_id)
    GROUP BY b.query_id
)
SELECT l.query_id, l.session_id, CAST(coalesce(hits, 0) AS INTEGER) AS hits,
       CAST(coalesce(visible, 0) AS INTEGER) AS visible,
       coalesce(hits, 0) = 0 AS no_results,
       coalesce(hits, 0) > 0 AND coalesce(visible, 0) = 0 AS empty_list
FROM search_log l LEFT JOIN hits USING (query_id)
"""

SEARCH_RESULT_CARDS_SQL = f"""
SELECT b.query_id, b.rank, b.doc_id, h.name, h.address, h.rate,
       CAST((r >= 2)::INT + (r >= 4)::INT + (r >= 6)::INT + (r >= 8)::INT + (r >= 10)::INT AS INTEGER) AS stars_full,
       CAST(CASE WHEN r > 0 AND r % 2 = 1 THEN 1 ELSE 0 END AS INTEGER) AS stars_half,
       CAST((r <= 0)::INT + (r <= 2)::INT + (r <= 4)::INT + (r <= 6)::INT + (r <= 8)::INT AS INTEGER) AS stars_empty,
       h.price, h.url, h.pictures[1] AS cover
FROM ({SEARCH_BATCH_SQL}) b
JOIN (SELECT *, floor(CAST(rate AS DOUBLE) + 0.5) AS r FROM hotel_docs) h USING (doc_id)
WHERE h.url <> '#'
"""

# Query-text normalisation: lower case, trim and collapse Unicode white space.
_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
_NORMALISED_SQL = (
    f"nullif(regexp_replace(regexp_replace(lower(query), '^{_WS}+|{_WS}+$', '', 'g'), "
    f"'{_WS}+', ' ', 'g'), '')"
)

SESSION_FINAL_QUERY_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY typed_at DESC, query_id DESC) AS rn
    FROM search_log
)
SELECT session_id, CAST(count(*) AS BIGINT) AS requests, min(typed_at) AS first_at,
       max(typed_at) AS last_at, max(query) FILTER (WHERE rn = 1) AS final_query,
       CAST(count(DISTINCT query) AS BIGINT) AS texts
FROM r GROUP BY session_id
"""

POPULAR_QUERIES_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY typed_at DESC, query_id DESC) AS rn
    FROM search_log
),
finals AS (SELECT session_id, {_NORMALISED_SQL} AS query_text FROM r WHERE rn = 1),
counts AS (SELECT query_text, CAST(count(*) AS BIGINT) AS sessions FROM finals
           WHERE query_text IS NOT NULL GROUP BY query_text)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, query_text) AS INTEGER) AS rank,
       query_text, sessions
FROM counts
ORDER BY sessions DESC, query_text
LIMIT 100
"""
