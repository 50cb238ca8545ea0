"""Jobs over stored hotel documents (``hotel_docs``) and crawl activity (``crawl_activity``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.operators import activity as ac
from lodgeline.operators import display
from lodgeline.operators import documents as dc
from lodgeline.operators import places
from lodgeline.operators.index_updates import ChangedIndex
from lodgeline.operators.search import (
    SearchIndex,
    build_postings,
    field_lengths,
    search_batch,
    stats_from_postings,
    term_stats_from_postings,
)
from lodgeline.operators.searchlog import session_final_query
from lodgeline.plans.crawl import CrawlPlan
from lodgeline.plans.crawl_jobs import stored_snapshot
from lodgeline.plans.search_jobs import stored_index
from lodgeline.session import materialize, new_work_path, path_exists, shared_dir
from lodgeline.sources.sinks import write_hotels
from lodgeline.sources.snapshot import chosen_pages
from lodgeline.sources.tables import (
    HOTEL_COLUMNS,
    HOTEL_DOCS_SCHEMA,
    read_crawl_activity,
    read_hotel_docs,
    read_search_log,
)

# ------------------------------------------------------------- display columns


def rating_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full, half and empty star counts of every stored hotel's rate."""
    return display.rating_stars(read_hotel_docs(spark, data_dir))


def picture_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gallery pictures of every stored hotel with captions of their stored position."""
    return display.picture_gallery(read_hotel_docs(spark, data_dir))


def format_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description HTML of every stored hotel for the detail view."""
    return display.format_description(read_hotel_docs(spark, data_dir))


def result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A display card for every non-blank stored hotel."""
    return display.result_cards(read_hotel_docs(spark, data_dir))


def detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail view of every non-blank stored hotel, with a share link."""
    return display.detail_view(read_hotel_docs(spark, data_dir))


# ------------------------------------------------------------------- reports


def crawl_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per country by the failure their sentinel values record."""
    return dc.crawl_failure_summary(read_hotel_docs(spark, data_dir))


def country_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct hotels and averages without sentinels per country."""
    return dc.country_grade_summary(read_hotel_docs(spark, data_dir))


def country_hotel_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct hotel URLs per country."""
    return dc.country_hotel_counts_approx(read_hotel_docs(spark, data_dir))


def rate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile rate per country."""
    return dc.rate_quantiles_approx(read_hotel_docs(spark, data_dir))


# --------------------------------------------------------------- maintenance


def hotel_docs_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per stored row; clean rows and quarantined rows are written apart."""
    reasons, clean, quarantine = dc.hotel_docs_validate(read_hotel_docs(spark, data_dir))
    base = new_work_path(spark, "validate")
    clean.write.mode("overwrite").parquet(f"{base}/clean")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    stored = spark.read.parquet(f"{base}/quarantine")
    return stored.select("doc_id", F.explode("reasons").alias("reason"))


def hotel_docs_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct stored content with its number of copies."""
    return dc.hotel_docs_dedupe(read_hotel_docs(spark, data_dir))


def hotel_docs_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels stored by several crawl runs, with the columns whose values differ between copies."""
    return dc.hotel_docs_changes(read_hotel_docs(spark, data_dir))


def export_json(docs: DataFrame, folder: str) -> None:
    """Append documents as JSON lines (UTF-8), in one folder per country.

    Each document keeps all its columns; the folder key is a copy of the country.
    Append mode never touches earlier files, and sets no document id.
    """
    write_hotels(docs.withColumn("by_country", F.col("country")), folder, fmt="json",
                 mode="append", partition_by=["by_country"])


def read_json_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Exported JSON-lines documents read back with the stored documents' schema."""
    schema = T.StructType([*HOTEL_DOCS_SCHEMA.fields, T.StructField("by_country", T.StringType())])
    return spark.read.schema(schema).json(folder).select(*HOTEL_DOCS_SCHEMA.fieldNames())


def hotel_docs_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append every stored document to the JSON-lines ``folder`` (default: a new work folder);
    return the folder read back."""
    folder = folder or new_work_path(spark, "export")
    export_json(read_hotel_docs(spark, data_dir), folder)
    return read_json_docs(spark, folder)


def hotel_docs_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert a crawl of ``site_pages`` into the document store at ``store``, replacing its rows.

    A store that doesn't exist yet (default: a new work folder) starts with ``hotel_docs``.
    The merged rows are complete in a work folder before the store is overwritten with them.
    """
    store = store or new_work_path(spark, "merge") + "/store"
    stored = spark.read.parquet(store) if path_exists(spark, store) else read_hotel_docs(spark, data_dir)
    crawl = CrawlPlan(chosen_pages(stored_snapshot(spark, data_dir))).table()
    merged = materialize(dc.merge_hotel_docs(stored, crawl), "merged-documents")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(store)
    return spark.read.parquet(store).select("doc_id", *HOTEL_COLUMNS, "source")


def search_index_refresh(spark: SparkSession, data_dir: str, changes: str | None = None) -> DataFrame:
    """Postings of all documents after a crawl of ``site_pages`` was merged in, indexing only its hotels.

    ``changes`` names the lasting folder of the index's changes (default: a new work folder).
    """
    index = ChangedIndex(stored_index(spark, data_dir), read_hotel_docs(spark, data_dir), changes or new_work_path(spark, "index-changes"))
    index.refresh(dc.current_versions(CrawlPlan(chosen_pages(stored_snapshot(spark, data_dir))).table()))
    return index.read().postings.select(F.col("doc_id").alias("doc"), "field", "term", "tf", "dl")


def search_crawled(hotels: DataFrame, log: DataFrame) -> DataFrame:
    """The cards that each session's final search shows when only ``hotels``, a crawl's table, is searched.

    A crawled hotel has no document id yet; hotels are numbered by their place in the crawl (site, country, city,
    hotel), which puts equal scores in order. Blank rows are searched like others and hidden after ranking.
    """
    key = ["site", "country_pos", "city_pos", "hotel_pos"]
    # Sorting reads its input twice, so the crawl is stored before.
    crawled = materialize(hotels.select(*key, *HOTEL_COLUMNS), "crawled-hotels")
    docs = materialize(crawled.orderBy(*key).withColumn("doc_id", F.monotonically_increasing_id()), "crawled-documents")
    postings = materialize(build_postings(field_lengths(docs)), "crawled-postings")
    index = SearchIndex(postings, stats_from_postings(postings), term_stats_from_postings(postings))
    shown = ["name", "address", "rate", "price", "url", "pictures"]
    hits = search_batch(index, session_final_query(log), "session_id", "final_query", docs=docs, doc_columns=[*key, *shown])
    return hits.filter(F.col("url") != "#").select(
        "session_id", "rank", "score", *key, "name", "address", "rate", "price", "url", F.get("pictures", F.lit(0)).alias("cover"))


def search_fresh_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl ``site_pages``, index the crawled hotels and answer each session's final search."""
    return search_crawled(CrawlPlan(chosen_pages(stored_snapshot(spark, data_dir))).table(), read_search_log(spark, data_dir))


def globe_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hotels per map cell at every zoom level."""
    return places.globe_layer(read_hotel_docs(spark, data_dir))


def nearest_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other hotels of every stored hotel."""
    return places.nearest_hotels(read_hotel_docs(spark, data_dir))


# ------------------------------------------------------------------- activity


def activity_rollup(spark: SparkSession, data_dir: str, bucket: str = "1 hour") -> DataFrame:
    """Crawler points and pages per time bucket, stage and chunk."""
    return ac.activity_rollup(read_crawl_activity(spark, data_dir), bucket)


def activity_chunk_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, pages, first and last point and workers per stage and chunk."""
    return ac.activity_chunk_progress(read_crawl_activity(spark, data_dir))


def activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl runs in the activity series: their times, what they fetched and their longest pause."""
    return ac.activity_runs(read_crawl_activity(spark, data_dir))


def activity_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity into a table, delete every point, return the table read back."""
    path = new_work_path(spark, "activity")
    read_crawl_activity(spark, data_dir).write.mode("overwrite").parquet(path)
    ac.purge_path(spark, path)
    return spark.read.parquet(path)


def dataset_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stores into a fresh database, reset them, report each table afterwards."""
    database = f"lodgeline_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{shared_dir(spark)}/{database}.db'")
    read_hotel_docs(spark, data_dir).write.saveAsTable(f"{database}.hotels")
    index = stored_index(spark, data_dir)
    index.postings.write.saveAsTable(f"{database}.postings")
    index.field_stats.write.saveAsTable(f"{database}.field_stats")
    read_crawl_activity(spark, data_dir).write.saveAsTable(f"{database}.activity")
    return ac.reset_stores(spark, database)


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what these jobs return, over the tables registered as views
# under their own names. Tests compare the jobs with these.

_STARS_SQL = """
CAST(CASE WHEN r IS NULL THEN NULL ELSE (r >= 2)::INT + (r >= 4)::INT + (r >= 6)::INT + (r >= 8)::INT + (r >= 10)::INT END AS INTEGER) AS stars_full,
CAST(CASE WHEN r IS NULL THEN NULL WHEN r > 0 AND r % 2 = 1 THEN 1 ELSE 0 END AS INTEGER) AS stars_half,
CAST(CASE WHEN r IS NULL THEN NULL ELSE (r <= 0)::INT + (r <= 2)::INT + (r <= 4)::INT + (r <= 6)::INT + (r <= 8)::INT END AS INTEGER) AS stars_empty
"""

RATING_STARS_SQL = f"""
SELECT doc_id, rate, {_STARS_SQL}
FROM (SELECT doc_id, rate, floor(CAST(rate AS DOUBLE) + 0.5) AS r FROM hotel_docs)
"""

PICTURE_GALLERY_SQL = """
SELECT doc_id, CAST(i AS INTEGER) AS position, href, CAST(i AS VARCHAR) || ' / ' || CAST(n AS VARCHAR) AS title
FROM (SELECT doc_id, len(pictures) AS n, unnest(pictures) AS href,
             generate_subscripts(pictures, 1) AS i FROM hotel_docs)
WHERE href IS NOT NULL AND href <> '' AND href <> '#'
"""

_TRIM = r"[\p{Zs}\t\n\x0B\f\r\x{FEFF}]"
_DESCRIPTION_HTML_SQL = f"""
CASE WHEN description IS NULL THEN NULL ELSE
  (CASE WHEN p > 0 THEN substr(s, 1, p - 1) ELSE '' END)
  || regexp_replace(replace(CASE WHEN p > 0 THEN substr(s, p) ELSE s END, '<br /><br />', '<br />'),
                    'Hotel Chain<br />:<br />', 'Hotel Chain: ')
END
"""
_DESCRIPTION_STEPS_SQL = f"""
SELECT *, instr(s, 'We speak your language!') AS p
FROM (
    SELECT *, regexp_replace(
        regexp_replace(
            replace(replace(replace(description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
            '^{_TRIM}+|{_TRIM}+$', '', 'g'),
        '\\n+', '<br /><br />', 'g') AS s
    FROM hotel_docs
)
"""

FORMAT_DESCRIPTION_SQL = f"""
SELECT doc_id, {_DESCRIPTION_HTML_SQL} AS description_html FROM ({_DESCRIPTION_STEPS_SQL})
"""

RESULT_CARDS_SQL = f"""
SELECT doc_id, name, address, rate, {_STARS_SQL}, price, url, pictures[1] AS cover
FROM (SELECT *, floor(CAST(rate AS DOUBLE) + 0.5) AS r FROM hotel_docs)
WHERE url <> '#'
"""

DETAIL_VIEW_SQL = f"""
SELECT doc_id, name, url, reviews_url, price, pictures[1] AS cover,
       {_DESCRIPTION_HTML_SQL} AS description_html,
       'mailto:?subject=Check this hotel out!&body=Hi, I found this hotel and thought you might like it! ' || url AS share_link
FROM ({_DESCRIPTION_STEPS_SQL})
WHERE url <> '#'
"""

CRAWL_FAILURE_SUMMARY_SQL = """
WITH s AS (
    SELECT country,
           CASE WHEN url = '#' AND hotel_clean = -4 THEN 'parse_failed'
                WHEN url = '#' THEN 'fetch_failed'
                WHEN hotel_clean = -3 THEN 'reviews_parse_failed'
                WHEN hotel_clean = -2 AND hotel_comfort = -2 AND hotel_location = -2 AND hotel_services = -2
                     AND hotel_staff = -2 AND hotel_value = -2 AND hotel_wifi = -2 THEN 'reviews_fetch_failed'
                ELSE 'ok' END AS status
    FROM hotel_docs
)
SELECT country, status, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM s GROUP BY country, status
"""


def _is_nan_sql(column: str) -> str:
    # DuckDB compares some NaN floats read from Parquet as numbers; their text is
    # always 'nan', so NaN is tested on the text.
    return f"(lower(CAST({column} AS VARCHAR)) IN ('nan', '-nan'))"


def _avg_valid_sql(column: str) -> str:
    return (f"avg(CASE WHEN {column} >= 0 AND NOT {_is_nan_sql(column)} THEN CAST({column} AS DOUBLE) END)"
            f" AS avg_{column}")


COUNTRY_GRADE_SUMMARY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS docs, CAST(count(DISTINCT url) AS BIGINT) AS hotels,
       {', '.join(_avg_valid_sql(c) for c in ('rate', 'hotel_clean', 'hotel_comfort', 'hotel_location',
                                               'hotel_services', 'hotel_staff', 'hotel_value', 'hotel_wifi'))}
FROM hotel_docs WHERE url <> '#'
GROUP BY country
"""


def _within_sql(column: str, lo: int, hi: int) -> str:
    return f"(NOT {_is_nan_sql(column)} AND {column} BETWEEN {lo} AND {hi})"


HOTEL_DOCS_VALIDATE_SQL = f"""
SELECT doc_id, 'blank_mismatch' AS reason FROM hotel_docs
WHERE url = '#' AND NOT (latitude = 0 AND longitude = 0 AND rate = 0
    AND address IS NOT DISTINCT FROM '' AND description IS NOT DISTINCT FROM ''
    AND reviews_url IS NOT DISTINCT FROM '' AND len(pictures) = 0 AND price IS NOT DISTINCT FROM 'N/A')
UNION ALL
SELECT doc_id, 'rate_range' FROM hotel_docs WHERE NOT (rate = -1 OR {_within_sql('rate', 0, 10)})
UNION ALL
SELECT doc_id, 'grade_range' FROM hotel_docs
WHERE NOT (hotel_clean IN (-4, -3, -2, -1) OR {_within_sql('hotel_clean', 0, 10)})
   OR {' OR '.join(f"NOT ({g} IN (-2, -1) OR {_within_sql(g, 0, 10)})" for g in
                   ('hotel_comfort', 'hotel_location', 'hotel_services', 'hotel_staff', 'hotel_value', 'hotel_wifi'))}
UNION ALL
SELECT doc_id, 'coordinate_range' FROM hotel_docs
WHERE NOT ({_within_sql('latitude', -90, 90)} AND {_within_sql('longitude', -180, 180)})
"""

_CONTENT = ("country, city, name, url, latitude, longitude, rate, address, description, reviews_url, "
            "hotel_clean, hotel_comfort, hotel_location, hotel_services, hotel_staff, hotel_value, "
            "hotel_wifi, price")

HOTEL_DOCS_DEDUPE_SQL = f"""
WITH groups AS (
    SELECT min(doc_id) AS doc_id, CAST(count(*) AS BIGINT) AS copies
    FROM (SELECT *, list_sort(pictures) AS picture_set FROM hotel_docs)
    GROUP BY {_CONTENT}, picture_set
)
SELECT h.*, g.copies FROM groups g JOIN hotel_docs h USING (doc_id)
"""

# Columns compared between copies of one hotel, in table order; pictures as sorted lists.
_COMPARED = ["country", "city", "name", "latitude", "longitude", "rate", "address", "pictures",
             "description", "reviews_url", "hotel_clean", "hotel_comfort", "hotel_location",
             "hotel_services", "hotel_staff", "hotel_value", "hotel_wifi", "price"]


def _value_sql(c: str) -> str:
    return "list_sort(pictures)" if c == "pictures" else c


def _changed_sql(c: str) -> str:
    v = _value_sql(c)
    return (f"CASE WHEN min({v}) IS DISTINCT FROM max({v}) "
            f"OR (count({v}) > 0 AND count({v}) < count(*)) THEN '{c}' END")


HOTEL_DOCS_CHANGES_SQL = f"""
SELECT url, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT {{{", ".join(f"'{c}': {_value_sql(c)}" for c in _COMPARED)}}}) AS BIGINT) AS versions,
       list_filter([{", ".join(_changed_sql(c) for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed
FROM hotel_docs
WHERE url <> '#'
GROUP BY url
HAVING count(*) > 1
"""

HOTEL_DOCS_EXPORT_SQL = "SELECT * FROM hotel_docs"

# Crawler points: retried writes counted once, stage and chunk from the field name.
CRAWLER_POINTS_SQL = r"""
SELECT *,
       CASE WHEN field = 'WORLD' THEN 'WORLD'
            ELSE regexp_extract(field, '^(COUNTRIES|CITIES|HOTELS)_chunk([0-9]+)$', 1) END AS stage,
       CASE WHEN field = 'WORLD' THEN NULL
            ELSE CAST(regexp_extract(field, '^(COUNTRIES|CITIES|HOTELS)_chunk([0-9]+)$', 2) AS INTEGER) END AS chunk
FROM (SELECT DISTINCT * FROM crawl_activity
      WHERE measurement = 'roomtrail_crawler_activity'
        AND regexp_full_match(field, '(WORLD|(COUNTRIES|CITIES|HOTELS)_chunk[0-9]+)'))
"""

ACTIVITY_ROLLUP_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, stage, chunk,
       CAST(count(*) AS BIGINT) AS points, sum(value) AS pages
FROM ({CRAWLER_POINTS_SQL})
GROUP BY ALL
"""

ACTIVITY_CHUNK_PROGRESS_SQL = f"""
SELECT stage, chunk, CAST(count(*) AS BIGINT) AS points, sum(value) AS pages,
       min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(DISTINCT host) AS BIGINT) AS hosts
FROM ({CRAWLER_POINTS_SQL})
GROUP BY stage, chunk
"""

ACTIVITY_PURGE_SQL = "SELECT * FROM crawl_activity WHERE false"

DATASET_RESET_SQL = """
SELECT * FROM (VALUES ('hotels', false, CAST(NULL AS BIGINT)), ('postings', false, NULL),
                      ('field_stats', false, NULL), ('activity', true, 0)) AS t(name, present, rows)
"""
