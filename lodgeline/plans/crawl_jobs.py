"""Crawl jobs over a data folder holding ``site_pages``.

Each function takes a session and the folder and returns a DataFrame. Jobs that
need parsed pages first write the page snapshot to the shared work folder and
write each frontier level once to that folder, so every page is parsed once per job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions.columns import origin, page_kind
from lodgeline.operators import frontier as fr
from lodgeline.operators import history
from lodgeline.operators.extract import (
    coordinate_fields,
    extract_hotel_pages,
    extract_review_pages,
    picture_fields,
    price_fields,
)
from lodgeline.operators.records import attach_reviews, hotel_records
from lodgeline.operators.refetch import conditional_frontier
from lodgeline.operators.refetch import refetch_savings as savings_of
from lodgeline.operators.select import html_select
from lodgeline.plans.crawl import (
    HOTEL_TABLE_COLUMNS,
    CrawlPlan,
    activity_rows,
    add_run,
    run_crawl,
    stored_runs,
)
from lodgeline.profile import DEFAULT_PROFILE
from lodgeline.session import derived_path, materialize, new_work_path
from lodgeline.sources.snapshot import SNAPSHOT_COLUMNS, chosen_pages, first_pages, read_snapshot, write_snapshot
from lodgeline.sources.snapshot import page_snapshot as page_snapshot_of
from lodgeline.sources.tables import GRADE_COLUMNS, read_site_pages, read_table, table_version

log = logging.getLogger(__name__)


def stored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page snapshot of ``site_pages``, written once per version of the fetch log
    and then shared by every crawl job of the session (it is a copy of every chosen
    body, the largest intermediate of the crawl)."""
    version = f"{data_dir}:{table_version(spark, data_dir, 'site_pages')}"
    path = derived_path(spark, "snapshot", version,
                        lambda out: write_snapshot(page_snapshot_of(read_site_pages(spark, data_dir)), out))
    return read_snapshot(spark, path)


def _plan(spark: SparkSession, data_dir: str, chunks: Iterable[int] | None = None) -> CrawlPlan:
    return CrawlPlan(chosen_pages(stored_snapshot(spark, data_dir)), DEFAULT_PROFILE, chunks)


def page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched URL with its chosen page (latest 2xx with a body) and attempts;
    the snapshot is written as a reusable pages table partitioned by page kind."""
    return stored_snapshot(spark, data_dir).select(SNAPSHOT_COLUMNS)


def page_fetch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per site, page kind and HTTP status."""
    pages = read_site_pages(spark, data_dir)
    return (pages.select(origin(F.col("url")).alias("site"), page_kind(F.col("url")).alias("kind"),
                         "status", "url", (F.col("html") == "").alias("is_empty"))
            .groupBy("site", "kind", "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("url").alias("urls"),
                 F.count(F.when(F.col("is_empty"), True)).alias("empty")))


def seed_countries(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Country links of every site's sitemap with key, absolute URL and chunk of nine.

    Sites seen in the fetch log without a fetched sitemap contribute no countries; all of
    them are listed in a table at ``report_path`` (default: a new work folder), which the log names.
    """
    site_pages = read_site_pages(spark, data_dir)
    pages = chosen_pages(stored_snapshot(spark, data_dir))
    report_path = report_path or new_work_path(spark, "missing-sitemaps")
    fr.missing_seed_sites(site_pages, pages).write.mode("overwrite").parquet(report_path)
    missing = spark.read.parquet(report_path).count()
    if missing:
        log.warning("%d sites without a fetched sitemap, listed in %s", missing, report_path)
    return fr.seed_countries(pages).select("site", "country_pos", "label", "country", "country_url", "chunk")


def country_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country keys of every sitemap country label (each run of non-word ASCII characters made one
    _)."""
    return fr.country_keys(_plan(spark, data_dir).countries)


def expand_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city link on every fetched country page, carrying the country row."""
    return _plan(spark, data_dir).cities.select(
        "site", "country_pos", "country", "chunk", "city_pos", "city", "city_url")


def expand_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotel frontier: one row per hotel link on every fetched city page, with its fetch URL."""
    return _plan(spark, data_dir).hotels.select(
        "site", "country_pos", "country", "chunk", "city_pos", "city", "hotel_pos", "name",
        "hotel_url", "fetch_url")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept listing link with its absolute URL and, for hotels, the en-us fetch URL."""
    plan = _plan(spark, data_dir)
    return fr.resolve_links(fr.frontier_links(plan.countries, plan.cities, plan.hotels))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries, cities and hotel links per site and chunk, plus countries per site."""
    return _plan(spark, data_dir).stage_counts()


def hotels_listed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel links found in more than one frontier row, with how many cities and countries list
    them."""
    return fr.hotels_listed_twice(_plan(spark, data_dir).hotels)


def rebalance_frontier(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The hotel frontier hash-distributed by its key, with the partition each row is in."""
    hotels = _plan(spark, data_dir).hotels
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = fr.rebalance_frontier(hotels, ["site", "country_pos", "city_pos", "hotel_pos"], n)
    return spread.select("site", "country_pos", "city_pos", "hotel_pos", "hotel_url", "fetch_url",
                         F.spark_partition_id().alias("partition_id"))


def partition_counts(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Rows per physical partition of the rebalanced hotel frontier."""
    hotels = _plan(spark, data_dir).hotels
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fr.partition_counts(
        fr.rebalance_frontier(hotels, ["site", "country_pos", "city_pos", "hotel_pos"], n))


def hotel_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of every hotel frontier row: how far its hotel and review pages could be fetched
    and read."""
    return hotel_records(_plan(spark, data_dir).joined)


def attach_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel frontier row with its reviews URL, review page status and grades."""
    return attach_reviews(_plan(spark, data_dir).joined)


def hotel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 19-column hotel table of a crawl of the snapshot, with status and frontier key."""
    return _plan(spark, data_dir).table().select(HOTEL_TABLE_COLUMNS)


def crawl_hotels(spark: SparkSession, data_dir: str, chunks: Iterable[int] | None = None,
                 table_path: str | None = None, activity_path: str | None = None) -> DataFrame:
    """The whole crawl written to a hotel table partitioned by site and chunk.

    ``table_path`` and ``activity_path`` name lasting stores: chunks are replaced in the
    first, and points appended to the second. Without them the stores are new work folders.
    """
    base = new_work_path(spark, "crawl-out")
    run = run_crawl(spark, read_site_pages(spark, data_dir), table_path or f"{base}/hotels", chunks,
                    activity_path=activity_path or f"{base}/activity", activity_text_path=f"{base}/activity_lines",
                    pages=chosen_pages(stored_snapshot(spark, data_dir)))
    return run.hotels


def crawl_dry_run(spark: SparkSession, data_dir: str, chunks: Iterable[int] | None = None,
                  activity_path: str | None = None) -> DataFrame:
    """Hotel rows (and ok rows) each chunk would produce; no hotel row is written.

    Activity is recorded as in a crawl, appended at ``activity_path`` when given.
    """
    base = new_work_path(spark, "dry-run")
    run = run_crawl(spark, read_site_pages(spark, data_dir), f"{base}/unused", chunks,
                    activity_path=activity_path or f"{base}/activity",
                    activity_text_path=f"{base}/activity_lines", dry_run=True,
                    pages=chosen_pages(stored_snapshot(spark, data_dir)))
    return run.hotels


def activity_log(spark: SparkSession, data_dir: str, activity_path: str | None = None) -> DataFrame:
    """Activity points of a crawl of the snapshot, written as line texts and appended to the
    activity table at ``activity_path`` (default: a new work folder)."""
    plan = _plan(spark, data_dir)
    points = materialize(plan.activity(), "activity-points")
    base = new_work_path(spark, "activity")
    activity_rows(points).write.mode("append").parquet(activity_path or f"{base}/activity")
    points.select(F.col("line").alias("value")).write.mode("append").text(f"{base}/lines")
    return points


def refetch_frontier(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """URLs the crawl needs without a usable page, with the first stage needing each.

    The list is written to ``path`` (default: a new work folder) and read back.
    """
    site_pages = read_site_pages(spark, data_dir)
    snapshot = stored_snapshot(spark, data_dir)
    plan = CrawlPlan(chosen_pages(snapshot), DEFAULT_PROFILE)
    needed = plan.needed_urls(site_pages)
    info = snapshot.select("url", "fetched", "attempts", "last_status")
    missing = (needed.join(info, "url", "left")
               .filter(~F.coalesce(F.col("fetched"), F.lit(False)))
               .select("url", "stage",
                       F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                       F.col("last_status").cast("int").alias("last_status")))
    path = path or new_work_path(spark, "refetch")
    missing.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def conditional_refetch(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every page a recrawl needs, with the headers that let its site answer that it hasn't changed.

    The list is written to ``path`` (default: a new work folder) as a frontier for
    :func:`~lodgeline.sources.fetch.fetch_frontier`, and read back.
    """
    snapshot = stored_snapshot(spark, data_dir)
    needed = CrawlPlan(chosen_pages(snapshot), DEFAULT_PROFILE).needed_urls(read_site_pages(spark, data_dir))
    path = path or new_work_path(spark, "conditional-refetch")
    conditional_frontier(needed, snapshot, read_table(spark, data_dir, "page_headers")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refetch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies that conditional requests would have spared, and changes they would have missed."""
    return savings_of(read_site_pages(spark, data_dir), read_table(spark, data_dir, "page_headers"))


def recrawl_into_stores(spark: SparkSession, data_dir: str, hotels_path: str | None = None,
                        activity_path: str | None = None) -> DataFrame:
    """Two whole crawls, of each page's first and latest good fetch, added to the same stores.

    ``hotels_path`` and ``activity_path`` name lasting stores that may hold earlier runs
    (default: new work folders). Returns what each run has stored per site and chunk.
    """
    base = new_work_path(spark, "recrawl")
    hotels_path, activity_path = hotels_path or f"{base}/hotels", activity_path or f"{base}/activity"
    write_snapshot(first_pages(read_site_pages(spark, data_dir)), f"{base}/first-pages")
    for snapshot in (read_snapshot(spark, f"{base}/first-pages"), stored_snapshot(spark, data_dir)):
        add_run(spark, chosen_pages(snapshot), hotels_path, activity_path)
    return stored_runs(spark, hotels_path, activity_path)


def hotel_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every version of each hotel page's data with the time it held.

    ``store`` names a lasting history to which the fetches are added (default: a new work folder).
    """
    return history.add_fetches(read_site_pages(spark, data_dir), store or new_work_path(spark, "hotel-history"))


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each selector and pattern finds something, by day, to notice changed markup."""
    return history.selector_health(read_site_pages(spark, data_dir))


def html_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chosen page against the site profile's selectors: one row per match."""
    p = DEFAULT_PROFILE
    selectors = {
        "country": p.country_selector, "city": p.city_selector, "hotel": p.hotel_selector,
        "rating": p.rating_selector, "address": p.address_selector,
        "description": p.description_selector, "reviews_link": p.reviews_link_selector,
        "review_total": p.review_total_selector, "review_breakdown": p.review_breakdown_selector,
    }
    pages = chosen_pages(stored_snapshot(spark, data_dir)).select("url", "html")
    selected = html_select(pages, selectors)
    per_name = F.array(*[F.struct(F.lit(n).alias("selector"), F.col(n).alias("m")) for n in selectors])
    return (selected.select("url", F.explode(per_name).alias("s"))
            .select("url", "s.selector", F.posexplode("s.m").alias("position", "el"))
            .select("url", "selector", F.col("position").cast("int").alias("position"),
                    F.col("el.text").alias("text"), F.col("el.attrs").alias("attrs")))


# ---------------------------------------------------------------- extraction


def _hotel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = chosen_pages(stored_snapshot(spark, data_dir))
    return extract_hotel_pages(snap.filter(F.col("kind") == "hotel").select("url", "html"))


def _hotel_regex_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return chosen_pages(stored_snapshot(spark, data_dir)).filter(F.col("kind") == "hotel")


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-centre latitude and longitude of every fetched hotel page, raw and as floats."""
    return coordinate_fields(_hotel_regex_pages(spark, data_dir))


def extract_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct large picture URLs of every fetched hotel page, in order of first appearance."""
    return picture_fields(_hotel_regex_pages(spark, data_dir))


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting-price display text of every fetched hotel page."""
    return price_fields(_hotel_regex_pages(spark, data_dir))


def extract_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of every fetched hotel page, taken only when two or more rating elements exist."""
    return _hotel_pages(spark, data_dir).select(
        "url", F.col("rating_elements").cast("int").alias("elements"), "rate_raw", "rate")


def extract_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street address of every fetched hotel page from its first address element."""
    return _hotel_pages(spark, data_dir).select(
        "url", F.col("address_found").alias("found"), "address")


def extract_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text description of every fetched hotel page."""
    return _hotel_pages(spark, data_dir).select(
        "url", F.col("description_found").alias("found"), "description")


def extract_reviews_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute URL of every fetched hotel page's full review page."""
    return _hotel_pages(spark, data_dir).select("url", "reviews_url")


def extract_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score, seven grades and a status for every fetched review page."""
    snap = chosen_pages(stored_snapshot(spark, data_dir))
    return extract_review_pages(snap.filter(F.col("kind") == "reviews").select("url", "html")).select(
        "reviews_url", "status", "total", *GRADE_COLUMNS)


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the snapshot, fetch statistics and regex extraction jobs
# return, over ``site_pages`` registered as a view. Element-based extraction needs
# an HTML parser and has no SQL statement here.

_ORIGIN_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"
_PATH_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"

CHOSEN_PAGES_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM site_pages WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL
) WHERE rn = 1
"""

PAGE_SNAPSHOT_SQL = f"""
SELECT a.url, c.url IS NOT NULL AS fetched, c.fetch_id, c.fetched_at, c.status, c.html, a.attempts
FROM (SELECT url, CAST(count(*) AS BIGINT) AS attempts FROM site_pages GROUP BY url) a
LEFT JOIN ({CHOSEN_PAGES_SQL}) c USING (url)
"""

_KIND_SQL = f"""
CASE WHEN regexp_extract(url, '{_PATH_RE}', 1) = '/destination.en-gb.html' THEN 'sitemap'
     WHEN starts_with(regexp_extract(url, '{_PATH_RE}', 1), '/country/') THEN 'country'
     WHEN starts_with(regexp_extract(url, '{_PATH_RE}', 1), '/city/') THEN 'city'
     WHEN starts_with(regexp_extract(url, '{_PATH_RE}', 1), '/hotel/') THEN 'hotel'
     WHEN starts_with(regexp_extract(url, '{_PATH_RE}', 1), '/reviews/') THEN 'reviews'
     ELSE 'other' END
"""

PAGE_FETCH_STATS_SQL = f"""
SELECT regexp_extract(url, '{_ORIGIN_RE}', 1) AS site, {_KIND_SQL} AS kind, status,
       CAST(count(*) AS BIGINT) AS fetches, CAST(count(DISTINCT url) AS BIGINT) AS urls,
       CAST(count(*) FILTER (WHERE html = '') AS BIGINT) AS empty
FROM site_pages GROUP BY ALL
"""

_PICTURE_RE = r"https://.+\.imgstay\.example/images/hotel/max1024x768/.+\.jpg"

HOTEL_FIELDS_SQL = f"""
SELECT url, fetched_at, html,
       nullif(regexp_extract(html, 'booking.env.b_map_center_latitude = ([-\\.\\d]+)', 1), '') AS lat_raw,
       nullif(regexp_extract(html, 'booking.env.b_map_center_longitude = ([-\\.\\d]+)', 1), '') AS lon_raw,
       'From ' || nullif(regexp_extract(html, 'start at U*S*(.+?) .+', 1), '') AS price
FROM ({CHOSEN_PAGES_SQL})
WHERE starts_with(regexp_extract(url, '{_PATH_RE}', 1), '/hotel/')
"""

_DECIMAL_RE = r"[+-]?(\d+\.?\d*|\.\d+)"

EXTRACT_COORDINATES_SQL = f"""
SELECT url, lat_raw, lon_raw,
       CASE WHEN regexp_full_match(lat_raw, '{_DECIMAL_RE}') THEN CAST(lat_raw AS FLOAT) END AS latitude,
       CASE WHEN regexp_full_match(lon_raw, '{_DECIMAL_RE}') THEN CAST(lon_raw AS FLOAT) END AS longitude
FROM ({HOTEL_FIELDS_SQL})
"""

EXTRACT_PRICE_SQL = f"SELECT url, price FROM ({HOTEL_FIELDS_SQL})"

EXTRACT_PICTURES_SQL = f"""
WITH pages AS ({HOTEL_FIELDS_SQL}),
found AS (
    SELECT url, m, min(i) AS i FROM (
        SELECT url, unnest(regexp_extract_all(html, '{_PICTURE_RE}')) AS m,
               generate_subscripts(regexp_extract_all(html, '{_PICTURE_RE}'), 1) AS i
        FROM pages)
    GROUP BY url, m
)
SELECT p.url, coalesce(list(f.m ORDER BY f.i) FILTER (WHERE f.m IS NOT NULL), []::VARCHAR[]) AS pictures
FROM pages p LEFT JOIN found f USING (url)
GROUP BY p.url
"""
