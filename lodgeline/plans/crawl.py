"""The crawl: pages snapshot to the typed hotel table, written chunk by chunk.

:class:`CrawlPlan` wires the frontier, extraction and record operators over one
page table. Each level (countries, cities, hotels, parsed hotel pages, parsed
review pages) is written to the shared folder when ``materialize`` is set, so
every page is parsed exactly once even though later steps read a level twice, and
a lost executor recomputes from the last level instead of from the fetch log.

:func:`run_crawl` is the job: it writes the snapshot as a pages table, then extracts and
commits the selected chunks one after another into a table partitioned by site and
chunk with dynamic partition overwrite, so finished chunks survive a stop and unlisted
chunks are never touched. :func:`add_run` crawls in the same way but adds to what earlier runs stored.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.functions.columns import origin
from lodgeline.operators.extract import extract_hotel_pages, extract_review_pages
from lodgeline.operators.frontier import (
    expand_cities,
    expand_hotels,
    lookup_pages,
    pages_of_kinds,
    seed_countries,
    seed_pages,
    stage_counts,
)
from lodgeline.operators.records import KEY, hotel_table, join_extracts, with_status
from lodgeline.operators.select import PAGES_AT_ONCE
from lodgeline.profile import DEFAULT_PROFILE, SiteProfile
from lodgeline.session import materialize, new_work_path, path_exists
from lodgeline.sources.sinks import write_hotels
from lodgeline.sources.snapshot import chosen_pages, page_snapshot, read_snapshot, write_snapshot
from lodgeline.sources.tables import CRAWL_ACTIVITY_SCHEMA, HOTEL_FIELDS

log = logging.getLogger(__name__)

HOTEL_TABLE_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("country_pos", T.IntegerType()),
    T.StructField("city_pos", T.IntegerType()),
    T.StructField("hotel_pos", T.IntegerType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("status", T.StringType()),
    *HOTEL_FIELDS,
])
HOTEL_TABLE_COLUMNS = [f.name for f in HOTEL_TABLE_SCHEMA.fields]

# Pages are handed to Python in small batches, which bound its memory however many pages a task has.
PAGE_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(PAGES_AT_ONCE)}

# Crawl stages in the order pages are requested.
NEEDED_STAGES = ("sitemap", "country", "city", "hotel", "reviews")


class CrawlPlan:
    """Every intermediate of one crawl over a page table ``pages``.

    ``pages`` holds the chosen pages (url, fetched_at, html and optionally the
    ``kind`` partition column). ``chunks`` restricts the crawl to those country
    chunks; the filter sits on the country frontier, so pages of other chunks are
    never parsed.

    Levels are built on first use, so a job that needs only the city frontier
    never parses a hotel or review page. With ``materialize`` each level is
    written to the shared folder when first built: later levels read it
    twice (join and next lookup), and a lost executor recomputes from there.
    """

    def __init__(self, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                 chunks: Iterable[int] | None = None, materialize: bool = True):
        self.pages = pages
        self.profile = profile
        self.chunks = None if chunks is None else sorted({int(c) for c in chunks})
        self.materialize = materialize

    def only(self, chunk: int) -> CrawlPlan:
        """The part of this crawl for one chunk: it shares the listings, and reads hotel pages of its own."""
        part = CrawlPlan(self.pages, self.profile, [chunk], self.materialize)
        for level in ("countries", "cities", "hotels", "hotel_bodies"):
            setattr(part, level, getattr(self, level).filter(F.col("chunk") == chunk))
        return part

    def listed_chunks(self) -> list[int]:
        """Chunks with hotels, in order: one number for every nine countries of the longest sitemap."""
        return sorted(row.chunk for row in self.hotels.select("chunk").distinct().collect())

    def _keep(self, frame: DataFrame, name: str) -> DataFrame:
        return materialize(frame, name, settings=PAGE_BATCHES) if self.materialize else frame

    def _lookup(self, urls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return lookup_pages(self._among(urls), urls, keep)

    def _among(self, urls: DataFrame) -> DataFrame:
        return pages_of_kinds(self.pages, urls) if self.materialize else self.pages

    @cached_property
    def countries(self) -> DataFrame:
        countries = seed_countries(self.pages, self.profile)
        if self.chunks is not None:
            countries = countries.filter(F.col("chunk").isin(self.chunks))
        return self._keep(countries, "countries")

    @cached_property
    def cities(self) -> DataFrame:
        return self._keep(expand_cities(
            self.countries, self._among(self.countries.select(F.col("country_url").alias("url"))), self.profile), "cities")

    @cached_property
    def hotels(self) -> DataFrame:
        return self._keep(expand_hotels(
            self.cities, self._among(self.cities.select(F.col("city_url").alias("url"))), self.profile), "hotels")

    @cached_property
    def hotel_bodies(self) -> DataFrame:
        """(url, html, chunk): every fetched hotel page, unread, for each chunk that lists it.

        Stored by chunk, so that a crawl in chunks looks its pages up once and not once for every chunk.
        """
        listed = self.hotels.select(F.col("fetch_url").alias("url"), "chunk")
        bodies = self._lookup(listed, ["chunk"]).select("url", "html", "chunk")
        return materialize(bodies, "hotel-bodies", ["chunk"]) if self.materialize else bodies

    @cached_property
    def hotel_pages(self) -> DataFrame:
        """Fields of every fetched hotel page the frontier points at, one row per URL."""
        if "hotel_bodies" in self.__dict__:
            bodies = self.hotel_bodies
        else:
            bodies = self._lookup(self.hotels.select(F.col("fetch_url").alias("url")))
        return self._keep(extract_hotel_pages(bodies.select("url", "html"), self.profile), "hotel-pages")

    @cached_property
    def review_pages(self) -> DataFrame:
        """Total and grades of every fetched review page a hotel page links to."""
        review_urls = (self.hotel_pages.select(F.col("reviews_url").alias("url"))
                       .filter(F.col("url").isNotNull()))
        return self._keep(extract_review_pages(
            self._lookup(review_urls).select("url", "html"), self.profile), "review-pages")

    @cached_property
    def joined(self) -> DataFrame:
        return join_extracts(self.hotels, self.hotel_pages, self.review_pages)

    def table(self) -> DataFrame:
        """The hotel table rows (key, chunk, status and the 19 hotel columns)."""
        return hotel_table(self.joined)

    def stage_counts(self) -> DataFrame:
        return stage_counts(self.countries, self.cities, self.hotels)

    def chunk_summary(self) -> DataFrame:
        """(site, chunk, hotels, ok): rows the crawl writes per chunk, and ok rows."""
        return (with_status(self.joined)
                .groupBy("site", "chunk")
                .agg(F.count(F.lit(1)).alias("hotels"),
                     F.count(F.when(F.col("status") == "ok", True)).alias("ok")))

    def needed_urls(self, site_pages: DataFrame) -> DataFrame:
        """(url, stage): every URL the crawl requests, with the first stage needing it.

        The sitemap of every site seen in ``site_pages``, then country, city and
        hotel fetch URLs of the frontiers, then the review pages linked from
        fetched hotel pages. Stages rank sitemap, country, city, hotel, reviews.
        """
        sites = (site_pages.select(origin(F.col("url")).alias("site"))
                 .filter(F.col("site") != "").distinct())
        levels = [
            sites.select(F.concat("site", F.lit(self.profile.sitemap_path)).alias("url"),
                         F.lit(0).alias("rank")),
            self.countries.select(F.col("country_url").alias("url"), F.lit(1).alias("rank")),
            self.cities.select(F.col("city_url").alias("url"), F.lit(2).alias("rank")),
            self.hotels.select(F.col("fetch_url").alias("url"), F.lit(3).alias("rank")),
            self.hotel_pages.filter(F.col("reviews_url").isNotNull())
            .select(F.col("reviews_url").alias("url"), F.lit(4).alias("rank")),
        ]
        needed = levels[0]
        for level in levels[1:]:
            needed = needed.unionByName(level)
        stage = F.element_at(F.array(*[F.lit(s) for s in NEEDED_STAGES]), F.col("rank") + 1)
        return (needed.groupBy("url").agg(F.min("rank").alias("rank"))
                .select("url", stage.alias("stage")))

    def activity(self) -> DataFrame:
        """One point per fetched sitemap, country, city and hotel page request.

        Columns: site, ts, stage, chunk, value, line. ``ts`` is the fetch time of
        the chosen page. Repeated frontier rows give repeated points; review pages
        give none.
        """
        fetched = self.pages.select(F.col("url").alias("_url"), F.col("fetched_at").alias("ts"))
        world = (seed_pages(self.pages, self.profile)
                 .select("site", F.col("fetched_at").alias("ts"), F.lit("WORLD").alias("stage"),
                         F.lit(None).cast("int").alias("chunk")))

        def requests(frame: DataFrame, url_col: str, name: str) -> DataFrame:
            return frame.select("site", F.col(url_col).alias("url"), F.lit(name).alias("stage"), "chunk")

        # The three frontiers' requests meet the page table in one join, not three.
        requested = (requests(self.countries, "country_url", "COUNTRIES")
                     .unionByName(requests(self.cities, "city_url", "CITIES"))
                     .unionByName(requests(self.hotels, "fetch_url", "HOTELS")))
        hits = (requested.join(fetched, requested["url"] == fetched["_url"], "inner")
                .select("site", "ts", "stage", "chunk"))
        points = world.unionByName(hits)
        field = F.when(F.col("stage") == "WORLD", F.lit("WORLD")).otherwise(
            F.concat(F.col("stage"), F.lit("_chunk"), F.col("chunk").cast("string")))
        return points.select(
            "site", "ts", "stage", "chunk", F.lit(1.0).alias("value"),
            F.concat(F.lit(self.profile.activity_measurement + " "), field, F.lit("=1")).alias("line"),
        )


def activity_rows(activity: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Crawl activity points in the activity store's six-column layout."""
    field = F.when(F.col("stage") == "WORLD", F.lit("WORLD")).otherwise(
        F.concat(F.col("stage"), F.lit("_chunk"), F.col("chunk").cast("string")))
    host = F.regexp_extract(F.col("site"), r"://([^/:]+)", 1)
    return activity.select(
        F.col("ts"), F.current_timestamp().alias("received_at"),
        F.lit(profile.activity_measurement).alias("measurement"), field.alias("field"),
        F.col("value"), host.alias("host"),
    ).select([F.col(f.name).cast(f.dataType) for f in CRAWL_ACTIVITY_SCHEMA.fields])


def snapshot_pages(spark: SparkSession, site_pages: DataFrame, work: str) -> DataFrame:
    """Write the snapshot of ``site_pages`` under ``work``; return it read back."""
    path = f"{work}/pages"
    write_snapshot(page_snapshot(site_pages), path)
    return read_snapshot(spark, path)


@dataclass
class CrawlRun:
    hotels: DataFrame
    stage_counts: DataFrame
    chunks: list[int]


def read_hotel_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored hotel table; empty when no chunk has been committed yet."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], HOTEL_TABLE_SCHEMA)
    return spark.read.schema(HOTEL_TABLE_SCHEMA).parquet(table_path).select(HOTEL_TABLE_COLUMNS)


def _empty_vanished(spark: SparkSession, table_path: str, crawled: DataFrame, chunks: list[int] | None) -> None:
    """Overwrite stored partitions of the crawled chunks that got no hotels this time with no rows.

    Replacing partitions by what was crawled can't touch a partition for which nothing was.
    """
    if not path_exists(spark, table_path):
        return
    stored = read_hotel_table(spark, table_path)
    if chunks is not None:
        stored = stored.filter(F.col("chunk").isin(chunks))
    folder = F.url_decode(F.regexp_replace(F.input_file_name(), "/[^/]*$", ""))
    vanished = (stored.select("site", "chunk", folder.alias("folder")).distinct()
                .join(crawled.select("site", "chunk").distinct(), ["site", "chunk"], "left_anti"))
    columns = [f for f in HOTEL_TABLE_SCHEMA.fields if f.name not in ("site", "chunk")]
    for row in vanished.select("folder").distinct().toLocalIterator():
        (spark.createDataFrame([], T.StructType(columns)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(row.folder))


def run_crawl(spark: SparkSession, site_pages: DataFrame, table_path: str,
              chunks: Iterable[int] | None = None, activity_path: str | None = None,
              activity_text_path: str | None = None, profile: SiteProfile = DEFAULT_PROFILE,
              dry_run: bool = False, pages: DataFrame | None = None) -> CrawlRun:
    """Crawl the snapshot ``site_pages`` into the hotel table at ``table_path``.

    Only the partitions of the crawled chunks are replaced. Activity points are
    appended to ``activity_path`` (six-column layout) and their line texts to
    ``activity_text_path`` when given. With ``dry_run`` nothing is written to the
    hotel table and ``hotels`` holds the per-chunk summary instead. ``pages`` gives
    chosen pages already snapshotted from ``site_pages``; without it the snapshot is
    written first.
    """
    chunks = None if chunks is None else sorted({int(c) for c in chunks})
    work = new_work_path(spark, "crawl")
    if pages is None:
        pages = chosen_pages(snapshot_pages(spark, site_pages, work))
    plan = CrawlPlan(pages, profile, chunks)

    counts = materialize(plan.stage_counts(), "stage-counts")
    # Logged for all sites together: one row for each stage and chunk.
    for row in counts.groupBy("stage", "chunk").agg(F.sum("n").alias("n")).orderBy("stage", "chunk").collect():
        log.info("crawl %s chunk %s: %d", row.stage, row.chunk, row.n)

    if activity_path or activity_text_path:
        activity = materialize(plan.activity(), "activity-points")
        if activity_path:
            activity_rows(activity, profile).write.mode("append").parquet(activity_path)
        if activity_text_path:
            activity.select(F.col("line").alias("value")).write.mode("append").text(activity_text_path)

    if dry_run:
        return CrawlRun(plan.chunk_summary(), counts, [])

    done = plan.listed_chunks()
    for chunk in done:
        # A chunk is stored before the next one's pages are read: a stop keeps all chunks done so far.
        write_hotels(plan.only(chunk).table().select(HOTEL_TABLE_COLUMNS), table_path, mode="overwrite")
        log.info("crawl committed chunk %d", chunk)
    _empty_vanished(spark, table_path, plan.hotels, chunks)
    hotels = read_hotel_table(spark, table_path)
    if chunks is not None:
        hotels = hotels.filter(F.col("chunk").isin(chunks))
    return CrawlRun(hotels, counts, done)


def _last_run(spark: SparkSession, path: str) -> int:
    return (spark.read.parquet(path).agg(F.max("run")).first()[0] or 0) if path_exists(spark, path) else 0


def add_run(spark: SparkSession, pages: DataFrame, hotels_path: str, activity_path: str,
            profile: SiteProfile = DEFAULT_PROFILE) -> int:
    """Crawl chosen ``pages`` chunk after chunk, adding to lasting stores; return the run's number.

    Each chunk's hotels are appended before the next chunk's pages are read, then its activity points, so a
    stopped run keeps what it finished. Nothing stored is changed. Runs are numbered from 1 over both stores.
    """
    run = max(_last_run(spark, path) for path in (hotels_path, activity_path)) + 1
    plan = CrawlPlan(pages, profile)
    points = materialize(plan.activity(), "activity-points").withColumn("run", F.lit(run))
    points.filter(F.col("chunk").isNull()).write.mode("append").partitionBy("run").parquet(activity_path)
    chunks = plan.listed_chunks()
    for chunk in chunks:
        hotels = plan.only(chunk).table().select(F.lit(run).alias("run"), *HOTEL_TABLE_COLUMNS)
        write_hotels(hotels, hotels_path, partition_by=("run", "site", "chunk"))
        points.filter(F.col("chunk") == chunk).write.mode("append").partitionBy("run").parquet(activity_path)
        log.info("run %d stored chunk %d", run, chunk)
    # Chunks whose countries list no hotels have points all the same.
    points.filter(F.col("chunk").isNotNull() & ~F.col("chunk").isin(chunks)).write.mode("append").partitionBy("run").parquet(activity_path)
    return run


def stored_runs(spark: SparkSession, hotels_path: str, activity_path: str) -> DataFrame:
    """Per run, site and chunk: stored hotels, those read well, activity points and the last one's time."""
    hotel_types = T.StructType([T.StructField("run", T.IntegerType()), *HOTEL_TABLE_SCHEMA.fields])
    hotels = (spark.read.schema(hotel_types).parquet(hotels_path) if path_exists(spark, hotels_path)
              else spark.createDataFrame([], hotel_types))
    points = spark.read.parquet(activity_path)
    rows = hotels.select("run", "site", "chunk", F.lit(1).alias("hotel"), (F.col("status") == "ok").cast("int").alias("well")).unionByName(
        points.select("run", "site", "chunk", F.lit(1).alias("point"), "ts"), allowMissingColumns=True)
    return rows.groupBy("run", "site", "chunk").agg(
        F.count("hotel").alias("hotels"), F.coalesce(F.sum("well"), F.lit(0)).alias("ok"),
        F.count("point").alias("points"), F.max("ts").alias("last_ts"))


def resume_chunks(spark: SparkSession, site_pages: DataFrame, table_path: str,
                  chunks: Iterable[int], profile: SiteProfile = DEFAULT_PROFILE,
                  pages: DataFrame | None = None) -> DataFrame:
    """Recrawl ``chunks`` into an existing table; report (site, chunk, rows, ok) read back.

    ``pages`` gives the chosen pages when the stopped crawl has already stored them.
    """
    chunks = sorted({int(c) for c in chunks})
    run_crawl(spark, site_pages, table_path, chunks, profile=profile, pages=pages)
    stored = read_hotel_table(spark, table_path).filter(F.col("chunk").isin(chunks))
    return (stored.groupBy("site", "chunk")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("status") == "ok", True)).alias("ok")))


__all__ = ["CrawlPlan", "CrawlRun", "HOTEL_TABLE_COLUMNS", "HOTEL_TABLE_SCHEMA", "KEY",
           "activity_rows", "add_run", "stored_runs", "read_hotel_table", "resume_chunks", "run_crawl", "snapshot_pages"]
