"""The page snapshot: one chosen body per fetched URL.

A URL may have been fetched several times (failures, error pages, changed bodies,
late rows). The crawl reads exactly one body per URL: the latest successful fetch,
where success is an HTTP 2xx status with a body present (an empty body counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.functions.columns import page_kind

SNAPSHOT_COLUMNS = ["url", "fetched", "fetch_id", "fetched_at", "status", "html", "attempts"]


def fetch_succeeded(status: Column, html: Column) -> Column:
    return status.between(200, 299) & html.isNotNull()


def page_snapshot(site_pages: DataFrame) -> DataFrame:
    """One row per distinct url with its chosen page, attempts and last status.

    The choice is a single grouped aggregate on ``url``: ``max_by`` over the
    successful rows ordered by (fetched_at, fetch_id), so ties go to the larger
    fetch id. Partial aggregation runs before the shuffle, so a URL fetched many
    times sends one candidate per map task, not every body. ``last_status`` is the
    status of the URL's latest row, successful or not.
    """
    ok = fetch_succeeded(F.col("status"), F.col("html"))
    order = F.struct("fetched_at", "fetch_id")
    best = F.max_by(F.struct("fetch_id", "fetched_at", "status", "html"), F.when(ok, order))
    chosen = site_pages.groupBy("url").agg(
        best.alias("best"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", order).alias("last_status"),
    )
    return chosen.select(
        "url",
        F.col("best").isNotNull().alias("fetched"),
        F.col("best.fetch_id").alias("fetch_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.status").alias("status"),
        F.col("best.html").alias("html"),
        "attempts",
        "last_status",
    )


def first_pages(site_pages: DataFrame) -> DataFrame:
    """A snapshot of each URL's earliest successful fetch (ties to the smaller fetch id), as a first crawl saw it.

    Fetches are chosen by their narrow columns, so only the chosen bodies are moved.
    """
    good = site_pages.filter(fetch_succeeded(F.col("status"), F.col("html")))
    first = good.groupBy("url").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first")).select("first.fetch_id")
    return good.join(first, "fetch_id", "left_semi").withColumn("fetched", F.lit(True))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a snapshot as a reusable table, partitioned by page kind.

    Later jobs join their frontiers to it by URL; the ``kind`` partition lets a job
    that needs only hotel or review pages skip every other file.
    """
    # The snapshot arrives hash-partitioned by url from its aggregate, which already
    # spreads pages evenly; each task writes one file per kind it holds.
    (snapshot.withColumn("kind", page_kind(F.col("url")))
     .write.mode("overwrite").partitionBy("kind").parquet(path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def chosen_pages(snapshot: DataFrame) -> DataFrame:
    """The fetched URLs of a snapshot: url, fetched_at, fetch_id, html (and kind when present)."""
    cols = ["url", "fetched_at", "fetch_id", "html"] + (["kind"] if "kind" in snapshot.columns else [])
    return snapshot.filter("fetched").select(*cols)
