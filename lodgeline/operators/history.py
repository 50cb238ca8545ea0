"""What hotel pages said over time, and how well the crawl's selectors still read them.

* :func:`hotel_versions`: each hotel page's stretches of equal data, with the time each held.
* :func:`add_fetches`: the same as a lasting store. It keeps what every fetch said, without its
  body, so new and late fetches cost one reading of their own pages only.
* :func:`selector_health`: day by day, the pages in which each selector or pattern finds something.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.functions.columns import origin, page_kind
from lodgeline.operators.extract import extract_hotel_pages, extract_review_pages
from lodgeline.operators.frontier import has_href
from lodgeline.operators.select import html_select
from lodgeline.profile import DEFAULT_PROFILE, SiteProfile
from lodgeline.session import path_exists
from lodgeline.sources.snapshot import fetch_succeeded

HOTEL_VALUES = ["latitude", "longitude", "rate", "address", "pictures", "description", "reviews_url", "price"]


def _full_pages(site_pages: DataFrame) -> DataFrame:
    """Successful fetches whose page isn't empty."""
    return site_pages.filter(fetch_succeeded(F.col("status"), F.col("html")) & (F.col("html") != ""))


def hotel_observations(site_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, fetched_at, fetch_id, values): what each successful fetch of a hotel page said."""
    hotels = _full_pages(site_pages).filter(page_kind(F.col("url")) == "hotel")
    return (extract_hotel_pages(hotels, profile, keep=("fetched_at", "fetch_id"))
            .select("url", "fetched_at", "fetch_id", *HOTEL_VALUES))


def hotel_versions(observations: DataFrame) -> DataFrame:
    """One row per hotel page and version: neighbouring fetches that said the same.

    Nulls are equal, and the order of pictures doesn't matter. ``valid_to`` is the start of the
    next version, null for the last; the values are those of the version's first fetch.
    """
    by_time = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    said = F.struct(*[F.array_sort(name).alias(name) if name == "pictures" else F.col(name) for name in HOTEL_VALUES])
    before = F.lag(said).over(by_time)
    starts = before.isNull() | ~before.eqNullSafe(said)
    versions = (observations.withColumn("starts", starts.cast("int"))
                .withColumn("version", F.sum("starts").over(by_time).cast("int"))
                .groupBy("url", "version")
                .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches"),
                     F.min_by(F.struct(*HOTEL_VALUES), F.struct("fetched_at", "fetch_id")).alias("said")))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "valid_from", following.alias("valid_to"), "fetches", "said.*")


def add_fetches(site_pages: DataFrame, store: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add fetches to the history under ``store`` and return it, as if built from all of them at once.

    Fetches already stored (by ``fetch_id``) are skipped, so a run that was stopped can be repeated.
    """
    spark = site_pages.sparkSession
    observed, history = f"{store}/fetches", f"{store}/history"
    if path_exists(spark, f"{observed}/_SUCCESS"):
        site_pages = site_pages.join(spark.read.parquet(observed).select("fetch_id"), "fetch_id", "left_anti")
    hotel_observations(site_pages, profile).write.mode("append").parquet(observed)
    hotel_versions(spark.read.parquet(observed)).write.mode("overwrite").parquet(history)
    return spark.read.parquet(history)


def _rules_found(rules: dict[str, Column]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.coalesce(found, F.lit(False)).alias("found"))
                               for rule, found in rules.items()])).alias("r")


def selector_health(site_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per site, rule and day: pages of the rule's kind, those it found something in, and both for all days before."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    pages = _full_pages(site_pages).select("url", "html", page_kind(F.col("url")).alias("kind"), day.alias("day"))
    found = None
    listings = {"sitemap": ("countries", profile.country_selector), "country": ("cities", profile.city_selector),
                "city": ("hotels", profile.hotel_selector)}
    for kind, (rule, selector) in listings.items():
        links = html_select(pages.filter(F.col("kind") == kind), {"links": selector})
        rows = links.select("url", "day", _rules_found({rule: F.exists("links", has_href)}))
        found = found.unionByName(rows) if found else rows
    hotels = extract_hotel_pages(pages.filter("kind = 'hotel'"), profile, keep=("day",))
    reviews = extract_review_pages(pages.filter("kind = 'reviews'"), profile, keep=("day",))
    of_hotels = {name: F.size(name) > 0 if name == "pictures" else F.col(name).isNotNull() for name in HOTEL_VALUES}
    of_reviews = {"total": F.col("total").isNotNull(), "grades": F.coalesce(*profile.grades).isNotNull()}
    found = (found.unionByName(hotels.select("url", "day", _rules_found(of_hotels)))
             .unionByName(reviews.select(F.col("reviews_url").alias("url"), "day", _rules_found(of_reviews))))
    days = (found.groupBy(origin(F.col("url")).alias("site"), "r.rule", "day")
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if("r.found").alias("found")))
    earlier = Window.partitionBy("site", "rule").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns({f"{name}_before": F.coalesce(F.sum(name).over(earlier), F.lit(0).cast("long"))
                             for name in ("pages", "found")})
