"""Crawl frontiers: sitemap to countries, countries to cities, cities to hotels.

The site is a tree of fixed depth, so each level is one join of the previous
frontier to the page table followed by one CSS selection and an explode. Pages are
looked up by exact URL; each referenced page is parsed once however many frontier
rows point at it, and anchors keep document order through ``posexplode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.columns import country_key, origin, page_kind
from lodgeline.operators.select import html_select
from lodgeline.profile import DEFAULT_PROFILE, SiteProfile


def has_href(anchor: Column) -> Column:
    return F.try_element_at(anchor["attrs"], F.lit("href")).isNotNull()


def lookup_pages(pages: DataFrame, urls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Chosen pages whose URL is in ``urls`` (a frame with a column ``url``).

    With columns of ``urls`` to ``keep``, a page comes once for each of their distinct values.
    When the page table carries its ``kind`` partition column the join also
    matches on kind, so only the partitions the frontier can touch are scanned.
    """
    how = "inner" if keep else "left_semi"
    if "kind" in pages.columns:
        targets = urls.select("url", *keep, page_kind(F.col("url")).alias("kind")).distinct()
        return pages.join(targets, ["kind", "url"], how)
    return pages.join(urls.select("url", *keep).distinct(), "url", how)


def pages_of_kinds(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """The pages of all kinds that ``urls``, a stored frame with a column ``url``, asks for.

    A join can't tell Spark which kinds it needs before the pages are read and shuffled; a filter can.
    """
    if "kind" not in pages.columns:
        return pages
    kinds = urls.select(page_kind(F.col("url")).alias("kind")).distinct().collect()
    return pages.filter(F.col("kind").isin([row.kind for row in kinds]))


def listing_anchors(pages: DataFrame, urls: DataFrame, selector: str) -> DataFrame:
    """(page_url, pos, text, href) for every kept anchor on the listed pages.

    Anchors without href are skipped before positions are given, so ``pos``
    counts kept anchors from 0 in document order. Empty pages give no rows.
    """
    listing = (lookup_pages(pages, urls)
               .filter(F.length("html") > 0)
               .select(F.col("url").alias("page_url"), "html"))
    selected = html_select(listing, {"anchors": selector})
    kept = F.filter("anchors", has_href)
    return (selected
            .select("page_url", F.posexplode(kept).alias("pos", "a"))
            .select("page_url", "pos", F.col("a.text").alias("text"),
                    F.col("a.attrs").getItem("href").alias("href")))


def seed_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The sitemap pages: chosen pages whose URL is an origin plus the sitemap path."""
    url = F.col("url")
    site = origin(url)
    if "kind" in pages.columns:  # spares reading all other pages
        pages = pages.filter(F.col("kind") == page_kind(F.lit("https://site" + profile.sitemap_path)))
    return (pages
            .filter((site != F.lit("")) & (url == F.concat(site, F.lit(profile.sitemap_path))))
            .withColumn("site", site))


def missing_seed_sites(site_pages: DataFrame, pages: DataFrame,
                       profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Sites (origins seen in the fetch log) without a chosen sitemap page."""
    sites = site_pages.select(origin(F.col("url")).alias("site")).filter("site != ''").distinct()
    seeded = seed_pages(pages, profile).select("site")
    return sites.join(seeded, "site", "left_anti")


def seed_countries(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per country anchor of each sitemap, in document order, with its chunk.

    Columns: site, country_pos, label, country, country_href, country_url, chunk.
    """
    seeds = seed_pages(pages, profile).select("site", "url", "html")
    selected = html_select(seeds, {"anchors": profile.country_selector})
    rows = selected.select("site", F.posexplode(F.filter("anchors", has_href)).alias("pos", "a"))
    label = F.col("a.text")
    href = F.col("a.attrs").getItem("href")
    return rows.select(
        "site",
        F.col("pos").cast("int").alias("country_pos"),
        label.alias("label"),
        country_key(label).alias("country"),
        href.alias("country_href"),
        F.concat(F.col("site"), href).alias("country_url"),
        F.floor(F.col("pos") / profile.countries_per_chunk).cast("int").alias("chunk"),
    )


def expand_cities(countries: DataFrame, pages: DataFrame,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per city anchor on each country's page; countries without a page give none."""
    anchors = listing_anchors(pages, countries.select(F.col("country_url").alias("url")),
                              profile.city_selector)
    joined = countries.join(anchors, countries["country_url"] == anchors["page_url"], "inner")
    return joined.select(
        "site", "country_pos", "country", "chunk",
        F.col("pos").cast("int").alias("city_pos"),
        F.col("text").alias("city"),
        F.col("href").alias("city_href"),
        F.concat(F.col("site"), F.col("href")).alias("city_url"),
    )


def expand_hotels(cities: DataFrame, pages: DataFrame,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per hotel anchor on each city's page: the hotel frontier.

    ``fetch_url`` is the hotel URL in the locale pages are requested in.
    A hotel listed under two cities, or twice, gives two rows.
    """
    anchors = listing_anchors(pages, cities.select(F.col("city_url").alias("url")),
                              profile.hotel_selector)
    joined = cities.join(anchors, cities["city_url"] == anchors["page_url"], "inner")
    hotel_url = F.concat(F.col("site"), F.col("href"))
    return joined.select(
        "site", "country_pos", "country", "chunk", "city_pos", "city", "city_url",
        F.col("pos").cast("int").alias("hotel_pos"),
        F.col("text").alias("name"),
        F.col("href").alias("hotel_href"),
        hotel_url.alias("hotel_url"),
        F.replace(hotel_url, F.lit(profile.listed_locale), F.lit(profile.fetch_locale)).alias("fetch_url"),
    )


def country_keys(countries: DataFrame) -> DataFrame:
    """(site, country_pos, label, country) with the country key made from the label."""
    return countries.select("site", "country_pos", "label", country_key(F.col("label")).alias("country"))


def resolve_links(links: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Absolute URL of each (site, kind, href) by plain concatenation.

    Hotel links also get the fetch URL in the request locale; other kinds are
    fetched as listed.
    """
    url = F.concat(F.col("site"), F.col("href"))
    fetch_url = F.when(F.col("kind") == "hotel",
                       F.replace(url, F.lit(profile.listed_locale), F.lit(profile.fetch_locale))
                       ).otherwise(url)
    return links.select("site", "kind", "href", url.alias("url"), fetch_url.alias("fetch_url"))


def frontier_links(countries: DataFrame, cities: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every kept listing anchor as (site, kind, href)."""
    return (countries.select("site", F.lit("country").alias("kind"), F.col("country_href").alias("href"))
            .unionByName(cities.select("site", F.lit("city").alias("kind"), F.col("city_href").alias("href")))
            .unionByName(hotels.select("site", F.lit("hotel").alias("kind"), F.col("hotel_href").alias("href"))))


def rebalance_frontier(frontier: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-redistribute a frontier by its key so slow page work spreads over tasks.

    A fan-out leaves rows where their parent page was; the next step does per-row
    page work, so spreading by key keeps every task equally busy. Without
    ``partitions`` the current partition count is kept.
    """
    n = partitions or frontier.rdd.getNumPartitions()
    return frontier.repartition(n, *keys)


def partition_counts(frame: DataFrame) -> DataFrame:
    """Rows in each physical partition, to spot skew. Empty partitions give no row."""
    return (frame.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("rows")))


def hotels_listed_twice(hotels: DataFrame) -> DataFrame:
    """Hotel links appearing in more than one frontier row, with how they spread."""
    return (hotels.groupBy("site", "hotel_url")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct("city_url").alias("cities"),
                 F.countDistinct("country_pos").alias("countries"))
            .filter("listings > 1"))


def stage_counts(countries: DataFrame, cities: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rows per site, stage and chunk, plus all countries per site under a null chunk."""
    per_chunk = (countries.select("site", F.lit("countries").alias("stage"), "chunk")
                 .unionByName(cities.select("site", F.lit("cities").alias("stage"), "chunk"))
                 .unionByName(hotels.select("site", F.lit("hotels").alias("stage"), "chunk"))
                 .groupBy("site", "stage", "chunk").agg(F.count(F.lit(1)).alias("n")))
    per_site = (countries.groupBy("site")
                .agg(F.count(F.lit(1)).alias("n"))
                .select("site", F.lit("countries").alias("stage"),
                        F.lit(None).cast("int").alias("chunk"), "n"))
    return per_chunk.unionByName(per_site)
