"""Field extraction from hotel pages and review pages.

Regex fields (coordinates, pictures, price) are Spark expressions over the raw
HTML and run before the one Python step; element fields (rating, address,
description, reviews link, review scores) come from a single ``html_select`` pass.
Missing values are nulls here; :mod:`lodgeline.operators.records` turns them into
the stored table's sentinel values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.columns import decimal_to_float, first_group, origin
from lodgeline.operators.select import html_select
from lodgeline.profile import DEFAULT_PROFILE, SiteProfile

HOTEL_PAGE_COLUMNS = [
    "url", "empty", "lat_raw", "lon_raw", "latitude", "longitude", "rating_elements",
    "rate_raw", "rate", "address_found", "address", "pictures", "price",
    "description_found", "description", "reviews_url",
]


def _pictures(html: Column, profile: SiteProfile) -> Column:
    """Distinct picture URLs in order of first appearance (greedy, one line at most)."""
    return F.array_distinct(F.regexp_extract_all(html, F.lit("(?d)" + profile.picture_pattern), F.lit(0)))


def _price(html: Column, profile: SiteProfile) -> Column:
    return F.concat(F.lit(profile.price_prefix), first_group(html, profile.price_pattern))


def coordinate_fields(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, lat_raw, lon_raw, latitude, longitude) from the inline map-centre script."""
    html = F.col("html")
    raw = pages.select("url", first_group(html, profile.latitude_pattern).alias("lat_raw"),
                       first_group(html, profile.longitude_pattern).alias("lon_raw"))
    return raw.select("url", "lat_raw", "lon_raw",
                      decimal_to_float(F.col("lat_raw")).alias("latitude"),
                      decimal_to_float(F.col("lon_raw")).alias("longitude"))


def picture_fields(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, pictures) for each (url, html) row."""
    return pages.select("url", _pictures(F.col("html"), profile).alias("pictures"))


def price_fields(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(url, price) for each (url, html) row."""
    return pages.select("url", _price(F.col("html"), profile).alias("price"))


def extract_hotel_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                        keep: Sequence[str] = ()) -> DataFrame:
    """All hotel page fields for each (url, html) row, one output row per input row, with the columns to ``keep``."""
    html = F.col("html")
    regex_fields = pages.select(
        "url", "html", *keep,
        (html == F.lit("")).alias("empty"),
        first_group(html, profile.latitude_pattern).alias("lat_raw"),
        first_group(html, profile.longitude_pattern).alias("lon_raw"),
        _pictures(html, profile).alias("pictures"),
        _price(html, profile).alias("price"),
    )
    selected = html_select(
        regex_fields,
        {
            "rating": profile.rating_selector,
            "address_el": profile.address_selector,
            "description_el": profile.description_selector,
            "reviews_el": profile.reviews_link_selector,
        },
        full_text=["description_el"],
    )
    rating = F.col("rating")
    rate_raw = F.when(F.size(rating) >= 2, F.get(rating, 0)["text"])
    reviews_href = F.try_element_at(F.get(F.col("reviews_el"), 0)["attrs"], F.lit("href"))
    description_found = F.size("description_el") > 0
    return selected.select(
        *keep, "url", "empty", "lat_raw", "lon_raw",
        decimal_to_float(F.col("lat_raw")).alias("latitude"),
        decimal_to_float(F.col("lon_raw")).alias("longitude"),
        F.size(rating).alias("rating_elements"),
        rate_raw.alias("rate_raw"),
        decimal_to_float(rate_raw).alias("rate"),
        (F.size("address_el") > 0).alias("address_found"),
        F.get(F.col("address_el"), 0)["text"].alias("address"),
        "pictures",
        "price",
        description_found.alias("description_found"),
        F.when(description_found,
               F.coalesce(F.get(F.col("description_el"), 0)["full_text"], F.lit("")))
        .alias("description"),
        F.concat(origin(F.col("url")), reviews_href).alias("reviews_url"),
    )


def extract_review_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Total score, seven grades and a status for each (url, html) review page row.

    status is ``empty_page`` for an empty body, ``parse_failed`` without a total
    or without the breakdown list, else ``ok``. A grade that is absent or not a
    decimal number is null.
    """
    selected = html_select(
        pages.select("url", "html", *keep, (F.col("html") == F.lit("")).alias("empty")),
        {"total_el": profile.review_total_selector,
         "breakdown_el": profile.review_breakdown_selector},
    )
    total_text = F.get(F.col("total_el"), 0)["text"]
    total = F.when(total_text.isNotNull(), F.replace(total_text, F.lit("\n"), F.lit("")))
    attrs = F.get(F.col("breakdown_el"), 0)["attrs"]
    grades = [
        decimal_to_float(F.try_element_at(attrs, F.lit(profile.grade_attribute_prefix + g))).alias(g)
        for g in profile.grades
    ]
    status = (F.when(F.col("empty"), F.lit("empty_page"))
              .when(total.isNull() | (F.size("breakdown_el") == 0), F.lit("parse_failed"))
              .otherwise(F.lit("ok")))
    return selected.select(*keep, F.col("url").alias("reviews_url"), status.alias("status"),
                           total.alias("total"), *grades)
