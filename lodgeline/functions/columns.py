"""Column expressions shared across jobs (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and host of an absolute URL, e.g. https://www.example.org
ORIGIN_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"

# An optional sign, digits with at most one point, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# Path of the sitemap page on every site.
SITEMAP_PATH = "/destination.en-gb.html"

# Page kinds by path prefix, checked in this order after the sitemap path.
PAGE_KIND_PREFIXES = (
    ("country", "/country/"),
    ("city", "/city/"),
    ("hotel", "/hotel/"),
    ("reviews", "/reviews/"),
)


def origin(url: Column) -> Column:
    """Scheme and host of ``url``; '' when it is not absolute."""
    return F.regexp_extract(url, ORIGIN_PATTERN, 1)


def url_path(url: Column) -> Column:
    """Path of an absolute URL, without query or fragment; '' when not absolute."""
    return F.regexp_extract(url, ORIGIN_PATTERN[:-1] + r"([^?#]*))", 2)


def page_kind(url: Column) -> Column:
    """sitemap, country, city, hotel, reviews or other, from the URL path."""
    path = url_path(url)
    expr = F.when(path == F.lit(SITEMAP_PATH), F.lit("sitemap"))
    for kind, prefix in PAGE_KIND_PREFIXES:
        expr = expr.when(path.startswith(prefix), F.lit(kind))
    return expr.otherwise(F.lit("other"))


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def decimal_to_float(text: Column) -> Column:
    """``text`` as a 32-bit float when it is a decimal number, else null."""
    cleaned = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(is_decimal(text), cleaned.try_cast("float"))


def first_group(html: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``; null without a match.

    Patterns are compiled with UNIX_LINES so that ``.`` stops only at a line feed.
    """
    return F.nullif(F.regexp_extract(html, "(?d)" + pattern, group), F.lit(""))


def country_key(label: Column) -> Column:
    """Each maximal run of characters outside ASCII letters, digits and _ becomes one _."""
    return F.regexp_replace(label, r"[^A-Za-z0-9_]+", "_")
