"""Hotel records: frontier rows joined to their page extracts, classified and flattened.

Every hotel frontier row survives: lookups are left joins on exact URLs, and a
failure is recorded as a ``status`` and, in the flattened table, as the sentinel
values stored hotel documents use (-1 field absent, -2 no review data, -3 review
page unreadable, -4 hotel page unreadable).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.sources.tables import GRADE_COLUMNS

KEY = ["site", "country_pos", "city_pos", "hotel_pos"]

# Join-key prefix of hotels without a reviews URL; no URL starts with a NUL character.
NO_REVIEWS_KEY = "\u0000"

STATUS_ORDER = ("fetch_failed", "parse_failed", "reviews_fetch_failed", "reviews_parse_failed", "ok")


def join_extracts(hotels: DataFrame, hotel_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Frontier rows with their hotel page fields (``hp_*``) and review fields (``rv_*``).

    ``hotel_pages`` holds one row per fetched hotel URL (see
    :func:`~lodgeline.operators.extract.extract_hotel_pages`), ``review_pages``
    one row per fetched review URL (see
    :func:`~lodgeline.operators.extract.extract_review_pages`).
    """
    hp = hotel_pages.select([F.col(c).alias("hp_" + c) for c in hotel_pages.columns])
    rv = review_pages.select([F.col(c).alias("rv_" + c) for c in review_pages.columns])
    with_page = hotels.join(hp, hotels["fetch_url"] == hp["hp_url"], "left")
    # Rows without a reviews URL (unfetched or unreadable hotel pages) match nothing.
    # As null join keys they would all hash to one task, so their key is made from
    # their own fetch URL behind a prefix no URL has: spread evenly, never matching.
    unmatched = F.concat(F.lit(NO_REVIEWS_KEY), F.col("fetch_url"))
    keyed = with_page.withColumn("_rv_key", F.coalesce(F.col("hp_reviews_url"), unmatched))
    return (keyed.join(rv, keyed["_rv_key"] == rv["rv_reviews_url"], "left")
            .drop("_rv_key"))


def _not_decimal(raw: Column, value: Column) -> Column:
    return raw.isNotNull() & value.isNull()


def _status(row_has_page: Column) -> Column:
    not_decimal = _not_decimal
    parse_failed = (
        F.col("hp_empty")
        | ~F.col("hp_description_found")
        | F.col("hp_reviews_url").isNull()
        | not_decimal(F.col("hp_lat_raw"), F.col("hp_latitude"))
        | not_decimal(F.col("hp_lon_raw"), F.col("hp_longitude"))
        | ((F.col("hp_rating_elements") >= 2) & F.col("hp_rate").isNull())
        | (F.col("rv_status") == F.lit("empty_page"))
    )
    return (F.when(~row_has_page, F.lit("fetch_failed"))
            .when(F.coalesce(parse_failed, F.lit(False)), F.lit("parse_failed"))
            .when(F.col("rv_reviews_url").isNull(), F.lit("reviews_fetch_failed"))
            .when(F.col("rv_status") == F.lit("parse_failed"), F.lit("reviews_parse_failed"))
            .otherwise(F.lit("ok")))


def with_status(joined: DataFrame) -> DataFrame:
    """Add ``status``: the first of fetch_failed, parse_failed, reviews_fetch_failed,
    reviews_parse_failed that holds, else ok."""
    return joined.withColumn("status", _status(F.col("hp_url").isNotNull()))


def hotel_records(joined: DataFrame) -> DataFrame:
    """(site, country_pos, city_pos, hotel_pos, hotel_url, status) per frontier row."""
    return with_status(joined).select(*KEY, "hotel_url", "status")


def attach_reviews(joined: DataFrame) -> DataFrame:
    """Each frontier row with its reviews URL, the review page status and its grades.

    A reviews URL without a fetched review page gives status ``unfetched`` and null
    grades; a hotel without a reviews URL gives null status.
    """
    review_status = (F.when(F.col("rv_reviews_url").isNotNull(), F.col("rv_status"))
                     .when(F.col("hp_reviews_url").isNotNull(), F.lit("unfetched")))
    return joined.select(
        *KEY,
        F.col("hp_reviews_url").alias("reviews_url"),
        review_status.alias("review_status"),
        *[F.col("rv_" + g).alias(g) for g in GRADE_COLUMNS],
    )


def _flt(value: float) -> Column:
    return F.lit(value).cast("float")


def hotel_table(joined: DataFrame) -> DataFrame:
    """The typed hotel table: frontier key, chunk, status and the 19 hotel columns."""
    rows = with_status(joined)
    status = F.col("status")
    blank = status.isin("fetch_failed", "parse_failed")

    def keep(value: Column, blank_value: Column) -> Column:
        return F.when(blank, blank_value).otherwise(value)

    grades = []
    for g in GRADE_COLUMNS:
        if g == "hotel_clean":
            failed = (F.when(status == "fetch_failed", _flt(-2))
                      .when(status == "parse_failed", _flt(-4))
                      .when(status == "reviews_parse_failed", _flt(-3)))
        else:
            failed = F.when(status.isin("fetch_failed", "parse_failed", "reviews_parse_failed"), _flt(-2))
        value = (failed.when(status == "reviews_fetch_failed", _flt(-2))
                 .otherwise(F.coalesce(F.col("rv_" + g), _flt(-1))))
        grades.append(value.alias(g))

    empty_pictures = F.array().cast("array<string>")
    return rows.select(
        *KEY, "chunk", "status", "country", "city", "name",
        keep(F.col("hotel_url"), F.lit("#")).alias("url"),
        keep(F.coalesce(F.col("hp_latitude"), _flt(-1)), _flt(0)).alias("latitude"),
        keep(F.coalesce(F.col("hp_longitude"), _flt(-1)), _flt(0)).alias("longitude"),
        keep(F.coalesce(F.col("hp_rate"), _flt(-1)), _flt(0)).alias("rate"),
        keep(F.when(F.col("hp_address_found"), F.col("hp_address")).otherwise(F.lit("")),
             F.lit("")).alias("address"),
        keep(F.col("hp_pictures"), empty_pictures).alias("pictures"),
        keep(F.col("hp_description"), F.lit("")).alias("description"),
        keep(F.col("hp_reviews_url"), F.lit("")).alias("reviews_url"),
        *grades,
        keep(F.coalesce(F.col("hp_price"), F.lit("N/A")), F.lit("N/A")).alias("price"),
    )
