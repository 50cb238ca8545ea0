"""Reports, checks and maintenance over stored hotel documents.

Stored documents come from repeated crawl runs: the same hotel may be stored up
to several times with equal or changed values, and failures are recorded as
sentinel values. These jobs classify, summarise, validate, deduplicate, merge and
export that table; all grouping is hash aggregation with map-side partial
results, so a country holding a large share of rows does not end in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.sources.tables import GRADE_COLUMNS, HOTEL_COLUMNS



def _non_blank() -> Column:
    return F.col("url") != "#"


def _valid(value: Column) -> Column:
    """A real value: not a sentinel (negative) and not NaN."""
    return (value >= 0) & ~F.isnan(value)


def failure_status(docs: DataFrame) -> Column:
    """The failure a stored row's sentinel values record, or ok."""
    blank = F.col("url") == "#"
    all_minus_two = F.lit(True)
    for g in GRADE_COLUMNS:
        all_minus_two = all_minus_two & (F.col(g) == -2)
    return (F.when(blank & (F.col("hotel_clean") == -4), "parse_failed")
            .when(blank, "fetch_failed")
            .when(F.col("hotel_clean") == -3, "reviews_parse_failed")
            .when(all_minus_two, "reviews_fetch_failed")
            .otherwise("ok"))


def crawl_failure_summary(docs: DataFrame) -> DataFrame:
    """Rows per country and failure status, with their share of the country's rows."""
    counts = (docs.select("country", failure_status(docs).alias("status"))
              .groupBy("country", "status").agg(F.count(F.lit(1)).alias("rows")))
    # One row per country and status: the country totals window is over a handful of rows.
    total = F.sum("rows").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("rows") / total)


def country_grade_summary(docs: DataFrame) -> DataFrame:
    """Per country over non-blank rows: rows, distinct URLs, averages of real values."""
    def avg_valid(c: str) -> Column:
        v = F.col(c)
        return F.avg(F.when(_valid(v), v.cast("double"))).alias("avg_" + c)

    return (docs.filter(_non_blank())
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.countDistinct("url").alias("hotels"),
                 avg_valid("rate"),
                 *[avg_valid(g) for g in GRADE_COLUMNS]))


def country_hotel_counts_approx(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct hotel URLs per country (HyperLogLog++ sketch)."""
    return (docs.filter(_non_blank())
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.approx_count_distinct("url", rsd).alias("hotels_est"))
            .withColumn("hotels_est", F.least("hotels_est", "docs")))


def rate_quantiles_approx(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of real rates per country, from a quantile sketch."""
    rated = docs.filter(_non_blank() & _valid(F.col("rate")))
    return (rated.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("rate", [0.5, 0.9], accuracy).alias("q"))
            .select("country", "n", F.col("q")[0].cast("float").alias("p50"),
                    F.col("q")[1].cast("float").alias("p90")))


def validation_reasons(docs: DataFrame) -> Column:
    """Array of the rules a stored row breaks (possibly empty)."""
    def is_(c: str, value) -> Column:
        return F.col(c).eqNullSafe(F.lit(value))

    def within(c: str, lo: float, hi: float) -> Column:
        v = F.col(c)
        return ~F.isnan(v) & (v >= lo) & (v <= hi)

    blank_ok = (is_("latitude", 0.0) & is_("longitude", 0.0) & is_("rate", 0.0)
                & is_("address", "") & is_("description", "") & is_("reviews_url", "")
                & F.coalesce(F.size("pictures") == 0, F.lit(False)) & is_("price", "N/A"))
    blank_mismatch = (F.col("url") == "#") & ~blank_ok
    rate_range = ~(is_("rate", -1.0) | within("rate", 0, 10))
    grade_bad = ~(F.col("hotel_clean").isin(-4.0, -3.0, -2.0, -1.0) | within("hotel_clean", 0, 10))
    for g in GRADE_COLUMNS[1:]:
        grade_bad = grade_bad | ~(F.col(g).isin(-2.0, -1.0) | within(g, 0, 10))
    coordinate_range = ~(within("latitude", -90, 90) & within("longitude", -180, 180))
    checks = [("blank_mismatch", blank_mismatch), ("rate_range", rate_range),
              ("grade_range", grade_bad), ("coordinate_range", coordinate_range)]
    return F.filter(F.array(*[F.when(F.coalesce(c, F.lit(True)), F.lit(n)) for n, c in checks]),
                    lambda x: x.isNotNull())


def hotel_docs_validate(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(reasons, clean, quarantine): one reason row per broken rule, the rows breaking
    nothing, and the others with their reasons."""
    checked = docs.withColumn("reasons", validation_reasons(docs))
    reasons = checked.select("doc_id", F.explode("reasons").alias("reason"))
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.filter(F.size("reasons") > 0)
    return reasons, clean, quarantine


def hotel_docs_dedupe(docs: DataFrame) -> DataFrame:
    """One row per distinct content (pictures compared as multisets) with its copy count.

    Grouping is one hash aggregate over the content columns, with the sorted
    pictures standing for the multiset. It keeps the smallest doc_id, the count and,
    through ``min_by``, the stored picture order of that row; the partial aggregate
    merges copies on the map side, so duplicates are combined before the shuffle.
    """
    content = [c for c in HOTEL_COLUMNS if c != "pictures"]
    groups = (docs.select("doc_id", *content, "pictures",
                          F.array_sort("pictures").alias("picture_set"))
              .groupBy(*content, "picture_set")
              .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                   F.min_by("pictures", "doc_id").alias("pictures")))
    return groups.select("doc_id", *HOTEL_COLUMNS, "copies")


# Stored columns compared between copies of one hotel, in table order.
COMPARED_COLUMNS = [c for c in HOTEL_COLUMNS if c != "url"]


def hotel_docs_changes(docs: DataFrame) -> DataFrame:
    """Per hotel URL stored more than once: copies, distinct versions and changed columns.

    A column changed when its copies do not all hold the same value: nulls equal
    nulls, NaN equals NaN, and pictures compare as multisets (sorted arrays). This
    is one grouped aggregate per URL over min, max and non-null count of each
    column, plus the distinct contents for ``versions``; blank rows (url ``#``)
    are not a hotel and are left out.
    """
    def value(c: str) -> Column:
        return F.array_sort(F.col(c)) if c == "pictures" else F.col(c)

    content = F.struct(*[value(c).alias(c) for c in COMPARED_COLUMNS])
    aggs = [F.count(F.lit(1)).alias("copies"), F.count_distinct(content).alias("versions")]
    for c in COMPARED_COLUMNS:
        aggs += [F.min(value(c)).alias(f"_min_{c}"), F.max(value(c)).alias(f"_max_{c}"),
                 F.count(value(c)).alias(f"_n_{c}")]
    per_url = docs.filter(_non_blank()).groupBy("url").agg(*aggs).filter(F.col("copies") > 1)

    def changed(c: str) -> Column:
        n = F.col(f"_n_{c}")
        differs = ~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))
        some_null = (n > 0) & (n < F.col("copies"))
        return F.when(differs | some_null, F.lit(c))

    names = F.filter(F.array(*[changed(c) for c in COMPARED_COLUMNS]), lambda x: x.isNotNull())
    return per_url.select("url", "copies", "versions", names.alias("changed"))


def current_versions(new_rows: DataFrame) -> DataFrame:
    """The one row of a crawl that counts for each hotel url: of repeated listings, the first. Blank rows don't."""
    key = ["site", "country_pos", "city_pos", "hotel_pos"]
    return (new_rows.filter(_non_blank()).groupBy("url")
            .agg(F.min(F.struct(*key, *[c for c in HOTEL_COLUMNS if c != "url"])).alias("w"))
            .select("url", "w.*"))


def merge_hotel_docs(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert a crawl's hotel rows into stored documents, one current version per URL.

    New blank rows are ignored (a failed refetch keeps the stored version). For each
    URL among new rows the one with the smallest frontier key wins and every stored
    copy of that URL goes; stored blank rows stay.
    """
    winners = current_versions(new_rows)
    # Winners never have url '#', so stored blank rows always stay. They share one url
    # and would all hash to one task of the anti-join, so they bypass it.
    columns = ["doc_id", *HOTEL_COLUMNS, F.lit("stored").alias("source")]
    blank = stored.filter(F.col("url").isNull() | ~_non_blank()).select(*columns)
    others = (stored.filter(_non_blank()).join(winners.select("url"), "url", "left_anti")
              .select(*columns))
    kept = others.unionByName(blank)
    added = winners.select(F.lit(None).cast("long").alias("doc_id"), *HOTEL_COLUMNS,
                           F.lit("new").alias("source"))
    return kept.unionByName(added)
