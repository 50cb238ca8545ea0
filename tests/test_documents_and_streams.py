"""Approximate reports within their bounds, document maintenance laws and stream-equals-batch."""

from __future__ import annotations

import math
import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeline.functions.text import normalise_query
from lodgeline.operators import documents as dc
from lodgeline.operators import searchlog as sl
from lodgeline.plans import document_jobs as dj
from lodgeline.plans.crawl import CrawlPlan
from lodgeline.sources.snapshot import chosen_pages, page_snapshot
from lodgeline.session import new_work_path
from lodgeline.sources.tables import (
    HOTEL_DOCS_SCHEMA,
    read_hotel_docs,
    read_search_log,
    read_site_pages,
)


def test_distinct_hotels_estimate_within_bounds(spark, sf001):
    docs = read_hotel_docs(spark, sf001)
    est = {r.country: (r.docs, r.hotels_est) for r in dc.country_hotel_counts_approx(docs).collect()}
    exact = {r.country: (r.docs, r.hotels) for r in dc.country_grade_summary(docs).collect()}
    assert est.keys() == exact.keys()
    for country, (docs_n, hotels) in exact.items():
        got_docs, got = est[country]
        assert got_docs == docs_n and got <= docs_n
        assert abs(got - hotels) <= 0.05 * hotels


def test_rate_quantiles_within_rank_bounds(spark, sf001):
    docs = read_hotel_docs(spark, sf001)
    rated = docs.filter((F.col("url") != "#") & (F.col("rate") >= 0) & ~F.isnan("rate"))
    by_country = {}
    for r in rated.select("country", "rate").collect():
        by_country.setdefault(r.country, []).append(r.rate)
    for r in dc.rate_quantiles_approx(docs).collect():
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_within_bounds(spark, sf001):
    log = read_search_log(spark, sf001)
    exact = {r.query_text: r.n for r in sl.final_texts(log).groupBy("query_text").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    got = {r.query_text: r.sessions_est for r in sl.popular_queries_approx(log, counters=50).collect()}
    for text, n in exact.items():
        if n > 0.01 * total:
            assert text in got
        if n < 0.005 * total:
            assert text not in got
    for text, est in got.items():
        assert abs(est - exact[text]) <= 0.001 * total + total / 51


def test_distinct_texts_per_day_within_bounds(spark, sf001):
    log = read_search_log(spark, sf001)
    got = {r.day: (r.texts_est, r.requests) for r in sl.distinct_queries_approx(log).collect()}
    norm = log.select(F.to_date("typed_at").alias("day"), "query")
    exact = {r.day: (r.texts, r.requests) for r in norm.groupBy("day").agg(
        F.countDistinct(normalise_query(F.col("query"))).alias("texts"), F.count("*").alias("requests")).collect()
        if r.texts > 0}
    assert got.keys() == exact.keys()
    for day, (texts, requests) in exact.items():
        assert got[day][1] == requests and abs(got[day][0] - texts) <= 0.05 * texts


def test_dedupe_copies_sum_to_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    docs = read_hotel_docs(spark, odd)
    deduped = dc.hotel_docs_dedupe(docs)
    assert deduped.agg(F.sum("copies")).first()[0] == docs.count()


def test_export_round_trip_and_append(spark, sf001):
    docs = read_hotel_docs(spark, sf001)
    folder = new_work_path(spark, "export-test")
    dj.export_json(docs, folder)
    dj.export_json(docs, folder)
    back = dj.read_json_docs(spark, folder)
    assert back.count() == 2 * docs.count()
    once = back.dropDuplicates(["doc_id"])
    assert sorted(map(repr, once.collect())) == sorted(map(repr, docs.collect()))


def test_merge_is_idempotent(spark, sf001):
    stored = read_hotel_docs(spark, sf001)
    crawl = CrawlPlan(chosen_pages(page_snapshot(read_site_pages(spark, sf001)))).table().checkpoint()
    once = dc.merge_hotel_docs(stored, crawl).checkpoint()
    twice = dc.merge_hotel_docs(once.drop("source"), crawl)
    cols = [c for c in once.columns if c not in ("doc_id", "source")]
    assert sorted(map(tuple, once.select(cols).collect()), key=repr) == \
        sorted(map(tuple, twice.select(cols).collect()), key=repr)
    new_urls = crawl.filter("url != '#'").select("url").distinct().count()
    assert once.filter("source = 'new'").count() == new_urls


def test_merge_keeps_blank_and_unmatched_rows_and_replaces_matched_urls(spark):
    def hotel(url, rate, name="Inn"):
        return ("Valmora", "Port", name, url, 1.0, 2.0, rate, "", [], "d", "", 8.0, 8.0, 8.0,
                8.0, 8.0, 8.0, 8.0, "N/A")

    stored = spark.createDataFrame(
        [(1, *hotel("#", 0.0)), (2, *hotel("#", 0.0)), (3, *hotel(None, 5.0)),
         (4, *hotel("https://s.test/a", 1.0)), (5, *hotel("https://s.test/a", 2.0)),
         (6, *hotel("https://s.test/b", 3.0))], HOTEL_DOCS_SCHEMA)
    new_schema = "site string, country_pos int, city_pos int, hotel_pos int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in HOTEL_DOCS_SCHEMA.fields[1:])
    fresh = spark.createDataFrame(
        [("s", 0, 0, 1, *hotel("https://s.test/a", 9.0, "second")),
         ("s", 0, 0, 0, *hotel("https://s.test/a", 7.0, "first")),
         ("s", 0, 1, 0, *hotel("#", 0.0)), ("s", 1, 0, 0, *hotel("https://s.test/c", 6.0))], new_schema)
    merged = {(r.doc_id, r.url, r.rate, r.name, r.source) for r in dc.merge_hotel_docs(stored, fresh).collect()}
    assert merged == {
        (1, "#", 0.0, "Inn", "stored"), (2, "#", 0.0, "Inn", "stored"), (3, None, 5.0, "Inn", "stored"),
        (6, "https://s.test/b", 3.0, "Inn", "stored"),
        (None, "https://s.test/a", 7.0, "first", "new"), (None, "https://s.test/c", 6.0, "Inn", "new"),
    }


def test_changes_compare_nan_null_and_picture_multisets(spark):
    def row(doc_id, url, pictures, clean=8.0, city="Port", rate=7.0):
        return (doc_id, "Valmora", city, "Inn", url, 1.0, 2.0, rate, "", pictures, "d", "", clean,
                8.0, 8.0, 8.0, 8.0, 8.0, 8.0, "N/A")

    nan = float("nan")
    docs = spark.createDataFrame([
        row(1, "https://s.test/a", ["x", "y"], clean=nan), row(2, "https://s.test/a", ["y", "x"], clean=nan),
        row(3, "https://s.test/b", ["x"], city=None), row(4, "https://s.test/b", ["x"], city="Port", rate=nan),
        row(5, "https://s.test/c", ["x"]),
        row(6, "#", [], rate=0.0), row(7, "#", [], rate=0.0),
    ], HOTEL_DOCS_SCHEMA)
    got = {r.url: (r.copies, r.versions, list(r.changed)) for r in dc.hotel_docs_changes(docs).collect()}
    assert got == {"https://s.test/a": (2, 1, []), "https://s.test/b": (2, 2, ["city", "rate"])}


def split_files(spark, frame, folder, order_col, parts):
    """Write ``frame`` as ``parts`` files in ``order_col`` order, one file per arrival."""
    ranked = frame.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def point(second, received, field="WORLD", value=1.0):
    """A made-up activity point; times are seconds since 1970."""
    return (datetime.fromtimestamp(second, UTC), datetime.fromtimestamp(received, UTC),
            "roomtrail_crawler_activity", field, value, "h")


def in_two_files(frame, name):
    """A data folder whose table ``name`` is a folder of two Parquet files."""
    folder = new_work_path(frame.sparkSession, "folder-table-test")
    frame.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder
