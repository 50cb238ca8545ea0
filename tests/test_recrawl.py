"""Repeated crawls: lasting stores, conditional requests, index updates, activity runs and suggestions."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import fake_site as fake
from lodgeline.operators import  searchlog
from lodgeline.operators.documents import current_versions, merge_hotel_docs
from lodgeline.operators.frontier import lookup_pages
from lodgeline.plans import crawl
from lodgeline.plans.document_jobs import search_crawled
from lodgeline.sources.fetch import HttpFetcher
from lodgeline.sources.snapshot import chosen_pages, first_pages, page_snapshot, read_snapshot, write_snapshot
from lodgeline.sources.tables import  SITE_PAGES_SCHEMA


@pytest.fixture(scope="module")
def site_pages(spark):
    """A made-up site of ten countries, so of two chunks, fetched twice: hotel h0 changed, and h9 failed at first."""
    pages = {"/destination.en-gb.html": fake.sitemap([(f"Land {i}", f"/country/{i}.en-gb.html") for i in range(10)])}
    for i in range(10):
        pages[f"/country/{i}.en-gb.html"] = fake.listing("cities", [f'<a href="/city/{i}.en-gb.html">Town {i}</a>'])
        pages[f"/city/{i}.en-gb.html"] = fake.listing("hotels", [f'<a href="/hotel/h{i}.en-gb.html">Hotel {i}</a>'])
        pages[f"/hotel/h{i}.en-us.html"] = None if i == 9 else fake.hotel_page()
    pages["/reviews/h1.html"] = fake.review_page()
    again = pages | {"/hotel/h0.en-us.html": fake.hotel_page(ratings=("9.5", "9.5")), "/hotel/h9.en-us.html": fake.hotel_page()}
    second = [(i, url, at + dt.timedelta(days=7), status, html) for i, url, at, status, html in fake.rows(again, 100)]
    return spark.createDataFrame(fake.rows(pages) + second, SITE_PAGES_SCHEMA)


def test_runs_add_to_the_same_stores(spark, site_pages, tmp_path):
    stores = f"{tmp_path}/hotels", f"{tmp_path}/activity"
    assert crawl.add_run(spark, chosen_pages(first_pages(site_pages)), *stores) == 1
    before = crawl.stored_runs(spark, *stores).collect()
    assert crawl.add_run(spark, chosen_pages(page_snapshot(site_pages)), *stores) == 2
    rows = {(r.run, r.chunk): (r.hotels, r.ok, r.points) for r in crawl.stored_runs(spark, *stores).collect()}
    # Nine hotels, cities and countries in the first chunk, one of each in the second, and the sitemap.
    assert rows == {(run, *place): found for run in (1, 2) for place, found in {(None,): (0, 0, 1), (0,): (9, 9, 27), (1,): (1, 1, 3)}.items()}
    assert sorted(map(str, before)) == sorted(str(r) for r in crawl.stored_runs(spark, *stores).filter("run = 1").collect())
    rates = spark.read.parquet(stores[0]).filter("name = 'Hotel 0'").select("run", "rate").collect()
    assert sorted(map(tuple, rates)) == [(1, 8.5), (2, 9.5)]


def test_pages_are_looked_up_once_for_all_chunks(spark, site_pages, tmp_path, monkeypatch):
    write_snapshot(page_snapshot(site_pages), f"{tmp_path}/pages")
    searched, lookup = [], crawl.lookup_pages

    def record(pages, urls, keep=()):
        searched.append({r.kind for r in pages.select("kind").distinct().collect()})
        return lookup(pages, urls, keep)

    monkeypatch.setattr(crawl, "lookup_pages", record)
    crawl.add_run(spark, chosen_pages(read_snapshot(spark, f"{tmp_path}/pages")), f"{tmp_path}/hotels", f"{tmp_path}/activity")
    # Hotel pages once, then the review pages of each of the two chunks; never pages of another kind.
    assert searched == [{"hotel"}, {"reviews"}, {"reviews"}]


def test_a_page_listed_in_two_chunks_comes_for_both(spark):
    pages = spark.createDataFrame([("u1", "a"), ("u2", "b"), ("u3", "c")], "url string, html string")
    listed = spark.createDataFrame([("u1", 0), ("u1", 0), ("u1", 1), ("u2", 1), ("u4", 1)], "url string, chunk int")
    rows = lookup_pages(pages, listed, ["chunk"]).select("url", "html", "chunk").collect()
    assert sorted(map(tuple, rows)) == [("u1", "a", 0), ("u1", "a", 1), ("u2", "b", 1)]
    assert sorted(r.url for r in lookup_pages(pages, listed).collect()) == ["u1", "u2"]


def test_python_gets_few_pages_at_a_time(spark):
    """However many pages a task has, its Python worker holds a bounded number of them."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    plan = crawl.CrawlPlan(spark.range(0))
    counted = plan._keep(spark.range(0, 1000, 1, 1).mapInArrow(sizes, "n long"), "sizes")
    assert counted.agg(F.sum("n"), F.max("n")).first() == (1000, 128)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


@pytest.mark.parametrize("start", ["add", "replace"])
def test_a_run_stopped_in_its_second_chunk_keeps_the_first(spark, site_pages, tmp_path, monkeypatch, start):
    read = crawl.CrawlPlan.only

    def stop(plan, chunk):
        if chunk == 1:
            raise InterruptedError("stopped by the test")
        return read(plan, chunk)

    monkeypatch.setattr(crawl.CrawlPlan, "only", stop)
    with pytest.raises(InterruptedError):
        if start == "add":
            crawl.add_run(spark, chosen_pages(page_snapshot(site_pages)), f"{tmp_path}/hotels", f"{tmp_path}/activity")
        else:
            crawl.run_crawl(spark, site_pages, f"{tmp_path}/hotels")
    stored = spark.read.parquet(f"{tmp_path}/hotels")
    assert stored.count() == 9 and stored.filter("chunk != 0").isEmpty()


def test_requests_carry_the_stored_headers():
    # Header values made up for the test.
    sent = HttpFetcher("me").headers
    plain = {"Accept-Encoding": "identity", "User-Agent": "me"}
    assert sent({"url": "x", "if_none_match": None, "if_modified_since": float("nan")}) == plain
    since = "Mon, 02 Mar 2026 08:00:00 GMT"
    assert sent({"if_none_match": 'W/"a b"', "if_modified_since": since}) == plain | {"If-None-Match": 'W/"a b"', "If-Modified-Since": since}
    for moment in (pd.Timestamp("2026-03-02 08:00"), pd.Timestamp("2026-03-02 09:00", tz="Europe/Paris"), dt.datetime(2026, 3, 2, 8)):
        assert sent({"if_modified_since": moment})["If-Modified-Since"] == since


def test_searching_a_fresh_crawl_matches_scores_by_hand(spark, site_pages):
    table = crawl.CrawlPlan(chosen_pages(first_pages(site_pages))).table()
    queries = {1: "Hotel 3 town", 2: "hotel", 3: None, 4: "?!", 5: "HOTEL", 6: "nowhere"}
    log = [(i, session, fake.T0, query) for i, (session, query) in enumerate(queries.items())]
    found: dict = {}
    for r in search_crawled(table, spark.createDataFrame(log, "query_id long, session_id long, typed_at timestamp, query string")).collect():
        found.setdefault(r.session_id, []).append((r["rank"], round(r.score, 6), r.country_pos, r.name, r.url, r.cover))

    docs = {r.country_pos: r for r in table.collect()}
    words = {(i, field): re.findall(r"\w+", (r[field] or "").lower()) for i, r in docs.items() for field in ("city", "country", "name", "description")}

    def score(i: int, query: str) -> float:
        total = 0.0
        for term in re.findall(r"\w+", query.lower()):
            for field in ("city", "country", "name", "description"):
                lists = [own for (_, f), own in words.items() if f == field and own]
                own, holding = words[i, field], sum(term in other for other in lists)
                if term in own:
                    idf = math.log(1 + (len(lists) - holding + 0.5) / (holding + 0.5))
                    length = len(own) / (sum(map(len, lists)) / len(lists))
                    total += idf * own.count(term) * 2.2 / (own.count(term) + 1.2 * (0.25 + 0.75 * length))
        return round(total, 6)

    for session, query in queries.items():
        hits = sorted((-s, i) for i in docs if (s := score(i, query or "")) > 0)
        expected = [(rank, -s, i, docs[i].name, docs[i].url, docs[i].pictures[0]) for rank, (s, i) in enumerate(hits, 1) if docs[i].url != "#"]
        assert sorted(found.get(session, [])) == expected
    assert found[2] and sorted(found[2]) == sorted(found[5])


def test_suggestions_continue_what_was_typed(spark):
    choice = random.Random(7)
    texts = ["a", "ab", "abc", "abd", "abé", "ab%", "ab_x", "A  B", "b", "", None, "abc" * 300]
    log = [(i, choice.randrange(150), fake.T0 + dt.timedelta(seconds=i), choice.choice(texts)) for i in range(500)]
    clean = lambda text: " ".join((text or "").lower().split()) or None
    finals = Counter(filter(None, (clean(text) for text in {s: text for _, s, _, text in log}.values())))
    expected = []
    for typed in {clean(text) for *_, text in log} - {None}:
        longer = sorted((-n, text) for text, n in finals.items() if text.startswith(typed) and text != typed)
        expected += [(typed, rank, text, -n) for rank, (n, text) in enumerate(longer[:5], 1)]
    frame = spark.createDataFrame(log, "query_id long, session_id long, typed_at timestamp, query string")
    assert sorted(map(tuple, searchlog.suggestions(frame).collect())) == sorted(expected)
    assert searchlog.suggestions(frame.filter("false")).isEmpty()
