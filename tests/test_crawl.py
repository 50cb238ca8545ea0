"""The crawl on a tiny made-up site: frontiers, extraction, statuses and sentinels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fake_site as fake
from lodgeline.plans.crawl import CrawlPlan, read_hotel_table, resume_chunks, run_crawl
from lodgeline.sources.snapshot import SNAPSHOT_COLUMNS, chosen_pages, page_snapshot
from lodgeline.sources.tables import SITE_PAGES_SCHEMA


def hotel_anchor(path: str, name: str) -> str:
    return f'<a href="{path}">{name}</a>'


@pytest.fixture(scope="module")
def site_rows():
    hotels = {
        "ok": fake.hotel_page(),
        "nofetch": None,
        "nodesc": fake.hotel_page(description=None),
        "noreview": fake.hotel_page(reviews_href=None),
        "badlat": fake.hotel_page(lat="1.2.3"),
        "badrate": fake.hotel_page(ratings=("8,5", "8,5")),
        "onerating": fake.hotel_page(ratings=("9.0",)),
        "nocoords": fake.hotel_page(lat=None, lon=None),
        "noaddress": fake.hotel_page(address=None),
        "noprice": fake.hotel_page(price_line="Prices start at $99"),
        "euro": fake.hotel_page(price_line="Prices start at € 99 per night"),
        "reviewfail": fake.hotel_page(reviews_href="/reviews/missing.html"),
        "reviewparse": fake.hotel_page(reviews_href="/reviews/nobd.html"),
        "reviewempty": fake.hotel_page(reviews_href="/reviews/empty.html"),
        "na": fake.hotel_page(reviews_href="/reviews/na.html"),
        "fused": fake.hotel_page(pictures=()),
        "empty": "",
    }
    fused_html = hotels["fused"].replace(
        "</body>", '<p>https://x.imgstay.example/images/hotel/max1024x768/1.jpg '
                   'https://x.imgstay.example/images/hotel/max1024x768/2.jpg</p></body>')
    hotels["fused"] = fused_html
    pages = {"/destination.en-gb.html": fake.sitemap(
        [("Côte d'Ivoire", "/country/a.en-gb.html"), ("Korea (South)", "/country/b.en-gb.html")]
        + [(f"Land {i}", f"/country/x{i}.en-gb.html") for i in range(9)])}
    pages["/country/a.en-gb.html"] = fake.listing("cities", [
        hotel_anchor("/city/a1.en-gb.html", "Alpha"), '<a href="/city/a2.en-gb.html"><b>Beta</b></a>',
        "<a>no href</a>"])
    pages["/country/b.en-gb.html"] = fake.listing("cities", [hotel_anchor("/city/b1.en-gb.html", "Gamma")])
    names = list(hotels)
    pages["/city/a1.en-gb.html"] = fake.listing("hotels", [
        hotel_anchor(f"/hotel/{n}.en-gb.html", n.title()) for n in names[:9]])
    pages["/city/a2.en-gb.html"] = fake.listing("hotels", [
        hotel_anchor(f"/hotel/{n}.en-gb.html", n.title()) for n in names[9:]]
        + [hotel_anchor("/hotel/ok.en-gb.html", "Ok again")])
    pages["/city/b1.en-gb.html"] = fake.listing("hotels", [hotel_anchor("/hotel/ok.en-gb.html", "Ok")])
    for n, html in hotels.items():
        pages[f"/hotel/{n}.en-us.html"] = html
    pages["/reviews/h1.html"] = fake.review_page()
    pages["/reviews/nobd.html"] = fake.review_page(breakdown=False)
    pages["/reviews/empty.html"] = ""
    pages["/reviews/na.html"] = fake.review_page(grades={"hotel_clean": "9.0", "hotel_staff": "n/a"})
    out = fake.rows(pages)
    # An older successful fetch and a later failed one must not be chosen over the latest success.
    out.append((900, fake.ORIGIN + "/hotel/ok.en-us.html", fake.T0 - dt.timedelta(days=1), 200, "<html></html>"))
    out.append((901, fake.ORIGIN + "/hotel/ok.en-us.html", fake.T0 + dt.timedelta(days=1), 503, "busy"))
    return out


@pytest.fixture(scope="module")
def plan(spark, site_rows):
    site_pages = spark.createDataFrame(site_rows, SITE_PAGES_SCHEMA)
    return CrawlPlan(chosen_pages(page_snapshot(site_pages)))


def by_name(plan):
    rows = plan.table().join(plan.hotels.select("site", "country_pos", "city_pos", "hotel_pos", "hotel_url"),
                             ["site", "country_pos", "city_pos", "hotel_pos"]).collect()
    return {r.hotel_url.rsplit("/", 1)[1].split(".")[0]: r for r in rows}


def test_countries_keys_chunks_and_positions(plan):
    rows = plan.countries.orderBy("country_pos").collect()
    assert [r.country for r in rows[:2]] == ["C_te_d_Ivoire", "Korea_South_"]
    assert [r.chunk for r in rows] == [0] * 9 + [1] * 2
    assert rows[0].country_url == fake.ORIGIN + "/country/a.en-gb.html"


def test_cities_keep_anchor_without_text_and_skip_anchor_without_href(plan):
    rows = plan.cities.orderBy("country_pos", "city_pos").collect()
    assert [(r.country_pos, r.city_pos, r.city) for r in rows] == [(0, 0, "Alpha"), (0, 1, None), (1, 0, "Gamma")]


def test_hotel_listed_twice_gives_two_rows_and_fetch_url(plan):
    ok = plan.hotels.filter(F.col("hotel_url").endswith("/hotel/ok.en-gb.html")).collect()
    assert len(ok) == 3
    assert {r.fetch_url for r in ok} == {fake.ORIGIN + "/hotel/ok.en-us.html"}


def test_statuses_follow_the_first_failing_case(plan):
    rows = by_name(plan)
    expect = {
        "ok": "ok", "nofetch": "fetch_failed", "nodesc": "parse_failed", "noreview": "parse_failed",
        "badlat": "parse_failed", "badrate": "parse_failed", "onerating": "ok", "nocoords": "ok",
        "noaddress": "ok", "noprice": "ok", "euro": "ok", "reviewfail": "reviews_fetch_failed",
        "reviewparse": "reviews_parse_failed", "reviewempty": "parse_failed", "na": "ok", "fused": "ok",
        "empty": "parse_failed",
    }
    assert {k: r.status for k, r in rows.items()} == expect


def test_sentinels_of_the_hotel_table(plan):
    rows = by_name(plan)
    ok = rows["ok"]
    assert (ok.latitude, ok.longitude, ok.rate) == (48.5, 2.25, 8.5)
    assert ok.address == "1 Main Street" and ok.price == "From $120"
    assert ok.description == "Nice & quiet.\nSecond line"
    assert ok.reviews_url == fake.ORIGIN + "/reviews/h1.html"
    assert ok.pictures == [f"https://cf1.imgstay.example/images/hotel/max1024x768/{p}.jpg" for p in "ab"]
    assert (ok.hotel_clean, ok.hotel_wifi) == (8.0, 6.0)
    blank = rows["nofetch"]
    assert (blank.url, blank.latitude, blank.rate, blank.pictures, blank.price) == ("#", 0.0, 0.0, [], "N/A")
    assert (blank.hotel_clean, blank.hotel_comfort) == (-2.0, -2.0)
    assert (rows["nodesc"].hotel_clean, rows["nodesc"].hotel_staff) == (-4.0, -2.0)
    assert rows["onerating"].rate == -1.0
    assert (rows["nocoords"].latitude, rows["nocoords"].longitude) == (-1.0, -1.0)
    assert rows["noaddress"].address == ""
    assert rows["noprice"].price == "N/A"
    assert rows["euro"].price == "From €"
    assert (rows["reviewfail"].hotel_clean, rows["reviewfail"].hotel_wifi) == (-2.0, -2.0)
    assert (rows["reviewparse"].hotel_clean, rows["reviewparse"].hotel_wifi) == (-3.0, -2.0)
    assert (rows["na"].hotel_clean, rows["na"].hotel_staff, rows["na"].hotel_wifi) == (9.0, -1.0, -1.0)
    assert rows["fused"].pictures == [
        "https://x.imgstay.example/images/hotel/max1024x768/1.jpg "
        "https://x.imgstay.example/images/hotel/max1024x768/2.jpg"]


def test_snapshot_picks_latest_success(spark, site_rows):
    snap = page_snapshot(spark.createDataFrame(site_rows, SITE_PAGES_SCHEMA)).select(SNAPSHOT_COLUMNS)
    ok = snap.filter(F.col("url") == fake.ORIGIN + "/hotel/ok.en-us.html").collect()[0]
    assert ok.fetched and ok.attempts == 3 and ok.status == 200 and ok.fetch_id < 900
    nofetch = snap.filter(F.col("url").endswith("/hotel/nofetch.en-us.html")).collect()[0]
    assert not nofetch.fetched and nofetch.html is None and nofetch.attempts == 1
    empty = snap.filter(F.col("url").endswith("/hotel/empty.en-us.html")).collect()[0]
    assert empty.fetched and empty.html == ""


def test_chunked_crawl_equals_full_crawl_and_reruns_change_nothing(spark, site_rows, tmp_path):
    site_pages = spark.createDataFrame(site_rows, SITE_PAGES_SCHEMA)
    full = str(tmp_path / "full")
    chunked = str(tmp_path / "chunked")
    run_crawl(spark, site_pages, full)
    run_crawl(spark, site_pages, chunked, chunks=[1])
    run_crawl(spark, site_pages, chunked, chunks=[0])
    run_crawl(spark, site_pages, chunked, chunks=[0])
    a = sorted(map(tuple, read_hotel_table(spark, full).collect()))
    b = sorted(map(tuple, read_hotel_table(spark, chunked).collect()))
    assert a == b and len(a) == 19
    dry = run_crawl(spark, site_pages, str(tmp_path / "none"), dry_run=True).hotels.collect()
    assert {(r.chunk, r.hotels) for r in dry} == {(0, 19)}
    resumed = resume_chunks(spark, site_pages, chunked, [0]).collect()
    assert [(r.chunk, r.rows) for r in resumed] == [(0, 19)]


def test_activity_points_per_fetched_page(plan):
    points = plan.activity()
    counts = {r.stage: r.n for r in points.groupBy("stage").agg(F.count("*").alias("n")).collect()}
    # 1 sitemap, 2 of 11 country pages fetched, 3 city pages, 19 hotel rows minus 1 unfetched.
    assert counts == {"WORLD": 1, "COUNTRIES": 2, "CITIES": 3, "HOTELS": 18}
    line = points.filter("stage = 'HOTELS'").first().line
    assert line == "roomtrail_crawler_activity HOTELS_chunk0=1"


def test_a_chunk_without_hotels_any_more_leaves_no_rows(spark, plan):
    from lodgeline.plans.crawl import _empty_vanished
    from lodgeline.session import new_work_path
    from lodgeline.sources.sinks import write_hotels

    path = new_work_path(spark, "vanished")
    table = plan.table()
    write_hotels(table, path, mode="overwrite")
    assert read_hotel_table(spark, path).count() == 19
    _empty_vanished(spark, path, table.filter("false"), [0])
    assert read_hotel_table(spark, path).count() == 0


def test_stage_counts_per_chunk_and_per_site(plan):
    got = {(r.stage, r.chunk): r.n for r in plan.stage_counts().collect()}
    assert got == {("countries", 0): 9, ("countries", 1): 2, ("countries", None): 11,
                   ("cities", 0): 3, ("hotels", 0): 19}


def test_hotels_listed_twice_counts_cities_and_countries(plan):
    from lodgeline.operators.frontier import hotels_listed_twice
    rows = hotels_listed_twice(plan.hotels).collect()
    assert [(r.hotel_url, r.listings, r.cities, r.countries) for r in rows] == [
        (fake.ORIGIN + "/hotel/ok.en-gb.html", 3, 3, 2)]


def test_resolve_links_concatenates_and_localises_hotels(plan):
    from lodgeline.operators.frontier import frontier_links, resolve_links
    rows = resolve_links(frontier_links(plan.countries, plan.cities, plan.hotels)).collect()
    kinds = {}
    for r in rows:
        kinds[r.kind] = kinds.get(r.kind, 0) + 1
        assert r.url == r.site + r.href
        expected = r.url.replace("en-gb", "en-us") if r.kind == "hotel" else r.url
        assert r.fetch_url == expected
    assert kinds == {"country": 11, "city": 3, "hotel": 19}


def test_attach_reviews_keeps_every_frontier_row(plan):
    from lodgeline.operators.records import attach_reviews
    rows = attach_reviews(plan.joined).join(
        plan.hotels.select("site", "country_pos", "city_pos", "hotel_pos", "hotel_url"),
        ["site", "country_pos", "city_pos", "hotel_pos"]).collect()
    assert len(rows) == 19
    by = {r.hotel_url.rsplit("/", 1)[1].split(".")[0]: r for r in rows}
    assert (by["reviewfail"].review_status, by["reviewfail"].hotel_clean) == ("unfetched", None)
    assert by["reviewfail"].reviews_url == fake.ORIGIN + "/reviews/missing.html"
    assert (by["noreview"].reviews_url, by["noreview"].review_status) == (None, None)
    assert (by["nofetch"].reviews_url, by["nofetch"].review_status) == (None, None)
    assert (by["reviewparse"].review_status, by["reviewempty"].review_status) == ("parse_failed", "empty_page")
    assert (by["na"].review_status, by["na"].hotel_clean, by["na"].hotel_staff) == ("ok", 9.0, None)


def test_needed_urls_without_a_page(spark, site_rows, plan):
    site_pages = spark.createDataFrame(site_rows, SITE_PAGES_SCHEMA)
    needed = plan.needed_urls(site_pages)
    fetched = plan.pages.select("url")
    missing = {(r.url.replace(fake.ORIGIN, ""), r.stage)
               for r in needed.join(fetched, "url", "left_anti").collect()}
    assert missing == ({(f"/country/x{i}.en-gb.html", "country") for i in range(9)}
                       | {("/hotel/nofetch.en-us.html", "hotel"), ("/reviews/missing.html", "reviews")})
    stages = {r.stage for r in needed.collect()}
    assert stages == {"sitemap", "country", "city", "hotel", "reviews"}


def test_rebalanced_frontier_keeps_rows_and_counts_partitions(plan):
    from lodgeline.operators.frontier import partition_counts, rebalance_frontier
    spread = rebalance_frontier(plan.hotels, ["site", "country_pos", "city_pos", "hotel_pos"], 4)
    assert spread.rdd.getNumPartitions() == 4
    counts = partition_counts(spread).collect()
    assert sum(r.rows for r in counts) == 19
    assert len({r.partition_id for r in counts}) == len(counts) <= 4


def test_folder_jobs_over_the_made_up_site(spark, site_rows, tmp_path):
    """The jobs that take a data folder, run over the made-up site written as site_pages."""
    from lodgeline.plans import crawl_jobs as cj
    folder = str(tmp_path / "data")
    spark.createDataFrame(site_rows, SITE_PAGES_SCHEMA).write.parquet(f"{folder}/site_pages.parquet")
    assert cj.page_snapshot(spark, folder).count() == len({r[1] for r in site_rows})
    assert cj.seed_countries(spark, folder).count() == 11
    hotels = cj.crawl_hotels(spark, folder)
    assert hotels.count() == 19 and hotels.filter("status = 'ok'").count() == 10
    dry = {(r.chunk, r.hotels, r.ok) for r in cj.crawl_dry_run(spark, folder).collect()}
    assert dry == {(0, 19, 10)}
    missing = {r.stage for r in cj.refetch_frontier(spark, folder).collect()}
    assert missing == {"country", "hotel", "reviews"}
    assert cj.activity_log(spark, folder).count() == 1 + 2 + 3 + 18
