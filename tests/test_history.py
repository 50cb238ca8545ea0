"""Hotel histories against a plain walk over the fetches, and selectors that stop finding."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

import fake_site as fake
from lodgeline.operators import history
from lodgeline.sources.tables import SITE_PAGES_SCHEMA

URL = fake.ORIGIN + "/hotel/h{}.en-us.html"


@pytest.fixture(scope="module")
def fetches():
    """Made-up fetches of three hotels, in no order, some failed or empty, some at one time."""
    rng = random.Random(5)
    bodies = [fake.hotel_page(), fake.hotel_page(pictures=("b", "a")), fake.hotel_page(address=None),
              fake.hotel_page() + "<!-- other markup -->", fake.hotel_page(ratings=("9.1", "9.1")), "", None]
    rows = [(i, URL.format(rng.randrange(3)), fake.T0 + dt.timedelta(hours=rng.randrange(40)),
             rng.choice([200, 200, 200, 503]), rng.choice(bodies)) for i in range(90)]
    return rows, bodies


def by_hand(rows, bodies):
    """(url, version, valid_from, valid_to, fetches) from a walk over each hotel's fetches."""
    said = {body: 0 if i in (0, 1, 3) else i for i, body in enumerate(bodies)}
    good = sorted((url, at, i, said[html]) for i, url, at, status, html in rows if status == 200 and html)
    found = []
    for url, of_url in groupby(good, key=lambda r: r[0]):
        versions = [list(v) for _, v in groupby(of_url, key=lambda r: r[3])]
        starts = [v[0][1] for v in versions] + [None]
        found += [(url, n + 1, starts[n], starts[n + 1], len(v)) for n, v in enumerate(versions)]
    return found


def test_history_equals_a_walk_however_the_fetches_arrive(spark, fetches, tmp_path):
    rows, bodies = fetches
    for part in (rows[40:], rows[:50]):
        stored = history.add_fetches(spark.createDataFrame(part, SITE_PAGES_SCHEMA), f"{tmp_path}/history")
    got = stored.orderBy("url", "version").collect()
    assert [tuple(r)[:5] for r in got] == by_hand(rows, bodies)
    assert {round(r.rate, 1) for r in got} == {8.5, 9.1} and None in {r.address for r in got}


def test_selector_health_shows_the_day_a_selector_stops_finding(spark):
    day = dt.timedelta(days=1)
    sitemap = fake.sitemap([("Land", "/country/1.en-gb.html")])
    rows = [(1, fake.ORIGIN + "/destination.en-gb.html", fake.T0, 200, sitemap),
            (2, fake.ORIGIN + "/destination.en-gb.html", fake.T0 + day, 200, "<a href='/x'>new markup</a>"),
            (3, URL.format(1), fake.T0, 200, fake.hotel_page()), (4, URL.format(1), fake.T0, 200, fake.hotel_page()),
            (5, URL.format(2), fake.T0 + day, 200, fake.hotel_page(ratings=(), pictures=())),
            (6, URL.format(2), fake.T0 + day, 500, fake.hotel_page()), (7, URL.format(2), fake.T0 + day, 200, ""),
            (8, fake.ORIGIN + "/reviews/h1.html", fake.T0, 200, fake.review_page(breakdown=False))]
    health = history.selector_health(spark.createDataFrame(rows, SITE_PAGES_SCHEMA)).collect()
    got = {(r.rule, (r.day - fake.T0.date()).days): (r.pages, r.found, r.pages_before, r.found_before) for r in health}
    assert got[("countries", 0)] == (1, 1, 0, 0) and got[("countries", 1)] == (1, 0, 1, 1)
    assert got[("rate", 0)] == got[("pictures", 0)] == (2, 2, 0, 0)
    assert got[("rate", 1)] == got[("pictures", 1)] == (1, 0, 2, 2) and got[("price", 1)] == (1, 1, 2, 2)
    assert got[("total", 0)] == (1, 1, 0, 0) and got[("grades", 0)] == (1, 0, 0, 0)
    assert len(got) == 2 + 2 * 8 + 2 and {r.site for r in health} == {fake.ORIGIN}
