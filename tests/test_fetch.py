"""Live fetching with an injected fetcher: no network and no server is used."""

from __future__ import annotations

import tempfile

from lodgeline.sources.fetch import SiteSpacing, fetch_frontier


# A made-up site for the test: a few pages, one error page; other URLs time out.
FAKE_PAGES = {
    "https://a.example/x": (200, "<p>x</p>"),
    "https://a.example/y": (200, ""),
    "https://a.example/gone": (404, "not found"),
    "https://b.example/z": (200, "<p>z é</p>"),
}


def fake_site():
    """The fetcher of the made-up site, built locally so tasks receive it by value."""
    pages = dict(FAKE_PAGES)

    def fetch(url, row, timeout):
        assert timeout == 3.0
        if url not in pages:
            raise TimeoutError(f"timed out: {url}")
        return pages[url]

    return fetch


def _frontier(spark):
    urls = ["https://a.example/x", "https://a.example/x", "https://a.example/y",
            "https://a.example/gone", "https://b.example/z", "https://dead.example/", None]
    return spark.createDataFrame([(u,) for u in urls], "url string")


def test_each_distinct_url_is_fetched_once_and_outcomes_are_recorded(spark):
    log = tempfile.mkdtemp(prefix="fetch-", dir="/tmp") + "/log"
    rows = {r.url: r for r in fetch_frontier(_frontier(spark), log, fake_site(), timeout=3.0,
                                             max_rate=1000.0, tasks=3).collect()}
    assert set(rows) == {"https://a.example/x", "https://a.example/y", "https://a.example/gone",
                         "https://b.example/z", "https://dead.example/"}
    assert (rows["https://a.example/x"].status, rows["https://a.example/x"].html) == (200, "<p>x</p>")
    assert (rows["https://a.example/y"].status, rows["https://a.example/y"].html) == (200, "")
    assert rows["https://a.example/gone"].status == 404
    assert rows["https://b.example/z"].html == "<p>z é</p>"
    dead = rows["https://dead.example/"]
    assert dead.status is None and dead.html is None and dead.error.startswith("TimeoutError")
    assert all(r.fetched_at is not None for r in rows.values())
    assert len({r.fetch_id for r in rows.values()}) == len(rows)


def test_a_second_run_appends_with_new_fetch_ids(spark):
    log = tempfile.mkdtemp(prefix="fetch-", dir="/tmp") + "/log"
    first = fetch_frontier(_frontier(spark), log, fake_site(), timeout=3.0, max_rate=1000.0, tasks=2)
    first_ids = {r.fetch_id for r in first.collect()}
    second = fetch_frontier(_frontier(spark), log, fake_site(), timeout=3.0, max_rate=1000.0, tasks=2)
    second_ids = {r.fetch_id for r in second.collect()}
    assert len(second_ids) == 5 and not first_ids & second_ids
    assert spark.read.parquet(log).count() == 10


def test_site_spacing_waits_per_site_only():
    now = [0.0]
    slept = []

    def sleep(seconds):
        slept.append(seconds)
        now[0] += seconds

    spacing = SiteSpacing(0.5, clock=lambda: now[0], sleep=sleep)
    spacing.wait("https://a.example")
    spacing.wait("https://b.example")
    assert slept == []
    spacing.wait("https://a.example")
    assert slept == [0.5]
    now[0] += 2.0
    spacing.wait("https://a.example")
    assert slept == [0.5]


def test_tasks_never_send_together_from_the_first_request():
    """Four tasks at one request per two seconds: every request has a moment of its own."""
    sent = []
    for task in range(4):
        now = [100.3 + task * 0.01]
        spacing = SiteSpacing(8.0, task * 2.0, clock=lambda: now[0], sleep=lambda s: now.__setitem__(0, now[0] + s))
        for _ in range(3):
            spacing.wait("https://a.example")
            sent.append(now[0])
    sent.sort()
    assert all(later - earlier > 1.99 for earlier, later in zip(sent, sent[1:]))
