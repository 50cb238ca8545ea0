"""Live page fetching: a frontier of URLs in, rows of the fetch log out.

The crawl reads pages from a fetch log (``site_pages`` layout: fetch_id, url,
fetched_at, status, html) rather than from the network, so extraction is
repeatable and a restart does not request pages again. This module fills that
log from the live site:

* every distinct frontier URL is requested once, spread over ``tasks`` tasks by a
  hash of the URL, so a site holding most of the frontier still spreads evenly;
* each request has a timeout, and requests to one site (scheme and host) are
  spaced so that all tasks together stay under ``max_rate`` requests per second
  per site;
* a request that raises is recorded with a null status and body and the error
  text; an HTTP error status is recorded with its body, and the snapshot later
  ignores it, since only 2xx responses with a body count as fetched;
* results are appended to the log with fresh fetch ids, in one write job, so a
  task lost mid-way is simply rerun and its output committed once.

A fetcher is any callable ``fetcher(url, row, timeout) -> (status, body)`` that
raises on a failed request; ``row`` holds the frontier row's other columns, so a
fetcher can use per-URL hints such as ``if_none_match`` and ``if_modified_since``. The default
:class:`HttpFetcher` uses the standard library.
"""

from __future__ import annotations

import math
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import timezone
from email.utils import format_datetime

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.functions.columns import ORIGIN_PATTERN
from lodgeline.session import path_exists, ship_package
from lodgeline.sources.tables import SITE_PAGES_SCHEMA

Fetcher = Callable[[str, dict, float], tuple[int, str]]

# One fetch result as it leaves a task; fetch ids are given after.
_RESULT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.LongType()),
])

# The fetch log: the site_pages layout plus the error text and request time.
FETCH_LOG_SCHEMA = T.StructType([*SITE_PAGES_SCHEMA.fields,
                                 T.StructField("error", T.StringType()),
                                 T.StructField("elapsed_ms", T.LongType())])


class HttpFetcher:
    """GET over HTTP(S) with the standard library, without compression.

    A row's ``if_none_match`` and ``if_modified_since`` make the request conditional: text is
    sent as it is, a time as an HTTP date (without a time zone it is UTC).
    """

    def __init__(self, user_agent: str = "lodgeline-crawler"):
        self.user_agent = user_agent

    def headers(self, row: dict) -> dict[str, str]:
        """The request headers for a frontier row."""
        headers = {"Accept-Encoding": "identity", "User-Agent": self.user_agent}
        for name, column in (("If-None-Match", "if_none_match"), ("If-Modified-Since", "if_modified_since")):
            value = row.get(column)
            if isinstance(value, str):
                headers[name] = value
            elif value is not None and not pd.isna(value):
                moment = pd.Timestamp(value)
                moment = moment.tz_localize("UTC") if moment.tz is None else moment.tz_convert("UTC")
                headers[name] = format_datetime(moment.to_pydatetime().astimezone(timezone.utc), usegmt=True)
        return headers

    def __call__(self, url: str, row: dict, timeout: float) -> tuple[int, str]:
        request = urllib.request.Request(url, headers=self.headers(row))
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, self._body(response)
        except urllib.error.HTTPError as error:
            return error.code, self._body(error)

    def _body(self, response) -> str:
        charset = response.headers.get_content_charset() or "utf-8"
        return response.read().decode(charset, errors="replace")


class SiteSpacing:
    """When one task may send its next request to a site.

    Time is cut into turns of ``interval`` seconds, in which every task has one moment of its
    own, ``offset`` seconds into the turn. Tasks that share the interval but not the offset
    therefore never send together, whenever they start; clocks must agree to well within
    the distance of two offsets.
    """

    def __init__(self, interval: float, offset: float = 0.0, clock=time.time, sleep=time.sleep):
        self.interval = interval
        self.offset = offset
        self.clock = clock
        self.sleep = sleep
        self.next_at: dict[str, float] = {}

    def wait(self, site: str) -> None:
        now = self.clock()
        ready = max(now, self.next_at.get(site, now))
        turn = math.ceil((ready - self.offset) / self.interval - 1e-6)
        moment = self.offset + turn * self.interval
        if moment > now:
            self.sleep(moment - now)
        self.next_at[site] = moment + self.interval


def _site(url: str) -> str:
    m = re.match(ORIGIN_PATTERN, url or "")
    return m.group(1) if m else ""


def _fetch_batches(batches: Iterator[pd.DataFrame], fetcher: Fetcher, timeout: float,
                   interval: float, offset: float) -> Iterator[pd.DataFrame]:
    spacing = SiteSpacing(interval, offset)
    for batch in batches:
        out = {name: [] for name in _RESULT_SCHEMA.fieldNames()}
        for row in batch.to_dict("records"):
            url = row["url"]
            spacing.wait(_site(url))
            started = pd.Timestamp.now(tz="UTC")
            t0 = time.monotonic()
            status, body, error = None, None, None
            try:
                status, body = fetcher(url, row, timeout)
            except Exception as exc:  # any failed request is a recorded outcome
                error = f"{type(exc).__name__}: {exc}"
            out["url"].append(url)
            out["fetched_at"].append(started)
            out["status"].append(status)
            out["html"].append(body)
            out["error"].append(error)
            out["elapsed_ms"].append(int((time.monotonic() - t0) * 1000))
        frame = pd.DataFrame(out)
        frame["status"] = frame["status"].astype("Int32")
        yield frame


def fetch_frontier(frontier: DataFrame, log_path: str, fetcher: Fetcher | None = None, *,
                   timeout: float = 10.0, max_rate: float = 2.0,
                   tasks: int | None = None) -> DataFrame:
    """Request every distinct ``url`` of ``frontier`` and append the results to the
    fetch log at ``log_path``; return this run's log rows read back.

    ``max_rate`` bounds requests per second per site over all ``tasks`` tasks
    (default: the session's shuffle partition count); ``timeout`` bounds each
    request in seconds. Fetch ids continue after the largest id already in the log.
    """
    spark = frontier.sparkSession
    fetcher = fetcher or HttpFetcher()
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    interval = tasks / max_rate
    urls = (frontier.filter(F.col("url").isNotNull())
            .repartition(tasks, "url")
            .dropDuplicates(["url"]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        offset = TaskContext.get().partitionId() % tasks / max_rate
        return _fetch_batches(batches, fetcher, timeout, interval, offset)

    ship_package(spark)
    results = urls.mapInPandas(run, _RESULT_SCHEMA)
    base = _next_fetch_id(spark, log_path)
    rows = results.select((F.monotonically_increasing_id() + F.lit(base)).alias("fetch_id"),
                          *_RESULT_SCHEMA.fieldNames())
    rows.select(FETCH_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(log_path)
    return (spark.read.schema(FETCH_LOG_SCHEMA).parquet(log_path)
            .filter(F.col("fetch_id") >= F.lit(base)))


def _next_fetch_id(spark, log_path: str) -> int:
    if not path_exists(spark, log_path):
        return 0
    top = spark.read.schema(FETCH_LOG_SCHEMA).parquet(log_path).agg(F.max("fetch_id")).first()[0]
    return 0 if top is None else int(top) + 1
