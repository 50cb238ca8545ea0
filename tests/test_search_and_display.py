"""Search laws and display columns on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from lodgeline.operators import searchlog as sl
from lodgeline.sources.tables import HOTEL_DOCS_SCHEMA


def doc(doc_id, country="Valmora", city="Port Ostmi", name="Blue Inn", description="", url=None,
        rate=8.0, pictures=None, lat=1.0, lon=2.0):
    return (doc_id, country, city, name, url or f"https://stay.test/hotel/{doc_id}.en-gb.html",
            lat, lon, rate, "1 Main Street", pictures if pictures is not None else [],
            description, "", 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, "From $1")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        doc(1, description="Über-cosy rooms near the beach. Beach, beach!"),
        doc(2, country="Isles_of_Veth", description="quiet DOG friendly"),
        doc(3, name="Beach Hotel", description="Valmora beach view"),
        doc(4, city=None, name=None, description=None),
        doc(5, description="", url="#", rate=0.0),
        doc(6, country="Valmora", description="dog dog dog"),
    ]
    return spark.createDataFrame(rows, HOTEL_DOCS_SCHEMA)


def bm25_by_hand(docs_rows, q):
    """Brute force over Python rows: tokens, statistics and the summed BM25 score."""
    import regex

    def toks(s):
        return regex.findall(r"[\p{L}\p{N}_]+", s.lower()) if s else []

    fields = ["city", "country", "name", "description"]
    lens = {f: {r.doc_id: len(toks(getattr(r, f))) for r in docs_rows if toks(getattr(r, f))} for f in fields}
    scores = {}
    for t in toks(q):
        for f in fields:
            n = len(lens[f])
            avgdl = sum(lens[f].values()) / n
            df = sum(1 for r in docs_rows if t in toks(getattr(r, f)))
            for r in docs_rows:
                tf = toks(getattr(r, f)).count(t)
                if tf:
                    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                    dl = lens[f][r.doc_id]
                    scores[r.doc_id] = scores.get(r.doc_id, 0) + idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
    return scores


def test_query_normalisation_and_popular_texts(spark):
    # Made-up search sessions: keystroke runs ending in a final text.
    rows = [(1, 1, "2026-03-01 10:00:00", "val"), (2, 1, "2026-03-01 10:00:01", "Valmora  Beach "),
            (3, 2, "2026-03-01 11:00:00", "valmora beach"), (4, 3, "2026-03-01 12:00:00", "   "),
            (5, 4, "2026-03-01 12:00:00", "Zukel"), (6, 4, "2026-03-01 12:00:00", None)]
    log = spark.createDataFrame(rows, "query_id long, session_id long, typed_at string, query string") \
        .withColumn("typed_at", F.col("typed_at").cast("timestamp"))
    finals = {r.session_id: r.final_query for r in sl.session_final_query(log).collect()}
    assert finals == {1: "Valmora  Beach ", 2: "valmora beach", 3: "   ", 4: None}
    popular = [tuple(r) for r in sl.popular_queries(log).collect()]
    assert popular == [(1, "valmora beach", 2)]
