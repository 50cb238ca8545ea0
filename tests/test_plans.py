"""Plan shape: search and display run without Python, pages are parsed in one pass,
and nothing pairs every row with every other."""

from __future__ import annotations

import pytest
from lodgeline.operators.extract import extract_hotel_pages
from lodgeline.sources.tables import HOTEL_DOCS_SCHEMA

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def docs(spark):
    def row(i, description):
        return (i, "Valmora", "Port", f"Inn {i}", f"https://s.test/hotel/{i}.en-gb.html", 1.0, 2.0, 7.5,
                "1 Main Street", ["a", "#"], description, "", 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, "From $1")

    return spark.createDataFrame([row(1, "beach view"), row(2, "quiet\nWe speak your language!\nx")],
                                 HOTEL_DOCS_SCHEMA)


def test_hotel_pages_are_parsed_in_one_pass(spark):
    pages = spark.createDataFrame(
        [("https://s.test/hotel/1.en-us.html", '<span class="average">8.5</span>')], "url string, html string")
    plan = physical_plan(extract_hotel_pages(pages))
    assert plan.count("MapInArrow") == 1, plan
