"""Positions, globe cells and nearest hotels, against plain searches over made-up hotels."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from lodgeline.operators import places

random.seed(11)


@pytest.fixture(scope="module")
def hotels():
    """Hotels at the seams of the map, in a crowded town, at one shared position, and all over the world."""
    spots = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (89.984375, -60.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.984375), (0.015625, -179.984375)]
    spots += [(10.0, 20.0)] * 25
    spots += [(48.0 + random.randrange(400) / 4096, 2.0 + random.randrange(400) / 4096) for _ in range(150)]
    spots += [(random.randrange(-90 * 64, 90 * 64) / 64, random.randrange(-180 * 64, 180 * 64) / 64) for _ in range(60)]
    return {f"https://stay.test/{i}": spot for i, spot in enumerate(spots)}


@pytest.fixture(scope="module")
def docs(spark, hotels):
    rows = [(url, *spot) for url, spot in hotels.items()]
    # Repeated rows outvote others; invalid positions, blank rows and hotels without a position don't count.
    rows += rows[:30] + [(rows[0][0], 1.0, 1.0), ("#", 0.0, 0.0), ("none", -1.0, 5.0), ("none", float("nan"), 5.0), ("none", 91.0, 5.0), ("none", None, 5.0)]
    return spark.createDataFrame(rows, "url string, latitude float, longitude float")


def test_every_hotel_gets_its_most_frequent_position(docs, hotels):
    assert {r.url: (r.latitude, r.longitude) for r in places.hotel_positions(docs).collect()} == hotels


def test_cells_of_all_levels(docs, hotels):
    expected = Counter()
    for latitude, longitude in hotels.values():
        for level in range(15):
            width = 180 / 2**level
            expected[level, min(int((longitude + 180) // width), 2**(level + 1) - 1), min(int((90 - latitude) // width), 2**level - 1)] += 1
    rows = places.globe_layer(docs).collect()
    assert {(r.level, r.x, r.y): r.hotels for r in rows} == expected
    for r in rows:
        assert (r.url is None) == (r.hotels > 1) and (r.hotels > 1 or hotels[r.url] == (r.latitude, r.longitude))
    top = [r for r in rows if r.level == 0]
    mean = sum(r.latitude * r.hotels for r in top) / len(hotels)
    assert math.isclose(mean, sum(latitude for latitude, _ in hotels.values()) / len(hotels))


def distance(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, a), map(math.radians, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_hotels_match_a_search_over_all(docs, hotels):
    found: dict = {}
    for r in places.nearest_hotels(docs).collect():
        found.setdefault(r.url, {})[r.rank] = (r.near_url, r.distance_km)
    assert found.keys() == hotels.keys()
    for url, spot in hotels.items():
        ranked = sorted((round(distance(spot, other) * 1000), name) for name, other in hotels.items() if name != url)[:10]
        assert [found[url][rank][0] for rank in range(1, 11)] == [name for _, name in ranked]
        assert all(abs(found[url][i + 1][1] * 1000 - metres) <= 0.51 for i, (metres, _) in enumerate(ranked))


def test_few_hotels_have_fewer_neighbours(spark):
    docs = spark.createDataFrame([("a", 1.0, 2.0), ("b", -40.0, 170.0), ("c", 1.0, 2.0)], "url string, latitude float, longitude float")
    rows = sorted((r.url, r.rank, r.near_url) for r in places.nearest_hotels(docs).collect())
    assert rows == [("a", 1, "c"), ("a", 2, "b"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "a"), ("c", 2, "b")]
    assert places.nearest_hotels(docs.filter("false")).isEmpty()
