"""Hotels on the globe: their positions, a map layer for every zoom level, and nearest neighbours.

Stored documents hold a hotel several times, now and then with other coordinates, so a hotel's
position is the one stored most often. The layer counts hotels per map cell: the deepest
cells are made first, and each adds itself to all cells above it, in one shuffle.

Neighbours are searched in cubes around points on the sphere's surface, which have no
seam at the 180th meridian and no poles. Every search starts in small cubes and goes on in larger
ones until the cubes around a place must hold its nearest hotels. Crowded places are thus
settled in small cubes, and only lonely ones look far. Hotels at one position count as one
place, which names only as many of them as an answer can hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.session import materialize

DEEPEST = 14
EARTH_KM = 6371.0
# Sides of the first cubes, and how much larger the next ones are.
FIRST_KM, WIDENING = 0.5, 4
# Distances are compared in whole metres; nothing this much beyond a place can tie with it.
MARGIN_KM = 0.002


def hotel_positions(docs: DataFrame) -> DataFrame:
    """``(url, latitude, longitude)``: each hotel's most frequent valid position, ties to the smaller."""
    def valid(value: str, limit: int) -> Column:
        return F.col(value).between(-limit, limit) & ~F.isnan(value) & (F.col(value) != -1)

    pairs = (docs.filter((F.col("url") != "#") & valid("latitude", 90) & valid("longitude", 180))
             .groupBy("url", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct(-F.col("n"), F.col("latitude").cast("double").alias("latitude"),
                          F.col("longitude").cast("double").alias("longitude")))
    return pairs.groupBy("url").agg(best.alias("best")).select("url", "best.latitude", "best.longitude")


def globe_layer(docs: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """Hotels per map cell and level: how many, their mean position, and the hotel where it is alone.

    Level z has cells 180 / 2^z degrees wide, counted from the north-west corner; the
    outermost borders belong to the last cells.
    """
    def cell(degrees: Column, cells: int) -> Column:
        return F.least(F.floor(degrees * 2**deepest / 180), F.lit(cells - 1)).cast("int")

    cells = (hotel_positions(docs)
             .groupBy(cell(F.col("longitude") + 180, 2**(deepest + 1)).alias("x"), cell(90 - F.col("latitude"), 2**deepest).alias("y"))
             .agg(F.count(F.lit(1)).alias("hotels"), F.sum("latitude").alias("latitudes"),
                  F.sum("longitude").alias("longitudes"), F.min("url").alias("url")))
    above = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = (F.lit(deepest) - F.col("level")).cast("int")
    return (above.withColumns({"x": F.call_function("shiftright", "x", up), "y": F.call_function("shiftright", "y", up)})
            .groupBy("level", "x", "y")
            .agg(F.sum("hotels").alias("hotels"), (F.sum("latitudes") / F.sum("hotels")).alias("latitude"),
                 (F.sum("longitudes") / F.sum("hotels")).alias("longitude"), F.min("url").alias("url"))
            .withColumn("url", F.when(F.col("hotels") == 1, F.col("url"))))


def _distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance by the haversine formula, exact for near places too."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    chord = half_sine(latitude, other_latitude) + (
        F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_sine(longitude, other_longitude))
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def _cube(side_km: float, shift: float = 0.0) -> list[Column]:
    """Numbers of the cube of this side that holds a place, moved by ``shift`` sides, along three axes."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    return [F.floor(axis * EARTH_KM / side_km + shift) for axis in axes]


def _search(places: DataFrame, open_places: DataFrame, side_km: float, wanted: int) -> DataFrame:
    """The ``wanted`` first hotels around each open place, from the 8 cubes that hold all within half a side."""
    names = ["i", "j", "k"]
    held = places.select(*[c.alias(n) for c, n in zip(_cube(side_km), names)],
                         F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"), "urls")
    around = open_places.select("latitude", "longitude", *[c.alias(n) for c, n in zip(_cube(side_km, -0.5), names)])
    for name in names:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name), F.col(name) + 1)))
    distance = _distance_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")))
    met = (around.join(held, names).withColumn("distance_km", distance)
           .select("latitude", "longitude", F.round(F.col("distance_km") * 1000).alias("metres"), "distance_km",
                   F.explode("urls").alias("near_url")))
    first = Window.partitionBy("latitude", "longitude").orderBy("metres", "near_url")
    return (met.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= wanted)
            .groupBy("latitude", "longitude")
            .agg(F.sort_array(F.collect_list(F.struct("metres", "near_url", "distance_km"))).alias("near")))


def nearest_hotels(docs: DataFrame, neighbours: int = 10) -> DataFrame:
    """``(url, rank, near_url, distance_km)``: the nearest other hotels of every hotel with a position.

    Hotels are ranked by distance in whole metres, then by url.
    """
    hotels = materialize(hotel_positions(docs), "hotel-positions")
    # A hotel is not its own neighbour, so one more is looked for than wanted.
    wanted = neighbours + 1
    first = Window.partitionBy("latitude", "longitude").orderBy("url")
    places = materialize(hotels.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= wanted)
                         .groupBy("latitude", "longitude").agg(F.collect_list("url").alias("urls")), "places")
    left, found, side = places, [], FIRST_KM
    while True:
        # Cubes as large as the globe hold everything.
        whole = side > 2 * EARTH_KM
        searched = materialize(left.select("latitude", "longitude").join(
            _search(places, left, side, wanted), ["latitude", "longitude"], "left"), "neighbours")
        settled = F.lit(whole) | ((F.size("near") == wanted) & (F.element_at("near", -1)["distance_km"] < side / 2 - MARGIN_KM))
        found.append(searched.filter(settled))
        left = searched.filter(~F.coalesce(settled, F.lit(False)))
        if whole or left.isEmpty():
            break
        side *= WIDENING
    near = reduce(DataFrame.unionByName, found)
    others = F.slice(F.filter("near", lambda other: other["near_url"] != F.col("url")), 1, neighbours)
    return (hotels.join(near, ["latitude", "longitude"]).select("url", F.posexplode(others).alias("at", "other"))
            .select("url", (F.col("at") + 1).cast("int").alias("rank"), "other.near_url", "other.distance_km"))
