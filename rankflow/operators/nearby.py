"""The localities that lie closest to each other on the map.

Places become points on a unit sphere, so neither the date line nor the poles
are edges.  The space around the sphere is cut into cubes, at ``LEVELS`` levels,
each with half the edge of the one above.  A place is looked up at the finest
level at which its own cube holds enough places.  The farthest wanted one then
lies within a cube's diagonal, which ends at most two cubes away.  So crowded
areas are searched in small cubes and lonely ones in large cubes, in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import top_per_group
from rankflow.operators.places import LOCALITY_TYPE, last_per_key, with_hierarchy

EARTH_RADIUS_KM = 6371.0088
LEVELS = 17  # cubes of the last level have an edge of about 100 m
POINT = ["latitude", "longitude"]


def locality_positions(places: DataFrame, order_by: str = "_pos") -> DataFrame:
    """``country, locality, latitude, longitude``: the last valid position of each locality in table order.

    A repeated place id counts with its last resolving row only.
    """
    columns = ["country", "locality", "place_type", *POINT, order_by]
    last = last_per_key(with_hierarchy(places), "place_id", order_by, columns)
    valid = last.filter((F.col("place_type") == LOCALITY_TYPE)
                        & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return valid.groupBy("country", "locality").agg(F.max_by(F.struct(*POINT), order_by).alias("p")).select(
        "country", "locality", "p.*")


def distance_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    half_chord = F.pow(F.sin(F.radians(to_latitude - latitude) / 2), 2) + F.cos(F.radians(latitude)) * F.cos(
        F.radians(to_latitude)) * F.pow(F.sin(F.radians(to_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cube(level: Column, *shifts: Column) -> Column:
    """Number of the cube that holds a point at a level, or of one some cubes away."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    point = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    number = level.cast("long")
    for axis, shift in zip(point, shifts or [F.lit(0)] * 3):
        edge = F.floor((axis + 1) / 2 * F.pow(F.lit(2.0), level))
        # Cubes beyond the last one on an axis wrap around to empty or distant ones, which does no harm.
        number = number * (1 << LEVELS) + F.pmod(edge.cast("long") + shift, F.lit(1 << LEVELS))
    return number


def nearest_localities(positions: DataFrame, k: int = 10) -> DataFrame:
    """``country, locality, rank, near_country, near_locality, distance_km``: the ``k`` closest others of each.

    ``positions`` has ``country, locality, latitude, longitude``.  Distances
    are compared rounded to a millimetre; ties go by country, then locality.

    Localities at exactly the same point share one search, and only the first
    ``k + 1`` of them can be anyone's neighbour.
    """
    by_name = [F.asc("country"), F.asc("locality")]
    near = top_per_group(positions, POINT, by_name, k + 1, "_n").select(
        F.col("country").alias("near_country"), F.col("locality").alias("near_locality"), *POINT)
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    near = near.select("*", level).withColumn("cube", _cube(F.col("level")))
    full = near.groupBy("cube").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > k).select("cube")

    points = positions.select(*POINT).distinct()
    finest = points.select("*", level).withColumn("cube", _cube(F.col("level"))).join(full, "cube", "left_semi").groupBy(
        *POINT).agg(F.max("level").alias("level"))
    # Where no cube holds enough, all places together are too few: search the one cube of level 0.
    searches = points.join(finest, POINT, "left").fillna(0, ["level"])
    around = F.sequence(F.lit(-2), F.lit(2))
    for axis in "xyz":
        searches = searches.withColumn(axis, F.explode(around))
    searches = searches.withColumn("cube", _cube(F.col("level"), F.col("x"), F.col("y"), F.col("z")))
    searches = searches.select(*[F.col(c).alias(f"own_{c}") for c in POINT], "cube")

    distance = distance_km(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"), F.col("longitude"))
    found = searches.join(near, "cube").withColumn("distance_km", distance).withColumn("_rounded", F.round("distance_km", 6))
    closest = [F.asc("_rounded"), F.asc("near_country"), F.asc("near_locality")]
    found = top_per_group(found, ["own_latitude", "own_longitude"], closest, k + 1, "_n")
    entry = F.struct("_n", "near_country", "near_locality", "distance_km")
    lists = found.groupBy(F.col("own_latitude").alias("latitude"), F.col("own_longitude").alias("longitude")).agg(
        F.sort_array(F.collect_list(entry)).alias("near"))  # at most k + 1 entries

    others = F.filter("near", lambda n: (n["near_country"] != F.col("country")) | (n["near_locality"] != F.col("locality")))
    return positions.join(lists, POINT).select("country", "locality", F.posexplode(F.slice(others, 1, k)).alias("rank", "n")).select(
        "country", "locality", (F.col("rank") + 1).alias("rank"), "n.near_country", "n.near_locality", "n.distance_km")
