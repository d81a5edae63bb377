"""Approximate jobs: cheap distinct counts, heavy-hitter tags and median ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.ranking import top_per_group
from rankflow.operators import sketches
from rankflow.operators.genres import rated
from rankflow.operators.photos import attach_places, explode_ascii_tags, nonempty_owner
from rankflow.operators.places import hierarchy_lookup
from rankflow.sources.loaders import load_photos, places_with_position
from rankflow.sources.tables import read_table


def _owners(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = hierarchy_lookup(places_with_position(spark, data_dir))
    photos = load_photos(spark, data_dir).filter(nonempty_owner())
    return attach_places(photos.select("owner", "place_id"), lookup)


def approx_locality_owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct photo owners per (country, locality)."""
    return sketches.approx_distinct_counts(_owners(spark, data_dir), ["country", "locality"], "owner")


def approx_country_top_localities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per country the ``k`` localities with the highest estimated distinct owner counts."""
    counts = sketches.approx_distinct_counts(_owners(spark, data_dir), ["country", "locality"], "owner")
    ranked = top_per_group(counts, ["country"], [F.desc("user_count"), F.asc("locality")], k, "rank")
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "locality", "user_count")


def approx_tag_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.001,
                             error: float = 0.0005) -> DataFrame:
    """Tags making up at least ``support`` of all ASCII tag occurrences, in one bounded-memory pass."""
    tags = explode_ascii_tags(read_table(spark, data_dir, "photos").select("tags"))
    return sketches.heavy_hitters(tags, "tag", support, error)


def approx_movie_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: exact rating count and an approximate median rating."""
    return sketches.approx_median(rated(read_table(spark, data_dir, "ratings")), ["movie_id"], "rating").select(
        "movie_id", "rating_count", "median_rating"
    )
