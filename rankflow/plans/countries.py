"""Jobs about countries: localities ranked by distinct photographers, and summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import countries as ops
from rankflow.operators import importance, moves, nearby, trips
from rankflow.operators.photos import attach_places, explode_ascii_tags, nonempty_owner
from rankflow.operators.places import hierarchy_lookup, with_hierarchy
from rankflow.functions.ranking import top_per_group
from rankflow.operators.localities import top_tags
from rankflow.sources.loaders import load_photos, places_with_position
from rankflow.sources.tables import read_table


def _hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_lookup(places_with_position(spark, data_dir))


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photos with their resolved country, locality and neighbourhood."""
    photos = load_photos(spark, data_dir).select("photo_id", "owner", "tags", "place_id")
    return attach_places(photos, _hierarchy(spark, data_dir))


def place_hierarchy_lookup(spark: SparkSession, data_dir: str, in_table_order: bool = False) -> DataFrame:
    """``place_id, country, locality, neighbourhood`` for every resolving place row.

    ``in_table_order`` sorts by table position, for writing a lookup whose
    last line per place id is the one that wins.
    """
    rows = with_hierarchy(places_with_position(spark, data_dir))
    if in_table_order:
        rows = rows.orderBy("_pos")
    return rows.select("place_id", "country", "locality", "neighbourhood")


def photo_owner_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country, locality, neighbourhood, owner`` for every photo at a resolved place."""
    return ops.photo_owner_places(load_photos(spark, data_dir), _hierarchy(spark, data_dir))


def locality_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct owners of every locality, its neighbourhoods included."""
    return ops.locality_user_counts(ops.owner_counts(_located(spark, data_dir)))


def neighbourhood_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct owners of every neighbourhood."""
    return ops.neighbourhood_user_counts(ops.owner_counts(_located(spark, data_dir)))


def top_neighbourhood_per_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhood with the most distinct owners in each locality."""
    counts = ops.neighbourhood_user_counts(ops.owner_counts(_located(spark, data_dir)))
    return ops.top_neighbourhood(counts).select(
        "country", "locality", "neighbourhood", "neighbourhood_user_count"
    )


def country_top_localities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per country, the ``k`` localities with most distinct owners and their leading neighbourhoods."""
    return ops.country_top_localities(_located(spark, data_dir), k)


def country_top_localities_first_seen(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The country ranking scored by running owner counts at each locality's first photo."""
    return ops.country_top_localities_first_seen(_located(spark, data_dir), k)


def running_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct owners seen so far in the country at each locality's first photo."""
    return ops.running_distinct_owners(_located(spark, data_dir))


def country_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent ASCII tags of each country."""
    tagged = explode_ascii_tags(_located(spark, data_dir).select("country", "tags"))
    counts = tagged.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("tag_count"))
    return top_tags(counts, ["country"], k).select(
        "country", F.col("tag_rank").cast("int").alias("tag_rank"), "tag", "tag_count"
    )


def locality_top_owners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` owners with most distinct photos in each locality."""
    located = _located(spark, data_dir).filter(nonempty_owner())
    counts = located.groupBy("country", "locality", "owner").agg(
        F.count_distinct("photo_id").alias("photo_count")
    )
    ranked = top_per_group(
        counts, ["country", "locality"], [F.desc("photo_count"), F.asc("owner")], k, "rank"
    )
    return ranked.select("country", "locality", F.col("rank").cast("int").alias("rank"), "owner", "photo_count")


def country_photo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: distinct photos, owners, localities and neighbourhoods with photos."""
    located = _located(spark, data_dir)
    owner = F.when(nonempty_owner(), F.col("owner"))
    nb_pair = F.when(F.col("neighbourhood").isNotNull(), F.struct("locality", "neighbourhood"))
    return located.groupBy("country").agg(
        F.count_distinct("photo_id").alias("photo_count"),
        F.count_distinct(owner).alias("owner_count"),
        F.count_distinct("locality").alias("locality_count"),
        F.count_distinct(nb_pair).alias("neighbourhood_count"),
    )


def locality_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality names found under two or more countries."""
    lookup = _hierarchy(spark, data_dir)
    pairs = lookup.select("locality", "country").distinct()
    grouped = pairs.groupBy("locality").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.sort_array(F.collect_list("country")).alias("countries"),
    )
    return grouped.filter(F.col("country_count") >= 2)


def unresolved_photo_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo place ids that resolve to no locality, with photo row counts and whether places knows them."""
    photos = load_photos(spark, data_dir)
    per_place = photos.groupBy("place_id").agg(F.count(F.lit(1)).alias("photo_rows"))
    unresolved = per_place.join(_hierarchy(spark, data_dir).select("place_id"), "place_id", "left_anti")
    known = read_table(spark, data_dir, "places").select("place_id").distinct().withColumn("known", F.lit(True))
    return unresolved.join(known, "place_id", "left").select(
        "place_id", "photo_rows", F.coalesce("known", F.lit(False)).alias("known")
    )


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located photos with their owner, the time taken and their place in table order."""
    photos = read_table(spark, data_dir, "photos", with_position=True).select(
        "_pos", "photo_id", "owner", "date_taken", "place_id"
    )
    return attach_places(photos, _hierarchy(spark, data_dir))


def locality_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one locality to the next, from each owner's photos in the order taken."""
    return moves.locality_moves(_dated(spark, data_dir))


def locality_importance(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """How much of the photographers' travel leads to each locality; 1 is the average."""
    return importance.locality_importance(locality_moves(spark, data_dir), damping)


def photographer_trips(spark: SparkSession, data_dir: str, gap: timedelta = timedelta(days=3)) -> DataFrame:
    """Each photographer's trips: photos without a pause longer than ``gap``."""
    return trips.photographer_trips(_dated(spark, data_dir), gap)


def locality_peak_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most photographers present at one moment in each locality, and when that was."""
    return trips.locality_peak_presence(_dated(spark, data_dir))


def nearest_localities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` other localities closest to each one on the map."""
    positions = nearby.locality_positions(read_table(spark, data_dir, "places", with_position=True))
    return nearby.nearest_localities(positions, k)
