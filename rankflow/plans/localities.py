"""Jobs about localities: busiest localities, their tags, and the place lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import localities as ops
from rankflow.operators.places import locality_lookup, with_locality
from rankflow.sources.loaders import load_photos, places_with_position


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = locality_lookup(places_with_position(spark, data_dir))
    return ops.photo_locality_tags(load_photos(spark, data_dir), lookup)


def place_locality_lookup(spark: SparkSession, data_dir: str, in_table_order: bool = False) -> DataFrame:
    """``place_id, locality`` for every locality or neighbourhood place row.

    Repeated place ids each give a row; a reader keeps the last one, so
    ``in_table_order`` sorts by table position for writing.
    """
    rows = with_locality(places_with_position(spark, data_dir))
    if in_table_order:
        rows = rows.orderBy("_pos")
    return rows.select("place_id", "locality")


def photo_locality_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``locality, tag, photo_id``: one row per ASCII tag occurrence of a located photo."""
    return _tagged(spark, data_dir)


def locality_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every locality with its number of ASCII-tagged photos, ranked."""
    return ops.ranked_localities(ops.locality_photo_counts(_tagged(spark, data_dir).filter("photo_id != ''")))


def top_localities(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` localities with the most ASCII-tagged photos."""
    return ops.top_localities(ops.locality_photo_counts(_tagged(spark, data_dir).filter("photo_id != ''")), n)


def locality_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every ASCII tag in every locality."""
    return ops.locality_tag_counts(_tagged(spark, data_dir))


def top_tags_per_locality(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tags of every locality."""
    ranked = ops.top_tags(ops.locality_tag_counts(_tagged(spark, data_dir)), ["locality"], k)
    return ranked.select("locality", F.col("tag_rank").cast("int").alias("tag_rank"), "tag", "tag_count")


def top_localities_with_tags(spark: SparkSession, data_dir: str, n: int = 50, k: int = 10) -> DataFrame:
    """The ``n`` busiest localities by ASCII-tagged photos, each with its ``k`` commonest tags."""
    lookup = locality_lookup(places_with_position(spark, data_dir))
    return ops.top_localities_with_tags(ops.located_photos(load_photos(spark, data_dir), lookup), n, k)


def locality_distinctive_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tags that set each locality apart: used often there but in few other localities."""
    return ops.distinctive_tags(ops.locality_tag_counts(_tagged(spark, data_dir)), k)
