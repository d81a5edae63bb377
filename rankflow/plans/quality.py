"""Validation jobs: how many rows of each input fail which rule first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.operators import quality as ops
from rankflow.operators.places import hierarchy_lookup
from rankflow.sources.loaders import places_with_position
from rankflow.sources.tables import POSITION, read_table


def place_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place rows counted by the first reason they cannot serve as a locality or neighbourhood."""
    places = read_table(spark, data_dir, "places", with_position=True).select(
        POSITION, "place_id", "place_type", "place_url"
    )
    return ops.place_quality_report(places)


def photo_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo rows counted by the first reason they drop out of the locality analyses."""
    photos = read_table(spark, data_dir, "photos")
    return ops.photo_quality_report(photos, hierarchy_lookup(places_with_position(spark, data_dir)))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows counted by the first data problem they show."""
    return ops.rating_quality_report(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))
