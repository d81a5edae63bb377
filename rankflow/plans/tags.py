"""Jobs about tags alone, wherever the photos were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import bursts, tag_graph
from rankflow.sources.tables import read_table


def tag_cores(spark: SparkSession, data_dir: str, min_owners: int = 2) -> DataFrame:
    """How densely each tag is tied to other tags that photographers share."""
    links, names = tag_graph.tag_links(read_table(spark, data_dir, "photos"), min_owners)
    return tag_graph.cores(links).join(names, "tag").select(F.col("name").alias("tag"), "links", "core")


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which each tag was suddenly in fashion."""
    photos = read_table(spark, data_dir, "photos", with_position=True)
    return bursts.tag_bursts(photos.select("_pos", "photo_id", "tags", "date_taken"))
