"""Tags that photographers use together, as a graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.text import is_ascii
from rankflow.operators.photos import nonempty_owner, tag_list
from rankflow.session import checkpoint_root

LINKS_PER_TASK = 2_000_000  # links that one task of a round reads


def tag_links(photos: DataFrame, min_owners: int = 2) -> tuple[DataFrame, DataFrame]:
    """``tag, other`` for every two tags that ``min_owners`` owners each use in one row; both ways round.

    The tags are numbers; the second table, ``tag, name``, has their texts.
    Tags of fewer owners can't be linked and go first, so that long lists of an
    owner's private tags are never paired.
    """
    checkpoint_root(photos.sparkSession)
    ascii_tags = F.array_sort(F.array_distinct(F.filter(tag_list("tags"), is_ascii)))
    lists = photos.filter(nonempty_owner()).select("owner", ascii_tags.alias("tags")).filter(F.size("tags") > 1).distinct()
    # Numbers are written, since another run of the same plan could deal them out differently.
    owners = lists.select("owner").distinct().withColumn("by", F.monotonically_increasing_id()).checkpoint()
    names = (
        lists.select("owner", F.explode("tags").alias("name")).distinct()
        .groupBy("name").agg(F.count(F.lit(1)).alias("owners")).filter(F.col("owners") >= min_owners)
        .select(F.monotonically_increasing_id().alias("tag"), "name").checkpoint()
    )
    rows = lists.join(owners, "owner").select("by", F.xxhash64("owner", "tags").alias("row"), F.explode("tags").alias("name"))
    kept = rows.join(names, "name").groupBy("by", "row").agg(F.sort_array(F.collect_set("tag")).alias("tags"))  # the tags of one row
    firsts = kept.select("by", "tags", F.posexplode("tags").alias("n", "tag"))
    pairs = firsts.select("by", "tag", F.explode(F.slice("tags", F.col("n") + 2, F.size("tags"))).alias("other"))
    # Two owners show by the least and the greatest, without a list of all.
    enough = F.min("by") < F.max("by") if min_owners == 2 else F.count_distinct("by") >= min_owners
    links = pairs.groupBy("tag", "other").agg(enough.alias("linked")).filter("linked")
    both = F.explode(F.array(F.struct("tag", "other"), F.struct(F.col("other").alias("tag"), F.col("tag").alias("other"))))
    return links.select(both.alias("l")).select("l.*"), names


def cores(links: DataFrame) -> DataFrame:
    """``tag, links, core``: the largest k for which a tag is in a set whose tags all have k links inside it.

    A tag's core starts as its number of links.  It falls to the largest k for
    which k of the linked tags still stand at k or more, until nothing changes.
    Linked tags are counted by where they stand, so no tag's links are ever
    gathered in one place.  The links lie by the other tag all the while, so a
    round shuffles only these counts.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    parts = max(links.sparkSession.sparkContext.defaultParallelism, math.ceil(links.count() / LINKS_PER_TASK))
    near = links.repartition(parts, "other").sortWithinPartitions("other").persist()
    table = links.groupBy("tag").agg(F.count(F.lit(1)).alias("links")).withColumn("core", F.col("links")).checkpoint()
    degrees, total = table.select("tag", "links"), None
    or_more = Window.partitionBy("tag").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    try:
        while True:
            standing = table.agg(F.sum("core")).first()[0]
            if standing == total:
                return degrees.join(table.select("tag", "core"), "tag")
            total = standing
            others = table.select(F.col("tag").alias("other"), F.col("core").alias("at")).hint("merge")
            counts = near.join(others, "other").groupBy("tag", "at").agg(F.count(F.lit(1)).alias("n"))
            stands = counts.withColumn("core", F.least("at", F.sum("n").over(or_more)))
            table = stands.groupBy("tag").agg(F.max("core").alias("core")).checkpoint()
    finally:
        near.unpersist()
