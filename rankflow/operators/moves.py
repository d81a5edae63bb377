"""How photographers travel: moves between the localities of consecutive photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.sources.tables import POSITION


def dated_photos(located: DataFrame) -> DataFrame:
    """``photo_id, owner, date_taken, place`` of each photo that tells who was where and when.

    ``located`` has ``_pos, photo_id, owner, date_taken, country, locality``.
    Rows without an owner, a photo id or a known time do not count (1970-01-01
    stands for an unknown one), nor do later rows of a photo id.
    """
    known = (F.col("owner") != "") & (F.col("photo_id") != "") & (F.unix_micros("date_taken") != 0)
    place = F.struct("country", "locality").alias("place")
    firsts = located.filter(known).groupBy("photo_id").agg(F.min_by(F.struct("owner", "date_taken", place), POSITION).alias("p"))
    return firsts.select("photo_id", "p.*")


def locality_moves(located: DataFrame) -> DataFrame:
    """``from_country, from_locality, to_country, to_locality, moves, owners``.

    An owner's photos, as in :func:`dated_photos`, follow each other by
    ``date_taken``, then ``photo_id``.  Two neighbours in that order are a move
    if their localities differ.

    Neighbours are found within each day of an owner, and then between the last
    and first photos of the owner's days, so a very active owner is spread over
    as many tasks as days.
    """
    photos = dated_photos(located).select(
        "owner", F.to_date("date_taken").alias("day"), F.struct("date_taken", "photo_id").alias("at"), "place")
    following = F.lead("place").over(Window.partitionBy("owner", "day").orderBy("at"))
    within = photos.select("owner", F.col("place").alias("a"), following.alias("b"))
    days = photos.groupBy("owner", "day").agg(
        F.min_by("place", "at").alias("first"), F.max_by("place", "at").alias("last"))
    next_day = F.lead("first").over(Window.partitionBy("owner").orderBy("day"))
    between = days.select("owner", F.col("last").alias("a"), next_day.alias("b"))
    steps = within.unionByName(between).filter("a != b")
    return (
        steps.groupBy(
            F.col("a.country").alias("from_country"), F.col("a.locality").alias("from_locality"),
            F.col("b.country").alias("to_country"), F.col("b.locality").alias("to_locality"), "owner",
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_country", "from_locality", "to_country", "to_locality")
        .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("owners"))
    )
