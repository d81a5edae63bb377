"""Data-quality reports: counting rows by the first reason they drop out.

Every report is a handful of aggregations.  Exact repeats are found by
grouping on all columns (one row per distinct row with its copy count), not
by a window over copies, so a row copied a million times costs one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.photos import has_ascii_tag
from rankflow.operators.places import LOCALITY_TYPE, NEIGHBOURHOOD_TYPE, hierarchy_columns, hierarchy_resolves


def _reason_counts(df: DataFrame, reason: Column, weight: Column | None = None) -> DataFrame:
    w = F.lit(1) if weight is None else weight
    return df.groupBy(reason.alias("reason")).agg(F.sum(w).cast("bigint").alias("row_count"))


def place_reasons(places: DataFrame) -> DataFrame:
    """Each place row (with ``_pos``) and its first failing reason, or 'resolved'."""
    incomplete = F.col("place_type").isNull() | F.col("place_url").isNull()
    other_type = ~F.col("place_type").isin(LOCALITY_TYPE, NEIGHBOURHOOD_TYPE)
    staged = places.withColumns(hierarchy_columns()).withColumn(
        "_stage",
        F.when(incomplete, "incomplete").when(other_type, "other_type")
        .when(~F.coalesce(hierarchy_resolves(), F.lit(False)), "bad_url").otherwise("resolved"),
    )
    last = staged.filter(F.col("_stage") == "resolved").groupBy("place_id").agg(F.max("_pos").alias("_last"))
    return staged.join(last, "place_id", "left").withColumn(
        "reason",
        F.when((F.col("_stage") == "resolved") & (F.col("_last") > F.col("_pos")), "superseded")
        .otherwise(F.col("_stage")),
    )


def place_quality_report(places: DataFrame) -> DataFrame:
    """``reason, row_count`` over all place rows."""
    return _reason_counts(place_reasons(places), F.col("reason"))


def photo_quality_report(photos: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``reason, row_count`` over all photo rows.

    Reasons in order: incomplete, repeat (a copy of an earlier identical row),
    unknown_place, empty_owner, no_ascii_tag, ok.
    """
    cols = photos.columns
    distinct_rows = photos.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    located = distinct_rows.join(hierarchy.select("place_id", F.lit(True).alias("_known")), "place_id", "left")
    first_reason = (
        F.when(F.col("place_id").isNull(), "incomplete")
        .when(F.col("_known").isNull(), "unknown_place")
        .when(F.col("owner").isNull() | (F.col("owner") == ""), "empty_owner")
        .when(~has_ascii_tag("tags"), "no_ascii_tag")
        .otherwise("ok")
    )
    firsts = located.select(first_reason.alias("reason"), F.lit(1).alias("n"))
    repeats = located.select(
        F.when(F.col("place_id").isNull(), "incomplete").otherwise("repeat").alias("reason"),
        (F.col("_copies") - 1).alias("n"),
    ).filter(F.col("n") > 0)
    return _reason_counts(firsts.unionByName(repeats), F.col("reason"), F.col("n"))


HALF_STARS = [x / 2 for x in range(1, 11)]


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``reason, row_count`` over all rating rows.

    Reasons in order: null_rating, repeat, off_scale (not a half star from 0.5
    to 5.0), unknown_movie, re_rating (not the latest row of its user and
    movie, ties to the higher rating), ok.
    """
    cols = ratings.columns
    distinct_rows = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    latest = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "rating")).alias("_latest"))
    )
    catalogue = movies.select("movie_id", F.lit(True).alias("_catalogued"))
    rows = distinct_rows.join(catalogue, "movie_id", "left").join(latest, ["user_id", "movie_id"], "left")
    first_reason = (
        F.when(F.col("rating").isNull(), "null_rating")
        .when(~F.col("rating").isin(*HALF_STARS), "off_scale")
        .when(F.col("_catalogued").isNull(), "unknown_movie")
        .when(F.struct("rated_at", "rating") != F.col("_latest"), "re_rating")
        .otherwise("ok")
    )
    firsts = rows.select(first_reason.alias("reason"), F.lit(1).alias("n"))
    repeats = rows.select(
        F.when(F.col("rating").isNull(), "null_rating").otherwise("repeat").alias("reason"),
        (F.col("_copies") - 1).alias("n"),
    ).filter(F.col("n") > 0)
    return _reason_counts(firsts.unionByName(repeats), F.col("reason"), F.col("n"))
