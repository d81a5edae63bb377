"""Ingestion jobs: loading the input tables and merging the rating feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.sources import feed
from rankflow.sources.loaders import load_movies, load_photos, load_places, load_profile
from rankflow.sources.tables import read_table

__all__ = [
    "load_movies", "load_photos", "load_places", "load_profile", "load_rating_lines",
    "write_rating_lines", "ratings_upsert", "merge_ratings", "write_ratings_upsert",
]


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings parsed from the raw feed lines; headers and blank lines skipped."""
    return feed.valid_ratings(feed.classify_lines(read_table(spark, data_dir, "rating_lines")))


def write_rating_lines(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write typed feed rows to ``out_dir/ratings`` and malformed lines to ``out_dir/quarantine``.

    The classification is cached for the two writes; both read the same parse.
    """
    classified = feed.classify_lines(read_table(spark, data_dir, "rating_lines")).persist()
    try:
        feed.valid_ratings(classified).write.mode(mode).parquet(os.path.join(out_dir, "ratings"))
        feed.quarantine(classified).write.mode(mode).parquet(os.path.join(out_dir, "quarantine"))
    finally:
        classified.unpersist()


def latest_ratings(rows: DataFrame) -> DataFrame:
    """The latest row per (user, movie) of ``user_id, movie_id, rating, rated_at, file_name, line_no``.

    Rows of the ratings table have no file.  Ties on ``rated_at`` go to a feed
    row, then to the greatest (file, line), and between table rows to the higher
    rating.  One aggregation on (user_id, movie_id), so a user with many
    re-ratings only adds rows to many small groups.
    """
    order = F.struct("rated_at", "file_name", "line_no", "rating")  # nulls come first
    latest = F.max_by(F.struct("rating", "rated_at", "file_name", "line_no"), order).alias("_w")
    return rows.groupBy("user_id", "movie_id").agg(latest).select("user_id", "movie_id", "_w.*")


def table_rows(table: DataFrame) -> DataFrame:
    """Rows of the ratings table as :func:`latest_ratings` takes them; null ratings are left out."""
    return table.filter(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", "rated_at",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"))


def feed_rows(typed: DataFrame) -> DataFrame:
    """Typed feed rows as :func:`latest_ratings` takes them; rows without a time change nothing."""
    return typed.filter(F.col("rated_at").isNotNull()).select("user_id", "movie_id", "rating", "rated_at", "file_name", "line_no")


def merge_ratings(table: DataFrame, typed: DataFrame) -> DataFrame:
    """Latest rating per (user, movie) from the ratings table and typed feed rows.

    Merging the same feed again gives the same table.
    """
    return latest_ratings(table_rows(table).unionByName(feed_rows(typed))).select("user_id", "movie_id", "rating", "rated_at")


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table with valid feed ratings merged in, latest per (user, movie)."""
    return merge_ratings(read_table(spark, data_dir, "ratings"), load_rating_lines(spark, data_dir))


def write_ratings_upsert(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the merged ratings to ``out_dir/ratings`` and malformed feed lines to ``out_dir/quarantine``.

    Each write replaces its folder, so running the job again leaves the same
    result.
    """
    classified = feed.classify_lines(read_table(spark, data_dir, "rating_lines")).persist()
    try:
        merged = merge_ratings(read_table(spark, data_dir, "ratings"), feed.valid_ratings(classified))
        merged.write.mode("overwrite").parquet(os.path.join(out_dir, "ratings"))
        feed.quarantine(classified).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    finally:
        classified.unpersist()

