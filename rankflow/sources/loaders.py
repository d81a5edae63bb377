"""Ingestion of the input tables into the typed shapes the analyses read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.text import split_fields
from rankflow.sources.tables import POSITION, read_table, with_row_no


def places_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete place rows with their table-order key ``_pos``.

    A row is incomplete when ``place_type`` or ``place_url`` is null (the
    record had too few fields); such rows drop silently.
    """
    places = read_table(spark, data_dir, "places", with_position=True)
    return places.filter(F.col("place_type").isNotNull() & F.col("place_url").isNotNull()).select(
        POSITION, "place_id", "place_type", "place_url"
    )


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, place_id, place_type, place_url`` for every complete place row.

    ``row_no`` is the 1-based position in the whole table, incomplete rows
    included, so later rows supersede earlier ones for consumers.
    """
    places = read_table(spark, data_dir, "places", with_position=True).select(
        POSITION, "place_id", "place_type", "place_url"
    )
    return (
        with_row_no(places)
        .filter(F.col("place_type").isNotNull() & F.col("place_url").isNotNull())
        .select("row_no", "place_id", "place_type", "place_url")
    )


def load_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """``photo_id, owner, tags, place_id`` of every complete photo row.

    A row is incomplete when ``place_id`` is null.  Empty strings, repeated
    rows and later edits of a photo are all kept.
    """
    photos = read_table(spark, data_dir, "photos")
    return photos.filter(F.col("place_id").isNotNull()).select("photo_id", "owner", "tags", "place_id")


def genre_list(genres: str = "genres"):
    """Genres split on '|' after dropping trailing empty pieces; null gives an empty list."""
    return F.coalesce(split_fields(genres, "|"), F.array().cast("array<string>"))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, title, genre_list`` with titles kept exactly as stored."""
    movies = read_table(spark, data_dir, "movies")
    return movies.select("movie_id", "title", genre_list("genres").alias("genre_list"))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person's ratings as distinct ``(movie_id, rating)`` entries.

    All rows form one profile whatever their user id.  A null movie id or
    rating fails the job when the rows are read, instead of dropping the row.
    """
    rows = read_table(spark, data_dir, "profile_ratings")
    return validated_profile(rows)


def validated_profile(rows: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, rating)`` entries, failing on a malformed row."""
    bad = F.col("movie_id").isNull() | F.col("rating").isNull() | F.isnan("rating")
    checked = rows.select(
        F.when(bad, F.raise_error(F.lit("malformed profile row: null movie_id or rating")))
        .otherwise(F.col("movie_id")).cast("bigint").alias("movie_id"),
        F.col("rating"),
    )
    return checked.distinct()
