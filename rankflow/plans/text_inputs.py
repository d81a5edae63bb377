"""The main analyses over raw text exports instead of Parquet tables.

A text folder holds, each as a file or a folder of part files:

* ``places.tsv`` and ``photos.tsv``: tab-separated, unquoted;
* ``ratings.csv`` and ``profile.csv``: ``user,movie,rating[,...]``;
* ``movies.csv``: ``id,title,genres``, text with a comma or a quote in quotes.

None has a header.  A rating or movie line whose ids or rating are not numbers
fails the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankflow.operators import countries, genres, localities, similarity
from rankflow.operators.photos import attach_places
from rankflow.operators.places import hierarchy_lookup, locality_lookup
from rankflow.sources.loaders import genre_list
from rankflow.sources.text_tables import read_photos, read_places, read_profile, read_quoted_movies, read_ratings


def top_localities_with_tags(spark: SparkSession, text_dir: str, n: int = 50, k: int = 10) -> DataFrame:
    """The ``n`` busiest localities by ASCII-tagged photos, each with its ``k`` commonest tags."""
    lookup = locality_lookup(read_places(spark, os.path.join(text_dir, "places.tsv")))
    photos = read_photos(spark, os.path.join(text_dir, "photos.tsv"))
    return localities.top_localities_with_tags(localities.located_photos(photos, lookup), n, k)


def country_top_localities(spark: SparkSession, text_dir: str, k: int = 10) -> DataFrame:
    """Per country, the ``k`` localities with most photo owners and their leading neighbourhoods."""
    lookup = hierarchy_lookup(read_places(spark, os.path.join(text_dir, "places.tsv")))
    photos = read_photos(spark, os.path.join(text_dir, "photos.tsv")).select("owner", "place_id")
    return countries.country_top_localities(attach_places(photos, lookup), k)


def genre_top_users(spark: SparkSession, text_dir: str, k: int = 5) -> DataFrame:
    """Per genre, the ``k`` most active raters with their genre and overall averages."""
    movies = read_quoted_movies(spark, os.path.join(text_dir, "movies.csv"))
    listed = movies.select("movie_id", "title", genre_list("genres").alias("genre_list"))
    return genres.genre_top_users(read_ratings(spark, os.path.join(text_dir, "ratings.csv")),
                                  genres.movie_genres(listed), k)


def recommend_top_movies(spark: SparkSession, text_dir: str, k: int = 10, n: int = 50) -> DataFrame:
    """The ``n`` unseen catalogued movies scoring highest for the person in ``profile.csv``."""
    return similarity.recommend_top_movies(
        read_ratings(spark, os.path.join(text_dir, "ratings.csv")),
        read_quoted_movies(spark, os.path.join(text_dir, "movies.csv")),
        read_profile(spark, os.path.join(text_dir, "profile.csv")), k, n,
    )
