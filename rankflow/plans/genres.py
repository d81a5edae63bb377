"""Jobs over ratings and the movie catalogue: genres, raters and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.operators import genres as ops
from rankflow.operators import history, panels
from rankflow.sources.loaders import load_movies
from rankflow.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.movie_genres(load_movies(spark, data_dir))


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre piece of each catalogued movie."""
    return _genres(spark, data_dir)


def user_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's row count and plain mean rating."""
    return ops.user_average_rating(_ratings(spark, data_dir))


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's L1 norm, non-zero count and norm-based mean."""
    return ops.user_rating_summary(_ratings(spark, data_dir))


def genre_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and averages for every (genre, user)."""
    return ops.genre_user_stats(_ratings(spark, data_dir), _genres(spark, data_dir))


def genre_top_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per genre, the ``k`` most active raters with their genre and overall averages."""
    return ops.genre_top_users(_ratings(spark, data_dir), _genres(spark, data_dir), k)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, its rating rows, raters, movies and mean rating."""
    return ops.genre_rating_summary(_ratings(spark, data_dir), _genres(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie, its title, rating rows, raters and mean rating."""
    return ops.movie_rating_stats(_ratings(spark, data_dir), load_movies(spark, data_dir))


def genre_most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` catalogued movies with the most ratings."""
    movies = load_movies(spark, data_dir)
    return ops.genre_most_rated_movies(_ratings(spark, data_dir), movies, ops.movie_genres(movies), k)


def top_raters_overall(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` users with the most ratings overall."""
    return ops.top_raters(ops.user_average_rating(_ratings(spark, data_dir)), n)


def rating_against_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating beside the number and mean of its movie's earlier ratings."""
    return history.rating_against_past(_ratings(spark, data_dir))


def weighted_rating_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A panel of ``n`` ratings per genre in which heavy raters don't crowd out the others."""
    return panels.weighted_rating_sample(_ratings(spark, data_dir), _genres(spark, data_dir), n, seed)
