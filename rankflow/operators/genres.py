"""Genre and rater statistics over the ratings table.

A rating counts once in each genre piece of its movie (a repeated piece counts
it twice); uncatalogued movies have no genre.  Rows with a null rating are
ignored everywhere; repeated rows and re-ratings all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import rank_small, top_per_group
from rankflow.session import checkpoint_root


def rated(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating."""
    return ratings.filter(F.col("rating").isNotNull())


def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per genre piece, exact text, repeats kept."""
    return movies.select("movie_id", F.explode("genre_list").alias("genre"))


def genre_ratings(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Ratings joined to every genre piece of their movie (many-to-many)."""
    return rated(ratings).select("user_id", "movie_id", "rating").join(genres, "movie_id")


def user_average_rating(ratings: DataFrame) -> DataFrame:
    """``user_id, rating_count, overall_avg``: plain mean over every non-null rating row."""
    return rated(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("overall_avg")
    )


def user_rating_summary(ratings: DataFrame) -> DataFrame:
    """``user_id, l1_norm, nonzero_count, user_mean`` used to centre ratings.

    ``user_mean`` is the L1 norm over the non-zero count, null when every
    rating is zero; it differs from the plain mean for zero or negative ratings.
    """
    return (
        rated(ratings)
        .groupBy("user_id")
        .agg(
            F.sum(F.abs("rating")).alias("l1_norm"),
            F.count_if(F.col("rating") != 0).alias("nonzero_count"),
        )
        .withColumn("user_mean", F.try_divide("l1_norm", F.col("nonzero_count").cast("double")))
    )


def genre_user_stats(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre, user_id, rating_count, genre_avg, overall_avg`` for every active pair."""
    stats = genre_ratings(ratings, genres).groupBy("genre", "user_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("genre_avg")
    )
    overall = user_average_rating(ratings).select("user_id", "overall_avg")
    return stats.join(overall, "user_id").select(
        "genre", "user_id", "rating_count", "genre_avg", "overall_avg"
    )


def most_active_raters(ratings: DataFrame, genres: DataFrame, k: int = 5) -> DataFrame:
    """``genre, user_id, rating_count, genre_avg, rank``: the ``k`` users with most ratings per genre (ties: user_id)."""
    stats = genre_ratings(ratings, genres).groupBy("genre", "user_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("genre_avg")
    )
    return top_per_group(stats, ["genre"], [F.desc("rating_count"), F.asc("user_id")], k, "rank")


def genre_top_users(ratings: DataFrame, genres: DataFrame, k: int = 5) -> DataFrame:
    """Per genre the ``k`` users with most ratings (ties: user_id), with both averages.

    The listed users are written once, at most ``k`` per genre however many
    ratings there are.  Overall averages then read only these users' ratings,
    without shuffling any other's.
    """
    checkpoint_root(ratings.sparkSession)
    top = most_active_raters(ratings, genres, k).checkpoint()
    listed = F.broadcast(top.select("user_id").distinct())
    overall = user_average_rating(ratings.join(listed, "user_id", "left_semi")).select("user_id", "overall_avg")
    return top.join(overall, "user_id").select(
        "genre", F.col("rank").cast("int").alias("rank"), "user_id", "rating_count", "genre_avg", "overall_avg"
    )


def genre_rating_summary(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: rating rows, distinct raters, distinct movies and mean rating."""
    return genre_ratings(ratings, genres).groupBy("genre").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.avg("rating").alias("avg_rating"),
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: title (null if uncatalogued), rating rows, raters and mean."""
    stats = rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.avg("rating").alias("avg_rating"),
    )
    return stats.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", "rating_count", "user_count", "avg_rating"
    )


def genre_most_rated_movies(ratings: DataFrame, movies: DataFrame, genres: DataFrame,
                            k: int = 10) -> DataFrame:
    """Per genre the ``k`` catalogued movies with most rating rows (ties: movie_id)."""
    stats = rated(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")
    )
    candidates = genres.distinct().join(stats, "movie_id")
    top = top_per_group(candidates, ["genre"], [F.desc("rating_count"), F.asc("movie_id")], k, "rank")
    return top.join(movies.select("movie_id", "title"), "movie_id").select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "rating_count", "avg_rating"
    )


def top_raters(averages: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most rating rows (ties: user_id) with their plain average."""
    top = averages.orderBy(F.desc("rating_count"), F.asc("user_id")).limit(n)
    return rank_small(top, [F.desc("rating_count"), F.asc("user_id")]).select(
        F.col("rank").cast("int").alias("rank"), "user_id", "rating_count", "overall_avg"
    )
