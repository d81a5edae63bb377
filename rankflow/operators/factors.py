"""Low-rank factor models of the ratings, trained with MLlib's distributed ALS.

ALS alternates between solving all user factors and all movie factors as
regularised least-squares problems; MLlib partitions both factor sets into
blocks and shuffles only the factors each block needs.  Each (user, movie)
contributes its latest rating, so re-ratings do not count twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import rank_all, rank_small

RANK = 10
MAX_ITER = 10
REG = 0.1
SEED = 42


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest, ties going to the higher rating."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max_by("rating", F.struct("rated_at", "rating")).alias("rating"))
    )


class FactorModel(NamedTuple):
    """A fitted model, with the numbers under which it knows the user and movie ids."""

    als: ALSModel
    users: DataFrame
    movies: DataFrame


def train_als(ratings: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG,
              seed: int = SEED) -> FactorModel:
    """Fit an explicit-feedback ALS model.

    MLlib takes 32-bit ids only, so users and movies are numbered first.
    """
    latest = latest_ratings(ratings)
    users = rank_all(latest.select("user_id").distinct(), [F.asc("user_id")], "user_no")
    movies = rank_all(latest.select("movie_id").distinct(), [F.asc("movie_id")], "movie_no")
    data = latest.join(users, "user_id").join(movies, "movie_id").select("user_no", "movie_no", "rating")
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user_no", itemCol="movie_no",
        ratingCol="rating", coldStartStrategy="drop", nonnegative=False, checkpointInterval=5,
    )
    return FactorModel(als.fit(data), users, movies)


def factor_table(model: FactorModel) -> DataFrame:
    """``kind, id, factors`` for every user and movie the model learned."""
    users = model.als.userFactors.join(model.users, F.col("id") == F.col("user_no")).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("features").alias("factors"))
    movies = model.als.itemFactors.join(model.movies, F.col("id") == F.col("movie_no")).select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), F.col("features").alias("factors"))
    return users.unionByName(movies)


def recommend_unseen(model: FactorModel, user_id: int, seen: DataFrame, movies: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` catalogued movies ``user_id`` has not rated with the highest predicted rating."""
    candidates = movies.select("movie_id", "title").join(seen.select("movie_id"), "movie_id", "left_anti")
    user = model.users.filter(F.col("user_id") == user_id).select("user_no").scalar()
    scored = model.als.transform(candidates.join(model.movies, "movie_id").withColumn("user_no", user))
    ranked = scored.select("movie_id", "title", F.col("prediction").cast("double").alias("score"))
    best_first = [F.desc("score"), F.asc("movie_id")]
    return rank_small(ranked.orderBy(*best_first).limit(n), best_first)
