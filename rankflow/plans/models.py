"""Model jobs: rating biases and low-rank factor recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import biases, factors
from rankflow.sources.loaders import load_movies, load_profile
from rankflow.sources.tables import read_table

PROFILE_USER = 0


def rating_bias_fit(spark: SparkSession, data_dir: str, reg: float = 10.0) -> DataFrame:
    """Jointly fitted, regularised user and movie rating biases."""
    return biases.fit_biases(read_table(spark, data_dir, "ratings"), reg)


def baseline_rating_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form damped movie and user biases around the global mean."""
    return biases.baseline_biases(read_table(spark, data_dir, "ratings"))


def als_movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factor vectors learned by alternating least squares."""
    return factors.factor_table(factors.train_als(read_table(spark, data_dir, "ratings")))


def als_recommendations(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The profile person's ``n`` best unseen catalogued movies under an ALS model.

    The profile's entries join the training ratings as user 0, so the model
    learns that person's factors together with everyone else's.
    """
    profile = load_profile(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "movie_id", "rating", "rated_at")
    as_rows = profile.select(
        F.lit(PROFILE_USER).cast("bigint").alias("user_id"), "movie_id", "rating",
        F.lit(None).cast("timestamp").alias("rated_at"),
    )
    model = factors.train_als(ratings.unionByName(as_rows))
    recs = factors.recommend_unseen(model, PROFILE_USER, profile, load_movies(spark, data_dir), n)
    return recs.select("rank", "movie_id", "title", "score")
