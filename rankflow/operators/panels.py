"""Fair samples of ratings for people to review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import top_per_group

COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def weighted_rating_sample(ratings: DataFrame, genres: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """``genre`` and the rating's columns: ``n`` ratings of each genre, drawn without replacement.

    A rating's weight is one over its user's ratings in the genre, so that
    heavy raters don't crowd out the others.  Equal rows count once; null, NaN
    and infinite ratings do not count.

    Each rating waits for a random time, exponential with its weight as rate,
    and the first ``n`` are drawn: the same as drawing one after another with
    chances in proportion to the weights left.  The times are hashes of the
    rows and the seed, so that partitions and row order don't matter.
    """
    rows = ratings.filter("abs(rating) < double('infinity')").select(*COLUMNS).distinct()
    rows = rows.join(genres.select("movie_id", "genre").distinct(), "movie_id")
    counts = rows.groupBy("genre", "user_id").agg(F.count(F.lit(1)).alias("_own"))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "genre", *COLUMNS), 11)
    waits = -F.ln((bits + 0.5) / float(1 << 53)) * F.col("_own")
    drawn = rows.join(counts, ["genre", "user_id"]).withColumn("_waits", waits)
    return top_per_group(drawn, ["genre"], [F.asc(c) for c in ["_waits", *COLUMNS]], n, "_r").select("genre", *COLUMNS)
