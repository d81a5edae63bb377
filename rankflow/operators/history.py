"""Ratings beside what was known of their movie before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_against_past(ratings: DataFrame) -> DataFrame:
    """The ratings with ``past_ratings, past_avg``: number and mean of their movie's strictly earlier ratings.

    Null, NaN and infinite ratings are left out.  Ratings given at the same
    moment do not see each other; one without a time sees none and isn't seen.

    A movie's days are summed first and ordered on their own, and ratings are
    ordered within a day only.  So a movie with very many ratings is spread
    over as many tasks as it has days.
    """
    day = F.to_date("rated_at").alias("day")
    rows = ratings.filter("abs(rating) < double('infinity')").select("user_id", "movie_id", "rating", "rated_at", day)
    days = rows.filter("day is not null").groupBy("movie_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    before = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("movie_id", "day", F.sum("n").over(before).alias("day_n"), F.sum("total").over(before).alias("day_total"))
    earlier = (Window.partitionBy("movie_id", "day").orderBy(F.unix_micros("rated_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    seen = rows.join(days, ["movie_id", "day"], "left").withColumns({
        "n": F.when(F.col("day").isNull(), 0).otherwise(F.coalesce("day_n", F.lit(0)) + F.count(F.lit(1)).over(earlier)),
        "total": F.coalesce("day_total", F.lit(0.0)) + F.coalesce(F.sum("rating").over(earlier), F.lit(0.0)),
    })
    return seen.select("user_id", "movie_id", "rating", "rated_at", F.col("n").alias("past_ratings"),
                       F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("past_avg"))
