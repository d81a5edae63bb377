"""Text renderings of the ranked results, one ``value`` line per group.

Lists are folded only after the top-k cuts, so every collected list is bounded
by the cut size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import collect_ranked
from rankflow.functions.text import fixed_point_text, shortest_double_text


def locality_report(rows: DataFrame) -> DataFrame:
    """``locality\\tphoto_count\\ttag:n...`` per locality, tags in rank order.

    Keeps ``photo_count`` and ``locality`` beside ``value`` for ordering the output.
    """
    folded = collect_ranked(rows, ["locality", "photo_count"], "tag_rank", ["tag", "tag_count"], "tags")
    entries = F.transform("tags", lambda t: F.concat(t["tag"], F.lit(":"), t["tag_count"].cast("string")))
    value = F.concat_ws("\t", F.col("locality"), F.col("photo_count").cast("string"), F.array_join(entries, "\t"))
    value = F.when(F.size("tags") == 0, F.concat_ws("\t", "locality", F.col("photo_count").cast("string"))).otherwise(value)
    return folded.select("locality", "photo_count", value.alias("value"))


def country_report(rows: DataFrame) -> DataFrame:
    """``country\\t{locality:n,neighbourhood:m}\\t...`` per country; ``null`` without a neighbourhood."""
    folded = collect_ranked(
        rows, ["country"], "rank", ["locality", "user_count", "neighbourhood", "neighbourhood_user_count"], "items"
    )

    def entry(t):
        nb = F.when(
            t["neighbourhood"].isNull(), F.lit("null")
        ).otherwise(F.concat(t["neighbourhood"], F.lit(":"), t["neighbourhood_user_count"].cast("string")))
        return F.concat(F.lit("{"), t["locality"], F.lit(":"), t["user_count"].cast("string"), F.lit(","), nb,
                        F.lit("}\t"))

    value = F.concat(F.col("country"), F.lit("\t"), F.array_join(F.transform("items", entry), ""))
    return folded.select("country", value.alias("value"))


def genre_report(rows: DataFrame) -> DataFrame:
    """``(genre,[(user:count\\tgenre_avg\\toverall_avg), ...])`` per genre."""
    texts = rows.select(
        "genre", "rank", "user_id", "rating_count",
        shortest_double_text("genre_avg").alias("genre_avg_text"),
        shortest_double_text("overall_avg").alias("overall_avg_text"),
    )
    folded = collect_ranked(
        texts, ["genre"], "rank", ["user_id", "rating_count", "genre_avg_text", "overall_avg_text"], "items"
    )

    def entry(t):
        return F.concat(
            F.lit("("), t["user_id"].cast("string"), F.lit(":"), t["rating_count"].cast("string"), F.lit("\t"),
            t["genre_avg_text"], F.lit("\t"), t["overall_avg_text"], F.lit(")"),
        )

    value = F.concat(F.lit("("), F.col("genre"), F.lit(",["), F.array_join(F.transform("items", entry), ", "),
                     F.lit("])"))
    return folded.select("genre", value.alias("value"))


def recommendation_report(rows: DataFrame) -> DataFrame:
    """``movie_id\\ttitle\\tscore`` per movie, score rounded to 6 places."""
    value = F.concat(
        F.col("movie_id").cast("string"), F.lit("\t"), F.col("title"), F.lit("\t"), fixed_point_text("score", 6)
    )
    return rows.select("movie_id", "score", value.alias("value"))
