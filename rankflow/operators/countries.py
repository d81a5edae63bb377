"""Per-country rankings of localities by distinct photographers.

Photos are attached to the resolved place hierarchy.  A locality's owners
include those of its neighbourhoods.  Rows with a null or empty owner are
left out of owner counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.ranking import top_per_group
from rankflow.operators.photos import attach_places, nonempty_owner


def photo_owner_places(photos: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``country, locality, neighbourhood, owner`` for every photo at a resolved place."""
    return attach_places(photos.select("owner", "place_id"), hierarchy).select(
        "country", "locality", "neighbourhood", "owner"
    )


def owner_counts(located: DataFrame) -> DataFrame:
    """Distinct owners per locality and per neighbourhood, in one aggregation.

    Grouping sets compute both levels from one shuffle of the photo rows:
    ``level`` 1 rows are localities (neighbourhood photos included), level 0
    rows are (locality, neighbourhood) pairs.  Spark plans the distinct count
    as a partial aggregation on (keys, owner) first, so a hot locality is
    spread over many tasks before its owners are counted.
    """
    rows = located.filter(nonempty_owner())
    return rows.groupingSets(
        [["country", "locality", "neighbourhood"], ["country", "locality"]], "country", "locality", "neighbourhood"
    ).agg(F.count_distinct("owner").alias("owners"), F.grouping_id().alias("level"))


def locality_user_counts(counts: DataFrame) -> DataFrame:
    """``country, locality, user_count``: distinct owners, neighbourhoods included."""
    return counts.filter(F.col("level") == 1).select("country", "locality", F.col("owners").alias("user_count"))


def neighbourhood_user_counts(counts: DataFrame) -> DataFrame:
    """``country, locality, neighbourhood, neighbourhood_user_count``."""
    return counts.filter((F.col("level") == 0) & F.col("neighbourhood").isNotNull()).select(
        "country", "locality", "neighbourhood", F.col("owners").alias("neighbourhood_user_count")
    )


def top_neighbourhood(nb_counts: DataFrame) -> DataFrame:
    """The neighbourhood with most owners per locality, ties by neighbourhood ascending."""
    return top_per_group(
        nb_counts,
        ["country", "locality"],
        [F.desc("neighbourhood_user_count"), F.asc("neighbourhood")],
        1,
        "_r",
    ).drop("_r")


def top_localities_per_country(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` localities with highest user_count per country, ties by locality."""
    return top_per_group(
        counts, ["country"], [F.desc("user_count"), F.asc("locality")], k, "rank"
    ).withColumn("rank", F.col("rank").cast("int"))


RESULT_COLUMNS = ["country", "rank", "locality", "user_count", "neighbourhood", "neighbourhood_user_count"]


def country_top_localities(located: DataFrame, k: int = 10) -> DataFrame:
    """Per country the ``k`` localities with most owners, each with its leading neighbourhood."""
    counts = owner_counts(located)
    top = top_localities_per_country(locality_user_counts(counts), k)
    leaders = top_neighbourhood(neighbourhood_user_counts(counts))
    return top.join(leaders, ["country", "locality"], "left").select(*RESULT_COLUMNS)


def first_rows(located: DataFrame) -> DataFrame:
    """Per (country, locality), its first row and its first row with a neighbourhood.

    Arrival order within a country is photo_id (as text), then owner, then
    place_id.  ``min`` over a struct compares field by field, so this is one
    map-side-combinable aggregation rather than a sort of all photos.
    """
    rows = located.filter(nonempty_owner())
    key = F.struct("photo_id", "owner", "place_id")
    nb_key = F.struct("photo_id", "owner", "place_id", "neighbourhood")
    return rows.groupBy("country", "locality").agg(
        F.min(key).alias("first"),
        F.min(F.when(F.col("neighbourhood").isNotNull(), nb_key)).alias("first_nb"),
    )


def running_distinct(df: DataFrame, partition: str, value: str, order: list, out: str) -> DataFrame:
    """Running count of distinct ``value`` per ``partition`` in ``order``.

    Distinct counts are not available over a window frame, so the first
    occurrence of each value is flagged and the flags are summed cumulatively.
    The input has one row per locality, not per photo.
    """
    first_w = Window.partitionBy(partition, value).orderBy(*order)
    run_w = Window.partitionBy(partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    flagged = df.withColumn("_new", (F.row_number().over(first_w) == 1).cast("long"))
    return flagged.withColumn(out, F.sum("_new").over(run_w)).drop("_new")


def running_distinct_owners(located: DataFrame) -> DataFrame:
    """``country, locality, first_photo_id, owners_so_far`` at each locality's first row."""
    firsts = first_rows(located).select(
        "country", "locality", F.col("first.photo_id").alias("first_photo_id"),
        F.col("first.owner").alias("_owner"), F.col("first").alias("_key"),
    )
    return running_distinct(firsts, "country", "_owner", [F.col("_key")], "owners_so_far").select(
        "country", "locality", "first_photo_id", "owners_so_far"
    )


def country_top_localities_first_seen(located: DataFrame, k: int = 10) -> DataFrame:
    """The country ranking scored by running owner counts at first sight.

    A locality's score is the number of distinct owners among the first rows
    of the country's localities seen so far (its own included); its
    neighbourhood is the one on its first row that has a neighbourhood, scored
    by a second running set fed only by those rows.
    """
    firsts = first_rows(located)
    scored = running_distinct(
        firsts.select("country", "locality", F.col("first").alias("_key"),
                      F.col("first.owner").alias("_owner")),
        "country", "_owner", [F.col("_key")], "user_count",
    ).select("country", "locality", "user_count")
    nb_rows = firsts.filter(F.col("first_nb").isNotNull()).select(
        "country", "locality", F.col("first_nb").alias("_key"),
        F.col("first_nb.owner").alias("_owner"),
        F.col("first_nb.neighbourhood").alias("neighbourhood"),
    )
    nb_scored = running_distinct(
        nb_rows, "country", "_owner", [F.col("_key")], "neighbourhood_user_count"
    ).select("country", "locality", "neighbourhood", "neighbourhood_user_count")
    top = top_localities_per_country(scored, k)
    return top.join(nb_scored, ["country", "locality"], "left").select(*RESULT_COLUMNS)
