"""Place gazetteer operators: turning place URLs into a locality hierarchy.

A place row names its position in the hierarchy as a URL path
``/Country/Region/Locality[/Neighbourhood]``.  Only localities (type ``7``)
and neighbourhoods (type ``22``) can host photos in the analyses.  Text is
never decoded, trimmed or case-folded: ``Perth`` and ``perth`` are different
localities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.text import split_fields

LOCALITY_TYPE = "7"
NEIGHBOURHOOD_TYPE = "22"


def url_segments(url: Column | str = "place_url") -> Column:
    """URL path split on '/' after dropping trailing empty segments."""
    return split_fields(url, "/")


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def with_locality(places: DataFrame) -> DataFrame:
    """Add ``locality``: last segment for a locality, second-last for a neighbourhood.

    Rows of other types, without a URL, or with an empty locality are dropped.
    """
    segs = url_segments("place_url")
    locality = (
        F.when(F.col("place_type") == LOCALITY_TYPE, F.try_element_at(segs, F.lit(-1)))
        .when(F.col("place_type") == NEIGHBOURHOOD_TYPE, F.try_element_at(segs, F.lit(-2)))
    )
    return (
        places.filter(F.col("place_type").isin(LOCALITY_TYPE, NEIGHBOURHOOD_TYPE)
                      & F.col("place_url").isNotNull())
        .withColumn("locality", locality)
        .filter(_nonempty(F.col("locality")))
    )


def hierarchy_columns() -> dict[str, Column]:
    """Country, locality and neighbourhood of a type 7 or 22 place row."""
    segs = url_segments("place_url")
    is_nb = F.col("place_type") == NEIGHBOURHOOD_TYPE
    return {
        "country": F.try_element_at(segs, F.lit(2)),
        "locality": F.when(is_nb, F.try_element_at(segs, F.lit(-2))).otherwise(
            F.try_element_at(segs, F.lit(-1))
        ),
        "neighbourhood": F.when(is_nb, F.try_element_at(segs, F.lit(-1))),
    }


def hierarchy_resolves() -> Column:
    """True when a row with hierarchy columns names a usable place."""
    is_nb = F.col("place_type") == NEIGHBOURHOOD_TYPE
    return (
        _nonempty(F.col("country"))
        & _nonempty(F.col("locality"))
        & (~is_nb | _nonempty(F.col("neighbourhood")))
    )


def with_hierarchy(places: DataFrame) -> DataFrame:
    """Add ``country``, ``locality`` and ``neighbourhood``; drop rows that do not resolve."""
    typed = places.filter(
        F.col("place_type").isin(LOCALITY_TYPE, NEIGHBOURHOOD_TYPE) & F.col("place_url").isNotNull()
    )
    return typed.withColumns(hierarchy_columns()).filter(hierarchy_resolves())


def last_per_key(df: DataFrame, key: str, order_by: str, columns: Sequence[str]) -> DataFrame:
    """Keep, for every ``key``, the row with the greatest ``order_by`` value.

    A plain aggregation (``max_by``), so Spark combines map-side and a repeated
    key never moves more than one row per map task.
    """
    packed = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.col(order_by)).alias("_last"))
        .select(key, *[F.col(f"_last.{c}").alias(c) for c in columns])
    )


def locality_lookup(places: DataFrame, order_by: str = "_pos") -> DataFrame:
    """``place_id -> locality`` keeping each id's last resolving row in table order."""
    return last_per_key(with_locality(places), "place_id", order_by, ["locality"])


def hierarchy_lookup(places: DataFrame, order_by: str = "_pos") -> DataFrame:
    """``place_id -> country, locality, neighbourhood``; last resolving row per id wins."""
    return last_per_key(
        with_hierarchy(places), "place_id", order_by, ["country", "locality", "neighbourhood"]
    )
