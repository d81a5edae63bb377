"""Photo operators: tag explosion and attaching places to photos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.text import is_ascii, strip_trailing_spaces


def tag_list(tags: Column | str = "tags") -> Column:
    """Tags of a photo: trailing spaces removed, split on single spaces.

    Leading or doubled spaces yield empty-string tags, which count as tags.
    Null, empty or all-space tag strings give an empty list.
    """
    stripped = strip_trailing_spaces(tags)
    return F.when(stripped.isNull() | (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ")
    )


def has_ascii_tag(tags: Column | str = "tags") -> Column:
    """True when at least one tag survives the ASCII rule."""
    return F.exists(tag_list(tags), lambda t: is_ascii(t))


def explode_ascii_tags(photos: DataFrame, tags: str = "tags", out: str = "tag") -> DataFrame:
    """One row per ASCII tag occurrence; case and repeats are kept."""
    return (
        photos.withColumn(out, F.explode(tag_list(tags)))
        .filter(is_ascii(F.col(out)))
        .drop(tags)
    )


def nonempty_owner(owner: str = "owner") -> Column:
    return F.col(owner).isNotNull() & (F.col(owner) != "")


def attach_places(photos: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner equi-join of photos to a place lookup on ``place_id``.

    The lookup has at most one row per place id, so a photo never multiplies.
    No broadcast hint: the lookup grows with the gazetteer, so the planner and
    adaptive execution pick a broadcast only once its real size is known, and
    otherwise shuffle with skew splitting for hot places.
    """
    return photos.join(lookup, "place_id")
