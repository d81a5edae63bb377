"""Build small input tables, in the input schemas, inside a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from rankflow.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each ``name -> rows`` as ``<folder>/<name>.parquet``; missing tables are empty."""
    folder = folder or tempfile.mkdtemp(prefix="rankflow-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def place(pid, ptype, url):
    return (pid, None, None, None, None, ptype, url)


def photo(pid, owner, tags, place_id, uploaded=None, taken=None):
    return (pid, owner, tags, taken, place_id, None, uploaded)


def rating(user, movie, value, when=T0):
    return (user, movie, value, when)


# The worked example: p4 has a trailing slash, p6 is a region, p7 is incomplete;
# photo 3 has only a non-ASCII tag, 4 none, 5 a doubled and a trailing space,
# and 9 is a short record.
EXAMPLE_PLACES = [
    place("p1", "7", "/Australia/NSW/Sydney"),
    place("p2", "22", "/Australia/NSW/Sydney/Bondi"),
    place("p3", "22", "/Australia/NSW/Sydney/Manly"),
    place("p4", "7", "/Australia/WA/Perth/"),
    place("p5", "7", "/United+Kingdom/Scotland/Perth"),
    place("p6", "8", "/Australia/NSW"),
    place("p7", None, None),
]
EXAMPLE_PHOTOS = [
    photo("1", "u1", "beach sun", "p1"),
    photo("2", "u2", "beach beach", "p2"),
    photo("3", "u3", "café", "p3"),
    photo("4", "u4", "", "p3"),
    photo("5", "u2", "river  sun ", "p4"),
    photo("6", "u5", "river", "p5"),
    photo("7", "u1", "hill", "p6"),
    photo("8", "u1", "lost", "p7"),
    photo("9", "u1", "short", None),
]
EXAMPLE_MOVIES = [
    (1, "Alpha (2001)", "Action|Comedy"),
    (2, "Beta (2002)", "Action"),
    (3, "Gamma, The (2003)", "Comedy"),
    (4, "E=mc2 (2004)", "Drama"),
    (5, "Flat (2005)", "Drama"),
]
# Movie 9 is rated but not catalogued.
EXAMPLE_RATINGS = [
    rating(1, 1, 5.0), rating(1, 2, 1.0), rating(1, 3, 4.0), rating(1, 4, 2.0),
    rating(2, 1, 4.0), rating(2, 2, 2.0), rating(2, 3, 5.0), rating(2, 9, 1.0),
    rating(3, 1, 4.0), rating(3, 5, 4.0),
    rating(4, 2, 4.5), rating(4, 5, 4.5), rating(4, 9, 1.5),
]
EXAMPLE_PROFILE = [(0, 1, 5.0, T0, "Alpha (2001)"), (0, 2, 2.0, T0, "Beta (2002)")]


def example_tables(spark) -> str:
    return write_tables(spark, {
        "places": EXAMPLE_PLACES, "photos": EXAMPLE_PHOTOS, "movies": EXAMPLE_MOVIES,
        "ratings": EXAMPLE_RATINGS, "profile_ratings": EXAMPLE_PROFILE,
    })
