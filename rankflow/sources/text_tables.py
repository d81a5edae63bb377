"""Readers for the raw text exports of the inputs.

Photo and place exports are tab-separated; ratings, movies and a person's
profile are comma-separated.  Tab-separated lines split after trailing empty
fields are dropped (the usual Java line-splitting rule), and a record with too
few fields is dropped silently (places need 7, photos 5).  Every
reader returns the typed shape the operators take, so analyses run the same
on text exports and on the Parquet tables.

Readers of rows whose order matters (places) add ``_pos``, which orders the
lines as the column of that name orders the rows of the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.text import split_fields
from rankflow.sources.tables import POSITION

PLACE_FIELDS = 7
PHOTO_FIELDS = 5
INTEGER = r"\A-?[0-9]+\z"
NUMBER = r"\A[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """``_pos, place_id, place_type, place_url`` from tab-separated place lines (field 0, 5, 6).

    ``_pos`` orders the lines: by file, then by split, then by the id Spark
    gives the rows of a split in turn.
    """
    f = spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("index"),
        ).alias(POSITION),
        split_fields(F.col("value"), "\t").alias("f"),
    )
    return f.filter(F.size("f") >= PLACE_FIELDS).select(
        POSITION, F.get("f", 0).alias("place_id"), F.get("f", 5).alias("place_type"), F.get("f", 6).alias("place_url")
    )


def read_photos(spark: SparkSession, path: str) -> DataFrame:
    """``photo_id, owner, tags, place_id`` from tab-separated photo lines (fields 0, 1, 2, 4)."""
    f = spark.read.text(path).select(split_fields(F.col("value"), "\t").alias("f"))
    return f.filter(F.size("f") >= PHOTO_FIELDS).select(
        F.get("f", 0).alias("photo_id"), F.get("f", 1).alias("owner"), F.get("f", 2).alias("tags"),
        F.get("f", 4).alias("place_id"),
    )


def _csv_fields(spark: SparkSession, path: str, names: list[str], header: bool) -> DataFrame:
    """The first fields of comma-separated lines as text, missing ones as empty text.

    A value may stand in double quotes, with inner quotes doubled.
    """
    rows = spark.read.csv(path, schema=", ".join(f"{n} string" for n in names), header=header, escape='"')
    return rows.select(*[F.coalesce(n, F.lit("")).alias(n) for n in names])


def _typed(fields: DataFrame, ok: Column, columns: dict[str, Column], on_error: str, what: str) -> DataFrame:
    """Typed columns of the lines, failing on a bad one (``"fail"``) or dropping it (``"drop"``).

    Every column carries the check, so it holds whichever of them a job reads.
    """
    if on_error == "drop":
        return fields.filter(ok).select(*[c.alias(name) for name, c in columns.items()])
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    error = F.raise_error(F.lit(f"malformed {what} line"))
    return fields.select(*[F.when(ok, c).otherwise(error).alias(name) for name, c in columns.items()])


def _integer(name: str) -> tuple[Column, Column]:
    """A text field as a bigint, and whether it is one."""
    text = F.trim(F.col(name))
    number = text.try_cast("bigint")
    return number, text.rlike(INTEGER) & number.isNotNull()


def read_ratings(spark: SparkSession, path: str, header: bool = False, on_error: str = "fail") -> DataFrame:
    """``user_id, movie_id, rating`` from ``user,movie,rating[,...]`` lines.

    Ids must be integers and the rating a finite number (``NaN`` is malformed).
    ``header=True`` skips the first line of every file.
    """
    fields = _csv_fields(spark, path, ["user_id", "movie_id", "rating"], header)
    (user, user_ok), (movie, movie_ok) = _integer("user_id"), _integer("movie_id")
    value = F.trim("rating")
    columns = {"user_id": user, "movie_id": movie, "rating": value.try_cast("double")}
    return _typed(fields, user_ok & movie_ok & value.rlike(NUMBER), columns, on_error, "rating")


def read_quoted_movies(spark: SparkSession, path: str, header: bool = False, on_error: str = "fail") -> DataFrame:
    """``movie_id, title, genres`` from ``id,title,genres`` lines that quote any text holding a comma or a quote."""
    fields = _csv_fields(spark, path, ["movie_id", "title", "genres"], header)
    movie, ok = _integer("movie_id")
    return _typed(fields, ok, {"movie_id": movie, "title": F.col("title"), "genres": F.col("genres")}, on_error, "movie")


def read_movies(spark: SparkSession, path: str, header: bool = False, raw_title: bool = False) -> DataFrame:
    """``movie_id, title, genres`` from ``id,title,genres`` lines where the title may hold unquoted commas.

    The first field is the id and the last the genres; everything between is
    the title.  By default the title is the exact text between the first and
    last comma with its CSV quotes removed (``"Gamma, The (2003)"`` gives
    ``Gamma, The (2003)``).  ``raw_title=True`` instead joins the middle
    fields with ", " and keeps quotes, the text a plain comma split gives.
    Lines with fewer than three fields are dropped.
    """
    if header:
        # Spark's CSV reader skips each file's first line; the separator is one that text does not hold.
        lines = spark.read.csv(path, schema="value string", header=True, sep="\u0001", quote="")
    else:
        lines = spark.read.text(path)
    body = lines.select("value", split_fields(F.col("value"), ",").alias("f")).filter(F.size("f") >= 3)
    value = F.regexp_replace("value", r",+\z", "")  # as the split fields, without empty ones at the end
    if raw_title:
        title = F.array_join(F.slice("f", 2, F.size("f") - 2), ", ")
    else:
        middle = F.regexp_extract(value, r"(?s)\A[^,]*,(.*),[^,]*\z", 1)
        quoted = middle.rlike(r'(?s)\A".*"\z')
        inner = F.regexp_extract(middle, r'(?s)\A"(.*)"\z', 1)
        title = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(middle)
    return body.select(
        F.trim(F.get("f", 0)).try_cast("bigint").alias("movie_id"),
        title.alias("title"),
        F.try_element_at("f", F.lit(-1)).alias("genres"),
    )


def read_profile(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """One person's distinct ``(movie_id, rating)`` entries from ``user,movie,rating,...`` lines."""
    return read_ratings(spark, path, header=False, on_error=on_error).select("movie_id", "rating").distinct()
