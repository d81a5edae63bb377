"""Typed scans of the input tables.

Each table is read with an explicit schema (no inference), so a job fails fast
on a drifted file instead of silently reinterpreting columns.  Column pruning
and filter pushdown reach the Parquet scan because every job selects only
what it reads.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of part
files).  Jobs that depend on *table order* read the scan's hidden file path and
row index: the order of a table is file path, then row position in the file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PLACES = StructType([
    StructField("place_id", StringType()),
    StructField("woe_id", LongType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("place_name", StringType()),
    StructField("place_type", StringType()),
    StructField("place_url", StringType()),
])

PHOTOS = StructType([
    StructField("photo_id", StringType()),
    StructField("owner", StringType()),
    StructField("tags", StringType()),
    StructField("date_taken", TimestampType()),
    StructField("place_id", StringType()),
    StructField("accuracy", IntegerType()),
    StructField("date_uploaded", TimestampType()),
])

MOVIES = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

RATINGS = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("rated_at", TimestampType()),
])

PROFILE_RATINGS = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("rated_at", TimestampType()),
    StructField("title", StringType()),
])

RATING_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

SCHEMAS = {
    "places": PLACES,
    "photos": PHOTOS,
    "movies": MOVIES,
    "ratings": RATINGS,
    "profile_ratings": PROFILE_RATINGS,
    "rating_lines": RATING_LINES,
}

# Hidden column holding a row's table position: (file path, row index in file).
POSITION = "_pos"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Scan one input table with its declared schema.

    ``with_position`` adds ``_pos``, a struct ordering rows in table order.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if with_position:
        df = df.withColumn(POSITION, position_of_row())
    return df


def position_of_row() -> Column:
    """Table-order key of a scanned row: file path, then row index within the file."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("index"),
    )


def with_row_no(df: DataFrame, pos: str = POSITION, out: str = "row_no") -> DataFrame:
    """Add the dense 1-based table position of each row.

    Counts rows per file (one small row per file), turns the counts into
    starting offsets in file order, and joins them back: no global sort of the
    rows, and only the per-file table is ordered on one task.
    """
    per_file = df.groupBy(F.col(f"{pos}.file").alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_file", "_offset")
    return (
        df.join(offsets, F.col(f"{pos}.file") == F.col("_file"))
        .withColumn(out, F.col("_offset") + F.col(f"{pos}.index") + 1)
        .drop("_file", "_offset")
    )
