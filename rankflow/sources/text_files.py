"""Text sinks and readers for reports and saved lookups.

Reports are one ``value`` column written with ``DataFrameWriter.text``.  The
writers refuse an existing output path by default, so a rerun never mixes two
results in one folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions.text import control_trim, split_fields

NULL_TEXT = "NULL"


def tsv_line(columns: Sequence[str], null_text: str = NULL_TEXT):
    """Tab-joined, unquoted text of ``columns``; nulls print as ``null_text``.

    ``concat_ws`` skips nulls (which would shift fields), so each column is
    coalesced first.
    """
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns])


def write_lines(lines: DataFrame, path: str, order: Sequence = (), mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` DataFrame as text lines.

    With ``order``, the output is range-partitioned and sorted so that part
    files read in name order give the lines in that order.
    """
    if order:
        lines = lines.orderBy(*order)
    lines.select("value").write.mode(mode).text(path)


def write_tsv(df: DataFrame, path: str, null_text: str = NULL_TEXT, mode: str = "errorifexists") -> None:
    """Write all columns of ``df`` as unquoted tab-separated text without a header."""
    df.select(tsv_line(df.columns, null_text).alias("value")).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with ``line_no``, their 1-based position in file order.

    Files are ordered by path.  Within a file, a split's lines are contiguous
    and in order inside one task, so (file, split start, generated id) orders
    every line; per-split counts then give dense positions without sorting
    the lines themselves.
    """
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_file", "_block", "_offset", "_first")
    return raw.join(offsets, ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"
    )


def read_place_locality_lookup(spark: SparkSession, path: str) -> DataFrame:
    """``place_id, locality`` of a saved two-column lookup; the last line of a repeated place id wins.

    All text stays as written: a locality called ``NULL`` is a name.
    """
    fields = F.split(F.col("value"), "\t", 2)
    lines = spark.read.text(path).select(
        F.get(fields, 0).alias("place_id"), F.get(fields, 1).alias("locality"),
        F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id()).alias("_at"),
    )
    return lines.groupBy("place_id").agg(F.max_by("locality", "_at").alias("locality"))


def read_place_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved place hierarchy lookup back into typed rows.

    ``row_no`` is the line position in file order, so a reader can keep the
    last row per place id; the text ``NULL`` becomes a real null and all other
    text stays exactly as written.
    """
    lines = read_lines(spark, path)
    f = F.split(F.col("value"), "\t", 4)
    return lines.select(
        F.col("line_no").alias("row_no"),
        F.get(f, 0).alias("place_id"),
        F.get(f, 1).alias("country"),
        F.get(f, 2).alias("locality"),
        F.nullif(F.get(f, 3), F.lit(NULL_TEXT)).alias("neighbourhood"),
    )


def read_locality_report(spark: SparkSession, path: str) -> DataFrame:
    """Read saved locality report lines into ``photo_count, locality, tags`` for re-ranking.

    Fields split on tabs after trailing empty fields drop; the locality and
    count are trimmed of characters up to U+0020, and the remaining
    ``tag:count`` entries are kept as they are, in line order.
    """
    fields = split_fields(F.col("value"), "\t")
    return spark.read.text(path).select(
        control_trim(F.get(fields, 1)).try_cast("bigint").alias("photo_count"),
        control_trim(F.get(fields, 0)).alias("locality"),
        F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0))).alias("tags"),
    )
