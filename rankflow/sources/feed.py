"""Parsing raw rating feed lines (``userId,movieId,rating,timestamp``).

Every line is classified in one pass of column expressions:

* a line loses one trailing carriage return;
* blank lines (only spaces) and header lines (first field ``userId``) are skipped;
* a line is valid when it has at least three fields, the first two are 64-bit
  integers and the third a plain decimal (no ``NaN``, ``inf`` or exponent);
  the rating range is not checked;
* ``rated_at`` is the fourth field as epoch seconds when it is an integer;
* every other line goes to quarantine with its file, line number and raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.text import split_fields

INTEGER = r"\A-?[0-9]+\z"
DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"

TYPED_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at"]
# Epoch seconds of the years 1 to 9999; a time outside them is no time.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)
QUARANTINE_COLUMNS = ["file_name", "line_no", "line"]


def _field(fields: Column, i: int) -> Column:
    return F.trim(F.get(fields, i))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('skip', 'valid' or 'malformed') and the typed fields to feed lines."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = split_fields(text, ",")
    user, movie, rating, stamp = (_field(fields, i) for i in range(4))
    user_id = F.when(user.rlike(INTEGER), user.try_cast("bigint"))
    movie_id = F.when(movie.rlike(INTEGER), movie.try_cast("bigint"))
    value = F.when(rating.rlike(DECIMAL), rating.try_cast("double"))
    seconds = F.when(stamp.rlike(INTEGER), stamp.try_cast("bigint"))
    skip = (F.trim(text) == "") | (user == "userId")
    valid = (F.size(fields) >= 3) & user_id.isNotNull() & movie_id.isNotNull() & value.isNotNull()
    return lines.select(
        "file_name", "line_no", "line",
        F.when(skip, "skip").when(valid, "valid").otherwise("malformed").alias("kind"),
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        value.alias("rating"),
        F.timestamp_seconds(F.when(seconds.between(*TIMESTAMP_SECONDS), seconds)).alias("rated_at"),
    )


def valid_ratings(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid lines."""
    return classified.filter(F.col("kind") == "valid").select(*TYPED_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Raw malformed lines with their position."""
    return classified.filter(F.col("kind") == "malformed").select(*QUARANTINE_COLUMNS)
