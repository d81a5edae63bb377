"""Column expressions for the text rules the analyses share.

All helpers return Spark ``Column`` objects, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters outside 7-bit ASCII.  Negating a search is used instead of an
# anchored full match because `$` also matches before a final line break.
NON_ASCII = r"[^\x00-\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a single-character separator, dropping trailing empty fields.

    This is the usual line-splitting rule of Java-style readers: ``"a,b,,"``
    gives ``["a", "b"]`` while ``"a,,b"`` keeps its inner empty field.  A null
    input gives null.
    """
    esc = "\\" + sep if sep in r".|\^$*+?()[]{}/" else sep
    stripped = F.regexp_replace(_col(c), esc + r"+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, esc))


def is_ascii(c: Column | str) -> Column:
    """True when the text holds only 7-bit ASCII characters (null stays null)."""
    return ~_col(c).rlike(NON_ASCII)


def strip_trailing_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.regexp_replace(_col(c), r" +\z", "")


def control_trim(c: Column | str) -> Column:
    """Trim leading and trailing characters up to U+0020, control characters included."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def fixed_point_text(c: Column | str, places: int = 6) -> Column:
    """Round to ``places`` decimals and print plainly with at least one fraction digit.

    ``-0.0`` prints as ``0.0``; there is never an exponent.  Runs on the JVM via
    a decimal cast, which keeps the digits exactly as rounded.
    """
    rounded = F.round(_col(c), places) + F.lit(0.0)  # adding 0.0 turns -0.0 into 0.0
    text = F.regexp_replace(
        rounded.cast(f"decimal(38,{places})").cast("string"), r"0+\z", ""
    )
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)


def shortest_double_text(c: Column | str) -> Column:
    """Shortest decimal text that reads back to the same double, e.g. ``3.0``.

    Always positional (no exponent) with at least one digit after the point.
    A vectorised pandas UDF over Arrow batches, used only on small report
    rows, where the JVM's own double printing is not always the shortest form.
    The function is defined here so that it ships to executors by value.
    """

    @F.pandas_udf(StringType())
    def shortest(values: pd.Series) -> pd.Series:
        return values.map(
            lambda x: None if pd.isna(x) else np.format_float_positional(float(x), unique=True, trim="0")
        )

    return shortest(_col(c))
