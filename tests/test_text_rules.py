"""Property tests of the text rules against plain Python statements of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankflow.functions.text import control_trim, is_ascii, split_fields
from rankflow.operators.photos import tag_list

# Text with separators, spaces, control characters, line breaks and non-ASCII letters.
TEXT = st.text(alphabet=st.sampled_from(list("ab|,/ \t\r\n \x01é漢")), max_size=12)


def python_split(text: str, sep: str) -> list[str]:
    """Split, then drop trailing empty pieces; an empty result is an empty list."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_tags(text: str | None) -> list[str]:
    if text is None:
        return []
    stripped = text.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_split_fields_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for sep in ["|", ",", "/"]:
        got = [r[0] for r in df.select(split_fields("v", sep)).collect()]
        assert got == [python_split(t, sep) for t in texts]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_tags_and_ascii_match_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(tag_list("v").alias("t"), is_ascii("v").alias("a"), control_trim("v").alias("c")).collect()
    for text, row in zip(texts, rows):
        assert row.t == python_tags(text)
        assert row.a == (None if text is None else all(ord(ch) < 128 for ch in text))
        expected_trim = None if text is None else text.strip("".join(chr(i) for i in range(33)))
        assert row.c == expected_trim
