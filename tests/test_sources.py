"""Readers and writers: feed parsing of odd lines, text sinks and read-back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from rankflow.plans import reports
from rankflow.sources import feed
from rankflow.sources.text_files import read_lines, write_tsv
from tests.tables import example_tables

# Feed lines made up for the test: headers, blanks and every malformed shape.
LINES = [
    ("userId,movieId,rating,timestamp", "skip"),
    ("   ", "skip"),
    ("", "skip"),
    (" userId ,x", "skip"),
    ("1,2,3.5,1577926845", "valid"),
    ("1,2,3.5,1577926845\r", "valid"),
    (" 1 , 2 , 4 ", "valid"),
    ("1,2,4,5,1577926845", "valid"),
    ("1,2,3.5,", "valid"),
    ("-1,2,-1.0,abc", "valid"),
    ("1,2,NaN,1", "malformed"),
    ("1,2,inf,1", "malformed"),
    ("1,2,four,1", "malformed"),
    ("1,2,,1", "malformed"),
    ("1,2,3.5.1,1", "malformed"),
    ("1,2,1e3,1", "malformed"),
    ("1,2", "malformed"),
    ("x1,2,3.0,1", "malformed"),
    ("1,99999999999999999999,3.0,1", "malformed"),
    ("1,2,.5,1", "malformed"),
]


def test_feed_line_classification(spark):
    rows = [("f", i + 1, line) for i, (line, _) in enumerate(LINES)]
    classified = feed.classify_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = {r.line_no: r.kind for r in classified.collect()}
    assert [got[i + 1] for i in range(len(LINES))] == [kind for _, kind in LINES]


def test_feed_typed_values(spark):
    rows = [("f", 1, "1,2,4,5,1577926845"), ("f", 2, "7,8,2.5,abc"), ("f", 3, "7,8,2.5,1577926845\r")]
    typed = {r.line_no: r for r in feed.valid_ratings(
        feed.classify_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))).collect()}
    assert (typed[1].rating, typed[1].rated_at) == (4.0, dt.datetime(1970, 1, 1, 0, 0, 5))
    assert typed[2].rated_at is None
    assert typed[3].rated_at == dt.datetime(2020, 1, 2, 1, 0, 45)


def test_tsv_sink_refuses_existing_path(spark):
    out = tempfile.mkdtemp()
    df = spark.createDataFrame([("a", None)], "x string, y string")
    with pytest.raises(Exception):
        write_tsv(df, out)
    fresh = os.path.join(out, "new")
    write_tsv(df, fresh)
    assert [r.value for r in spark.read.text(fresh).collect()] == ["a\tNULL"]


def test_place_lookup_round_trip_keeps_order_and_nulls(spark):
    tables = example_tables(spark)
    got = reports.load_place_lookup(spark, tables).orderBy("row_no").collect()
    assert [(r.row_no, r.place_id, r.neighbourhood) for r in got] == [
        (1, "p1", None), (2, "p2", "Bondi"), (3, "p3", "Manly"), (4, "p4", None), (5, "p5", None)
    ]


def test_read_lines_numbers_lines_across_files(spark):
    folder = tempfile.mkdtemp()
    for name, lines in [("part-0", ["a", "b"]), ("part-1", ["c"])]:
        with open(os.path.join(folder, name + ".txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    got = [(r.line_no, r.value) for r in read_lines(spark, folder).orderBy("line_no").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_table_order_spans_part_files(spark):
    from rankflow.plans.countries import place_hierarchy_lookup
    from rankflow.sources.loaders import load_places, places_with_position
    from rankflow.operators.places import hierarchy_lookup
    from rankflow.sources.tables import PLACES
    from tests.tables import place

    folder = tempfile.mkdtemp()
    table = os.path.join(folder, "places.parquet")
    first = [place("a", "7", "/C/R/Old"), place("b", None, None), place("c", "7", "/C/R/Cee")]
    second = [place("a", "7", "/C/R/New"), place("d", "22", "/C/R/Dee/Nb")]
    for name, rows in [("part-00000", first), ("part-00001", second)]:
        staging = tempfile.mkdtemp()
        spark.createDataFrame(rows, PLACES).coalesce(1).write.parquet(os.path.join(staging, "t"))
        part = next(f for f in os.listdir(os.path.join(staging, "t")) if f.endswith(".parquet"))
        os.makedirs(table, exist_ok=True)
        with open(os.path.join(staging, "t", part), "rb") as src, open(os.path.join(table, name + ".parquet"), "wb") as dst:
            dst.write(src.read())
    got = [(r.row_no, r.place_id) for r in load_places(spark, folder).orderBy("row_no").collect()]
    assert got == [(1, "a"), (3, "c"), (4, "a"), (5, "d")]
    lookup = {r.place_id: r.locality for r in hierarchy_lookup(places_with_position(spark, folder)).collect()}
    assert lookup == {"a": "New", "c": "Cee", "d": "Dee"}
    assert place_hierarchy_lookup(spark, folder).count() == 4
