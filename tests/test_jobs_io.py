"""Job-level input checks and outputs: profile validation, report sinks, idempotent upserts."""

from __future__ import annotations

import os
import tempfile

import pytest

from rankflow.plans import ingest, reports
from rankflow.sources.loaders import load_profile
from tests.tables import EXAMPLE_MOVIES, T0, example_tables, rating, write_tables


def test_profile_merges_identical_entries_and_keeps_double_ratings(spark):
    tables = write_tables(spark, {"profile_ratings": [
        (0, 1, 5.0, T0, None), (0, 1, 5.0, T0, None), (0, 2, 2.0, T0, None), (0, 2, 4.0, T0, None), (7, 99, 1.0, T0, None),
    ]})
    assert sorted(tuple(r) for r in load_profile(spark, tables).collect()) == [(1, 5.0), (2, 2.0), (2, 4.0), (99, 1.0)]


def test_report_writers_refuse_an_existing_path(spark):
    tables = example_tables(spark)
    out = tempfile.mkdtemp()
    with pytest.raises(Exception):
        reports.write_locality_report(spark, tables, out)
    path = os.path.join(out, "report")
    reports.write_locality_report(spark, tables, path)
    from rankflow.sources.text_files import read_lines

    assert [r.value for r in read_lines(spark, path).orderBy("line_no").collect()] == [
        "Perth\t2\triver:2\t:1\tsun:1", "Sydney\t2\tbeach:3\tsun:1",
    ]


def test_recommendation_report_is_ordered(spark):
    tables = example_tables(spark)
    path = os.path.join(tempfile.mkdtemp(), "recs")
    reports.write_recommendation_report(spark, tables, path)
    from rankflow.sources.text_files import read_lines

    assert [r.value for r in read_lines(spark, path).orderBy("line_no").collect()] == ["3\tGamma, The (2003)\t1.5", "4\tE=mc2 (2004)\t-1.5"]


def test_upsert_is_idempotent(spark):
    # Feed lines made up for the test: a newer rating, an older one, a tie and a malformed line.
    feed = [
        ("f1.csv", 1, "1,1,2.5,1577836800"),
        ("f1.csv", 2, "1,2,3.0,1000"),
        ("f1.csv", 3, "2,2,4.5,1577880000"),
        ("f1.csv", 4, "oops"),
    ]
    tables = write_tables(spark, {
        "movies": EXAMPLE_MOVIES,
        "ratings": [rating(1, 1, 5.0), rating(1, 2, 1.0), rating(2, 2, 2.0)],
        "rating_lines": feed,
    })
    first = {(r.user_id, r.movie_id): r.rating for r in ingest.ratings_upsert(spark, tables).collect()}
    # T0 is 2020-01-01 12:00 UTC: the 2.5 is older, the 4.5 is newer, the 3.0 far older.
    assert first == {(1, 1): 5.0, (1, 2): 1.0, (2, 2): 4.5}
    out = tempfile.mkdtemp()
    ingest.write_ratings_upsert(spark, tables, out)
    ingest.write_ratings_upsert(spark, tables, out)
    merged = spark.read.parquet(os.path.join(out, "ratings"))
    again = ingest.merge_ratings(merged, ingest.load_rating_lines(spark, tables))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    assert [r.line for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["oops"]


def test_lookup_and_owner_writers(spark):
    tables = example_tables(spark)
    out = tempfile.mkdtemp()
    reports.write_place_locality_lookup(spark, tables, os.path.join(out, "lookup"))
    from rankflow.sources.text_files import read_lines

    lines = [r.value for r in read_lines(spark, os.path.join(out, "lookup")).orderBy("line_no").collect()]
    assert lines == ["p1\tSydney", "p2\tSydney", "p3\tSydney", "p4\tPerth", "p5\tPerth"]
    reports.write_photo_owner_places(spark, tables, os.path.join(out, "owners"))
    owners = sorted(r.value for r in spark.read.text(os.path.join(out, "owners")).collect())
    assert "Australia\tSydney\tNULL\tu1" in owners and "Australia\tSydney\tManly\tu4" in owners
    assert len(owners) == 6
