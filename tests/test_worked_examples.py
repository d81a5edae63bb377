"""Hand-worked examples for the four core analyses and their reports."""

from __future__ import annotations

import pytest

from rankflow.plans import countries, genres, localities, reports
from tests.tables import example_tables


@pytest.fixture(scope="module")
def example(spark):
    return example_tables(spark)


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=repr) if order is None else out


def test_top_localities_with_tags(spark, example):
    got = rows(localities.top_localities_with_tags(spark, example))
    assert got == sorted([
        ("Perth", 2, 1, "river", 2),
        ("Perth", 2, 2, "", 1),
        ("Perth", 2, 3, "sun", 1),
        ("Sydney", 2, 1, "beach", 3),
        ("Sydney", 2, 2, "sun", 1),
    ], key=repr)


def test_country_top_localities(spark, example):
    got = rows(countries.country_top_localities(spark, example))
    assert got == sorted([
        ("Australia", 1, "Sydney", 4, "Manly", 2),
        ("Australia", 2, "Perth", 1, None, None),
        ("United+Kingdom", 1, "Perth", 1, None, None),
    ], key=repr)


def test_country_top_localities_first_seen(spark, example):
    got = rows(countries.country_top_localities_first_seen(spark, example))
    assert got == sorted([
        ("Australia", 1, "Perth", 2, None, None),
        ("Australia", 2, "Sydney", 1, "Bondi", 1),
        ("United+Kingdom", 1, "Perth", 1, None, None),
    ], key=repr)


def test_genre_top_users(spark, example):
    got = rows(genres.genre_top_users(spark, example))
    assert got == sorted([
        ("Action", 1, 1, 2, 3.0, 3.0), ("Action", 2, 2, 2, 3.0, 3.0),
        ("Action", 3, 3, 1, 4.0, 4.0), ("Action", 4, 4, 1, 4.5, 3.5),
        ("Comedy", 1, 1, 2, 4.5, 3.0), ("Comedy", 2, 2, 2, 4.5, 3.0), ("Comedy", 3, 3, 1, 4.0, 4.0),
        ("Drama", 1, 1, 1, 2.0, 3.0), ("Drama", 2, 3, 1, 4.0, 4.0), ("Drama", 3, 4, 1, 4.5, 3.5),
    ], key=repr)


def test_report_lines(spark, example):
    assert "Perth\t2\triver:2\t:1\tsun:1" in [r.value for r in reports.locality_report_lines(spark, example).collect()]
    assert "Australia\t{Sydney:4,Manly:2}\t{Perth:1,null}\t" in [
        r.value for r in reports.country_report_lines(spark, example).collect()
    ]
    assert "(Comedy,[(1:2\t4.5\t3.0), (2:2\t4.5\t3.0), (3:1\t4.0\t4.0)])" in [
        r.value for r in reports.genre_report_lines(spark, example).collect()
    ]
    assert "4\tE=mc2 (2004)\t-1.5" in [r.value for r in reports.recommendation_report_lines(spark, example).collect()]
