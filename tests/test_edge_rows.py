"""Rows at the edges of what the loaders and counts accept, with hand-written results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rankflow.functions.ranking import rank_all
from rankflow.operators.biases import fit_biases
from rankflow.operators.sketches import approx_distinct_counts
from rankflow.plans import ingest
from rankflow.sources.text_tables import read_movies
from tests.tables import place, rating, write_tables


def test_feed_time_out_of_range_is_null(spark):
    lines = [("f", 1, "1,3,3.0,1577926845000000"), ("f", 2, "1,4,3.0,0"), ("f", 3, "x,4,3.0,1577926845000000")]
    rows = ingest.load_rating_lines(spark, write_tables(spark, {"rating_lines": lines})).select("movie_id", F.col("rated_at").isNull())
    assert sorted(map(tuple, rows.collect())) == [(3, True), (4, False)]


def test_title_of_a_line_that_ends_in_commas(spark, tmp_out):
    with open(os.path.join(tmp_out, "movies.csv"), "w") as file:
        file.write("7,Title (2001),Drama,\n8,One, The (2002),Drama\n")
    rows = read_movies(spark, tmp_out).collect()
    assert sorted(map(tuple, rows)) == [(7, "Title (2001)", "Drama"), (8, "One, The (2002)", "Drama")]


def test_small_groups_are_counted_closely(spark):
    owners = spark.range(160_000).select((F.col("id") % 40_000).alias("place"), F.col("id").cast("string").alias("owner"))
    assert approx_distinct_counts(owners, ["place"], "owner").filter("user_count != 4").count() == 0


def test_ranks_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = rank_all(spark.range(300_000).select(F.xxhash64("id").alias("x")), [F.col("x")])
        assert tuple(ranks.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (300_000, 1, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_unfinished_bias_fit_fails(spark):
    ratings = spark.createDataFrame([rating(u, m, float((u * m) % 5 + 1)) for u in range(4) for m in range(u, 5)],
                                    "user_id long, movie_id long, rating double, rated_at timestamp")
    with pytest.raises(RuntimeError):
        fit_biases(ratings, tolerance=0.0, max_sweeps=3)
