"""Streams over files that arrive in several steps, with a restart in between."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from rankflow.plans import ingest
from rankflow.sources.tables import RATING_LINES
from rankflow.streaming import ratings as rating_streams
from tests.tables import example_tables

H = dt.datetime(2020, 1, 1, 10, 0, 0)


def land(spark, folder, name, rows, schema):
    """Write one arriving file into the stream's landing folder."""
    staging = tempfile.mkdtemp()
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "t"))
    part = next(f for f in os.listdir(os.path.join(staging, "t")) if f.endswith(".parquet"))
    shutil.copy(os.path.join(staging, "t", part), os.path.join(folder, f"{name}.parquet"))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replayed_upsert_applies_each_line_once(spark):
    tables = example_tables(spark)
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Feed lines made up for the test.
    for n, line in enumerate(["1,1,3.0,1600000000", "1,1,2.0,1700000000"]):
        land(spark, landing, f"part-{n}", [(f"f{n}.csv", 1, line)], RATING_LINES)
        before = sorted_rows(rating_streams.stream_ratings_upsert(spark, tables, out, landing))
    commits = os.path.join(out, "_checkpoint", "commits")
    for name in ("1", ".1.crc"):  # as if the run had stopped just before it finished the last batch
        os.remove(os.path.join(commits, name))
    assert sorted_rows(rating_streams.stream_ratings_upsert(spark, tables, out, landing)) == before
    assert (1, 1, 2.0) in {r[:3] for r in before}


def test_upsert_keeps_the_last_line_whichever_batch_has_it(spark):
    tables = example_tables(spark)
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Feed lines made up for the test: equal times, and the greater file name arrives first.
    for file, line in (("f9.csv", "1,1,3.0,1700000000"), ("f1.csv", "1,1,4.0,1700000000")):
        land(spark, landing, file, [(file, 1, line)], RATING_LINES)
        rows = rating_streams.stream_ratings_upsert(spark, tables, out, landing).collect()
        assert {r.rating for r in rows if (r.user_id, r.movie_id) == (1, 1)} == {3.0}


def test_feed_stream_is_exactly_once_and_upserts(spark):
    tables = example_tables(spark)
    landing, out, out_up = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    # Feed lines are made up for the test, including malformed ones.
    first = [("f1.csv", 1, "userId,movieId,rating,timestamp"), ("f1.csv", 2, "1,1,3.0,1600000000"),
             ("f1.csv", 3, "1,2,four,1600000000")]
    second = [("f2.csv", 1, "1,1,2.0,1500000000"), ("f2.csv", 2, "3,5,1.5,1700000000\r")]
    land(spark, landing, "a", first, RATING_LINES)
    rating_streams.stream_rating_feed_ingest(spark, tables, out, landing)
    rating_streams.stream_ratings_upsert(spark, tables, out_up, landing)
    land(spark, landing, "b", second, RATING_LINES)
    typed = rating_streams.stream_rating_feed_ingest(spark, tables, out, landing)
    assert sorted((r.file_name, r.line_no) for r in typed.collect()) == [("f1.csv", 2), ("f2.csv", 1), ("f2.csv", 2)]
    upserted = rating_streams.stream_ratings_upsert(spark, tables, out_up, landing)
    merged = {(r.user_id, r.movie_id): r.rating for r in upserted.collect()}
    at_once = ingest.merge_ratings(spark.read.parquet(os.path.join(tables, "ratings.parquet")), typed)
    assert sorted_rows(at_once) == sorted_rows(upserted)
    assert merged[(1, 1)] == 3.0  # the late 2.0 is older than the feed's 3.0
    assert merged[(3, 5)] == 1.5
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).select("line").collect()
    assert [r.line for r in quarantined] == ["1,2,four,1600000000"]


def test_incremental_ingest_resumes_without_duplicates(spark, sf_small):
    store, landing = tempfile.mkdtemp(), tempfile.mkdtemp()
    lines = spark.read.parquet(os.path.join(sf_small, "rating_lines.parquet"))
    parts = [lines.filter(F.col("line_no") % 3 == n).collect() for n in range(3)]
    done = 0
    for n in range(4):  # the last run finds nothing new
        if n < 3:
            land(spark, landing, f"part-{n}", parts[n], RATING_LINES)
            done += len(parts[n])
        got = rating_streams.incremental_rating_ingest(spark, sf_small, store, landing, files_per_batch=1)
        stored = rating_streams.stored_lines(spark, store)
        assert stored.count() == stored.select("file_name", "line_no", "line").distinct().count() <= done
    assert sorted_rows(got) == sorted_rows(ingest.load_rating_lines(spark, sf_small))
    malformed = lines.join(stored, ["file_name", "line_no"], "left_anti").filter("trim(line) not in ('', '\r') and line not like 'userId%'")
    assert malformed.count() == 0 and stored.filter("kind = 'malformed'").count() > 0
