"""Streaming rating analyses: genre leaders, feed parsing and the upserted ratings table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.ranking import top_per_group
from rankflow.operators.genres import movie_genres
from rankflow.plans import ingest
from rankflow.sources import feed
from rankflow.sources.loaders import load_movies
from rankflow.sources.tables import read_table
from rankflow.streaming.common import (
    batch_folder,
    latest_snapshot,
    output_dir,
    read_batches,
    run_until_caught_up,
    stream_table,
    write_batch,
)

TYPED_SCHEMA = "file_name string, line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp"
LINES_SCHEMA = f"{TYPED_SCHEMA}, line string, kind string"


def stream_genre_top_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source_dir: str | None = None, k: int = 5, max_files: int | None = None) -> DataFrame:
    """Maintain each genre's ``k`` most active raters while ratings arrive.

    One streaming aggregation keeps, per (genre, user) and per user overall,
    the row count and rating sum; every micro-batch ranks the snapshot.
    """
    out = output_dir(spark, "stream-genre-top-users", out_dir)
    genres = movie_genres(load_movies(spark, data_dir))
    ratings = stream_table(spark, data_dir, "ratings", source_dir, max_files).filter(F.col("rating").isNotNull())
    per_genre = ratings.select("user_id", "movie_id", "rating").join(genres, "movie_id").select(
        F.lit(False).alias("overall"), "genre", "user_id", "rating"
    )
    per_user = ratings.select(F.lit(True).alias("overall"), F.lit("").alias("genre"), "user_id", "rating")
    sums = per_genre.unionByName(per_user).groupBy("overall", "genre", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    result = os.path.join(out, "result")

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.persist()
        stats = snapshot.filter(~F.col("overall")).select(
            "genre", "user_id", F.col("n").alias("rating_count"), (F.col("total") / F.col("n")).alias("genre_avg")
        )
        overall = snapshot.filter(F.col("overall")).select(
            "user_id", (F.col("total") / F.col("n")).alias("overall_avg")
        )
        top = top_per_group(stats, ["genre"], [F.desc("rating_count"), F.asc("user_id")], k, "rank")
        leaders = top.join(overall, "user_id").select(
            "genre", F.col("rank").cast("int").alias("rank"), "user_id", "rating_count", "genre_avg", "overall_avg"
        )
        write_batch(leaders, result, batch_id)
        snapshot.unpersist()

    run_until_caught_up(sums.writeStream.outputMode("complete").foreachBatch(publish), out)
    return latest_snapshot(spark, result)


def stream_rating_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parse feed lines continuously; typed rows and quarantined lines land exactly once.

    Each micro-batch writes its typed rows and malformed lines to its own
    partition folders (replaced on replay), and the checkpoint records which
    input files are done.
    """
    out = output_dir(spark, "stream-rating-feed", out_dir)
    lines = stream_table(spark, data_dir, "rating_lines", source_dir, max_files)
    typed_path, quarantine_path = os.path.join(out, "ratings"), os.path.join(out, "quarantine")

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_lines(batch).persist()
        try:
            write_batch(feed.valid_ratings(classified), typed_path, batch_id)
            write_batch(feed.quarantine(classified), quarantine_path, batch_id)
        finally:
            classified.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(publish), out)
    return read_batches(spark, typed_path, TYPED_SCHEMA)


def stored_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """The valid and malformed lines of a store that :func:`incremental_rating_ingest` fills."""
    return spark.read.schema(LINES_SCHEMA).parquet(os.path.join(store_dir, "lines"))


def incremental_rating_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                              source_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the waiting feed files into an append-only store and return its typed rows.

    The store's checkpoint records which files are done, so a run after a stop
    goes on where the last one ended.  Lines are written by Spark's file sink,
    which makes each batch visible as a whole and once; malformed lines are in
    the same store, in a partition of their own.
    """
    store = output_dir(spark, "rating-store", store_dir)
    lines = feed.classify_lines(stream_table(spark, data_dir, "rating_lines", source_dir, files_per_batch))
    rows = lines.filter("kind != 'skip'").writeStream.partitionBy("kind").format("parquet")
    run_until_caught_up(rows.option("path", os.path.join(store, "lines")), store)
    return feed.valid_ratings(stored_lines(spark, store))


def stream_ratings_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Continuously merge arriving feed ratings into the ratings table.

    Each micro-batch merges its valid rows with the table that the batch before
    it left, and writes the result as the next one.  A replayed batch starts
    from the same table again, so each line applies once.  A late row older than
    the stored one changes nothing.
    """
    out = output_dir(spark, "stream-ratings-upsert", out_dir)
    lines = stream_table(spark, data_dir, "rating_lines", source_dir, max_files)
    tables, quarantine_path = os.path.join(out, "ratings"), os.path.join(out, "quarantine")
    start = ingest.table_rows(read_table(spark, data_dir, "ratings"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_lines(batch).persist()
        try:
            before = start if batch_id == 0 else spark.read.parquet(batch_folder(tables, batch_id - 1))
            changes = ingest.feed_rows(feed.valid_ratings(classified))
            write_batch(ingest.latest_ratings(before.unionByName(changes)), tables, batch_id)
            write_batch(feed.quarantine(classified), quarantine_path, batch_id)
        finally:
            classified.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(publish), out)
    return latest_snapshot(spark, tables).select("user_id", "movie_id", "rating", "rated_at")
