"""Report jobs: text renderings of the ranked results, and reading saved text back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import reports as ops
from rankflow.operators.similarity import RANK_DECIMALS
from rankflow.plans import countries, genres, localities, recommend
from rankflow.session import scratch_dir
from rankflow.sources.text_files import read_locality_report, read_place_lookup, write_lines, write_tsv


def locality_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per top locality: name, photo count, then ``tag:count`` entries in rank order."""
    return ops.locality_report(localities.top_localities_with_tags(spark, data_dir)).select("value")


def write_locality_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the locality report ordered by photo count descending, then locality."""
    lines = ops.locality_report(localities.top_localities_with_tags(spark, data_dir))
    write_lines(lines, path, [F.desc("photo_count"), F.asc("locality")])


def country_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per country listing its ranked localities and leading neighbourhoods."""
    return ops.country_report(countries.country_top_localities(spark, data_dir)).select("value")


def write_country_report(spark: SparkSession, data_dir: str, path: str) -> None:
    write_lines(ops.country_report(countries.country_top_localities(spark, data_dir)), path, [F.asc("country")])


def genre_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per genre with its ranked users, counts and averages."""
    return ops.genre_report(genres.genre_top_users(spark, data_dir)).select("value")


def write_genre_report(spark: SparkSession, data_dir: str, path: str) -> None:
    write_lines(ops.genre_report(genres.genre_top_users(spark, data_dir)), path, [F.asc("genre")])


def recommendation_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per recommended movie: id, title and score rounded to 6 places."""
    return ops.recommendation_report(recommend.recommend_top_movies(spark, data_dir)).select("value")


def write_recommendation_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the recommendations ordered by score descending, then movie id."""
    lines = ops.recommendation_report(recommend.recommend_top_movies(spark, data_dir))
    write_lines(lines, path, [F.round("score", RANK_DECIMALS).desc(), F.asc("movie_id")])


def locality_report_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the locality report as text, then read it back as typed rows keyed by photo count."""
    path = scratch_dir(spark, "locality-report")
    write_locality_report(spark, data_dir, path)
    return read_locality_report(spark, path)


def write_place_hierarchy_lookup(spark: SparkSession, data_dir: str, path: str) -> None:
    """Save the hierarchy lookup as tab-separated text, a null neighbourhood as ``NULL``.

    Rows are written in table order, so the last line of a repeated place id
    is its last resolving row.
    """
    write_tsv(countries.place_hierarchy_lookup(spark, data_dir, in_table_order=True), path)


def write_place_locality_lookup(spark: SparkSession, data_dir: str, path: str) -> None:
    """Save the locality lookup as tab-separated text in table order."""
    write_tsv(localities.place_locality_lookup(spark, data_dir, in_table_order=True), path)


def load_place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the place hierarchy lookup as text, then read it back with line positions."""
    path = scratch_dir(spark, "place-lookup")
    write_place_hierarchy_lookup(spark, data_dir, path)
    return read_place_lookup(spark, path)


def write_photo_locality_tags(spark: SparkSession, data_dir: str, path: str) -> None:
    """Save the located tag occurrences as tab-separated ``locality, tag, photo_id`` text."""
    write_tsv(localities.photo_locality_tags(spark, data_dir), path)


def write_photo_owner_places(spark: SparkSession, data_dir: str, path: str) -> None:
    """Save located owners as tab-separated text, a null neighbourhood as ``NULL``."""
    write_tsv(countries.photo_owner_places(spark, data_dir), path)
