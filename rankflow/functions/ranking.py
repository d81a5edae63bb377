"""Ranking helpers: per-group top-k, full ranking, and folding ranked rows into lists.

A top-k cut uses ``row_number`` over a window partitioned by the group keys.
Spark plans this with a ``WindowGroupLimit`` on both sides of the shuffle, so
each map task forwards at most ``k`` rows per group: a hot group cannot pile
its whole input onto one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.session import checkpoint_root


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``; number them from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``df`` from 1 under a global total ``order``, without a single-task sort.

    Rows are range-partitioned and sorted by ``order``, so each partition holds
    a contiguous run of the ranking in order.  A generated id numbers rows
    within their partition, and per-partition row counts (one small row per
    partition) give each partition's starting rank.  ``order`` must be a total
    order, which every ranking here is (ties broken by a unique key).
    """
    checkpoint_root(df.sparkSession)
    # Ranges are sampled, so they are written once: computed again, they could cut the rows elsewhere.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    numbered = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset", "_first")
    return numbered.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_id", "_offset", "_first")


def rank_small(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an input already cut to a few rows (after a top-n limit)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def collect_ranked(df: DataFrame, keys: Sequence[str], rank_col: str, fields: Sequence[str],
                   list_col: str = "items") -> DataFrame:
    """Fold already-cut ranked rows into one list per key, ordered by rank.

    Only call this after a top-k cut, so each list is bounded by ``k``.
    """
    entry = F.struct(F.col(rank_col).alias("_r"), *[F.col(f) for f in fields])
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias(list_col))
