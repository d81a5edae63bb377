"""Approximate aggregations with stated error bounds.

* Distinct counts use Spark's HyperLogLog sketches, which merge map-side.  A
  small group keeps its few hashes as they are, so its count is exact and its
  sketch short.
* Heavy hitters use Misra-Gries summaries: each partition folds its tag
  occurrences into at most ``capacity`` counters, and the per-partition
  summaries are merged (Agarwal et al., "Mergeable Summaries", PODS 2012).
  Every counter undercounts by at most the total amount decremented, which is
  at most N / (capacity + 1); adding that amount gives an estimate that is
  never below the true count.
* Medians use Spark's ``percentile_approx`` (a Greenwald-Khanna style summary),
  which returns an observed value whose rank error is at most n / accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.session import checkpoint_root


def approx_distinct_counts(df: DataFrame, keys: list[str], column: str, precision: int = 14,
                           out: str = "user_count") -> DataFrame:
    """Estimated distinct ``column`` values per group, from sketches of up to ``2 ** precision`` cells."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)).alias(out))


def heavy_hitters(items: DataFrame, column: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Items making up at least ``support`` of all occurrences, with over-estimates.

    Each task keeps at most ``capacity = 1/error`` Misra-Gries counters, each
    undercounting by at most that task's total decrement.  Summing the
    counters of an item over tasks and adding the summed decrements gives an
    upper bound that exceeds the true count by at most N / (capacity + 1)
    < ``error * N``.  Hence every item with true count >= ``support * N`` is
    reported, none below ``(support - error) * N`` is, and ``est_count`` is
    never below the true count.  Only two scalars (N and the summed decrements)
    are read back to the driver; the merged summary has at most ``capacity``
    rows per input partition.
    """
    def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
        """Fold one partition's items into at most ``capacity`` counters.

        Emits the surviving counters plus one row (item null) carrying the
        partition's item total and the amount its counters were decremented.
        """
        counters = pd.Series(dtype="int64")
        total = 0
        decremented = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = int(counters.nlargest(capacity + 1).iloc[-1])
                decremented += cut
                counters = counters[counters > cut] - cut
        summary = pd.DataFrame({"item": counters.index.astype(object), "count": counters.to_numpy(dtype="int64"),
                                "total": 0, "decremented": 0})
        summary = pd.concat(
            [summary, pd.DataFrame({"item": [None], "count": [0], "total": [total], "decremented": [decremented]})],
            ignore_index=True,
        )
        yield summary

    capacity = int(round(1 / error))
    checkpoint_root(items.sparkSession)
    # The summaries are small (at most capacity rows per partition); a reliable
    # checkpoint lets the scalar read and the merge share one pass over items.
    summaries = items.select(F.col(column).alias("item")).mapInPandas(
        lambda it: _misra_gries(it, capacity), "item string, count long, total long, decremented long"
    ).checkpoint(eager=True)
    stats = summaries.filter(F.col("item").isNull()).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("decremented"), F.lit(0)).alias("cut"),
    ).first()
    merged = summaries.filter(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("count"))
    est = F.col("count") + F.lit(int(stats["cut"]))
    return merged.select(F.col("item").alias(column), est.cast("bigint").alias("est_count")).filter(
        F.col("est_count") >= F.lit(support * int(stats["n"]))
    )


def approx_median(df: DataFrame, keys: list[str], column: str, accuracy: int = 1000) -> DataFrame:
    """Per group: exact row count and an observed value near the median rank."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.percentile_approx(column, 0.5, accuracy).alias("median_rating"),
    )
