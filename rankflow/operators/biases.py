"""Rating bias models: a global mean plus per-user and per-movie offsets.

Predictions are ``mu + b_u + b_i``.  Two estimators:

* :func:`baseline_biases` is the closed-form two-step estimate with damping
  terms (movie biases first, then user biases on the residuals);
* :func:`fit_biases` finds the unique minimiser of the regularised squared
  error by exact block coordinate descent: with movie biases fixed each user
  bias has a closed form, and vice versa.  The objective is strictly convex,
  so the alternation converges to the joint optimum.  Each sweep is two
  aggregations over the ratings, which are kept once by user and once by movie;
  each half sweep's biases are written as a small table in the shared checkpoint
  folder, so the plan does not grow with the iteration count.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.genres import rated
from rankflow.session import scratch_dir

OUTPUT = ["kind", "id", "bias"]
# (User, movie) sums that one task of a sweep reads.
CELLS_PER_TASK = 1_000_000


def _global_mean(ratings: DataFrame) -> float:
    return float(ratings.agg(F.avg("rating")).first()[0])


def _rows(kind: str, df: DataFrame, key: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col("bias"))


def _with_global(parts: list[DataFrame], mu: float) -> DataFrame:
    spark = parts[0].sparkSession
    out = spark.createDataFrame([("global", 0, mu)], "kind string, id bigint, bias double")
    for part in parts:
        out = out.unionByName(part)
    return out


def baseline_biases(ratings: DataFrame, movie_damping: float = 25.0, user_damping: float = 10.0) -> DataFrame:
    """``kind, id, bias``: damped movie biases, then user biases on what they leave."""
    rows = rated(ratings).select("user_id", "movie_id", "rating")
    mu = _global_mean(rows)
    movie = rows.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mu) / (F.lit(movie_damping) + F.count(F.lit(1)))).alias("bias")
    )
    user = (
        rows.join(movie.withColumnRenamed("bias", "b_i"), "movie_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - mu - F.col("b_i")) / (F.lit(user_damping) + F.count(F.lit(1)))).alias("bias"))
    )
    return _with_global([_rows("movie", movie, "movie_id"), _rows("user", user, "user_id")], mu)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table in the shared scratch folder and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _half_sweep(cells: DataFrame, fixed: DataFrame, current: DataFrame, key: str, other: str, fixed_col: str,
                out_col: str, reg: float, omega: float) -> DataFrame:
    """Exact update of one side's biases with the other side fixed, over-relaxed by ``omega``.

    ``cells`` lie by ``other``, as the fixed biases do after a shuffle of their
    own, so only sums are shuffled.  Also records ``_move``, how far each bias
    moved, for the convergence check.
    """
    solved = (
        cells.join(fixed.select(other, fixed_col).hint("merge"), other)
        .groupBy(key)
        .agg((F.sum(F.col("s") - F.col("n") * F.col(fixed_col)) / (F.lit(reg) + F.sum("n"))).alias("_gs"))
    )
    relaxed = F.lit(1.0 - omega) * F.col(out_col) + F.lit(omega) * F.col("_gs")
    return solved.join(current.select(key, out_col).hint("merge"), key).select(
        key, relaxed.alias(out_col), F.abs(relaxed - F.col(out_col)).alias("_move")
    )


def _largest_move(written: DataFrame) -> float:
    """Largest absolute move recorded in a written sweep vector."""
    return float(written.agg(F.max("_move")).first()[0] or 0.0)


def fit_biases(ratings: DataFrame, reg: float = 10.0, tolerance: float = 1e-8, max_sweeps: int = 500,
               check_every: int = 3) -> DataFrame:
    """``kind, id, bias``: the regularised least-squares biases, fitted jointly.

    Minimises ``sum (r - mu - b_u - b_i)^2 + reg * (sum b_u^2 + sum b_i^2)``.
    The normal equations split into a user block and a movie block, each
    diagonal, so block Gauss-Seidel solves each half exactly per sweep.  The
    two-block structure makes successive over-relaxation applicable: the
    Gauss-Seidel rate ``rho`` is measured over the first sweeps, and from then
    on each update moves ``omega = 2 / (1 + sqrt(1 - rho))`` of the way, which
    roughly halves the number of sweeps.  Sweeps stop when no bias moved by
    more than ``tolerance`` in the last sweep checked (every ``check_every``
    sweeps).
    """
    scratch = scratch_dir(ratings.sparkSession, "bias-fit")
    rows = rated(ratings).select("user_id", "movie_id", "rating")
    mu = _global_mean(rows)
    # Repeated (user, movie) rows act independently; fold them into sums once.
    cells = _written(
        rows.groupBy("user_id", "movie_id").agg(F.sum(F.col("rating") - mu).alias("s"), F.count(F.lit(1)).alias("n")),
        os.path.join(scratch, "cells"),
    )
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(cells.count() / CELLS_PER_TASK))
    by_user, by_movie = (cells.repartition(parts, key).sortWithinPartitions(key).persist() for key in ("user_id", "movie_id"))
    movie = _written(cells.select("movie_id").distinct().withColumn("b_i", F.lit(0.0)), os.path.join(scratch, "movie-0"))
    user = _written(cells.select("user_id").distinct().withColumn("b_u", F.lit(0.0)), os.path.join(scratch, "user-0"))
    omega = 1.0
    changes: list[float] = []
    try:
        for sweep in range(1, max_sweeps + 1):
            # Each side is written before the other reads it, so every plan stays as small as the first.
            user = _written(_half_sweep(by_movie, movie, user, "user_id", "movie_id", "b_i", "b_u", reg, omega),
                            os.path.join(scratch, f"user-{sweep}"))
            movie = _written(_half_sweep(by_user, user, movie, "movie_id", "user_id", "b_u", "b_i", reg, omega),
                             os.path.join(scratch, f"movie-{sweep}"))
            if sweep % check_every:
                continue
            change = max(_largest_move(movie), _largest_move(user))
            if change < tolerance:
                break
            if omega == 1.0:
                # The first steps are transient; the rate is read from the decay
                # between the second and third checks, ``check_every`` sweeps apart.
                changes.append(change)
                if len(changes) == 3 and changes[1] > 0:
                    rate = min(max((changes[2] / changes[1]) ** (1.0 / check_every), 0.0), 0.99)
                    omega = 2.0 / (1.0 + math.sqrt(1.0 - rate))
        else:
            raise RuntimeError(f"the bias fit didn't converge to {tolerance} in {max_sweeps} sweeps")
    finally:
        by_user.unpersist()
        by_movie.unpersist()
    return _with_global(
        [_rows("user", user.select("user_id", F.col("b_u").alias("bias")), "user_id"),
         _rows("movie", movie.select("movie_id", F.col("b_i").alias("bias")), "movie_id")],
        mu,
    )
