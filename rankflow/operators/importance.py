"""How much travel leads to each locality, moves from important localities counting more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.session import checkpoint_root

STEPS = 5  # steps between two looks at how much still changes
TOLERANCE = 1e-5


def locality_importance(moves: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE) -> DataFrame:
    """``country, locality, importance`` of every locality in the result of ``locality_moves``.

    Importance is that of a walker who follows a move with chance ``damping``,
    each as likely as it is frequent, and goes to a random locality otherwise
    or where no move leads on.  The mean importance is 1.

    Random arrivals are spread evenly, so those from dead ends only scale the
    result: the walk is solved without them and scaled in the end.  Steps go on
    until all importances together are off by less than ``tolerance``.
    """
    checkpoint_root(moves.sparkSession)
    origin, to = (F.struct(F.col(f"{end}_country").alias("country"), F.col(f"{end}_locality").alias("locality"))
                  for end in ("from", "to"))
    links = moves.select(origin.alias("origin"), to.alias("place"), "moves")
    out = links.groupBy("origin").agg(F.sum("moves").alias("all"))
    links = links.join(out, "origin").select("origin", "place", (damping * F.col("moves") / F.col("all")).alias("share")).checkpoint()
    places = links.select(F.explode(F.array("origin", "place")).alias("place")).distinct().checkpoint()
    values = places.withColumn("value", F.lit(1.0))
    left = None
    while left is None or left > tolerance:
        for _ in range(STEPS):
            before = values
            arriving = before.withColumnRenamed("place", "origin").join(links, "origin").groupBy("place").agg(
                F.sum(F.col("value") * F.col("share")).alias("arrives"))
            values = places.join(arriving, "place", "left").select(
                "place", (1 - damping + F.coalesce("arrives", F.lit(0.0))).alias("value"))
        values = values.join(before.withColumnRenamed("value", "before"), "place").checkpoint()
        change = values.agg(F.sum(F.abs(F.col("value") - F.col("before")))).first()[0] or 0.0
        left = change * damping / (1 - damping)
        values = values.drop("before")
    mean = values.agg(F.avg("value")).scalar()
    return values.select("place.*", (F.col("value") / mean).alias("importance"))
