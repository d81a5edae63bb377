"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.tables import written


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each node's neighbours (and itself) linked to the least of them.

    ``edges`` has ``node, neighbour``.  The least neighbour is found by a
    combining aggregation, so that a node with very many edges is no hot spot.
    """
    least = edges.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame, a: str, b: str, purpose: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges``; a component is named by its least node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours, then its smaller ones, to the least of all.  The number of
    rounds grows with the logarithm of the graph's diameter.  Edges between
    equal nodes and edges with a null end are ignored.
    """
    down = written(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("neighbour"))).distinct(),
        purpose,
    )
    before = None
    while True:
        both = down.unionByName(down.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        larger = (
            _towards_least(both).filter("neighbour > node")
            .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        )
        # Every node also keeps a link to its own least neighbour.
        larger = larger.filter("node != neighbour").distinct()
        linked = _towards_least(larger)
        smaller = linked.select("node", F.col("least").alias("neighbour")).unionByName(
            linked.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        )
        down = written(smaller.filter("node != neighbour").distinct(), purpose)
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = down.groupBy("node").agg(F.min("neighbour").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
