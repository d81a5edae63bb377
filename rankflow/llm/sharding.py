"""Contiguous shards of nearly equal size.

All documents are put in one order, by a hash of their text and then by id, so
that copies stand together.  The order is range-partitioned.  Each partition's
total gives the next one its starting byte, and a running sum within the
partition gives every document its own.  The shards are cut where equal shares
of all bytes end.

Where such a cut falls into a group of copies, it moves to the group's nearer
end if the group is small next to a shard (``slack``); a larger group is cut
where the bytes say.

Only DataFrame functions are used.  The driver sees one row for each cut.

A document's size is its text's UTF-8 bytes plus 1, so null and empty texts
count as 1.  Repeated rows each get their own slot.  There may be fewer
documents than shards; some shards are then empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.tables import written
from rankflow.session import checkpoint_root


def _with_starts(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``start`` (bytes before a row) and ``number`` (rows before it) in the given order."""
    checkpoint_root(rows.sparkSession)
    # The checkpoint fixes which rows each partition holds; sampled ranges could differ when computed again.
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ranged = ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = totals.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("bytes", "rows")])
    within = Window.partitionBy("part").orderBy("at")
    return (
        ranged.select("*", F.sum("size").over(within).alias("upto"), F.row_number().over(within).alias("nth"))
        .join(F.broadcast(offsets), "part")
        .select(*rows.columns, (F.col("bytes") + F.col("upto") - F.col("size")).alias("start"),
                (F.col("rows") + F.col("nth") - 1).alias("number"))
    )


def _cuts(placed: DataFrame, shards: int, slack: float) -> list[int]:
    """Starting bytes of the shards after the first."""
    total = placed.agg(F.max(F.col("start") + F.col("size"))).first()[0] or 0
    targets = [total * k // shards for k in range(1, shards)]
    share = (F.col("start") * shards / F.lit(max(total, 1))).cast("long")
    end_share = ((F.col("start") + F.col("size")) * shards / F.lit(max(total, 1))).cast("long")
    # The few groups that hold a cut, one at most for each.
    cut = placed.filter(share != end_share).select("group").distinct()
    groups = placed.join(F.broadcast(cut), "group").groupBy("group").agg(
        F.min("start").alias("a"), F.max(F.col("start") + F.col("size")).alias("b")
    ).collect()
    cuts = []
    for target in targets:
        a, b = next(((g["a"], g["b"]) for g in groups if g["a"] < target < g["b"]), (target, target))
        cuts.append(target if b - a > slack * total / shards else a if target - a <= b - target else b)
    return cuts


def contiguous_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                      slack: float = 0.05) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for each row; slots count from 0 in each shard."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
    )
    placed = written(_with_starts(rows, ["group", "id"]), "sharding")
    shard = sum((F.when(F.col("start") >= cut, 1).otherwise(0) for cut in _cuts(placed, shards, slack)), F.lit(0))
    placed = placed.withColumn("shard", shard)
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
