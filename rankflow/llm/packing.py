"""Packing tokenised documents into training sequences by best-fit decreasing.

Pieces are taken from the longest to the shortest, and each goes to the open
sequence with the least room that still holds it.  A segment tree over the
remaining capacities finds that sequence.

Pieces of equal length are interchangeable, and so are sequences with equal
room.  It is therefore enough to pack the *counts* of each length: at most one
row for each length up to the capacity, whatever the size of the corpus.  This
gives the same number of sequences as packing the pieces one by one on a single
machine.  Each step of that plan places a run of equal pieces in a run of equal
sequences.  A piece finds its place by its number among the pieces of its
length, which is counted in parallel.

A null or empty text is one piece that holds only the separator.  Repeated
documents are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.tokens import encoder

SEPARATOR = 0


class RoomTree:
    """A segment tree over capacities 0 to ``top`` that tells which are in use."""

    def __init__(self, top: int):
        self.leaves = 1 << top.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        k = room + self.leaves
        self.used[k] = used
        while k > 1:
            k //= 2
            self.used[k] = self.used[2 * k] or self.used[2 * k + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest capacity in use that is at least ``least``."""
        k = least + self.leaves
        while not self.used[k]:
            while k % 2:
                k //= 2
            if k == 0:
                return None
            k += 1
        while k < self.leaves:
            k = 2 * k if self.used[2 * k] else 2 * k + 1
        return k - self.leaves


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces of each length.

    Rows are ``length, number, each, sequence, offset``: from piece ``number``
    of that length on, ``each`` go to one sequence and then to the next, from
    ``sequence`` on, the first of them at ``offset``.
    """
    tree = RoomTree(capacity)
    open_: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences (first, count)
    made, steps = 0, []

    def put(room: int, first: int, count: int) -> None:
        if count and room:
            if not open_.get(room):
                open_[room] = []
                tree.mark(room, True)
            open_[room].append((first, count))

    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, made, -(-left // (capacity // length))
                made += count
            else:
                first, count = open_[room].pop()
                if not open_[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(count, left // each)
            some = left - full * each if full < count else 0
            steps.append((length, number, each, first, capacity - room))
            put(room - each * length, first, full)
            if some:
                put(room - some * length, first + full, 1)
            put(room, first + full + bool(some), count - full - bool(some))
            number += full * each + some
            left -= full * each + some
    return np.array(sorted(steps), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, ids`` of each document's pieces.

    ``ids`` holds little-endian unsigned 32-bit token ids, the document's last
    one being the separator.  Only a document longer than ``capacity`` is cut;
    its first piece may be shorter, the others are full.  ``vocabulary`` is the
    path of a byte-level BPE vocabulary file that every executor can open.
    """
    end = np.array([SEPARATOR], dtype="<u4").tobytes()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            for at in range(0, len(batch), 500):  # ids take several times the memory of their text
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(batch.column(1).slice(at, 500)):
                    tokens = encode(text.as_py() or "") + end
                    n = len(tokens) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append(at + row)
                        pieces.append(piece)
                        starts.append(a)
                        ids.append(tokens[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["id", "piece", "start", "ids"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, piece int, start long, ids binary").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a length from 1 to ``capacity``.

    ``pieces`` is read twice and must give the same rows each time, as a
    written table does.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = pieces.select(*keys).withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    counts = numbered.groupBy(F.col(length_col).alias("_length"), F.col("_part").alias("_of")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    steps = plan({r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_n")).collect()}, capacity)
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_length", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(length_col, "_part").orderBy(*keys))
    numbered = numbered.withColumn("_within", within - 1).join(
        before, (F.col(length_col) == F.col("_length")) & (F.col("_part") == F.col("_of"))
    ).select(F.col(length_col).cast("long").alias("_of_length"), (F.col("_before") + F.col("_within")).alias("_number"), *keys)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = (steps[:, 0] << 48) + steps[:, 1]
        for batch in batches:
            length, number = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            step = steps[np.searchsorted(order, (length << 48) + number, side="right") - 1]
            k = number - step[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(step[:, 3] + k // step[:, 2]),
                 pa.array(step[:, 4] + k % step[:, 2] * length)], [*keys, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in keys)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` from packed pieces that still have their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids")
    )
