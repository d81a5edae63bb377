"""Compression of vectors to one small code for each of their parts, exactly repeatable.

Components become whole numbers.  A vector is cut into equal parts, and each
part is replaced by the number of its nearest entry in a codebook of that part
position.  Codebooks start from the first vectors and are refined by a fixed
number of rounds: assign all parts, then move each entry to its parts' mean.

Distances are compared after an integer Walsh-Hadamard transform of the parts
and entries, padded with zeros to a power of two.  It keeps squared distances
but for a constant factor, and gathers most of a difference in the first
coefficients.  These are added up in order of sequency, and an entry leaves as
soon as its sum exceeds the whole distance to a likely one.  No step uses
floating point, so the result doesn't depend on how the rows are partitioned.

Vectors that are null or hold null or non-finite components are left out.
Shorter vectors count as padded with zeros.  Repeated rows are coded alike and
count as often as they occur; rows without an id come last among the first
vectors.  Components are limited to about 2^30 / (scale * part length), so that
every sum fits 64 bits; larger ones raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.tables import written

ROWS = 20_000  # vectors compared at once
LARGEST = 1 << 30


def walsh(x: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard transform of the last axis (a power of two), in order of sequency."""
    width = x.shape[-1]
    signs, step = np.ones((1, 1), dtype=np.int64), 1
    while step < width:
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2)
        x = x.reshape(*x.shape[:-3], width)
        signs = np.block([[signs, signs], [signs, -signs]])
        step *= 2
    changes = (np.diff(signs, axis=1) != 0).sum(axis=1)
    return x[..., np.argsort(changes)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equally near ones) and the squared distance.

    Both hold transformed whole numbers; distances come out times the width.
    """
    first = (parts[:, None, 0] - entries[None, :, 0]) ** 2
    likely = first.argmin(axis=1)
    bound = ((parts - entries[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= bound[:, None])
    total = first[row, entry]
    done, width = 1, parts.shape[1]
    while done < width:
        to = min(2 * done, width)
        total = total + ((parts[row, done:to] - entries[entry, done:to]) ** 2).sum(axis=1)
        stays = total <= bound[row]
        row, entry, total = row[stays], entry[stays], total[stays]
        done = to
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(total, begins) if len(begins) else total
    best = np.flatnonzero(total == least[row])
    best = best[np.diff(row[best], prepend=-1) != 0]
    return entry[best], total[best]


class Codebooks:
    """Codebooks of all part positions: whole numbers of shape (parts, entries, width)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        parts, _, self.width = entries.shape
        self.padded = 1 << max(0, self.width - 1).bit_length()
        self.transformed = walsh(self._pad(entries))
        self.dimension = parts * self.width

    def _pad(self, x: np.ndarray) -> np.ndarray:
        return np.pad(x, [(0, 0)] * (x.ndim - 1) + [(0, self.padded - self.width)])

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``codes, error``: the nearest entries of each vector's parts, and their summed squared distance."""
        parts = walsh(self._pad(vectors.reshape(len(vectors), -1, self.width)))
        codes = np.empty(parts.shape[:2], dtype=np.int64)
        error = np.zeros(len(vectors), dtype=np.int64)
        for k, entries in enumerate(self.transformed):
            codes[:, k], distance = nearest(parts[:, k], entries)
            error += distance // self.padded
        return codes, error

    def restore(self, code: str) -> np.ndarray:
        """The whole numbers that a code stands for."""
        return np.concatenate([part[k] for part, k in zip(self.entries, bytes.fromhex(code))])


def whole_numbers(vectors: DataFrame, scale: int, columns: list[str], vector_col: str) -> DataFrame:
    """``columns`` and ``numbers, length, largest`` of the vectors that can be coded.

    ``numbers`` holds little-endian 32-bit integers, each component times
    ``scale`` rounded down; ``largest`` is the greatest absolute value.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            size = np.asarray(column.value_lengths().fill_null(0))
            values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become nan
            ends = np.concatenate([[0], np.cumsum(size)])
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            good = (bad[ends[1:]] == bad[ends[:-1]]) & np.asarray(column.is_valid())
            values = np.floor(np.clip(np.nan_to_num(values), -LARGEST, LARGEST) * scale)
            values = np.clip(values, -LARGEST, LARGEST).astype("<i4")
            kept = np.flatnonzero(good)
            numbers = [values[ends[k]:ends[k + 1]] for k in kept]
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(kept)) for c in batch.columns[:-1]), pa.array([v.tobytes() for v in numbers], pa.binary()),
                 pa.array(size[kept], pa.int32()), pa.array([int(np.abs(v).max(initial=0)) for v in numbers], pa.int32())],
                [*batch.schema.names[:-1], "numbers", "length", "largest"],
            )

    rows = vectors.select(*[F.col(c).alias(f"c{k}") for k, c in enumerate(columns)], F.col(vector_col).alias("vector"))
    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(read, f"{kinds}numbers binary, length int, largest int")


def _matrices(column: pa.Array, dimension: int) -> Iterator[np.ndarray]:
    """Vectors as rows of whole numbers, padded with zeros."""
    for at in range(0, len(column), ROWS):
        numbers = column.slice(at, ROWS).to_pylist()
        size = np.array([len(v) // 4 for v in numbers])
        rows = np.zeros((len(numbers), dimension), dtype=np.int64)
        rows[np.arange(dimension) < size[:, None]] = np.frombuffer(b"".join(numbers), "<i4")
        yield rows


def _refine(table: DataFrame, books: Codebooks) -> Codebooks:
    """One round: every entry with parts of its own moves to their mean, rounded down."""
    parts, entries, width = books.entries.shape

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)  # the last column counts
        for batch in batches:
            for rows in _matrices(batch.column(0), books.dimension):
                codes, _ = books.assign(rows)
                rows = rows.reshape(len(rows), parts, width)
                for k in range(parts):
                    order = np.argsort(codes[:, k], kind="stable")
                    code = codes[order, k]
                    begins = np.flatnonzero(np.diff(code, prepend=-1))
                    sums[k, code[begins], :width] += np.add.reduceat(rows[order, k], begins)
                    sums[k, code[begins], width] += np.diff(begins, append=len(code))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    totals = table.select("numbers").mapInArrow(read, "place long, total long")
    sums = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    for place, total in totals.groupBy("place").agg(F.sum("total")).collect():  # bounded by the codebooks' size
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., width:]
    return Codebooks(np.where(count > 0, sums[..., :width] // np.maximum(count, 1), books.entries))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, Codebooks | None]:
    """``id_col, *keep, code, error`` of every vector, and the codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the summed
    squared distance between the parts and their entries.  At most 256
    ``entries``.  The codebooks are None if there is no vector.
    """
    columns = [id_col, *keep]
    table = written(whole_numbers(vectors, scale, columns, vector_col), "vector-codes")
    length, largest = table.agg(F.max("length"), F.max("largest")).first()
    books = None
    if length is not None:
        width = max(1, -(-length // parts))
        if largest * (1 << (width - 1).bit_length()) >= LARGEST:
            raise ValueError("the vectors' components are too large to be coded exactly")
        first = table.orderBy(F.asc_nulls_last("c0"), "numbers").limit(entries).select("numbers").toArrow()
        start = np.concatenate(list(_matrices(first.column(0).combine_chunks(), parts * width)))
        books = Codebooks(start.reshape(-1, parts, width).transpose(1, 0, 2))
        for _ in range(rounds):
            books = _refine(table, books)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [books.assign(rows) for rows in _matrices(batch.column(batch.num_columns - 1), books.dimension)]
            codes = [row.tobytes().hex() for codes, _ in found for row in codes.astype(np.uint8)]
            errors = np.concatenate([error for _, error in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(errors)], [*batch.schema.names[:-1], "code", "error"])

    rows = table.drop("length", "largest")
    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(read, f"{kinds}code string, error long").toDF(*columns, "code", "error"), books
