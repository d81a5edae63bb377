"""Document fingerprints that stay alike when a text is edited in part.

Byte triplets within a sliding window are hashed into 256 buckets and counted.
The fingerprint says in which quartile of all counts each bucket lies (two
bits), besides the text's length on a logarithmic scale and a check byte.  Two
fingerprints are compared by how far their buckets and lengths lie apart, up to
a bound; the likeness is 1 for equal ones and 0 from the bound on.

A null text counts as empty.  Equal texts have equal fingerprints, and so have
texts too short for a triplet if their length and check byte agree.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
# Distances of the second and third byte of a triplet from its first.
TRIPLETS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
# Unrelated texts differ by about this much.
BOUND = 1.6 * BUCKETS

_TABLES = np.random.default_rng(1).integers(0, 256, (len(TRIPLETS), 3, 256), dtype=np.uint8)


def fingerprint(text: bytes) -> bytes:
    """Length byte, check byte and 64 bytes with each bucket's quartile."""
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data), 1 << 20):
        part = data[at:at + (1 << 20) + 4]
        for (b, c), (x, y, z) in zip(TRIPLETS, _TABLES):
            n = min(1 << 20, len(part) - c)
            if n > 0:
                counts += np.bincount(x[part[:n]] ^ y[part[b:b + n]] ^ z[part[c:c + n]], minlength=BUCKETS)
    ranked = np.sort(counts)
    quartile = sum((counts > ranked[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    packed = quartile[0::4] | quartile[1::4] << 2 | quartile[2::4] << 4 | quartile[3::4] << 6
    length = min(255, round(8 * math.log2(len(data) + 1)))
    return bytes([length, zlib.crc32(text) & 255]) + packed.astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """From 0 (unrelated) to 1 (equal fingerprints)."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(f, dtype=np.uint8)[2:] for f in (a, b))
    apart = sum(np.abs((x >> s & 3).astype(int) - (y >> s & 3)) for s in (0, 2, 4, 6)).sum()
    lengths = max(0, abs(a[0] - b[0]) - 8)  # a factor of two in length is free
    return max(0.0, 1 - (1 + apart + lengths) / BOUND)


def _with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows dealt out so that each stands before the next lower id within its ``run``.

    Runs are ranges of ids.  The first row of a run is also a ``guest`` at the
    end of the run before it, and the very first at the end of the last.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    ids = rows.select("doc", F.col("doc").cast("double").alias("_id"))
    runs = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inner = sorted(set(ids.approxQuantile("_id", [k / runs for k in range(1, runs)], 0.1 / runs))) or [0.0]
    into = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="_id", outputCol="run", handleInvalid="keep")
    first = {r["run"]: r["doc"] for r in into.transform(ids).groupBy("run").agg(F.max("doc").alias("doc")).collect()}
    order = sorted((k for k in first if first[k] is not None), reverse=True)
    guests = docs.sparkSession.createDataFrame(
        [(first[after], run) for run, after in zip(order, order[1:] + order[:1])], "guest_doc long, guest_run double"
    )
    own = into.transform(rows.withColumn("_id", F.col("doc").cast("double")))
    # One row for each run, so the broadcast doesn't grow with the table.
    placed = own.join(F.broadcast(guests), F.col("doc") == F.col("guest_doc"), "left")
    places = F.array_compact(F.array(
        F.struct("run", F.lit(False).alias("guest")),
        F.when(F.col("guest_run").isNotNull(), F.struct(F.col("guest_run").alias("run"), F.lit(True).alias("guest"))),
    ))
    return (
        placed.select("doc", "text", F.explode(places).alias("at"))
        .select("doc", "text", F.col("at.run").alias("run"), F.col("at.guest").alias("guest"))
        .repartition("run").sortWithinPartitions("run", "guest", F.desc("doc"), "text")
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy's second half comes from the start of the next document in
    descending order of ids; after the last comes the first.  Rows without an
    id are followed by one another, the last of them by itself.

    Returns ``id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """

    def row(doc: int | None, text: str, own: bytes, after: str, following: bytes) -> tuple:
        half = len(text) // 2
        edited = (text[:len(text) - half] + after[:half]).encode()
        changed = fingerprint(edited)
        return (doc, len(text), hashlib.sha256(edited).hexdigest(), own.hex(), changed.hex(),
                likeness(own, changed), likeness(own, following))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        held = None  # the last row, until the one after it is known
        for batch in batches:
            out = []
            for doc, text, run, guest in zip(*(batch.column(k) for k in range(4))):
                doc, text, run, guest = doc.as_py(), text.as_py() or "", run.as_py(), guest.as_py()
                if guest and (held is None or held[3] != run):
                    continue  # a repeated guest
                own = fingerprint(text.encode())
                if held:
                    alone = held[3] != run
                    out.append(row(*held[:3], held[1] if alone else text, held[2] if alone else own))
                held = None if guest else (doc, text, own, run)
            yield packed(out)
        if held:
            yield packed([row(*held[:3], held[1], held[2])])

    return _with_next(docs, id_col, text_col).select("doc", "text", "run", "guest").mapInArrow(
        read, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double"
    )
