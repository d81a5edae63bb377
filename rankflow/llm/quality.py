"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (length, case,
symbols, repetition, line shape).  Every class gets a Gaussian whose covariance
is shrunk towards the pooled one and towards its diagonal.  A text's score
comes from the difference of its two log densities; both Cholesky factors are
inverted once, when the model is fitted.

The fit reads all labelled rows, but only sums, one pair of rows, reach the
driver.  Scoring is a map over the texts without a shuffle.

A null text counts as empty, and an empty text gets the vector of zeros, so it
is scored like any other.  Labels other than 0 and 1 are ignored.  If a class
has fewer than two examples, every score is the share of label 1 (1 without
any label).  Repeated documents are scored one by one, equal texts equally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.blocks import find_words, slices

STATISTICS = [
    "log_words", "word_length", "upper", "symbols", "digits", "stops", "repeats",
    "distinct", "lines", "symbol_ends", "bare_symbols", "first_upper",
]

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_STOP = np.isin(_CODES, [ord(c) for c in ".,;:?'\"-()"])
_SYMBOL = ~_LETTER & ~_DIGIT & ~_STOP & (_CODES > 32)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of an Arrow string column."""
    parts = []
    for piece in slices(column):
        data, offsets = piece.data, piece.offsets
        words = find_words(data, offsets)
        docs = len(offsets) - 1
        n_words = np.diff(words.first)
        owner = np.repeat(np.arange(docs), n_words)

        def chars(kind: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
            return np.diff(sums[offsets])

        def of_words(flag: np.ndarray) -> np.ndarray:
            return np.bincount(owner[flag], minlength=docs)

        repeated = np.zeros(len(owner), dtype=bool)
        repeated[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
        keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (words.hash >> np.uint64(24)))
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=docs)
        first, last = data[words.start], data[words.end - 1]
        letters, visible = chars(_LETTER), chars(_CODES > 32)
        newline = chars(_CODES == 10)
        # Shares are drawn towards 0 in very short texts, where one character would decide.
        w, v = n_words + 5, visible + 25
        parts.append(np.column_stack([
            np.log1p(n_words),
            np.log1p(visible / np.maximum(n_words, 1)),
            np.sqrt(chars(_UPPER) / (letters + 25)),
            np.sqrt(chars(_SYMBOL) / v),
            np.sqrt(chars(_DIGIT) / v),
            np.sqrt(chars(_STOP) / v),
            np.sqrt(of_words(repeated) / w),
            np.log1p(distinct) / np.log1p(np.maximum(n_words, 1)),
            np.sqrt(newline / w),
            np.sqrt(of_words(_SYMBOL[last]) / w),
            np.sqrt(of_words(_SYMBOL[first]) / w),
            np.sqrt(of_words(_UPPER[first]) / w),
        ]) * (n_words > 0)[:, None])
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


@dataclass
class Discriminant:
    """Fitted class means, inverse Cholesky factors and log weights (index: label)."""

    share: float
    mean: np.ndarray | None = None
    whiten: np.ndarray | None = None
    log_weight: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is where both classes are equally likely."""
        if self.mean is None:
            return np.full(len(x), self.share)
        log_density = [
            self.log_weight[k] - 0.5 * np.square((x - self.mean[k]) @ self.whiten[k].T).sum(axis=1) for k in (0, 1)
        ]
        # Per statistic, so that far-off texts still differ in their scores.
        margin = (log_density[1] - log_density[0]) / x.shape[1]
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and an array ``statistics`` for each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "statistics"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_col)


def fit(examples: DataFrame, label_col: str = "label", pooled: float = 0.1, diagonal: float = 0.05) -> Discriminant:
    """Fit on rows of ``statistics`` and a label.

    ``pooled`` and ``diagonal`` are the weights of the pooled covariance and of
    its diagonal in each class's covariance.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = examples.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(a) for a in x]).alias("total"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"),
    ).collect()
    found = {r["label"]: r for r in sums}
    count = np.array([found[k]["n"] if k in found else 0 for k in (0, 1)])
    share = float(count[1] / count.sum()) if count.sum() else 1.0
    if count.min() < 2:
        return Discriminant(share)
    mean = np.array([found[k]["total"] for k in (0, 1)]) / count[:, None]
    cov = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), s in zip(pairs, found[k]["products"]):
            cov[k, i, j] = cov[k, j, i] = s / count[k] - mean[k, i] * mean[k, j]
    shared = np.tensordot(count / count.sum(), cov, axes=1)
    spread = np.diag(np.diag(shared) + 1e-6)
    whiten, log_weight = [], []
    for k in (0, 1):
        factor = np.linalg.cholesky((1 - pooled - diagonal) * cov[k] + pooled * shared + diagonal * spread + 1e-9 * np.eye(d))
        whiten.append(np.linalg.inv(factor))
        log_weight.append(np.log(count[k] / count.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(share, mean, np.array(whiten), np.array(log_weight))


def score(rows: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score`` to rows that have ``statistics``, in place of these."""
    kept = [c for c in rows.columns if c not in ("statistics", "score")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.score(x))], [*kept, "score"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select("statistics", *kept).mapInArrow(read, f"{schema}, score double")


def keep_good(docs: DataFrame, model: Discriminant, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``, unchanged."""
    at = docs.columns.index(text_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(statistics(batch.column(at))) >= threshold))

    return docs.mapInArrow(read, docs.schema)
