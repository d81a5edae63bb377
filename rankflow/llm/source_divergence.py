"""How the words of each source differ from those of other sources in the same language.

Terms are counted by sorting pointers.  Every word of a slice of texts has a
pointer to its first byte.  The pointers are sorted by the words they point
at, eight bytes at a time: a sort splits the pointers into runs of equal
bytes, and only runs whose words go on are sorted by their next eight.  In the
end each run holds all occurrences of one term, so its pointers tell in how
many documents the term stands and how often in each source.  No word becomes
a Python object on the way.

A language keeps the terms of at least ``min_docs`` of its documents.  The
rate of a term in a source is its smoothed share of the source's kept words,
in billionths, and all arithmetic is in whole numbers.  Two sources differ by
the sum of their rates' differences over all kept terms.

Null texts, languages and sources count as empty strings.  Repeated documents
count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.ranking import top_per_group
from rankflow.llm.blocks import LOWER, slices, word_spans
from rankflow.llm.tables import written

SLICE_BYTES = 4 << 20
STEP = 8  # bytes that one sort compares
SMOOTHING = 5
SCALE = 1_000_000_000
CELLS = 1 << 21  # largest matrix of terms by sources

NO_LETTER = np.zeros(256, dtype=bool)
NO_LETTER[:128] = ~np.char.isalpha(np.array([chr(k) for k in range(128)]))

_FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (STEP - k)) for k in range(STEP)] + [(1 << 64) - 1], dtype=np.uint64)


def equal_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers sorted by the words they point at, and where each run of equal words begins.

    Returned are positions in ``start``.  Words hold no zero bytes.
    """
    padded = np.concatenate([data, np.zeros(STEP, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    order = np.arange(len(start))
    new = np.zeros(len(start), dtype=bool)  # where a run begins
    new[:1] = True
    open_ = order.copy()  # places in the order whose runs may still split
    depth = 0
    while len(open_):
        words = order[open_]
        left = end[words] - start[words] - depth
        key = eight[np.minimum(start[words] + depth, len(data))].astype(np.uint64)
        key &= _FIRST_BYTES[np.clip(left, 0, STEP)]
        run = np.cumsum(new[open_])
        by = np.lexsort((key, run)) if depth else np.argsort(key)
        order[open_] = words[by]
        key, run, left = key[by], run[by], left[by]
        split = np.ones(len(open_), dtype=bool)
        split[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        new[open_] |= split
        begins = np.flatnonzero(split)
        size = np.diff(begins, append=len(split))
        # Equal bytes without a zero among them: the words may go on.
        goes_on = (size > 1) & (np.maximum.reduceat(left, begins) > STEP)
        open_ = open_[np.repeat(goes_on, size)]
        depth += STEP
    return order, np.flatnonzero(new)


def count_terms(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in a source, and documents that hold it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
            both = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            for row, data, offsets in slices(batch.column(2), SLICE_BYTES):
                data = LOWER[data]
                start, end = word_spans(data, offsets, NO_LETTER)
                if not len(start):
                    continue
                order, begins = equal_runs(data, start, end)
                own = both[row:row + len(offsets) - 1]
                by_group = np.argsort(own, kind="stable")  # documents of one source stand together
                place = np.empty_like(by_group)
                place[by_group] = np.arange(len(own))
                doc = np.searchsorted(offsets, start, side="right") - 1
                run = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(order)))
                meets = np.sort(run * len(own) + place[doc[order]])
                first = np.flatnonzero(np.diff(meets, prepend=-1))  # of each term in each document
                term, group = meets[first] // len(own), own[by_group][meets[first] % len(own)]
                cut = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
                n = np.diff(first[cut], append=len(meets))
                word = order[begins]
                size = end[word] - start[word]
                to = np.concatenate([[0], np.cumsum(size)])
                letters = data[np.repeat(start[word] - to[:-1], size) + np.arange(to[-1])]
                terms = pa.LargeStringArray.from_buffers(len(word), pa.py_buffer(to), pa.py_buffer(letters))
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(group[cut] // len(source.dictionary))),
                     source.dictionary.take(pa.array(group[cut] % len(source.dictionary))),
                     terms.take(pa.array(term[cut])).cast(pa.string()), pa.array(n),
                     pa.array(np.diff(cut, append=len(first)))], ["lang", "source", "term", "n", "docs"],
                )

    rows = docs.select(*_groups(lang_col, source_col), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(read, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _groups(lang_col: str, source_col: str) -> list[Column]:
    return [F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.coalesce(F.col(source_col), F.lit("")).alias("source")]


def _rate(n: str, total: str) -> Column:
    """Smoothed share of ``n`` in ``total`` with ``terms`` terms, in billionths; 0 where there are none."""
    return F.expr(
        f"if({total} + {SMOOTHING} * terms = 0, 0L, 1L + (cast({n} + {SMOOTHING} as decimal(20, 0)) * {SCALE}BD)"
        f" div cast({total} + {SMOOTHING} * terms as decimal(20, 0)))"
    )


def _differences(rates: pa.Table) -> pa.Table:
    """Summed differences between all sources over a block of terms.

    Rows without a term give a source's rate for the terms that it lacks.
    """
    number, term, rate = (rates.column(k).combine_chunks() for k in ("number", "term", "rate"))
    lacks = term.is_null().to_numpy(zero_copy_only=False)
    number, rate = number.to_numpy(), rate.to_numpy()
    sources = int(lacks.sum())
    without = np.empty(sources, dtype=np.int64)
    without[number[lacks]] = rate[lacks]
    term = term.dictionary_encode()
    row = term.indices.to_numpy(zero_copy_only=False)[~lacks].astype(np.int64)
    number, rate = number[~lacks], rate[~lacks]
    order = np.argsort(row, kind="stable")
    row, number, rate = row[order], number[order], rate[order]
    total = np.zeros((sources, sources), dtype=np.int64)
    step = max(1, CELLS // sources)
    for first in range(0, len(term.dictionary), step):
        a, b = np.searchsorted(row, [first, first + step])
        cells = np.tile(without, (min(step, len(term.dictionary) - first), 1))
        cells[row[a:b] - first, number[a:b]] = rate[a:b]
        for k in range(sources):
            total[k] += np.abs(cells - cells[:, k:k + 1]).sum(axis=0)
    a, b = np.nonzero(~np.eye(sources, dtype=bool))
    lang = pa.array([rates.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": a.astype(np.int32), "b": b.astype(np.int32), "value": total[a, b]})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of a language.

    Part ``pair`` ranks all other sources by how much they differ, part
    ``term`` the ``top`` terms that the source uses more than the whole
    language does.  Equal values are ranked by item.
    """
    every = Window.partitionBy("lang", "term")
    kept = count_terms(docs, lang_col, source_col, text_col).withColumn("in_docs", F.sum("docs").over(every))
    kept = kept.withColumn("in_lang", F.sum("n").over(every)).filter(F.col("in_docs") >= min_docs)
    kept = written(kept.select("lang", "source", "term", "n", "in_lang"), "source-terms")

    in_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    in_lang = kept.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    own = Window.partitionBy("lang")
    groups = (
        docs.select(*_groups(lang_col, source_col)).distinct()
        .join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left")
        .fillna(0, ["source_total", "terms", "lang_total"])
        .withColumn("number", F.row_number().over(own.orderBy("source")) - 1)
        .withColumn("blocks", F.expr(f"1 + (terms * count(1) over (partition by lang)) div {CELLS}"))
    )
    groups = written(groups, "source-totals")
    rated = kept.join(groups, ["lang", "source"]).withColumn("rate", _rate("n", "source_total"))

    lacking = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "number",
                            F.lit(None).cast("string").alias("term"), _rate("0", "source_total").alias("rate"))
    cells = rated.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "number", "term", "rate")
    pairs = (
        cells.unionByName(lacking).groupBy("lang", "block")
        .applyInArrow(_differences, "lang string, a int, b int, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
        .join(groups.select("lang", F.col("number").alias("a"), "source"), ["lang", "a"])
        .join(groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"])
    )
    by_value = [F.desc("value"), F.asc("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))
    above = rated.withColumn("value", F.col("rate") - _rate("in_lang", "lang_total")).filter("value > 0")
    above = top_per_group(above.withColumnRenamed("term", "item"), ["lang", "source"], by_value, top)

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return part(ranked, "pair").unionByName(part(above, "term"))
