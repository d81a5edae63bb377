"""Passages that repeat across documents, with small edits, by chaining shared seeds.

1. **Seeds.**  Of the runs of ``SEED`` words in a document, those whose hash is
   the least among ``SPACING`` neighbours are kept.  Two documents that share
   ``SEED + SPACING - 1`` words in a row share a seed there.
2. **Matches.**  Each occurrence of a seed is matched with its first one (least
   document id, then position) only, so that a passage in n documents gives n
   matches for each of its seeds, and never all pairs.  Parts of a passage may
   stand in other, earlier documents, which then take its seeds.  So runs of
   two, four and six neighbouring seeds that recur are matched too, each with
   its own first occurrence: documents that share the longer run still meet.
   A run of six is about as long as the shortest passage of interest.
3. **Chains.**  Matches between two documents are chained in the order that
   holds on both sides, for the best total of matches less the cost of gaps.  A
   gap costs as much as it shifts the diagonal; gaps on one diagonal are free.
   Fenwick trees over the diagonals find each match's best predecessor.  A
   single match is a chain as well.
4. **Alignment.**  The words around each chain are aligned outwards from its
   seeds, across edits of up to ``EDIT`` words, which gives the passages' ends
   and their edits.  The aligned length alone decides.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  Null and empty texts have no passages, and repetition within a document
doesn't count.  Rows that repeat an id count as one
document, whose passages come from any of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.blocks import LOWER, find_words, groups, shingle_hashes, slices
from rankflow.llm.tables import written

SEED = 8
SPACING = 16
RUNS = (2, 4, 6)
EDIT = 8
MARGIN = 64
CHAINS_AT_ONCE = 1000

# Order in which edits of x and y words are tried: the shortest first.
_RANK = np.array([[2 * (EDIT + 1) * max(x, y) + (x - y if x >= y else 2 * y - x) for y in range(EDIT + 1)]
                  for x in range(EDIT + 1)])


def _slide(values: np.ndarray, size: int, best: np.ufunc, outside: np.uint64) -> np.ndarray:
    """Best of each value and the ``size - 1`` after it."""
    padded = np.concatenate((values, np.full(size - 1, outside)))
    out = values.copy()
    for k in range(1, size):
        best(out, padded[k:k + len(values)], out=out)
    return out


def seeds_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of the seeds in the texts of a slice."""
    hashes = shingle_hashes(words, SEED)
    most = np.uint64(2**64 - 1)
    for cut in range(1, SEED):  # runs across two texts
        at = first[1:-1] - cut
        hashes[at[(at >= 0) & (at < len(hashes))]] = most
    least = _slide(hashes, SPACING, np.minimum, most)
    kept = _slide(least[::-1], SPACING, np.maximum, np.uint64(0))[::-1] == hashes
    at = np.flatnonzero(kept & (hashes != most))
    # Words said over and over in turn give the same seed again and again; its first stands for all.
    new = np.ones(len(at), dtype=bool)
    new[1:] = (hashes[at[1:]] != hashes[at[:-1]]) | (np.diff(at) > SPACING)
    at = at[new]
    return hashes[at], at


class _Highest:
    """A Fenwick tree of the highest ``(value, match)`` up to each place."""

    def __init__(self, size: int):
        self.best = [(-np.inf, -1)] * (size + 1)

    def add(self, place: int, value: tuple[float, int]) -> None:
        k = place + 1
        while k < len(self.best):
            if value > self.best[k]:
                self.best[k] = value
            k += k & -k

    def up_to(self, place: int) -> tuple[float, int]:
        k, found = place + 1, self.best[0]
        while k:
            found = max(found, self.best[k])
            k &= k - 1
        return found


def predecessors(at: list[int], source_at: list[int]) -> tuple[list[float], list[int]]:
    """Score of the best chain that ends in each match, and the match before it there (or -1).

    Matches come sorted.  A match counts 1, and a shift of ``MARGIN`` words
    between two matches costs as much.
    """
    diagonals = [a - b for a, b in zip(at, source_at)]
    places = {d: k for k, d in enumerate(sorted(set(diagonals)))}
    below, above = _Highest(len(places)), _Highest(len(places))  # by diagonal, from either side
    scores, before = [], []
    for k, (b, diagonal) in enumerate(zip(source_at, diagonals)):
        place, shift = places[diagonal], diagonal / MARGIN
        low, high = below.up_to(place), above.up_to(len(places) - 1 - place)
        best = max((low[0] - shift, low[1]), (high[0] + shift, high[1]))
        if best[0] > 0 and source_at[best[1]] > b:
            # The sources' order is the other way round: look at the matches near by, of which there are few.
            near = range(bisect_left(at, at[k] - 2 * MARGIN), k)
            best = max(((scores[j] - abs(diagonal - diagonals[j]) / MARGIN, j) for j in near if source_at[j] <= b), default=(0, -1))
        scores.append(1 + max(0, best[0]))
        before.append(best[1] if best[0] > 0 else -1)
        below.add(place, (scores[k] + shift, k))
        above.add(len(places) - 1 - place, (scores[k] - shift, k))
    return scores, before


def chains(at: np.ndarray, source_at: np.ndarray) -> list[list[tuple[int, int]]]:
    """Matches ``(at, source_at)`` in chains, each match in one; they come sorted.

    The best chain is taken first, then the best of what is left.  A chain ends
    where the next match is too far for one excerpt: over two margins further
    on, or over one off the diagonal.
    """
    matches = sorted(set(zip(at.tolist(), source_at.tolist())))
    if len(matches) == 1:
        return [matches]
    scores, before = predecessors(*map(list, zip(*matches)))
    found, free = [], [True] * len(matches)
    for k in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain: list[tuple[int, int]] = []
        while k >= 0 and free[k]:
            free[k] = False
            a, b = matches[k]
            if chain:
                after, source_after = chain[-1][0] - a, chain[-1][1] - b
                if after > 2 * MARGIN or abs(after - source_after) > MARGIN:
                    found.append(chain[::-1])
                    chain = []
            chain.append((a, b))
            k = before[k]
        if chain:
            found.append(chain[::-1])
    return found


def align(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Words of ``a`` and ``b`` used from their starts on, and edits, until they no longer agree."""
    i = j = edits = 0
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = a[i:i + n] != b[j:j + n]
        same = int(np.argmax(differ)) if differ.any() else n
        i, j = i + same, j + same
        # The shortest edit after which three words agree again.
        equal = a[i:i + EDIT + 3, None] == b[None, j:j + EDIT + 3]
        x, y = np.nonzero(equal[:-2, :-2] & equal[1:-1, 1:-1] & equal[2:, 2:])
        if not len(x):
            return i, j, edits
        k = np.argmin(_RANK[x, y])
        i, j, edits = i + int(x[k]), j + int(y[k]), edits + int(max(x[k], y[k]))


def common_passages(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """``(start, end, start in b, end in b, edits)`` of the passages around each seed."""
    found: list[tuple[int, int, int, int, int]] = []
    for i, j in seeds:
        if any(f[0] <= i < f[1] and f[2] <= j < f[3] for f in found):
            continue
        after, source_after, edits = align(a[i:], b[j:])
        before, source_before, more = align(a[:i][::-1], b[:j][::-1])
        new = (i - before, i + after, j - source_before, j + source_after, edits + more)
        found = [f for f in found if not (new[0] <= f[0] and f[1] <= new[1] and new[2] <= f[2] and f[3] <= new[3])]
        found.append(new)
    return found


def _seeds(texts: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(1)):
                words = find_words(LOWER[piece.data], piece.offsets)
                seeds, at = seeds_of(words.hash, words.first)
                text = np.searchsorted(words.first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), batch.column(0).take(pa.array(piece.row + text)),
                     pa.array((at - words.first[text]).astype(np.int32))], ["seed", "doc", "at"],
                )

    return texts.mapInArrow(read, "seed long, doc long, at int")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "source", "at", "source_at", "end", "source_end", "seeds", "source_seeds"]
    types = [pa.int64()] * 6 + [pa.list_(pa.int32())] * 2
    rows = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), types)], names)

    for table in groups(batches, "pair"):
        doc, source = table.column("doc")[0].as_py(), table.column("source")[0].as_py()
        for chain in chains(table.column("at").to_numpy(), table.column("source_at").to_numpy()):
            (a, b), (end, source_end) = chain[0], chain[-1]
            rows.append((doc, source, a, b, end + SEED, source_end + SEED,
                         [x - a for x, _ in chain], [y - b for _, y in chain]))
        if len(rows) > 10_000:
            yield batch()
            rows = []
    if rows:
        yield batch()


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each chain's side, as 32-bit hashes, and where its first seed stands among them."""
    for batch in batches:
        for piece in slices(batch.column("text")):
            words = find_words(LOWER[piece.data], piece.offsets)
            chain, excerpt, lead = [], [], []
            for k in range(len(piece.offsets) - 1):
                own = words.hash[words.first[k]:words.first[k + 1]].astype("<u4")
                for side in batch.column("sides")[piece.row + k].as_py():
                    low = max(0, side["at"] - MARGIN)
                    chain.append(side["chain"])
                    excerpt.append(own[low:side["end"] + MARGIN].tobytes())
                    lead.append(side["at"] - low)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chain, pa.int64()), pa.array(excerpt, pa.binary()), pa.array(lead, pa.int64())], ["chain", "words", "lead"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 40) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has as well.

    Returns ``doc_id, first_word, last_word``, the same for the ``source``
    document, and ``edits``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    seeds = written(_seeds(texts), "passages")

    def with_first(rows: DataFrame, key: str) -> DataFrame:
        """``rows`` whose key stands in several documents, with its first occurrence."""
        first = rows.groupBy(key).agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last"))
        return rows.join(first.filter("last > first.doc").select(key, "first"), key)

    shared = written(with_first(seeds, "seed"), "passages")
    in_order = Window.partitionBy("doc").orderBy("at", "seed")
    runs = shared.select("doc", "at", F.col("first.doc").alias("met"), *[
        F.when(F.lead("seed", n - 1).over(in_order).isNotNull(),
               F.xxhash64(*[F.lead("seed", k).over(in_order) for k in range(n)])).alias(f"run{n}") for n in RUNS
    ]).select("doc", "at", "met", F.explode(F.array(*[f"run{n}" for n in RUNS])).alias("run")).filter("run IS NOT NULL")
    longer = with_first(runs, "run").filter("first.doc != met")
    matches = shared.select("doc", "at", "first").unionByName(longer.select("doc", "at", "first")).filter(
        "doc != first.doc"
    ).select(
        F.xxhash64("doc", "first.doc").alias("pair"), "doc", F.col("first.doc").alias("source"),
        F.col("at").cast("long"), F.col("first.at").cast("long").alias("source_at"),
    ).repartition("pair").sortWithinPartitions("pair", "at", "source_at")
    schema = ("doc long, source long, at long, source_at long, end long, source_end long, "
              "seeds array<int>, source_seeds array<int>")
    chained = written(
        matches.mapInArrow(_chained, schema).withColumn("chain", F.xxhash64("doc", "source", "at", "source_at")), "passages",
    )

    def excerpts(doc: str, at: str, end: str) -> DataFrame:
        sides = chained.select("chain", F.col(doc).alias("doc"), F.col(at).alias("at"), F.col(end).alias("end"))
        parts = sides.groupBy("doc").agg(F.ceil(F.count(F.lit(1)) / CHAINS_AT_ONCE).alias("parts"))
        gathered = sides.join(parts, "doc").groupBy("doc", F.pmod("chain", "parts").alias("part")).agg(
            F.collect_list(F.struct("chain", "at", "end")).alias("sides"))  # about CHAINS_AT_ONCE for one reading of a text
        return gathered.hint("merge").join(texts, "doc").select("text", "sides").mapInArrow(
            _excerpts, "chain long, words binary, lead long")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "first_word", "last_word", "source_id", "source_first_word", "source_last_word", "edits"]
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                a, b = np.frombuffer(r["words"], "<u4"), np.frombuffer(r["source_words"], "<u4")
                i, j = r["lead"], r["source_lead"]
                seeds = [(i + x, j + y) for x, y in zip(r["seeds"], r["source_seeds"])]
                low, source_low = r["at"] - i, r["source_at"] - j
                rows += [(r["doc"], low + start, low + end - 1, r["source"], source_low + source_start,
                          source_low + source_end - 1, edits)
                         for start, end, source_start, source_end, edits in common_passages(a, b, seeds)
                         if end - start >= min_words]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    own = excerpts("doc", "at", "end")
    other = excerpts("source", "source_at", "source_end").select(
        "chain", F.col("words").alias("source_words"), F.col("lead").alias("source_lead")
    )
    found = chained.drop("end", "source_end").join(own, "chain").join(other, "chain")
    return found.drop("chain").mapInArrow(
        aligned, "doc_id long, first_word long, last_word long, source_id long, source_first_word long, "
                 "source_last_word long, edits long",
    ).distinct()
