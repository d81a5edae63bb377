"""Finding benchmark items in documents, exact or with small edits.

Items and documents are sequences of words (runs of letters and digits, A-Z in
lower case), and the edit distance counts inserted, deleted and replaced words.
An item is found where some passage differs from it by at most
``max_edits`` edits for each of its words.

1. **Embedding.**  A random walk reads a sequence and, at each step, stays at
   its word or goes on to the next, as a random function of the step and the
   word says.  Two sequences at a small edit distance soon walk in step again
   after an edit, so that they agree in most steps: edit distance has become
   Hamming distance (the CGK embedding).
2. **Locality-sensitive hashing.**  A walk starts at every word of a document.
   The words at three sampled steps are its key, which is looked up among the
   keys of items of about that size.  ``REPEATS`` independent walks find an
   item with one edit in ten words with a probability of 0.95 or more, and an
   exact copy always.  An item longer than its window has several, from its
   first word to its last, so that it is found wherever its edits lie.
3. **Verification.**  The exact edit distance of the whole item to the passage
   decides, whichever window matches.

Walks start only where most of the next pairs of neighbouring words occur in
any item at all.

The documents are read once, without a shuffle.  Items go to the tasks in
blocks of at most ``ITEM_BLOCK``, one pass for each block.

Null and empty texts match nothing, and nor do items without words.  Items or
documents that repeat are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.blocks import LOWER, find_words, mix, slices

REPEATS = 16
SAMPLES = 3
ITEM_BLOCK = 10_000
# Windows have the size of the largest of these that an item reaches.
SIZES = [1, 2, 3, 4, 6, 9, 13, 19, 28, 42]

NOT_ALNUM = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_RNG = np.random.default_rng(8)
_SEEDS = _RNG.integers(0, 2**63, REPEATS, dtype=np.uint64)
# Steps whose words make up the key; a walk advances every other step on average.
_STEPS = {size: np.sort(_RNG.integers(0, max(1, int(1.5 * size)), (REPEATS, SAMPLES))) for size in SIZES}


def _walk_keys(words: np.ndarray, starts: np.ndarray, last: np.ndarray | int, repeat: int,
               sizes: list[int]) -> dict[int, np.ndarray]:
    """Keys of the walks from ``starts`` through ``words``, up to ``last``, for each window size."""
    keys = {size: np.full(len(starts), size, dtype=np.uint64) for size in sizes}
    at = starts.copy()
    for step in range(max(_STEPS[size][repeat][-1] for size in sizes) + 1):
        for size in sizes:
            for _ in range(np.count_nonzero(_STEPS[size][repeat] == step)):
                keys[size] = (keys[size] ^ words[at]) * np.uint64(0x9E3779B97F4A7C15)
                keys[size] ^= keys[size] >> np.uint64(29)
        at += ((mix(words[at] ^ _SEEDS[repeat]) >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
        np.minimum(at, last, out=at)
    return keys


def best_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """``(edits, start, end)`` of the passage of ``words`` nearest to ``item`` in edit distance."""
    m = len(words)
    across = np.arange(m + 1)
    cost = np.zeros(m + 1, dtype=np.int64)
    begin = across.copy()
    for k, word in enumerate(item):
        replace = np.concatenate(([k + 1], cost[:-1] + (words != word)))
        delete = cost + 1
        new = np.minimum(replace, delete)
        origin = np.where(replace <= delete, np.concatenate(([0], begin[:-1])), begin)
        # Insertions run along the row: the best earlier cell plus its distance.
        ahead = (new - across) * (m + 1) + (m - across)
        source = m - np.minimum.accumulate(ahead) % (m + 1)
        cost, begin = new[source] + across - source, origin[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


def _pairs(words: np.ndarray) -> np.ndarray:
    """22-bit hashes of neighbouring words."""
    return (mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(42)).astype(np.int64)


class ItemIndex:
    """Walk keys and words of a block of items."""

    def __init__(self, texts: list[str | None], max_edits: float):
        self.max_edits = max_edits
        self.words = []
        for piece in slices(pa.array(texts, pa.string())):
            found = find_words(LOWER[piece.data], piece.offsets, NOT_ALNUM)
            self.words += [found.hash[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        self.distinct = [set(words.tolist()) for words in self.words]
        by_size: dict[int, list[tuple[int, int]]] = {}
        for k, words in enumerate(self.words):
            if len(words):
                size = max(s for s in SIZES if s <= len(words))
                end = len(words) - size
                by_size.setdefault(size, []).extend((k, offset) for offset in [*range(0, end, size), end])
        self.sizes = sorted(by_size)
        self.vocabulary = np.zeros(1 << 22, dtype=bool)
        self.keys = {}
        joined = np.concatenate([np.zeros(0, np.uint64), *self.words])
        first = np.concatenate(([0], np.cumsum([len(words) for words in self.words], dtype=np.int64)))
        for words in self.words:
            self.vocabulary[_pairs(words)] = True
        for size in self.sizes:
            windows = np.array(by_size[size], dtype=np.int64)
            item, offset = windows.T
            for repeat in range(REPEATS):
                keys = _walk_keys(joined, first[item] + offset, first[item + 1] - 1, repeat, [size])[size]
                order = np.argsort(keys)
                quick = np.zeros(1 << 16, dtype=bool)
                quick[keys & np.uint64(0xFFFF)] = True
                self.keys[size, repeat] = keys[order], windows[order], quick

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """``(item, place, offset)`` rows, distinct and sorted: the item's window at ``offset`` matches at ``place``."""
        size = self.sizes[0]
        unknown = np.concatenate(([0], np.cumsum(~self.vocabulary[_pairs(words)])))
        starts = np.arange(len(words))
        ends = np.minimum(starts + size - 1, len(words) - 1)
        # An edit breaks up two pairs of neighbours at most.
        starts = np.flatnonzero(unknown[ends] - unknown[starts] <= 2 * int(self.max_edits * size) + 2)
        found = [np.zeros((0, 3), dtype=np.int64)]
        for repeat in range(REPEATS if len(starts) else 0):
            for size, keys in _walk_keys(words, starts, len(words) - 1, repeat, self.sizes).items():
                known, windows, quick = self.keys[size, repeat]
                maybe = np.flatnonzero(quick[keys & np.uint64(0xFFFF)])
                a, b = (np.searchsorted(known, keys[maybe], side=side) for side in ("left", "right"))
                times = b - a
                inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                item, offset = windows[np.repeat(a, times) + inner].T
                found.append(np.column_stack((item, starts[np.repeat(maybe, times)], offset)))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """``(row, item, first word, last word, edits)`` of each item found in each text."""
        for piece in slices(column) if self.sizes else ():
            text = find_words(LOWER[piece.data], piece.offsets, NOT_ALNUM)
            before = (-1, -1)
            for item, place, offset in self._candidates(text.hash) if len(text.hash) else ():
                words = self.words[item]
                slack = int(self.max_edits * len(words))
                if before[0] == item and place < before[1]:
                    continue  # within the passage just found
                doc = int(np.searchsorted(text.first, place, side="right")) - 1
                start = place - offset
                low = max(text.first[doc], start - slack)
                passage = text.hash[low:min(text.first[doc + 1], start + len(words) + slack)]
                if len(self.distinct[item].difference(passage.tolist())) > slack:
                    continue
                edits, a, b = best_passage(words, passage)
                if 0 < edits <= slack:  # the passage may go on beyond the words looked at
                    low = max(text.first[doc], low + a - slack)
                    passage = text.hash[low:min(text.first[doc + 1], low + len(words) + 3 * slack)]
                    edits, a, b = best_passage(words, passage)
                if edits <= slack and b > a:
                    before = (item, low + b)
                    first = int(low + a - text.first[doc])
                    yield piece.row + doc, int(item), first, first + b - a - 1, edits


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = -(-rows.count() * 2 // ITEM_BLOCK)
    for k in range(blocks):
        yield rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.2) -> DataFrame:
    """``doc_id, item_id, first_word, last_word, edits`` for each passage that holds an item."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, first_word long, last_word long, edits long"

    def searched(block: list) -> DataFrame:
        ids, texts = [r["id"] for r in block], [r["text"] for r in block]

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, max_edits)
            for batch in batches:
                found = list(index.search(batch.column(1)))
                row, item, first, last, edits = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array([ids[k] for k in item], pa.int64()),
                     *[pa.array(x, pa.int64()) for x in (first, last, edits)]],
                    ["doc_id", "item_id", "first_word", "last_word", "edits"],
                )

        return rows.mapInArrow(read, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items, item_id_col, item_text_col):
        found = found.unionByName(searched(block))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", max_edits: float = 0.2) -> DataFrame:
    """Rows of ``docs`` in whose text no item is found, unchanged."""
    at, schema = docs.columns.index(text_col), docs.schema

    def clean(rows: DataFrame, texts: list) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, max_edits)
            for batch in batches:
                hit = pa.array([found[0] for found in index.search(batch.column(at))], pa.int64())
                yield batch.filter(pc.invert(pc.is_in(pa.array(np.arange(len(batch))), hit)))

        return rows.mapInArrow(read, schema)

    for block in _item_blocks(items, item_id_col, item_text_col):
        docs = clean(docs, [r["text"] for r in block])
    return docs
