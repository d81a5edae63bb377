"""Groups of near-duplicate documents by an n-gram Jaccard self-join.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least ``threshold``.  The result names each document's
connected component under these links.

1. **Copies.**  Documents with equal sets form a class, and only its least id
   goes on.
2. **Several token orders.**  The shingles are put in many random global
   orders.  Under one order, two linked sets start with the same shingle with
   a probability equal to their similarity.  Documents are candidates if they
   share the first shingle under four different orders at once; 50 such
   quadruples are tried.  A pair at a similarity of 0.75 is missed by all of
   them with a probability below 1e-8, and a closer pair with less.
3. **No pairs.**  Documents that share a quadruple are linked to its least id
   only, so a group of n candidates gives n rows.  All links lie within the
   components of this candidate graph.
4. **Verification.**  The documents of each candidate component come together
   with their whole sets, and exact intersections decide.  A component with
   more shingles than ``block`` is dealt out in pairs of blocks, so that every
   two documents still meet and no task holds the whole.

Words are the runs of characters other than ASCII white space, with A-Z in
lower case.  A text with fewer words than a shingle has one shingle, its whole
word sequence.  A text without words, or a null one, has none and is linked
with nothing.  Every row counts, whether or not other rows have its id.  A row
without an id takes part; a group is named by its least id, and by null if none
of its rows has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.blocks import LOWER, find_words, groups, mix, shingle_hashes, slices
from rankflow.llm.components import connected_components
from rankflow.llm.tables import written

ORDERS_AT_ONCE = 4
FILTERS = 50
# Bits that tell most texts apart from those looked for: 4 MB, however many texts there are.
MARKS = 1 << 25

_RNG = np.random.default_rng(5)
_FLIP = _RNG.integers(0, 2**32, ORDERS_AT_ONCE * FILTERS, dtype=np.uint32)[:, None]
_SPREAD = _RNG.integers(0, 2**31, ORDERS_AT_ONCE * FILTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for piece in slices(column):
        words = find_words(LOWER[piece.data], piece.offsets)
        all_shingles = shingle_hashes(words.hash, size)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                found = np.sort(all_shingles[a:b - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield shingle_hashes(words.hash[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, dtype=np.uint64)


def _first_tokens(shingles: np.ndarray) -> np.ndarray:
    """Keys of the filters: the first shingles under each quadruple of orders."""
    low = shingles.astype(np.uint32)
    least = np.full(len(_FLIP), 2**32 - 1, dtype=np.uint32)
    for k in range(0, len(low), 2048):
        np.minimum(least, ((low[k:k + 2048] ^ _FLIP) * _SPREAD).min(axis=1), out=least)
    least = least.reshape(FILTERS, ORDERS_AT_ONCE).astype(np.uint64)
    key = np.arange(FILTERS, dtype=np.uint64)
    for k in range(ORDERS_AT_ONCE):
        key = mix(key ^ mix(least[:, k] + np.uint64(k + 1)))
    return key.view(np.int64)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, words, text``: id, text and the text's hash, which together tell rows apart."""
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("words"), F.xxhash64(text_col).alias("text"))


def with_marks(rows: DataFrame, wanted: DataFrame, text: str) -> DataFrame:
    """``rows`` and ``marked``: false only if no row of ``wanted`` has the same text hash.

    A few other rows are marked as well.  Rows without a mark need no join with
    ``wanted``, so that their texts aren't shuffled.
    """
    place = F.pmod(F.col(text), F.lit(MARKS)) + 1
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket", "left").withColumn(
        "marked", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))).drop("_bucket", "_bits")


def sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``doc, text`` (a hash), ``n_shingles, set_a, set_b`` (a 128-bit hash of the set) and the filter ``keys``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, keys = [], [], [], []
            for found in shingle_sets(batch.column(1), size):
                n.append(len(found))
                a.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
                b.append(int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                keys.append(_first_tokens(found) if len(found) else np.zeros(0, dtype=np.int64))
            lists = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate(keys) if keys else np.zeros(0, np.int64)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), lists],
                ["doc", "text", "n_shingles", "set_a", "set_b", "keys"],
            )

    return _rows(docs, id_col, text_col).mapInArrow(
        read, "doc long, text long, n_shingles long, set_a long, set_b long, keys array<long>")


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], threshold: Fraction) -> Iterator[tuple[int, int]]:
    """``(id, first id of its group)`` for every set linked to others, by exact intersections.

    Each set is held against those that no group has yet, so that a tight
    group is settled after few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    own = [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    shared = np.bincount(tokens)[tokens] > 1
    tokens, owner = tokens[shared], owner[shared]
    marked = np.zeros(len(shared) + 1, dtype=bool)
    free = np.ones(len(sets), dtype=bool)
    for seed in range(len(sets)):
        if not free[seed]:
            continue
        free[seed] = False
        queue = [seed]
        while queue:
            if len(free) > 64 and free[owner].mean() < 0.7:
                left = free[owner]
                tokens, owner = tokens[left], owner[left]
            one = queue.pop()
            marked[own[one]] = True
            common = np.bincount(owner[marked[tokens]], minlength=len(sets))
            marked[own[one]] = False
            either = sizes + sizes[one] - common
            near = np.flatnonzero(free & (common * threshold.denominator >= either * threshold.numerator))
            free[near] = False
            queue.extend(near)
            yield from ((int(ids[k]), int(ids[seed])) for k in near)


def _grouped(docs: DataFrame, id_col: str, text_col: str, size: int, threshold: Fraction, block: int) -> DataFrame:
    """``doc, text`` (a hash), ``n_shingles, group`` of every row."""
    all_sets = written(sketches(docs, id_col, text_col, size), "near-duplicates")
    some = all_sets.filter("n_shingles > 0")
    # A class is a set; its number is written with it, so that it stays the same wherever it is read.
    classes = written(
        some.groupBy("set_a", "set_b").agg(F.min(F.struct(F.col("doc").isNull().alias("no_id"), "doc", "text")).alias("first"))
        .withColumn("class", F.monotonically_increasing_id()), "near-duplicates")
    members = written(
        some.select("doc", "text", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"])
        .select("doc", "text", "n_shingles", "class", "first"), "near-duplicates")
    firsts = members.filter((F.col("text") == F.col("first.text")) & F.col("doc").eqNullSafe(F.col("first.doc"))).select(
        "class", "n_shingles", "doc", "text").dropDuplicates(["class"])

    def with_class(rows: DataFrame, numbered: DataFrame, *columns: str) -> DataFrame:
        named = numbered.withColumnsRenamed({"doc": "own_doc", "text": "own_text"})
        same = rows["doc"].eqNullSafe(named["own_doc"]) & (rows["text"] == named["own_text"])
        return rows.join(named, same).select(*columns)

    keys = with_class(some.select("doc", "text", "keys"), firsts, "class", "keys").select("class", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("class").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = keys.join(hubs, "key").filter("class != hub").select("class", "hub")
    possible = connected_components(candidates, "class", "hub", "near-duplicates")

    dealing = possible.join(firsts, possible["node"] == firsts["class"]).select("doc", "text", "class", "n_shingles", "component")
    blocks = dealing.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda other: F.xxhash64("component", F.least(mine, other), F.greatest(mine, other)))
    # Written, since it is read twice: to mark the texts that meet, so that only they are shuffled, and to deal them out.
    dealt = written(dealing.join(blocks, "component").select("doc", "text", "class", F.explode(met).alias("meeting")), "near-duplicates")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "meeting"):
            ids = table.column("class").to_numpy()
            sets = [s for chunk in table.column("words").chunks for s in shingle_sets(chunk, size)]
            links = list(linked_sets(ids, sets, threshold))
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    meeting = with_marks(_rows(docs, id_col, text_col), dealt, "text").filter("marked")
    together = with_class(meeting, dealt, "meeting", "class", "words")
    links = together.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(verify, "a long, b long")
    joined = connected_components(links, "a", "b", "near-duplicates")
    linked = joined.join(classes.select("class", "first.doc"), F.col("node") == F.col("class")).select("class", "component", "doc")
    groups_ = linked.join(linked.groupBy("component").agg(F.min("doc").alias("group")), "component").select("class", "group")
    return members.join(groups_, "class", "left").select(
        "doc", "text", "n_shingles", F.coalesce("group", "first.doc").alias("group")
    ).unionByName(all_sets.filter("n_shingles = 0").select("doc", "text", "n_shingles", F.col("doc").alias("group")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                          threshold: Fraction = Fraction(3, 4), block: int = 4_000_000) -> DataFrame:
    """``id_col, n_shingles, component_id`` for each row; ids are integers."""
    return _grouped(docs, id_col, text_col, size, threshold, block).select(
        F.col("doc").alias(id_col), "n_shingles", F.col("group").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                         threshold: Fraction = Fraction(3, 4), block: int = 4_000_000) -> DataFrame:
    """``docs`` with only the least id of each group of near duplicates.

    Rows are told apart by id and text, so another text under the same id stays
    or goes on its own.  Rows that share a group's least id stay together.
    """
    rows = _grouped(docs, id_col, text_col, size, threshold, block)
    others = written(rows.filter(~F.col("doc").eqNullSafe(F.col("group"))).select("doc", "text"), "near-duplicates")
    named = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text"))
    found = with_marks(named, others, "text")
    same = found["doc"].eqNullSafe(others["doc"]) & (found["text"] == others["text"])
    left = found.filter("marked").join(others, same, "left_anti")
    return found.filter("NOT marked").select("row.*").unionByName(left.select("row.*"))
