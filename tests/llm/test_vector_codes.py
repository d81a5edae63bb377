"""Vector codes against clustering in plain Python.  All vectors here are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rankflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, numbers int"  # clashing extra columns


def brute_force(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    whole = {}
    for row in rows:
        if row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1]):
            whole[row[0]] = [math.floor(4096 * float(np.float32(x))) for x in row[1]]
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[i * width:(i + 1) * width] for i in range(parts)] for k, v in whole.items()}
    books = [[cut[k][i] for k in sorted(cut)[:entries]] for i in range(parts)]

    def assign(i, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(books[i]))

    for _ in range(rounds):
        codes = {k: [assign(i, part)[1] for i, part in enumerate(v)] for k, v in cut.items()}
        for i in range(parts):
            for n in range(len(books[i])):
                own = [cut[k][i] for k in cut if codes[k][i] == n]
                if own:
                    books[i][n] = [sum(column) // len(own) for column in zip(*own)]
    final = {k: [assign(i, part) for i, part in enumerate(v)] for k, v in cut.items()}
    return {k: ("".join(f"{n:02x}" for _, n in v), sum(d for d, _ in v)) for k, v in final.items()}, books


@pytest.mark.parametrize("width", [3, 4])
def test_matches_clustering_in_plain_python(spark, width):
    rng = random.Random(51)
    centres = [[rng.gauss(0, 1) for _ in range(2 * width)] for _ in range(7)]
    rows = [(k, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], 1, "c", 2) for k in range(300)]
    rows += [(400 + k, rows[5][1], None, "c", 2) for k in range(20)]  # copies
    rows += [(-1, None, 1, "c", 2), (-2, [1.0] * (2 * width - 1) + [None], 1, "c", 2), (-3, [math.nan] * 2 * width, 1, "c", 2),
             (-4, [math.inf] * 2 * width, 1, "c", 2), (500, [0.0] * 2 * width, 1, "c", 2)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    coded, books = vector_codes.compress(table, parts=2, entries=6, rounds=4, keep=("label",))
    codes, entries = brute_force(rows, 2, 6, 4)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes and books.entries.tolist() == entries
    assert books.restore(codes[5][0]).tolist() == [x for part, n in zip(entries, bytes.fromhex(codes[5][0])) for x in part[n]]


def test_nearest_keeps_the_first_of_equal_entries():
    rng = np.random.default_rng(52)
    parts, entries = rng.integers(-3, 4, (400, 8)), rng.integers(-3, 4, (40, 8))
    exact = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    code, distance = vector_codes.nearest(vector_codes.walsh(parts), vector_codes.walsh(entries))
    assert (code == exact.argmin(axis=1)).all() and (distance == 8 * exact.min(axis=1)).all()


def test_tables_without_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, "c", 2)], SCHEMA)
    coded, books = vector_codes.compress(empty)
    assert coded.collect() == [] and books is None


def test_components_too_large_to_code(spark):
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1e30, 0.0], 1, "c", 2)], SCHEMA))
