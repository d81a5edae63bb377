"""Chains of matches against trying every chain, and passages that are hard to find.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from rankflow.llm import passages
from tests.llm.test_corpus_operations import prose


def test_scores_equal_trying_every_predecessor():
    rng = random.Random(81)
    for _ in range(200):
        spread = rng.choice([20, 100, 400])
        matches = sorted({(rng.randrange(120), rng.randrange(spread)) for _ in range(rng.randint(1, 40))})
        at, source_at = map(list, zip(*matches))
        scores, before = passages.predecessors(at, source_at)
        exact = []
        for k, (a, b) in enumerate(matches):
            options = [exact[j] - abs((a - b) - (x - y)) / passages.MARGIN for j, (x, y) in enumerate(matches[:k]) if y <= b]
            exact.append(1 + max([0, *options]))
            assert before[k] < 0 or source_at[before[k]] <= b
        assert np.allclose(scores, exact)


def test_every_match_is_in_one_chain_in_order():
    rng = random.Random(82)
    for _ in range(100):
        matches = sorted({(rng.randrange(2000), rng.randrange(2000)) for _ in range(60)} | {(k, k + 7) for k in range(0, 400, 9)})
        found = passages.chains(*np.array(matches).T)
        assert sorted(m for chain in found for m in chain) == matches
        assert all(a[0] <= b[0] and a[1] <= b[1] and b[0] - a[0] <= 2 * passages.MARGIN for chain in found for a, b in zip(chain, chain[1:]))


def test_chain_across_an_inserted_part():
    at = np.array([10, 20, 30, 40, 60, 70])
    source = np.array([110, 120, 130, 170, 190, 200])  # 30 words are added after the third match
    assert passages.chains(at, source) == [list(zip(at.tolist(), source.tolist()))]


def test_passages_whose_every_part_stands_in_an_earlier_document(spark):
    rng = random.Random(83)
    rows, later = [], set()
    for k in range(0, 2000, 20):
        words = prose(rng, 80).split()
        for n in range(14):
            part = words[3 * n:3 * n + 39]
            rows.append((k + n, f"{prose(rng, 20)} {' '.join(part)} {prose(rng, 20)}"))
        rows += [(k + n, f"{prose(rng, 20)} {' '.join(words)} {prose(rng, 20)}") for n in (15, 16)]
        later.add((k + 16, k + 15))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({(r.doc_id, r.source_id) for r in found} & later) >= 95


def test_many_quotes_of_one_document(spark, monkeypatch):
    monkeypatch.setattr(passages, "CHAINS_AT_ONCE", 7)
    rng = random.Random(84)
    words = prose(rng, 3000).split()
    rows = [(0, " ".join(words))] + [(k, f"{prose(rng, 20)} {' '.join(words[20 * k:20 * k + 60])} {prose(rng, 20)}") for k in range(1, 120)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.source_id == 0 and r.last_word - r.first_word >= 59} >= set(range(1, 120))
