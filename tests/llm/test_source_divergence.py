"""Differences between sources, against counting term by term.  All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rankflow.llm import blocks, source_divergence as audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"  # clashing extra columns


def brute_force(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        in_docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang in in_docs:
        kept = {t for t, n in in_docs[lang].items() if n >= min_docs}
        sources = sorted(s for l, s in counts if l == lang)

        def rates(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        rate = {s: rates(counts[lang, s]) for s in sources}
        whole = rates(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(rate[s][t] - rate[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(whole[t] - rate[s][t], t) for t in kept if counts[lang, s][t] and rate[s][t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, n) for n, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(31)
    words = ["É", "é", "naïve", "a", "A", "x1y", "internationalisation", "internationalisations", "internationally", "中文", "ab-cd"]
    words += [rng.choice("abcdef") * rng.randint(1, 20) for _ in range(40)]
    made = []
    for k in range(400):
        lang, source = rng.choice(["en", "fr", None, ""]), rng.choice(["web", "books", "web", "web", None, "mail"])
        own = words if source == "web" else words[:30]
        made.append((k, " ".join(rng.choice(own) for _ in range(rng.randint(0, 60))), lang, source, "t", 1))
    return made + [(1, None, "en", "silent", "t", 1), (None, "", "de", "web", "t", 1), made[0], made[0]]


def test_matches_counting_one_by_one(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = [tuple(r) for r in audit.source_divergence(docs, min_docs=30, top=7).collect()]
    assert len(result) == len(set(result)) and set(result) == brute_force(rows, 30, 7)
    monkeypatch.setattr(audit, "CELLS", 20)  # terms in many blocks
    assert set(map(tuple, audit.source_divergence(docs, min_docs=30, top=7).collect())) == set(result)


def test_equal_runs_of_long_words():
    rng = random.Random(32)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 3))) * rng.choice([1, 4, 9]) for _ in range(900)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    start, end = blocks.word_spans(data, np.array([0, len(data)]), audit.NO_LETTER)
    order, begins = audit.equal_runs(data, start, end)
    runs = [{words[k] for k in order[a:b]} for a, b in zip(begins, [*begins[1:], len(order)])]
    assert [run.pop() for run in runs if len(run) == 1] == sorted(set(words))


def test_empty_table(spark):
    assert audit.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
