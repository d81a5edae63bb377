"""Corpus operations on small tables against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rankflow.llm import (
    decontamination, fingerprints, licenses, line_templates, near_duplicates, packing, passages, quality, sharding,
    tokens, toxicity,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "ve", "na") for b in ("dor", "lin", "mas", "pet", "rig", "tun", "x", "")]
SCHEMA = "doc_id long, text string, lang string, score double, n_lines string"  # clashing extra columns


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Odd rows, exact copies, edited copies and plain texts."""
    rng = random.Random(3)
    found: dict[int, str | None] = {0: None, 1: "", 2: "  \n ", 3: "one", 4: "One", 5: "a b c", 6: "É é", 7: "x " * 3000}
    base = prose(rng, 120).split()
    for k in range(10, 30):
        edited = list(base)
        for _ in range(k % 5):
            edited[rng.randrange(120)] = "changed"
        found[k] = " ".join(edited)
    found |= {k: prose(rng, rng.randint(5, 200)) for k in range(30, 60)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, None, 0.5, "x") for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, texts):
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for k, text in texts.items():
        words = (text or "").translate(ascii_lower).split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    result = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert result == {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_meet_across_blocks(docs):
    whole = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(near_duplicates.near_duplicate_groups(docs, block=300).collect()) == sorted(whole)


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1]):
        text, after = texts[doc] or "", texts[following] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc].n_chars == len(text) and 0 <= rows[doc].near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint
    near = fingerprints.likeness(*(fingerprints.fingerprint(texts[k].encode()) for k in (11, 12)))
    assert near > fingerprints.likeness(*(fingerprints.fingerprint(texts[k].encode()) for k in (11, 7)))


def test_shards_are_contiguous_and_balanced(docs, texts):
    rows = sharding.contiguous_shards(docs, shards=4, slack=0).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len((t or "").encode()) + 1 for k, t in texts.items()}
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_lines_of_unrelated_documents_are_dropped(spark):
    rng = random.Random(1)
    copied = "\n".join(prose(rng, 12) for _ in range(6))
    rows = [(k, f"{prose(rng, 12)}\nPrinted on page {k} of the daily report\n{prose(rng, 9)}") for k in range(40)]
    rows += [(100 + k, copied) for k in range(40)] + [(200, None), (201, "")]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows[:40]:
        first, _, last = text.split("\n")
        assert found[k].text == f"{first}\n{last}" and found[k].n_dropped == 1
    assert all(found[100 + k].text == copied for k in range(40))
    assert found[200].text is None and found[201].text == ""


def dropped_lines(spark, rows: list[tuple[int, str]]) -> dict[int, list[str]]:
    """Lines that each document loses."""
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    before = dict(rows)
    return {r.doc_id: [line for line in before[r.doc_id].split("\n") if line not in r.text.split("\n")] for r in found}


def test_recurring_line_in_a_large_group_of_copies(spark):
    rng = random.Random(21)
    line = "Subscribe to our weekly letter"
    copied = f"{prose(rng, 12)}\n{line}\n{prose(rng, 9)}"
    rows = [(k, f"{prose(rng, 12)}\n{line}\n{prose(rng, 9)}") for k in range(40)] + [(100 + k, copied) for k in range(400)]
    assert dropped_lines(spark, rows) == {k: [line] for k, _ in rows}


def test_recurring_lines_that_stand_together(spark):
    rng = random.Random(22)
    block = [prose(rng, 6) for _ in range(6)]
    rows = [(k, "\n".join([*block[:3], prose(rng, 12), *block[3:]])) for k in range(40)]
    assert dropped_lines(spark, rows) == {k: block for k, _ in rows}


def test_copies_with_a_changed_line_keep_their_lines(spark):
    rng = random.Random(23)
    lines = [prose(rng, 12) for _ in range(30)]
    rows = [(k, "\n".join([*lines[:k % 30], prose(rng, 12), *lines[k % 30 + 1:]])) for k in range(40)]
    assert not any(dropped_lines(spark, rows).values())


@pytest.mark.parametrize("spread", range(5, 11))
def test_least_spread_is_exact(spark, spread):
    rng = random.Random(24)
    blocks = [[prose(rng, 6)] * spread for _ in range(60)]
    rows = [(k, f"{line}\n{prose(rng, 12)}") for k, line in enumerate(line for block in blocks for line in block)]
    assert sum(map(len, dropped_lines(spark, rows).values())) == (len(rows) if spread >= 8 else 0)


def test_quality_on_held_out_rows(spark, empty):
    rng = random.Random(2)
    rows = [(k, prose(rng, 60) + "." if k % 3 else "!!! ".join(prose(rng, 60).upper().split()), int(k % 3 > 0)) for k in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    stats = quality.with_statistics(df).join(df.select("doc_id", "label"), "doc_id")
    model = quality.fit(stats.filter("doc_id < 200"))
    held_out = quality.score(stats.filter("doc_id >= 200"), model).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in held_out)
    assert quality.keep_good(df, model).count() == 200
    assert quality.fit(stats.filter("false")).score(np.zeros((2, len(quality.STATISTICS)))).tolist() == [1.0, 1.0]
    assert quality.with_statistics(empty).count() == 0


def test_toxicity_on_held_out_texts():
    rng = random.Random(4)
    made = [(prose(rng, rng.randint(20, 150)).split(), k % 2) for k in range(500)]
    for words, toxic in made:
        if toxic:  # an invented insult and its forms
            words[rng.randrange(len(words))] = "grublek" + rng.choice(["", "s", "ing"])
    made = [(" ".join(words), toxic) for words, toxic in made]
    network = toxicity.fit([t for t, _ in made[:400]], np.array([y for _, y in made[:400]]))
    scores = network.score(pa.array([t for t, _ in made[400:]] + [None, ""]))
    right = (scores[:-2] >= 0.3) == np.array([y for _, y in made[400:]])
    assert right.mean() > 0.95 and scores[-2:].tolist() == [0, 0]
    assert toxicity.fit(["a"], np.array([1])) is None


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(5)
    items = [(k, prose(rng, 30)) for k in range(40)] + [(90, None), (91, "")]
    rows = []
    for k, text in items[:40]:
        words = text.split()
        if k % 2:
            words[15] = "changed"
        rows.append((k, f"{prose(rng, 40)} {' '.join(words)} {prose(rng, 40)}"))
    rows += [(100 + k, prose(rng, 110)) for k in range(40)] + [(200, None), (201, "")]
    df, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(df, bench).collect()}
    assert set(found) <= {(k, k) for k in range(40)} and len(found) >= 38
    assert all(found[k, k].first_word == 40 and found[k, k].edits == 0 for k in range(0, 40, 2))
    assert decontamination.drop_contaminated(df, bench).count() == len(rows) - len({k for k, _ in found})


@pytest.mark.parametrize("length, missing", [(200, 20), (200, 38), (59, 11), (41, 8)])
def test_benchmark_items_are_found_without_their_first_words(length, missing):
    rng = random.Random(15)
    items = [prose(rng, length) for _ in range(60)]
    texts = [f"{prose(rng, 50)} {' '.join(text.split()[missing:])} {prose(rng, 50)}" for text in items]
    found = decontamination.ItemIndex(items, 0.2).search(pa.array(texts))
    assert [(row, item) for row, item, *_ in sorted(found)] == [(k, k) for k in range(60)]


def test_edit_distance_of_the_best_passage():
    item, words = np.array([1, 2, 3, 4]), np.array([9, 1, 2, 7, 3, 4, 9])
    assert decontamination.best_passage(item, words) == (1, 1, 6)


def test_repeated_passages(spark):
    rng = random.Random(6)
    shared = prose(rng, 80).split()
    edited = shared[:40] + ["extra"] + shared[40:]
    rows = [(1, f"{prose(rng, 30)} {' '.join(shared)} {prose(rng, 50)}"), (2, f"{prose(rng, 70)} {' '.join(edited)}"),
            (3, prose(rng, 200)), (4, None), (5, "")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, 70, 150, 1, 30, 109, 1)]


@pytest.mark.parametrize("edits, least", [(0, 1.0), (0.05, 0.9)])
def test_short_repeated_passages_are_found(spark, edits, least):
    rng = random.Random(11)
    rows = []
    for k in range(400):
        shared = prose(rng, 40 + k % 41 + 10 * (edits > 0)).split()
        copy = [prose(rng, 1) if rng.random() < edits and 3 <= n < len(shared) - 3 else word for n, word in enumerate(shared)]
        rows += [(k, f"{prose(rng, 30)} {' '.join(shared)} {prose(rng, 50)}"),
                 (1000 + k, f"{prose(rng, 70)} {' '.join(copy)} {prose(rng, 20)}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id - 1000, r.source_id) for r in found} <= {(k, k) for k in range(400)}
    assert len({r.doc_id for r in found}) >= least * 400


def test_passages_whose_parts_stand_in_other_documents(spark):
    rng = random.Random(12)
    rows, pairs = [], set()
    for k in range(0, 500, 5):
        words = prose(rng, 60).split()
        parts = [words[:20], words[20:40], words[40:], words, words]
        rows += [(k + n, f"{prose(rng, 30)} {' '.join(part)} {prose(rng, 30)}") for n, part in enumerate(parts)]
        pairs.add((k + 4, k + 3, 30, 89))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id, r.first_word, r.last_word) for r in found} == pairs


def test_license_notices(spark):
    rows = [(1, "Released UNDER the MIT-license, and under the mit license."), (2, None), (3, "mit cc by nc"), (4, "under the MIT"),
            (5, "Licensed under the GNU General Public License, version 3.")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(n.label, n.start) for n in found[1].found] == [("mit", 1), ("mit", 6)] and found[1].n_words == 10
    assert found[2].n_words == 0 and not found[2].found and not found[4].found
    assert [n.label for n in found[3].found] == ["cc-by-nc"] and [n.label for n in found[5].found] == ["gpl-3"]


def test_plan_equals_packing_one_by_one():
    rng = random.Random(7)
    for _ in range(30):
        capacity = rng.randint(5, 40)
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 120))), reverse=True)
        room: list[int] = []
        for n in lengths:
            fit = min((r, k) for k, r in enumerate(room + [capacity]) if r >= n and (k < len(room) or not any(x >= n for x in room)))
            if fit[1] == len(room):
                room.append(capacity)
            room[fit[1]] -= n
        steps = packing.plan({n: lengths.count(n) for n in set(lengths)}, capacity)
        used = defaultdict(list)
        for n in set(lengths):
            own = steps[steps[:, 0] == n]
            for number in range(lengths.count(n)):
                step = own[np.searchsorted(own[:, 1], number, side="right") - 1]
                k = number - step[1]
                used[int(step[3] + k // step[2])].append((int(step[4] + k % step[2] * n), n))
        assert len(used) == len(room)
        for pieces in used.values():
            at = 0
            for offset, n in sorted(pieces):
                assert offset == at
                at += n
            assert at <= capacity


def test_packed_sequences_hold_every_token(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    own = tokens.Encoder(path)
    for text in ["", " a", "a ", "a  b", "a\n b", "\n\n x y\n", "it's 12a b3...", "<|endoftext|> x", "a\tb c", "é,ñ** z", *filter(None, texts.values())]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, json.dumps(text[:40])
    pieces = packing.token_pieces(docs, path, capacity=256).selectExpr("*", "cast(octet_length(ids) / 4 as int) length")
    sequences = [np.frombuffer(r.ids, "<u4") for r in packing.sequences(packing.pack(pieces, 256)).collect()]
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts.values())
    assert sum(map(len, sequences)) == total and max(map(len, sequences)) <= 256
    assert len(sequences) <= total / 256 * 1.1 + 1


@pytest.mark.parametrize("operation", [
    near_duplicates.near_duplicate_groups, fingerprints.compare_with_edits, sharding.contiguous_shards,
    line_templates.drop_recurring_lines, passages.repeated_passages, licenses.scan_licenses,
])
def test_empty_table(empty, operation):
    assert operation(empty).collect() == []
