"""Repeated and missing ids, clashing columns and very long runs of white space.  All texts are made up for the tests."""

from __future__ import annotations

import os
import sys
import random

import numpy as np
import pytest

import corpus_pipeline
from rankflow.llm import line_templates, near_duplicates, tokens
from tests.llm.test_corpus_operations import prose

SCHEMA = "doc_id long, text string, _drop string, key string, class string"


def test_lines_go_by_text_not_by_id(spark):
    rng = random.Random(71)
    line = "Read more stories like this one"
    rows = [(k % 5 if k < 30 else None, f"{prose(rng, 9)}\n{line}\n{prose(rng, 12)}") for k in range(40)]
    rows += [(1, f"{line}\n{prose(rng, 9)}"), (1, prose(rng, 9)), (None, None)]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    found = line_templates.drop_recurring_lines(table).collect()
    expected = [(k, "\n".join(x for x in t.split("\n") if x != line) if t else t, "x", "y", "z") for k, t in rows]
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def copies(spark):
    rng = random.Random(72)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    near = a + " end"
    rows = [(5, a), (7, near), (7, b), (7, b), (3, c), (3, d), (9, d), (None, b), (None, prose(rng, 40)), (None, None), (8, None), (8, "")]
    return rows, spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3), near


def test_every_row_gets_its_own_group(copies):
    rows, table, near = copies
    found = sorted(((r.doc_id, r.component_id, r.n_shingles > 0) for r in near_duplicates.near_duplicate_groups(table).collect()), key=repr)
    groups = [5, 5, 7, 7, 3, 3, 3, 7, None, None, 8, 8]
    assert found == sorted(((k, g, bool(t)) for (k, t), g in zip(rows, groups)), key=repr)


def test_texts_stay_or_go_on_their_own(copies):
    rows, table, near = copies
    kept = sorted((tuple(r)[:2] for r in near_duplicates.drop_near_duplicates(table).collect()), key=repr)
    gone = [(7, near), (9, rows[6][1]), (None, rows[7][1])]
    assert kept == sorted((r for r in rows if r not in gone), key=repr)


@pytest.mark.parametrize("text", ["x" + " " * 1_000_000 + "y", "x" + "\n" * 1_000_000, "a\tb " + "\t \n" * 20_000 + " c"])
def test_ids_of_very_long_white_space(text):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    assert np.frombuffer(tokens.encoder(path).encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_pipeline_stages(spark, tmp_path):
    """Each stage acts on what it is given: the copy, the quoted item and the shared line go, clean texts stay."""
    rng = random.Random(73)
    item, line = prose(rng, 25), "Sign up for the daily letter"
    texts = {k: f"{prose(rng, 60)}\n{line}\n{prose(rng, 30)}" for k in range(20)}
    texts |= {30: texts[3].replace("\n", "\n "), 31: f"{prose(rng, 40)} {item} {prose(rng, 40)}", 32: None}
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    cleaned = corpus_pipeline.drop_boilerplate_lines(spark, docs, str(tmp_path))
    assert cleaned.columns == docs.columns and all(line not in (r.text or "") and r.n_chars in (len(r.text or ""), None) for r in cleaned.collect())
    one_each = corpus_pipeline.keep_one_of_near_duplicates(spark, cleaned, str(tmp_path))
    assert {r.doc_id for r in one_each.collect()} == set(texts) - {30} and one_each.columns == docs.columns
    clean = corpus_pipeline.drop_contaminated_documents(spark, one_each, str(tmp_path))
    assert {r.doc_id for r in clean.collect()} == set(texts) - {30, 31} and clean.columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, clean, str(tmp_path)).collect()} == set(texts) - {30, 31}


def test_only_texts_that_may_be_wanted_are_marked(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) AS text", "id")
    found = near_duplicates.with_marks(rows, rows.filter("id % 40 = 0"), "text")
    wanted, others = (found.filter(f"marked AND id % 40 {sign} 0").count() for sign in ("=", "!="))
    assert wanted == 500 and others < 20


def test_an_encoder_keeps_little_memory_however_many_words_it_meets():
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k in range(0, 650_000, 10_000):
        encoder.encode(" ".join(f"made{i}" for i in range(k, k + 10_000)))  # words made up for this test
    kept = encoder._words
    assert sys.getsizeof(kept) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in kept.items()) < 50e6
