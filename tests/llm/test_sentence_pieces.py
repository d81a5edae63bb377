"""SentencePiece ids and decoded texts against the library.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from rankflow.llm import sentence_pieces

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "a\n b\t", "▁", "a▁b", "▁ ▁", "é ñ 中文 漢字かな", "🙂👍🏽 ok", "\x00\x01", "ﬁ ½ Å",
       "<s> </s> <unk> <0x0A>", "...!!!???", "http://example.org/?a=b&c=d", "x" * 3000, " " * 3000, "ab" * 40 + " " + "ba" * 90,
       "tokenisation " * 500]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library(spark, path):
    rng = random.Random(41)
    letters = "aeinorst  ñé.,▁\n中"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "x", b"y") for k, t in enumerate(texts)], "doc_id long, text string, decoded string, ids binary")
    library = sentence_pieces.library(path)
    rows = sentence_pieces.encode_and_decode(docs.repartition(3), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, texts[row.doc_id]
        assert row.decoded == library.decode(ids) and row.agrees


def test_without_the_check(spark, path):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    rows = sentence_pieces.encode_and_decode(docs, path, check=False).collect()
    assert [(r.decoded, r.agrees) for r in rows] == [("a b", None)] * 2
    assert sentence_pieces.encode_and_decode(docs.limit(0), path).collect() == []


def test_both_agendas_give_the_same_pieces(path):
    rng, own = random.Random(42), sentence_pieces.vocabulary(path)
    for _ in range(500):
        text = "".join(rng.choice("aeinorstlh▁") for _ in range(rng.randint(1, 60)))
        assert own._merge_short(text) == own._merge_long(text)


def test_new_words_of_some_texts_are_merged_together(path, monkeypatch):
    rng, own = random.Random(43), sentence_pieces.Vocabulary(path)
    words = ["".join(rng.choice("aeinorstlhé.中🙂\n") for _ in range(rng.randint(1, 45))) for _ in range(800)]
    texts = [t or "" for t in ODD] + [" ".join(rng.choices(words, k=30)) for _ in range(100)]
    expected = [own.encode(text) for text in texts]
    for kept in (10**6, 100):
        monkeypatch.setattr(sentence_pieces, "KEPT_PARTS", kept)
        own = sentence_pieces.Vocabulary(path)
        assert own.encode_all(texts) == expected
        assert own.encode_all(texts[::-1]) == expected[::-1]
        assert own.encode_all([]) == []
    own = sentence_pieces.Vocabulary(path)
    monkeypatch.setattr(own, "_merge", None)
    assert own.encode_all(["tokens of a text", "a text"])[1] == expected[0][:4] + own._words["a"] + own._words["text"] + expected[0][4:]
