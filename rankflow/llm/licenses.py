"""Finding licence notices in texts with a positional index of rare licence words.

Each notice is a short sequence of words with a key phrase.  Its words weigh as
much as they are rare among all notices (inverse document frequency), and the
heaviest word of each key phrase is indexed with its position.  In a text, every
indexed word proposes where its notices would begin.  At each proposed place, the weights of
the notice's words that stand at their relative positions add up.  A notice is
found where they reach ``min_score`` of its weight and its key phrase stands
there in full.

All of this happens within a row, with DataFrame functions only: no shuffle,
and a text without indexed words is done after one look.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A null text counts as empty and has no words, labels or places.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    label: str
    words: str
    key: str  # a part of the words that must stand unchanged
    base: bool = False


# Base phrases are counted wherever they stand; the other notices add labels.
NOTICES = [
    Notice("mit", "under the mit license", "under the mit license", True),
    Notice("apache-2", "apache license version 2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", "cc by nc", True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "dedicated to the public domain under cc0", "public domain"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
]


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: list[Notice] = NOTICES, min_score: float = 0.75) -> DataFrame:
    """``id_col, n_words`` and ``found``: ``label, base, start, score`` of each notice in each text."""
    split = [n.words.split() for n in notices]
    spread = Counter(w for words in split for w in set(words))
    weight = {w: math.log(1 + len(notices) / n) for w, n in spread.items()}
    # A notice needs its whole key phrase, so that phrase's rarest word finds every place.
    index = [max(n.key.split(), key=lambda w: (weight[w], len(w), w)) for n in notices]
    rare = sorted(set(index))
    postings = F.array(*[
        F.struct(F.lit(w).alias("word"), F.lit(k).alias("notice"), F.lit(at).alias("at"))
        for k, words in enumerate(split) for at, w in enumerate(words) if w == index[k]
    ])

    # The Kelvin sign's lower case would be an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("K"), F.lit("ĸ")))
    plain = F.trim(F.regexp_replace(lower, SEPARATORS, " "))
    words = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))
    rows = docs.select(F.col(id_col), words.alias("words"))

    at = F.transform("words", lambda word, k: F.when(word.isin(rare), k))
    proposed = F.flatten(F.transform(F.array_compact(at), lambda k: F.transform(
        F.filter(postings, lambda p: p["word"] == F.get("words", k)),
        lambda p: F.struct(p["notice"].alias("notice"), (k - p["at"]).alias("start")),
    )))

    def judged(place: Column) -> Column:
        """The notice at a proposed place; its score is 0 unless the key phrase stands there."""
        result = F.lit(None)
        for k, (notice, own) in enumerate(zip(notices, split)):
            key = notice.key.split()
            key_at = next(i for i in range(len(own)) if own[i:i + len(key)] == key)
            total = sum(weight[w] for w in own)
            shares = [F.when(F.get("words", place["start"] + i) == w, weight[w] / total).otherwise(0.0)
                      for i, w in enumerate(own)]
            whole = F.slice("words", F.greatest(place["start"] + key_at, F.lit(0)) + 1, len(key)) == _strings(key)
            score = F.when(whole & (place["start"] + key_at >= 0), F.least(F.lit(1.0), F.round(sum(shares), 6))).otherwise(0.0)
            one = F.struct(F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"),
                           place["start"].alias("start"), score.alias("score"))
            result = F.when(place["notice"] == k, one) if k == 0 else result.when(place["notice"] == k, one)
        return result

    # A base phrase must be complete; its key is all of it.
    found = F.filter(F.transform(F.array_distinct(proposed), judged), lambda n: n["score"] >= min_score)
    none = F.filter(F.transform(F.array(F.struct(F.lit(0).alias("notice"), F.lit(0).alias("start"))), judged), lambda n: F.lit(False))
    return rows.select(
        id_col, F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", _strings(rare)), found).otherwise(none).alias("found"),
    )
