"""Toxicity of texts by a bidirectional gated recurrent network, trained here in numpy.

A text is read in windows of ``WINDOW`` words, each overlapping the next by
half.  A word's input has two parts: the word itself, and the characters it
begins and ends with, so that unseen forms of a known stem are recognised.
Both enter as their log odds of standing in toxic texts and as small trained
vectors.  One recurrent network reads a window forwards and one backwards,
attention pools their states, and a logistic output gives the window's score.
A text's score is that of its worst window, over the whole text.

The model is fitted on a bounded sample of labelled texts: at most 2400 that
aren't toxic and 1200 that are (``max_examples``; 65,536 texts in all at most).  It is small (some hundred kilobytes) and goes
to the tasks with their code.  Scoring is a map without a shuffle.

Null and empty texts, and texts without a word, score 0.  Without examples of
both labels, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.blocks import LOWER, find_words, mix, slices
from rankflow.llm.decontamination import NOT_ALNUM

WINDOW = 32
STEP = WINDOW // 2
HIDDEN = 8
VECTOR = 3
VECTORS = 4096


def _features(data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """48-bit hashes of a word, of its first four and first six bytes, and of its last four."""

    def characters(first: np.ndarray, count: int, kind: int) -> np.ndarray:
        packed = np.full(len(start), kind, dtype=np.uint64)
        for k in range(count):
            at = first + k
            byte = np.where((at >= start) & (at < end), data[np.clip(at, 0, len(data) - 1)], 0)
            packed = packed << np.uint64(8) | byte.astype(np.uint64)
        return mix(packed)

    kinds = [hashes, characters(start, 4, 1), characters(start, 6, 2), characters(end - 4, 4, 3)]
    return np.stack(kinds, axis=1) >> np.uint64(16)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows (-1 after a text's end), and each window's text."""
    at, text = [np.zeros((0, WINDOW), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(1, -(-(n - STEP) // STEP)), 0)
    text = np.repeat(np.arange(len(n)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = (first[:-1][text] + nth * STEP)[:, None] + np.arange(WINDOW)
    return np.where(at < first[1:][text][:, None], at, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """The recurrent network; ``weights`` holds all trained arrays."""

    def __init__(self, log_odds: list[tuple[np.ndarray, np.ndarray]]):
        rng = np.random.default_rng(6)
        self.log_odds = log_odds
        inputs = len(log_odds) + 2 * VECTOR
        self.weights = {"words": rng.normal(0, 0.1, (VECTORS, VECTOR)), "characters": rng.normal(0, 0.1, (VECTORS, VECTOR)),
                        "attend": np.zeros(2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.full(1, -1.0)}
        for way in ("forward", "backward"):
            self.weights |= {f"{way}_in": rng.normal(0, 0.3, (inputs, 3 * HIDDEN)), f"{way}_bias": np.zeros(3 * HIDDEN),
                             f"{way}_state": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def known(self, features: np.ndarray) -> list[np.ndarray]:
        """Log odds of each kind of feature, 0 where there are none."""
        found = []
        for (keys, odds), own in zip(self.log_odds, features.T):
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            found.append(np.where(keys[at] == own, odds[at], 0))
        return found

    def inputs(self, features: np.ndarray) -> np.ndarray:
        vectors = [self.weights[name][(features[:, k] % np.uint64(VECTORS)).astype(np.int64)]
                   for k, name in enumerate(("words", "characters"))]
        return np.concatenate([np.stack(self.known(features), axis=1), *vectors], axis=1).astype(np.float32)

    def _read(self, way: str, gates: np.ndarray, there: np.ndarray, kept: list | None) -> np.ndarray:
        """States after each word; ``gates`` has the inputs' share by word and window."""
        state = np.zeros((gates.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((len(gates), *state.shape), dtype=np.float32)
        u = self.weights[f"{way}_state"]
        for t in range(len(gates)) if way == "forward" else range(len(gates) - 1, -1, -1):
            past = state @ u
            both = _sigmoid(gates[t, :, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            update, reset = both[:, :HIDDEN] * there[t, :, None], both[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            if kept is not None:
                kept.append((t, state, past, update, reset, new, both[:, :HIDDEN]))
            state = state + update * (new - state)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, at: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Logits of windows, from the inputs ``x`` of distinct words and their places ``at``."""
        at = at.T
        there = (at >= 0).astype(np.float32)
        ways = ("forward", "backward")
        tapes = {way: [] if kept is not None else None for way in ways}
        states = np.concatenate([
            self._read(way, (x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"])[at], there, tapes[way])
            for way in ways
        ], axis=2)
        weight = np.exp(np.clip(states @ self.weights["attend"], -30, 30)) * there
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if kept is not None:
            kept.update(at=at, there=there, tapes=tapes, states=states, weight=weight, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, features: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, from ``error`` (its derivative by each logit)."""
        w, states, weight = self.weights, kept["states"], kept["weight"]
        grad = {"out": error @ kept["pooled"], "bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * w["out"]
        by_weight = np.einsum("tnh,nh->tn", states, by_pooled)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        grad["attend"] = np.einsum("tn,tnh->h", by_score, states)
        by_states = weight[:, :, None] * by_pooled + by_score[:, :, None] * w["attend"]
        by_x = np.zeros_like(x)
        for k, way in enumerate(("forward", "backward")):
            carry = np.zeros((len(error), HIDDEN), dtype=np.float32)
            by_gates = np.zeros((len(states), len(error), 3 * HIDDEN), dtype=np.float32)
            by_u = np.zeros_like(w[f"{way}_state"])
            for t, state, past, update, reset, new, gate in reversed(kept["tapes"][way]):
                total = carry + by_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                by_new = total * update * (1 - new * new)
                by_update = total * (new - state) * kept["there"][t, :, None] * gate * (1 - gate)
                by_reset = by_new * past[:, 2 * HIDDEN:] * reset * (1 - reset)
                by_past = np.concatenate([by_update, by_reset, by_new * reset], axis=1)
                by_gates[t] = np.concatenate([by_update, by_reset, by_new], axis=1)
                by_u += state.T @ by_past
                carry = total * (1 - update) + by_past @ w[f"{way}_state"].T
            by_gates *= kept["there"][:, :, None]
            by_word = np.zeros((len(x), 3 * HIDDEN), dtype=np.float32)
            np.add.at(by_word, kept["at"].ravel(), by_gates.reshape(-1, 3 * HIDDEN))
            grad |= {f"{way}_in": x.T @ by_word, f"{way}_bias": by_word.sum(axis=0), f"{way}_state": by_u}
            by_x += by_word @ w[f"{way}_in"].T
        for k, name in enumerate(("words", "characters")):
            grad[name] = np.zeros_like(w[name])
            a = len(self.log_odds) + k * VECTOR
            np.add.at(grad[name], (features[:, k] % np.uint64(VECTORS)).astype(np.int64), by_x[:, a:a + VECTOR])
        return grad

    def score(self, column: pa.Array) -> np.ndarray:
        """Score of each text of an Arrow string column."""
        scores = np.zeros(len(column))
        for piece in slices(column):
            data = LOWER[piece.data]
            words = find_words(data, piece.offsets, NOT_ALNUM)
            if not len(words.hash):
                continue
            _, one, which = np.unique(words.hash, return_index=True, return_inverse=True)
            x = self.inputs(_features(data, words.start[one], words.end[one], words.hash[one]))
            at, text = _windows(words.first)
            for a in range(0, len(at), 4096):
                part = at[a:a + 4096]
                logit = self.forward(x, np.where(part >= 0, which[part], -1))
                np.maximum.at(scores, piece.row + text[a:a + 4096], _sigmoid(logit))
        return scores


def _log_odds(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of features by the number of texts that have them, less three standard errors."""
    pairs = np.unique(features << np.uint64(16) | text.astype(np.uint64))
    keys, which = np.unique(pairs >> np.uint64(16), return_inverse=True)
    yes = np.bincount(which, weights=toxic[(pairs & np.uint64(0xFFFF)).astype(np.int64)])
    no = np.bincount(which) - yes
    odds = np.log((yes + 0.5) / (toxic.sum() + 1)) - np.log((no + 0.5) / ((1 - toxic).sum() + 1))
    odds = np.sign(odds) * np.maximum(0, np.abs(odds) - 3 * np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5)))
    keep = odds != 0
    keep[0] = True  # never empty
    return keys[keep], odds[keep]


def fit(texts: list[str | None], toxic: np.ndarray, passes: int = 8, batch: int = 128) -> Network | None:
    """Train on texts and their labels (0 or 1); ``None`` without both labels.

    A toxic text teaches by its most suspicious window, judged by log odds, and
    another text by that one and a random one.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    rng = np.random.default_rng(7)
    features, owner, first = [], [], [0]
    for piece in slices(pa.array(texts, pa.string())):
        data = LOWER[piece.data]
        words = find_words(data, piece.offsets, NOT_ALNUM)
        features.append(_features(data, words.start, words.end, words.hash))
        owner.append(piece.row + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)))
        first += (first[-1] + words.first[1:]).tolist()
    features, owner = np.concatenate(features), np.concatenate(owner)
    if not len(features):
        return None
    network = Network([_log_odds(features[:, k], owner, toxic) for k in range(features.shape[1])])
    at, text = _windows(np.array(first))
    suspicion = np.concatenate([
        *[np.sum(network.known(features[k:k + 100_000]), axis=0) for k in range(0, len(features), 100_000)], [0]
    ]).astype(np.float32)
    order = np.lexsort((-suspicion[at].max(axis=1), text))
    top = order[np.concatenate(([True], text[order][1:] != text[order][:-1]))]
    others = rng.permutation(np.flatnonzero(toxic[text] == 0))[:len(top)]
    chosen = np.concatenate([top, others])
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    for _ in range(max(passes, -(-passes * 1000 // len(chosen)))):
        for some in np.array_split(rng.permutation(chosen), max(1, len(chosen) // batch)):
            used, places = np.unique(at[some], return_inverse=True)
            places = places.reshape(len(some), WINDOW) - (used[0] == -1)
            own = features[used[used >= 0]]
            x, kept = network.inputs(own), {}
            error = (_sigmoid(network.forward(x, places, kept)) - toxic[text[some]]) / len(some)
            step += 1
            for name, g in network.gradients(x, own, kept, error.astype(np.float32)).items():  # Adam
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                rate = 0.01 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                network.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return network


def sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic", max_examples: tuple[int, int] = (2400, 1200)) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels of a bounded number of rows of label 0 and of label 1, chosen by a hash of the id."""
    chosen = None
    for value, most in enumerate(max_examples):
        rows = labels.filter(F.col(label_col) == value).select(id_col, F.lit(value).alias("_label"))
        rows = rows.orderBy(F.xxhash64(id_col), id_col).limit(most)
        chosen = rows if chosen is None else chosen.unionByName(rows)
    found = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, "_label").toArrow()
    return found.column(0).to_pylist(), found.column(1).to_numpy()


def score(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.score(batch.column(1)) if network else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, score double").withColumnRenamed("id", id_col)
