"""Encoding texts as SentencePiece ids and decoding them again, for merge-type vocabularies.

A text starts as single characters.  An agenda holds the neighbouring pairs
that make a piece of the vocabulary, the highest score first and the leftmost
of equal ones.  The first pair is merged, its new neighbours join the agenda,
and so on until none is left.  Characters without a piece become their bytes.

Two characters that no piece holds side by side never meet in a merge, so a
text can be cut there, and the ids of common parts are remembered.  The words
that some texts bring for the first time are merged together: each step merges
the best pair of every word with as many symbols.

A null text counts as empty; it has the begin and end ids only.  Repeated rows
are encoded as often as they occur.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_files

from rankflow.llm.blocks import slices

SPACE = "▁"  # stands for a space in a vocabulary
KEPT_PARTS = 1_200_000
KEPT_LENGTH = 40
SHORT = 50
_NEVER = 1 << 60  # place of a pair that makes no piece


class _Kept(dict):
    """Results by text part, found on first use; forgotten when there are over ``KEPT_PARTS``."""

    def __init__(self, find):
        self._find = find

    def __missing__(self, part: str) -> bytes:
        found = self._find(part)
        if len(part) < KEPT_LENGTH:
            if len(self) >= KEPT_PARTS:
                self.clear()
            self[part] = found
        return found


def _joined(parts: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """The parts of a fresh array end to end, and where each begins, with the end of the last."""
    if not len(parts):
        return b"", np.zeros(1, np.int64)
    bounds = np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1]
    return parts.buffers()[2][:int(bounds[-1])].to_pybytes(), bounds


class Vocabulary:
    """A SentencePiece vocabulary of merge type, with bytes for characters it lacks.

    Files that rewrite texts before the merges (other than marking spaces), or
    that hold pieces exempt from them, are refused.
    """

    def __init__(self, path: str):
        model = model_files.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds, rules = model_files.ModelProto.SentencePiece, model.normalizer_spec
        if (
            model.trainer_spec.model_type != model_files.TrainerSpec.BPE
            or not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix or not rules.escape_whitespaces
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        ):
            raise ValueError(f"{path} isn't a merge-type vocabulary with byte pieces and texts taken as they are")
        normal = {p.piece: k for k, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self._id = normal
        places = {score: n for n, score in enumerate(sorted({-p.score for p in model.pieces}))}
        self._place = {piece: places[-model.pieces[k].score] for piece, k in normal.items()}
        self._byte = {int(p.piece[1:-1], 16): k for k, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self._begin = array("I", [model.trainer_spec.bos_id]).tobytes()
        self._end = array("I", [model.trainer_spec.eos_id]).tobytes()
        self._surface = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        for byte, k in self._byte.items():
            self._surface[k] = bytes([byte])
        self._surface[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(self._surface, pa.large_binary())
        self._starts_with_space = {k for piece, k in normal.items() if piece[0] == SPACE}
        self._neighbours = {piece[i:i + 2] for piece in normal for i in range(len(piece) - 1)}
        self._splits_at_spaces = not any(pair[1] == SPACE != pair[0] for pair in self._neighbours)
        self._merged = _Kept(self._merge)
        self._words = _Kept(lambda word: self._cut(SPACE + word))
        self._character = np.full(0x110000, -1, np.int32)
        for piece, k in normal.items():
            if len(piece) == 1:
                self._character[ord(piece)] = k
        halves = [(normal.get(piece[:i], -1), normal.get(piece[i:], -1), k)
                  for piece, k in normal.items() for i in range(1, len(piece))]
        left, right, self._whole = np.array([h for h in halves if min(h) >= 0], np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._pair_place = np.array([*(self._place[model.pieces[k].piece] for k in self._whole), _NEVER])

    def _merge(self, text: str) -> bytes:
        """Ids of a text by merging the best neighbours first."""
        ids = array("I")
        for symbol in self._merge_short(text) if len(text) < SHORT else self._merge_long(text):
            known = self._id.get(symbol)
            if known is not None:
                ids.append(known)
            else:
                ids.extend([self._byte[b] for b in symbol.encode()])
        return ids.tobytes()

    def _merge_short(self, text: str) -> list[str]:
        """Pieces of a short text: its agenda is a list with an entry for each symbol but the last."""
        symbols, place = list(text), self._place.get
        agenda = [place(pair, _NEVER) for pair in map(add, text, text[1:])]
        while agenda and (best := min(agenda)) < _NEVER:
            k = agenda.index(best)
            pair = symbols[k] + symbols.pop(k + 1)
            symbols[k] = pair
            del agenda[k]
            if k:
                agenda[k - 1] = place(symbols[k - 1] + pair, _NEVER)
            if k < len(agenda):
                agenda[k] = place(pair + symbols[k + 1], _NEVER)
        return symbols

    def _merge_long(self, text: str) -> list[str]:
        """Pieces of any text: its agenda is a heap.

        An entry is a pair's place among the scores and where the pair begins.
        Entries whose symbols have been merged with others since are passed over.
        """
        symbols, place = list(text), self._place.get
        last = len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        agenda = [(place(pair, _NEVER), k) for k, pair in enumerate(map(add, text, text[1:]))]
        heapify(agenda)
        while agenda:
            best, left = heappop(agenda)
            right = after[left]
            if best == _NEVER or right == last or not symbols[left]:
                continue
            pair = symbols[left] + symbols[right]
            if place(pair) != best:
                continue
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            if following < last:
                before[following] = left
                heappush(agenda, (place(pair + symbols[following], _NEVER), left))
            if left:
                heappush(agenda, (place(symbols[before[left]] + pair, _NEVER), before[left]))
        return [symbol for symbol in symbols if symbol]

    def _cut(self, text: str) -> bytes:
        """Ids of a text, merged between the places where no merge can cross."""
        pairs = map(add, text, text[1:])
        cuts = [k for k, pair in enumerate(pairs, 1) if pair not in self._neighbours]
        if not cuts:
            return self._merge(text)
        return b"".join([self._merged[text[a:b]] for a, b in zip([0, *cuts], [*cuts, len(text)])])

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of the pieces that neighbouring symbols make."""
        return self._pair_place[self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())].reshape(left.shape)

    def _merge_words(self, words: list[str]) -> None:
        """Find and remember the ids of many short words; those with characters that are no pieces are left out."""
        marked = [SPACE + word for word in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        order = np.argsort(lengths, kind="stable")
        lengths = lengths[order]
        text = "".join([marked[k] for k in order]).encode("utf-32-le", "surrogatepass")
        symbols = self._character[np.frombuffer(text, np.uint32)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        # Words of one width are the rows of a table.  A merge makes a row one
        # narrower, so it goes on with the next width.
        rows, table, places = order[:0], np.zeros((0, lengths[-1]), np.int32), np.zeros((0, lengths[-1] - 1), np.int64)
        for width in range(lengths[-1], 0, -1):
            a, b = np.searchsorted(lengths, [width, width + 1])
            fresh = symbols[ends[a]:ends[b]].reshape(-1, width)
            whole = (fresh >= 0).all(axis=1)
            fresh = fresh[whole]
            rows, table = np.concatenate([rows, order[a:b][whole]]), np.concatenate([table, fresh])
            places = np.concatenate([places, self._places(fresh[:, :-1], fresh[:, 1:])])
            if width > 1:
                best = places.argmin(axis=1)
                ready = places[np.arange(len(rows)), best] == _NEVER
            else:
                ready = np.ones(len(rows), bool)
            ids = table[ready].tobytes()
            self._words.update(
                (words[row], ids[k:k + 4 * width]) for row, k in zip(rows[ready].tolist(), range(0, len(ids), 4 * width))
            )
            if width > 1:
                rows, table, places = self._merge_best(rows[~ready], table[~ready], places[~ready], best[~ready])

    def _merge_best(self, rows: np.ndarray, table: np.ndarray, places: np.ndarray, best: np.ndarray) -> tuple:
        """Merge the symbols at ``best`` and ``best + 1`` of every row."""
        n, width = table.shape
        each = np.arange(n)
        pairs = table[each, best].astype(np.int64) << 32 | table[each, best + 1]
        table[each, best] = self._whole[self._pairs.get_indexer(pairs)]
        kept = np.ones((n, width), bool)
        kept[each, best + 1] = False
        table = table[kept].reshape(n, width - 1)
        kept = np.ones((n, width - 1), bool)
        kept[each, best] = False
        places = places[kept].reshape(n, width - 2)
        k = np.flatnonzero(best > 0)
        places[k, best[k] - 1] = self._places(table[k, best[k] - 1], table[k, best[k]])
        k = np.flatnonzero(best < width - 2)
        places[k, best[k]] = self._places(table[k, best[k]], table[k, best[k] + 1])
        return rows, table, places

    def _has_single_spaces(self, text: str) -> bool:
        """Whether the words between a text's spaces can be encoded one by one."""
        return self._splits_at_spaces and "  " not in text and text[:1] != " " != text[-1:] and SPACE not in text

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """``encode`` of every text; their new words are merged together."""
        single = [k for k, text in enumerate(texts) if text and self._has_single_spaces(text)]
        split = pc.split_pattern(pa.array([texts[k] for k in single], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = [*map(self._words.get, distinct)]
        new = [word for word, found in zip(distinct, known) if found is None and len(word) < KEPT_LENGTH]
        if len(self._words) + len(new) > KEPT_PARTS:
            self._words.clear()
        if new:
            self._merge_words(new)
        parts = [found or self._words[word] for word, found in zip(distinct, known)]
        joined, bounds = _joined(pa.array(parts, pa.large_binary()).take(words.indices))
        bounds = bounds[split.offsets.to_numpy()].tolist()
        ids = dict(zip(single, (self._begin + joined[a:b] + self._end for a, b in zip(bounds, bounds[1:]))))
        return [ids[k] if k in ids else self.encode(text) for k, text in enumerate(texts)]

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids, the begin and end ids included."""
        if not text:
            return self._begin + self._end
        if self._has_single_spaces(text):
            return b"".join([self._begin, *map(self._words.__getitem__, text.split(" ")), self._end])
        return self._begin + self._cut(SPACE + text.replace(" ", SPACE)) + self._end

    def decode(self, ids: bytes) -> str:
        """The text of ids that ``encode`` gave."""
        numbers = array("I", ids)
        found, _ = _joined(self._surfaces.take(pa.array(np.frombuffer(ids, np.uint32))))
        first = next((k for k in numbers if self._surface[k]), None)
        return (found[1:] if first in self._starts_with_space else found).decode(errors="replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once in each Python process."""
    return Vocabulary(path)


@lru_cache(maxsize=2)
def library(path: str) -> sentencepiece.SentencePieceProcessor:
    """The library's own encoder for the same file."""
    return sentencepiece.SentencePieceProcessor(model_file=path, add_bos=True, add_eos=True)


def encode_and_decode(docs: DataFrame, path: str, check: bool = True, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col, ids, decoded, agrees`` of every document.

    ``ids`` holds little-endian unsigned 32-bit ids with the begin and end ids,
    ``decoded`` the text that they stand for.  With ``check``, the library
    encodes and decodes every text as well, and ``agrees`` tells whether both
    results are the same; without it, ``agrees`` is null.  ``path`` names a
    vocabulary file that every executor can open.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(path)
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
                ids = own.encode_all(texts)
                decoded = [own.decode(k) for k in ids]
                agrees = [None] * len(texts)
                if check:
                    other = library(path)
                    for k, text in enumerate(texts):
                        expected = other.encode(text)
                        agrees[k] = array("I", expected).tobytes() == ids[k] and other.decode(expected) == decoded[k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string()),
                     pa.array(agrees, pa.bool_())], ["id", "ids", "decoded", "agrees"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(read, f"id {kind}, ids binary, decoded string, agrees boolean")
    return found.withColumnRenamed("id", id_col)
