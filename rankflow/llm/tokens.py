"""Byte-level BPE ids of many texts, with the ids of common words kept."""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property, lru_cache
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import tiktoken

# How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 200_000

# Marks after a word's last letter are merged apart from it.
_MARKS = "!#$%&*+,-./:;<=>?@^_|~)]}"
_RUNS_OF_SPACE = re.compile(r"\s\s|\s\Z")
_VERY_LONG_SPACE = re.compile(r"\s{10000}")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class _Words(dict):
    """Ids of the parts of texts, found on first use; forgotten when there are over ``KEPT_WORDS``."""

    def __init__(self, bpe: tiktoken.Encoding):
        self._encode = bpe.encode_ordinary
        self._marks = lru_cache(10_000)(self.ids)

    def ids(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __missing__(self, part: str) -> bytes:
        word = part.rstrip(_MARKS)
        if word and word != part and word[-1].isalpha():
            ids = self[word] + self._marks(part[len(word):])
        else:
            ids = self.ids(part if part.startswith("\n") else " " + part)
        if len(part) < 40:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[part] = ids
        return ids


class Encoder:
    """Encodes texts as unsigned 32-bit ids, as the vocabulary's own library would.

    Special tokens' names in a text are ordinary text.  Where white space
    stands singly, a text splits before each space or line break into parts
    that BPE never merges, and the ids of common parts are remembered.
    """

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content.get("added_tokens", [])}
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
        self._words = _Words(tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))

    @cached_property
    def _library(self):
        """The vocabulary's own library, which also splits very long runs of white space."""
        from tokenizers import Tokenizer

        own = Tokenizer.from_file(self._path)
        own.encode_special_tokens = True
        return own

    def encode(self, text: str) -> bytes:
        if _RUNS_OF_SPACE.search(text):
            if _VERY_LONG_SPACE.search(text):
                return array("I", self._library.encode(text, add_special_tokens=False).ids).tobytes()
            return self._words.ids(text)
        first, *parts = text.replace("\n", " \n").split(" ")
        return self._words.ids(first) + b"".join(map(self._words.__getitem__, parts))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return Encoder(path)
