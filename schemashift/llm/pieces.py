"""Cuts texts into the pieces that a byte-pair vocabulary encodes one by one."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex

#: Letters, contractions, digits and other signs, with the space before them, then white space.
BYTE_LEVEL = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Contractions, runs of letters, single digits and runs of other signs; white space is dropped.
WORD_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""

BLOCK_CHARS = 2_000_000


class Memory(dict):
    """Values by key, made when first asked for.

    Holds at most twice ``limit`` keys: when it is full, only keys asked for again stay.
    """

    def __init__(self, make, limit: int):
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value = self.older.pop(key) if key in self.older else self.make(key)
        return value


@lru_cache(maxsize=None)
def splitter(pattern: str):
    return regex.compile(pattern).findall


@lru_cache(maxsize=None)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def printable_bytes() -> dict[int, str]:
    """The characters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


_PRINTABLE = {b: c for b, c in printable_bytes().items()}


def printable(piece: str) -> str:
    """A piece as byte-level vocabularies write it."""
    return piece.encode().decode("latin-1").translate(_PRINTABLE)


def piece_tokens(piece: str, tokenizer) -> list:
    """The tokens of one piece by the byte-pair model of a tokenizer."""
    return tokenizer.model.tokenize(printable(piece))


@lru_cache(maxsize=None)
def special_tokens(path: str) -> tuple[dict[str, int], re.Pattern | None]:
    """The special strings of a tokenizer file with their ids, and a pattern that captures them."""
    with open(path, encoding="utf-8") as f:
        added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    longest_first = sorted(added, key=len, reverse=True)
    return added, re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None


def stands_alone(word: str) -> bool:
    """Whether the pieces of ``word`` after a space are the same in every text.

    Not so with white space at an edge, which forms one piece with white space beyond it.
    """
    return bool(word) and not word[0].isspace() and not word[-1].isspace()


def blocks(texts: pd.Series, empty: str | bytes = "") -> Iterator[list]:
    """The texts or bytes in order, null as ``empty``, in lists of about BLOCK_CHARS characters.

    Keeps the pieces held at once small, however many texts a batch has.
    """
    block, chars = [], 0
    for text in texts:
        block.append(text or empty)
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block
