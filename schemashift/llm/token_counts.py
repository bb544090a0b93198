"""Token counts of whole texts by a two-tier lookup of lengths.

A text's tokens are the sum over its words, and a few words make up most of any text. The
first tier is a table of frequent pieces and their token counts, computed once and
broadcast: the vocabulary's own entries, which its training merged because they were
frequent, so the table is never longer than the vocabulary. Words it lacks are encoded
where they occur and remembered by the Python worker. No word or piece is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.pieces import (BYTE_LEVEL, Memory, load_tokenizer, piece_tokens, printable_bytes, special_tokens,
                                    splitter, stands_alone)

#: Words that a worker remembers until it forgets those not met again.
CACHE_WORDS = 250_000


def frequent_piece_lengths(tokenizer_path: str) -> dict[str, int]:
    """Token counts of the vocabulary entries that are pieces by themselves."""
    tokenizer = load_tokenizer(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    to_byte = {c: b for b, c in printable_bytes().items()}
    split = splitter(BYTE_LEVEL)
    lengths = {}
    for entry in vocabulary:
        try:
            piece = bytes(map(to_byte.__getitem__, entry)).decode()
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character
        if split(piece) == [piece]:
            lengths[piece] = len(piece_tokens(piece, tokenizer))
    return lengths


class TokenCounter:
    """Counts the tokens of texts word by word."""

    def __init__(self, tokenizer_path: str, frequent: dict[str, int]):
        self.tokenizer, self.frequent = load_tokenizer(tokenizer_path), frequent
        self.special, self.special_pattern = special_tokens(tokenizer_path)
        self.split = splitter(BYTE_LEVEL)
        self.words = Memory(self.after_space, CACHE_WORDS)

    def after_space(self, word: str) -> int | None:
        """Tokens of a word and the space before it; None if its pieces depend on the text around."""
        return self.by_pieces(f" {word}") if stands_alone(word) else None

    def by_pieces(self, text: str) -> int:
        return sum(self.frequent.get(p) or len(piece_tokens(p, self.tokenizer)) for p in self.split(text))

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special_pattern and self.special_pattern.search(text):
            return sum(1 if part in self.special else self.of_text(part) for part in self.special_pattern.split(text))
        first, *words = text.split(" ")
        if not words or first and not first[-1].isspace():
            try:
                return self.by_pieces(first) + sum(map(self.words.__getitem__, words))
            except TypeError:
                pass
        return self.by_pieces(text)


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Counts are those of the byte-level ``tokenizers`` file at ``tokenizer_path`` without tokens
    added around a text; special strings inside a text count as one token. A null or empty text
    has 0 tokens. Columns of these names are replaced; all others stay.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_piece_lengths(tokenizer_path))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = TokenCounter(tokenizer_path, frequent.value)
        for batch in batches:
            yield pd.Series(map(_counters[tokenizer_path].of_text, batch), dtype="int64")

    return (docs.withColumn("n_tokens", counted(F.col(text)))
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
