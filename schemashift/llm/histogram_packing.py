"""Packs tokenised documents into padded sequences by the counts of their lengths.

Documents longer than a sequence are cut; every piece then has one of ``capacity`` lengths, so a histogram
of lengths says all that a packing needs. Lengths are placed longest first, each into the shortest
packs that have room. A pack here is a pattern of lengths with the number of sequences that follow it, so the work
depends on the capacity and not on how many documents there are. Afterwards the k-th piece of
a length takes the k-th place that the patterns have for it.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemashift.llm.pieces import BYTE_LEVEL, Memory, load_tokenizer, piece_tokens, special_tokens, splitter, stands_alone
from schemashift.llm.tables import written

#: Words whose ids a worker remembers until it forgets those not met again.
CACHE_WORDS = 500_000
#: More than the number of pieces of one length, so that (length, rank) fits one integer.
RANKS = 1 << 48


class ByteLevelEncoder:
    """Encodes texts word by word into packed ids (little-endian unsigned 32-bit)."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.special, self.special_pattern = special_tokens(tokenizer_path)
        self.split = splitter(BYTE_LEVEL)
        self.pieces = Memory(self.of_piece, CACHE_WORDS)
        self.words = Memory(self.after_space, CACHE_WORDS)

    def of_piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in piece_tokens(piece, self.tokenizer)]).tobytes()

    def after_space(self, word: str) -> bytes | None:
        """Ids of a word and the space before it; None if its pieces depend on the text around."""
        if word.isalpha():  # one piece
            return self.of_piece(f" {word}")
        letters = word.rstrip(string.punctuation)
        if letters != word and letters.isalpha():  # the signs after a word are one piece
            return self.words[letters] + self.pieces[word[len(letters):]]
        before, line, after = word.partition("\n")
        if line and before and after and not before[-1].isspace() and not after[0].isspace():
            return self.words[before] + self.pieces[line] + self.by_pieces(after)
        return self.by_pieces(f" {word}") if stands_alone(word) else None

    def by_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def of_text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.special_pattern and self.special_pattern.search(text):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.of_text(part)
                            for part in self.special_pattern.split(text))
        first, *words = text.split(" ")
        if not words or first and not first[-1].isspace():
            try:
                return self.by_pieces(first) + b"".join(map(self.words.__getitem__, words))
            except TypeError:
                pass
        return self.by_pieces(text)


@lru_cache(maxsize=None)
def byte_level_encoder(tokenizer_path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(tokenizer_path)


@dataclass
class Pattern:
    """Lengths that share a sequence, in order, and how many sequences follow the pattern."""
    lengths: tuple[int, ...]
    count: int


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold as many pieces of each length as ``histogram`` says."""
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in sorted(histogram, reverse=True):
        left, room = histogram[length], capacity
        while left:
            while room >= length and not by_room[room]:
                room -= 1
            if room < length:
                by_room[capacity - length].append(Pattern((length,), left))
                break
            pack = by_room[room][-1]
            filled = min(pack.count, left)
            by_room[room - length].append(Pattern((*pack.lengths, length), filled))
            left -= filled
            pack.count -= filled
            if not pack.count:
                by_room[room].pop()
    return [pack for packs in by_room for pack in packs]


def places(patterns: list[Pattern]) -> pd.DataFrame:
    """The places of the patterns, one row per run of equal ones: ``key`` of its first piece (length and rank among
    the pieces of that length), ``sequence`` of that piece, and the ``offset`` there."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rows.append((length * RANKS + taken[length], sequence, offset))
            taken[length] += pattern.count
            offset += length
        sequence += pattern.count
    return pd.DataFrame(rows, columns=["key", "sequence", "offset"], dtype="int64").sort_values("key", ignore_index=True)


def ranked_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """One row per piece of every document: the document's columns but the text, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``, and
    ``_task`` and ``_nth``, the piece's rank among those of its length in its task."""
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf("array<struct<start long, length long, ids_crc32 long, doc_tokens long, _nth long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, met = byte_level_encoder(tokenizer_path), Counter()
        for batch in batches:
            out = []
            for value in batch:
                ids = encoder.of_text(value) + end
                parts = []
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    parts.append({"start": at // 4, "length": length, "ids_crc32": zlib.crc32(part),
                                  "doc_tokens": len(ids) // 4, "_nth": met[length]})
                    met[length] += 1
                out.append(parts)
            yield pd.Series(out, dtype=object)

    made = {"start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "_task", "_nth"}
    kept = [c for c in docs.columns if c != text and c not in made]
    cut_docs = docs.select(*kept, F.spark_partition_id().alias("_task"), cut(F.col(text)).alias("_pieces"))
    return cut_docs.select(*kept, "_task", F.explode("_pieces").alias("_piece")).select(*kept, "_task", "_piece.*")


def pack_by_histogram(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """One row per piece of every document with its place: ``sequence_id`` (from 0) and ``offset``, gapless from 0.

    A document is the ids of its text and ``end_id``; a null or empty text is that id alone. Only documents over
    ``capacity`` ids are cut. Equal rows are packed separately; a table without rows gives none. Columns of the
    names made here are replaced, and all others but the text stay.
    """
    pieces = written(ranked_pieces(docs, tokenizer_path, capacity, end_id, text), "pieces")
    by_task = pieces.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = written(by_task.withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), "ranks")
    histogram = {r["length"]: r["n"] for r in first.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most capacity
    plan = pieces.sparkSession.sparkContext.broadcast(places(shortest_pack_first(histogram, capacity)))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key, table = (length * RANKS + rank).to_numpy(), plan.value
        run = np.searchsorted(table["key"].to_numpy(), key, side="right") - 1
        return pd.DataFrame({"sequence_id": table["sequence"].to_numpy()[run] + key - table["key"].to_numpy()[run],
                             "offset": table["offset"].to_numpy()[run]})

    ranked = pieces.join(first.drop("_n"), ["length", "_task"])
    placed = ranked.withColumn("_place", place(F.col("length"), F.col("_first") + F.col("_nth")))
    return placed.select(*[c for c in pieces.columns if not c.startswith("_") or c in docs.columns], "_place.*")
