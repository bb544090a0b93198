"""Packs tokenised documents into sequences, with certified bounds on their number.

Documents are cut into pieces of at most one sequence; full pieces are sequences of their own.
The others are dealt to partitions of bounded size. Each is packed by best-fit decreasing and gets a lower
bound on its number of sequences from dual-feasible functions. A partition that meets its bound
cannot be packed better and is final. The others exchange documents: their pieces are dealt
anew and packed again, for a few rounds or until none is left. Only piece lengths move,
never texts or token ids.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.pieces import WORD_LEVEL, Memory, load_tokenizer, printable, special_tokens, splitter
from schemashift.llm.tables import written

#: Words whose ids a worker remembers until it forgets those not met again.
CACHE_WORDS = 500_000
#: Characters below this one are never composed with their neighbours and have one lower-case form each.
PLAIN_BELOW = "\u0130"
SIGNS = string.punctuation
#: Pieces packed together in one task.
PARTITION_PIECES = 50_000
ROUNDS = 3


class WordEncoder:
    """Encodes texts word by word into packed ids (little-endian unsigned 32-bit)."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.tokenize = self.tokenizer.model.tokenize
        self.special, self.special_pattern = special_tokens(tokenizer_path)
        self.split = splitter(WORD_LEVEL)
        self.words = Memory(self.of_word, CACHE_WORDS)

    def of_word(self, word: bytes) -> bytes:
        text = word.decode()
        if not text.isascii() and max(text) >= PLAIN_BELOW:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif text.isalpha():
            lower = text.lower()
            if lower != text:
                return self.words[lower.encode()]
            ids = [t.id for t in self.tokenize(text if text.isascii() else printable(text))]
        else:
            letters = text.rstrip(SIGNS)
            if letters != text and letters.isalpha():  # the signs after a word are one piece
                return self.words[letters.encode()] + self.words[text[len(letters):].encode()]
            ids = [t.id for piece in self.split(text.lower()) for t in self.tokenize(printable(piece))]
        return np.array(ids, dtype="<u4").tobytes()

    def of_text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.special_pattern and self.special_pattern.search(text):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.of_text(part)
                            for part in self.special_pattern.split(text))
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@lru_cache(maxsize=None)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    return WordEncoder(tokenizer_path)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """One row per piece of every document: the document's columns but the text, and ``piece`` (from 0),
    ``start``, ``length`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).

    A document is its text's ids and ``end_id``; a null or empty text is that id alone.
    """
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            out = []
            for value in batch:
                ids = encoder.of_text(value) + end
                out.append([{"piece": k, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                            for k, at in enumerate(range(0, len(ids), 4 * capacity))
                            for part in [ids[at:at + 4 * capacity]]])
            yield pd.Series(out, dtype=object)

    made = ("piece", "start", "length", "ids_crc32")
    kept = [c for c in docs.columns if c != text and c not in made]
    return docs.select(*kept, F.explode(cut(F.col(text))).alias("_piece")).select(*kept, "_piece.*")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold pieces of these lengths.

    For each threshold t up to half the capacity, pieces over capacity - t count as full and pieces under t
    as empty; no packing of the changed lengths needs more sequences than one of the real lengths.
    A second family rounds each length down to a multiple of 1 / k of a sequence.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    full = number[-1] - number[capacity - t]
    middle = total[capacity - t] - total[t - 1]
    best = int(np.max(full + -(-middle // capacity), initial=-(-total[-1] // capacity)))
    size = np.arange(capacity + 1)
    for k in range(1, 101):
        scaled = (k + 1) * size
        worth = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)  # in 1 / (k * capacity)
        best = max(best, int(-(-int((count * worth).sum()) // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each piece the position of its sequence's first piece and its offset, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    rooms = 0  # bit r is set if a sequence has room r
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = open_[room].pop()
            if not open_[room]:
                rooms &= ~(1 << room)
        else:
            room, into, n = capacity, i, n + 1
        sequence[i], offset[i] = into, capacity - room
        left = room - length
        if left:
            open_[left].append(into)
            rooms |= 1 << left
    return sequence, offset, n


def _pack_group(capacity: int):
    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_id"], ascending=False)
        lengths = group["length"].to_numpy()
        sequence, offset, n = best_fit_decreasing(lengths, capacity)
        return pd.DataFrame({"_id": group["_id"], "length": lengths, "sequence_id": group["_id"].to_numpy()[sequence],
                             "offset": offset, "_gap": n - fewest_sequences(lengths, capacity)})
    return packed


def best_fit_packing(parts: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES,
                     rounds: int = ROUNDS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids in column ``length``.

    A sequence's number is that of its first piece; its pieces lie at offsets from 0 without gaps. Equal rows are packed separately; a table
    without rows gives none. The packing ends when every partition meets its lower bound, or after ``rounds``.
    """
    parts = written(parts.drop("sequence_id", "offset").withColumn("_id", F.monotonically_increasing_id()), "pieces")
    open_ = parts.where(F.col("length") < capacity).select("_id", "length")
    final = parts.where(F.col("length") == capacity).select(
        "_id", F.col("_id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    n = open_.count()
    for k in range(rounds):
        if not n:
            break
        groups = -(-n // partition_pieces)
        dealt = open_.withColumn("_group", F.pmod(F.xxhash64("_id", F.lit(k)), F.lit(groups)))
        packed = written(dealt.groupBy("_group").applyInPandas(
            _pack_group(capacity), "_id long, length long, sequence_id long, offset long, _gap long"), "packed")
        again = packed.where("_gap > 0")
        n = again.count() if k + 1 < rounds and groups > 1 else 0
        done = packed.where("_gap = 0") if n else packed
        final = final.unionByName(done.select("_id", "sequence_id", "offset"))
        open_ = again.select("_id", "length")
    return parts.join(final, "_id").drop("_id")
