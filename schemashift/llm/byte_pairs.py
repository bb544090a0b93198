"""Byte-level byte-pair encoding and decoding on padded numpy matrices.

The distinct pieces of a block of texts are grouped by length into matrices of token ids, one
piece a row. Each round, every row merges its leftmost pair of minimum rank; as
every row still at work loses exactly one token, dropping the merged places leaves a matrix
one column narrower. Rows without a mergeable pair leave. Pairs are found in an
open-addressing hash table.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.pieces import BYTE_LEVEL, blocks, splitter, stands_alone

#: Words, and pieces, whose ids a worker remembers until it forgets those not met again.
CACHE_WORDS = 250_000
#: Token ids of a matrix at most, unless a single piece is longer.
MATRIX_IDS = 1_000_000
#: Pieces of so many bytes are merged alone, all occurrences of a pair at once.
LONG_PIECE = 2000
NO_RANK = np.int32(2**31 - 1)


class BytePairs:
    """A vocabulary of byte strings by rank, as ``.tiktoken`` files list them."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank)
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks]
        self._build(np.array([k for k, _ in pairs], dtype=np.int64), np.array([r for _, r in pairs], dtype=np.int32))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _build(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, NO_RANK, dtype=np.int32)
        at = self._slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]  # of several keys for one slot the last stays
            placed = self.keys[at] == keys
            self.ranks[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the merged pairs; NO_RANK where two tokens don't merge or either is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        at = self._slot(keys)
        found = self.ranks[at]
        found[self.keys[at] != keys] = NO_RANK
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        at, keys = at[open_], keys[open_]
        while len(open_):
            at = (at + 1) & self.mask
            held = self.keys[at]
            hit = held == keys
            found[open_[hit]] = self.ranks[at[hit]]
            on = ~hit & (held != -1)
            open_, at, keys = open_[on], at[on], keys[on]
        found[(left < 0) | (right < 0)] = NO_RANK
        return found

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, packed as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        start = int(np.searchsorted(lengths[order], 1))
        long_ = int(np.searchsorted(lengths[order], LONG_PIECE))
        for i in order[long_:].tolist():
            out[i] = self._merge_long(pieces[i])
        order = order[:long_]
        while start < len(order):
            # one bucket: lengths within a quarter of the shortest, so little of the matrix is padding
            shortest = int(lengths[order[start]])
            end = int(np.searchsorted(lengths[order], shortest + shortest // 4, side="right"))
            end = min(end, start + max(1, MATRIX_IDS // (shortest + shortest // 4)))
            rows = order[start:end]
            self._merge([pieces[i] for i in rows], rows, out)
            start = end
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The ids of one long piece. A round merges the pair of minimum rank wherever it occurs.

        That equals merging one occurrence after the other unless a merge makes a pair of still lower rank;
        then the round ends with that merge.
        """
        ids = self.of_byte[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pair_ranks(ids[:-1], ids[1:])
        while len(ranks):
            rank = ranks.min()
            if rank == NO_RANK:
                break
            at = np.flatnonzero(ranks == rank)
            if len(at) > 1:  # of overlapping occurrences (a a a) every second one, from the left
                begins = np.r_[True, np.diff(at) > 1]
                run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            # when an occurrence is merged, those left of it already are and those right of it are not
            before = np.where(np.r_[False, at[1:] - at[:-1] == 2], rank, ids[np.maximum(at - 1, 0)])
            before[at == 0] = -1
            after = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            merged = np.full(len(at), rank)
            left, right = self.pair_ranks(before, merged), self.pair_ranks(merged, after)
            lower = np.flatnonzero(np.minimum(left, right) < rank)
            if len(lower):
                at, left, right = at[:lower[0] + 1], left[:lower[0] + 1], right[:lower[0] + 1]
            adjacent = np.flatnonzero(at[1:] - at[:-1] == 2)
            right[adjacent] = left[adjacent + 1]  # the pair of two merged neighbours
            ids[at] = rank
            ranks[at[at > 0] - 1] = left[at > 0]
            inner = at + 1 < len(ranks)
            ranks[at[inner] + 1] = right[inner]
            # the pair right of a merged one takes its place
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
        return ids.astype("<u4").tobytes()

    def _merge(self, pieces: list[bytes], rows: np.ndarray, out: list[bytes]) -> None:
        width = max(map(len, pieces))
        packed = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        ids = self.of_byte[packed].reshape(len(pieces), width)
        ids[np.arange(width) >= np.array([len(p) for p in pieces])[:, None]] = -1
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        while len(rows):
            n, width = ids.shape
            best = ranks.argmin(axis=1) if width > 1 else np.zeros(n, dtype=np.int64)
            line = np.arange(n)
            rank = ranks[line, best] if width > 1 else np.full(n, NO_RANK)
            done = rank == NO_RANK
            if done.any():
                left = ids[done]
                ends = 4 * (left >= 0).sum(axis=1).cumsum()
                packed = left[left >= 0].astype("<u4").tobytes()
                for row, start, end in zip(rows[done].tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                    out[row] = packed[start:end]
                rows, ids, ranks, best, rank = rows[~done], ids[~done], ranks[~done], best[~done], rank[~done]
                n, line = len(rows), np.arange(len(rows))
                if not n:
                    return
            ids[line, best] = rank  # a token's id is its rank
            keep = np.ones((n, width), dtype=bool)
            keep[line, best + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            if width == 2:
                ranks = np.empty((n, 0), dtype=np.int32)
                continue
            keep = np.ones((n, width - 1), dtype=bool)
            keep[line, np.minimum(best + 1, width - 2)] = False  # the pair right of the merged one
            ranks = ranks[keep].reshape(n, width - 2)
            after = best < width - 2
            ranks[line[after], best[after]] = self.pair_ranks(ids[line[after], best[after]], ids[line[after], best[after] + 1])
            before = best > 0
            ranks[line[before], best[before] - 1] = self.pair_ranks(ids[line[before], best[before] - 1],
                                                                     ids[line[before], best[before]])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Recent:
    """Ids by key; when it holds ``limit`` keys, only those asked for again stay."""

    def __init__(self, limit: int):
        self.limit, self.newer, self.older = limit, {}, {}

    def missing(self, keys: set[str]) -> list[str]:
        """The keys that it lacks, for the caller to add."""
        if len(self.newer) > self.limit:
            self.newer, self.older = {}, self.newer
        keys = keys.difference(self.newer)
        again = keys.intersection(self.older)
        self.newer.update(zip(again, map(self.older.pop, again)))
        return list(keys - again)


class Encoder:
    """Encodes blocks of texts and remembers the ids of words that follow a space."""

    def __init__(self, path: str):
        self.vocabulary, self.split = BytePairs(path), splitter(BYTE_LEVEL)
        self.words, self.pieces = Recent(CACHE_WORDS), Recent(CACHE_WORDS)

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        cut = list(map(self.split, texts))
        missing = self.pieces.missing(set().union(*cut))
        self.pieces.newer.update(zip(missing, self.vocabulary.encode([m.encode() for m in missing])))
        return [b"".join(map(self.pieces.newer.__getitem__, c)) for c in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, packed as little-endian unsigned 32-bit integers."""
        cut = [text.split(" ") for text in texts]
        missing = self.words.missing(set().union(*(words[1:] for words in cut)))
        alone = list(filter(stands_alone, missing))
        known = self.words.newer
        known.update(dict.fromkeys(missing))  # None: the pieces depend on the text around
        known.update(zip(alone, self._by_pieces([f" {word}" for word in alone])))
        firsts = self._by_pieces([words[0] for words in cut])
        out: list[bytes | None] = []
        for first, words in zip(firsts, cut):
            found = list(map(known.__getitem__, words[1:]))
            apart = None not in found and (not found or words[0] and not words[0][-1].isspace())
            out.append(first + b"".join(found) if apart else None)
        whole = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(whole, self._by_pieces([texts[i] for i in whole])):
            out[i] = ids
        return out


@lru_cache(maxsize=None)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encoded(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (binary, little-endian unsigned 32-bit) to every row.

    A null or empty text has no ids. A column of this name is replaced; all others stay.
    """
    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([i for b in blocks(batch) for i in encoder(path).encode(b)], dtype=object)

    return docs.withColumn("token_ids", ids(F.col(text)))


def round_trip(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Encodes and decodes every text; adds ``n_tokens`` and SHA-256 digests of ids and decoded bytes.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers, ``decoded_sha256``
    over the bytes that the ids stand for. A null or empty text has no ids and no bytes.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for block in blocks(batch):
                for packed in encoder(path).encode(block):
                    back = encoder(path).vocabulary.decode(np.frombuffer(packed, dtype="<u4"))
                    rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(back).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    kept = [c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")]
    return docs.withColumn("_digests", digests(F.col(text))).select(*kept, "_digests.*")
