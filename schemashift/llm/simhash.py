"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, cut into segments. Two fingerprints that differ in at most ``distance``
bits differ in at most ``distance // segments`` bits of some segment. Every fingerprint is entered in
one table per segment by its value there, and looks up all values in a small Hamming ball around its own;
whole fingerprints that meet are compared. Only distinct fingerprints take part, so copies of a text cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.llm.components import connected_components
from schemashift.llm.tables import written

BLOCK_WORDS = 50_000
#: Fingerprints that meet under one table entry in one task; more are split into blocks that meet pair by pair.
ENTRY_FINGERPRINTS = 50_000
#: Up to so many under one entry are compared directly, pair by pair.
SMALL_ENTRY = 16


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased and words split at ASCII white space. Repeated shingles count each time; fewer
    words than a shingle's are one shingle; no words give 0. A bit is 1 if it is set in over half the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK_WORDS):
        block = words[at:min(at + BLOCK_WORDS, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(block[k:] for k in range(shingle_words)))) if n > 1 or len(words) >= shingle_words \
            else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        # eight one-byte counters per integer: up to 255 rows add up without overflow
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of every text in column ``name``, which is replaced if it exists; 0 for a null or empty text."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, prints(F.col(text)))


def _segment_entries(segment: int, segments: int, radius: int) -> Column:
    low, high = 64 * segment // segments, 64 * (segment + 1) // segments
    value = F.shiftrightunsigned("fp", low).bitwiseAND((1 << (high - low)) - 1)
    balls = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(high - low), r)]
    # of two values that differ, only the one with 0 in their lowest differing bit looks up the other
    looked_up = F.filter(F.lit(np.array(balls, dtype=np.int64)), lambda m: value.bitwiseAND(m).bitwiseAND(-m) == 0)
    return F.transform(looked_up, lambda m: value.bitwiseXOR(m) * segments + segment)


def _entries(fingerprints: DataFrame, distance: int, segments: int) -> DataFrame:
    """``entry`` and ``fp``: each fingerprint under its own value and those of the ball, per segment."""
    entries = F.concat(*(_segment_entries(s, segments, distance // segments) for s in range(segments)))
    return fingerprints.select(F.explode(entries).alias("entry"), "fp")


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed integers it would count the absolute value's bits


def _spanning_links(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Enough links of at most ``distance`` bits to connect all that such links connect."""
    found, rest = [], np.unique(fps)
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            for fp in reached.pop():
                near = _bits_apart(rest, fp) <= distance
                if near.any():
                    found.append((np.full(near.sum(), fp), rest[near]))
                    reached.append(rest[near])
                    rest = rest[~near]
    return found


def _links_of_entries(distance: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def within(entry: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
            found = []
            starts = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]])
            sizes = np.diff(np.r_[starts, len(entry)])
            for start, size in zip(starts[sizes > SMALL_ENTRY].tolist(), sizes[sizes > SMALL_ENTRY].tolist()):
                found += _spanning_links(fp[start:start + size], distance)
            small = np.repeat(sizes <= SMALL_ENTRY, sizes)
            entry, fp = entry[small], fp[small]
            for apart in range(1, min(SMALL_ENTRY, len(fp))):
                near = (entry[apart:] == entry[:-apart]) & (_bits_apart(fp[apart:], fp[:-apart]) <= distance)
                found.append((fp[apart:][near], fp[:-apart][near]))
            u, v = (np.concatenate(x) for x in zip(*found)) if found else (fp[:0], fp[:0])
            return pd.DataFrame({"u": u, "v": v}).query("u != v").drop_duplicates()

        kept = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            entry, fp = np.r_[kept[0], batch["entry"].to_numpy()], np.r_[kept[1], batch["fp"].to_numpy()]
            last = int(np.searchsorted(entry, entry[-1])) if len(entry) else 0
            yield within(entry[:last], fp[:last])
            kept = [entry[last:], fp[last:]]
        yield within(*kept)
    return links


def near_links(fingerprints: DataFrame, distance: int = 4, segments: int = 3,
               entry_fingerprints: int = ENTRY_FINGERPRINTS) -> DataFrame:
    """Links ``u``, ``v`` between fingerprints (long column ``fp``) that differ in at most ``distance`` bits.

    Where many meet under one entry, only links that span their components are returned.
    """
    entries = _entries(fingerprints.select("fp").distinct(), distance, segments)
    crowded = written(entries.groupBy("entry").count().where(F.col("count") > entry_fingerprints), "crowded")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / entry_fingerprints)
    own = F.pmod(F.xxhash64("fp"), blocks)
    pairs = F.when(F.col("count").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                    lambda other: F.greatest(own, other) * blocks + F.least(own, other)))
    if crowded.isEmpty():
        dealt = entries.withColumn("pair", F.lit(0).cast("long"))
    else:
        dealt = entries.join(crowded, "entry", "left").select("entry", "fp", F.explode(pairs).alias("pair"))
    together = dealt.repartition("entry", "pair").sortWithinPartitions("entry", "pair")
    # a task takes the pairs of blocks of an entry one after the other
    return (together.select(F.when(F.col("pair") == 0, F.col("entry")).otherwise(F.xxhash64("entry", "pair")).alias("entry"), "fp")
            .mapInPandas(_links_of_entries(distance), "u long, v long").distinct())


def near_duplicates(docs: DataFrame, distance: int = 4, doc_id: str = "doc_id", name: str = "fingerprint") -> DataFrame:
    """Adds ``component_id``: the smallest id among the documents reachable by links of at most ``distance`` bits.

    ``docs`` has the fingerprints in column ``name``. Rows with equal fingerprints are linked, those
    without words too; null ids are never the smallest unless a component has no other.
    """
    prints = docs.groupBy(F.col(name).alias("fp")).agg(F.min(doc_id).alias("first"))
    prints = written(prints, "prints")
    roots = connected_components(near_links(prints, distance))
    rooted = written(prints.join(roots, prints.fp == roots.node, "left")
                     .select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    smallest = written(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")  # lets the join split a large component
    component = written(rooted.join(smallest, "root").select(F.col("fp").alias("_fp"), "component_id"), "component")
    return docs.drop("component_id").join(component, F.col(name) == F.col("_fp"), "left").drop("_fp")
