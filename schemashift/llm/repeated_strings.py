"""Removes long strings that occur more than once in a corpus, wherever they start.

Every string of ``length`` bytes is filed under the smallest hash among its short substrings, so equal strings
meet under one anchor whatever surrounds them. Neighbouring strings with one anchor form a segment; segments
whose anchor occurs once anywhere are left out, and equal segments are counted instead of moved. The texts of
the others are searched anchor by anchor: their Burrows-Wheeler transform is extended backwards, breadth
first, from strings so short that one number holds them to longer and longer ones. Whenever an extension ends at a place
where neighbouring suffixes are not yet told apart, their common prefix is as long as the string before its extension. The
search stops at ``length``: suffixes still not told apart then begin with the same string of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.tables import written

LENGTH = 200
#: Bytes of the substrings hashed for anchors; a power of two.
ANCHOR_BYTES = 32
#: Strings in a segment at most.
SEGMENT_STRINGS = 1000
#: Bytes searched together (few, so that they stay in a processor's cache), and bytes under one anchor beyond which its
#: segments are dealt to several tasks.
SEARCHED_BYTES = 250_000
ANCHOR_LIMIT = 8_000_000


def _extreme(choose: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """The minimum or maximum of every ``window`` neighbouring values."""
    n, width = len(values) - window + 1, 1
    while 2 * width <= window:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[:n], values[window - width:window - width + n])


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each segment of a text its anchor, first string, number of strings, and whether its anchor occurs twice in it."""
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, bool))
    hashes = (np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < ANCHOR_BYTES:
        left = hashes[:-width]
        hashes = (left ^ left >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    window = length - ANCHOR_BYTES + 1
    anchors = _extreme(np.minimum, hashes, window)
    # a hash is an anchor if it equals the largest anchor of the strings that it lies in
    edge = np.zeros(window - 1, dtype=np.uint64)
    chosen = hashes[hashes == _extreme(np.maximum, np.r_[edge, anchors, edge], window)]
    twice = chosen[1:][chosen[1:] == chosen[:-1]]
    place = np.arange(n)
    changes = np.r_[True, anchors[1:] != anchors[:-1]]
    begun = np.maximum.accumulate(np.where(changes, place, 0))
    first = np.flatnonzero((place - begun) % SEGMENT_STRINGS == 0)
    return anchors[first].view(np.int64), first, np.diff(np.r_[first, n]), np.isin(anchors[first], twice) if len(twice) else np.zeros(len(first), bool)


def _suffix_order(order: np.ndarray, starts: np.ndarray, room: np.ndarray, covered: int, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` codes, by doubling prefixes; codes beyond an end do not count.

    ``order`` holds the suffixes in the order of their first ``covered`` codes, ``starts`` tells where these change, and
    ``room`` how many codes lie between each place and the next end. Only suffixes not yet told apart are sorted again.
    """
    order, bits = order.copy(), len(order).bit_length()
    rows = np.arange(len(order))
    ranks = np.empty(len(order), dtype=np.int64)
    places = order
    while True:
        ranks[places] = np.maximum.accumulate(np.where(starts, rows, 0))
        tied = ~(starts & np.r_[starts[1:], True]) & (room[places] >= covered)
        rows, places = rows[tied], places[tied]
        if covered >= depth or not len(rows):
            return order
        keys = ranks[places] << bits | ranks[places + covered]
        if 3 * bits < 64:  # two ranks and a place fit one number, which sorts faster than places by their keys
            keys = np.sort(keys << bits | places)
            places, keys = keys & ((1 << bits) - 1), keys >> bits
        else:
            by_key = np.argsort(keys)
            places, keys = places[by_key], keys[by_key]
        order[rows] = places
        starts = np.r_[True, keys[1:] != keys[:-1]]
        covered *= 2


def equal_prefixes(codes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each place of a text (bytes plus one; 0 ends a string, and the last), a class: places of one class begin with
    the same ``length`` codes. Places with an end among these have classes of no meaning.
    """
    n = len(codes)
    codes = (np.cumsum(np.bincount(codes) > 0) - 1)[codes]  # numbered without gaps, so that more of them fit one key
    bits = max(1, int(codes.max()).bit_length())
    known = min(length, 63 // bits)
    keys = codes.copy()
    for k in range(1, known):
        keys <<= bits
        keys[:-k] |= codes[k:]
    order = np.argsort(keys)
    keys = keys[order]
    change = keys[1:] ^ keys[:-1]
    ends = np.flatnonzero(codes == 0)
    room = (np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)).astype(np.int32)
    codes = codes.astype(np.int16)
    apart = np.r_[False, change != 0, True]  # whether a common prefix shorter than length ends before a row
    order = _suffix_order(order, np.r_[True, apart[1:n]], room, known, length)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    transform = codes[order - 1]  # the Burrows-Wheeler transform; order - 1 is -1, the last place, for the first suffix
    extended = place[order - 1]  # where a row goes when its suffix is extended backwards
    first = codes[order]
    starts = np.r_[True, first[1:] != first[:-1]]
    # the search begins with the strings of one key that differ from the next in their last code alone
    edges = np.flatnonzero(np.r_[True, apart[1:]])
    low, high = edges[:-1], edges[1:]
    new = np.r_[change, 0][high - 1] >> bits == 0
    new &= (high < n) & (room[order[low]] >= known)
    low, high = low[new], high[new]
    for _ in range(known, length):
        if not len(low):
            break
        sizes = high - low
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
        of = np.repeat(np.arange(len(low)), sizes)
        inner = transform[rows] != 0
        reached = np.sort(extended[rows[inner]] << 32 | of[inner])
        if not len(reached):
            break
        of, rows = reached & 0xFFFFFFFF, reached >> 32
        begins = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1] + 1) | (of[1:] != of[:-1]) | starts[rows[1:]]])
        low, high = rows[begins], rows[np.r_[begins[1:], len(rows)] - 1] + 1
        new = ~apart[high]
        low, high = low[new], high[new]
        apart[high] = True
    classes = np.empty(n, dtype=np.int64)
    classes[order] = np.cumsum(apart[:n])
    return classes


def repeated(texts: list[bytes], counts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string of the texts, one text after the other, occurs at least twice; and the number of each text's first string.

    ``counts`` tells how often each text occurs; all are at least ``length`` bytes long.
    """
    codes = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    codes[ends - 1] = 0
    classes = equal_prefixes(codes, length)
    strings = sizes - length + 1
    begins = np.cumsum(strings) - strings
    own = classes[np.arange(strings.sum()) + np.repeat(ends - sizes - 1 - begins, strings)]
    return np.bincount(own, weights=np.repeat(counts, strings))[own] > 1, begins


def _key(text):
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("doc")


def _segments_of(length: int):
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, parts = [], []
            for doc, text in zip(batch["doc"], batch["text"]):
                data = (text or "").encode()
                anchors, first, strings, twice = segments(data, length)
                digests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (first + strings + length - 1).tolist())]
                docs += [doc] * len(first)
                parts.append((anchors, np.array(digests, dtype=np.uint64).view(np.int64), first, strings, twice))
            if parts:
                columns = dict(zip(("anchor", "digest", "first", "strings", "twice"), map(np.concatenate, zip(*parts))))
                yield pd.DataFrame({"doc": docs, **columns})
    return found


def _cut_out(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # of copies within a task one is enough
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"]):
                if bytes(doc) not in seen:
                    seen.add(bytes(doc))
                    data = text.encode()
                    rows += [(w["anchor"], w["digest"], w["n"], w["tasks"], data[w["first"]:w["first"] + w["strings"] + length - 1]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "n", "tasks", "bytes"])
    return cut


def _search(length: int):
    """Finds repeated strings among the segments of each anchor, given in order of anchor and digest."""
    def results(rows: list[tuple]) -> pd.DataFrame:
        anchors, digests, counts, tasks = (np.array([r[i] for r in rows]) for i in range(4))
        often, begins = repeated([r[4] for r in rows], counts, length)
        edge = np.zeros(len(often) + 1, dtype=bool)
        edge[begins] = edge[-1] = True
        alone = np.repeat(tasks == 1, np.diff(np.r_[begins, len(often)]))  # else other tasks hold strings of this anchor too
        often &= alone
        start = np.flatnonzero(often & (edge[:-1] | ~np.r_[False, often[:-1]]))
        end = np.flatnonzero(often & (edge[1:] | ~np.r_[often[1:], False])) + 1
        others = np.flatnonzero(~alone)
        of = np.searchsorted(begins, np.r_[start, others], "right") - 1
        start, end, certain = np.r_[start, others] - begins[of], np.r_[end, others + 1] - begins[of], np.arange(len(of)) < len(start)
        strings = np.zeros(len(of), dtype=np.int64)
        for i in np.flatnonzero(~certain):
            strings[i] = xxhash.xxh3_64_intdigest(rows[of[i]][4][start[i]:end[i] + length - 1]) - 2 ** 63
        return pd.DataFrame({"anchor": anchors[of], "digest": digests[of], "start": start, "end": end,
                             "n": pd.arrays.IntegerArray(counts[of], certain), "string": pd.arrays.IntegerArray(strings, certain)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("anchor", "digest", "n", "tasks", "bytes"))):
                if rows and row[:2] == rows[-1][:2]:
                    continue
                if size > SEARCHED_BYTES and row[0] != rows[-1][0]:
                    yield results(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield results(rows)
    return search


def repeated_ranges(docs: DataFrame, length: int = LENGTH, anchor_limit: int = ANCHOR_LIMIT, text: str = "text") -> DataFrame:
    """``doc`` (the MD5 digest of a text) and ``ranges``: for each text with repeated strings, where they start."""
    keyed = docs.select(_key(F.col(text)), F.col(text).alias("text"))
    all_ = written(keyed.mapInPandas(_segments_of(length), "doc binary, anchor long, digest long, first int, strings int, twice boolean"), "segments")
    several = all_.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice").select("anchor")
    shared = written(all_.join(several, "anchor"), "shared")
    distinct = shared.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "strings")).alias("at"))
    distinct = written(distinct, "distinct")
    sizes = distinct.groupBy("anchor").agg(F.ceil(F.sum(F.col("at.strings") + length) / anchor_limit).alias("tasks"))
    crowded = written(sizes.where("tasks > 1"), "crowded")  # few, so that the join need not bring an anchor's rows together
    wanted = (distinct.join(crowded, "anchor", "left").withColumn("tasks", F.coalesce("tasks", F.lit(1))).groupBy("at.doc")
              .agg(F.collect_list(F.struct("anchor", "digest", "n", "tasks", "at.first", "at.strings")).alias("wanted")))
    texts = keyed.join(wanted, "doc").mapInPandas(_cut_out(length), "anchor long, digest long, n long, tasks long, bytes binary")
    dealt = texts.repartition("anchor", F.pmod("digest", "tasks")).sortWithinPartitions("anchor", "digest")
    found = written(dealt.mapInPandas(_search(length), "anchor long, digest long, start int, end int, n long, string long"), "found")
    often = found.where("string is not null").groupBy("string").agg(F.sum("n").alias("total")).where("total > 1").select("string")
    certain = found.where("string is null").unionByName(found.join(often, "string")).select("anchor", "digest", "start", "end")
    return (shared.join(certain, ["anchor", "digest"])
            .groupBy("doc").agg(F.collect_set(F.struct((F.col("first") + F.col("start")).alias("start"),
                                                       (F.col("first") + F.col("end")).alias("end"))).alias("ranges")))


def without_repeated(docs: DataFrame, length: int = LENGTH, anchor_limit: int = ANCHOR_LIMIT, text: str = "text",
                     as_text: bool = False) -> DataFrame:
    """Adds ``kept`` (binary, or with ``as_text`` a string without characters cut in two), ``n_removed`` and ``n_spans`` to every document.

    Each byte of the UTF-8 text that lies in a string of ``length`` bytes which also starts anywhere else, in the
    same text or another, is removed; ``n_spans`` counts the runs removed. Strings don't cross texts.
    A null text counts as empty, and texts shorter than ``length`` stay whole.
    """
    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_removed long, n_spans long")
    def removed(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for value, starts in zip(texts, ranges):
            data, kept, end, spans = (value or "").encode(), [], 0, 0
            for a, b in sorted((r["start"], r["end"]) for r in (starts if starts is not None else ())):
                if a > end or not spans:
                    kept.append(data[end:a])
                    spans += 1
                end = max(end, b + length - 1)
            kept.append(data[end:])
            rest = b"".join(kept)
            out.append((rest.decode(errors="ignore") if as_text else rest, len(data) - len(rest), spans))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    ranges = repeated_ranges(docs, length, anchor_limit, text).select(F.col("doc").alias("_doc"), F.col("ranges").alias("_ranges"))
    carried = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    return (docs.join(ranges, F.unhex(F.md5(F.coalesce(text, F.lit("")))) == F.col("_doc"), "left")
            .select(*carried, removed(F.col(text), F.col("_ranges")).alias("_removed")).select(*carried, "_removed.*"))
