"""Finds stretches of words that repeat with a fixed period, and collapses them.

A run is a stretch whose words equal those one period later, at least two periods long, that neither neighbour
continues. Periods up to SHORTEST are found by comparing the words with themselves at every such lag. For longer ones,
runs are sought at scales that double. A scale looks at all windows of a given length and notes the piece with the
smallest hash in each. Inside a run, windows one period apart hold the same words, so their minima are equal pieces one period apart.
Every pair of equal minima at a distance of this scale is a seed, which is extended to both sides as far as
the words agree. The texts of a block are searched together, with a different mark after each, which no run can contain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.pieces import blocks

#: Periods up to this one are searched lag by lag.
SHORTEST = 16
#: Moduli of the hashes that compare stretches of words, with their bases.
MODULI = ((2_147_483_647, 1_000_003), (2_147_483_629, 998_244_353))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _window_extreme(x: np.ndarray, size: int, extreme) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours, by joining windows of doubled length."""
    reach = 1
    while 2 * reach <= size:
        x = extreme(x[:-reach], x[reach:])
        reach *= 2
    return extreme(x[:len(x) - (size - reach)], x[size - reach:]) if size > reach else x


class Stretches:
    """Compares stretches of a sequence of words in constant time, by sums of hashes up to each word."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.sums, self.powers = [], []
        for k, (modulus, base) in enumerate(MODULI):
            p = np.uint64(modulus)
            powers = np.ones(self.n + 1, dtype=np.uint64)
            done = 1
            while done <= self.n:  # base ** i, in steps that double
                step = np.uint64(pow(base, done, modulus))
                powers[done:2 * done] = powers[:min(done, self.n + 1 - done)] * step % p
                done *= 2
            worth = _mixed(words + np.uint64(k + 1)) % p * powers[:-1] % p
            self.sums.append(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(worth)]) % p)
            self.powers.append(powers)

    def equal(self, a: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` on equal those ``lag`` later."""
        same = np.ones(len(a), dtype=bool)
        for (modulus, _), sums, powers in zip(MODULI, self.sums, self.powers):
            p = np.uint64(modulus)
            here, there = (sums[at + length] + p - sums[at] for at in (a, a + lag))
            same &= here % p * powers[lag] % p == there % p
        return same

    def agreement(self, a: np.ndarray, lag: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``a`` on (``back``: before ``a``) equal those ``lag`` later."""
        low = np.zeros(len(a), dtype=np.int64)
        high = a.copy() if back else self.n - a - lag
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a - middle if back else a, lag, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low


def _lag_runs(words: np.ndarray, lag: int, shortest: int) -> np.ndarray:
    """Rows (start, end, period) of the stretches of at least ``shortest`` words that repeat at ``lag``."""
    same = np.concatenate([[False], words[lag:] == words[:-lag], [False]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + lag
    long = end - start >= shortest
    return np.column_stack([start[long], end[long], np.full(long.sum(), lag)])


def _seeds(pieces: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal window minima at distances from ``2 * size`` to ``4 * size``.

    ``pieces`` are hashes of the ``size`` words from each place on; a window holds ``size + 1`` of them.
    A piece that recurs within half its length has a short period itself, and so has the whole patch of words
    that its occurrences cover. Only distances between different patches matter then. They differ by multiples of that
    period, so a pair of patches gives each of these distances once and not all pairs of its occurrences.
    """
    window = size + 1
    least = _window_extreme(pieces, window, np.minimum)
    pad = np.zeros(window - 1, dtype=np.uint64)
    greatest = _window_extreme(np.concatenate([pad, least, pad]), window, np.maximum)
    at = np.flatnonzero(greatest == pieces)
    at = at[np.argsort(pieces[at], kind="stable")]
    value, gap = pieces[at], np.diff(at)
    joined = (value[1:] == value[:-1]) & (gap <= size // 2)
    begins = np.flatnonzero(np.concatenate([[True], ~joined]))
    first, last, value = at[begins], at[np.append(begins[1:], len(at)) - 1], value[begins]
    step = np.gcd.reduceat(np.append(np.where(joined, gap, 0), 0), begins)
    places, lags = [], []
    for k in range(1, len(first)):  # patches of one piece start over half its length apart, so few are in reach
        near = np.flatnonzero((value[k:] == value[:-k]) & (first[k:] - last[:-k] <= 4 * size))
        if not len(near):
            break
        for a, b in _patch_pairs(first, last, step, near, near + k, size):
            places.append(a)
            lags.append(b)
    if not places:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(places), np.concatenate(lags)


def _patch_pairs(first, last, step, a, b, size) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One seed for each distance between the patches ``a`` and ``b``."""
    by = np.gcd(step[a], step[b])
    by = np.where(by == 0, 4 * size, by)
    nearest = first[b] - last[a]
    number = np.minimum(last[b] - first[a] - nearest, 4 * size - nearest) // by + 1
    pair = np.repeat(np.arange(len(a)), number)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(number) - number, number)
    lag = nearest[pair] + nth * by[pair]
    # from the last occurrence in the first patch, or as much before it as the second patch is too short for the lag
    place = np.minimum(last[a][pair], last[b][pair] - lag)
    wanted = (lag >= 2 * size) & (lag < 4 * size)
    yield place[wanted], lag[wanted]


def runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows (start, end, period) of all runs of at least ``shortest`` words, by start, then period.

    ``words`` are unsigned 64-bit integers. The period is the smallest of its run. Stretches are compared by
    hashes; the odds of a wrong result are below one in a billion for a million words.
    """
    n = len(words)
    found = [_lag_runs(words, lag, max(shortest, 2 * lag)) for lag in range(1, min(SHORTEST, n // 2) + 1)]
    size, pieces = 1, _mixed(words)
    stretches = Stretches(words) if n >= 2 * SHORTEST else None
    while 4 * size <= n:
        if 4 * size > SHORTEST:
            place, lag = _seeds(pieces, size)
            # a run holds a whole period's agreement, so at least half of one lies before or after the seed
            half = lag // 2
            ahead, behind = place + lag + half <= n, place >= half
            ahead[ahead] = stretches.equal(place[ahead], lag[ahead], half[ahead])
            behind[behind] = stretches.equal(place[behind] - half[behind], lag[behind], half[behind])
            place, lag = place[ahead | behind], lag[ahead | behind]
            start = place - stretches.agreement(place, lag, back=True)
            end = place + stretches.agreement(place, lag, back=False) + lag
            long = end - start >= np.maximum(shortest, 2 * lag)
            found.append(np.unique(np.column_stack([start, end, lag])[long], axis=0))
        pieces = _mixed(pieces[:-size] + np.uint64(0x9E3779B97F4A7C15) * pieces[size:])
        size *= 2
    rows = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found])
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # multiples of a period repeat over the same stretch; the smallest one counts
    rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])] if len(rows) else rows
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _searched(texts: list[str], shortest: int) -> Iterator[tuple[np.ndarray, str]]:
    """For each text its runs, as rows (start, length, period), and its collapsed words."""
    number: defaultdict = defaultdict(count(len(texts)).__next__)  # smaller numbers mark the ends of texts
    split = [text.encode().split() for text in texts]
    coded = [np.fromiter((*map(number.__getitem__, words), k), dtype=np.uint64, count=len(words) + 1) for k, words in enumerate(split)]
    rows = runs(np.concatenate(coded), shortest)
    begins = np.cumsum([0, *map(len, coded)])
    of_text = np.searchsorted(rows[:, 0], begins)
    for k, words in enumerate(split):
        own = rows[of_text[k]:of_text[k + 1]] - [begins[k], begins[k], 0]
        if len(own):
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 1], -1)
            words = [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]
        yield np.column_stack([own[:, 0], own[:, 1] - own[:, 0], own[:, 2]]), b" ".join(words).decode()


def with_runs(docs: DataFrame, shortest: int = 12, text: str = "text") -> DataFrame:
    """Adds ``runs``, an array of (start, length, period) in words, and ``collapsed``, the text's words without repeats.

    Words are divided by ASCII white space and numbered from 0. Runs have at least ``shortest`` words and two periods, and are
    ordered by start, then period. Of every run only the first period stays in ``collapsed``, where words are joined by one
    space. A null or empty text has no runs and collapses to an empty one. Columns of these names are replaced.
    """
    @F.pandas_udf("struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for block in blocks(batch) for pair in _searched(block, shortest)]
            yield pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), row)) for row in rows.tolist()] for rows, _ in found],
                                "collapsed": [collapsed for _, collapsed in found]})

    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, search(F.col(text)).alias("_found")).select(*kept, "_found.*")
