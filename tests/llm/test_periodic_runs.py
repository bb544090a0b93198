"""Periodic runs against a search of every lag."""

import random

import numpy as np
import pytest

from schemashift.llm import periodic_runs


def by_every_lag(words, shortest=12):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - at >= max(shortest, 2 * lag) and end > at:
                found.setdefault((at, end + lag), lag)
            at = end + 1
    return sorted(((start, end, lag) for (start, end), lag in found.items()), key=lambda r: (r[0], r[2]))


def invented_words(rnd):
    """Words from a small vocabulary with repeats within repeats, made up for the test."""
    some, size = rnd.choice([1, 2, 3, 50]), rnd.randint(0, 500)
    words = []
    while len(words) < size:
        part = [rnd.randrange(some) for _ in range(rnd.randint(1, 80))]
        words += (part * rnd.randint(1, 6))[:rnd.randint(1, 300)]
        if rnd.random() < 0.4:
            words += words[-rnd.randint(1, len(words)):]
    return words[:size]


@pytest.mark.parametrize("shortest_scale", [4, periodic_runs.SHORTEST])
def test_runs_equal_a_search_of_every_lag(monkeypatch, shortest_scale):
    monkeypatch.setattr(periodic_runs, "SHORTEST", shortest_scale)
    rnd = random.Random(3)
    for _ in range(250):
        words = invented_words(rnd)
        got = periodic_runs.runs(np.array(words, dtype=np.uint64))
        assert [tuple(r) for r in got.tolist()] == by_every_lag(words)


def test_texts_of_one_block_are_apart(documents):
    rnd = random.Random(4)
    texts = [" ".join(f"w{w}" for w in invented_words(rnd)) for _ in range(40)]
    texts += [None, "", " \t\n", "same same", "la " * 500_000, "é 日 " * 20, *texts[:3]]
    docs = documents(texts).withColumnRenamed("lang", "runs")
    for r in periodic_runs.with_runs(docs).collect():
        words = [w.decode() for w in (texts[r["doc_id"]] or "").encode().split()]
        want = by_every_lag(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [(s.start, s.start + s.length, s.period) for s in r["runs"]] == want
        repeated = {i for start, end, period in want for i in range(start + period, end)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic_runs.with_runs(documents([])).count() == 0
