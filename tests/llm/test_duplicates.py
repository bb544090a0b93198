"""Near duplicates and repeated strings against brute force."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import xxhash

from schemashift.llm import repeated_strings, simhash

WORDS = [a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "io", "u")]


def sentence(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def reachable(prints, distance):
    """The smallest place that each fingerprint reaches by links."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= distance and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_components_equal_brute_force(spark):
    rnd = random.Random(5)
    prints = [0, 0, -1]
    for _ in range(12):
        near = rnd.getrandbits(64) - 2 ** 63
        for _ in range(12):
            prints.append(near)
            near ^= sum(1 << b for b in rnd.sample(range(63), rnd.randint(0, 5)))
    docs = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    want = dict(enumerate(reachable(prints, 4)))
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs, 4).collect()} == want
    # entries split into blocks find the same links
    links = simhash.near_links(docs.select(docs.fingerprint.alias("fp")), 4, entry_fingerprints=3).collect()
    own = {p: i for i, p in reversed(list(enumerate(prints)))}
    root = list(range(len(prints)))
    for _ in range(len(prints)):
        for u, v in links:
            root[own[u]] = root[own[v]] = min(root[own[u]], root[own[v]])
    assert [root[own[p]] for p in prints] == [want[own[p]] for p in prints]


def test_texts_without_words_are_linked(documents):
    docs = simhash.with_fingerprint(documents([None, "", " \n", "One two", "one  two", "other words here now"]))
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def removed(texts, length):
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        out.append((bytes(c for c, g in zip(t, gone) if not g), sum(gone), sum(g and not before for g, before in zip(gone, b"\0" + gone))))
    return out


def test_repeated_strings_equal_brute_force(documents):
    rnd = random.Random(9)
    shared = [sentence(rnd, 40) for _ in range(3)]
    texts = [None, "", "short", "na " * 200, sentence(rnd, 300), shared[0], shared[0], shared[1] + "é" * 150]
    texts += [f"{sentence(rnd, rnd.randint(0, 30))} {rnd.choice(shared)[rnd.randint(0, 9):]} {sentence(rnd, 9)}" for _ in range(40)]
    want = removed([(t or "").encode() for t in texts], 64)
    for limit in (repeated_strings.ANCHOR_LIMIT, 500):  # with the small limit, strings of one anchor go to several tasks
        got = repeated_strings.without_repeated(documents(texts), length=64, anchor_limit=limit).collect()
        assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in got} == dict(enumerate(want))
    assert repeated_strings.without_repeated(documents([]), length=64).count() == 0


def test_columns_with_any_name_stay(documents):
    docs = documents(["one two three four " * 20, "one two three four " * 20, None])
    for name in ("ranges", "doc", "fp", "root", "tasks"):
        named = docs.withColumnRenamed("lang", name)
        assert {r[name] for r in repeated_strings.without_repeated(named, length=64).collect()} == {"en"}
        linked = simhash.near_duplicates(simhash.with_fingerprint(named)).collect()
        assert {(r["doc_id"], r["component_id"], r[name]) for r in linked} == {(0, 0, "en"), (1, 0, "en"), (2, 2, "en")}


def test_equal_prefixes():
    codes = np.frombuffer(b"abcabcabd", dtype=np.uint8).astype(np.int64) + 1
    classes = repeated_strings.equal_prefixes(np.r_[codes, 0], 3)
    assert classes[:3].tolist() == classes[3:6].tolist() and len(set(classes[:7].tolist())) == 4


def test_strings_dealt_to_several_tasks_keep_their_hashes():
    """A string has the same hash in every task, whatever is searched beside it there."""
    rnd = random.Random(3)
    crowded, copied = (1, 5, 1, 2, sentence(rnd, 40).encode()), (2, 6, 2, 1, sentence(rnd, 40).encode())
    alone, beside = (next(repeated_strings._search(64)(iter([pd.DataFrame(rows, columns=["anchor", "digest", "n", "tasks", "bytes"])])))
                     for rows in ([crowded], [crowded, copied]))
    want = [xxhash.xxh3_64_intdigest(crowded[4][k:k + 64]) - 2 ** 63 for k in range(len(crowded[4]) - 63)]
    assert alone["string"].tolist() == beside["string"].dropna().tolist() == want
    assert beside.loc[beside["string"].isna(), ["anchor", "start", "end"]].values.tolist() == [[2, 0, len(copied[4]) - 63]]


def test_equal_prefixes_of_long_strings():
    """Strings longer than one sort key, with ends between them, against a comparison of all of them."""
    rnd = random.Random(5)
    for letters in ("ab", "abcdefgh"):
        common = "".join(rnd.choices(letters, k=90))
        texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 9))) + common[rnd.randint(0, 20):rnd.randint(60, 90)] for _ in range(30)]
        joined = "\0".join(texts) + "\0"
        classes = repeated_strings.equal_prefixes(np.array([ord(c) + 1 if c != "\0" else 0 for c in joined]), 40)
        found = {(joined[k:k + 40], classes[k]) for k in range(len(joined) - 40) if "\0" not in joined[k:k + 40]}
        assert len(found) == len({s for s, _ in found}) == len({c for _, c in found})
