"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

from schemashift.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def test_forms_equal_a_comparison_of_all_pairs(documents):
    rnd = random.Random(5)
    letters = "abcé"
    words = ["".join(rnd.choice(letters) for _ in range(rnd.randint(4, 9))) for _ in range(60)]
    for word in list(words) * 3:  # misspelt for the test
        at = rnd.randrange(len(word))
        words.append(word[:at] + rnd.choice(["", rnd.choice(letters), rnd.choice(letters) + word[at]]) + word[at + 1:])
    often = {w: 5 ** rnd.randint(0, 4) for w in words}
    bag = [w.upper() if rnd.random() < 0.2 else w for w, n in often.items() for _ in range(n)]
    rnd.shuffle(bag)
    texts = [None, "", "12 — 34", *(" ".join(bag[k::50]) for k in range(50))]
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit_apart(w, v)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if kept[v] >= 5 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling_variants.spelling_variants(documents(texts)).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert any(root(w) != form[w] for w in form) and len(form) > 20


def test_no_words_give_no_rows(documents):
    assert spelling_variants.spelling_variants(documents([])).count() == 0
    assert spelling_variants.spelling_variants(documents([None, "", "short words only"])).count() == 0
