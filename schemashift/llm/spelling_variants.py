"""Groups spelling variants of words: each rare word leads to the common one that it probably stands for.

Words that differ by one inserted, deleted or replaced letter have nearly the same letters. The multiset of a word's letters is taken as
a binary vector with one dimension for the k-th occurrence of each letter; such an edit changes one or two of
them. The dimensions are dealt to a few parts. Two vectors that differ in at most d dimensions agree in all parts
but d, so each word is entered under every choice of all parts but d, and words that meet there are compared.
As an edit also leaves the first or the last half of a word as it is, every signature holds one of the halves too, which
keeps words apart that merely share their letters.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.tables import written

#: Letters of the Latin-1 alphabet, by which texts are cut into words.
WORD = r"[A-Za-zÀ-ÿ]+"
PARTS = 4
#: What a word is in a pair: as long as the other, the shorter, or the longer one by a letter.
EQUAL, SHORTER, LONGER = 0, 1, 2


def word_counts(docs: DataFrame, min_letters: int, min_count: int, text: str = "text") -> DataFrame:
    """``word`` (A-Z in lower case) and ``n``, its occurrences in all texts, for long and common enough words."""
    raw = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("word"))
    counted = raw.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return counted.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _parts(word: str) -> list[str]:
    """The dimensions of a word's letters that fall into each part."""
    parts: list[list[str]] = [[] for _ in range(PARTS)]
    for letter, n in Counter(word).items():
        for k in range(n):
            parts[(ord(letter) + k) % PARTS].append(f"{letter}{k}")
    return [" ".join(sorted(part)) for part in parts]


def signatures(word: str) -> list[tuple[int, int]]:
    """(signature, role) pairs of a word; words one edit apart share a signature in fitting roles."""
    parts, length = _parts(word), len(word)
    out = []
    for role, shorter, differing in ((EQUAL, length, 2), (SHORTER, length, 1), (LONGER, length - 1, 1)):
        half = shorter // 2
        halves = (f"<{word[:half]}", f">{word[half + length - shorter:]}")
        for chosen in combinations(range(PARTS), PARTS - differing):
            agreed = "|".join(f"{i}:{parts[i]}" for i in chosen)
            out += [(xxhash.xxh64_intdigest(f"{differing} {shorter} {kept} {agreed}") - 2 ** 63, role) for kept in halves]
    return out


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``n_a``, ``b``, ``n_b``) of the words in ``word`` that are one edit apart, each once."""
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(s, role, word, n) for word, n in zip(batch["word"], batch["n"]) for s, role in signatures(word)]
            yield pd.DataFrame(rows, columns=["signature", "role", "word", "n"])

    entered = written(words.select("word", "n").mapInPandas(enter, "signature long, role int, word string, n long"), "signatures")
    a = entered.select("signature", *(F.col(c).alias(f"{c}_a") for c in ("role", "word", "n")))
    b = entered.select("signature", *(F.col(c).alias(f"{c}_b") for c in ("role", "word", "n")))
    fitting = (F.expr(f"role_a = {EQUAL} and role_b = {EQUAL} and word_a < word_b or role_a = {SHORTER} and role_b = {LONGER}")
               & (F.levenshtein("word_a", "word_b", 1) == 1))
    met = a.join(b, "signature").where(fitting)
    return met.select(F.col("word_a").alias("a"), F.col("n_a"), F.col("word_b").alias("b"), F.col("n_b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to; every step doubles the way covered."""
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("_moved")), "roots")
    while roots.where("_moved").limit(1).count():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = written(roots.drop("_moved").join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
    return roots.drop("_moved")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """One row per distinct word of the texts with the spelling that it probably stands for.

    ``n`` counts the word in all texts and ``n_near`` the words one edit away. ``form`` is the commonest of these (of equally
    common ones the first in code-point order) if it is at least ``ratio`` times as common as the word, and ``form_n`` its count;
    otherwise both are null. ``root`` is where the forms lead in the end, the word itself if it has none. Null and empty
    texts hold no words; no words give no rows.
    """
    words = written(word_counts(docs, min_letters, min_count, text), "words")
    pairs = written(near_words(words), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    common = -F.col("_best.less") >= ratio * F.col("n")
    judged = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("_best.near")).alias("form"),
        F.when(common, -F.col("_best.less")).alias("form_n")), "forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
