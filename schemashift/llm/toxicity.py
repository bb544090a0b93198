"""Toxicity of documents after undoing disguised spelling.

A word written with digits, signs, stretched letters or gaps ("m0r0n", "stuuupid", "i d i o t") is a noisy
form of a plain one. Each of its characters offers the letters it may stand for; the Viterbi algorithm finds
the likeliest path through this lattice under a character model of three letters, counted over all documents.
Restored words and their beginnings are the evidence: those significantly commoner in toxic training documents get weights,
and a logistic curve turns a document's sum into a score. How sure a weight must be, and the curve, are
chosen on documents that the weights were not learnt from.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.llm.pieces import Memory, blocks
from schemashift.llm.tables import written

#: Letters that a sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}
SEPARATORS = "._-*~'`|/\\"
SIGN_COST, GAP_COST, REPEAT_COST = 0.5, 0.5, 0.5

#: Position in the model of each Latin-1 character: a-z, accented letters, 0 for all others.
ALPHABET = np.zeros(256, dtype=np.int32)
ALPHABET[97:123] = np.arange(1, 27)
ALPHABET[224:256] = np.arange(27, 59)
CODES = ALPHABET.tolist()
SIZE = 59

LETTER, DOUBLED = re.compile(r"[^\W\d_]"), re.compile(r"([^\W\d_])\1")
#: A letter three times in a row, or two doubled letters side by side.
CROWDED = re.compile(r"([^\W\d_])\1(?:\1|([^\W\d_])\2)")
SIGN = re.compile(r"[\d@$!+._\-*~'`|/\\]")
#: Three or more pieces of one or two characters with white space between them.
SPACED = re.compile(r"(?<!\S)\S{1,2}(?:\s++\S{1,2}(?!\S)){2,}")
EDGES = " \t\n\r.,;:?!\"'()[]{}<>#*%&|=~`/\\-_"
STARTS = EDGES.replace("!", "")

#: Places in the table of weights, which features share by their hash.
SLOTS = 2 ** 22
#: By how many standard errors a weight may be lowered; the labels decide.
CERTAINTIES = (2.0, 3.0, 4.0)
#: Labelled documents that are learnt from at most, and the parts by which they judge each other.
TRAINING_DOCUMENTS = 50_000
FOLDS = 4
#: Features counted in a task before their counts are passed on.
COUNTED = 200_000
#: Words that a worker remembers, and words or runs whose values are larger.
CACHE_WORDS, CACHE_LARGE = 100_000, 20_000


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three characters follow each other, over all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE ** 3, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                codes = ALPHABET[np.frombuffer("  ".join(["", *block, ""]).lower().encode("latin-1", "replace"), dtype=np.uint8)]
                total += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=SIZE ** 3)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    counts = np.zeros(SIZE ** 3)
    for row in rows.collect():  # at most SIZE ** 3
        counts[row["at"]] = row["n"]
    return counts.reshape(SIZE, SIZE, SIZE)


def disguised(word: str) -> bool:
    """Whether a word mixes letters with signs, has only signs that stand for letters, or repeats a letter."""
    if word.isalpha():
        return DOUBLED.search(word) is not None
    if LETTER.search(word):
        return bool(SIGN.search(word) or DOUBLED.search(word))
    return bool(word) and STANDS_FOR.keys() >= set(word)


class Restorer:
    """Finds the plain form of disguised words under character counts."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0) + 0.5
        by_pair = pairs / pairs.sum(axis=1, keepdims=True)
        self.cost = (-np.log((counts + 5 * by_pair) / (counts.sum(axis=2, keepdims=True) + 5))).ravel().tolist()

    @cached_property
    def slots_of(self) -> Memory:
        """The slots of words, remembered by a worker from task to task."""
        return Memory(self.slots, CACHE_WORDS)

    @cached_property
    def words_of(self) -> Memory:
        """The words of runs of short pieces, remembered likewise."""
        return Memory(self.joined, CACHE_LARGE)

    def _choices(self, word: str) -> list[list[tuple[str, float]]]:
        lattice = []
        for match in re.finditer(r"(.)\1*", word, re.S):
            char, n = match[1], len(match[0])
            if char in STANDS_FOR:
                lattice += [[(letter, SIGN_COST) for letter in STANDS_FOR[char]] + [("", 4 * GAP_COST)]] * min(n, 2)
            elif char == " ":  # a gap inside a word, or the end of one
                lattice.append([("", GAP_COST), (" ", 0.0)])
            elif char in SEPARATORS or not char.isalpha():
                lattice.append([("", GAP_COST)])
            elif n == 1:
                lattice.append([(char, 0.0)])
            elif n == 2:
                lattice.append([(char * 2, 0.0), (char, REPEAT_COST)])
            else:
                lattice.append([(char, REPEAT_COST), (char * 2, REPEAT_COST)])
        return lattice

    def _undoubled(self, match: re.Match) -> str:
        """A doubled letter, once or twice: with plain letters around it, only its two neighbours decide."""
        word, start, end = match.string, match.start(), match.end()
        around = word[start - 1:start] or " ", match[1], word[end:end + 1] or " "
        before, letter, after = (CODES[ord(c)] if ord(c) < 256 else 0 for c in around)
        once = (before * SIZE + letter) * SIZE
        twice = self.cost[once + letter] + self.cost[(letter * SIZE + letter) * SIZE + after]
        return match[1] if REPEAT_COST + self.cost[once + after] < twice else match[0]

    def restore(self, word: str) -> str:
        """The likeliest plain form of a lower-case word, or of several pieces with spaces between them."""
        if word.isalpha() and not CROWDED.search(word):
            return DOUBLED.sub(self._undoubled, word)
        paths: dict = {(0, 0): (0.0, None)}  # the best path to each pair of last letters, as its last step and the path before
        for choices in [*self._choices(word), [(" ", 0.0)]]:
            reached: dict = {}
            for (a, b), (cost, path) in paths.items():
                for letters, extra in choices:
                    x, y, total = a, b, cost + extra
                    for letter in letters:
                        code = ord(letter)
                        z = CODES[code] if code < 256 else 0
                        total += self.cost[(x * SIZE + y) * SIZE + z]
                        x, y = y, z
                    if (x, y) not in reached or total < reached[x, y][0]:
                        reached[x, y] = (total, (letters, path))
            paths = reached
        _, path = min(paths.values(), key=lambda p: p[0])
        plain = []
        while path:
            letters, path = path
            plain.append(letters)
        return "".join(reversed(plain)).strip()

    def joined(self, run: str) -> list[str]:
        """The words that short pieces with spaces between them make."""
        return self.restore(run).split()

    def features(self, word: str) -> tuple[str, ...]:
        """A word's plain form and, if it has more than three letters, its beginnings."""
        word = word.rstrip(EDGES).lstrip(STARTS)
        if disguised(word):
            word = self.restore(word)
        if len(word) > 3:
            return word, f"{word[:4]}-", f"{word[:5]}-"
        return (word,) if word else ()

    def slots(self, word: str) -> list[int]:
        """Places of a word's features in the table of weights."""
        return [zlib.crc32(feature.encode()) % SLOTS for feature in self.features(word)]


def words(text: str | None, joined: Callable[[str], list[str]] = lambda run: [run.replace(" ", "")]) -> set[str]:
    """The distinct lower-case words of a text, and those that runs of short pieces make.

    ``joined`` gives the words of a run, whose pieces have one space between them; by default a run is one word.
    """
    text = (text or "").lower()
    return set(text.split()).union(*(joined(" ".join(run.split())) for run in SPACED.findall(text)))


def _slots_of_words(text: str | None, restorer: Restorer) -> bytes:
    """For each distinct word of a text that has features, three slots as 32-bit integers; fewer are repeated."""
    found = filter(None, map(restorer.slots_of.__getitem__, words(text, restorer.words_of.__getitem__)))
    return np.fromiter(chain.from_iterable((slots * 3)[:3] for slots in found), dtype=np.int32).tobytes()


def _feature_counts(labelled: DataFrame) -> DataFrame:
    """For each ``slot`` the clean and toxic documents of every fold that have a feature of it, in ``c0``, ``t0``, ``c1`` and so on."""
    columns = [f"{kind}{fold}" for fold in range(FOLDS) for kind in "ct"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [Counter() for _ in columns]

        def passed_on() -> pd.DataFrame:
            sizes = list(map(len, counts))
            slots, n = (np.fromiter(chain.from_iterable(part(c) for c in counts), dtype=np.int64, count=sum(sizes)) for part in (Counter.keys, Counter.values))
            for c in counts:
                c.clear()
            return pd.DataFrame({"slot": slots, "n": n, "kind": np.repeat(np.arange(len(counts)), sizes)})

        for batch in batches:
            for slots, toxic, fold in zip(batch["slots"], batch["toxic"], batch["fold"]):
                counts[2 * fold + toxic].update(set(np.frombuffer(slots, dtype=np.int32).tolist()))
                if sum(map(len, counts)) > COUNTED:
                    yield passed_on()
        yield passed_on()

    return (labelled.select("slots", "toxic", "fold").mapInPandas(count, "slot int, n long, kind int").groupBy("slot")
            .agg(*(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(columns))))


class Weights:
    """Weights of features by slot, for each fold (learnt from the others; the last from all) and each certainty.

    A weight is the log odds of toxicity, lowered by some standard errors; 0 unless it still speaks for toxicity.
    """

    def __init__(self, slots: np.ndarray, counts: np.ndarray, totals: np.ndarray):
        """``counts`` (slot, fold, clean or toxic) and ``totals`` (fold, clean or toxic) of documents."""
        counts = np.concatenate([counts.sum(axis=1, keepdims=True) - counts, counts.sum(axis=1, keepdims=True)], axis=1)
        totals = np.concatenate([totals.sum(axis=0) - totals, totals.sum(axis=0, keepdims=True)])
        clean, toxic = counts[..., 0] + 0.5, counts[..., 1] + 0.5
        odds = np.log(toxic / (totals[:, 1] + 1)) - np.log(clean / (totals[:, 0] + 1))
        lowered = odds[..., None] - np.sqrt(1 / toxic + 1 / clean)[..., None] * np.array(CERTAINTIES)
        table = np.where(counts[..., 1:] >= 3, np.maximum(lowered, 0), 0)
        used = np.flatnonzero(table.any(axis=(1, 2)))
        used = used[np.argsort(slots[used])]
        # the last row is for slots without weights
        self.slots = np.append(slots[used], SLOTS).astype(np.int32)
        self.table = np.concatenate([table[used], np.zeros((1, *table.shape[1:]))]).astype(np.float32)

    def greatest(self, slots: list[int] | np.ndarray) -> np.ndarray | None:
        """For each fold and certainty the greatest weight among the features along the last axis; None if no feature has one."""
        at = np.searchsorted(self.slots, slots)
        at[self.slots[at] != slots] = len(self.slots) - 1
        return self.table[at].max(axis=-3) if (at < len(self.slots) - 1).any() else None

    def evidence(self, slots: bytes, fold: int) -> list[float]:
        """For each certainty how much a document's words speak for toxicity, by the weights for its fold."""
        of_words = np.frombuffer(slots, dtype=np.int32).reshape(-1, 3)
        found = self.greatest(of_words)
        return [0.0] * len(CERTAINTIES) if found is None else np.log1p(found[:, fold].sum(axis=0, dtype=float)).tolist()

    def final(self, certainty: int) -> FinalWeights:
        """The weights from all folds, at one certainty."""
        chosen = self.table[:, FOLDS, certainty]
        return FinalWeights((slot, weight) for slot, weight in zip(self.slots.tolist(), chosen.tolist()) if weight > 0)


class FinalWeights(dict):
    """The weights by slot that scores are made of: those learnt from all training documents, at the chosen certainty."""

    _known: Memory | None = None

    def of_words(self, restorer: Restorer) -> Memory:
        """The greatest weight among each word's features, remembered by a worker from task to task."""
        if self._known is None:
            self._known = Memory(lambda word: max((self.get(slot, 0.0) for slot in restorer.slots(word)), default=0.0), CACHE_WORDS)
        return self._known


def _curve(evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float, float]:
    """Slope and offset of the logistic curve from evidence to toxicity, and the log loss that it leaves."""
    slope = offset = 0.0
    for _ in range(50):  # Newton's method with a weak prior, which keeps separable data finite
        p = 1 / (1 + np.exp(-(slope * evidence + offset)))
        v = n * p * (1 - p)
        gradient = np.array([(n * (toxic - p) * evidence).sum() - 0.01 * slope, (n * (toxic - p)).sum() - 0.01 * offset])
        hessian = np.array([[(v * evidence ** 2).sum() + 0.01, (v * evidence).sum()], [(v * evidence).sum(), v.sum() + 0.01]])
        step = np.linalg.solve(hessian, gradient)
        slope, offset = slope + step[0], offset + step[1]
        if abs(step).max() < 1e-6:
            break
    p = np.clip(1 / (1 + np.exp(-(slope * evidence + offset))), 1e-9, 1 - 1e-9)
    return float(slope), float(offset), float(-(n * np.where(toxic == 1, np.log(p), np.log(1 - p))).sum())


def _best_curve(evidence: DataFrame) -> tuple[int, float, float]:
    """The certainty (by position) whose evidence tells toxic documents best, with slope and offset of its curve."""
    rows = (evidence.select("toxic", F.posexplode("evidence").alias("certainty", "x"))
            .groupBy("certainty", "toxic", F.round("x", 2).alias("x")).count().collect())  # evidence is a logarithm: few values
    if not rows:
        return 0, 1.0, -2.0
    k, y, x, n = (np.array([r[c] for r in rows], dtype=float) for c in ("certainty", "toxic", "x", "count"))
    curves = [_curve(x[k == i], y[k == i], n[k == i]) for i in range(len(CERTAINTIES))]
    best = min(range(len(curves)), key=lambda i: curves[i][2])
    return best, *curves[best][:2]


def _sample(labels: DataFrame, at_most: int) -> DataFrame:
    """About ``at_most`` labels, or all if there are fewer, chosen by a hash of ``doc_id``, with a ``fold``."""
    n = labels.count()
    chosen = labels if n <= at_most else labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 30)) < int(2 ** 30 * at_most / n))
    return chosen.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).cast("int"))


def with_score(docs: DataFrame, labels: DataFrame, training: Column, text: str = "text",
               training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: likelier toxic) to every document.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); only those where ``training`` holds are learnt from, and
    only if all labels of a document agree. If there are more than ``training_documents``, about so many are chosen by a hash
    of their ids. Documents of one fold are judged by weights from the others; from these judgements come the curve and the
    certainty that weights need. A null or empty text gets a score too. Without labels all documents have the same low score.
    """
    spark = docs.sparkSession
    restorer = spark.sparkContext.broadcast(Restorer(character_counts(docs, text)))
    agreed = (labels.where(training).groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most"))
              .where("toxic = _most and toxic in (0, 1)").drop("_most"))
    learnt = written(_sample(agreed, training_documents), "labels")

    @F.pandas_udf("binary")
    def slots_of_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_slots_of_words(value, restorer.value) for value in batch], dtype=object)

    chosen = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(learnt), "doc_id")  # of bounded size
    labelled = written(chosen.select("toxic", "fold", slots_of_words("text").alias("slots")), "labelled")
    totals = np.zeros((FOLDS, 2))
    for r in learnt.groupBy("fold", "toxic").count().collect():
        totals[r["fold"], r["toxic"]] = r["count"]
    some = " + ".join(f"t{fold}" for fold in range(FOLDS))
    found = _feature_counts(labelled).where(f"{some} >= 3").toPandas()  # at most SLOTS
    weights = spark.sparkContext.broadcast(Weights(
        found["slot"].to_numpy(), found.drop(columns="slot").to_numpy(dtype=float).reshape(-1, FOLDS, 2), totals))

    def evidence(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([weights.value.evidence(slots, fold) for slots, fold in zip(*batch)], dtype=object)

    judged = labelled.select("toxic", F.pandas_udf(evidence, "array<double>")("slots", "fold").alias("evidence"))
    best, slope, offset = _best_curve(judged)
    final = spark.sparkContext.broadcast(weights.value.final(best))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, runs = final.value.of_words(restorer.value), restorer.value.words_of
        for batch in batches:
            found = np.array([math.fsum(map(known.__getitem__, words(t, runs.__getitem__))) for t in batch])
            yield pd.Series(1 / (1 + np.exp(-(slope * np.log1p(found) + offset))))

    return docs.withColumn("score", score(F.col(text)))
