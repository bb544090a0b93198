"""Scores documents by how well their words can be predicted from both sides.

A small network reads the two words before and the two after each place and gives a probability to the word
there. A document's score is the sum of the logarithms of these probabilities over all its
places (its masked pseudo-likelihood). The network knows the commonest words by themselves and all others by
classes of endings; a word's probability in its class comes from counts over all documents or, for the
rarest words, from their letters. The network is trained on all places of all texts, several times. Tasks train copies of it with numpy on
their own places, several side by side where there are enough; after each pass the copies are averaged.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.pieces import blocks
from schemashift.llm.tables import written

#: Words with an id of their own; the others share OTHERS ids by their endings. Id 0 is beyond a text's edge.
FREQUENT, OTHERS = 159, 32
WORDS = 1 + FREQUENT + OTHERS
SIDE = 2
EMBEDDING, HIDDEN = 12, 24
#: Embeddings by word, the inner layer and two outer ones: the first chooses a class or, as its row 0, the frequent words, the
#: second one of these. The last column of a layer is its bias.
SHAPES = ((EMBEDDING, WORDS), (HIDDEN, 2 * SIDE * EMBEDDING + 1), (1 + OTHERS, HIDDEN + 1), (FREQUENT, HIDDEN + 1))
PASSES, BATCH, RATE = 3, 256, 0.01
#: Parts of a block of texts that each gradient step reads from.
STRETCHES = 16
#: At most so many words, the commonest, have a probability of their own in their class; the rest have one by their letters.
LISTED = 200_000
SYMBOLS = 257  # 0 for a word's edges, then the bytes
COUNTED = 500_000
CHUNK = 2048
AROUND = [k for k in range(2 * SIDE + 1) if k != SIDE]
ONES = np.ones(WORDS, np.float32)
#: A task with enough texts trains up to so many copies side by side, each with this many steps or more in a block of texts.
COPIES, LEAST_STEPS = 4, 1000
#: Of the embedded ids of a step, those at each place around the predicted ones, and the rows of the inner layer's input for them.
SIDES = [(slice(i * EMBEDDING, (i + 1) * EMBEDDING), slice(k * STRETCHES, k * STRETCHES + BATCH)) for i, k in enumerate(AROUND)]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every lower-case ``word`` of all texts and how often it occurs, ``n``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                counts.update((value or "").lower().split())
                if len(counts) > COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _class_of(word: str) -> int:
    return zlib.crc32(word[-2:].encode()) % OTHERS


def _symbols(word: str) -> bytes:
    """A word's bytes from the last to the first."""
    return word.encode()[::-1]


class Lexicon(dict):
    """For every word one complex number: the network's id and, as imaginary part, the logarithm of the word's probability in its class.

    That logarithm is 0 for the commonest words, which have an id of their own. Only listed words are kept;
    the others, each of which is rare, get theirs by their letters.
    """

    def __init__(self, listed: dict[str, int], letters: np.ndarray):
        """``letters`` counts, over the words not listed, each symbol by class and the symbol after it."""
        order = sorted(listed, key=lambda word: (-listed[word], word))
        super().__init__((word, complex(i + 1)) for i, word in enumerate(order[:FREQUENT]))
        others = [(word, _class_of(word), listed[word]) for word in order[FREQUENT:]]
        rest = letters[:, 0].sum(axis=1)
        total = rest + 1
        for _, kind, n in others:
            total[kind] += n
        self.update((word, complex(1 + FREQUENT + kind, math.log(n / total[kind]))) for word, kind, n in others)
        self.rest = np.log((rest + 1) / total).tolist()
        alike = letters.sum(axis=0)
        alike = (alike + 5 / SYMBOLS) / (alike.sum(axis=1, keepdims=True) + 5)
        self.letters = array("f", np.log((letters + 5 * alike) / (letters.sum(axis=2, keepdims=True) + 5)).astype(np.float32).tobytes())

    def __missing__(self, word: str) -> complex:
        letters, kind = self.letters, _class_of(word)
        total, row = self.rest[kind], kind * SYMBOLS
        after = row * SYMBOLS
        for byte in _symbols(word):
            total += letters[after + byte + 1]
            after = (row + byte + 1) * SYMBOLS
        return complex(1 + FREQUENT + kind, total + letters[after])

    def encode(self, words: list[str]) -> tuple[bytes, float]:
        """The network's ids of a text's words, and the sum of their logarithms."""
        codes = np.fromiter(map(self.__getitem__, words), np.complex128, len(words))
        return codes.real.astype(np.uint8).tobytes(), float(codes.imag.sum())


def lexicon(counted: DataFrame) -> Lexicon:
    """The lexicon of a table of word counts."""
    least, listed = None, 0
    for n, words in sorted(((r["n"], r["words"]) for r in counted.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True):
        listed += words
        if listed > LISTED:
            break
        least = n

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(OTHERS * SYMBOLS ** 2, dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), COUNTED):
                part = batch[start:start + COUNTED]
                if len(part):
                    words = [_symbols(word) for word in part["word"]]
                    lengths = np.array([len(w) + 1 for w in words])
                    ends = np.cumsum(lengths)
                    symbols = np.zeros(ends[-1], dtype=np.int64)
                    inner = np.ones(len(symbols), dtype=bool)
                    inner[ends - 1] = False
                    symbols[inner] = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64) + 1
                    kinds = np.repeat([_class_of(word) for word in part["word"]], lengths)
                    at = (kinds * SYMBOLS + np.r_[0, symbols[:-1]]) * SYMBOLS + symbols
                    np.add.at(total, at, np.repeat(part["n"].to_numpy(), lengths))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    rare = counted if least is None else counted.where(F.col("n") < least)
    letters = np.zeros(OTHERS * SYMBOLS ** 2)
    for row in rare.mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():  # at most one a symbol, class and neighbour
        letters[row["at"]] = row["n"]
    own = {} if least is None else {r["word"]: r["n"] for r in counted.where(F.col("n") >= least).collect()}
    return Lexicon(own, letters.reshape(OTHERS, SYMBOLS, SYMBOLS))


def initial(seed: int = 5) -> np.ndarray:
    rng = np.random.default_rng(seed)
    embedding, *layers = (rng.normal(0, 0.5, s) for s in SHAPES)
    for layer in layers:
        layer /= np.sqrt(layer.shape[1] - 1)
        layer[:, -1] = 0
    return np.concatenate([p.ravel() for p in (embedding, *layers)]).astype(np.float32)


def _parts(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the embeddings and layers; axes before the last one stay."""
    ends = np.cumsum([np.prod(s) for s in SHAPES])
    return [p.reshape(*weights.shape[:-1], *s) for p, s in zip(np.split(weights, ends[:-1], axis=-1), SHAPES)]


def _joined(texts: list[bytes]) -> np.ndarray:
    """The ids of texts one after the other, with SIDE zeros before, between and after them."""
    edge = bytes(SIDE)
    return np.frombuffer(edge + edge.join(texts) + edge, dtype=np.uint8)


def _slopes(layer: np.ndarray, hidden: np.ndarray, chosen: np.ndarray, share: np.ndarray, slope: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Writes the gradient of an outer layer to ``slope`` and returns that of the hidden values, for each copy.

    ``chosen`` is the right row of the layer at each place, ``share`` how much the place counts; ``room`` is for values in between.
    """
    shape = *layer.shape[:2], hidden.shape[2]
    wrong = np.matmul(layer, hidden, out=room[:math.prod(shape)].reshape(shape))
    np.exp(wrong, out=wrong)
    wrong *= (share / (ONES[:shape[1]] @ wrong))[:, None]
    wrong[np.arange(len(chosen))[:, None], chosen, np.arange(chosen.shape[1])] -= share
    np.matmul(wrong, hidden.transpose(0, 2, 1), out=slope)
    return layer[:, :, :-1].transpose(0, 2, 1) @ wrong


class Trainer:
    """Improves copies of weights, each by its own texts, by gradient steps that are scaled as Adam does."""

    def __init__(self, weights: np.ndarray, copies: int = 1):
        self.weights, self.steps, self.places = np.tile(weights, (copies, 1)), 0, 0
        self.first, self.second, self.gradient = (np.zeros_like(self.weights) for _ in range(3))
        self.parts, self.slopes = _parts(self.weights), _parts(self.gradient)
        self.around, self.hidden = (np.ones((copies, n, BATCH), np.float32) for n in (2 * SIDE * EMBEDDING + 1, HIDDEN + 1))
        self.room = np.empty(copies * FREQUENT * BATCH, np.float32)
        # where each dimension of each copy's embeddings begins
        self.begins = np.arange(copies * EMBEDDING).reshape(copies, EMBEDDING, 1) * WORDS

    def learn(self, ids: np.ndarray) -> None:
        """One pass over all places of joined texts; each step of a copy reads STRETCHES stretches far from each other."""
        length, copies = BATCH // STRETCHES, len(self.weights)
        steps = -(-(len(ids) - 2 * SIDE) // (BATCH * copies))
        padded = np.zeros(steps * BATCH * copies + 2 * SIDE, dtype=np.intp)
        padded[:len(ids)] = ids
        read = np.lib.stride_tricks.sliding_window_view(padded, length + 2 * SIDE)[::length].reshape(copies, STRETCHES, steps, -1)
        for step in np.random.default_rng(steps).permutation(steps):
            self._step(read[:, :, step].transpose(0, 2, 1).reshape(copies, -1))
        self.places += np.count_nonzero(ids)

    def _step(self, ids: np.ndarray) -> None:
        """A step of each copy by the places of some stretches: first the first ids of all, then the second ones and so on.

        Each stretch has SIDE ids more at both ends. Places of id 0 don't count.
        """
        (embedding, inner, kinds, frequent), (d_embedding, d_inner, d_kinds, d_frequent) = self.parts, self.slopes
        around, hidden, active = self.around, self.hidden, self.hidden[:, :-1]
        word = ids[:, SIDE * STRETCHES:-SIDE * STRETCHES]
        places = self.begins + ids[:, None]
        embedded = embedding.ravel().take(places)
        for rows, side in SIDES:
            around[:, rows] = embedded[:, :, side]
        np.tanh(np.matmul(inner, around, out=active), out=active)
        share = (word > 0).astype(np.float32)
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1)
        back = _slopes(kinds, hidden, np.maximum(word - FREQUENT, 0), share, d_kinds, self.room)
        # the places of frequent words; copies with fewer of them get others, which don't count
        other = (word == 0) | (word > FREQUENT)
        share[other] = 0
        at = np.argsort(other, axis=1, kind="stable")[:, :BATCH - other.sum(axis=1).min()]
        copy = np.arange(len(at))[:, None]
        some = hidden.transpose(0, 2, 1)[copy, at].transpose(0, 2, 1)
        more = _slopes(frequent, some, np.minimum(word[copy, at], FREQUENT) - 1, share[copy, at], d_frequent, self.room)
        back.transpose(0, 2, 1)[copy, at] += more.transpose(0, 2, 1)
        back *= 1 - active * active
        np.matmul(back, around.transpose(0, 2, 1), out=d_inner)
        back = inner[:, :, :-1].transpose(0, 2, 1) @ back
        by_id = np.zeros_like(embedded)
        for rows, side in SIDES:
            by_id[:, :, side] += back[:, rows]
        d_embedding[:] = np.bincount(places.ravel(), by_id.ravel(), d_embedding.size).reshape(d_embedding.shape)
        self._move()

    def _move(self) -> None:
        """Moves the weights against the gradient; ``first`` and ``second`` are sums of its past values and squares."""
        self.steps += 1
        gradient, first, second = self.gradient, self.first, self.second
        first *= 0.9
        first += gradient
        second *= 0.999
        second += np.multiply(gradient, gradient, out=gradient)
        spread = math.sqrt(0.001 / (1 - 0.999 ** self.steps))
        change = np.sqrt(second, out=gradient)
        change += 1e-8 / spread
        np.divide(first, change, out=change)
        change *= RATE * 0.1 / (1 - 0.9 ** self.steps) / spread
        self.weights -= change


class Scorer:
    """Log-probabilities of words by a trained network."""

    def __init__(self, weights: np.ndarray):
        embedding, inner, *self.outer = _parts(weights)
        # what each word adds to the hidden layer from each place around
        self.adds = [embedding.T @ part.T for part in np.split(inner[:, :-1], 2 * SIDE, axis=1)]
        self.adds[0] += inner[:, -1]

    def log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        """One for each place of joined texts."""
        out = np.empty(len(ids) - 2 * SIDE)
        for start in range(0, len(out), CHUNK):
            part = ids[start:start + CHUNK + 2 * SIDE].astype(np.intp)
            n = len(part) - 2 * SIDE
            hidden, word = np.ones((n, HIDDEN + 1), np.float32), part[SIDE:-SIDE]
            sides = (part[k:k + n] for k in AROUND)
            np.tanh(sum(add.take(side, axis=0) for add, side in zip(self.adds, sides)), out=hidden[:, :-1])
            kinds, frequent = self.outer
            out[start:start + n] = _log_shares(kinds, hidden, np.maximum(word - FREQUENT, 0))
            own = np.flatnonzero((word > 0) & (word <= FREQUENT))
            out[start + own] += _log_shares(frequent, hidden[own], word[own] - 1)
        return out[ids[SIDE:-SIDE] > 0]


def _log_shares(layer: np.ndarray, hidden: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the probability that an outer layer gives to the chosen row at each place."""
    values = layer @ hidden.T
    right = values[chosen, np.arange(len(chosen))]
    # hidden values lie between -1 and 1, so the exponentials of single precision don't overflow
    return right - np.log(np.exp(values, out=values).sum(axis=0))


def trained_network(encoded: DataFrame) -> np.ndarray:
    """Weights trained on all places of all texts, whose words' ids are the bytes of ``ids``."""
    weights = initial()
    for _ in range(PASSES):
        def learn(batches: Iterator[pd.DataFrame], start: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            trainer = None
            for batch in batches:
                for block in blocks(batch["ids"], b""):
                    ids = _joined(block)
                    trainer = trainer or Trainer(start, min(COPIES, max(1, len(ids) // (BATCH * LEAST_STEPS))))
                    trainer.learn(ids)
            if trainer and trainer.places:
                yield pd.DataFrame({"weights": list(trainer.weights), "n": trainer.places})

        copies = encoded.select("ids").mapInPandas(learn, "weights array<float>, n long").select("n", F.posexplode("weights"))
        mean = copies.groupBy("pos").agg((F.sum(F.col("col") * F.col("n")) / F.sum("n")).alias("w")).collect()  # one row a weight
        if mean:
            weights = np.array([r["w"] for r in sorted(mean)], dtype=np.float32)
    return weights


def with_pseudo_likelihood(docs: DataFrame, text: str = "text", carry: tuple[str, ...] | None = None) -> DataFrame:
    """Adds ``n_words``, ``log_likelihood`` (the sum over all words) and ``mean_log_likelihood`` to every document.

    A null or empty text has no words, likelihood 0 and a null mean. Only the columns in ``carry`` are returned with them, by default all.
    """
    context = docs.sparkSession.sparkContext
    known = context.broadcast(lexicon(written(word_counts(docs, text), "words")))

    @F.pandas_udf("ids binary, in_class double")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([known.value.encode((value or "").lower().split()) for value in batch], columns=["ids", "in_class"])

    kept = [c for c in carry or docs.columns if c not in ("n_words", "log_likelihood", "mean_log_likelihood")]
    encoded = written(docs.select(F.struct(*kept).alias("doc"), encode(F.col(text)).alias("words")).select("doc", "words.*"), "encoded")
    network = context.broadcast(trained_network(encoded))

    @F.pandas_udf("double")
    def from_context(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(network.value)
        for batch in batches:
            sums = []
            for block in blocks(batch, b""):
                document = np.repeat(np.arange(len(block)), [len(ids) for ids in block])
                sums.append(np.bincount(document, scorer.log_probabilities(_joined(block)), len(block)))
            yield pd.Series(np.concatenate(sums) if sums else [], dtype=float)

    scored = encoded.select("doc.*", F.octet_length("ids").cast("long").alias("n_words"), (from_context("ids") + F.col("in_class")).alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
