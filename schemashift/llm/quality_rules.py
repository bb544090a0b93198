"""Quality rules for documents, with cutoffs whose false rejections are bounded.

Every document gets rule values between 0 and 1, higher for worse texts. Labelled documents are the holdout: for
each stratum, rule and candidate cutoff, an exact binomial test asks whether the cutoff
rejects more than the allowed share of good documents. The strictest cutoff that passes applies to its
stratum. A stricter cutoff rejects all that a laxer one does, so testing them in this order needs no
correction; strata and rules share the error probability (Bonferroni), and rules the allowed rejections. So with probability ``1 - delta`` no stratum
loses more than ``alpha`` of its good documents. Strata without enough labels have no cutoffs.
Only SQL functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.llm.tables import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

ALPHA, DELTA = 0.02, 0.05
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)
#: Rules: what they count, in proportion to what.
RULES = {"symbols": ("n_symbols", "word_chars"), "duplicate_lines": ("n_dup_lines", "n_lines"),
         "repeated_words": ("n_repeat_words", "n_words")}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that the document holds at least twice."""
    last = F.size(words) - WINDOW_WORDS

    def covered(repeated: Column) -> Column:  # window positions in order
        return F.aggregate(repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, at: F.struct(
            (seen.n + at + WINDOW_WORDS - F.greatest(seen.end, at)).alias("n"), (at + WINDOW_WORDS).alias("end")))["n"]

    def positions(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ordered, lambda o: F.sort_array(F.transform(F.filter(o, lambda w, k: (
            F.get(o, k - 1)["h"].eqNullSafe(w.h) | F.get(o, k + 1)["h"].eqNullSafe(w.h))), lambda w: w.i)))

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(positions(w))))

    return F.when(last < 1, 0).otherwise(bind(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that the rules use; a null text counts as one without words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words`` (words in windows of eight
    that occur twice or more, the first time included). Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    kept = [c for c in docs.columns if c not in COUNTS]
    return docs.select(*kept, counts.alias("_counts"), by_line.alias("_by_line"),
                       (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols")
                       ).select(*kept, "_counts.*", "_by_line.*", "n_symbols")


def rule_value(rule: str) -> Column:
    counted, total = RULES[rule]
    return F.col(counted) / F.greatest(F.col(total), F.lit(1))


def base_failed() -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def at_most(successes: Column, trials: Column, rate: float) -> Column:
    """The exact probability of at most so many successes, by the sum of the binomial terms.

    The terms grow up to ``rate * trials`` and are added relative to the first, so none underflows.
    """
    odds = rate / (1 - rate)
    start = F.struct(F.lit(0.0).alias("log_term"), F.lit(0.0).alias("log_sum"))

    def add(seen: Column, k: Column) -> Column:
        term = seen.log_term + F.log((trials - k + 1) / k * odds)
        larger, smaller = F.greatest(seen.log_sum, term), F.least(seen.log_sum, term)
        return F.struct(term.alias("log_term"), (larger + F.log1p(F.exp(smaller - larger))).alias("log_sum"))

    terms = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<long>"))
    return F.exp(trials * math.log1p(-rate) + F.aggregate(terms, start, add)["log_sum"])


def certified_cutoffs(good: DataFrame, stratum: str, alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """One row per stratum with the strictest certified cutoff of each rule, null where none is.

    ``good`` has the counts of documents labelled as good. Documents above a cutoff are rejected.
    """
    rejected = [F.count_if(rule_value(rule) > cutoff).alias(f"{rule}_{i}")
                for rule in RULES for i, cutoff in enumerate(CUTOFFS)]
    by_stratum = good.groupBy(stratum).agg(F.count("*").alias("n"), *rejected)
    strata = good.agg(F.count_distinct(F.coalesce(F.col(stratum).cast("string"), F.lit(""))).alias("strata"))
    tests = F.col("strata") * len(RULES)

    def strictest(rule: str) -> Column:
        return F.coalesce(*(F.when(at_most(F.col(f"{rule}_{i}"), F.col("n"), alpha / len(RULES)) <= delta / tests, F.lit(cutoff))
                            for i, cutoff in enumerate(CUTOFFS)))

    return by_stratum.crossJoin(strata).select(F.col(stratum).alias("_stratum"), *(strictest(r).alias(f"_max_{r}") for r in RULES))


def with_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", alpha: float = ALPHA, delta: float = DELTA,
                  text: str = "text", carry: tuple[str, ...] | None = None) -> DataFrame:
    """Adds the counts, ``base_failed`` and ``kept`` to the columns ``carry`` (all, unless given) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); labels that disagree about a document count for nothing.
    A null stratum is a stratum of its own. Without labels only the base rules reject.
    """
    counted = with_counts(docs, text).withColumn("base_failed", base_failed())
    if carry:
        counted = counted.select(*carry, *COUNTS, "base_failed")
    counted = written(counted, "counts")
    agreed = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = 1 and high = 1")
    measured = counted.where("not base_failed").select("doc_id", stratum, *COUNTS).distinct()
    cutoffs = written(certified_cutoffs(measured.join(agreed.select("doc_id"), "doc_id"), stratum, alpha, delta), "cutoffs")
    over = [F.coalesce(rule_value(rule) > F.col(f"_max_{rule}"), F.lit(False)) for rule in RULES]
    kept = ~F.col("base_failed")
    for rejected in over:
        kept &= ~rejected
    return (counted.drop("kept").join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("kept", kept).drop("_stratum", *(f"_max_{r}" for r in RULES)))
