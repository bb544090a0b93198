"""Dimension building and entity linking from free-text names.

* :func:`spellings` and :func:`build_dimension` turn distinct spellings into a
  dimension with dense ids.
* :func:`link_by_substring` sets a fact's key to the smallest dimension id whose
  normalised label occurs as a literal substring of the fact's normalised text.
  Both sides are reduced to distinct strings first, and candidates are found by
  an equi-join on character n-grams instead of a nested loop (see below).
* :func:`resolve_entities` groups spellings by token sets and merges a token set
  into the single maximal set that contains it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.functions.text import char_len, norm
from schemashift.functions.tokens import token_key_column
from schemashift.operators.ids import assign_dense_ids
from schemashift.session import checkpoint_root

#: Long enough that few texts share a piece by chance, so candidates stay close to true matches.
GRAM = 8


def spellings(df: DataFrame, col: str) -> DataFrame:
    """Distinct (normalized_name, original_name) pairs over non-NULL values.

    ``distinct`` runs as a partial aggregate, so a spelling held by a large share
    of rows is reduced map-side before the shuffle."""
    names = df.select(F.col(col).alias("original_name")).where(F.col("original_name").isNotNull()).distinct()
    return names.select(norm(F.col("original_name")).alias("normalized_name"), "original_name")


def contains_all(c: Column, words: Iterable[str]) -> Column:
    cond = None
    for w in words:
        cond = c.contains(w) if cond is None else cond & c.contains(w)
    return cond


def rule_chain(c: Column, rules: Sequence[tuple[str, Sequence[str]]], default: Column) -> Column:
    """First rule whose words all occur in ``c`` gives its value, else ``default``."""
    expr = None
    for value, words in rules:
        cond = contains_all(c, words)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return default if expr is None else expr.otherwise(default)


def build_dimension(pairs: DataFrame, first_name_rules, surname_rules, as_of, id_width: int = 11) -> DataFrame:
    """One dimension row per spelling pair, numbered in code-point order of
    (normalized_name, original_name)."""
    n = F.col("normalized_name")
    numbered = assign_dense_ids(pairs, ["normalized_name", "original_name"], "id")
    return numbered.select(
        F.col("id"),
        F.lpad(F.col("id").cast("string"), id_width, "0").alias("rpps_number"),
        rule_chain(n, first_name_rules, F.lit("Unknown")).alias("first_name"),
        rule_chain(n, [(v, [w]) for v, w in surname_rules], n).alias("last_name"),
        F.lit(None).cast("string").alias("specialty"),
        F.lit(None).cast("string").alias("email"),
        _ntz_literal(as_of).alias("created_at"),
        n.alias("normalized_name"),
        F.col("original_name"),
    )


def _ntz_literal(value) -> Column:
    """A zone-less timestamp literal, built from text so no session time zone applies."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def _substrings(c: Column, length: int | Column) -> Column:
    """All substrings of ``c`` with exactly ``length`` characters (may hold shorter
    strings when ``c`` is shorter; callers filter on length)."""
    last = F.greatest(char_len(c) - length + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(c, i, length if isinstance(length, Column) else F.lit(length)))


def substring_crosswalk(texts: DataFrame, labels: DataFrame, gram: int = GRAM) -> DataFrame:
    """For distinct ``_t`` texts and ``(_s, _id)`` labels (non-empty, one row per
    label), the smallest ``_id`` whose ``_s`` is a substring of ``_t``.

    Exact and shuffle-based, with no nested loop:

    * a label of ``gram`` or more characters is a substring of a text only if
      every ``gram``-character piece of it is; each label is indexed by its rarest
      piece (fewest texts contain it) and equi-joined to the texts' pieces, then
      confirmed with a literal ``contains``;
    * a shorter label is equi-joined to the texts' shorter substrings.

    Candidate volume is the number of texts holding each label's rarest piece,
    not texts times labels.
    """
    t = F.col("_t")
    text_grams = (texts.select("_t", F.explode(_substrings(t, gram)).alias("_g"))
                  .where(char_len(F.col("_g")) == gram).distinct())
    freq = text_grams.groupBy("_g").agg(F.count(F.lit(1)).alias("_f"))

    long_labels = labels.where(char_len(F.col("_s")) >= gram)
    label_grams = long_labels.select("_s", "_id", F.explode(_substrings(F.col("_s"), gram)).alias("_g"))
    chosen = (label_grams.join(freq, "_g", "left")
              .groupBy("_s", "_id")
              .agg(F.min_by(F.col("_g"), F.coalesce(F.col("_f"), F.lit(0))).alias("_g")))
    long_hits = (text_grams.join(chosen, "_g")
                 .where(F.col("_t").contains(F.col("_s")))
                 .select("_t", "_id"))

    short = labels.where(char_len(F.col("_s")) < gram).select(F.col("_s").alias("_piece"), "_id")
    lengths = F.sequence(F.lit(1), F.lit(gram - 1))
    pieces = texts.select("_t", F.explode(F.array_distinct(F.flatten(F.transform(lengths, lambda n: _substrings(t, n))))).alias("_piece"))
    hits = long_hits.unionByName(pieces.join(short, "_piece").select("_t", "_id"))
    return hits.groupBy("_t").agg(F.min("_id").alias("_id"))


def label_crosswalk(fact: DataFrame, text_col: str, dim: DataFrame, dim_id: str, dim_label: str) -> DataFrame:
    """(``_t`` normalised text, ``_link`` id) for every distinct non-NULL text of
    ``fact`` that contains some normalised, non-empty label (smallest id wins)."""
    texts = (fact.select(norm(F.col(text_col)).alias("_t")).where(F.col("_t").isNotNull()).distinct())
    labels = (dim.select(norm(F.col(dim_label)).alias("_s"), F.col(dim_id).alias("_id"))
              .where(F.col("_s").isNotNull() & (F.col("_s") != ""))
              .groupBy("_s").agg(F.min("_id").alias("_id")))
    # The distinct texts feed several branches; checkpointing them once keeps the
    # fact table from being scanned again for each branch.
    checkpoint_root(fact.sparkSession)
    return substring_crosswalk(texts.checkpoint(eager=True), labels).withColumnRenamed("_id", "_link")


def apply_crosswalk(fact: DataFrame, text_col: str, xwalk: DataFrame, out_col: str) -> DataFrame:
    """Set ``out_col`` where it is NULL (or absent) from the crosswalk.

    The crosswalk has one row per distinct text; joining it is a plain equi-join
    that adaptive execution broadcasts when it is small and skew-splits when one
    text dominates the fact table."""
    joined = fact.join(xwalk, norm(fact[text_col]) == xwalk["_t"], "left").drop("_t")
    linked = F.col("_link")
    if out_col in fact.columns:
        linked = F.coalesce(F.col(out_col), linked)
    cols = [c for c in fact.columns if c != out_col]
    return joined.select(*cols, linked.cast("bigint").alias(out_col))


def link_by_substring(fact: DataFrame, text_col: str, dim: DataFrame, dim_id: str, dim_label: str,
                      out_col: str) -> DataFrame:
    """Set ``out_col`` where it is NULL (or absent) to the smallest ``dim_id``
    whose normalised, non-empty ``dim_label`` occurs literally in the normalised
    ``text_col``; NULL when none matches or the text is NULL."""
    xwalk = label_crosswalk(fact, text_col, dim, dim_id, dim_label)
    return apply_crosswalk(fact, text_col, xwalk, out_col)


def resolve_entities(df: DataFrame, col: str, stopwords: Sequence[str]) -> DataFrame:
    """Crosswalk (spelling, entity_key, ambiguous) over distinct non-NULL spellings.

    A spelling's key is its token set (:func:`schemashift.functions.tokens.token_key`).
    A key strictly contained in exactly one maximal key takes that key; in several,
    it keeps its own and is ambiguous.  Supersets are found by joining each key's
    rarest pair of tokens (a single token, if it has one) to the keys holding it, then testing containment with
    ``array_except``; no pair is formed between keys that share no rare pair.
    """
    names = df.select(F.col(col).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    checkpoint_root(df.sparkSession)
    # Keys are computed once (the UDF would otherwise run again in every branch).
    keyed = names.withColumn("_key", token_key_column(F.col("_name"), stopwords)).checkpoint(eager=True)
    keys = keyed.select("_key").where(F.size("_key") > 0).distinct()
    pairs = F.flatten(F.transform("_key", lambda a: F.transform(
        F.filter("_key", lambda b: b > a), lambda b: F.concat_ws(" ", a, b))))
    key_tokens = keys.select("_key", F.explode(F.concat("_key", pairs)).alias("_tok"))
    own = key_tokens.where((F.size("_key") == 1) | F.col("_tok").contains(" "))
    tok_freq = own.groupBy("_tok").agg(F.count(F.lit(1)).alias("_f"))
    rarest = (own.join(tok_freq, "_tok")
              .groupBy("_key").agg(F.min_by("_tok", "_f").alias("_tok"))
              .select(F.col("_key").alias("_a"), "_tok"))
    holders = key_tokens.select(F.col("_key").alias("_b"), "_tok")
    supersets = (rarest.join(holders, "_tok")
                 .where((F.size("_b") > F.size("_a")) & (F.size(F.array_except("_a", "_b")) == 0))
                 .select("_a", "_b"))
    non_maximal = supersets.select(F.col("_a").alias("_b")).distinct()
    to_maximal = supersets.join(non_maximal, "_b", "left_anti")
    resolved = to_maximal.groupBy("_a").agg(
        F.count_distinct("_b").alias("_n"), F.min("_b").alias("_target"))
    out = keyed.join(resolved, keyed["_key"] == resolved["_a"], "left")
    chosen = F.when(F.col("_n") == 1, F.col("_target")).otherwise(F.col("_key"))
    return out.select(
        F.col("_name").alias(col),
        F.when(F.size("_key") == 0, F.lit(None).cast("string"))
        .otherwise(F.array_join(chosen, " ")).alias("entity_key"),
        F.coalesce(F.col("_n") > 1, F.lit(False)).alias("ambiguous"),
    )
