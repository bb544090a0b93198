"""The corpus operators applied to the tables of a folder, with production parameters.

Each job takes a Spark session and a folder with the tables as ``<name>.parquet``. Vocabulary
files are looked up in ``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.llm import (byte_pairs, histogram_packing, masked_lm, nearest, packing, periodic_runs, quality_rules, repeated_strings,
                             secret_scan, simhash, spelling_variants, token_counts, toxicity)
from schemashift.llm.tables import read, written

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1024 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.token_counts(docs, vocabulary("byte_bpe_50k.json", tokenizers), limit=1024)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    back = byte_pairs.round_trip(docs, vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers))
    return back.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    return packed(read(spark, folder, "documents"), tokenizers)


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    parts = packing.pieces(docs.select("doc_id", "text"), vocabulary("word_bpe_49k.json", tokenizers),
                           SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.best_fit_packing(parts, SEQUENCE_TOKENS)


def pack_padded_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens that need little padding; id 0 ends a document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    placed = histogram_packing.pack_by_histogram(docs, vocabulary("byte_bpe_50k.json", tokenizers), capacity=1024, end_id=0)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id that near-duplicate links lead to."""
    docs = simhash.with_fingerprint(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    linked = simhash.near_duplicates(written(docs, "fingerprints"), distance=4)
    return linked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, whether it fails the base rules, and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.with_verdicts(docs, read(spark, folder, "labels"), carry=("doc_id", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs, carry=("doc_id",))
    known = F.filter("secrets", lambda s: s.kind != "random")
    kinds = F.transform("secrets", lambda s: s.kind)
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents, by a hash of their ids, is held out of training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.with_score(docs, read(spark, folder, "labels"), training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def score_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return masked_lm.with_pseudo_likelihood(docs, carry=("doc_id",))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice or more in the corpus."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = repeated_strings.without_repeated(docs)
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed",
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and digests of all runs and of the text without them.

    Of equally long runs the first counts, then the one with the smallest period. ``exponent_milli`` says how often
    the longest run repeats, in thousandths."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"), shortest=12)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), "_longest.length",
        (-F.col("_longest.period")).alias("period"), F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every word of at least 6 letters and 5 occurrences with the commoner spelling that it probably stands for."""
    return spelling_variants.spelling_variants(docs, min_letters=6, min_count=5, ratio=5)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    return quality_rules.with_verdicts(docs, labels, carry=tuple(docs.columns)).where("kept").select(*docs.columns)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Of each group of near duplicates the row with the smallest id; of equal ids, any one of them."""
    numbered = written(simhash.with_fingerprint(docs, name="_print").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    linked = simhash.near_duplicates(numbered.select("doc_id", "_row", "_print"), distance=4, doc_id="_row", name="_print")
    first = linked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first"))
    return numbered.join(first.select(F.col("first._row").alias("_row")), "_row", "left_semi").select(*docs.columns)


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """The documents without strings of 200 bytes that occur twice or more; characters cut in two go too."""
    kept = repeated_strings.without_repeated(docs, as_text=True)
    return _with_text(kept, F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept")), docs.columns)


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with ``[secret]`` in place of every secret."""
    found = secret_scan.with_secrets(docs)
    return _with_text(found, secret_scan.redacted(F.col("text"), F.col("secrets")), docs.columns)


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(*columns)
