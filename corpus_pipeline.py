"""Prepares a corpus for training: filters, deduplicates, redacts and packs documents, stage by stage.

Every stage takes the documents that the one before it left and returns documents again; the last returns
their places in training sequences. Between stages the documents are kept as Parquet, so a
lost executor or a stopped run costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schemashift.llm import jobs
from schemashift.llm.tables import read, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return jobs.good_documents(docs, read(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jobs.one_of_each_group(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that occur again."""
    return jobs.without_repeated_strings(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of every secret."""
    return jobs.without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's places in training sequences."""
    return jobs.packed(docs)


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("repeated strings", repeated_strings),
          ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
