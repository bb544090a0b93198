"""Conforming raw rows to a declared schema, with a reason for every reject.

A rule is a pair ``(reason, fails)`` where ``fails`` is a boolean Column.  The
rules of a table are evaluated in order in one projection and the first one that
fails names the reject; accepted rows keep every value unchanged.  Reference
rules need a join, which :func:`flag_reference` prepares as a boolean column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.functions.text import char_len
from schemashift.sources.specs import TableSpec

Rule = tuple[str, Column]


def null_rules(cols: Iterable[str]) -> list[Rule]:
    return [(f"null:{c}", F.col(c).isNull()) for c in cols]


def length_rules(limits: Iterable[tuple[str, int]]) -> list[Rule]:
    return [(f"length:{c}", char_len(F.col(c)) > n) for c, n in limits]


def domain_rule(col: str, values: Sequence[str]) -> Rule:
    """Fails unless the value is exactly one of ``values`` (NULL fails too)."""
    return (f"domain:{col}", ~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first failing rule, or NULL when all pass."""
    return F.coalesce(*[F.when(fails, F.lit(reason)) for reason, fails in rules])


def with_status(df: DataFrame, rules: Sequence[Rule], reason: str = "reason") -> DataFrame:
    return df.withColumn(reason, first_failure(rules)).withColumn(
        "status", F.when(F.col(reason).isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
    )


def flag_reference(df: DataFrame, col: str | Column, parent: DataFrame, parent_col: str,
                   flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-NULL value of ``col`` exists in ``parent``.

    The parent is reduced to its distinct keys before the join, and the join is
    a left equi-join, so a hot child key is split by adaptive skew handling
    rather than sent whole to one task.
    """
    keys = (parent.select(F.col(parent_col).alias("_ref_key")).where(F.col("_ref_key").isNotNull())
            .distinct().withColumn("_ref_hit", F.lit(True)))
    left_col = F.col(col) if isinstance(col, str) else col
    out = df.join(keys, left_col == keys["_ref_key"], "left")
    return out.withColumn(flag, F.coalesce(F.col("_ref_hit"), F.lit(False))).drop("_ref_key", "_ref_hit")


def collapse_copies(df: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """One row per key with the number of input rows sharing it.

    Rows that share the key are exact copies, so any one of them stands for all.
    The aggregation is partial per map task, so a heavily copied key is combined
    before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias(copies),
        F.any_value(F.struct(*others)).alias("_row"),
    )
    return agg.select(key, copies, *[F.col(f"_row.{c}").alias(c) for c in others])


def flag_later_duplicates(df: DataFrame, col: str, order: str, eligible: Column, flag: str) -> DataFrame:
    """Flag rows whose non-NULL ``col`` already occurs on an eligible row with a
    smaller ``order`` value.  The first row per value is found with a grouped
    ``min`` (partial aggregation) and joined back on the value."""
    firsts = (df.where(eligible & F.col(col).isNotNull())
              .groupBy(F.col(col).alias("_dup_val")).agg(F.min(order).alias("_dup_first")))
    out = df.join(firsts, df[col] == firsts["_dup_val"], "left")
    return out.withColumn(
        flag, F.coalesce(eligible & (F.col(order) > F.col("_dup_first")), F.lit(False))
    ).drop("_dup_val", "_dup_first")


def with_absent_columns(df: DataFrame, spec: TableSpec, defaults: Mapping[str, Column] = {}) -> DataFrame:
    """The declared columns of a table; those that ``df`` lacks take their default, or NULL without one.

    ``defaults`` adds to the declared ones, for values known only at run time.  Columns that are there keep
    their values, NULLs too."""
    filled = {c: F.lit(v) for c, v in spec.defaults.items()} | dict(defaults)
    types = {f.name: f.dataType for f in spec.struct()}
    return df.select(*[F.col(c) if c in df.columns else filled.get(c, F.lit(None)).cast(types[c]).alias(c) for c in spec.names])


def split_status(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with reason)."""
    return df.where(F.col("status") == "ok"), df.where(F.col("status") == "rejected")
