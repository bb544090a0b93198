"""Reshaping between schema versions: child extraction, flattening back,
code remapping and restoring dropped columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.operators.ids import assign_dense_ids
from schemashift.sources.conform import Rule, first_failure


def extract_child(parent: DataFrame, parent_key: str, fk: str, mapping: Mapping[str, str],
                  constants: Mapping[str, object], candidate: Column, rules: Sequence[Rule],
                  columns: Sequence[str], id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Move inline columns of ``parent`` into a child table.

    Candidates are parent rows where ``candidate`` holds; a candidate failing a
    rule is a reject (with ``reason``) instead of a child row.  Child ids are
    dense, ordered by the parent key.  Returns (child, rejects).
    """
    cand = parent.where(candidate).withColumn("reason", first_failure(rules))
    rejects = cand.where(F.col("reason").isNotNull())
    good = cand.where(F.col("reason").isNull())
    shaped = good.select(
        F.col(parent_key).alias(fk),
        *[F.col(src).alias(dst) for dst, src in mapping.items()],
    )
    for name, value in constants.items():
        shaped = shaped.withColumn(name, F.lit(value))
    child = assign_dense_ids(shaped, [fk], id_col).select(*columns)
    return child, rejects


def flatten_child(parent: DataFrame, child: DataFrame, key: str, fk: str, flag: str,
                  mapping: Mapping[str, str], empty: str = "") -> DataFrame:
    """Parent rows with columns taken from their flagged child rows.

    A left join keeps parents without a flagged child; a parent with several
    appears once per child.  Missing values show as ``empty``.
    """
    flagged = child.where(F.col(flag)).select(
        F.col(fk).alias("_fk"), *[F.col(src).alias(f"_c_{dst}") for dst, src in mapping.items()])
    joined = parent.join(flagged, parent[key] == flagged["_fk"], "left")
    return joined.select(
        *[F.col(c) for c in parent.columns if c not in mapping],
        *[F.coalesce(F.col(f"_c_{dst}"), F.lit(empty)).alias(dst) for dst in mapping],
    )


def remap_codes(df: DataFrame, src: str, dst: str, keep: Sequence[str], default: str) -> DataFrame:
    """``dst`` = ``src`` when it is exactly one of ``keep``, else ``default``.

    An existing non-NULL ``dst`` is kept, so a rerun never overwrites a value
    written later (such as a code only the new application sets).
    """
    computed = F.when(F.col(src).isin(list(keep)), F.col(src)).otherwise(F.lit(default))
    if dst in df.columns:
        return df.withColumn(dst, F.coalesce(F.col(dst), computed))
    return df.withColumn(dst, computed)


def narrow_codes(df: DataFrame, wide: str, narrow: str, allowed: Sequence[str]) -> DataFrame:
    """``narrow`` = ``wide`` when allowed, else NULL (values outside are lost)."""
    return df.withColumn(narrow, F.when(F.col(wide).isin(list(allowed)), F.col(wide)))


def latest_flagged_child(child: DataFrame, fk: str, flag: str, order: str,
                         cols: Sequence[str]) -> DataFrame:
    """One row per parent key: the flagged child with the largest ``order``.

    ``max_by`` is a partial aggregate, so a parent with many children is
    combined map-side before the shuffle."""
    return (child.where(F.col(flag))
            .groupBy(F.col(fk).alias("_fk"))
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_w"))
            .select("_fk", *[F.col(f"_w.{c}").alias(f"_w_{c}") for c in cols]))


def backfill_from(parent: DataFrame, child: DataFrame, key: str, fk: str, flag: str, order: str,
                  mapping: Mapping[str, str]) -> DataFrame:
    """Re-add parent columns from the flagged child with the largest ``order``;
    NULL when the parent has none.  Other parent columns are untouched."""
    src_cols = list(mapping.values())
    win = latest_flagged_child(child, fk, flag, order, src_cols)
    joined = parent.join(win, parent[key] == win["_fk"], "left")
    keep = [F.col(c) for c in parent.columns if c not in mapping]
    return joined.select(*keep, *[F.col(f"_w_{src}").alias(dst) for dst, src in mapping.items()])
