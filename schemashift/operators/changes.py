"""Applying change feeds: last change per key, upserts, propagation to an old
schema, and enrichment from a dimension.

A feed row is a new row image plus an increasing ``seq`` and an ``op``.  The
change with the highest ``seq`` wins whatever its arrival order or clock, and
redelivered copies share a ``seq``, so "latest per key" is a ``max_by`` over
``seq``: a partial aggregate that also absorbs copies and hot keys map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(feed: DataFrame, key: str, order: str = "seq", cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the values of the row with the largest ``order``."""
    cols = list(cols) if cols is not None else [c for c in feed.columns if c != key]
    if order not in cols:
        cols = [order] + cols
    return (feed.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_w"))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in cols]))


def apply_child_changes(parent: DataFrame, feed: DataFrame, key: str, fk: str, acting: Column,
                        mapping: Mapping[str, str], stamp: tuple[str, str] | None = None,
                        order: str = "seq") -> DataFrame:
    """Overwrite ``mapping`` columns of ``parent`` (parent column -> feed column)
    with the latest acting change per parent, NULLs included.

    Parents without an acting change keep their values; changes naming no parent
    change nothing.  ``stamp`` = (parent column, feed column) also sets a time.
    """
    src = list(mapping.values()) + ([stamp[1]] if stamp else [])
    win = latest_by_key(feed.where(acting), fk, order, list(dict.fromkeys(src)))
    win = win.select(F.col(fk).alias("_fk"), *[F.col(c).alias(f"_n_{c}") for c in dict.fromkeys(src)])
    joined = parent.join(win, parent[key] == win["_fk"], "left")
    hit = F.col("_fk").isNotNull()
    out = []
    for c in parent.columns:
        if c in mapping:
            out.append(F.when(hit, F.col(f"_n_{mapping[c]}")).otherwise(F.col(c)).alias(c))
        elif stamp and c == stamp[0]:
            out.append(F.when(hit, F.col(f"_n_{stamp[1]}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def merge_upsert(base: DataFrame, feed: DataFrame, key: str, image: Mapping[str, str],
                 op: str = "op", delete: str = "D", order: str = "seq",
                 last_seq: str = "last_seq") -> DataFrame:
    """Upsert the latest change per key into ``base`` (base column -> feed column).

    A delete removes the row; an insert or update makes it equal to the image.
    Rows without a change stay, with ``last_seq`` NULL.  The latest changes, one row
    per key, are left-joined to the base, so a small feed is broadcast and the base
    stays where it is; changes to unknown keys are added.
    """
    win = latest_by_key(feed, key, order, [order, op, *dict.fromkeys(image.values())])
    win = win.select(F.col(key).alias("_k"), F.col(order).alias("_seq"), F.col(op).alias("_op"),
                     *[F.col(c).alias(f"_n_{c}") for c in dict.fromkeys(image.values())])
    b = base.select(F.col(key).alias("_bk"), *[F.col(c).alias(f"_b_{c}") for c in image])
    joined = b.join(win, b["_bk"] == win["_k"], "left")
    changed = F.col("_seq").isNotNull()
    kept = joined.where(~(changed & (F.col("_op") == delete))).select(
        F.col("_bk").alias(key),
        *[F.when(changed, F.col(f"_n_{src}")).otherwise(F.col(f"_b_{dst}")).alias(dst) for dst, src in image.items()],
        F.col("_seq").alias(last_seq))
    added = win.join(b.select("_bk"), win["_k"] == F.col("_bk"), "left_anti").where(F.col("_op") != delete)
    return kept.unionByName(added.select(F.col("_k").alias(key), *[F.col(f"_n_{src}").alias(dst) for dst, src in image.items()],
                                         F.col("_seq").alias(last_seq)))


def enrich_from_dimension(feed: DataFrame, dim: DataFrame, fk: str, dim_key: str, label: Column,
                          out_col: str, rejected: str = "rejected") -> DataFrame:
    """Rewrite ``out_col`` from the dimension row named by ``fk``.

    NULL ``fk``: value kept, not rejected.  Known ``fk``: ``label`` of that row.
    Unknown ``fk``: value kept and the row flagged ``rejected``.  The dimension
    is reduced to (key, label) so the join moves one small column set."""
    labels = dim.select(F.col(dim_key).alias("_dk"), label.alias("_label"))
    joined = feed.join(labels, feed[fk] == labels["_dk"], "left")
    known = F.col("_dk").isNotNull()
    cols = [F.when(known, F.col("_label")).otherwise(F.col(out_col)).alias(out_col) if c == out_col
            else F.col(c) for c in feed.columns]
    return joined.select(*cols, (F.col(fk).isNotNull() & ~known).alias(rejected))
