"""Dense, repeatable keys without a single-partition window.

``row_number()`` over a global order moves every row into one task.  Instead:

1. range-partition on the total order and sort inside each partition;
2. checkpoint to the shared checkpoint folder, which fixes partition contents
   (the range bounds come from sampling and must not change on a retry);
3. ``monotonically_increasing_id`` then encodes (partition, position);
4. one small aggregate counts rows per partition (one row per partition reaches
   the driver) and a prefix sum gives each partition its offset.

The result is ``start + 1 .. start + n`` with no gaps, in the requested order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemashift.session import checkpoint_root

_LOCAL_BITS = 33


def assign_dense_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "id",
                     start: int = 0) -> DataFrame:
    """Add ``id_col`` = start + rank of the row under ``order_by`` (a total order)."""
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    fixed = ordered.checkpoint(eager=True)
    tagged = fixed.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = {r["_p"]: r["n"] for r in tagged.groupBy(part.alias("_p")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return fixed.withColumn(id_col, F.lit(None).cast("bigint"))
    offsets, running = [], start
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    return tagged.withColumn(id_col, offset + local + F.lit(1)).drop("_mid")


def current_max(df: DataFrame, col: str = "id") -> int:
    """Largest value of ``col`` (0 for an empty table): one scalar to the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def append_with_ids(base: DataFrame, new: DataFrame, order_by: Sequence[str], id_col: str = "id") -> DataFrame:
    """Number ``new`` rows after the current maximum of ``base`` and return them."""
    return assign_dense_ids(new, order_by, id_col, start=current_max(base, id_col))
