"""One layout for lookups by several columns.

Rows are sorted along a space-filling curve: each column's value becomes a rank among equal shares of the rows, and the bits of these
ranks are interleaved. Rows that are close in any of the columns then lie in few files. A small index holds
the least and greatest value of each column in every file, and a lookup opens only files that may have its value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of each column's rank, so 2 ** RANK_BITS - 1 limits between ranks.
RANK_BITS = 6


def _position(rows: DataFrame, columns: Sequence[str]) -> Column:
    """A row's position on the curve through the ranks of its ``columns``."""
    shares = [k / 2 ** RANK_BITS for k in range(1, 2 ** RANK_BITS)]
    numbers = {c: F.unix_micros(F.col(c).cast("timestamp")) if rows.schema[c].dataType.typeName().startswith("timestamp") else F.col(c)
               for c in columns}
    limits = rows.agg(*(F.percentile_approx(n, shares).alias(c) for c, n in numbers.items())).first()
    bits = []
    for place, (c, number) in enumerate(numbers.items()):
        known = sorted(set(limits[c] or []))
        rank = F.coalesce(F.size(F.filter(F.array(*map(F.lit, known)), lambda limit: limit < number)), F.lit(0)) if known else F.lit(0)
        bits += [F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(numbers) + place) for bit in range(RANK_BITS)]
    return reduce(Column.bitwiseOR, bits)


def write_by_any(rows: DataFrame, path: str, columns: Sequence[str], key: str = "id", files: int | None = None) -> None:
    """Write ``rows`` so that a lookup by any of ``columns`` opens few files, with the index beside them.

    The key splits rows that agree in all columns. ``files`` sets their number, by default the shuffle partitions."""
    order = ["_position", key]
    placed = rows.withColumn("_position", _position(rows, columns))
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).drop("_position").write.parquet(f"{path}/rows")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows").select("*", F.col("_metadata.file_path").alias("_file"))
    ends = [f(c).alias(f"{end}_{c}") for c in columns for end, f in (("least", F.min), ("greatest", F.max))]
    stored.groupBy("_file").agg(*ends).write.parquet(f"{path}/files")


def files_with(spark: SparkSession, path: str, column: str, least, greatest) -> list[str]:
    """The files that may hold rows with ``column`` from ``least`` to ``greatest``."""
    reach = (F.col(f"least_{column}") <= F.lit(greatest)) & (F.col(f"greatest_{column}") >= F.lit(least))
    return [r["_file"] for r in spark.read.parquet(f"{path}/files").where(reach).select("_file").collect()]


def lookup(spark: SparkSession, path: str, **ranges: tuple) -> DataFrame:
    """Rows whose columns lie in all ``ranges`` (column=(least, greatest)); a NULL in a range finds nothing."""
    rows = spark.read.parquet(f"{path}/rows")
    files = set.intersection(*(set(files_with(spark, path, c, *ends)) for c, ends in ranges.items()))
    found = spark.read.schema(rows.schema).parquet(*sorted(files)) if files else rows.limit(0)
    return found.where(reduce(Column.__and__, (F.col(c).between(*map(F.lit, ends)) for c, ends in ranges.items())))
