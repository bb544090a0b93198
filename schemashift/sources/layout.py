"""Physical layouts: half-open range partitions and key clustering.

The yearly layout is ``write.partitionBy(bucket)``.  Rows are range-partitioned
on (bucket, date, id) before writing, so each task writes a contiguous slice
of one or two buckets, a big year is split over many tasks and files, and files
are sorted by date so Parquet row-group statistics skip data inside a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemashift.functions.text import ts


@dataclass(frozen=True)
class Bound:
    """Half-open range [lo, hi) with a label; ``hi`` None means unbounded."""
    label: str
    lo: str
    hi: str | None


def yearly_bounds(first: int = 2021, last: int = 2025, open_label: str = "future") -> list[Bound]:
    """One range per calendar year ``first``..``last``, then one open range."""
    out = [Bound(str(y), f"{y}-01-01 00:00:00", f"{y + 1}-01-01 00:00:00") for y in range(first, last + 1)]
    out.append(Bound(open_label, f"{last + 1}-01-01 00:00:00", None))
    return out


YEARLY = yearly_bounds()
REJECTED = "rejected"


def route_expr(c: Column, bounds: list[Bound]) -> Column:
    """Label of the range holding ``c``; NULL when no range holds it."""
    expr = None
    for b in bounds:
        cond = c >= ts(b.lo)
        if b.hi is not None:
            cond = cond & (c < ts(b.hi))
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    return expr


def route_ranges(df: DataFrame, col: str, bounds: list[Bound] = YEARLY,
                 bucket: str = "bucket") -> tuple[DataFrame, DataFrame]:
    """(routed rows with ``bucket``, rejected rows outside every range)."""
    tagged = df.withColumn(bucket, route_expr(F.col(col), bounds))
    return tagged.where(F.col(bucket).isNotNull()), tagged.where(F.col(bucket).isNull())


def write_ranges(df: DataFrame, path: str, col: str, bounds: list[Bound] = YEARLY,
                 bucket: str = "bucket", tie: str | None = "id", mode: str = "errorifexists") -> DataFrame:
    """Write routed rows partitioned by ``bucket``; return the rejects (lazy)."""
    routed, rejects = route_ranges(df, col, bounds, bucket)
    order = [bucket, col] + ([tie] if tie else [])
    (routed.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode(mode).partitionBy(bucket).parquet(path))
    return rejects


def ranged_once(df: DataFrame, col: str, key: str = "id", bounds: list[Bound] = YEARLY, bucket: str = "bucket") -> DataFrame:
    """Rows sorted by ``bucket``, ``col`` and ``key`` in range partitions, exact copies once; REJECTED outside every range.

    Copies share bucket, date and key, so they lie in one partition already: whole rows are shuffled once."""
    order = [bucket, col, key]
    routed = df.withColumn(bucket, F.coalesce(route_expr(F.col(col), bounds), F.lit(REJECTED)))
    return routed.repartitionByRange(*order).sortWithinPartitions(*order).dropDuplicates(order)


def write_once(df: DataFrame, path: str, col: str, key: str = "id", bounds: list[Bound] = YEARLY, bucket: str = "bucket") -> None:
    """Write all rows partitioned by ``bucket``, exact copies once, rejected ones in a bucket of their own.

    Reads of the layout leave the rejected rows out; see :func:`read_rejected`."""
    ranged_once(df, col, key, bounds, bucket).write.mode("errorifexists").partitionBy(bucket).parquet(path)


def overlapping(bounds: list[Bound], lo: str, hi: str) -> list[str]:
    """Labels of the ranges that overlap [lo, hi) (string compare of ISO times)."""
    out = []
    for b in bounds:
        if (b.hi is None or b.hi > lo) and b.lo < hi:
            out.append(b.label)
    return out


def read_all(spark: SparkSession, path: str, schema: T.StructType, bucket: str = "bucket") -> DataFrame:
    """All rows of a range layout, rejected ones included, with the bucket as a string partition column."""
    full = T.StructType(list(schema.fields) + [T.StructField(bucket, T.StringType(), True)])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def read_layout(spark: SparkSession, path: str, schema: T.StructType, bucket: str = "bucket") -> DataFrame:
    """The rows of a range layout that lie in one of its ranges."""
    return read_all(spark, path, schema, bucket).where(F.col(bucket) != REJECTED)


def read_rejected(spark: SparkSession, path: str, schema: T.StructType, bucket: str = "bucket") -> DataFrame:
    """The quarantined rows of a range layout, without the bucket."""
    return read_all(spark, path, schema, bucket).where(F.col(bucket) == REJECTED).drop(bucket)


def read_listed(spark: SparkSession, buckets: str, schema: T.StructType, bucket: str = "bucket") -> DataFrame:
    """All rows of a layout whose buckets lie in several folders, as the list at ``buckets`` says (bucket, path)."""
    folders: dict[str, list[str]] = {}
    for row in spark.read.schema("bucket string, path string").json(buckets).collect():  # one row per range
        folders.setdefault(row["path"], []).append(row["bucket"])
    return reduce(DataFrame.unionByName, (read_all(spark, path, schema, bucket).where(F.col(bucket).isin(labels)) for path, labels in folders.items()))


def read_range(spark: SparkSession, path: str, schema: T.StructType, col: str, lo: str, hi: str,
               bounds: list[Bound] = YEARLY, bucket: str = "bucket") -> DataFrame:
    """Rows with lo <= col < hi, reading only the partitions that overlap.

    The bucket predicate becomes a partition filter (directory pruning); the
    timestamp predicate is pushed to Parquet for row-group skipping.
    """
    labels = overlapping(bounds, lo, hi)
    df = read_layout(spark, path, schema, bucket)
    return df.where(F.col(bucket).isin(labels) & (F.col(col) >= ts(lo)) & (F.col(col) < ts(hi)))


def partition_stats(spark: SparkSession, path: str, schema: T.StructType,
                    bounds: list[Bound] = YEARLY, bucket: str = "bucket") -> DataFrame:
    """Rows, data files and bytes per declared partition, empty ones included."""
    df = read_layout(spark, path, schema, bucket)
    per_file = (df.select(bucket, F.col("_metadata.file_path").alias("f"),
                          F.col("_metadata.file_size").alias("size"))
                .groupBy(bucket, "f").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size")))
    per_bucket = per_file.groupBy(bucket).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("file_count"), F.sum("size").alias("bytes"))
    declared = spark.createDataFrame([(b.label, i) for i, b in enumerate(bounds)],
                                     f"{bucket} string, _pos int")
    return (declared.join(per_bucket, bucket, "left")
            .select(bucket,
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), "_pos")
            .orderBy("_pos").drop("_pos"))


def write_clustered(df: DataFrame, path: str, key: str, tie: str | None = "id",
                    mode: str = "errorifexists") -> None:
    """Write ``df`` range-clustered and sorted on ``key``, with a Parquet bloom
    filter on it, so a point lookup reads few row groups.  The tie column lets
    the range partitioner split one very frequent key over several files."""
    order = [key] + ([tie] if tie else [])
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode(mode)
     .option(f"parquet.bloom.filter.enabled#{key}", "true")
     .parquet(path))


def lookup(spark: SparkSession, path: str, schema: T.StructType, **equals) -> DataFrame:
    """Rows of a clustered table matching every ``column=value`` (pushed filters)."""
    df = spark.read.schema(schema).parquet(path)
    for c, v in equals.items():
        df = df.where(F.col(c) == F.lit(v))
    return df
