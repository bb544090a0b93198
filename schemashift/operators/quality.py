"""Set-based data-quality checks.

Parquet tables enforce no constraints, so each declared rule is a query that
returns violating keys or counts.  Checks over one table fuse into a single
aggregate; per-key work is aggregated before any join, so a hot key is
combined map-side instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions.text import as_text


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count, passed) for each column, one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                               for c in cols])).alias("_r")
    return agg.select(rows).select(
        F.lit(table).alias("table_name"), "_r.column_name", F.col("_r.null_count").cast("bigint").alias("null_count"),
        (F.col("_r.null_count") == 0).alias("passed"))


def duplicate_values(df: DataFrame, table: str, col: str) -> DataFrame:
    """(table_name, key_column, key_value, occurrences) for values on several rows."""
    v = as_text(F.col(col))
    return (df.where(F.col(col).isNotNull()).groupBy(v.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("key_column"), "key_value",
                    F.col("occurrences").cast("bigint")))


def out_of_domain(df: DataFrame, table: str, col: str, values: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, row_count) per non-NULL value outside ``values``."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value",
                    F.col("row_count").cast("bigint")))


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """One row (fk_name, orphan_rows, orphan_keys, passed).

    Child keys are counted first (partial aggregation), so the anti-join sees
    one row per distinct key, however skewed the child is."""
    per_key = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = per_key.join(parents, "_k", "left_anti")
    agg = missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("orphan_keys"))
    return agg.select(F.lit(name).alias("fk_name"), "orphan_rows", "orphan_keys",
                      (F.col("orphan_rows") == 0).alias("passed"))


def profile(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Per column: NULL count, distinct non-NULL values, minimum and maximum as text.

    NULL counts and typed minimum/maximum come from one aggregate.  Exact
    distinct counts come from one more: every row is exploded into
    (column, value-as-text) pairs (the text form is one-to-one for these types),
    deduplicated by a partial aggregate, then counted per column; this avoids
    one expanded copy of the data per column.  With ``approx_rsd`` the count is
    a HyperLogLog++ estimate (``distinct_estimate``, double) with no shuffle of
    values at all."""
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), as_text(F.min(col)).alias(f"lo{i}"),
                 as_text(F.max(col)).alias(f"hi{i}")]
        if approx_rsd is not None:
            aggs.append(F.approx_count_distinct(col, approx_rsd).cast("double").alias(f"d{i}"))
    one = df.agg(*aggs)
    dname = "distinct_estimate" if approx_rsd is not None else "distinct_count"
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"),
                 *([F.col(f"d{i}").alias(dname)] if approx_rsd is not None else []),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(cols)])).alias("_r")
    stats = one.select(rows).select("_r.*")
    if approx_rsd is None:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("_i"), as_text(F.col(c)).alias("_v")) for i, c in enumerate(cols)])).alias("_p"))
        distinct = (pairs.select("_p._i", "_p._v").where(F.col("_v").isNotNull()).distinct()
                    .groupBy("_i").agg(F.count(F.lit(1)).alias(dname)))
        stats = stats.join(distinct, "_i", "left").withColumn(dname, F.coalesce(F.col(dname), F.lit(0)).cast("bigint"))
    return stats.orderBy("_i").select("column_name", "null_count", dname, "min_value", "max_value")


def key_status(counted: Column) -> Column:
    return (F.when(counted == 1, F.lit("ok")).when(counted == 0, F.lit("none"))
            .otherwise(F.lit("several")))


def one_flagged_per_parent(child: DataFrame, fk: str, flag: str) -> DataFrame:
    """(fk, address_count, primary_count, status) per parent that has children."""
    return (child.groupBy(fk).agg(F.count(F.lit(1)).alias("address_count"),
                                   F.count_if(F.col(flag)).alias("primary_count"))
            .select(fk, F.col("address_count").cast("bigint"), F.col("primary_count").cast("bigint"),
                    key_status(F.col("primary_count")).alias("status")))


def reconcile(before: DataFrame, after: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """(key, status, changed_columns) for keys missing, extra or changed.

    Both sides hold one row per key; the full outer join compares columns
    NULL-safely."""
    b = before.select(F.col(key).alias("_bk"), *[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(F.col(key).alias("_ak"), *[F.col(c).alias(f"_a_{c}") for c in cols])
    j = b.join(a, b["_bk"] == a["_ak"], "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c))
                               for c in cols]), lambda x: x.isNotNull())
    status = (F.when(F.col("_ak").isNull(), F.lit("missing")).when(F.col("_bk").isNull(), F.lit("extra"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (j.select(F.coalesce("_bk", "_ak").alias(key), status.alias("status"),
                     F.when(status == "changed", diffs).otherwise(empty).alias("changed_columns"))
            .where(F.col("status").isNotNull()))


def reconcile_by_digest(before: DataFrame, after: DataFrame, key: str, cols: Sequence[str], path: str) -> DataFrame:
    """As :func:`reconcile`, for wide rows that mostly agree; rows that share a key are copies and count once.

    Keys and 128-bit digests of the rows are compared first and what differs is written to ``path``. Whole rows are
    then read only for keys that both sides have with different digests."""
    def digests(df: DataFrame, name: str) -> DataFrame:
        # a hash passes over NULLs, so which columns are NULL is hashed too
        values = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
        digest = F.struct(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values))
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(digest).alias(name))

    both = digests(before, "_before").join(digests(after, "_after"), key, "full_outer")
    status = F.when(F.col("_after").isNull(), "missing").when(F.col("_before").isNull(), "extra").otherwise("changed")
    differing = both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(key, status.alias("status"))
    differing.write.parquet(path)
    found = before.sparkSession.read.schema(differing.schema).parquet(path)
    changed = found.where("status = 'changed'").select(key)
    rows = [df.select(key, *cols).join(changed, key, "left_semi").dropDuplicates([key]) for df in (before, after)]
    one_sided = found.where("status != 'changed'").withColumn("changed_columns", F.array().cast("array<string>"))
    return one_sided.unionByName(reconcile(*rows, key, cols))


def compare_by_key(before: DataFrame, after: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row: (missing, extra, changed) counts of :func:`reconcile`."""
    r = reconcile(before, after, key, cols)
    return r.agg(F.count_if(F.col("status") == "missing").cast("bigint").alias("missing"),
                 F.count_if(F.col("status") == "extra").cast("bigint").alias("extra"),
                 F.count_if(F.col("status") == "changed").cast("bigint").alias("changed"))


def schema_rows(spark: SparkSession, version: str, tables: Mapping[str, DataFrame | None],
                expectations: Sequence[tuple[str, str]]) -> DataFrame:
    """(version, object, expectation, found, passed) for ``table`` or
    ``table.column`` objects expected 'present' or 'absent'.  Reads only schemas."""
    rows = []
    for obj, expect in expectations:
        table, _, column = obj.partition(".")
        df = tables.get(table)
        found = df is not None and (not column or column in df.columns)
        rows.append((version, obj, expect, found, found == (expect == "present")))
    return spark.createDataFrame(
        rows, "version string, object string, expectation string, found boolean, passed boolean")
