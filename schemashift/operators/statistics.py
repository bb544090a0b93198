"""Column statistics that can be merged, kept per partition of a table.

Distinct values and quantiles are held as sketches, so the statistics of several partitions, or of old and
new files of one, add up to those of all their rows. A refresh reads only files that no statistics cover yet.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemashift.functions.text import as_text

#: Base-2 logarithm of the registers of a distinct-count sketch: 0.8 % standard error in 16 KB.
REGISTERS = 14
FILE = ["path", "length", "modified", "part"]
COVERED = "path string, length long, modified long, part string, run string"


def _of_column(name: str, kind: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    parts = [F.count_if(c.isNull()).alias("nulls"), F.min(c).alias("least"), F.max(c).alias("greatest"),
             F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), REGISTERS).alias("distinct")]
    if isinstance(kind, T.NumericType):
        parts.append(F.kll_sketch_agg_double(c.cast("double")).alias("quantiles"))
    return F.struct(*parts).alias(name)


def sketched(rows: DataFrame, partition: str | None = None) -> DataFrame:
    """Statistics of all columns but ``partition`` for each of its values, or for all rows: (part, row_count, columns)."""
    columns = F.struct(*(_of_column(f.name, f.dataType) for f in rows.schema if f.name != partition))
    part = F.col(partition) if partition else F.lit("all")
    return rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("row_count"), columns.alias("columns"))


def merged(sketches: DataFrame, part: Column | None = None) -> DataFrame:
    """Statistics of several partitions as those of all their rows, for each value of ``part``."""
    def union(field: T.StructField) -> Column:
        c = F.col("columns")[field.name]
        parts = [F.sum(c["nulls"]).alias("nulls"), F.min(c["least"]).alias("least"), F.max(c["greatest"]).alias("greatest"),
                 F.hll_union_agg(c["distinct"]).alias("distinct")]
        if "quantiles" in field.dataType.names:
            parts.append(F.kll_merge_agg_double(c["quantiles"]).alias("quantiles"))
        return F.struct(*parts).alias(field.name)

    columns = F.struct(*map(union, sketches.schema["columns"].dataType))
    return sketches.groupBy((F.lit("all") if part is None else part).alias("part")).agg(F.sum("row_count").alias("row_count"), columns.alias("columns"))


def profile(sketches: DataFrame) -> DataFrame:
    """Statistics in readable form, one row per part and column; ``median`` is approximate, and NULL unless the column is numeric."""
    def readable(field: T.StructField) -> Column:
        c = F.col("columns")[field.name]
        median = F.lit(None).cast("double")
        if "quantiles" in field.dataType.names:
            median = F.when(c["least"].isNotNull(), F.kll_sketch_get_quantile_double(c["quantiles"], F.lit(0.5)))
        return F.struct(F.lit(field.name).alias("column_name"), c["nulls"].alias("null_count"),
                        F.hll_sketch_estimate(c["distinct"]).cast("double").alias("distinct_estimate"),
                        as_text(c["least"]).alias("min_value"), as_text(c["greatest"]).alias("max_value"), median.alias("median"))

    each = F.explode(F.array(*map(readable, sketches.schema["columns"].dataType)))
    return sketches.select("part", "row_count", each.alias("_c")).select("part", "row_count", "_c.*")


def _files(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """The data files under ``path`` with their partition, from a listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path", "length", F.unix_micros("modificationTime").alias("modified"),
                        F.regexp_extract("path", f"/{partition}=([^/]*)/", 1).alias("part"))


def refresh(spark: SparkSession, path: str, schema: T.StructType, partition: str, kept: str) -> tuple[DataFrame, int]:
    """Statistics for each value of the ``partition`` column of the table at ``path``, and how many files were read for them.

    What was found before is kept in the folder ``kept``. It holds for a partition as long as all files that it
    was made from are there unchanged; otherwise those left of them are read again. Partition values
    must be plain words or numbers. A run that stops midway leaves nothing that counts."""
    try:
        covered = spark.read.schema(COVERED).parquet(f"{kept}/files")
    except AnalysisException:  # the first run
        covered = None
    listed = _files(spark, path, partition)
    new = listed if covered is None else listed.join(covered.join(_valid(covered, listed), ["part", "run"], "left_semi"), FILE, "left_anti")
    files = new.collect()  # one short row a file, as in the listing that any read of the table needs
    if files or covered is None:
        run = f"run-{uuid.uuid4().hex}"
        full = T.StructType([*schema.fields, T.StructField(partition, T.StringType())])
        reader = spark.read.schema(full).option("basePath", path)
        rows = reader.parquet(*(f["path"] for f in files)) if files else spark.createDataFrame([], full)
        sketched(rows, partition).write.parquet(f"{kept}/sketches/run={run}")
        spark.createDataFrame([(*f, run) for f in files], COVERED).coalesce(1).write.mode("append").parquet(f"{kept}/files")
    valid = _valid(spark.read.schema(COVERED).parquet(f"{kept}/files"), listed)
    return merged(spark.read.parquet(f"{kept}/sketches").join(valid, ["part", "run"], "left_semi"), F.col("part")), len(files)


def _valid(covered: DataFrame, listed: DataFrame) -> DataFrame:
    """The (part, run) whose files are all still there as they were."""
    there = covered.join(listed.withColumn("_there", F.lit(True)), FILE, "left")
    return there.groupBy("part", "run").agg(F.every(F.col("_there").isNotNull()).alias("_all")).where("_all").drop("_all")
