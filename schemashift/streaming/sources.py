"""Opening a table as a file stream with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schemashift.sources.specs import INPUTS, TableSpec
from schemashift.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, spec: TableSpec | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a stream: the directory itself when the
    table is a directory of files, else the folder filtered to that file."""
    spec = spec or INPUTS[name]
    reader = spark.readStream.schema(spec.struct())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
