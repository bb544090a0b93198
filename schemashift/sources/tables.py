"""Reading the migration's inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schemashift.sources.specs import INPUTS, TableSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema, not an inferred one."""
    spec = spec or INPUTS[name]
    return spark.read.schema(spec.struct()).parquet(table_path(folder, name))


def read_inputs(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    names = names or list(INPUTS)
    return {n: read_table(spark, folder, n) for n in names}
