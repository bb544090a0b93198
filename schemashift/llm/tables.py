"""Tables that the corpus operators read and the intermediate ones they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schemashift.session import new_run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, from a table written to the shared checkpoint folder.

    Cuts the lineage: a lost executor costs the files of no finished step, and
    later reads do not compute the rows again.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
