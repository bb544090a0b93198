"""Folders of micro-batches, merged level by level so that readers open few of them.

A stream writes each batch to ``batch_id=N``. Whenever a batch completes a group of FAN_OUT neighbours, these are
merged into one folder, FAN_OUT such folders into a larger one, and so on. A folder counts once its job has
committed; until then, and after a stop midway, readers use the smaller folders that it was to replace.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from schemashift.operators.changes import latest_by_key

FAN_OUT = 4


def folder_name(first: int, width: int) -> str:
    return f"batch_id={first}" if width == 1 else f"batches={first}-{first + width - 1}"


def cover(complete: Collection[str], first: int, end: int) -> list[str]:
    """The largest complete folders that together hold the batches from ``first`` up to, not including, ``end``."""
    chosen = []
    while first < end:
        width = 1
        while first % (width * FAN_OUT) == 0 and first + width * FAN_OUT <= end:
            width *= FAN_OUT
        while width > 1 and folder_name(first, width) not in complete:
            width //= FAN_OUT
        if folder_name(first, width) in complete:
            chosen.append(folder_name(first, width))
        first += width
    return chosen


def complete_folders(spark: SparkSession, sink: str) -> set[str]:
    """Names of the folders in ``sink`` whose writing was committed."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{sink}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return {status.getPath().getParent().getName() for status in found or ()}


def write_batch(batch: DataFrame, batch_id: int, sink: str, key: str, order: str) -> None:
    """Write a batch, replacing an earlier attempt at it, and merge the groups that it completes.

    Merged folders keep the row with the greatest ``order`` of each ``key``."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{sink}/{folder_name(batch_id, 1)}")
    end, width = batch_id + 1, FAN_OUT
    while end % width == 0:
        complete = complete_folders(spark, sink)
        target = folder_name(end - width, width)
        if target not in complete:
            parts = [f"{sink}/{name}" for name in cover(complete, end - width, end)]
            latest_by_key(spark.read.schema(batch.schema).parquet(*parts), key, order).write.mode("overwrite").parquet(f"{sink}/{target}")
        width *= FAN_OUT


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The rows of all batches, from as few folders as hold them; keys may still occur in several."""
    complete = complete_folders(spark, sink)
    last = max((int(name.rpartition("=")[2].rpartition("-")[2]) for name in complete), default=-1)
    paths = [f"{sink}/{name}" for name in cover(complete, 0, last + 1)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
