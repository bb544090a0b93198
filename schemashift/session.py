"""Where jobs keep their intermediate and output tables.

Every job writes into a fresh run folder under the session's
``spark.checkpoint.dir``: on a cluster that setting names shared storage, so
written tables and checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes sure the SparkContext checkpoints there, so ``DataFrame.checkpoint``
    writes to the same shared storage.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if not current:
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set: point it at a folder every executor can reach"
            )
        return current
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for one job's outputs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/schemashift/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
