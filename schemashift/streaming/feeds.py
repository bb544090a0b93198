"""Streaming change propagation.

* :func:`latest_state_stream` keeps, per key, the change with the highest seq in
  the state store (a streaming aggregate in update mode) and writes the changed
  keys of each micro-batch to a folder of ``sink``.  Readers take the highest
  seq per key over the folders, so arrival order, redelivery and retries do
  not matter.  Folders are merged as they add up
  (see :mod:`schemashift.streaming.batch_folders`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.streaming.batch_folders import write_batch


def _run(query_builder, checkpoint: str, available_now: bool = True):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def latest_state_stream(stream: DataFrame, key: str, cols: Sequence[str], sink: str, checkpoint: str,
                        order: str = "seq", available_now: bool = True):
    """Keep the latest change per ``key`` (by ``order``) as streaming state."""
    fields = [order] + [c for c in cols if c != order]
    agg = stream.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_w"))
    out = agg.select(key, *[F.col(f"_w.{c}").alias(c) for c in fields])
    writer = out.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, sink, key, order))
    return _run(writer, checkpoint, available_now)


def per_batch_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                     available_now: bool = True):
    """Run ``handle(batch, batch_id)`` for every micro-batch (it must be idempotent)."""
    return _run(stream.writeStream.foreachBatch(handle), checkpoint, available_now)
