"""Tables that micro-batches add to and readers merge.

Every micro-batch is first reduced on its own and then written to a folder of
its own, ``<path>/batch=<id>/``; nothing stored earlier is read or rewritten.
A reader merges the rows of all batches with the rule of its table. A batch
that is repeated after a restart replaces its own folder, so it counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_batches(
    stream: DataFrame, path: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame], mode: str = "append"
) -> StreamingQuery:
    """Write ``reduce`` of each micro-batch of what has arrived, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all micro-batches, still to be merged; ``batch`` tells which one wrote a row."""
    return spark.read.parquet(path)
