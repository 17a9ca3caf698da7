"""Run streaming queries that write to tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.session import adjusted


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, or None to run micro-batches back to back.
        max_files: Maximum number of files to read per micro-batch.
        drain: Whether to stop once all available input has been processed.
    """

    interval: str | None = "30 seconds"
    max_files: int = 500
    drain: bool = False


CONTINUOUS = Pace()
DRAIN = Pace(interval=None, drain=True)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. Spark redelivers the same micro-batch after a failure."""

    rows: DataFrame
    number: int


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint_path: str,
    trigger: Pace,
    *,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. With ``trigger.drain``, block until done.

    Set ``state_partitions`` for streams with little state. Otherwise Spark maintains and
    checkpoints one state store for each of the cluster's shuffle partitions.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: process_batch(MicroBatch(df, batch_id)))
    )
    if trigger.interval:
        writer = writer.trigger(processingTime=trigger.interval)
    elif trigger.drain:
        writer = writer.trigger(availableNow=True)
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with adjusted(stream.sparkSession, conf_overrides):
        query = writer.start()
    if trigger.drain:
        if trigger.interval:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()
    return query
