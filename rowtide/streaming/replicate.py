"""Stream change log files into a replica table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.envelopes import flatten
from rowtide.sources.changelog import stream_log
from rowtide.spec import TableSpec
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.replica import Replica

logger = logging.getLogger(__name__)


def replicate(
    spark: SparkSession,
    spec: TableSpec,
    log_path: str,
    table_path: str,
    checkpoint_path: str,
    *,
    database: str,
    pace: Pace = CONTINUOUS,
) -> StreamingQuery:
    """Create the database and replica if needed, publish the serving view and start streaming."""
    replica = Replica(spark, spec, table_path, database=database)
    replica.publish_serving_view()
    changes = flatten(stream_log(spark, log_path, spec, pace.max_files), spec)
    return merge_stream(changes, replica, checkpoint_path, pace)


def merge_stream(
    changes: DataFrame, replica: Replica, checkpoint_path: str, pace: Pace = CONTINUOUS
) -> StreamingQuery:
    """Merge a stream of flattened changes into a replica. Micro-batch retries are idempotent."""
    return run_stream(changes, partial(_merge_batch, replica), checkpoint_path, pace)


def _merge_batch(replica: Replica, batch: MicroBatch) -> None:
    if batch.rows.isEmpty():
        logger.info(
            "%s: micro-batch %d has no valid events", replica.spec.name, batch.number
        )
        return
    metrics = Observation()
    replica.merge(batch.rows.observe(metrics, F.count("*").alias("rows")))
    logger.info(
        "%s: micro-batch %d had %d rows",
        replica.spec.name,
        batch.number,
        metrics.get["rows"],
    )
