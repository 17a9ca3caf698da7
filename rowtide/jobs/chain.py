"""End-to-end pipeline: dumps, topic, change log, replica and serving view."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.capture import capture_changes, build_snapshot_events
from rowtide.sources.files import stream_parquet
from rowtide.sources.topic import RECORD_SCHEMA, publish
from rowtide.spec import TableSpec
from rowtide.streaming.landing import TopicLanding
from rowtide.streaming.replicate import replicate
from rowtide.streaming.runner import DRAIN
from rowtide.tables.replica import Replica


def replicate_dumps(
    spark: SparkSession,
    spec: TableSpec,
    dumps: Mapping[int, DataFrame],
    folder: str,
    *,
    topic: str,
    database: str,
    records_per_file: int = 1_000_000,
) -> Replica:
    """Run successive table dumps, keyed by timestamp in epoch ms, through the full pipeline.

    The first dump becomes a snapshot, and each later dump is diffed against the previous one.
    Every stage writes its output under ``folder``. The resulting replica matches the last dump.
    """
    topic_path = f"{folder}/topic"
    log_path = f"{folder}/log"
    timestamps = sorted(dumps)
    publish(
        build_snapshot_events(dumps[timestamps[0]], spec, timestamps[0]),
        spec,
        topic,
        topic_path,
    )
    for old_ms, new_ms in pairwise(timestamps):
        publish(
            capture_changes(dumps[old_ms], dumps[new_ms], spec, new_ms),
            spec,
            topic,
            topic_path,
        )

    landing = TopicLanding(
        spark, spec, topic, log_path, f"{folder}/landing", records_per_file
    )
    records_df = stream_parquet(spark, topic_path, RECORD_SCHEMA, DRAIN.max_files)
    landing.start(records_df, f"{folder}/landing_checkpoint", DRAIN)

    table_path = f"{folder}/replica"
    checkpoint_path = f"{folder}/replica_checkpoint"
    replicate(
        spark,
        spec,
        log_path,
        table_path,
        checkpoint_path,
        database=database,
        pace=DRAIN,
    )
    return Replica(spark, spec, table_path)
