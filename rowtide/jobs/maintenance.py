"""Maintenance jobs for replicas and logs: repair, rebuild, publish, quarantine and export."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.capture import cast_to_replica_types
from rowtide.operators.envelopes import flatten, get_rejected_events
from rowtide.operators.latest import changes_since, latest_per_key
from rowtide.operators.ordered import SlicedWindow, rank
from rowtide.operators.reconcile import corrections, wrong_keys
from rowtide.sources.files import write_and_read
from rowtide.sources.topic import parse_topic_events
from rowtide.spec import TableSpec
from rowtide.tables.replica import Replica
from rowtide.workspace import materialize


class RepairError(RuntimeError):
    """Raised when a replica still differs from its source after a repair."""


def repair(
    replica: Replica,
    source_df: DataFrame,
    corrections_path: str,
    now: datetime | None = None,
    dumped_ms: int | None = None,
) -> DataFrame:
    """Reconcile a replica with a source dump by rewriting only the mismatched keys.

    The corrections are written to ``corrections_path`` for auditing, applied in one commit and
    returned. The repaired replica is verified against the dump.

    Redelivery of an already processed change cannot undo a correction. Pass the dump's timestamp
    as ``dumped_ms`` if replication has continued since it was taken: keys that changed later are
    then skipped, and no older change can undo a correction.
    """
    spec, changed_keys_df = replica.spec, None
    if dumped_ms is not None:
        post_dump_df = changes_since(replica.stored(), dumped_ms)
        changed_keys_df = materialize(
            post_dump_df.select(*spec.key).distinct(), "changed_keys"
        )

    def exclude_changed_keys(df: DataFrame) -> DataFrame:
        return (
            df
            if changed_keys_df is None
            else df.join(changed_keys_df, [*spec.key], "left_anti")
        )

    expected_df = exclude_changed_keys(cast_to_replica_types(source_df, spec))
    corrections_df = corrections(
        expected_df, exclude_changed_keys(replica.rows()), spec
    )
    change_set_df = write_and_read(corrections_df, corrections_path)
    replica.apply(replica.dated(change_set_df, dumped_ms), now)
    if mismatch := wrong_keys(
        expected_df, exclude_changed_keys(replica.rows()), spec
    ).first():
        raise RepairError(
            f"{spec.name} still differs from its source, for example: {mismatch}"
        )
    return change_set_df


def rebuild_from_log_and_topic(
    replica: Replica, log_df: DataFrame, records_df: DataFrame, topic: str
) -> None:
    """Rebuild a replica by replaying the change log and a topic read from its earliest offset.

    Overlap between the two is safe. When changes to a key have the same millisecond timestamp,
    topic events take precedence over log events.
    """
    spec = replica.spec
    topic_changes_df = flatten(parse_topic_events(records_df, topic, spec), spec)
    changes_df = flatten(log_df, spec).unionByName(
        topic_changes_df.withColumnRenamed("offset_no", "seq"), allowMissingColumns=True
    )
    replica.rebuild(
        latest_per_key(changes_df, spec.key, ["ts_ms", "partition_no", "seq"])
    )
    replica.publish_serving_view()


def publish(spark: SparkSession, table_path: str, database: str) -> str | None:
    """Publish the views of the replica at ``table_path`` and return its serving view's name.

    This does not read the log or copy data. Jobs that share the catalog refresh the views on each
    later commit; a session with a separate catalog must republish to see those commits.
    """
    return Replica.open(spark, table_path, database=database).publish_serving_view()


def quarantine(log_df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Write events that cannot be applied correctly to a new directory, with rejection reasons."""
    return write_and_read(get_rejected_events(log_df, spec).hint("rebalance"), path)


def export_sorted(
    df: DataFrame, key: str, path: str, *, split_crowded_keys: bool = False
) -> DataFrame:
    """Export rows to files that are range-partitioned and sorted by an integer key.

    Files are written to ``slice=<n>`` partitions numbered in key order. Each row gets a global
    ``<key>_rank``. Sorting and ranking share one shuffle.

    By default, all rows for a key go to one file and are processed by one task. With
    ``split_crowded_keys``, a skewed key is split across several files that contain only that key.
    """
    window = SlicedWindow.fit(df, [], [key])
    window = window if split_crowded_keys else replace(window, crowded=())
    ranked_df = window.annotate_slices(df, **{f"{key}_rank": rank()})
    return write_and_read(
        ranked_df.sortWithinPartitions("slice", key), path, ["slice"]
    ).drop("slice")
