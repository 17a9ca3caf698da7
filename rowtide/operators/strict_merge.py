"""Strict merge semantics: only inserts create rows and only updates modify them.

These rules lose rows that ``Replica.merge`` keeps: snapshot reads are ignored, and so is an
update that follows its insert within one batch. They exist for users who have to reproduce a
replica that was built this way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.envelopes import flatten_with_fallback
from rowtide.operators.latest import latest_per_key
from rowtide.spec import TableSpec


def get_strict_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the flattened inserts, updates and deletes used by a strict merge."""
    return flatten_with_fallback(log.filter(F.col("op").isin("c", "u", "d")), spec)


def compute_strict_merge_result(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's final row or tombstone after one strict merge per ``batch_id``.

    The table starts empty, and only a key's latest change in each batch applies. The batches need
    not be merged sequentially: after its last delete a key is absent until its next insert, and
    from then on its latest update wins. The windows process at most one row per key and batch.
    """
    op, batch_id = F.col("op"), F.col("batch_id")
    key_window = Window.partitionBy(*key)
    last_delete = F.max(F.when(op == "d", batch_id)).over(key_window)
    is_after_last_delete = F.isnull("_last_delete") | (batch_id > F.col("_last_delete"))
    first_insert = F.min(F.when((op == "c") & is_after_last_delete, batch_id)).over(
        key_window
    )
    last_update = F.max(F.when(op == "u", batch_id)).over(key_window)
    # The batch that supplies the key's final row, or null if the key has no live row.
    final_row_batch = F.when(
        first_insert.isNotNull(), F.greatest(first_insert, last_update)
    )
    return (
        latest_per_key(changes, [*key, "batch_id"])
        .withColumn("_last_delete", last_delete)
        .withColumns(
            {
                "_deciding": final_row_batch,
                "_last_batch": F.max(batch_id).over(key_window),
            }
        )
        .filter(batch_id == F.coalesce("_deciding", "_last_batch"))
        .withColumn("op", F.when(F.isnull("_deciding"), "d").otherwise(op))
        .select(*changes.columns)
    )
