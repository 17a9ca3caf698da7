"""Row lineage across primary key changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import digest
from rowtide.operators.components import connected_components
from rowtide.operators.envelopes import flatten
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import get_current_rows
from rowtide.spec import TableSpec
from rowtide.workspace import materialize


def resolve_key_lineage(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Group each row's historical keys into a connected component and resolve its current key.

    Returns one row per key involved in a key change, with ``family_id`` (the component's minimum
    key), ``family_size`` and ``current_id`` (its maximum active key, or null if there is none).
    """
    key = spec.single_key
    changes = flatten(log, spec, convert=False)
    active = get_current_rows(changes, [key]).select(
        F.col(key).alias("node"), F.col(key).alias("live")
    )
    nodes = connected_components(build_key_change_edges(changes, spec)).join(
        active, "node", "left"
    )
    nodes = materialize(nodes, "families")
    component_stats = nodes.groupBy("component").agg(
        F.count("*").alias("family_size"), F.max("live").alias("current_id")
    )
    return lookup_join(nodes, component_stats, ["component"]).select(
        F.col("node").alias(key),
        F.col("component").alias("family_id"),
        "family_size",
        "current_id",
    )


def build_key_change_edges(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build edges ``(a, b)`` connecting the keys involved in each primary key change.

    A key change is logged as a delete and an insert with the same timestamp and payload. When
    many keys match, each is linked to the minimum key, which gives the same connected components
    as pairing every delete with every insert.
    """
    op = F.col("op")
    change_id = digest(F.struct("ts_ms", *spec.payload)).alias("move")
    candidates = changes.filter(op.isin("c", "d")).select(
        change_id, op, F.col(spec.single_key).alias("a")
    )
    candidates = materialize(candidates, "key_changes")
    key_changes = (
        candidates.groupBy("move")
        .agg(
            F.min("a").alias("b"),
            (F.bool_or(op == "d") & F.bool_or(op == "c")).alias("complete"),
        )
        .filter("complete")
    )
    return lookup_join(candidates, key_changes, ["move"]).select("a", "b")
