"""Connected components of a graph of any diameter, in a polylogarithmic number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join
from rowtide.workspace import materialize

# Pointer hops between materializations. Each round shortens every path by a factor of four.
_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its component's minimum node.

    Each iteration points every node at its minimum neighbour, if smaller than itself, resolves the
    pointers to their roots and contracts the trees. Every two iterations at least halve the number
    of nodes that still have edges. No step collects a whole component or adjacency list, and each
    step's result is materialized to shared storage. Nodes with only self-loops are excluded.
    """
    labels = None
    edges = _orient_edges(edges)
    while labels is None or not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
        roots = _find_roots(parents)
        if labels is not None:
            labels = materialize(
                _follow_pointers(labels, "component", roots).unionByName(roots),
                "labels",
            )
        else:
            labels = roots
        edges = _orient_edges(
            _follow_pointers(_follow_pointers(edges, "a", roots), "b", roots)
        )
    root_labels = labels.select(
        F.col("component").alias("node"), "component"
    ).distinct()
    return labels.unionByName(root_labels)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a > b``, dropping duplicates and self-loops."""
    oriented = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialize(oriented.distinct(), "edges")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve parent pointers to their roots by pointer jumping."""
    is_active = F.col("component") != F.col("last")
    pointers = materialize(parents.withColumn("last", F.col("node")), "pointers")
    while not pointers.filter(is_active).isEmpty():
        active = pointers.filter(is_active)
        for _ in range(_HOPS):
            active = _follow_pointers(
                active.withColumn("last", F.col("component")), "component", pointers
            )
        pointers = materialize(
            active.unionByName(pointers.filter(~is_active)), "pointers"
        )
    return pointers.drop("last")


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its pointer target, leaving roots unchanged."""
    targets = pointers.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    # Force a sort-merge join: the pointer table grows with the graph, but compresses so well that
    # Spark would otherwise broadcast millions of rows.
    joined = lookup_join(df, targets.hint("merge"), [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
