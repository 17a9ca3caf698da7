"""Near-duplicate detection using SimHash with deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs by at most one bit. That segment either matches exactly or matches once one of
its bits is replaced with a wildcard. Equi-joins on the segments and their single-wildcard variants
therefore find every candidate pair, which is then verified on the full fingerprints.

Tables that grow with the corpus use sort-merge joins. Otherwise Spark would estimate their size
from the compressed files, before each value is exploded into about twenty variants, and broadcast
them: a few megabytes on disk would then use a gigabyte of memory in a single process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowtide.llm.arrays import lengths_to_offsets, lengths_to_run_ids, ranges, slices
from rowtide.llm.tasks import Columns, map_batches, checkpoint, make_text_udf
from rowtide.llm.words import join_with_offsets, split_words
from rowtide.operators.components import connected_components
from rowtide.operators.joins import lookup_join

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SEGMENT_KEYS = ["segment", "value"]
_CELL_KEYS = [*_SEGMENT_KEYS, "slice"]


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, including
    duplicates. Shingles are words split on ASCII whitespace, ASCII-lowercased and joined by spaces.
    A text shorter than ``shingle_words`` is a single shingle. Null texts and texts without words
    have fingerprint 0.
    """
    fingerprint_udf = make_text_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, size=shingle_words),
        "long",
    )
    return documents.select(
        F.col("doc_id").cast("long"), fingerprint_udf("text").alias("fingerprint")
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component. Documents are connected if their
    fingerprints differ in at most ``max_distance`` bits, so all texts without words share one
    component. Each input row produces one output row, and empty input produces empty output. Rows
    with a null id match nothing and get a null component. Texts are never truncated, and other
    columns are ignored.
    """
    fingerprints_df = checkpoint(fingerprints(documents, shingle_words), "fingerprints")
    return group_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with the smallest id, from each ``find_near_duplicates`` component.

    All columns are preserved. Rows with a null id cannot be identified and are dropped.
    """
    components = find_near_duplicates(documents, shingle_words, max_distance)
    canonical_ids = checkpoint(
        components.filter("doc_id = component_id").select("doc_id"), "survivors"
    )
    keyed_df = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    # The join and the per-id deduplication share a partitioning, so texts are shuffled only once.
    canonical_df = keyed_df.join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return canonical_df.withColumn("rank", rank).filter("rank = 1").select("row.*")


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, *, cell_size: int = 512
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. The input is read twice.

    Fingerprints are deduplicated before the search. Those sharing a segment value are bucketed into
    cells of about ``cell_size``, and the pairs of cells are distributed across tasks for
    comparison. Each task emits a spanning forest of its matches rather than every matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    valid_df = fingerprints_df.filter(F.col("doc_id").isNotNull())
    nodes = checkpoint(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes"
    )
    edges = checkpoint(_find_edges(nodes, max_distance, cell_size), "links")
    labels = nodes.join(
        connected_components(edges).hint("merge"), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    doc_fingerprints = fingerprints_df.select("doc_id", "fingerprint")
    labelled_df = lookup_join(
        doc_fingerprints, labels.hint("merge"), ["fingerprint"], "left"
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return labelled_df.withColumn("component_id", component_id)


def _find_edges(nodes: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    segments = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), max_distance // 2 + 1
    )
    masks = _long_array(np.array([bits.sum() for bits in segments]))
    exploded_df = nodes.select("*", F.posexplode(masks).alias("segment", "mask"))
    members = exploded_df.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    values = members.groupBy(*_SEGMENT_KEYS).agg(
        F.ceil(F.count("*") / cell_size).cast("int").alias("slices"),
        F.when(F.count("*") == 1, F.min("fingerprint")).alias("only"),
    )
    values = checkpoint(values, "segments")

    hot_values = values.filter("slices > 1").drop("only")
    cells = (
        lookup_join(members, hot_values, _SEGMENT_KEYS, "left")
        .withColumn(
            "slice", F.pmod(F.hash("fingerprint"), F.coalesce("slices", F.lit(1)))
        )
        .groupBy(*_CELL_KEYS)
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    )
    cells = checkpoint(cells, "cells")

    tiles = _find_candidate_segment_pairs(values, segments, max_distance)
    for side in "ab":
        slice_ids = F.sequence(F.lit(0), F.col(f"slices_{side}") - 1)
        # Explode and shuffle one side first so no task generates all tiles (cell pairs) of a value.
        tiles = tiles.withColumn(f"slice_{side}", F.explode(slice_ids))
        if side == "b":
            tiles = tiles.filter("value_a != value_b OR slice_a <= slice_b")
        rename_map = {name: f"{name}_{side}" for name in ("value", "slice", "members")}
        join_keys = ["segment", rename_map["value"], rename_map["slice"]]
        tiles = lookup_join(
            tiles, cells.withColumnsRenamed(rename_map).hint("merge"), join_keys
        )
    verify_candidates = partial(_find_spanning_edges, max_distance=max_distance)
    return map_batches(
        tiles.select("members_a", "members_b"), verify_candidates, "a long, b long"
    )


def _find_candidate_segment_pairs(
    values: DataFrame, segments: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Return pairs of segment values that differ by at most one bit and may produce an edge.

    Each variant maps to at most two values: one with 0 at the wildcard position and one with 1.
    Joining these two sets therefore has no hot keys, however many documents share a value.
    """
    wildcards = F.array(*map(_long_array, segments))[F.col("segment")]
    variants = values.select("*", F.posexplode(wildcards).alias("wildcard", "bit"))
    is_set = F.col("value").bitwiseAND(F.col("bit")) != 0
    signature = F.col("value").bitwiseOR(F.col("bit")).alias("signature")
    columns = ["segment", "wildcard", signature, "slices", "only"]
    bit_unset_df = variants.filter(~is_set).select(columns)
    bit_set_df = variants.filter(is_set).select(columns)
    one_bit_pairs = (
        bit_unset_df.alias("a")
        .join(bit_set_df.alias("b").hint("merge"), ["signature", "wildcard", "segment"])
        .filter(f"coalesce(bit_count(a.only ^ b.only), 0) <= {max_distance}")
        .select(
            "segment",
            F.col("signature")
            .bitwiseXOR(wildcards[F.col("wildcard")])
            .alias("value_a"),
            F.col("signature").alias("value_b"),
            F.col("a.slices").alias("slices_a"),
            F.col("b.slices").alias("slices_b"),
        )
    )
    equal_pairs = values.filter("only IS NULL").select(
        "segment", "value", "value", "slices", "slices"
    )
    return one_bit_pairs.union(equal_pairs)


def _long_array(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values.view(np.int64))})")


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> Iterator[Columns]:
    sizes_a, sizes_b = (
        cell.value_lengths().to_numpy().astype(np.int64) for cell in tiles.columns
    )
    for batch_slice in slices(sizes_a * sizes_b, 1 << 20):
        (fingerprints_a, nodes_a), (fingerprints_b, nodes_b) = (
            [field.to_numpy() for field in cell.flatten().flatten()]
            for cell in tiles[batch_slice].columns
        )
        tile_idx = lengths_to_run_ids(sizes_a[batch_slice])
        candidate_counts = sizes_b[batch_slice][tile_idx]
        a = lengths_to_run_ids(candidate_counts)
        b = ranges(lengths_to_offsets(sizes_b[batch_slice])[tile_idx], candidate_counts)
        is_match = (
            np.bitwise_count((fingerprints_a[a] ^ fingerprints_b[b]).view(np.uint64))
            <= max_distance
        )

        nodes, node_idx = np.unique(
            np.concatenate([nodes_a, nodes_b]), return_inverse=True
        )
        a = node_idx[a[is_match]]
        b = node_idx[len(nodes_a) + b[is_match]]
        parent = np.arange(len(nodes))
        while (needs_union := a != b).any():
            a, b = a[needs_union], b[needs_union]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        is_child = parent != np.arange(len(nodes))
        yield {"a": nodes[is_child], "b": nodes[parent[is_child]]}


def _compute_fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    joined_text, offsets = join_with_offsets(words)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    doc_idx = lengths_to_run_ids(shingle_counts)
    word_idx = ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = offsets[word_idx]
    ends = offsets[word_idx + np.minimum(word_counts, size)[doc_idx]] - 1
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(joined_text[i:j], _SEED) for i, j in spans),
        "<u8",
        len(doc_idx),
    )

    # Building a histogram per byte takes 8 passes over the hashes instead of 64.
    fingerprint_bytes = np.zeros((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            doc_idx * 256 + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits = 2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None]
        fingerprint_bytes[:, byte_idx] = np.packbits(
            majority_bits, axis=1, bitorder="little"
        )[:, 0]
    return fingerprint_bytes.view("<i8").reshape(-1)
