"""Approximate maximum inner product search with cross-polytope LSH (Andoni et al., 2015).

Each hash rotates a unit vector with three rounds of random sign flips and the fast Hadamard
transform, then returns the nearest signed axis. Vectors are first scaled by a common factor and
mapped onto the unit sphere with an extra coordinate, so the largest inner product has the smallest
angle. A query probes its top buckets in every hash table, and the candidates are ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import ranges, slices
from rowtide.llm.tasks import Columns, map_batches, map_cogroups, checkpoint
from rowtide.operators.joins import lookup_join

_TILE_KEYS = ["bucket", "row_slice", "query_slice"]
_ROWS_PER_BUCKET = 128


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the LSH index and search.

    Every row is indexed in ``tables`` hash tables; the hashes per table grow with the row count.
    The probe count per table is tuned to the minimum that reaches ``target_recall`` on a sample of
    ``sample_queries`` queries. Buckets are searched in tiles of about ``tile_size`` vectors by
    ``tile_size`` queries, so skewed buckets are split across tasks rather than truncated.
    """

    tables: int = 12
    target_recall: float = 0.96
    sample_queries: int = 200
    tile_size: int = 2048
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact double-precision ``score``. Ties go to the smaller id, and self-matches
    are excluded. Queries with fewer than ``k`` candidates fall back to brute-force search.

    Rows are dropped if their id or vector is null, or the vector is zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    rows = checkpoint(_select_candidates(vectors, k), "vectors")
    valid_queries = checkpoint(_clean_vectors(queries), "queries")
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    stats = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(norm))
    count, dimensions, max_norm = stats.first()
    if not count:
        return _brute_force_search(rows, valid_queries, k, config.tile_size)

    lsh = CrossPolytopeLsh(dimensions, max_norm, count, config)
    num_probes = _fit_probes(rows, valid_queries, k, lsh, config)
    row_buckets = _assign_buckets(rows, lsh.homes, lsh.width * config.tables)
    query_buckets = _assign_buckets(
        valid_queries, partial(lsh.probes, count=num_probes), lsh.width * num_probes
    )
    neighbours = checkpoint(
        _rank(rows, row_buckets, valid_queries, query_buckets, k, config.tile_size),
        "neighbours",
    )

    complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    fallback_queries = checkpoint(
        valid_queries.join(complete_ids, F.col("id") == F.col("query_id"), "left_anti"),
        "short",
    )
    if fallback_queries.isEmpty():
        return neighbours
    complete_results = neighbours.join(complete_ids, "query_id", "left_semi")
    return complete_results.unionByName(
        _brute_force_search(rows, fallback_queries, k, config.tile_size)
    )


def measure_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample_queries: int = 500,
) -> float:
    """Estimate the recall of ``neighbours`` against brute-force results for a sample of queries.

    The sample is independent of the one used to tune the probe count.
    """
    sample = (
        _clean_vectors(queries)
        .orderBy(F.xxhash64("id", F.lit("recall")))
        .limit(sample_queries)
    )
    rows = checkpoint(_select_candidates(vectors, k), "vectors")
    sample = checkpoint(sample, "queries")
    ground_truth = _brute_force_search(rows, sample, k, SearchConfig.tile_size).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(neighbours, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


class CrossPolytopeLsh:
    """Cross-polytope hash functions for all tables. Bucket ids are unique across tables."""

    def __init__(
        self, dimensions: int, max_norm: float, rows: int, config: SearchConfig
    ) -> None:
        self._dimensions = dimensions
        self._max_norm = max_norm
        self.width = max(16, 1 << dimensions.bit_length())
        num_hashes = max(1, round(math.log(rows / _ROWS_PER_BUCKET, 2 * self.width)))
        shape = config.tables, num_hashes, 3, self.width, 1
        signs = np.random.default_rng(config.seed).choice([-1, 1], shape) / math.sqrt(
            self.width
        )
        self._signs = signs.astype(np.float32)

    def homes(self, vectors: pa.Array) -> np.ndarray:
        """Return each indexed vector's bucket in each table, with shape (vectors, tables, 1)."""
        points = _to_matrix(vectors, self.width) / self._max_norm
        points[:, self._dimensions] = np.sqrt(
            np.maximum(1 - (points * points).sum(axis=1), 0)
        )
        return self._best_buckets(points, 1)

    def probes(self, vectors: pa.Array, count: int) -> np.ndarray:
        """Return each query's top ``count`` buckets to probe in each table, best first."""
        points = _to_matrix(vectors, self.width)
        points[:, self._dimensions :] = 0
        scale = np.abs(points).max(axis=1, keepdims=True)
        return self._best_buckets(points / np.where(scale > 0, scale, 1), count)

    def _best_buckets(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return the top buckets (one signed axis per hash) by summed projection on their axes."""
        columns = np.ascontiguousarray(points.T, np.float32)
        num_points = len(points)
        table_buckets = []
        for table, table_signs in enumerate(self._signs):
            buckets = np.full((num_points, 1), table)
            scores = np.zeros((num_points, 1), np.float32)
            for hash_signs in table_signs:
                rotated = columns
                for signs in hash_signs:
                    rotated = hadamard_transform(rotated * signs)
                projections = np.concatenate([rotated, -rotated]).T
                candidate_scores = (
                    scores[:, :, None] + projections[:, None, :]
                ).reshape(num_points, -1)
                top_idx = _top_k_indices(candidate_scores, count)
                prefix_idx, axis = np.divmod(top_idx, projections.shape[1])
                buckets = (
                    np.take_along_axis(buckets, prefix_idx, axis=1)
                    * projections.shape[1]
                    + axis
                )
                scores = np.take_along_axis(candidate_scores, top_idx, axis=1)
            table_buckets.append(buckets)
        return np.stack(table_buckets, axis=1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to columns of power-of-two length."""
    result, stride = columns.copy(), 1
    while stride < len(result):
        pairs = result.reshape(-1, 2, stride, result.shape[1])
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    if count == 1:
        return values.argmax(axis=1)[:, None]
    return np.argsort(-values, axis=1, kind="stable")[:, :count]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_rows = rows.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _select_candidates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per valid vector; later duplicates cannot reach the top k."""
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _assign_buckets(
    rows: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], cost_per_row: int
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in slices(np.full(len(batch), cost_per_row), 1 << 20):
            buckets = hash_fn(batch["vector"][chunk])
            ids = np.repeat(batch["id"][chunk].to_numpy(), buckets[0].size)
            yield {"id": ids, "bucket": buckets.reshape(-1)}

    return checkpoint(map_batches(rows, hash_batch, "id long, bucket long"), "buckets")


def _fit_probes(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    lsh: CrossPolytopeLsh,
    config: SearchConfig,
) -> int:
    sample = queries.orderBy(F.xxhash64("id", F.lit(config.seed))).limit(
        config.sample_queries
    )
    sample = checkpoint(sample, "queries")
    ground_truth = _brute_force_search(rows, sample, k, config.tile_size).select(
        "query_id", "vec_id"
    )
    # Safe to broadcast: the ground truth has at most k rows per sampled query.
    pairs = rows.join(
        F.broadcast(checkpoint(ground_truth, "truth")), F.col("id") == F.col("vec_id")
    ).toArrow()
    if not len(pairs):
        return 1
    sample_table = sample.toArrow()
    query_idx = pc.index_in(
        pairs["query_id"], sample_table["id"].combine_chunks()
    ).to_numpy()
    row_buckets = lsh.homes(pairs["vector"])

    max_probes = 16
    while True:
        probes_needed = np.full(len(pairs), np.inf)
        for chunk in slices(
            np.full(len(sample_table), lsh.width * max_probes), 1 << 20
        ):
            pair_idx = np.flatnonzero(
                (query_idx >= chunk.start) & (query_idx < chunk.stop)
            )
            query_buckets = lsh.probes(sample_table["vector"][chunk], max_probes)
            hits = (
                query_buckets[query_idx[pair_idx] - chunk.start]
                == row_buckets[pair_idx]
            ).any(axis=1)
            probes_needed[pair_idx] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
        num_probes = np.sort(probes_needed)[
            max(0, math.ceil(config.target_recall * len(probes_needed)) - 1)
        ]
        if num_probes <= max_probes:
            return int(num_probes)
        max_probes *= 4


def _brute_force_search(
    rows: DataFrame, queries: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Run an exact tiled search by assigning all rows and queries to a single bucket."""
    row_buckets, query_buckets = (
        df.select("id", F.lit(0).alias("bucket")) for df in (rows, queries)
    )
    return _rank(rows, row_buckets, queries, query_buckets, k, tile_size)


def _rank(
    rows: DataFrame,
    row_buckets: DataFrame,
    queries: DataFrame,
    query_buckets: DataFrame,
    k: int,
    tile_size: int,
) -> DataFrame:
    """Score each query against the rows in its probed buckets and keep the top ``k``."""

    def count_slices(assignments: DataFrame, slice_col: str) -> DataFrame:
        return assignments.groupBy("bucket").agg(
            F.ceil(F.count("*") / tile_size).alias(f"{slice_col}s")
        )

    slice_counts = count_slices(row_buckets, "row_slice").join(
        count_slices(query_buckets, "query_slice"), "bucket"
    )
    slice_counts = checkpoint(slice_counts, "tiles")

    def assign_tiles(
        assignments: DataFrame, vectors: DataFrame, salt_col: str, explode_col: str
    ) -> DataFrame:
        # Assign tiles using ids alone, so vectors are only replicated in the final join.
        tiles = lookup_join(assignments, slice_counts, ["bucket"]).select(
            "id",
            "bucket",
            F.pmod(F.xxhash64("id"), F.col(f"{salt_col}s")).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{explode_col}s") - 1)).alias(
                explode_col
            ),
        )
        return tiles.join(vectors, "id").select(*_TILE_KEYS, "id", "vector")

    scored = map_cogroups(
        assign_tiles(row_buckets, rows, "row_slice", "query_slice"),
        assign_tiles(query_buckets, queries, "query_slice", "row_slice"),
        _TILE_KEYS,
        partial(_top_k_in_tile, k=k),
        "query_id long, vec_id long, score double",
    )
    # A pair matched in several hash tables always has the same score, so duplicates share a rank.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _top_k_in_tile(rows: pa.Table, queries: pa.Table, k: int) -> Columns:
    width = pc.max(pc.list_value_length(rows["vector"])).as_py() or 0
    row_matrix = _to_matrix(rows["vector"], width)
    query_matrix = _to_matrix(queries["vector"], width)
    row_ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    candidate_mask = query_ids[:, None] != row_ids
    if len(row_ids) > k:
        # Matmul rounding depends on position, so use it only to prefilter, with an error tolerance.
        approx_scores = np.where(candidate_mask, query_matrix @ row_matrix.T, -np.inf)
        tolerance = (
            1e-15 * width * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max()
        )
        candidate_mask &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )

    query_idx, row_idx = np.nonzero(candidate_mask)
    scores = np.empty(len(query_idx))
    for chunk in slices(np.full(len(query_idx), width), 1 << 16):
        scores[chunk] = np.cumsum(
            query_matrix[query_idx[chunk]] * row_matrix[row_idx[chunk]], axis=1
        )[:, -1]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_idx = order[ranges(0, np.bincount(query_idx)) < k]
    return {
        "query_id": query_ids[query_idx[top_idx]],
        "vec_id": row_ids[row_idx[top_idx]],
        "score": scores[top_idx],
    }
