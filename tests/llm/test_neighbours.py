"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa

from rowtide.llm.neighbours import (
    CrossPolytopeLsh,
    SearchConfig,
    hadamard_transform,
    measure_recall,
    find_nearest_neighbours,
)
from rowtide.llm.queries import embedding_neighbours, read_table
from tests.llm.support import (
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import frame

SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(neighbours, embeddings, query_ids, k):
    """Assert that the neighbours have exact ranks and scores, and return recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = np.cumsum(embeddings * embeddings[query_id], axis=1)[:, -1]
        exact_ranking = [i for i in np.argsort(-scores, kind="stable") if i != query_id]
        query_rows = [row for row in neighbours if row[0] == query_id]
        neighbour_ids = {row[2] for row in query_rows}
        ranked_ids = [i for i in exact_ranking if i in neighbour_ids]
        assert query_rows == [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids, 1)
        ]
        assert len(query_rows) == k
        hits += len(neighbour_ids.intersection(exact_ranking[:k]))
    return hits / (k * len(query_ids))


def test_sample_recall_meets_threshold(spark, large_dir):
    embeddings = np.array(
        [
            v
            for _, v in sorted(
                read_table_rows(large_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    neighbours_df = embedding_neighbours(spark, large_dir)
    recall = check_and_compute_recall(
        collect_sorted_tuples(neighbours_df),
        embeddings,
        range(0, len(embeddings), 20),
        20,
    )
    assert recall >= 0.9
    vectors_df = read_table(spark, large_dir, "embeddings")
    assert (
        measure_recall(neighbours_df, vectors_df, vectors_df.filter("vec_id % 20 = 0"))
        == recall
    )


def test_recall_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    embeddings = rng.standard_normal((900, 10)) * rng.uniform(0.2, 3, (900, 1))
    embeddings[::3] = 3 * embeddings[0]
    embeddings[1::9] = embeddings[0] + rng.standard_normal((100, 10)) / 100
    vectors_df = frame(spark, list(enumerate(embeddings.tolist())), SCHEMA)
    config = SearchConfig(sample_queries=60, tile_size=32)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 10, config
    )
    assert (
        check_and_compute_recall(
            collect_sorted_tuples(neighbours_df), embeddings, range(0, 900, 5), 10
        )
        >= 0.9
    )


def test_returns_all_valid_vectors_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 9.0]),
        (3, [1.0, 1.0, 9.0]),
    ]
    rows += [(None, [5.0, 5.0]), *zip(range(20, 999, 20), invalid_vectors)]
    vectors_df = with_conflicting_columns(frame(spark, rows, SCHEMA))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    single_row_df = frame(spark, [(1, [1.0])], SCHEMA)
    empty_df = frame(spark, [], SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df).count()
        == find_nearest_neighbours(single_row_df, empty_df).count()
        == 0
    )


def test_fast_transform_matches_hadamard_matrix():
    expected = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_large_index_concatenates_hashes_and_probes_query_bucket_first():
    embeddings = np.random.default_rng(2).standard_normal((50, 24))
    unit_vectors = pa.array(
        (embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)).tolist()
    )
    lsh = CrossPolytopeLsh(24, 1.0, 10**8, SearchConfig(tables=3))
    probes = lsh.probes(unit_vectors, 40)
    assert (probes[:, :, :1] == lsh.homes(unit_vectors)).all()
    assert probes.max() > 64**3 and all(len(np.unique(row)) == 120 for row in probes)
