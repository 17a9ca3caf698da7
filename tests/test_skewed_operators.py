"""Tests that skew-aware operators match their single-task reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.analytics.baskets import find_frequent_product_pairs
from rowtide.analytics.totals import compute_brand_shares
from rowtide.jobs.maintenance import export_sorted
from rowtide.operators import lag, ordered
from rowtide.operators.components import connected_components
from rowtide.operators.ordered import SlicedWindow
from rowtide.operators.versions import version_intervals
from rowtide.plans import batch, history, monitoring, replica, topics
from tests.support import (
    assert_same_rows,
    make_changes,
    event,
    frame,
    rows_of,
    run_sql,
    get_reference_sql,
)


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 10)


@pytest.mark.parametrize("key", [["key"], []], ids=["per key", "overall"])
def test_sliced_window_functions_match_python_reference(spark, tiny_slices, key):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([7, 7, None, n % 50]),
            rng.randrange(90),
            n,
            rng.choice([None, -3, n]),
        )
        for n in range(600)
    ]
    df = frame(spark, rows, "key int, at long, seq long, value long")
    value = F.col("value")
    window = SlicedWindow.fit(df, key, ["at", "seq"])
    assert window.hot and len(window.cuts) > 5
    result = window.annotate(
        df,
        previous=ordered.previous_row("value"),
        highest=ordered.max_before(value),
        lowest=ordered.min_after(value),
        earlier=ordered.sum_before(value),
        later=ordered.sum_after(value),
        rank=ordered.rank(),
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        group = sorted(other[1:] for other in rows if not key or other[0] == row.key)
        index = group.index((row.at, row.seq, row.value))
        preceding, following = [r[2] for r in group[:index]], [
            r[2] for r in group[index + 1 :]
        ]
        assert row.previous == ((preceding[-1],) if preceding else None)
        assert row.highest == max((v for v in preceding if v is not None), default=None)
        assert row.lowest == min((v for v in following if v is not None), default=None)
        assert (row.earlier, row.later) == (
            sum(filter(None, preceding)),
            sum(filter(None, following)),
        )
        assert row.rank == index + 1


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(300_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    sliced_df = SlicedWindow.fit(df, ["key"], ["id"]).annotate_slices(
        df, rank=ordered.rank()
    )
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < 12_000
    )


@pytest.mark.parametrize(
    "plan",
    [
        batch.catch_up_in_bounded_runs,
        history.row_version_history,
        monitoring.image_chain_breaks,
        monitoring.late_event_report,
        replica.replica_row_provenance,
        replica.sorted_replica_export,
        topics.consumer_group_lag,
    ],
)
def test_plans_match_reference_sql_when_hot_keys_are_sliced(
    spark, awkward_dir, tiny_slices, plan
):
    assert_same_rows(
        rows_of(plan(spark, awkward_dir)), run_sql(awkward_dir, get_reference_sql(plan))
    )


def test_tied_brands_in_a_large_category_are_ranked_by_code_point(spark, tiny_slices):
    brands = sorted(
        f"{prefix}{n}" for prefix in ["", 'a"', "～", "\U0001f6d2"] for n in range(50)
    )
    lines = [(None, brand, 1) for brand in [None, *reversed(brands)]]
    shares = compute_brand_shares(
        frame(spark, lines, "gd_cat string, gd_brand string, quantity long")
    )
    ranked = (
        shares.orderBy("cumulative_share")
        .select("gd_brand", "cumulative_share")
        .collect()
    )
    assert ranked == [
        (brand, n / 201) for n, brand in enumerate([*brands, None], start=1)
    ]


@pytest.mark.parametrize("copies", [1, 300])
def test_heavily_duplicated_change_produces_one_version(spark, tiny_slices, copies):
    redelivered_updates = [event("u", 7, seq, 20, seq) for seq in range(300)]
    duplicate_deletes = [event("d", 7, 0, 20, 300)] * copies
    events = [
        event("c", 7, 0, 10),
        *redelivered_updates,
        *duplicate_deletes,
        event("c", 7, 1, 30),
    ]
    versions = version_intervals(make_changes(spark, events), ["id"])
    assert sorted(
        versions.select("ts_ms", "op", "valid_to_ms", "closed_by").collect()
    ) == [
        (10, "c", 20, "d"),
        (20, "d", 30, "c"),
        (30, "c", None, None),
    ]


def test_consumer_lag_is_exact_across_offset_blocks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(lag, "BLOCK_OFFSETS", 16)
    plan = topics.consumer_group_lag
    assert_same_rows(
        rows_of(plan(spark, awkward_dir)), run_sql(awkward_dir, get_reference_sql(plan))
    )


@pytest.mark.parametrize("split", [False, True])
def test_export_is_sorted_and_splits_hot_keys_only_when_enabled(
    wide_spark, tmp_path, split
):
    df = wide_spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 500, id * 79 % 9973) id"
    )
    exported_df = export_sorted(
        df, "id", f"{tmp_path}/export", split_crowded_keys=split
    )

    slices = sorted(
        (tmp_path / "export").glob("slice=*"), key=lambda path: int(path.name[6:])
    )
    keys_per_file = [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for folder in slices
        for file in folder.glob("*.parquet")
    ]
    keys = sum(keys_per_file, [])
    assert keys == sorted(row["id"] for row in rows_of(df))
    assert all(
        a[-1] < b[0] or split and set(a + b) == {500}
        for a, b in pairwise(keys_per_file)
    )
    assert (max(map(len, keys_per_file)) < keys.count(500)) == split
    ranks = {key: len(keys) - n for n, key in enumerate(reversed(keys))}
    assert sorted(exported_df.distinct().collect()) == sorted(ranks.items())


def make_long_path_edges():
    return list(pairwise(random.Random(3).sample(range(-100, 100), 200)))


def make_mixed_graph_edges():
    rng = random.Random(4)
    random_edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    star = [(999, n) for n in range(200, 260)]
    cycle = [(300, 301), (301, 302), (302, 300)]
    return [
        *random_edges,
        *star,
        *cycle,
        *cycle,
        *pairwise(range(400, 470)),
        (500, 500),
    ]


@pytest.mark.parametrize(
    "edges",
    [make_long_path_edges(), make_mixed_graph_edges(), []],
    ids=["path", "mixed", "none"],
)
def test_connected_components_match_set_union_reference(spark, edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    labels = connected_components(frame(spark, edges, "a long, b long")).collect()
    assert sorted(labels) == sorted(
        (node, min(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("min_invoices", [1, 2, 3, 4])
def test_product_pairs_match_brute_force_counts(spark, min_invoices):
    rng = random.Random(min_invoices)
    barcodes = [f"{n:02d}" for n in range(30)]
    baskets = [
        rng.sample(barcodes, size)
        for size in (30, 30, 22, 12, 12, 9, 7, *[4, 3, 1] * 6)
    ]
    lines = [
        (str(n), barcode) for n, basket in enumerate(baskets) for barcode in basket
    ]
    edge_case_lines = [*lines[:20], (None, "01"), ("lonely", None)]
    df = frame(spark, lines + edge_case_lines, "invoice_id string, gd_barcode string")

    item_counts = Counter(barcode for _, barcode in lines)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            pytest.approx(count * len(baskets) / item_counts[a] / item_counts[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= min_invoices
    ]
    assert (
        sorted(find_frequent_product_pairs(df, min_invoices, block_size=4).collect())
        == expected
    )


def test_large_invoice_does_not_cause_pair_explosion(spark):
    # One invoice has 60,000 barcodes (1.8 billion pairs). Each is also on two small invoices.
    invoice_expr = (
        "explode(array('huge', 'a' || id DIV 2, 'b' || id DIV 2)) AS invoice_id"
    )
    lines = spark.range(60_000).selectExpr(
        invoice_expr, "CAST(id AS STRING) AS gd_barcode"
    )
    assert find_frequent_product_pairs(lines).groupBy(
        "invoices_both"
    ).count().collect() == [(3, 30_000)]
