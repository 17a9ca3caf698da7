"""Tests that check estimates, samples and models against exact counts and held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.analytics import categories, estimates
from rowtide.analytics.forecast import forecast_by_category
from rowtide.analytics.maps import cluster_trading_areas
from rowtide.functions.times import DAY_MS
from rowtide.operators.inspection import sample_per_group
from rowtide.operators.key_filter import build_key_filter, filter_definitely_absent
from rowtide.plans import dashboards, history, monitoring, replica, streams, streams_sql
from rowtide.plans.batch_sql import batch_runs_sql
from rowtide.plans.common_sql import LOG_CTES, live
from tests.support import assert_same_rows, frame, rows_of, run_sql


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def test_streamed_replica_is_current_and_sets_last_updated(spark, data_dir):
    rows = rows_of(streams.stream_replicate_job(spark, data_dir))
    assert all(row.pop("last_updated") for row in rows)
    assert_same_rows(rows, run_sql(data_dir, streams_sql.CURRENT_REPLICA))


def test_sql_time_travel_reads_each_run_by_commit_hash_and_timestamp(spark, data_dir):
    rows = rows_of(history.sql_time_travel_job(spark, data_dir))
    commits = sorted(
        {
            (r["job"], r["run_no"], r.pop("committed_at"), r.pop("commit_hash"))
            for r in rows
        }
    )
    assert (
        len({commit[:2] for commit in commits})
        == len({commit[3] for commit in commits})
        == len(commits)
    )
    assert all(a[2] < b[2] for a, b in pairwise(commits) if a[0] == b[0])

    inputs = {
        1: "changes WHERE batch_id <= 96",
        2: "changes WHERE batch_id <= 192",
        3: "changes",
    }
    versions_sql = " UNION ALL ".join(
        f"""SELECT '{job}' AS job, {run_no} AS run_no, unnest(['name', 'time']) AS read_by,
                   id, ts_ms, invoice_id, province, quantity FROM {live(applied)}"""
        for run_no in inputs
        for job, applied in [("stream", inputs[run_no]), ("batch", f"applied_{run_no}")]
    )
    assert_same_rows(
        rows, run_sql(data_dir, f"WITH {batch_runs_sql(96, 192, None)} {versions_sql}")
    )


def test_mart_surrogate_keys_are_unique_and_increase_across_loads(spark, data_dir):
    rows = rows_of(dashboards.star_schema_load_job(spark, data_dir))
    select_exprs = []
    for dim, columns in [
        ("product", ["gd_barcode", "gd_name", "gd_cat", "gd_brand"]),
        (
            "shop",
            ["provider", "city", "province", "province_code", "latitude", "longitude"],
        ),
    ]:
        members = {
            (r.pop(f"{dim}_key"), r[f"{dim}_load"], *map(r.get, columns)) for r in rows
        }
        assert (
            len(members)
            == len({m[0] for m in members})
            == len({m[2:] for m in members})
        )
        assert all(a[1] <= b[1] for a, b in pairwise(sorted(members)))
        match_sql = " AND ".join(
            f"early.{c} IS NOT DISTINCT FROM facts.{c}" for c in columns
        )
        in_first_load = f"EXISTS (FROM {live('changes WHERE batch_id <= 144')} early WHERE {match_sql})"
        select_exprs += [
            f"CASE WHEN {in_first_load} THEN 1 ELSE 2 END AS {dim}_load",
            *columns,
        ]
    sql = f"SELECT id, invoice_id, m_date, quantity, {', '.join(select_exprs)} FROM {live()} facts"
    assert_same_rows(rows, run_sql(data_dir, f"WITH {LOG_CTES} {sql}"))


def test_bucketed_write_round_trips_rows(spark, data_dir):
    rows = rows_of(replica.bucketed_replica_write(spark, data_dir))
    key_buckets = {(row["id"], row.pop("bucket")) for row in rows}
    assert len(key_buckets) == len(dict(key_buckets))
    assert {bucket for _, bucket in key_buckets} <= set(range(16))
    assert_same_rows(rows, run_sql(data_dir, "FROM replica_rows"))


def test_keys_are_evenly_distributed_across_buckets(spark, large_dir):
    keys_df = (
        replica.bucketed_replica_write(spark, large_dir)
        .select("id", "bucket")
        .distinct()
    )
    bucket_sizes = Counter(row["bucket"] for row in rows_of(keys_df))
    assert max(bucket_sizes.values()) <= bucket_sizes.total() / 12


def test_approx_distinct_invoices_and_buyers_are_within_tolerance(spark, data_dir):
    lines = run_sql(
        data_dir, "SELECT province, invoice_id, ncode_masked FROM replica_rows"
    )
    groups = {
        (False, name): rows for name, rows in group_rows_by(lines, "province").items()
    }
    expected = {
        group: (
            len(rows),
            approx_count(len({row["invoice_id"] for row in rows} - {None})),
            approx_count(len({row["ncode_masked"] for row in rows} - {None, ""})),
        )
        for group, rows in (groups | {(True, None): lines}).items()
    }
    result = dashboards.approx_distinct_invoices(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in result} == expected


def test_approx_rolling_changed_keys_are_within_tolerance(spark, data_dir):
    events = run_sql(
        data_dir,
        f"WITH {LOG_CTES} SELECT id, CAST(epoch_ms(ts_ms) AS DATE) d FROM events",
    )
    events_by_day = group_rows_by(events, "d")

    def count_keys(start, end):
        return approx_count(
            len({event["id"] for event in events if start <= event["d"] <= end})
        )

    expected = {
        day: (
            len(rows),
            count_keys(day, day),
            count_keys(day - timedelta(6), day),
            count_keys(date.min, day),
        )
        for day, rows in events_by_day.items()
    }
    result = monitoring.approx_rolling_changed_keys(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in result} == expected


def test_daily_sketches_support_date_ranges_and_ignore_duplicates(spark):
    changes_df = spark.range(300_000).selectExpr(
        "id % 250000 AS id", f"id % 3 * {DAY_MS} AS ts_ms"
    )
    key_counts = {
        estimates.estimate_changed_keys_between(
            estimates.daily_key_sketches(df, ["id"]), date(1970, 1, 2), date(1970, 1, 3)
        )
        for df in (changes_df, changes_df.union(changes_df).repartition(5))
    }
    assert list(key_counts) == [
        approx_count(changes_df.filter("ts_ms > 0").select("id").distinct().count())
    ]


def test_latency_percentiles_are_within_rank_error(spark, data_dir):
    events = run_sql(
        data_dir,
        """SELECT DISTINCT seq, CAST(committed_at AS DATE) d, epoch_ms(committed_at) - ts_ms AS ms
           FROM change_log JOIN commit_log USING (batch_id)
           WHERE op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL""",
    )
    events_by_day = group_rows_by(events, "d")
    result = monitoring.approx_commit_latency(spark, data_dir).collect()
    assert sorted(row.commit_date for row in result) == sorted(events_by_day)
    for row in result:
        latencies = sorted(event["ms"] for event in events_by_day[row.commit_date])
        assert (row.events, row.max_ms) == (len(latencies), latencies[-1])
        for quantile, value in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            ranks = [
                n for n, latency in enumerate(latencies, start=1) if latency == value
            ]
            assert (
                min(abs(n - quantile * row.events) for n in ranks)
                <= 0.002 * row.events + 1
            )


def assert_heavy_hitters(result_df, rows):
    counts = Counter(
        (name, str(v)) for row in rows for name, v in row.items() if v is not None
    )
    reported = {(row.dimension, row.hot_value): row for row in result_df.collect()}
    assert set(reported) >= {
        value for value, count in counts.items() if count >= 0.01 * len(rows)
    }
    for value, row in reported.items():
        assert row.total_events == len(rows)
        assert counts[value] >= 0.008 * len(rows)
        assert abs(row.events - counts[value]) <= 0.002 * len(rows)


def test_approx_hot_keys_finds_all_heavy_hitters(spark, data_dir):
    rows = run_sql(
        data_dir,
        f"WITH {LOG_CTES} SELECT id, invoice_id, gd_barcode, city FROM changes",
    )
    assert_heavy_hitters(monitoring.approx_hot_keys(spark, data_dir), rows)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 130 = 1 THEN -2 WHEN id % 7 > 0 THEN id END"
    df = spark.range(200_000).selectExpr(
        f"{expr} AS key", "nullif(id % 100, 3) AS even"
    )
    assert_heavy_hitters(estimates.find_heavy_hitters(df, df.columns), rows_of(df))


def test_approx_missing_keys_has_full_precision_and_high_recall(spark, data_dir):
    sql = "SELECT id, invoice_id, province FROM source_now ANTI JOIN replica_rows USING (id)"
    missing = {tuple(row.values()) for row in run_sql(data_dir, sql)}
    reported = replica.approx_missing_keys(spark, data_dir).collect()
    assert set(reported) <= missing
    assert len(set(reported)) == len(reported) >= 0.98 * len(missing) - 5


def test_key_filter_is_compact_with_low_false_positive_rate(spark):
    key_filter = build_key_filter(spark.range(0, 200_000, 2), ["id"])
    absent_df = filter_definitely_absent(spark.range(200_000), ["id"], key_filter)
    assert key_filter.count() < 100_000 / 25
    assert absent_df.groupBy(F.col("id") % 2).count().collect() == [
        (1, pytest.approx(1e5, rel=0.005))
    ]


def test_audit_sample_has_up_to_twenty_source_rows_per_province(spark, data_dir):
    source_rows = run_sql(
        data_dir, "SELECT id, province, invoice_id, quantity FROM source_now"
    )
    samples = group_rows_by(
        rows_of(replica.audit_sample_by_province(spark, data_dir)), "province"
    )
    rows_by_province = group_rows_by(source_rows, "province")
    assert set(samples) == set(rows_by_province)
    for name, rows in rows_by_province.items():
        assert {row.pop("province_rows") for row in samples[name]} == {len(rows)}
        assert (
            len({row["id"] for row in samples[name]})
            == len(samples[name])
            == min(20, len(rows))
        )
        assert all(row in rows for row in samples[name])


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    input_df = spark.range(20_000).withColumn("shop", F.expr("id DIV 10"))

    def sample_ids(df, seed):
        return {
            row["id"] for row in rows_of(sample_per_group(df, ["id"], "shop", 3, seed))
        }

    sample = sample_ids(input_df, 42)
    assert sample == sample_ids(input_df.repartition(7), 42) != sample_ids(input_df, 43)
    assert (
        list(Counter(key % 10 for key in sample).values())
        == [pytest.approx(600, abs=80)] * 10
    )


def assert_converged_clusters(clusters, points):
    """Check clusters against a nearest-centroid assignment and return the total squared error."""
    clusters = sorted(clusters.collect())
    centroids = [
        (cluster.centre_latitude, cluster.centre_longitude) for cluster in clusters
    ]
    assert [c.cluster_no for c in clusters] == list(
        range(1, min(12, len(set(points))) + 1)
    )
    assert centroids == sorted(centroids)
    points = np.reshape(points, (-1, 2))
    sq_distances = ((points[:, None] - np.reshape(centroids, (-1, 2))) ** 2).sum(axis=2)
    for n, cluster in enumerate(clusters):
        is_member = sq_distances.argmin(axis=1) == n
        assert cluster.lines == is_member.sum() > 0
        assert cluster.squared_error == pytest.approx(
            sq_distances[is_member, n].sum(), abs=1e-9
        )
        assert np.linalg.norm(points[is_member].mean(axis=0) - centroids[n]) <= 0.05
    return sum(cluster.squared_error for cluster in clusters)


def test_trading_area_clusters_have_low_squared_error(spark, data_dir):
    sql = """SELECT CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE) FROM replica_rows
             WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
               AND (latitude <> 0 OR longitude <> 0)"""
    points = [tuple(row.values()) for row in run_sql(data_dir, sql)]
    error = assert_converged_clusters(
        dashboards.sales_location_clusters(spark, data_dir), points
    )
    assert not points or error <= 0.1 * np.var(points, axis=0).sum() * len(points)


@pytest.mark.parametrize("places", [1, 3, 12, 40])
def test_trading_area_clusters_separate_nearby_locations(spark, places):
    sales_df = spark.range(80).selectExpr(
        f"CAST(35.1 + id % {places} * 0.02 AS DECIMAL(20, 10)) AS latitude",
        "CAST(51.5 AS DECIMAL(20, 10)) AS longitude",
    )
    points = [tuple(map(float, row)) for row in sales_df.collect()]
    assert_converged_clusters(cluster_trading_areas(sales_df, 12), points)


def test_each_product_has_known_category_and_prediction_from_training_labels(
    spark, data_dir
):
    rows = rows_of(dashboards.predict_product_category(spark, data_dir))
    training_labels = {row["known_cat"] for row in rows if not row["held_out"]} - {None}
    predictions = {
        (row["gd_name"].strip(" ").lower(), row.pop("predicted_cat")) for row in rows
    }
    assert len(predictions) == len(dict(predictions))
    assert {category for _, category in predictions} <= training_labels
    sql = """SELECT gd_name, first(gd_cat ORDER BY n DESC, gd_cat) AS known_cat,
                    length(gd_name) % 5 = 0 AS held_out
             FROM (SELECT gd_name, gd_cat, count(gd_cat) AS n FROM replica_rows GROUP BY ALL)
             WHERE gd_name IS NOT NULL GROUP BY gd_name"""
    assert_same_rows(rows, run_sql(data_dir, sql))


def test_category_model_meets_holdout_accuracy_threshold(spark, large_dir):
    holdout_df = dashboards.predict_product_category(spark, large_dir).filter(
        "held_out"
    )
    assert (
        holdout_df.agg(F.expr("avg(int(predicted_cat = known_cat))")).first()[0] >= 0.7
    )


def test_out_of_vocabulary_names_get_most_frequent_category(spark):
    examples = [
        ("green tea", "tea"),
        ("black tea", "tea"),
        ("green soap", "soap"),
        ("soap", None),
    ]
    train_df = frame(spark, examples, "gd_name string, known_cat string")
    test_df = frame(spark, [(" Olive SOAP",), ("kettle",), ("",)], "gd_name string")

    def fit_predict(df):
        model = categories.train_category_model(df)
        return dict(categories.predict_categories(test_df, model).collect())

    assert fit_predict(train_df) == {" Olive SOAP": "soap", "kettle": "tea", "": "tea"}
    assert set(fit_predict(train_df.limit(0)).values()) == {None}


def test_forecast_output_includes_actual_and_baseline_quantities(spark, data_dir):
    rows = rows_of(dashboards.forecast_daily_quantity(spark, data_dir))
    assert all(0 <= row.pop("forecast_quantity") < float("inf") for row in rows)
    quantity_sql = (
        "SELECT coalesce(sum(quantity), 0) FROM replica_rows WHERE gd_cat = c.gd_cat"
    )
    sql = f"""SELECT gd_cat, DATE '2025-02-01' + n AS sale_date,
                     ({quantity_sql} AND m_date = DATE '2025-02-01' + n) AS actual_quantity,
                     ({quantity_sql} AND m_date = DATE '2025-01-25' + n % 7) AS baseline_quantity
              FROM (SELECT DISTINCT gd_cat, CAST(unnest(range(28)) AS INT) AS n FROM replica_rows
                    WHERE gd_cat IS NOT NULL AND m_date BETWEEN '2023-03-01' AND '2025-01-31') c"""
    assert_same_rows(rows, run_sql(data_dir, sql))


def test_forecast_beats_seasonal_naive_and_zero_baselines_on_holdout(spark, large_dir):
    predictions = ["forecast_quantity", "baseline_quantity", "0"]
    errors = [
        F.expr(f"sum(abs(actual_quantity - {prediction}))")
        for prediction in predictions
    ]
    model_error, *baseline_errors = (
        dashboards.forecast_daily_quantity(spark, large_dir).agg(*errors).first()
    )
    assert model_error < min(baseline_errors)


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    start = date(2025, 1, 6)
    sales = [("tea", start + timedelta(n), 20 if n % 7 == 4 else 10) for n in range(56)]
    future_sales = [
        ("tea", start + timedelta(57), 10**6),
        ("soap", start + timedelta(57), 1),
    ]
    sales_df = frame(
        spark, sales + future_sales, "gd_cat string, m_date date, quantity long"
    )
    result_df = forecast_by_category(sales_df, start, start + timedelta(55), horizon=7)
    forecasts = [
        row.forecast_quantity for row in result_df.orderBy("sale_date").collect()
    ]
    assert forecasts == pytest.approx([10, 10, 10, 10, 20, 10, 10])


def test_forecast_uses_full_history_and_is_positive_for_sparse_sales(spark):
    start = date(2023, 1, 2)
    days = {
        "steady": range(700),
        "late starter": range(100, 700),
        "rare": range(0, 700, 10),
    }
    sales = [
        (name, start + timedelta(n), 10)
        for name, offsets in days.items()
        for n in offsets
    ]
    sales_df = frame(spark, sales, "gd_cat string, m_date date, quantity long")
    result_df = forecast_by_category(sales_df, start, start + timedelta(699), horizon=1)
    forecasts = dict(result_df.select("gd_cat", "forecast_quantity").collect())
    assert forecasts["steady"] > forecasts["late starter"] > 5 * forecasts["rare"] > 0
