"""Tests for the Spark physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import changes_since
from rowtide.plans import dashboards, history, monitoring, replica, topics
from rowtide.sources.dataset import Dataset
from rowtide.tables.replica import Replica
from rowtide.workspace import unique_name
from tests.support import STOCK, make_changes, event, collect_quantities


@pytest.fixture
def explain(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_province_totals_prune_columns_and_rank_before_shuffle(
    spark, sample_dir, explain
):
    plan = explain(dashboards.current_quantity_by_province(spark, sample_dir))
    fields = re.findall(r"([A-Z_]+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert set(fields) == {"ID", "QUANTITY", "INVOICE_ID", "PROVINCE"}
    assert extract_operators(plan).index("WindowGroupLimit") < extract_operators(
        plan
    ).index("Exchange")


def test_bookmark_and_cutoff_filters_are_pushed_down_to_parquet(
    spark, sample_dir, explain
):
    pending_df = changes_since(Dataset(spark, sample_dir).changes(), 1234)
    assert "GreaterThan(ts_ms,1234)" in explain(pending_df)
    as_of_df = history.state_as_of_change_time(spark, sample_dir)
    assert "LessThan(ts_ms,1741600800000)" in explain(as_of_df)


def test_key_lookup_prunes_buckets_and_compacted_replica_needs_no_join_or_shuffle(
    spark, tmp_path, explain
):
    table = Replica(spark, STOCK, str(tmp_path))
    for ts_ms in (1, 2):
        table.merge(
            make_changes(spark, [event("u", key, 1, ts_ms) for key in range(8)])
        )
    table.compact()
    assert not re.search("Join|Exchange", explain(table.rows()))
    # Corrupt the other bucket so the lookup fails unless that bucket is pruned.
    other_bucket = spark.sql("SELECT 1 - pmod(hash(5L), 2)").first()[0]
    (file,) = tmp_path.glob(f"bases/*/part-*_{other_bucket:05}.*")
    file.write_bytes(b"spoiled")
    table.merge(make_changes(spark, [event("u", 5, 9, 3)]))
    assert collect_quantities(table.lookup(5)) == [(5, 9)]


def test_changed_keys_are_filtered_before_merge_on_read(spark, tmp_path, explain):
    table = Replica(spark, STOCK, str(tmp_path))
    for ts_ms in (1, 2):
        table.merge(
            make_changes(spark, [event("u", key, ts_ms, ts_ms) for key in range(8)])
        )
    matched_df = table.rows_of(make_changes(spark, [event("d", 3, 0, 9)] * 2))
    assert explain(matched_df).count("EqualTo(id,3)") == 4
    assert collect_quantities(matched_df) == [(3, 2)]
    assert collect_quantities(table.rows_of(spark.range(7, 5000))) == [(7, 2)]


def test_serving_view_does_not_shuffle_base_table(wide_spark, tmp_path, explain):
    table = Replica(wide_spark, STOCK, str(tmp_path), database=unique_name("test"))
    for ts_ms in (1, 2, 3):
        table.merge(
            make_changes(
                wide_spark, [event("u", k, ts_ms, ts_ms) for k in range(9 - ts_ms)]
            )
        )
    plan = explain(wide_spark.table(table.publish_serving_view()))
    base_operators = extract_operators(plan)[: extract_operators(plan).index("Scan", 1)]
    assert re.search(r"\(1\) Scan parquet \S+_base_1\n.*\n.*\nBucketed: true", plan)
    assert "SortMergeJoin" in plan and "Exchange" not in base_operators


def test_serving_view_does_not_broadcast_changed_keys(spark, tmp_path, explain):
    table = Replica(spark, STOCK, str(tmp_path), database=unique_name("test"))
    for ts_ms in (1, 2, 3):
        table.merge(
            make_changes(spark, [event("u", k, ts_ms, ts_ms) for k in range(4 - ts_ms)])
        )
    view_df = spark.table(table.publish_serving_view())
    assert sorted(row.QUANTITY for row in view_df.collect()) == [1, 2, 3]
    plan = explain(view_df)
    assert "Broadcast" not in plan and "Bucketed: true" in plan


def test_sql_time_travel_prunes_later_batch_partitions(spark, tmp_path, explain):
    table = Replica(spark, STOCK, str(tmp_path), database=unique_name("test"))
    for ts_ms in (1, 2, 3):
        table.merge(make_changes(spark, [event("u", 1, ts_ms, ts_ms)]))
    # Corrupt the last batch so the query fails unless that partition is pruned.
    for file in tmp_path.glob("changes/batch_id=3/*.parquet"):
        file.write_bytes(b"spoiled")
    _, commit_hash, committed_at = table.commits().where("batch_id = 2").first()
    for condition in (
        "commit_hash = :name",
        "committed_at <= :at AND :at < superseded_at",
    ):
        sql = f"SELECT * FROM {table.database}.stock_versions WHERE {condition}"
        df = spark.sql(sql, {"name": commit_hash, "at": committed_at})
        assert re.search(
            r"PartitionFilters: .*dynamicpruningexpression\(batch_id", explain(df)
        )
        assert collect_quantities(df) == [(1, 2)]


def test_small_merge_writes_few_files_regardless_of_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    table = Replica(session, STOCK, str(tmp_path))
    for ts_ms in (1, 2):
        table.merge(
            make_changes(session, [event("u", key, 1, ts_ms) for key in range(300)])
        )
    assert len(list(tmp_path.glob("changes/*/*.parquet"))) == STOCK.buckets + 1


def test_lookup_join_splits_skewed_partition_when_joined_to_aggregate(
    wide_spark, explain
):
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        wide_spark.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    wide_spark.conf.set("spark.sql.shuffle.partitions", 32)
    df = wide_spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id)")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in explain(joined_df)


def test_preview_pushes_down_key_upper_bound(spark, large_dir, explain):
    assert "LessThanOrEqual(id," in explain(
        replica.preview_source_and_replica(spark, large_dir)
    )


def test_serving_view_prunes_columns_without_shuffle(spark, sample_dir, explain):
    plan = explain(replica.fact_sales_view(spark, sample_dir).select("CITY"))
    assert "ReadSchema: struct<city:string>" in plan
    assert "Exchange" not in plan


def test_global_running_max_is_partitioned_by_slice(spark, large_dir, explain):
    plan = explain(monitoring.late_event_report(spark, large_dir))
    window_specs = re.findall(
        r"max\(ts_ms#\d+L\) windowspecdefinition\((.*?) ASC", plan
    )
    assert window_specs
    assert all("slice#" in window_spec for window_spec in window_specs)
    assert "from_json" not in plan, "the cuts must be parsed once, not for every row"


@pytest.mark.parametrize(
    "plan",
    [
        dashboards.product_pair_affinity,
        dashboards.sales_daily_moving_total,
        history.net_changes_between_commits,
        monitoring.image_chain_breaks,
        replica.approx_missing_keys,
        replica.reconcile_source_replica,
        replica.replica_row_provenance,
        topics.consumer_group_lag,
        topics.scan_topic_envelopes,
    ],
)
def test_no_cross_joins_single_partitions_or_python_udfs(
    spark, large_dir, explain, plan
):
    plan_text = explain(plan(spark, large_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|InPandas", plan_text
    )
