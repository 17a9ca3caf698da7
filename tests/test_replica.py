"""Tests for replica merges, serving views and time travel."""

import os
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowtide.functions.conversions import BIGINT, TEXT
from rowtide.jobs.maintenance import RepairError, publish, repair
from rowtide.operators.envelopes import flatten
from rowtide.spec import TableSpec
from rowtide.tables.history import ChangeHistory
from rowtide.tables.replica import Replica
from rowtide.workspace import scratch_folder, unique_name
from tests.support import (
    STOCK,
    make_changes,
    event,
    get_file_mtimes,
    frame,
    collect_quantities,
    compute_expected_quantities,
)

MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
FRIDAY = datetime(2025, 3, 7, tzinfo=timezone.utc)

# Each scenario lists one key's events as (batch, op, quantity, ts_ms) and its final quantity.
CHANGE_SCENARIOS = {
    "snapshot row": ([(1, "r", 0, 10)], 0),
    "insert": ([(1, "c", 0, 10)], 0),
    "insert and update in one batch": ([(1, "c", 0, 10), (1, "u", 1, 20)], 1),
    "two updates": ([(1, "c", 0, 10), (2, "u", 1, 30), (3, "u", 2, 50)], 2),
    "delete": ([(1, "c", 0, 10), (2, "d", 0, 30)], "absent"),
    "delete and insert in one batch": (
        [(1, "c", 0, 10), (2, "d", 0, 30), (2, "c", 1, 40)],
        1,
    ),
    "update to null": ([(1, "c", 0, 10), (2, "u", None, 30)], None),
    "updates in one millisecond": (
        [(1, "c", 0, 10), (2, "u", 1, 30), (2, "u", 2, 30)],
        2,
    ),
    "late update": ([(1, "c", 0, 10), (2, "u", 2, 40), (3, "u", 1, 30)], 2),
    "insert sent again": (
        [(1, "c", 0, 10), (2, "d", 0, 30), (3, "c", 0, 10)],
        "absent",
    ),
    "late insert": ([(3, "c", 0, 5)], 0),
    "update of a snapshot row": ([(1, "r", 0, 10), (2, "u", 1, 30)], 1),
    "delete ahead of its insert": ([(1, "d", 0, 30), (2, "c", 0, 10)], "absent"),
    "unknown operation": ([(1, "c", 0, 10), (2, "m", 1, 30)], 0),
}


@pytest.fixture
def replica(spark, tmp_path):
    return Replica(spark, STOCK, f"{tmp_path}/replica", database=unique_name("test"))


def rows(spark, *pairs):
    return frame(spark, [(*pair, None) for pair in pairs], STOCK.row_schema)


def test_merge_matches_source_for_common_change_scenarios(spark, replica):
    events = [
        event(op, key, quantity, ts_ms, seq=100 * batch + n, batch_id=batch)
        for key, (steps, _) in enumerate(CHANGE_SCENARIOS.values())
        for n, (batch, op, quantity, ts_ms) in enumerate(steps)
    ]
    for batch in (1, 2, 3):
        replica.merge(make_changes(spark, events).filter(f"batch_id = {batch}"))
    stored = dict(collect_quantities(replica.rows()))
    actual = {
        name: stored.get(key, "absent") for key, name in enumerate(CHANGE_SCENARIOS)
    }
    assert actual == {
        name: expected for name, (_, expected) in CHANGE_SCENARIOS.items()
    }


@st.composite
def deliveries(draw):
    """Generate event batches that simulate at-least-once, out-of-order delivery."""
    step_strategy = st.tuples(
        st.sampled_from("cudr"), st.integers(0, 3), st.integers(0, 4)
    )
    steps = draw(st.lists(step_strategy, min_size=6, max_size=25))
    batches = [[], [], []]
    for seq, (op, key, ts_ms) in enumerate(steps):
        for batch in draw(st.lists(st.integers(0, 2), min_size=1, max_size=3)):
            batches[batch].append(event(op, key, seq, ts_ms, seq))
    return batches


@given(batches=deliveries())
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
def test_merge_is_unaffected_by_batching_order_and_duplicates(spark, batches):
    replica = Replica(spark, STOCK, scratch_folder(spark, "test"))
    for batch in batches:
        replica.merge(make_changes(spark, batch))
    assert collect_quantities(replica.rows()) == compute_expected_quantities(
        sum(batches, [])
    )


def test_merge_timestamps_only_written_rows_and_is_idempotent(spark, replica):
    inserts = [event("c", 1, 1, 10), event("c", 2, 2, 11)]
    all_changes = make_changes(spark, [*inserts, event("u", 2, 2, 20)])
    replica.merge(make_changes(spark, inserts), MONDAY)
    replica.merge(all_changes, FRIDAY)
    replica.merge(all_changes)
    updated_at = {
        row.id: row.last_updated.astimezone(timezone.utc)
        for row in replica.rows().collect()
    }
    assert updated_at == {1: MONDAY, 2: FRIDAY}
    assert replica.version == 2


def test_merge_replaces_all_duplicates_of_a_key_without_rewriting_files(spark, replica):
    replica.load(rows(spark, (1, 1), (1, 1), (2, 2), (2, 2), (3, 3)))
    replica.append(rows(spark, (1, 5), (2, 5)))
    mtimes_before = get_file_mtimes(replica.path)
    replica.merge(
        make_changes(
            spark, [event("u", 1, 10, 1), event("d", 3, 3, 1), event("c", 4, 4, 1)]
        )
    )
    replica.append(rows(spark, (4, 5)))
    expected = [(1, 10), (2, 2), (2, 2), (2, 5), (4, 4), (4, 5)]
    assert collect_quantities(replica.rows()) == expected
    assert (
        collect_quantities(
            spark.table(f"{replica.database}.stock_versions").filter("commit_batch = 4")
        )
        == expected
    )
    assert mtimes_before.items() <= get_file_mtimes(replica.path).items()


def test_snapshot_isolation_and_time_travel_by_batch_hash_or_timestamp(spark, replica):
    replica.merge(make_changes(spark, [event("c", 1, 1, 1)]))
    snapshot_df = replica.rows()
    snapshot_time = datetime.now(timezone.utc)
    replica.load(rows(spark, (2, 2)))
    replica.merge(make_changes(spark, [event("c", 3, 3, 1)]))
    replica.compact()
    expected = {1: [(1, 1)], 2: [(2, 2)], 3: [(2, 2), (3, 3)]}
    assert (
        collect_quantities(snapshot_df)
        == collect_quantities(replica.rows_at(snapshot_time))
        == expected[1]
    )
    assert collect_quantities(replica.rows_at(MONDAY)) == []
    versions_df = spark.newSession().table(f"{replica.database}.stock_versions")
    for batch_id, commit_hash, _ in replica.commits().collect():
        assert (
            collect_quantities(replica.rows(batch_id))
            == collect_quantities(replica.rows(commit_hash))
            == expected[batch_id]
        )
        assert (
            collect_quantities(versions_df.filter(F.col("commit_hash") == commit_hash))
            == expected[batch_id]
        )
    for unknown_commit in (4, "no such hash"):
        with pytest.raises(ValueError, match="no commit"):
            replica.rows(unknown_commit)


def test_failed_and_uncommitted_writes_are_not_visible(spark, replica):
    replica.merge(make_changes(spark, [event("c", 1, 1, 1)]))
    with pytest.raises(PySparkException, match="lost"):
        replica.apply(
            replica.rows().withColumn("quantity", F.raise_error(F.lit("lost")))
        )
    replica.write(make_changes(spark, [event("d", 1, 1, 9), event("c", 9, 9, 9)]))
    replica.merge(make_changes(spark, [event("c", 2, 2, 2)]))
    new_session = spark.newSession()
    view = publish(new_session, replica.path, unique_name("test"))
    assert sorted(new_session.table(view).collect()) == [(1, None), (2, None)]
    assert replica.commits().count() == 2
    Replica.open(spark, replica.path).merge(make_changes(spark, [event("d", 1, 1, 3)]))
    assert new_session.table(view).collect() == [(2, None)]


def test_compaction_can_split_buckets_during_a_concurrent_write(spark, replica):
    events = [event("cud"[n % 3], n % 7, n, n) for n in range(30)]
    replica.merge(make_changes(spark, events[:10]))
    replica.merge(make_changes(spark, events[10:27]))
    pending_write = replica.write(make_changes(spark, events[27:]))
    Replica.open(spark, replica.path).compact(buckets=3 * STOCK.buckets)
    replica.commit(pending_write)
    assert collect_quantities(
        spark.table(f"{replica.database}.stock")
    ) == compute_expected_quantities(events)
    assert replica.tables.base(replica.tables.head())[1:] == (2, 6)
    with pytest.raises(ValueError, match="multiple"):
        replica.compact(buckets=5)


@pytest.mark.parametrize("compacted", [False, True])
def test_redelivery_does_not_revert_repairs_or_deletes(
    spark, replica, tmp_path, compacted
):
    applied_changes = make_changes(
        spark, [event("c", key, 1, 10) for key in (1, 2, 3, 4)]
    )
    replica.merge(applied_changes)
    repair(replica, rows(spark, (1, 99), (3, 1), (4, 1)), f"{tmp_path}/corrections")
    replica.delete(rows(spark, (3, None), (4, None)))
    if compacted:
        replica.compact()
    replica.merge(applied_changes.union(make_changes(spark, [event("u", 4, 4, 11)])))
    assert collect_quantities(replica.rows()) == [(1, 99), (4, 4)]


def test_bucketing_is_independent_of_key_integer_width(spark, replica):
    replica.load(spark.range(20).selectExpr("CAST(id AS INT) AS id", "id AS quantity"))
    assert [collect_quantities(replica.lookup(key)) for key in range(5)] == [
        [(k, k)] for k in range(5)
    ]


def test_merge_recovers_from_lost_cache_and_shuffle_data(spark, replica):
    events = [event("u", n % 7, n, n) for n in range(40)]
    replica.merge(make_changes(spark, events[36:]))
    with replica.newer_changes(make_changes(spark, events[:36])) as change_set:
        # Simulate executor loss by dropping the only executor's shuffle outputs and cached blocks.
        env = spark._jvm.org.apache.spark.SparkEnv.get()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            env.blockManager().master().removeRdd(rdd_id, True)
        replica.apply(change_set)
    assert collect_quantities(replica.rows()) == compute_expected_quantities(events)


def test_only_changes_newer_than_the_dump_overwrite_loaded_rows(spark, replica):
    replica.load(
        frame(spark, [(1, 1, None), (2, 2, None)], STOCK.row_schema), as_of_ms=50
    )
    replica.merge(make_changes(spark, [event("d", 1, 0, 50), event("u", 2, 20, 51)]))
    assert collect_quantities(replica.rows()) == [(1, 1), (2, 20)]


def test_compaction_purges_only_tombstones_before_the_cutoff(spark, replica):
    replica.merge(make_changes(spark, [event("d", 1, 0, 19), event("d", 2, 0, 20)]))
    replica.compact()
    assert replica.stored().count() == 2
    replica.compact(forget_deletes_before_ms=20)
    replica.merge(make_changes(spark, [event("c", 1, 1, 5), event("c", 2, 2, 6)]))
    assert collect_quantities(replica.rows()) == [(1, 1)]


def test_lookup_returns_the_current_row_for_a_key(spark, replica):
    replica.merge(make_changes(spark, [event("c", key, key, 1) for key in range(6)]))
    replica.merge(make_changes(spark, [event("u", 2, 20, 2), event("d", 3, 3, 2)]))
    assert [collect_quantities(replica.lookup(key)) for key in (1, 2, 3, 9)] == [
        [(1, 1)],
        [(2, 20)],
        [],
        [],
    ]


def test_serving_view_reflects_writes_and_respects_the_replace_flag(spark, replica):
    view = replica.publish_serving_view()
    assert spark.table(view).columns == ["QUANTITY", "CITY"]
    for quantity in (1, 2):
        replica.merge(make_changes(spark, [event("u", 1, quantity, quantity)]))
        assert spark.table(view).collect() == [(quantity, None)]
    assert spark.newSession().table(view).collect() == [(2, None)]

    spark.sql(f"ALTER VIEW {view} AS SELECT 1 AS edited")
    assert spark.table(replica.publish_serving_view(replace=False)).columns == [
        "edited"
    ]
    assert spark.table(replica.publish_serving_view()).columns == ["QUANTITY", "CITY"]


def test_replica_with_a_relative_path_replaces_the_existing_view(
    spark, replica, tmp_path
):
    replica.merge(make_changes(spark, [event("c", 1, 1, 1)]))
    new_replica = Replica(
        spark, STOCK, os.path.relpath(tmp_path / "new"), database=replica.database
    )
    new_replica.merge(make_changes(spark, [event("c", 2, 2, 1)]))
    assert collect_quantities(spark.table(f"{replica.database}.stock")) == [(2, 2)]


def test_merge_matches_on_all_composite_key_columns(spark, tmp_path):
    spec = TableSpec(
        "tills", ("shop", "till"), {"shop": TEXT, "till": BIGINT, "cash": BIGINT}
    )
    replica = Replica(spark, spec, str(tmp_path))
    for ts_ms, images in [
        (2, [("a", 1, 5), ("a", 2, 6)]),
        (1, [("a", 1, 0), ("b", 1, 7)]),
    ]:
        events = [
            {"after": row, "op": "u", "ts_ms": ts_ms}
            for row in [*images, ("a", None, 9)]
        ]
        replica.merge(flatten(frame(spark, events, spec.log_schema), spec))
    stored = replica.rows().select(*spec.columns).collect()
    assert sorted(stored) == [("a", 1, 5), ("a", 2, 6), ("b", 1, 7)]


def test_repair_writes_only_mismatched_keys_and_is_idempotent(spark, replica, tmp_path):
    stored = [(1, 1, None), (2, 2, ""), (3, 3, "x"), (3, 3, "x"), (4, 4, None)]
    replica.load(frame(spark, stored, STOCK.row_schema))
    source = frame(
        spark, [(1, 1, None), (2, 2, None), (3, 3, "x"), (5, 5, "y")], STOCK.row_schema
    )
    corrections = repair(replica, source, f"{tmp_path}/first")
    assert sorted(corrections.select("id", "op").collect()) == [
        (2, "u"),
        (3, "u"),
        (4, "d"),
        (5, "c"),
    ]
    assert collect_quantities(replica.rows()) == collect_quantities(source)
    assert repair(replica, source, f"{tmp_path}/second").isEmpty()


def test_repair_as_of_dump_time_keeps_later_changes_and_overrides_earlier(
    spark, replica, tmp_path
):
    later_events = [event("u", 2, 20, 51), event("d", 3, 3, 52), event("c", 4, 4, 53)]
    changes = make_changes(
        spark, [event("c", 1, 0, 50), event("c", 5, 5, 49), *later_events]
    )
    replica.merge(changes)
    dump = frame(spark, [(key, key, None) for key in (1, 2, 3)], STOCK.row_schema)
    repair(replica, dump, f"{tmp_path}/corrections", dumped_ms=50)
    replica.compact()
    replica.merge(changes)
    assert collect_quantities(replica.rows()) == [(1, 1), (2, 20), (4, 4)]


def test_column_added_to_the_spec_is_stored_by_later_merges(spark, tmp_path):
    Replica(spark, STOCK.narrowed(), str(tmp_path)).merge(
        make_changes(spark, [event("c", 1, 1, 1)])
    )
    replica = Replica(spark, STOCK, str(tmp_path))
    replica.merge(make_changes(spark, [event("c", 2, 2, 2)]))
    assert collect_quantities(replica.rows()) == [(1, None), (2, 2)]


def test_repair_raises_if_a_mismatch_remains(spark, replica, tmp_path, monkeypatch):
    monkeypatch.setattr(replica, "apply", lambda *_: None)
    with pytest.raises(RepairError, match="id=1"):
        repair(
            replica,
            frame(spark, [(1, 1, None)], STOCK.row_schema),
            f"{tmp_path}/corrections",
        )


def test_history_supports_time_travel_and_batch_overwrite(spark, tmp_path):
    history = ChangeHistory(spark, STOCK, str(tmp_path))
    commits = frame(
        spark,
        [(1, "aa", MONDAY), (2, "bb", FRIDAY)],
        "batch_id bigint, commit_hash string, committed_at timestamp",
    )
    history.record(
        make_changes(spark, [event("c", 1, 1, 10), event("c", 9, 9, 20, batch_id=2)])
    )
    history.record(make_changes(spark, [event("u", 1, 2, 21, batch_id=2)]))

    assert collect_quantities(history.change_set(2)) == [(1, 2)]
    assert collect_quantities(history.at_commit(commits, "aa")) == [(1, 1)]
    assert all(
        "/batch_id=1/" in file for file in history.at_commit(commits, 1).inputFiles()
    )
    assert collect_quantities(history.at_commit(commits, 2)) == [(1, 2)]
    assert collect_quantities(history.at_commit(commits, 3)) == []
    assert collect_quantities(history.at_time(commits, MONDAY)) == [(1, 1)]
    assert collect_quantities(history.at_time(commits, MONDAY.replace(day=2))) == []
