"""Tests for the read consistency check on a small synthetic log with more commits than merges."""

from datetime import datetime, timezone

import pytest

from rowtide.plans.drills import concurrent_read_consistency
from rowtide.tables.history import ChangeHistory
from rowtide.tables.replica import Replica
from tests.support import event, write_dataset

MOMENT = datetime(2025, 3, 5, 13, 55, tzinfo=timezone.utc)


@pytest.fixture
def drill(spark, tmp_path):
    """Run the check where batch 3 has no commit, 5 has only a stale change, and 6 is empty."""
    events = [
        event("c", 1, 5, 10, batch_id=1),
        event("u", 1, 7, 20, batch_id=2),
        event("c", 2, 1, 25, batch_id=3),
        event("d", 1, 7, 40, batch_id=4),
        event("u", 1, 9, 30, batch_id=5),
        event("c", 1, 2, 50, batch_id=7),
    ]
    commits = [(batch_id, f"hash{batch_id}", MOMENT) for batch_id in (1, 2, 4, 5, 6, 7)]
    dataset_dir = write_dataset(tmp_path, change_log=events, commit_log=commits)

    def run_check(*columns):
        result_df = concurrent_read_consistency(spark, dataset_dir, merges=2)
        return sorted(map(tuple, result_df.select("batch_id", *columns).collect()))

    return run_check


def test_every_commit_is_checked(drill):
    assert drill("lines", "total_quantity", "torn_reads", "consistent") == [
        (1, 1, 5, None, True),
        (2, 1, 7, None, True),
        (4, 1, 1, 0, True),
        (5, 1, 1, None, True),
        (6, 1, 1, None, True),
        (7, 2, 3, 0, True),
    ]


def test_detects_batch_missing_from_history_or_replica(drill, monkeypatch):
    def drop_batch(write_fn, batch_id):
        return lambda table, df: write_fn(table, df.filter(f"batch_id != {batch_id}"))

    monkeypatch.setattr(ChangeHistory, "record", drop_batch(ChangeHistory.record, 2))
    monkeypatch.setattr(Replica, "merge", drop_batch(Replica.merge, 7))
    assert [
        batch_id for batch_id, consistent in drill("consistent") if not consistent
    ] == [2, 7]
