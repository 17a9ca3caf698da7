"""Tests for the scheduled batch sync job and its bookmarks."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from rowtide.jobs.sync import Backlog, BatchSync
from tests.support import (
    STOCK,
    make_changes,
    event,
    get_file_mtimes,
    collect_quantities,
    compute_expected_quantities,
)


@pytest.fixture
def open_job(spark, tmp_path):
    return lambda: BatchSync.in_folder(spark, STOCK, str(tmp_path))


def test_bookmarks_are_independent_and_monotonic(open_job):
    bookmarks = open_job().bookmarks
    for table, last_ts in [("stock", 2**40), ("shops", 7), ("stock", 3)]:
        bookmarks.advance(table, last_ts)
    assert sorted(open_job().bookmarks.read().collect()) == [
        ("shops", 7),
        ("stock", 2**40),
    ]
    assert [bookmarks.get(table) for table in ("shops", "SHOPS")] == [7, 0]


def test_concurrent_bookmark_updates_are_not_lost(open_job):
    updates = [(f"table {i} %/=", i) for i in range(8)] + [("", 9)]
    bookmarks = open_job().bookmarks
    with ThreadPoolExecutor(len(updates)) as pool:
        list(pool.map(lambda update: bookmarks.advance(*update), updates))
    assert sorted(bookmarks.read().collect()) == sorted(updates)


def test_run_without_new_changes_modifies_no_files(spark, open_job, tmp_path):
    changes_df = make_changes(spark, [event("c", 1, 1, 10), event("m", 1, 2, 99)])
    assert open_job().run(changes_df).bookmark_after == 10
    mtimes_before = get_file_mtimes(tmp_path)
    assert open_job().run(changes_df).bookmark_after == 10
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("failing_table", ["replica/commits", "bookmarks"])
def test_bookmark_does_not_advance_on_write_failure(
    spark, open_job, monkeypatch, failing_table
):
    events = [event("c", 1, 1, 10), event("c", 2, 2, 20), event("d", 1, 1, 30)]
    open_job().run(make_changes(spark, events[:1]))
    original_write = DataFrameWriter.parquet

    def write_with_injected_failure(writer, path):
        if f"/{failing_table}/" in path:
            raise ConnectionError
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", write_with_injected_failure)
        open_job().run(make_changes(spark, events))
    assert open_job().bookmarks.get("stock") == 10
    assert collect_quantities(open_job().replica.rows()) in (
        compute_expected_quantities(events[:1]),
        compute_expected_quantities(events),
    )

    assert open_job().run(make_changes(spark, events)).bookmark_after == 30
    assert collect_quantities(open_job().replica.rows()) == compute_expected_quantities(
        events
    )


def test_run_does_not_overwrite_newer_rows_from_another_job(spark, open_job):
    job = open_job()
    job.replica.rebuild(make_changes(spark, [event("u", 1, 2, 20)]))
    job.run(make_changes(spark, [event("c", 1, 1, 10), event("c", 2, 2, 11)]))
    assert collect_quantities(job.replica.rows()) == [(1, 2), (2, 2)]


def test_late_arriving_changes_require_lookback_or_backfill(spark, open_job):
    on_time_event = event("u", 1, 1, 100)
    late_events = [
        event("c", 1, 0, 95),
        event("c", 2, 2, 100),
        event("c", 3, 3, 91),
        event("c", 4, 4, 90),
    ]
    job = open_job()
    changes_df = make_changes(spark, [on_time_event, *late_events])
    job.run(make_changes(spark, [on_time_event]))

    job.run(changes_df)
    assert collect_quantities(job.replica.rows()) == [(1, 1)]
    lookback_run = replace(job, lookback=timedelta(milliseconds=10)).run(changes_df)
    assert collect_quantities(job.written_by(lookback_run)) == [(2, 2), (3, 3)]
    assert collect_quantities(job.written_by(job.backfill(changes_df))) == [(4, 4)]
    assert collect_quantities(job.replica.rows()) == compute_expected_quantities(
        [on_time_event, *late_events]
    )
    assert job.bookmarks.get("stock") == 100


def test_catch_up_is_resumable_and_keeps_equal_timestamps_in_one_run(spark, open_job):
    timestamps = [1, 2, 2, 2, 3, 4, 5]
    events = [event("c", seq, seq, ts_ms, seq) for seq, ts_ms in enumerate(timestamps)]
    backlog = Backlog(make_changes(spark, events + events[:3]))
    first_run = next(open_job().catch_up(backlog, quota=2))
    runs = [first_run, *open_job().catch_up(backlog, quota=2)]
    assert [(run.bookmark_after, run.events) for run in runs] == [
        (2, 4),
        (4, 2),
        (5, 1),
    ]
    assert collect_quantities(open_job().replica.rows()) == compute_expected_quantities(
        events
    )
