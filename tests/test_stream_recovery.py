"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

import itertools
import threading
from contextlib import suppress

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from rowtide.plans import streams, streams_sql, topics, topics_sql
from rowtide.streaming.runner import Pace
from tests.support import assert_same_rows, rows_of, run_sql

ONE_FILE_PER_BATCH = Pace(interval=None, max_files=1, drain=True)
TWO_FILES_PER_BATCH = Pace(interval=None, max_files=2, drain=True)

STREAMS = {
    streams.stream_replicate_job: streams_sql.CURRENT_REPLICA,
    streams.stream_strict_merge_job: streams_sql.STREAM_STRICT_MERGE_JOB,
    streams.stream_topic_schema_evolution: streams_sql.STREAM_TOPIC_SCHEMA_EVOLUTION,
    streams.stream_multi_table_fanout: streams_sql.STREAM_MULTI_TABLE_FANOUT,
    streams.stream_province_totals: streams_sql.STREAM_PROVINCE_TOTALS,
    streams.stream_version_history: streams_sql.STREAM_VERSION_HISTORY,
    streams.stream_dedup_events: streams_sql.STREAM_DEDUP_EVENTS,
    streams.stream_change_rate_windows: streams_sql.STREAM_CHANGE_RATE_WINDOWS,
    streams.stream_edit_sessions: streams_sql.STREAM_EDIT_SESSIONS,
    streams.stream_landing_audit: streams_sql.STREAM_LANDING_AUDIT,
    topics.land_topic_job: topics_sql.LAND_TOPIC_JOB,
}


class Crash(Exception):
    pass


class CrashInjector:
    """Retries each micro-batch until it succeeds, failing attempt n after its nth durable write."""

    def __init__(self):
        self.lock = threading.Lock()
        self.writes_left = 0
        self.micro_batches = 0
        self.crashes = 0

    def after_write(self):
        with self.lock:
            self.writes_left -= 1
            if self.writes_left == 0:
                self.crashes += 1
                raise Crash

    def retrying(self, func):
        def run_with_retries(batch_df, batch_id):
            self.micro_batches += 1
            for writes_before_crash in itertools.count(1):
                self.writes_left = writes_before_crash
                with suppress(Crash):
                    func(batch_df, batch_id)
                    break
            self.writes_left = 0

        return run_with_retries


@pytest.fixture
def schedule(monkeypatch):
    injector = CrashInjector()
    write_parquet = DataFrameWriter.parquet
    foreach_batch = DataStreamWriter.foreachBatch

    def write_and_maybe_crash(self, path):
        write_parquet(self, path)
        injector.after_write()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_maybe_crash)
    monkeypatch.setattr(
        DataStreamWriter,
        "foreachBatch",
        lambda self, func: foreach_batch(self, injector.retrying(func)),
    )
    return injector


@pytest.mark.parametrize("plan", STREAMS, ids=lambda plan: plan.__name__)
def test_out_of_order_micro_batches_match_the_batch_result(spark, awkward_dir, plan):
    result = plan(spark, awkward_dir, pace=ONE_FILE_PER_BATCH).drop("last_updated")
    assert_same_rows(rows_of(result), run_sql(awkward_dir, STREAMS[plan]))


@pytest.mark.parametrize("plan", STREAMS, ids=lambda plan: plan.__name__)
def test_retry_recovers_from_a_failure_after_any_write(
    spark, awkward_dir, schedule, plan
):
    result = plan(spark, awkward_dir, pace=TWO_FILES_PER_BATCH).drop("last_updated")
    assert schedule.micro_batches == 2
    assert schedule.crashes >= 2
    assert_same_rows(rows_of(result), run_sql(awkward_dir, STREAMS[plan]))
