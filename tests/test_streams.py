"""Tests for streaming job restarts, triggers and file layout."""

import logging
import shutil
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowtide.functions.text import hash_suffix
from rowtide.functions.times import HOUR_MS
from rowtide.jobs.sync import BatchSync
from rowtide.sources.changelog import read_log, stream_log, write_hourly_log
from rowtide.sources.dataset import SCHEMAS
from rowtide.sources.files import stream_parquet
from rowtide.sources.topic import RECORD_SCHEMA
from rowtide.streaming.activity import EditSessions, IngestionMetrics
from rowtide.streaming.audit import LandingAudit
from rowtide.streaming.dedup import DeduplicatedLog
from rowtide.streaming.evolution import EvolvingReplication
from rowtide.streaming.fanout import TableFanout
from rowtide.streaming.landing import TopicLanding
from rowtide.streaming.replicate import replicate
from rowtide.streaming.runner import CONTINUOUS, DRAIN, Pace
from rowtide.streaming.strict import StrictReplication
from rowtide.streaming.totals import RunningTotals
from rowtide.streaming.versions import VersionHistory
from rowtide.tables.replica import Replica
from rowtide.workspace import unique_name
from tests.support import (
    STOCK,
    TOPIC,
    event,
    get_file_mtimes,
    frame,
    land_file,
    collect_quantities,
    record,
)


@pytest.fixture
def land_events(tmp_path):
    return lambda *events: land_file(tmp_path / "log", events, STOCK.log_schema)


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends a file of records and returns the topic as a stream."""

    def append_records(*records):
        folder = land_file(tmp_path / "topic", records, RECORD_SCHEMA)
        return stream_parquet(spark, folder, RECORD_SCHEMA, max_files=None)

    return append_records


@pytest.fixture
def start_replication(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("log", "replica", "checkpoint")]
    database = unique_name("test")
    return lambda trigger: replicate(
        spark, STOCK, *paths, database=database, pace=trigger
    )


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt matching Parquet files so reads fail, and yield the file count."""
    original_contents = {file: file.read_bytes() for file in Path(folder).glob(pattern)}
    for file in original_contents:
        file.write_bytes(b"spoiled")
    yield len(original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_default_trigger_config():
    assert (CONTINUOUS.interval, CONTINUOUS.max_files) == ("30 seconds", 500)


def test_restart_reads_only_new_files(
    spark, tmp_path, land_events, start_replication, caplog
):
    caplog.set_level(logging.INFO, logger="rowtide")
    for events in (
        [event("c", 1, 1, 10), event("c", 2, 2, 11), event("c", None, 3, 12)],
        [event("m", 1, 0, 20)],
        [event("d", 1, 1, 30)],
    ):
        land_events(*events)
        start_replication(DRAIN)
    mtimes_before = get_file_mtimes(tmp_path / "replica")
    start_replication(DRAIN)

    assert [
        entry.message for entry in caplog.records if entry.name.startswith("rowtide")
    ] == [
        "stock: micro-batch 0 had 2 rows",
        "stock: micro-batch 1 has no valid events",
        "stock: micro-batch 2 had 1 rows",
    ]
    assert get_file_mtimes(tmp_path / "replica") == mtimes_before
    assert collect_quantities(Replica(spark, STOCK, f"{tmp_path}/replica").rows()) == [
        (2, 2)
    ]


def test_running_stream_picks_up_new_files(
    spark, tmp_path, land_events, start_replication
):
    land_events(event("c", 1, 1, 10))
    query = start_replication(Pace(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        staging_dir = land_file(
            tmp_path / "staging", [event("u", 1, 2, 20)], STOCK.log_schema
        )
        Path(staging_dir).rename(tmp_path / "log" / "later")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_quantities(Replica(spark, STOCK, f"{tmp_path}/replica").rows()) == [
        (1, 2)
    ]


def test_strict_merge_ignores_changes_that_conflict_with_stored_state(
    spark, tmp_path, land_events
):
    batches = {
        1: [("r", 1), ("c", 2), ("u", 2), ("c", 3), ("c", 4), ("c", 5), ("c", 6)],
        2: [("u", 1), ("d", 3), ("c", 3), ("d", 4), ("u", 5), ("d", 6)],
        3: [("c", 4), ("c", 5), ("u", 6)],
    }
    for batch, steps in batches.items():
        events = [
            event(op, key, batch, n, batch_id=batch)
            for n, (op, key) in enumerate(steps)
        ]
        job = StrictReplication(
            spark, STOCK, land_events(*events), f"{tmp_path}/replica"
        )
        job.start(f"{tmp_path}/checkpoint", DRAIN)
    assert collect_quantities(job.replica.rows()) == [(3, 1), (4, 3), (5, 2)]


def test_batch_split_across_triggers_merges_without_rereading_the_log(
    spark, tmp_path, land_events
):
    events_per_file = [
        [event("c", 1, 1, 10), event("c", 2, 2, 10), event("c", 3, 3, 10)],
        [
            event("u", 3, 30, 11),
            event("d", 1, 1, 20, batch_id=2),
            event("u", 2, 20, 25, batch_id=2),
        ],
        [event("c", 1, 10, 21, batch_id=2), event("d", 2, 2, 24, batch_id=2)],
    ]
    for events in events_per_file:
        with unreadable(tmp_path, "log/*.parquet"):
            job = StrictReplication(
                spark, STOCK, land_events(*events), f"{tmp_path}/replica"
            )
            job.start(f"{tmp_path}/checkpoint", DRAIN)
    merged_df = job.replica.rows().select("id", "quantity", "merged_batch")
    assert sorted(merged_df.collect()) == [(1, 1, 1), (2, 20, 2)]


def test_strict_merge_treats_each_trigger_as_a_batch_when_batch_ids_are_missing(
    spark, tmp_path
):
    for events in ([event("c", 1, 1, 10), event("c", 2, 2, 10)], [event("u", 1, 5, 9)]):
        log_path = land_file(tmp_path / "log", events, STOCK.envelope_schema)
        job = StrictReplication(spark, STOCK, log_path, f"{tmp_path}/replica")
        job.start(f"{tmp_path}/checkpoint", DRAIN)
    assert collect_quantities(job.replica.rows()) == [(1, 5), (2, 2)]


@pytest.mark.parametrize(
    "kind", [DeduplicatedLog, EditSessions, VersionHistory, LandingAudit]
)
def test_trigger_prunes_state_partitions_of_earlier_hours(
    spark, tmp_path, land_events, send, kind
):
    job = kind(spark, STOCK, *[TOPIC][: kind is LandingAudit], f"{tmp_path}/state")
    for hour in range(4):
        change = event("u", 1, hour, hour * HOUR_MS)
        streams = [stream_log(spark, land_events(change), STOCK, max_files=None)]
        if kind is LandingAudit:
            streams.insert(0, send(record(hour, change)))
        with unreadable(
            tmp_path, "state/**/hour_start_ms=*/*.parquet"
        ) as num_corrupted:
            job.start(*streams, f"{tmp_path}/checkpoint", DRAIN)
    assert num_corrupted >= 2 and job.read().count() == 4


def test_fanout_reads_each_table_from_its_own_target(spark, tmp_path):
    changes = [(n, "S", f"T{n % 3}", "u", n, "key", None) for n in range(9)]
    folder = land_file(tmp_path / "captured", changes, SCHEMAS["captured_changes"])
    job = TableFanout(spark, f"{tmp_path}/targets", "S", "server")
    job.start(
        stream_parquet(spark, folder, SCHEMAS["captured_changes"], None),
        f"{tmp_path}/c",
        DRAIN,
    )
    assert (
        [row.seq for row in job.read("T1").collect()]
        == [job.bookmarks.get("T1")]
        == [7]
    )
    assert len(job.read("T1").inputFiles()) == 1 and job.read("t1").isEmpty()


def test_compacted_targets_skip_old_batches_and_retain_tombstones(spark, tmp_path):
    job = TableFanout(spark, f"{tmp_path}/targets", "S", "server")

    def ingest_changes(*changes):
        rows = [(ts, "S", table, op, ts, key, None) for table, op, key, ts in changes]
        folder = land_file(tmp_path / "captured", rows, SCHEMAS["captured_changes"])
        stream = stream_parquet(spark, folder, SCHEMAS["captured_changes"], None)
        job.start(stream, f"{tmp_path}/checkpoint", DRAIN)

    def collect_rows(table=None):
        return sorted(
            (row.table_name, row.row_key, row.ts_ms)
            for row in job.read(table).collect()
        )

    job.compact()
    ingest_changes(("A", "c", "x", 10), ("A", "d", "y", 11), ("B", "c", "x", 12))
    job.compact()
    with unreadable(tmp_path, "targets/tables/*/*/*.parquet") as num_corrupted:
        ingest_changes(("A", "c", "y", 5), ("A", "u", "x", 20), ("C", "c", "x", 21))
        expected = [("A", "x", 20), ("B", "x", 12), ("C", "x", 21)]
        assert (
            collect_rows() == expected
            and collect_rows("B") + collect_rows("C") == expected[1:]
        )
        job.compact()
        job.compact()
        assert collect_rows() == expected
    assert num_corrupted == 2 and len(list(tmp_path.glob("targets/bases/*/*"))) == 2


def test_sync_after_landing_preserves_topic_order_and_prunes_old_partitions(
    spark, tmp_path, send
):
    landing = TopicLanding(spark, STOCK, TOPIC, f"{tmp_path}/log", f"{tmp_path}/state")
    job = BatchSync.in_folder(spark, STOCK, str(tmp_path))
    tied_records = [
        record(9, event("u", 1, 9, HOUR_MS)),
        record(3, event("u", 1, 3, HOUR_MS), partition=1),
    ]
    landing.start(
        send(record(0, event("c", 1, 0, 1)), *tied_records),
        f"{tmp_path}/checkpoint",
        DRAIN,
    )
    job.run_on_log(landing.log_path)
    with unreadable(tmp_path, "log/*/*/hour_start_ms=0/*.parquet") as num_corrupted:
        landing.start(
            send(*tied_records, record(10, event("c", 2, 2, 2 * HOUR_MS))),
            f"{tmp_path}/checkpoint",
            DRAIN,
        )
        job.run_on_log(landing.log_path)
    assert num_corrupted and collect_quantities(job.replica.rows()) == [(1, 3), (2, 2)]
    assert landing.landed().count() == 4


def test_totals_do_not_double_count_after_checkpoint_loss(spark, tmp_path, land_events):
    for events in (
        [event("c", 1, 5, 10), event("c", 2, 7, 11)],
        [event("u", 1, 1, 20)],
    ):
        job = RunningTotals(spark, STOCK, f"{tmp_path}/totals", ["city"], "quantity")
        log = stream_log(spark, land_events(*events), STOCK, max_files=None)
        job.start(log, f"{tmp_path}/checkpoint", DRAIN)
        shutil.rmtree(tmp_path / "checkpoint")
    assert job.read().collect() == [(None, 2, 8)]


def test_landing_is_exactly_once_across_restarts_and_an_offset_reset(
    spark, tmp_path, send
):
    def run_landing(records, checkpoint):
        job = TopicLanding(spark, STOCK, TOPIC, f"{tmp_path}/log", f"{tmp_path}/state")
        job.start(records, f"{tmp_path}/{checkpoint}", DRAIN)
        return job

    valid = {
        offset: record(offset, event("c", offset, 1, 10)) for offset in (4, 5, 8, 9)
    }
    # A synthetic truncated value and a tombstone.
    malformed = record(6, b'{"op":')
    tombstone = record(7, None)
    run_landing(send(valid[5], valid[5], malformed, tombstone, valid[8]), "first")
    run_landing(
        send(valid[4], valid[8], malformed, valid[9] | {"topic": "other"}), "first"
    )
    job = run_landing(send(valid[9]), "reset")

    landed_df = read_log(spark, job.log_path, STOCK).select(
        "seq", "batch_id", "after.ID"
    )
    assert sorted(landed_df.collect()) == [(4, 2, 4), (5, 1, 5), (8, 1, 8), (9, 3, 9)]
    assert job.undecodable().select("offset_no", "record_value").collect() == [
        (6, b'{"op":')
    ]


def test_landing_into_a_mixed_layout_log_adds_no_duplicates(
    spark, tmp_path, send, land_events
):
    write_hourly_log(
        frame(spark, [event("c", 1, 1, 1)], STOCK.log_schema), f"{tmp_path}/log"
    )
    job = TopicLanding(
        spark, STOCK, TOPIC, land_events(event("r", 2, 2, 2)), f"{tmp_path}/state"
    )
    for _ in range(2):
        job.start(send(record(0, event("c", 3, 3, 3))), f"{tmp_path}/checkpoint", DRAIN)
    assert sorted(
        row.ts_ms for row in read_log(spark, job.log_path, STOCK).collect()
    ) == [1, 2, 3]


def test_in_order_stream_does_not_reread_landed_records(
    spark, tmp_path, send, monkeypatch
):
    job = TopicLanding(spark, STOCK, TOPIC, f"{tmp_path}/log", f"{tmp_path}/state")
    monkeypatch.delattr(TopicLanding, "landed")
    for offset in (1, 2):
        job.start(
            send(record(offset, event("c", offset, 1, 1))),
            f"{tmp_path}/checkpoint",
            DRAIN,
        )
    assert read_log(spark, job.log_path, STOCK).count() == 2


def test_landed_files_contain_one_partition_and_at_most_1000_records(
    spark, tmp_path, send
):
    records = [record(n, event("c", n, 1, 1), partition=n // 2300) for n in range(2310)]
    job = TopicLanding(spark, STOCK, TOPIC, f"{tmp_path}/log", f"{tmp_path}/state")
    job.start(send(*records), f"{tmp_path}/checkpoint", DRAIN)
    for partition, expected in enumerate([2300, 10]):
        folder = tmp_path / "log" / f"topic={TOPIC}" / f"partition_no={partition}"
        row_counts = [
            pq.read_metadata(file).num_rows for file in folder.glob("*/*.parquet")
        ]
        assert sum(row_counts) == expected
        assert max(row_counts) <= 1000


@pytest.mark.parametrize("per_trigger", [1, 4])
def test_schema_evolution_handles_name_and_type_conflicts(
    spark, tmp_path, send, per_trigger
):
    new_fields = [
        {"NOTE": None},
        {"SIZE": 5, "SEQ": "x"},
        {"SIZE": 7.5, "size": [1]},
        {"SIZE": "n/a"},
    ]
    changes = [event("c", key, 1, 10) for key in range(4)]
    records = [
        record(n, c | {"after": c["after"] | new_fields[n]})
        for n, c in enumerate(changes)
    ]
    for start in range(0, 4, per_trigger):
        job = EvolvingReplication(spark, STOCK, TOPIC, f"{tmp_path}/replica")
        job.start(
            send(*records[start : start + per_trigger]), f"{tmp_path}/checkpoint", DRAIN
        )
    new_columns = [
        "size",
        f"field_seq_{hash_suffix('SEQ')}",
        f"field_size_{hash_suffix('size')}",
    ]
    assert set(job.replica.spec.columns) == {*STOCK.columns, *new_columns}
    assert job.replica.rows().orderBy("id").select(new_columns).collect() == [
        (None, None, None),
        ("5", "x", None),
        ("7.5", None, "[1]"),
        ("n/a", None, None),
    ]


def test_fields_beyond_max_columns_overflow_into_other_fields(spark, tmp_path, send):
    fields = {f"F{n:04}": str(n) for n in range(1001)}
    change = event("c", 1, 1, 10)
    job = EvolvingReplication(spark, STOCK, TOPIC, f"{tmp_path}/replica", max_columns=5)
    job.start(
        send(record(0, change | {"after": change["after"] | fields})),
        f"{tmp_path}/c",
        DRAIN,
    )
    (row,) = job.replica.rows().collect()
    assert {"F0000": row.f0000, "F0001": row.f0001, **dict(row.other_fields)} == fields


@pytest.mark.parametrize("interval", [None, "200 milliseconds"])
def test_draining_a_backlog_respects_max_files_per_trigger(
    spark, tmp_path, land_events, interval
):
    for num_events, batch in enumerate([1, 1, 1, 2, 2], start=1):
        log_path = land_events(*[event("c", 1, 1, 1, batch_id=batch)] * num_events)
    job = IngestionMetrics(spark, STOCK, f"{tmp_path}/ledger")
    trigger = Pace(interval, max_files=2, drain=True)
    assert not job.start(log_path, f"{tmp_path}/checkpoint", trigger).isActive
    metrics_df = job.read().select("micro_batch", "batch_id", "files", "rows")
    assert sorted(metrics_df.collect()) == [
        (0, 1, 2, 3),
        (1, 1, 1, 3),
        (1, 2, 1, 4),
        (2, 2, 1, 5),
    ]
    assert sorted(job.per_landing_batch().collect()) == [(1, 3, 6, 1), (2, 2, 9, 2)]
