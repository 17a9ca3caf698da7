"""Tests for change log, topic, dump and database sources."""

from datetime import datetime, timedelta, timezone
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR_MS
from rowtide.jobs.capture import (
    append_dump_changes,
    resnapshot_mismatched_ranges,
    append_rollback_events,
    write_initial_snapshot,
)
from rowtide.operators.capture import capture_changes, cast_to_replica_types
from rowtide.operators.compaction import compact_log
from rowtide.operators.envelopes import flatten
from rowtide.operators.latest import get_current_rows, get_snapshot_before
from rowtide.sales import SALES
from rowtide.sources import changelog, topic
from rowtide.sources.dataset import PRIOR_DUMP_MS, SCHEMAS, Dataset
from rowtide.workspace import materialize, scratch_folder
from tests.support import (
    STOCK,
    TOPIC,
    assert_same_rows,
    event,
    frame,
    land_file,
    collect_quantities,
    record,
    rows_of,
)


def read_flattened_changelog(spark, path, spec=STOCK):
    return flatten(changelog.read_log(spark, str(path), spec), spec)


def test_log_without_sequence_numbers_is_applied_in_file_order(spark, tmp_path):
    # Mimic sink connector output: 32-bit keys, no seq or batch_id, start offsets in file names.
    image_type = "struct<ID: int, QUANTITY: decimal(19,0)>"
    schema = f"before {image_type}, after {image_type}, op string, ts_ms bigint"
    rows_by_offset = {10: [(1, 4), (2, 6), (2, 5)], 7: [(1, 9), (1, 8), (1, 7)]}
    for offset, rows in rows_by_offset.items():
        events = [event("u", key, quantity, ts_ms=1) for key, quantity in rows]
        filename = f"{TOPIC}+0+{offset:010d}.snappy.parquet"
        land_file(tmp_path / "partition=0", events, schema, filename)
    assert collect_quantities(
        get_current_rows(read_flattened_changelog(spark, tmp_path), ["id"])
    ) == [(1, 4), (2, 5)]


def test_read_log_as_written_merges_file_schemas(spark, tmp_path):
    land_file(
        tmp_path,
        [{"after": {"ID": 1, "OLD": "a"}}],
        "after struct<ID: bigint, OLD: string>",
    )
    land_file(
        tmp_path,
        [{"after": {"NEW": "b", "ID": 2}}],
        "after struct<NEW: string, ID: bigint>",
    )
    images = changelog.read_log_as_written(spark, str(tmp_path)).select("after.*")
    assert sorted(images.select("ID", "OLD", "NEW").collect()) == [
        (1, "a", None),
        (2, None, "b"),
    ]


def test_time_range_read_prunes_hourly_partitions(spark, tmp_path):
    timestamps = [-1, 0, HOUR_MS - 1, HOUR_MS, 2 * HOUR_MS, None]
    log = frame(
        spark, [event("c", 1, 1, ts_ms) for ts_ms in timestamps], STOCK.log_schema
    )
    changelog.write_hourly_log(log, f"{tmp_path}/log")
    # Corrupt the out-of-range partitions so the read fails unless they are pruned.
    for hour in (-HOUR_MS, 2 * HOUR_MS):
        (file,) = (tmp_path / "log" / f"hour_start_ms={hour}").glob("*.parquet")
        file.write_bytes(b"spoiled")
    land_file(
        tmp_path / "log", [event("c", 1, 1, 0), event("c", 1, 1, 1)], STOCK.log_schema
    )
    result = changelog.read_log(spark, f"{tmp_path}/log", STOCK, 1, 2 * HOUR_MS)
    assert sorted(row.ts_ms for row in result.collect()) == [1, HOUR_MS - 1, HOUR_MS]


def test_replaying_snapshot_and_diffs_reproduces_the_latest_dump(
    spark, awkward_dir, tmp_path
):
    old_dump, new_dump = map(
        Dataset(spark, awkward_dir).read, ["source_prior", "source_now"]
    )
    assert write_initial_snapshot(old_dump, SALES, 1, str(tmp_path))
    assert not write_initial_snapshot(new_dump, SALES, 3, str(tmp_path))
    append_dump_changes(old_dump, new_dump, SALES, 2, str(tmp_path))
    append_dump_changes(new_dump, new_dump, SALES, 3, str(tmp_path))

    changes = read_flattened_changelog(spark, tmp_path, SALES)
    assert changes.filter("ts_ms = 3").isEmpty()
    replayed_df = get_current_rows(changes, SALES.key).select(*SALES.columns)
    assert_same_rows(
        rows_of(replayed_df), rows_of(cast_to_replica_types(new_dump, SALES))
    )


def test_range_resnapshot_fixes_mismatches_and_preserves_later_changes(spark, tmp_path):
    events = [event("c", key, 1, 50) for key in (1, 10, 11, 12)] + [
        event("u", 12, 9, 51)
    ]
    log_path = land_file(tmp_path, events, STOCK.log_schema)
    dump = frame(spark, [(1, 1, None), (10, 2, None), (12, 1, None)], STOCK.row_schema)
    resnapshot_mismatched_ranges(
        dump, changelog.read_log(spark, log_path, STOCK), STOCK, 50, log_path, 10
    )

    changes = read_flattened_changelog(spark, log_path)
    assert changes.filter("id = 1").count() == 1
    assert collect_quantities(
        get_snapshot_before(changes, ["id"], 51)
    ) == collect_quantities(dump)
    assert collect_quantities(get_current_rows(changes, ["id"])) == [
        (1, 1),
        (10, 2),
        (12, 9),
    ]


def test_rollback_restores_the_target_version(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    append_rollback_events(dataset.read("change_log"), SALES, 150, str(tmp_path))
    rolled_back_df = dataset.changes().union(
        read_flattened_changelog(spark, tmp_path, SALES)
    )
    restored, expected = (
        rows_of(get_current_rows(changes, ["id"]).select(*SALES.columns))
        for changes in (rolled_back_df, dataset.changes().filter("batch_id <= 150"))
    )
    assert_same_rows(restored, expected)


def test_events_round_trip_through_a_topic(spark, tmp_path):
    inserts = [event("c", 2**62 + 1, 10**19 - 1, 1), event("c", 2, None, 1)]
    deletes = [event("d", 2, None, 2)]
    for events in (inserts, deletes):
        topic.publish(
            frame(spark, events, STOCK.envelope_schema), STOCK, TOPIC, f"{tmp_path}/t"
        )
    records = topic.read_records(spark, f"{tmp_path}/t")

    decoded_df = topic.parse_topic_events(records, TOPIC, STOCK).select(
        *STOCK.envelope_schema.names
    )
    expected_df = frame(spark, inserts + deletes, STOCK.envelope_schema)
    assert set(decoded_df.collect()) == set(expected_df.collect())
    key_records = (
        records.filter(F.col("record_key") == b'{"ID":2}')
        .orderBy("offset_no")
        .collect()
    )
    assert [r.record_value is None for r in key_records] == [False, False, True]
    assert len({r.partition_no for r in key_records}) == 1


def test_inspect_records_decodes_key_and_value_independently(spark):
    # The truncated key and value are synthetic test data.
    key, change = b'{"ID":5}', event("c", 5, 1, 1)
    pairs = [
        (key, change),
        (key, None),
        (key, b'{"op":"c"'),
        (key[:-1], change),
        (None, b""),
    ]
    records = [record(n, value, key=key) for n, (key, value) in enumerate(pairs)]
    result = topic.inspect_records(frame(spark, records, topic.RECORD_SCHEMA), STOCK)
    assert result.orderBy("offset_no").select(
        "status", "key.ID", "event.op"
    ).collect() == [
        ("ok", 5, "c"),
        ("tombstone", 5, None),
        ("corrupt", 5, None),
        ("ok", None, "c"),
        ("corrupt", None, None),
    ]


def test_microsecond_difference_between_dumps_emits_an_update(spark):
    sold_at = datetime(1969, 12, 31, 23, 59, 59, 999_001, tzinfo=timezone.utc)
    old_dump, new_dump = (
        frame(spark, [{"id": 1, "m_date": timestamp}], SCHEMAS["source_now"])
        for timestamp in (sold_at, sold_at + timedelta(microseconds=1))
    )
    events = capture_changes(old_dump, new_dump, SALES, 5).select(
        "op", "before.M_DATE", "after.M_DATE"
    )
    assert events.collect() == [("u", -1, -1)]


def test_log_compaction_preserves_snapshots_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    log = Dataset(spark, awkward_dir).read("change_log")
    horizon_ms = PRIOR_DUMP_MS
    compacted_log = compact_log(log, SALES, horizon_ms)
    changelog.append_to_log(compacted_log, str(tmp_path))
    assert (
        compact_log(compacted_log, SALES, horizon_ms).count()
        == compacted_log.count()
        < log.count()
    )
    for cutoff_ms in (horizon_ms, 2 * horizon_ms):
        assert_same_rows(
            rows_of(
                get_snapshot_before(
                    read_flattened_changelog(spark, tmp_path, SALES), ["id"], cutoff_ms
                )
            ),
            rows_of(get_snapshot_before(flatten(log, SALES), ["id"], cutoff_ms)),
        )


def test_read_broker_uses_earliest_offsets_and_the_record_schema(spark):
    # Mock the reader to return the columns of Spark's Kafka source.
    columns = "key binary, value binary, topic string, partition int, offset long"
    reader = Mock(
        **{"load.return_value": frame(spark, [], f"{columns}, timestamp timestamp")}
    )
    assert (
        topic.read_broker(reader, "broker.invalid:9092", TOPIC).schema
        == topic.RECORD_SCHEMA
    )
    assert reader.load.call_args.kwargs["startingOffsets"] == "earliest"


def test_scratch_folder_requires_a_checkpoint_dir_on_a_cluster():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_spark, "test")


def test_scratch_data_is_stored_under_the_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "test").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )
