"""Test reports on small datasets with hand-computed results, covering ties, nulls and boundaries."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from rowtide.functions.times import DAY_MS, HOUR_MS, epoch_ms
from rowtide.plans import (
    capture,
    changelog,
    dashboards,
    history,
    monitoring,
    replica,
    topics,
)
from rowtide.sales import SALES_TOPIC, SOURCE_SCHEMA
from tests.support import event, record, rows_of, write_dataset

MOMENT = datetime(2025, 3, 5, 13, 55, tzinfo=timezone.utc)
BIGINT_OVERFLOW_VALUE = 10**19 - 1


@pytest.fixture
def report(spark, tmp_path):
    """Run a plan on the given tables and return the selected columns as tuples, sorted nulls first."""

    def run_plan(plan, columns, **tables):
        result_df = plan(spark, write_dataset(tmp_path, **tables)).select(
            columns.split()
        )
        rows = [tuple(row.values()) for row in rows_of(result_df)]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_plan


def lines(columns, *rows):
    return [
        dict(zip(["id", *columns.split()], (row_id, *row)))
        for row_id, row in enumerate(rows)
    ]


def test_partial_images_are_merged_in_sequence_order(report):
    changes = [
        ("a", "c", [("X", "1"), ("Y", "1")]),
        ("a", "u", [("X", "2"), (None, "9"), None, ("X", None)]),
        ("b", "c", [("X", "1"), ("Y", "1")]),
        ("b", "d", None),
        ("b", "u", [("Y", "3")]),
        (None, "c", [("X", "1")]),
        ("a", "m", [("Y", "7")]),
    ]
    rows = [
        (seq, "S", "T", op, 5, key, image)
        for seq, (key, op, image) in enumerate(changes)
    ]
    columns = "row_key col_name col_value set_seq"
    actual = report(
        capture.partial_image_fold, columns, captured_changes=rows[::-1] + rows[:2]
    )
    assert actual == [("a", "X", None, 1), ("a", "Y", "1", 0), ("b", "Y", "3", 4)]


def test_routing_requires_exact_match_except_for_ascii_case(report):
    table_names = ["Customers", "CUSTOMERS ", "CUSTOMERS_OLD", "CUſTOMERS"]
    rows = [
        (seq, SOURCE_SCHEMA, name, "m", 1, None, None)
        for seq, name in enumerate(table_names)
    ]
    rows += [rows[0], (9, "OTHER", "CUSTOMERS", "c", 1, "1", None)]
    actual = report(capture.route_captured_tables, "topic seq", captured_changes=rows)
    assert actual == [("server1.C__DBZUSER.Customers", 0)] * 2


def test_column_profile_counts_nulls_blanks_and_overflows(report):
    rows = lines(
        "city quantity", ("  ", 2**63 - 1), ("", 2**63), ("🛒a ", 2**63), (None, None)
    )
    columns = (
        "column_name null_rows distinct_values blank_rows max_length overflow_rows"
    )
    actual = report(capture.source_column_profile, columns, source_now=rows)
    assert len(actual) == 21
    assert ("city", 1, 3, 2, 3, None) in actual and (
        "quantity",
        1,
        2,
        None,
        None,
        2,
    ) in actual
    assert ("province", 4, 0, 0, None, None) in actual


RECORDS = [
    record(1, b"first", key=b"a"),
    record(2, None, key=b"a"),
    *[record(3, b"", key=b"a")] * 2,
    record(4, b"x", key=b"b"),
    record(5, None, key=b"b"),
    record(6, b"no key"),
    record(1, b"other", partition=1, key=b"b"),
]


def test_compaction_honours_tombstones_per_partition(report):
    columns = "partition_no offset_no key_text value_bytes superseded"
    actual = report(topics.compact_topic, columns, topic_records=RECORDS)
    assert actual == [(0, 3, "a", 0, 2), (1, 1, "b", 5, 0)]


def test_partition_balance_counts_duplicates_once(report):
    columns = (
        "partition_no records tombstones distinct_keys top_key_records shared_keys"
    )
    actual = report(topics.topic_partition_balance, columns, topic_records=RECORDS)
    assert actual == [(0, 6, 2, 2, 3, 1), (1, 1, 0, 1, 1, 1)]


def test_schema_drift_distinguishes_null_from_missing_fields(report):
    images = [{"ID": 1}, {"ID": None, "id": 2}, {}, None]
    records = [
        record(i, {"after": image}, topic=SALES_TOPIC) for i, image in enumerate(images)
    ]
    columns = "field_name declared present null_values absent"
    actual = report(
        topics.topic_schema_drift, columns, topic_records=records + records[:1]
    )
    assert actual == [("ID", True, 2, 1, 1), ("id", False, 1, 0, 2)]


def test_batches_are_counted_with_or_without_events_and_commits(report):
    log = [
        *[event("c", 1, 1, 10)] * 2,
        event("d", 1, 1, 20),
        event("U", 1, 1, 30, batch_id=2),
    ]
    commits = [(1, "a", MOMENT), (3, "b", MOMENT)]
    columns = "batch_id landed_rows valid_rows inserts changed_ids max_ts_ms skipped committed"
    assert report(
        changelog.batch_row_counts, columns, change_log=log, commit_log=commits
    ) == [
        (1, 3, 3, 2, 1, 20, False, True),
        (2, 1, 0, 0, 0, 0, True, False),
        (3, 0, 0, 0, 0, 0, True, True),
    ]


def test_as_of_cutoff_is_inclusive_for_commit_time_and_exclusive_for_event_time(report):
    cutoff_ms = epoch_ms(MOMENT)
    log = [event("c", 1, 1, cutoff_ms), event("c", 3, 1, 5), event("c", 4, 1, 7)]
    late_changes = [("c", 2, cutoff_ms - 1), ("u", 3, 6), ("u", 4, 7)]
    log += [
        event(op, key, 2, ts_ms, seq=100 + key, batch_id=2)
        for op, key, ts_ms in late_changes
    ]
    commits = [(1, "a", MOMENT), (2, "b", MOMENT.replace(microsecond=1))]
    columns = "id status true_ts_ms served_ts_ms"
    assert report(
        history.two_clock_difference, columns, change_log=log, commit_log=commits
    ) == [
        (1, "only_served", None, cutoff_ms),
        (2, "not_yet_visible", cutoff_ms - 1, None),
        (3, "other_version", 6, 5),
    ]


def test_timeline_includes_uncommitted_batches_and_ignores_stale_updates(report):
    log = [
        event("c", 1, 5, 10),
        event("c", 2, BIGINT_OVERFLOW_VALUE, 11),
        event("d", 1, 5, 30, batch_id=2),
    ]
    log.append(event("u", 1, 9, 20, batch_id=3))
    commits = [(batch_id, "hash", MOMENT) for batch_id in (1, 3, 4)]
    columns = "batch_id live_rows total_quantity row_change"
    actual = report(
        history.commit_size_timeline, columns, change_log=log, commit_log=commits
    )
    assert actual == [(1, 2, 5, 2), (3, 1, 0, -1), (4, 1, 0, 0)]


def test_audit_reports_each_changed_value_once_as_plain_text(report):
    before = {
        "ID": 1,
        "CITY": "a",
        "QUANTITY": -1,
        "LATITUDE": Decimal(0),
        "YEAR": 2025,
    }
    after = before | {"CITY": "a ", "QUANTITY": None, "LATITUDE": Decimal("-1e-10")}
    update = {"before": before, "after": after, "op": "u", "ts_ms": 1, "batch_id": 1}
    log = [
        update | {"seq": 8},
        update | {"seq": 3},
        update | {"seq": 9, "before": None},
    ]
    columns = "seq column_name old_value new_value"
    assert report(history.column_change_audit, columns, change_log=log) == [
        (3, "city", "a", "a "),
        (3, "latitude", "0.0000000000", "-0.0000000001"),
        (3, "quantity", "-1", None),
    ]


def test_recovers_only_keys_whose_latest_event_is_a_delete(report):
    log = [
        event("c", 1, 1, 10),
        event("d", 1, 7, 20),
        event("d", 2, BIGINT_OVERFLOW_VALUE, 21),
    ]
    log += [event("d", 3, 3, 30, seq=30), event("c", 3, 3, 30, seq=31)]
    columns = "id quantity deleted_ms first_seen_ms"
    actual = report(history.deleted_rows_recovery, columns, change_log=log)
    assert actual == [(1, 7, 20, 10), (2, None, 21, None)]


LATE_EVENTS = [
    event("c", 1, 1, 5 * HOUR_MS),
    event("c", 2, 1, HOUR_MS),
    event("c", 1, 1, 5 * HOUR_MS, seq=1, batch_id=2),
    event("u", 2, 2, 4 * HOUR_MS, batch_id=2),
    event("c", 3, 3, 5 * HOUR_MS, seq=3, batch_id=2),
    event("c", 4, 4, 5 * HOUR_MS + 1, batch_id=2),
]


def test_events_at_or_before_bookmark_count_as_missed_unless_redelivered(report):
    actual = report(
        monitoring.bookmark_missed_events, "id op taken_ts_ms", change_log=LATE_EVENTS
    )
    assert actual == [(2, "u", HOUR_MS), (3, "c", None)]


def test_lookback_window_must_exceed_event_lateness(report):
    columns = "lookback_hours skipped_rows stale_ids"
    actual = report(monitoring.lookback_coverage, columns, change_log=LATE_EVENTS)
    assert actual[:3] == [(0, 3, 2), (1, 1, 1), (3, 0, 0)]


def test_distinguishes_duplicates_and_redeliveries_from_other_changes_with_same_timestamp(
    report,
):
    log = [
        *[event("u", 1, None, 10, seq=4)] * 2,
        event("u", 1, None, 10, seq=9, batch_id=3),
    ]
    log.append(event("u", 1, 0, 10, seq=5))
    columns = "first_seq copies sends first_batch last_batch"
    actual = report(monitoring.duplicate_delivery_report, columns, change_log=log)
    assert actual == [(4, 3, 2, 1, 3)]


@pytest.mark.parametrize(("changed", "unusual"), [(7, False), (8, True)])
def test_hourly_volume_is_anomalous_only_when_score_exceeds_six(
    report, changed, unusual
):
    log = [event("u", 1, 1, 0), event("d", 1, 1, DAY_MS), event("c", 1, 1, 9 * DAY_MS)]
    log += [event("u", key, 1, 2 * DAY_MS + key) for key in [0, *range(changed)]]
    columns = "hour_start changed_ids usual spread score unusual"
    actual = report(monitoring.change_volume_anomalies, columns, change_log=log)
    assert len(actual) == 49 and actual[1][1:] == (0, 0, 0, 0, False)
    assert actual[-1][1:] == (changed, 1, 0, changed - 1, unusual)


def test_replica_drift_identifies_stage_that_dropped_the_change(report):
    source_rows = lines("quantity", (5,), (5,), (5,), (5,))
    replica_rows = lines("quantity", (5,), (1,), (1,), (1,), (1,))
    log = [event("u", 1, 5, 11), event("u", 2, 1, 12)]
    records = [record(0, event("u", 2, 5, 22), topic=SALES_TOPIC)]
    tables = {
        "source_now": source_rows,
        "replica_rows": replica_rows,
        "change_log": log,
    }
    columns = "id cause log_ts_ms topic_ts_ms"
    assert report(
        replica.trace_replica_drift, columns, topic_records=records, **tables
    ) == [
        (1, "not_applied", 11, None),
        (2, "not_landed", 12, 22),
        (3, "not_in_feed", None, None),
        (4, "not_applied", None, None),
    ]


def test_rollup_distinguishes_null_city_from_subtotal_and_counts_distinct_invoices(
    report,
):
    rows = lines(
        "province city quantity invoice_id", ("p", "a", 5, "i"), ("p", None, -2, "i")
    )
    rows += lines("province", (None,))
    columns = "level province city lines total_quantity invoices"
    assert report(dashboards.sales_rollup_by_place, columns, replica_rows=rows) == [
        ("city", None, None, 1, 0, 0),
        ("city", "p", None, 1, -2, 1),
        ("city", "p", "a", 1, 5, 1),
        ("province", None, None, 1, 0, 0),
        ("province", "p", None, 2, 3, 1),
        ("total", None, None, 3, 3, 1),
    ]


def test_cube_bitmask_flags_aggregated_dimensions(report):
    rows = lines("provider m_date", ("a", date(2024, 12, 31)), ("A", date(2024, 1, 1)))
    actual = report(
        dashboards.sales_cube_by_product, "all_mask sale_year lines", replica_rows=rows
    )
    years = [2024, None] * 4
    by_provider = [(mask, years[mask], 1) for mask in range(4) for _ in "aA"]
    assert actual == by_provider + [(mask, years[mask], 2) for mask in range(4, 8)]


def test_monthly_trend_compares_calendar_months_not_adjacent_rows(report):
    sales = [(2024, 1, 0), (2024, 3, 4), (2024, 12, 1), (2025, 1, 2), (2025, 3, 6)]
    rows = lines(
        "m_date quantity", *[(date(y, m, 28), qty) for y, m, qty in sales], (None, 9)
    )
    columns = "sale_month previous_month_quantity previous_year_quantity year_to_date year_ratio"
    assert [
        row[1:]
        for row in report(dashboards.sales_monthly_trend, columns, replica_rows=rows)
    ] == [
        (None, None, 0, None),
        (None, None, 4, None),
        (None, None, 5, None),
        (1, 0, 2, None),
        (None, 4, 8, 1.5),
    ]


def test_moving_total_spans_seven_calendar_days(report):
    sales = [(1, 1, "i"), (7, 10, "j"), (8, 100, "j")]
    rows = lines(
        "m_date quantity invoice_id", *[(date(2025, 1, d), *rest) for d, *rest in sales]
    )
    columns = "running_quantity quantity_7d invoices_7d"
    actual = report(dashboards.sales_daily_moving_total, columns, replica_rows=rows)
    assert actual == [(1, 1, 1), (11, 11, 2), (111, 110, 1)]


def test_map_grid_rounds_down_and_skips_invalid_coordinates(report):
    coordinates = [("-0.0000000001", "0.25"), ("90", "-180"), ("0", "0"), ("90.1", "5")]
    rows = lines("latitude longitude", *[map(Decimal, point) for point in coordinates])
    actual = report(
        dashboards.sales_map_grid, "cell_lat cell_lon lines", replica_rows=rows
    )
    assert actual == [(-1, 1, 1), (360, -720, 1)]


def test_province_change_restates_both_old_and_new_provinces(report):
    def make_province_event(op, key, province, batch_id):
        change = event(op, key, 5, 10 * batch_id + key, batch_id=batch_id)
        return change | {"after": change["after"] | {"PROVINCE": province}}

    log = [
        make_province_event("c", 1, "old", 144),
        make_province_event("c", 2, "same", 144),
        make_province_event("u", 1, None, 145),
    ]
    columns = "province reported_lines current_lines reported_quantity current_quantity"
    actual = report(dashboards.sales_restatement, columns, change_log=log)
    assert actual == [(None, 0, 1, 0, 5), ("old", 1, 0, 5, 0)]
