"""Tests for table specs, type conversions and change event validation."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rowtide.functions.conversions import BIGINT, PADDED_TEXT
from rowtide.functions.text import digest, is_json_object, quote_name, quote_sql_string
from rowtide.functions.times import cutoff_ms, epoch_ms
from rowtide.operators.envelopes import (
    flatten,
    flatten_with_fallback,
    get_rejected_events,
)
from rowtide.sales import SALES
from rowtide.spec import TableSpec
from tests.support import STOCK, event, frame, collect_quantities


def convert_field_values(spark, field, values):
    events = [
        {"after": {"ID": n, field: value}, "op": "c", "ts_ms": 1}
        for n, value in enumerate(values)
    ]
    flattened_df = flatten(frame(spark, events, SALES.log_schema), SALES).orderBy("id")
    return [row[field.lower()] for row in flattened_df.collect()]


def test_sale_timestamps_convert_to_utc_dates(spark):
    assert convert_field_values(
        spark, "M_DATE", [-1, 0, 86_399_999, 86_400_000, 2**62, None]
    ) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
        None,
    ]


def test_bigint_overflow_converts_to_null(spark):
    values = [2**63 - 1, 2**63, -(2**63), -(2**63) - 1]
    assert convert_field_values(spark, "QUANTITY", values) == [
        2**63 - 1,
        None,
        -(2**63),
        None,
    ]


def test_trim_removes_only_spaces_and_only_from_padded_columns(spark):
    values = [" 1*2  ", "    ", "\t1 "]
    assert convert_field_values(spark, "NCODE_MASKED", values) == ["1*2", "", "\t1"]
    assert convert_field_values(spark, "CITY", values) == values


def test_update_to_null_is_preserved_unless_falling_back_to_before_image(spark):
    update = event("u", 1, None, 5) | {"before": {"ID": 1, "QUANTITY": 8}}
    log_df = frame(spark, [update], STOCK.log_schema)
    assert collect_quantities(flatten(log_df, STOCK)) == [(1, None)]
    assert collect_quantities(flatten_with_fallback(log_df, STOCK)) == [(1, 8)]


def test_events_are_applied_or_dropped_with_first_rejection_reason(spark):
    events = [
        event("c", 1, 1, 1),
        event(None, None, 1, 2),
        event("U", None, 1, 3),
        event("c", 1, 1, 4) | {"op": "d"},
        event("c", None, 1, None, seq=5),
        event("c", 1, 10**19 - 1, None, seq=6),
        event("c", 1, 10**19 - 1, 7),
    ]
    log_df = frame(spark, events, STOCK.log_schema)
    assert sorted(row.seq for row in flatten(log_df, STOCK).collect()) == [1, 7]
    assert sorted(
        get_rejected_events(log_df, STOCK).select("seq", "reason", "dropped").collect()
    ) == [
        (2, "null_op", True),
        (3, "unknown_op", True),
        (4, "no_image", True),
        (5, "null_key", True),
        (6, "null_time", True),
        (7, "overflow", False),
    ]


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    # The invalid values are synthetic and deliberately malformed.
    valid = [b"{}", b' {"a":[1,{"b":null}]}\n', '{"a":"ش"}'.encode()]
    invalid = [
        None,
        b"",
        b"null",
        b"1",
        b"[{}]",
        b"{",
        b'{"a":1,}',
        b"{}{}",
        b"{},{}",
        b"{}]",
    ]
    invalid += [b"{'a':1}", b'{"a":NaN}', b'{"a":"\xff"}', b'{"a":1} x', b'{"a":"']
    values_df = frame(spark, [(value,) for value in valid + invalid], "value binary")
    results = values_df.select(is_json_object(F.col("value").cast("string"))).collect()
    assert [row[0] for row in results] == [True] * len(valid) + [False] * len(invalid)


def test_digest_distinguishes_near_duplicate_rows(spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
    rows = [
        *[
            (a, b, noon)
            for a, b in [("x", None), (None, "x"), ("x", ""), ("", "x"), ("x", "null")]
        ],
        ("x", None, noon + timedelta(microseconds=1)),
    ]
    df = frame(spark, rows * 2, "a string, b string, at timestamp")
    assert df.select(digest(F.struct("*"))).distinct().count() == len(rows)


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    text = "it's a `name` \\n"
    assert spark.sql(
        f"SELECT {quote_sql_string(text)} AS {quote_name(text)}"
    ).first().asDict() == {text: text}


def test_cutoffs_truncate_to_seconds_and_require_time_zone():
    now = datetime(
        2025, 3, 10, 15, 30, 0, 750_000, tzinfo=timezone(timedelta(hours=3.5))
    )
    assert cutoff_ms(now, timedelta(hours=2)) == 1_741_600_800_000
    with pytest.raises(ValueError, match="time zone"):
        epoch_ms(datetime(2025, 3, 10))


def test_table_spec_parses_from_json(spark):
    spec = TableSpec.from_json(
        '{"name": "shops", "key": ["chain", "number"], "buckets": 4,'
        ' "columns": {"chain": "padded_text", "number": "int", "area": "decimal(9,2)"}}'
    )
    assert (spec.key, spec.payload, spec.buckets) == (("chain", "number"), ["area"], 4)
    assert spec.columns["chain"] == PADDED_TEXT
    assert (
        spec.image_schema.simpleString()
        == "struct<CHAIN:string,NUMBER:int,AREA:decimal(9,2)>"
    )


@pytest.mark.parametrize(
    ("key", "columns"), [((), ["id"]), (("code",), ["id"]), (("id",), ["id", "op"])]
)
def test_invalid_table_spec_raises(key, columns):
    with pytest.raises(ValueError):
        TableSpec("shops", key, dict.fromkeys(columns, BIGINT))
