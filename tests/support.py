"""Helpers for building small test inputs and comparing results."""

import json
import os
import time
from datetime import datetime, timezone
from decimal import Decimal
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.functions.conversions import BIGINT, TEXT, WIDE_INTEGER
from rowtide.operators.envelopes import flatten
from rowtide.sources.dataset import SCHEMAS
from rowtide.spec import TableSpec

STOCK = TableSpec(
    name="stock",
    key=("id",),
    columns={"id": BIGINT, "quantity": WIDE_INTEGER, "city": TEXT},
    buckets=2,
    view="FACT_STOCK",
)
TOPIC = "shop.stock"


def event(op, key, quantity, ts_ms, seq=None, batch_id=1):
    """Build a CDC event for ``STOCK``. The sequence number defaults to ``ts_ms``."""
    row_image = {"ID": key, "QUANTITY": quantity, "CITY": None}
    return {
        "before": row_image if op == "d" else None,
        "after": None if op == "d" else row_image,
        "op": op,
        "ts_ms": ts_ms,
        "seq": ts_ms if seq is None else seq,
        "batch_id": batch_id,
    }


def record(offset, value, partition=0, topic=TOPIC, key=None):
    """Build a topic record, serializing ``value`` as JSON if it is a dict."""
    return {
        "topic": topic,
        "partition_no": partition,
        "offset_no": offset,
        "appended_at": datetime.fromtimestamp(1_741_780_800 + offset, timezone.utc),
        "record_key": key,
        "record_value": as_json(value).encode() if isinstance(value, dict) else value,
    }


def as_json(value):
    """Serialize a value to JSON, writing decimals as full-precision numbers."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{as_json(v)}" for k, v in value.items())
            + "}"
        )
    return (
        f"{value:f}"
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def frame(spark, rows, schema):
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_changes(spark, events):
    """Create a DataFrame of flattened changes from ``STOCK`` CDC events."""
    return flatten(frame(spark, events, STOCK.log_schema), STOCK)


def land_file(folder, rows, schema, name=None):
    """Write one Parquet file to ``folder`` with a later modification time than existing files."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / (name or f"part-{file_index}.parquet")
    pq.write_table(_to_arrow_table(rows, schema), path)
    os.utime(path, (time.time() + file_index,) * 2)
    return str(folder)


def write_dataset(folder, files=1, **tables):
    """Write tables in the directory layout that plans expect. Missing columns default to null."""
    for name, rows in tables.items():
        for file_index in range(files):
            land_file(
                folder / f"{name}.parquet", rows[file_index::files], SCHEMAS[name]
            )
    return str(folder)


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def collect_quantities(df):
    """Collect a DataFrame's ``(id, quantity)`` pairs in sorted order."""
    return sorted(map(tuple, df.select("id", "quantity").collect()))


def compute_expected_quantities(events):
    """Replay valid events in order and return the expected ``collect_quantities`` result."""
    quantity_by_id = {}
    for change in sorted(events, key=lambda change: (change["ts_ms"], change["seq"])):
        if change["op"] == "d":
            quantity_by_id.pop(change["before"]["ID"], None)
        else:
            quantity_by_id[change["after"]["ID"]] = change["after"]["QUANTITY"]
    return sorted(quantity_by_id.items())


def rows_of(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def get_reference_sql(plan):
    """Return a plan's reference SQL from its companion ``_sql`` module, or None if undefined."""
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)


def run_sql(data_dir, sql):
    """Run a DuckDB query over a dataset's tables and return the rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql)).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any row order, with a tolerance for floats only."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for column, value in expected_row.items():
            expected_value = (
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            )
            assert (
                actual_row[column] == expected_value
            ), f"{column} differs between {actual_row} and {expected_row}"


def _order(row):
    values = [
        f"{value:.6g}" if isinstance(value, float) else value for value in row.values()
    ]
    return [(value is None, value) for value in values]


def _to_arrow_table(rows, schema):
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
