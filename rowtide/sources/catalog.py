"""Manage the Spark catalog databases, tables and views that expose results to SQL users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from rowtide.functions.text import quote_name, quote_sql_string
from rowtide.sources.files import Location
from rowtide.spec import TableSpec


def qualified_name(database: str, name: str) -> str:
    """Return the quoted, database-qualified name of a table or view."""
    return f"{quote_name(database)}.{quote_name(name)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} {_location_clause(spark, location)}"
    )


def register_parquet(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    layout_clause: str = "",
) -> None:
    """Register Parquet files as an external table, or add missing columns if the table exists.

    ``layout_clause`` is the SQL partitioning or bucketing clause for the files.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_column_list(schema.fields)}) "
            f"USING parquet {layout_clause} {_location_clause(spark, path)}"
        )
        return
    existing_cols = spark.table(table).columns
    if new_fields := [field for field in schema if field.name not in existing_cols]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_column_list(new_fields)})")


def add_partitions(
    spark: SparkSession, table: str, column: str, values: Sequence[int]
) -> None:
    """Register integer-valued partitions in the catalog, up to 1,000 per statement."""
    for start in range(0, len(values), 1000):
        clauses = " ".join(
            f"PARTITION ({column} = {n})" for n in values[start : start + 1000]
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")


def publish_view(
    spark: SparkSession, view: str, query: str, *, replace: bool = True
) -> None:
    """Create a view. An existing view is redefined only if ``replace`` is set.

    ``ALTER VIEW`` is a single catalog update, whereas ``CREATE OR REPLACE`` drops the view first,
    so a concurrent reader could find it missing.
    """
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    elif replace:
        spark.sql(f"ALTER VIEW {view} AS {query}")


def publish_serving_view(
    spark: SparkSession, spec: TableSpec, database: str, *, replace: bool = True
) -> str:
    """Publish the serving view for dashboards and return its qualified name.

    The view exposes the payload columns of ``database.<spec.name>`` with uppercase names. It is
    not materialized and resolves the table on every read, so it reflects later writes.
    """
    if spec.view is None:
        raise ValueError(f"{spec.name} declares no serving view")
    columns = ", ".join(
        f"{spec.columns[name].to_view.format(quote_name(name))} AS {quote_name(name.upper())}"
        for name in spec.payload
    )
    view = qualified_name(database, spec.view)
    query = f"SELECT {columns} FROM {qualified_name(database, spec.name)}"
    publish_view(spark, view, query, replace=replace)
    return view


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {quote_sql_string(Location(spark, path).absolute)}"


def _column_list(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in fields
    )
