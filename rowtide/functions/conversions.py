"""Column types and conversions across the source, log, replica and view layers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType


@dataclass(frozen=True)
class ColumnType:
    """A column's type in the change log and in the replica, with the conversions between layers.

    Conversions are SQL templates in which ``{0}`` is the value from the previous layer.
    None of them depends on the session time zone or raises on an out-of-range value.
    """

    log: DataType
    replica: DataType
    to_log: str = "{0}"
    to_replica: str = "{0}"
    to_view: str = "{0}"


def passthrough_type(data_type: DataType) -> ColumnType:
    """Return a column type that uses the same data type in every layer."""
    return ColumnType(data_type, data_type)


TEXT = passthrough_type(StringType())
BIGINT = passthrough_type(LongType())

# Fixed-width text, which the source pads with spaces.
PADDED_TEXT = ColumnType(StringType(), StringType(), to_replica="trim({0})")

# Integers of up to 19 digits. Values that overflow bigint become null instead of failing the job.
WIDE_INTEGER = ColumnType(
    DecimalType(19, 0), LongType(), to_replica="try_cast({0} AS BIGINT)"
)

# Degrees, stored as exact decimals in the replica and cast to double for dashboards.
COORDINATE = ColumnType(
    DecimalType(20, 10), DecimalType(20, 10), to_view="CAST({0} AS DOUBLE)"
)

# A timestamp in the source, epoch milliseconds in the log and a UTC date in the replica.
INSTANT_AS_DATE = ColumnType(
    LongType(),
    DateType(),
    to_log="unix_millis({0})",
    to_replica="date_from_unix_date(try_cast(floor({0} / 86400000) AS INT))",
)

_LAYERS = ("log", "replica")
_NAMED_TYPES = {
    "padded_text": PADDED_TEXT,
    "wide_integer": WIDE_INTEGER,
    "coordinate": COORDINATE,
    "instant_as_date": INSTANT_AS_DATE,
}


def parse_column_type(definition: str | Mapping[str, str]) -> ColumnType:
    """Parse a predefined type's lowercase name, a Spark SQL type or a mapping of attributes."""
    if isinstance(definition, str):
        return _NAMED_TYPES.get(definition) or passthrough_type(
            DataType.fromDDL(definition)
        )
    return ColumnType(
        **{
            **definition,
            **{layer: DataType.fromDDL(definition[layer]) for layer in _LAYERS},
        }
    )


def serialize_column_type(column_type: ColumnType) -> str | dict[str, str]:
    """Serialize a column type to the format accepted by ``parse_column_type``."""
    if column_type == passthrough_type(column_type.log):
        return column_type.log.simpleString()
    attributes = {
        **vars(column_type),
        **{layer: getattr(column_type, layer).simpleString() for layer in _LAYERS},
    }
    return next(
        (
            name
            for name, named_type in _NAMED_TYPES.items()
            if named_type == column_type
        ),
        attributes,
    )
