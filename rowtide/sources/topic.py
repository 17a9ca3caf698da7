"""Read, decode and encode Kafka records whose values are JSON change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from rowtide.functions.text import is_json_object
from rowtide.operators.envelopes import image_value
from rowtide.sources.files import Location
from rowtide.spec import TableSpec

# Columns that uniquely identify a record. Rows that match on all of them are duplicates.
RECORD_ID_COLUMNS = ("topic", "partition_no", "offset_no")

# Columns that order a key's changes when they are read directly from a topic.
TOPIC_ORDER = ("ts_ms", "partition_no", "offset_no")

RECORD_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("partition_no", LongType())
    .add("offset_no", LongType())
    .add("appended_at", TimestampType())
    .add("record_key", BinaryType())
    .add("record_value", BinaryType())
)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source, batch or streaming, to ``RECORD_SCHEMA``."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def read_broker(
    reader: DataFrameReader | DataStreamReader,
    servers: str,
    topic: str,
    **options: str | int,
) -> DataFrame:
    """Read a Kafka topic, by default from the earliest offsets. Needs Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **options,
    }
    return from_kafka(reader.load(format="kafka", subscribe=topic, **options))


def printable_key() -> Column:
    """Return the record key as ``key_text``, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("record_key").cast("string")).alias("key_text")


def value_text() -> Column:
    """Return the record value cast to a string."""
    return F.col("record_value").cast("string")


def is_decodable() -> Column:
    """Return whether the record value is a complete JSON object."""
    return is_json_object(value_text())


def value_fields(schema: StructType | str) -> Column:
    """Parse the record's JSON value into one column per field."""
    return _expand_struct_once(F.from_json(value_text(), schema))


def decode(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Add the fields of each record's JSON value as columns, dropping undecodable records."""
    return records.filter(is_decodable()).select("*", value_fields(schema))


def parse_topic_events(records: DataFrame, topic: str, spec: TableSpec) -> DataFrame:
    """Return one topic's change events with their partition and offset, without validation."""
    events = decode(records.filter(F.col("topic") == topic), spec.envelope_schema)
    return events.select("partition_no", "offset_no", *spec.envelope_schema.names)


def inspect_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every record with its ``status``, its decoded ``key`` and, if it is ok, its ``event``.

    The status is ``tombstone`` for a null value, ``ok`` for a JSON object and ``corrupt`` otherwise.
    """
    status = (
        F.when(F.col("record_value").isNull(), "tombstone")
        .when(is_decodable(), "ok")
        .otherwise("corrupt")
    )
    is_ok = F.col("status") == "ok"
    key_text = F.col("record_key").cast("string")
    key = F.from_json(key_text, spec.narrowed().image_schema)
    decoded = F.struct(
        F.when(is_json_object(key_text), key).alias("key"),
        F.when(is_ok, F.from_json(value_text(), spec.envelope_schema)).alias("event"),
    )
    value_size = F.octet_length("record_value").cast("long").alias("value_bytes")
    with_status = records.select(
        "*", _expand_struct_once(F.struct(status.alias("status")))
    )
    return with_status.select(
        *RECORD_ID_COLUMNS,
        "appended_at",
        value_size,
        "status",
        _expand_struct_once(decoded),
    )


def encode(
    events: DataFrame,
    spec: TableSpec,
    topic: str,
    num_partitions: int,
    start_offset: int = 0,
) -> DataFrame:
    """Serialize events, at most one per key, as keyed records with a tombstone after each delete.

    Records are hash-partitioned by key. Offsets start at or above ``start_offset`` and have gaps,
    as in a compacted topic, so that they can be assigned without a shuffle.
    """
    key = F.to_json(
        F.struct(*[image_value(name).alias(name.upper()) for name in spec.key])
    )
    value = F.to_json(
        F.struct(*spec.envelope_schema.names), {"ignoreNullFields": "false"}
    )
    with_offsets = events.select(
        (F.monotonically_increasing_id() * 2 + start_offset).alias("offset_no"),
        F.timestamp_millis("ts_ms").alias("appended_at"),
        key.cast("binary").alias("record_key"),
        value.cast("binary").alias("value"),
        "op",
    )
    values = F.when(F.col("op") == "d", F.array("value", F.lit(None))).otherwise(
        F.array("value")
    )
    return with_offsets.select(
        "*", F.posexplode(values).alias("step", "record_value")
    ).select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("record_key"), F.lit(num_partitions)).alias("partition_no"),
        (F.col("offset_no") + F.col("step")).alias("offset_no"),
        "appended_at",
        "record_key",
        "record_value",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read topic records from a Parquet directory."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def publish(
    events: DataFrame, spec: TableSpec, topic: str, path: str, num_partitions: int = 4
) -> None:
    """Append events, at most one per key, to a directory of records, after its highest offset."""
    spark = events.sparkSession
    start_offset = 0
    if Location(spark, path).exists():
        start_offset = (
            read_records(spark, path).agg(F.max("offset_no") + 1).first()[0] or 0
        )
    encode(events, spec, topic, num_partitions, start_offset).write.mode(
        "append"
    ).parquet(path)


def _expand_struct_once(struct: Column) -> Column:
    """Expand a struct into one column per field, evaluating it only once.

    Using a generator prevents Spark from inlining the expression into downstream filters and
    projections, which would parse the JSON again for each referenced field.
    """
    return F.inline(F.array(struct))
