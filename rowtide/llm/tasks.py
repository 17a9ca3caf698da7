"""Helpers for running this package's vectorized code in Spark tasks on bounded-size batches."""

from __future__ import annotations

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise, starmap
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from rowtide.llm.arrays import lengths_to_offsets
from rowtide.session import adjusted
from rowtide.sources.files import Location
from rowtide.tables.partitioned import MARK_SUCCESS, ByBatch
from rowtide.workspace import scratch_folder

# Task output: maps each column name to an array, a list or a scalar repeated for every row.
Columns = Mapping[str, Any]

# Bytes of text a task processes at once. Intermediate arrays use about 20x as much memory.
SLICE_BYTES = 4 << 20

# Spark defaults to 64 MB per Arrow batch, and several copies of a batch are held off-heap.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", 2 * SLICE_BYTES
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
# Rows can be megabytes wide, so Parquet has to check the size of its buffers from the first row.
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHIPPED = WeakSet()


def sanitize_text(column: str | Column) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings, as tasks expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to prune unused columns and avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back.

    Downstream steps can then tolerate executor loss, and a job only needs enough local disk for
    its largest step rather than for all steps combined.
    """
    return _write_and_reload(df, f"{scratch_folder(df.sparkSession, name)}/rows")


def durable_checkpoint(
    spark: SparkSession, folder: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``checkpoint``, but use a persistent folder and reuse an earlier run's completed output.

    Each attempt writes to its own partition, so failed attempts are never read or overwritten.
    """
    attempts = ByBatch(spark, folder, "attempt")
    if completed := attempts.complete():
        return spark.read.parquet(attempts.folder(completed[-1]))
    return _write_and_reload(build_df(), attempts.folder(attempts.unused(0)))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing rows of ``schema``."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(out, arrow_schema) for out in func(batches))
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch, producing rows of ``schema``."""
    return map_partitions(
        df, lambda batches: (out for b in batches for out in func(b)), schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but on slices of whole rows with about ``slice_bytes`` of ``text``."""

    def apply_to_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        for batch_slice in _text_slices(batch["text"], slice_bytes):
            yield from func(batch[batch_slice])

    return map_batches(df, apply_to_slices, schema)


def repartition_round_robin(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Assign large groups to partitions round-robin by their zero-based integer ``key``.

    With so few groups per task, hash partitioning would cause significant skew.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        min(max(num_groups, shuffle_partitions), 8 * shuffle_partitions), F.col(key)
    )


def map_groups(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each numbered, bounded-size group, producing rows of ``schema``."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def apply(group: pa.Table) -> pa.Table:
        _release_memory()
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return (
        repartition_round_robin(df, key, num_groups)
        .groupBy(key)
        .applyInArrow(apply, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bounded-size cogroup on ``keys``, producing rows of ``schema``."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)
    # Re-alias the columns to avoid ambiguous references when both sides share lineage.
    right = right.select([F.col(name).alias(name) for name in right.columns])
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda a, b: pa.table(_to_record_batch(func(a, b), arrow_schema)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Any],
    return_type: str,
    slice_bytes: int = SLICE_BYTES // 2,
) -> Callable[[str | Column], Column]:
    """Build a UDF that maps slices of texts to one value per text. Nulls are treated as empty."""
    _configure_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        _release_memory()
        results = [
            pa.array(func(texts[batch_slice]), arrow_type)
            for batch_slice in _text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    udf = F.arrow_udf(apply, return_type)
    return lambda column: udf(sanitize_text(column))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with adjusted(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_STAGE_OPTIONS, **MARK_SUCCESS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return slices of similar byte size, so a batch just over ``limit`` has no tiny remainder."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], max(1, round(offsets[-1] / limit)) + 1)
    return starmap(
        slice, pairwise(np.unique(np.searchsorted(offsets, split_points)).tolist())
    )


def _release_memory() -> None:
    """Release freed memory to the OS. A reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = next(
        (len(value) for value in columns.values() if hasattr(value, "__len__")), 1
    )
    arrays = []
    for field in schema:
        value = columns.get(field.name)
        if isinstance(value, pa.ChunkedArray):
            value = value.combine_chunks()
        if hasattr(value, "__len__"):
            arrays.append(pa.array(value, field.type))
        else:
            arrays.append(pa.repeat(pa.scalar(value, field.type), num_rows))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _configure_session(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _configure_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship the package to executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, so they do not need it installed."""
    sc = spark.sparkContext
    if sc in _SHIPPED:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files("rowtide"), "rowtide")
    folder = scratch_folder(spark, "code")
    zip_location = Location(spark, f"{folder}/{folder.rpartition('/')[2]}.zip")
    zip_location.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_location.absolute)
    _SHIPPED.add(sc)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
