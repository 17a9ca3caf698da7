"""Scratch space for intermediate results, on storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import adjusted
from rowtide.sources.files import Location, write_and_read

# Session config key for a parent directory whose scratch directories are never cleaned up.
KEEP_FOLDER = "spark.rowtide.keepFolder"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a scratch directory or database name that is unique across runs."""
    return f"rowtide_{label}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the shared directory, deleted when the application exits.

    If the session sets ``KEEP_FOLDER``, the directory is created there instead and is retained.
    """
    retained_root = spark.conf.get(KEEP_FOLDER, None)
    scratch_dir = Location(
        spark, f"{retained_root or shared_folder(spark)}/{unique_name(label)}"
    )
    if retained_root:
        scratch_dir.make_folder()
    else:
        scratch_dir.make_temporary_folder()
    return scratch_dir.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the result only if it is actually small.
    """
    return write_and_read(rows, f"{scratch_folder(rows.sparkSession, label)}/rows")


def save_output(rows: DataFrame, output_dir: str | None, label: str) -> DataFrame:
    """Write a job's result to a new ``output_dir`` (scratch space if unset) and read it back."""
    return write_and_read(rows, output_dir) if output_dir else materialize(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Partitions lost with an executor are recomputed.

    By default Spark caches one partition per shuffle partition regardless of row count, so a
    small micro-batch would be written as thousands of files. This lets Spark coalesce them.
    """
    coalesce_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True}
    with adjusted(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
