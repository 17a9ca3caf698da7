"""Erase personal identifiers that are no longer in the source, without dropping events or rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join
from rowtide.sources.files import write_and_read
from rowtide.workspace import materialize

IMAGES = ("before", "after")


class ErasureError(RuntimeError):
    """Raised when a rewritten copy still contains an identifier that should have been erased."""


def erase_deleted_identifiers(
    source_df: DataFrame,
    log_df: DataFrame,
    replica_df: DataFrame,
    columns: Sequence[str],
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Write copies of a log and a replica with deleted identifiers set to null.

    An identifier is a trimmed value from one of ``columns``. It counts as deleted if no source row
    has it in that column. The copies are written to ``<folder>/log`` and ``<folder>/replica``, then
    read back, verified and returned. Each row lists its erased field paths in ``erased_from``.
    Deleting the originals is the data owner's responsibility.
    """
    replica_fields = {name: name for name in columns}
    log_fields = {
        f"{image}.{name.upper()}": name for image in IMAGES for name in columns
    }
    active_ids_df = materialize(
        source_df.select(_codes(replica_fields)).drop("place").distinct(), "held_codes"
    )
    return (
        _rewrite_and_verify(log_df, log_fields, active_ids_df, f"{folder}/log"),
        _rewrite_and_verify(
            replica_df, replica_fields, active_ids_df, f"{folder}/replica"
        ),
    )


def _rewrite_and_verify(
    df: DataFrame, field_map: Mapping[str, str], active_ids_df: DataFrame, path: str
) -> DataFrame:
    # Check distinct identifier combinations first, so the wide rows are joined once, not per field.
    keyed_df = df.drop("erased_from").withColumn("_values", F.array(*field_map))
    deleted_ids_df = _gone(keyed_df, field_map, active_ids_df)
    erasures_df = deleted_ids_df.groupBy("_values").agg(
        F.collect_set("place").alias("_gone")
    )
    redacted_df = lookup_join(
        keyed_df, materialize(erasures_df, "gone_codes"), ["_values"], "left"
    )
    redacted_df = redacted_df.withColumn(
        "erased_from", F.sort_array(F.coalesce("_gone", F.array()))
    )
    for field_path in field_map:
        value = F.when(~F.array_contains("erased_from", field_path), F.col(field_path))
        column, _, field = field_path.partition(".")
        redacted_df = redacted_df.withColumn(
            column, F.col(column).withField(field, value) if field else value
        )

    written_df = write_and_read(redacted_df.drop("_values", "_gone"), path)
    if not _gone(written_df, field_map, active_ids_df).isEmpty():
        raise ErasureError(f"{path} still holds a code that the source does not")
    return written_df


def _gone(
    df: DataFrame, field_map: Mapping[str, str], active_ids_df: DataFrame
) -> DataFrame:
    ids_df = df.select(F.array(*field_map).alias("_values"), _codes(field_map)).filter(
        "code != ''"
    )
    return lookup_join(
        ids_df.distinct(), active_ids_df, ["column", "code"], "left_anti"
    )


def _codes(field_map: Mapping[str, str]) -> Column:
    """Unpivot fields into rows of path (``place``), source ``column`` and identifier (``code``)."""
    structs = [
        F.struct(
            F.lit(field_path).alias("place"),
            F.lit(name).alias("column"),
            F.trim(field_path).alias("code"),
        )
        for field_path, name in field_map.items()
    ]
    return F.inline(F.array(*structs))
