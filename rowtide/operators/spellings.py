"""Standardize point-of-sale names that differ in case, surrounding spaces or Unicode form."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join
from rowtide.workspace import materialize


def build_spelling_mapping(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each distinct ``spelling`` per ``column_name`` to its ``standard`` spelling.

    The standard is the most frequent variant, with ties broken by ascending code point order.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "spelling").dropna(
        subset="spelling"
    )
    counts = unpivoted.groupBy("column_name", "spelling").count()
    normalized = materialize(
        counts.withColumn("name", _normalize_spelling(F.col("spelling"))), "spellings"
    )
    most_frequent = F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias(
        "standard"
    )
    standards = normalized.groupBy("column_name", "name").agg(most_frequent)
    mapping = lookup_join(normalized, standards, ["column_name", "name"])
    return mapping.select("spelling", "standard", "column_name")


def standardize_spellings(
    df: DataFrame, mapping: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply the spelling mapping and count each row's replacements in ``respelled``.

    Only non-standard spellings are joined, so the lookup is usually small enough to broadcast.
    """
    df = df.withColumn("respelled", F.lit(0))
    replacements = materialize(mapping.filter("spelling != standard"), "respellings")
    for name in columns:
        column_replacements = replacements.filter(F.col("column_name") == name)
        lookup = column_replacements.select(
            F.col("spelling").alias(name), F.col("standard").alias("_standard")
        )
        respelled_count = F.col("respelled") + F.isnotnull("_standard").cast("int")
        updated_columns = {
            name: F.coalesce("_standard", name),
            "respelled": respelled_count,
        }
        df = (
            lookup_join(df, lookup, [name], "left")
            .withColumns(updated_columns)
            .drop("_standard")
        )
    return df


def _normalize_spelling(spelling: Column) -> Column:
    """Trim, NFC-normalize and lowercase a string column.

    Spark cannot normalize Unicode, so this step uses a Python UDF, on distinct values only.
    """

    @F.arrow_udf("string")
    def to_nfc_lowercase(values: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", value).lower() for value in values.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return to_nfc_lowercase(F.trim(spelling))
