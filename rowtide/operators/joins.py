"""A lookup join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table using null-safe equality.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain join next to an
    aggregate or window on the same key shares their partitioning, so it is never split. The
    null-safe comparison partitions by different expressions, which keeps the join splittable.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
