"""A star schema loaded incrementally from a change log, with stable dimension surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.conversions import BIGINT
from rowtide.functions.measures import high_water, unique_row_id
from rowtide.operators.joins import lookup_join
from rowtide.spec import TableSpec
from rowtide.tables.partitioned import ByBatch
from rowtide.tables.replica import Replica
from rowtide.workspace import materialize


class DataMart:
    """A fact table of ``measures``, with a table of distinct attribute values for each dimension.

    Each dimension member has a surrogate key, ``<dimension>_key``, referenced by the facts, and a
    load ID, ``<dimension>_load``. Dimensions are append-only and are written before the facts that
    reference them, so a load can safely be retried or repeated.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        measures: Sequence[str],
        dimensions: Mapping[str, Sequence[str]],
    ) -> None:
        self.spec = spec
        self.dimensions = dimensions
        self._members = {name: ByBatch(spark, f"{path}/{name}") for name in dimensions}
        foreign_keys = {f"{name}_key": BIGINT for name in dimensions}
        self.facts = Replica(
            spark, spec.narrowed(*measures).widened(foreign_keys), f"{path}/facts"
        )

    def load(self, changes_df: DataFrame, load_id: int) -> None:
        """Apply flattened changes to the dimensions and facts, ignoring stale changes."""
        dimension_cols = [
            column for columns in self.dimensions.values() for column in columns
        ]
        unused_cols = set(self.spec.columns) - {
            *self.facts.spec.columns,
            *dimension_cols,
        }
        with self.facts.newer_changes(changes_df.drop(*unused_cols)) as newer_df:
            facts_df = change_set_df = materialize(newer_df, "mart_changes")
        if change_set_df.isEmpty():
            return
        for name, columns in self.dimensions.items():
            self._add_members(name, change_set_df.filter("op != 'd'"), load_id)
            facts_df = lookup_join(facts_df, self.dimension(name), columns, "left")
        self.facts.apply(facts_df)

    def dimension(self, name: str) -> DataFrame:
        """Return all members of a dimension."""
        schema = StructType().add(f"{name}_key", "long").add(f"{name}_load", "integer")
        schema = StructType(
            [*schema, *[self.spec.row_schema[c] for c in self.dimensions[name]]]
        )
        return self._members[name].read(schema, self._members[name].complete())

    def joined(self) -> DataFrame:
        """Return the current fact rows joined to all dimensions."""
        foreign_keys = [f"{name}_key" for name in self.dimensions]
        df = self.facts.rows()
        columns = [
            column for column in self.facts.spec.columns if column not in foreign_keys
        ]
        for name, join_key in zip(self.dimensions, foreign_keys):
            dimension_df = self.dimension(name)
            df = lookup_join(df, dimension_df, [join_key])
            columns = columns + dimension_df.columns
        return df.select(*columns)

    def _add_members(self, name: str, df: DataFrame, load_id: int) -> None:
        columns = self.dimensions[name]
        existing_df = self.dimension(name)
        max_key = existing_df.agg(high_water(f"{name}_key")).first()[0]
        new_members_df = lookup_join(
            df.select(*columns).distinct(), existing_df, columns, "left_anti"
        )
        id_cols = {
            f"{name}_key": max_key + 1 + unique_row_id(),
            f"{name}_load": F.lit(load_id),
        }
        self._members[name].append(new_members_df.withColumns(id_cols))
