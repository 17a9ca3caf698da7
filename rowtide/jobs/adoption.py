"""Ingest a raw change log from a sink that writes only the event envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.measures import total
from rowtide.operators.latest import latest_per_key
from rowtide.operators.ordered import SlicedWindow, sum_before
from rowtide.operators.strict_merge import get_strict_changes
from rowtide.sources.changelog import append_to_log, read_log
from rowtide.sources.files import Location, stream_parquet
from rowtide.spec import TableSpec
from rowtide.streaming.runner import DRAIN, MicroBatch, run_stream
from rowtide.tables.history import ChangeHistory
from rowtide.tables.replica import Replica
from rowtide.workspace import cached, materialize


class LogAdoption:
    """Assigns sequence numbers to raw events, applies a strict merge and records change history.

    Each ``run`` processes the files added since the previous run as one batch. ``seq`` starts at 1
    and is ordered by batch, file name and row index. ``folder`` contains the sequenced ``log``,
    which all other jobs can read, the ``replica``, and the ``history`` of applied changes. A
    streaming checkpoint tracks the input files, so retrying a failed run processes the same files
    and assigns the same sequence numbers.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, raw_log_path: str, folder: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.bare_path = raw_log_path
        self.folder = folder
        self.log_path = f"{folder}/log"
        self.replica = Replica(spark, spec, f"{folder}/replica")
        self.history = ChangeHistory(spark, spec, f"{folder}/history")
        Location(spark, self.log_path).make_folder()

    def run(self) -> None:
        """Ingest any new files."""
        raw_df = stream_parquet(
            self.spark, self.bare_path, self.spec.envelope_schema, max_files=None
        )
        with_metadata_df = raw_df.select(
            "*", "_metadata.file_path", "_metadata.row_index"
        )
        run_stream(with_metadata_df, self._adopt, f"{self.folder}/checkpoint", DRAIN)

    def _adopt(self, batch: MicroBatch) -> None:
        batch_id = batch.number + 1
        if self._end_of(batch_id).exists():
            return
        last_seq = int(self._end_of(batch_id - 1).read_text()) if batch.number else 0
        row_counts_df = materialize(
            batch.rows.groupBy("file_path").count(), "landed_files"
        )
        file_window = SlicedWindow.fit(row_counts_df, [], ["file_path"])
        file_offsets_df = file_window.annotate(
            row_counts_df, earlier=sum_before(F.col("count"))
        )
        sequenced_df = batch.rows.join(file_offsets_df, "file_path").select(
            *self.spec.envelope_schema.names,
            (last_seq + F.col("earlier") + F.col("row_index") + 1).alias("seq"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

        batch_path = f"{self.log_path}/batch-{batch_id:010}"
        if Location(self.spark, batch_path).exists():
            sequenced_df = sequenced_df.join(
                read_log(self.spark, batch_path, self.spec), "seq", "left_anti"
            )
        append_to_log(sequenced_df, batch_path)
        # Which changes apply depends on the replica's prior state, so record them first and only once.
        if batch_id not in self.history.batches():
            self._record_effects(
                get_strict_changes(
                    read_log(self.spark, batch_path, self.spec), self.spec
                )
            )
        self.replica.apply(self.history.change_set(batch_id))
        self._end_of(batch_id).create_text(
            str(last_seq + row_counts_df.agg(total("count")).first()[0])
        )

    def _record_effects(self, changes_df: DataFrame) -> None:
        key_cols = list(self.spec.key)
        with cached(latest_per_key(changes_df, key_cols)) as latest_df:
            existing_df = self.replica.rows_of(latest_df).select(
                *key_cols, F.lit(True).alias("_stored")
            )
            is_applicable = (F.col("op") == "c") == F.isnull("_stored")
            self.history.record(
                latest_df.join(existing_df, key_cols, "left")
                .filter(is_applicable)
                .drop("_stored")
            )

    def _end_of(self, batch_id: int) -> Location:
        """Return the marker file that stores a completed batch's last ``seq``."""
        return Location(self.spark, f"{self.folder}/adopted/{batch_id:010}")
