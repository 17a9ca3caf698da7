"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a directory of the tables described
in ``rowtide.llm.queries``. All stages but the last return the retained documents with their input
columns. Every stage treats null text as empty, processes long text without truncation, accepts
extra nullable columns with any name, and returns no rows for empty input. Duplicate rows are
treated identically, and ``near_dedup`` keeps one of them.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decontamination import drop_contaminated, split_items
from rowtide.llm.packing import pack_documents
from rowtide.llm.queries import held_out, build_packing_report, read_table
from rowtide.llm.repeats import remove_repeats
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.llm.tasks import durable_checkpoint
from rowtide.llm.toxicity import drop_toxic, fit_toxicity
from rowtide.session import build_session
from rowtide.sources.files import Location
from rowtide.workspace import scratch_folder, unique_name

_INPUTS = ("documents", "labels", "benchmark")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.3, holding out 25% of labels for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out(4))
    return drop_toxic(docs, fit_toxicity(docs, train_labels), threshold=0.3)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    ``n_chars`` is recomputed for modified documents, and those left with no words are dropped.
    """
    removed_col = unique_name("removed")
    deduped = remove_repeats(docs, window=50, count_column=removed_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(removed_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.filter(
        (F.col(removed_col) == 0) | F.col("text").rlike(r"[^ \t-\r]")
    ).drop(removed_col)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position in a 1,024-token sequence."""
    return build_packing_report(pack_documents(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    *_, packed_chunks = run_pipeline(
        spark, sf_dir, scratch_folder(spark, "pipeline")
    ).values()
    return packed_chunks


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Run all stages, checkpoint their results under ``output`` and return them by stage name.

    An interrupted run resumes after its last completed stage. Raises ``ValueError`` if ``output``
    was created from input tables with different paths or sizes.
    """
    _record_or_validate_inputs(spark, sf_dir, output)
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage_fn in STAGES:
        run_stage = partial(stage_fn, spark, docs, sf_dir)
        docs = results[name] = durable_checkpoint(spark, f"{output}/{name}", run_stage)
    return results


def _record_or_validate_inputs(spark: SparkSession, sf_dir: str, output: str) -> None:
    tables = [Location(spark, f"{sf_dir}/{name}.parquet") for name in _INPUTS]
    manifest = "".join(f"{table.absolute}\t{table.size()}\n" for table in tables)
    manifest_file = Location(spark, f"{output}/inputs.tsv")
    if not manifest_file.exists():
        manifest_file.create_text(manifest)
    elif manifest_file.read_text() != manifest:
        raise ValueError(
            f"{output} holds the results of other inputs; see {manifest_file.path}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    for name, df in run_pipeline(spark, args.data, args.output).items():
        print(f"{name}\t{df.count()}")


if __name__ == "__main__":
    main()
