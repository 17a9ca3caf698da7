"""Run one training-data operator over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowtide.llm import queries
from rowtide.session import build_session

_JOBS = (
    queries.archive_round_trip,
    queries.page_main_text,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.benchmark_leaks,
    queries.embedding_neighbours,
    queries.document_token_counts,
    queries.packed_documents,
    queries.packed_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. ``argv`` defaults to ``sys.argv[1:]``."""
    parser = ArgumentParser(prog="python -m rowtide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"rowtide {args.job.__name__}"
    )
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
