"""Replicate database tables from CDC events and inspect the replicas."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.analytics.categories import predict_categories
from rowtide.analytics.estimates import estimate_changed_keys_between
from rowtide.functions.times import epoch_ms
from rowtide.jobs import maintenance
from rowtide.jobs.adoption import LogAdoption
from rowtide.jobs.capture import (
    append_dump_changes,
    append_rollback_events,
    write_initial_snapshot,
)
from rowtide.jobs.sync import BatchSync, sync_once
from rowtide.operators.capture import cast_to_replica_types
from rowtide.operators.compaction import compact_log
from rowtide.operators.envelopes import flatten
from rowtide.operators.latest import get_current_rows
from rowtide.operators.reconcile import differences
from rowtide.plans.index import all_plans
from rowtide.sales import SALES, SALES_TOPIC
from rowtide.session import build_session
from rowtide.sources.changelog import read_log, write_hourly_log
from rowtide.sources.database import DatabaseTable
from rowtide.sources.files import Location, stream_parquet
from rowtide.sources.topic import RECORD_SCHEMA, read_broker, read_records
from rowtide.spec import TableSpec
from rowtide.streaming.evolution import EvolvingReplication
from rowtide.streaming.landing import EVERY_MINUTE, RECORDS_PER_FILE, TopicLanding
from rowtide.streaming.replicate import replicate
from rowtide.streaming.runner import CONTINUOUS, Pace
from rowtide.streaming.strict import StrictReplication
from rowtide.tables.bookmarks import Bookmarks
from rowtide.tables.replica import Replica
from rowtide.workspace import KEEP_FOLDER, materialize

Command = Callable[[SparkSession, TableSpec, Namespace], None]

_KAFKA_SCHEME = "kafka://"

_LOCATION_HELP = {
    "source": "a Parquet dump of the source table, or a .json file that describes a database table",
    "earlier": "the Parquet dump taken before that one",
    "records": "a folder of topic records, or kafka://host:port",
    "log": "the folder of the change log",
    "state": "a folder for offsets and undecodable records",
    "table": "the folder of the replica",
    "bookmarks": "the folder of the bookmark table",
    "checkpoint": "the folder of the stream's checkpoint",
    "corrections": "a new folder for the changes that the repair makes",
    "into": "the folder to write to",
    "lines": "a Parquet folder of sale lines",
    "model": "the folder in which the plan predict_product_category saved its model",
    "sketches": "the folder in which the plan approx_rolling_changed_keys saved its sketches",
    "data": "a dataset folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. ``argv`` defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"rowtide {args.name}")
    spec = (
        TableSpec.from_json(Location(spark, args.spec).read_text())
        if args.spec
        else SALES
    )
    args.command(spark, spec, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowtide", description=__doc__)
    parser.add_argument(
        "--spec", help="a JSON file that describes the table (default: sales)"
    )
    parser.add_argument(
        "--database", default="cdc", help="where views go (default: cdc)"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")

    def add_command(name: str, command: Command, *locations: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    for subparser in (
        add_command("snapshot", _snapshot, "source", "log"),
        add_command("capture", _capture, "source", "earlier", "log"),
        add_command("repair", _repair, "source", "table", "corrections"),
    ):
        subparser.add_argument(
            "--at", type=_parse_timestamp, required=True, help="when the dump was taken"
        )

    subparser = _add_trigger_options(
        add_command("land", _land, "records", "log", "state", "checkpoint"),
        EVERY_MINUTE,
    )
    subparser.add_argument("--topic", default=SALES_TOPIC)
    subparser.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)

    subparser = _add_trigger_options(
        add_command("replicate", _replicate, "log", "table", "checkpoint"), CONTINUOUS
    )
    subparser.add_argument(
        "--strict", action="store_true", help="only inserts create rows"
    )

    subparser = add_command(
        "follow-topic", _follow_topic, "records", "table", "checkpoint"
    )
    _add_trigger_options(subparser, CONTINUOUS).add_argument(
        "--topic", default=SALES_TOPIC
    )

    subparser = add_command("sync", _sync, "log", "table", "bookmarks")
    subparser.add_argument("--lookback-hours", type=float, default=0)

    add_command("backfill", _backfill, "log", "table", "bookmarks")
    add_command("rebuild", _rebuild, "log", "records", "table").add_argument(
        "--topic", default=SALES_TOPIC
    )
    _add_output_options(add_command("reconcile", _reconcile, "source", "table"))

    subparser = add_command("compact", _compact, "table")
    subparser.add_argument(
        "--forget-deletes-before", type=_parse_timestamp, metavar="MOMENT"
    )
    subparser.add_argument("--buckets", type=int, help="a multiple of the table's own")

    subparser = add_command("rewrite-log", _rewrite_log, "log", "into")
    subparser.add_argument("--fold-before", type=_parse_timestamp, metavar="MOMENT")

    add_command("adopt", _adopt, "log", "into")
    add_command("rollback", _rollback, "log").add_argument(
        "--to-batch", type=int, required=True
    )
    add_command("publish", _publish, "table")
    _add_output_options(add_command("commits", _commits, "table"))
    time_travel_group = _add_output_options(
        add_command("show", _show, "table")
    ).add_mutually_exclusive_group()
    time_travel_group.add_argument(
        "--version", type=int, help="read the commit of this batch"
    )
    time_travel_group.add_argument(
        "--commit", dest="version", help="read the commit with this hash"
    )
    time_travel_group.add_argument(
        "--at", type=_parse_timestamp, help="read the version served at this moment"
    )

    subparser = _add_output_options(add_command("as-of", _as_of, "log"))
    subparser.add_argument(
        "--before", type=_parse_timestamp, required=True, metavar="MOMENT"
    )

    _add_output_options(add_command("categorize", _categorize, "lines", "model"))
    subparser = add_command("changed-keys", _changed_keys, "sketches")
    subparser.add_argument(
        "--first", type=date.fromisoformat, required=True, metavar="DAY"
    )
    subparser.add_argument(
        "--last", type=date.fromisoformat, required=True, metavar="DAY"
    )

    subparser = _add_output_options(add_command("plan", _plan, "data"))
    subparser.add_argument(
        "plan", choices=all_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "--save", help="a new folder for the table or model that the plan makes"
    )
    subparser.add_argument("--keep", help="leave its scratch tables in this folder")
    return parser


def _snapshot(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Initialize a change log with one snapshot event per row of a dump."""
    write_initial_snapshot(
        _read_source(spark, args.source), spec, epoch_ms(args.at), args.log
    )


def _capture(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Append the changes between two dumps to a change log."""
    old_df = spark.read.parquet(args.earlier)
    new_df = _read_source(spark, args.source)
    append_dump_changes(old_df, new_df, spec, epoch_ms(args.at), args.log)


def _land(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Stream topic records into a change log, writing each record exactly once."""
    landing = TopicLanding(
        spark, spec, args.topic, args.log, args.state, args.records_per_file
    )
    landing.start(
        _read_record_stream(spark, args), args.checkpoint, _get_trigger_config(args)
    ).awaitTermination()


def _replicate(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Stream a change log into a replica and keep its serving view up to date."""
    if args.strict:
        job = StrictReplication(
            spark, spec, args.log, args.table, database=args.database
        )
        query = job.start(args.checkpoint, _get_trigger_config(args))
    else:
        paths = args.log, args.table, args.checkpoint
        query = replicate(
            spark, spec, *paths, database=args.database, pace=_get_trigger_config(args)
        )
    query.awaitTermination()


def _follow_topic(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Stream a topic directly into a replica, adding columns as the source schema evolves."""
    job = EvolvingReplication(
        spark, spec, args.topic, args.table, database=args.database
    )
    job.start(
        _read_record_stream(spark, args), args.checkpoint, _get_trigger_config(args)
    ).awaitTermination()


def _sync(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Run one incremental sync of the changes after the bookmark. Intended for scheduled runs."""
    lookback = timedelta(hours=args.lookback_hours)
    paths = args.log, args.table, args.bookmarks
    sync_once(spark, spec, *paths, database=args.database, lookback=lookback)


def _backfill(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Backfill late-arriving changes that the bookmark skipped."""
    replica = _open_existing_replica(spark, args.table, args.database)
    job = BatchSync(replica, Bookmarks(spark, args.bookmarks))
    job.backfill(flatten(read_log(spark, args.log, spec), spec))


def _rebuild(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Rebuild a replica by replaying its full change log and topic."""
    replica = Replica(spark, spec, args.table, database=args.database)
    log_df = read_log(spark, args.log, spec)
    if args.records.startswith(_KAFKA_SCHEME):
        records_df = read_broker(
            spark.read, args.records.removeprefix(_KAFKA_SCHEME), args.topic
        )
    else:
        records_df = read_records(spark, args.records)
    maintenance.rebuild_from_log_and_topic(replica, log_df, records_df, args.topic)


def _reconcile(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """List the keys whose rows differ between a replica and a dump."""
    source_df = cast_to_replica_types(_read_source(spark, args.source), spec)
    _write_or_show(
        differences(source_df, _open_existing_replica(spark, args.table).rows(), spec),
        args,
    )


def _repair(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Repair a replica by rewriting the rows that differ from a dump."""
    replica = _open_existing_replica(spark, args.table, args.database)
    source_df = _read_source(spark, args.source)
    if _is_database(args.source):
        # A repair reads its source several times, and a live table could change between reads.
        source_df = materialize(source_df, "dump")
    maintenance.repair(
        replica, source_df, args.corrections, dumped_ms=epoch_ms(args.at)
    )


def _compact(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Compact a replica's changes into a new base, optionally purging old tombstones."""
    tombstone_cutoff = args.forget_deletes_before
    replica = _open_existing_replica(spark, args.table, args.database)
    replica.compact(
        epoch_ms(tombstone_cutoff) if tombstone_cutoff else None, buckets=args.buckets
    )


def _rewrite_log(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Copy a log into large files partitioned by hour, optionally dropping old superseded events."""
    log_df = read_log(spark, args.log, spec)
    if args.fold_before:
        log_df = compact_log(log_df, spec, epoch_ms(args.fold_before))
    write_hourly_log(log_df, args.into)


def _adopt(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Assign sequence numbers to a raw log's new events and apply them with a strict merge."""
    LogAdoption(spark, spec, args.log, args.into).run()


def _rollback(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Append compensating events that restore a table to its state after a given log batch."""
    append_rollback_events(
        read_log(spark, args.log, spec), spec, args.to_batch, args.log
    )


def _publish(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Republish an existing replica's views without reading the log or copying data."""
    print(maintenance.publish(spark, args.table, args.database))


def _commits(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """List a replica's commits, newest first."""
    _write_or_show(
        _open_existing_replica(spark, args.table).commits().orderBy(F.desc("batch_id")),
        args,
    )


def _show(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Read a replica's current state, or time travel to a version or timestamp."""
    replica = _open_existing_replica(spark, args.table)
    df = replica.rows_at(args.at) if args.at else replica.rows(args.version)
    _write_or_show(df.select(*replica.spec.columns, "last_updated"), args)


def _as_of(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Reconstruct the source table from a change log as of just before a timestamp."""
    log_df = read_log(spark, args.log, spec, end_ms=epoch_ms(args.before))
    df = get_current_rows(flatten(log_df, spec), spec.key)
    _write_or_show(df.select(*spec.columns).orderBy(*spec.key), args)


def _categorize(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Predict a category for each distinct product name in the sale lines using a saved model."""
    names_df = spark.read.parquet(args.lines).select("gd_name").dropna().distinct()
    _write_or_show(predict_categories(names_df, spark.read.parquet(args.model)), args)


def _changed_keys(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Estimate how many keys changed in a date range using saved daily sketches."""
    print(
        estimate_changed_keys_between(
            spark.read.parquet(args.sketches), args.first, args.last
        )
    )


def _plan(spark: SparkSession, spec: TableSpec, args: Namespace) -> None:
    """Run a predefined job or report on a sales dataset."""
    if spec != SALES:
        raise SystemExit("plans work on the sale table only; leave out --spec")
    spark.conf.set(KEEP_FOLDER, args.keep or "")
    plan = all_plans()[args.plan]
    plan_kwargs = {"output": args.save} if args.save else {}
    if args.save and "output" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{args.plan} makes nothing to save; use --output for its rows"
        )
    _write_or_show(plan(spark, args.data, **plan_kwargs), args)


def _add_trigger_options(parser: ArgumentParser, default: Pace) -> ArgumentParser:
    parser.set_defaults(usual_interval=default.interval)
    parser.add_argument(
        "--interval", help=f"default: {default.interval}, or none with --drain"
    )
    parser.add_argument(
        "--max-files", type=int, default=default.max_files, help="per trigger"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once the backlog is done"
    )
    return parser


def _get_trigger_config(args: Namespace) -> Pace:
    interval = args.interval or (None if args.drain else args.usual_interval)
    return Pace(interval, args.max_files, args.drain)


def _add_output_options(parser: ArgumentParser) -> ArgumentParser:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--rows", type=int, default=10, help="print this many rows (default: 10)"
    )
    output_group.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    return parser


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.records.startswith(_KAFKA_SCHEME):
        return stream_parquet(spark, args.records, RECORD_SCHEMA, args.max_files)
    servers = args.records.removeprefix(_KAFKA_SCHEME)
    max_offsets = args.max_files * RECORDS_PER_FILE
    return read_broker(
        spark.readStream, servers, args.topic, maxOffsetsPerTrigger=max_offsets
    )


def _is_database(source: str) -> bool:
    return source.endswith(".json")


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet dump or a database table described by a JSON config file.

    The config file keeps the password off the command line.
    """
    if not _is_database(source):
        return spark.read.parquet(source)
    db_config = json.loads(Location(spark, source).read_text())
    num_ranges = db_config.pop("ranges", 16)
    return DatabaseTable(spark, **db_config).read(num_ranges)


def _open_existing_replica(
    spark: SparkSession, path: str, database: str | None = None
) -> Replica:
    """Open an existing replica or exit, so a mistyped path does not create a new one."""
    try:
        return Replica.open(spark, path, database=database)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise ArgumentTypeError(f"{text} needs a time zone, as in 2025-03-07T00:00Z")
    return timestamp
