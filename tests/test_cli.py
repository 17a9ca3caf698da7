"""End-to-end tests for the command-line interface."""

import json
from datetime import datetime, timezone

import pytest

from rowtide.cli import main
from rowtide.functions.times import HOUR_MS
from rowtide.sources.topic import RECORD_SCHEMA
from rowtide.workspace import unique_name
from tests.support import (
    STOCK,
    TOPIC,
    event,
    frame,
    land_file,
    collect_quantities,
    record,
)

SPEC = {
    "name": "stock",
    "key": ["id"],
    "columns": {"id": "bigint", "quantity": "wide_integer", "city": "string"},
    "buckets": 2,
    "view": "FACT_STOCK",
}


@pytest.fixture
def database():
    return unique_name("test")


@pytest.fixture
def run(spark, tmp_path, database):
    """Run a CLI command on the stock table. ``@name`` expands to a path under ``tmp_path``."""
    (tmp_path / "spec.json").write_text(json.dumps(SPEC))

    def run_command(line):
        args = f"--spec @spec.json --database {database} {line}".split()
        main([arg.replace("@", f"{tmp_path}/") for arg in args])

    return run_command


def test_synced_dumps_support_time_travel(spark, tmp_path, run, database, capsys):
    land_file(tmp_path / "monday", [(1, 1, "a"), (2, 2, "b")], STOCK.row_schema)
    land_file(tmp_path / "friday", [(2, 20, "b"), (3, 3, "c")], STOCK.row_schema)
    sync = "sync --log @log --table @stock --bookmarks @bookmarks"
    run("snapshot --source @monday --at 2025-03-03T00:00Z --log @log")
    run(sync)
    between_syncs = datetime.now(timezone.utc).isoformat()
    run("capture --earlier @monday --source @friday --at 2025-03-07T00:00Z --log @log")
    run(sync)
    assert sorted(spark.table(f"{database}.FACT_STOCK").collect()) == [
        (3, "c"),
        (20, "b"),
    ]

    run(f"show --table @stock --at {between_syncs} --output @by_time")
    run("show --table @stock --version 1 --output @by_version")
    run("as-of --log @log --before 2025-03-07T00:00Z --output @by_change")
    for output in ("by_time", "by_version", "by_change"):
        assert collect_quantities(spark.read.parquet(f"{tmp_path}/{output}")) == [
            (1, 1),
            (2, 2),
        ]

    run("compact --table @stock --forget-deletes-before 2025-03-08T00:00Z")
    run("commits --table @stock --output @commits")
    commit_hashes = dict(
        spark.read.parquet(f"{tmp_path}/commits").drop("committed_at").collect()
    )
    run(f"show --table @stock --commit {commit_hashes[1]} --output @by_name")
    assert collect_quantities(spark.read.parquet(f"{tmp_path}/by_name")) == [
        (1, 1),
        (2, 2),
    ]

    spark.sql(f"DROP VIEW {database}.FACT_STOCK")
    run("publish --table @stock")
    assert sorted(spark.table(capsys.readouterr().out.strip()).collect()) == [
        (3, "c"),
        (20, "b"),
    ]


def test_rollback_reverts_topic_changes_to_snapshot(spark, tmp_path, run, database):
    land_file(tmp_path / "dump", [(1, 5, None), (2, 2, None)], STOCK.row_schema)
    changes = [event("u", 1, 6, 2000), event("d", 2, 2, 2000), event("c", 3, 3, 2000)]
    land_file(
        tmp_path / "topic",
        [record(0, c, n) for n, c in enumerate(changes)],
        RECORD_SCHEMA,
    )
    replicate = "replicate --log @log --table @stock --checkpoint @b --drain"
    run("snapshot --source @dump --at 1970-01-01T00:00:01Z --log @log")
    run(
        f"land --records @topic --topic {TOPIC} --log @log --state @state --checkpoint @a --drain"
    )
    run(replicate)
    assert collect_quantities(spark.table(f"{database}.stock")) == [(1, 6), (3, 3)]
    run("rollback --log @log --to-batch 1")
    run(replicate)
    assert collect_quantities(spark.table(f"{database}.stock")) == [(1, 5), (2, 2)]

    log_df = spark.read.schema("seq long, batch_id long").parquet(
        f"{tmp_path}/log", recursiveFileLookup=True
    )
    assert sorted(dict(log_df.dropna().collect()).values()) == [1, 1, 2, 2, 2, 3, 3, 3]


def test_land_replicate_repair_and_rebuild_from_topic(
    spark, tmp_path, run, database, capsys
):
    records = [record(n, event("r", n, n, 10)) for n in (1, 2)]
    land_file(tmp_path / "topic", records, RECORD_SCHEMA)
    land_file(tmp_path / "dump", [(1, 1, None)], STOCK.row_schema)

    run(
        f"land --records @topic --topic {TOPIC} --log @log --state @state --checkpoint @a --drain"
    )
    run("replicate --log @log --table @stock --checkpoint @b --drain")
    assert collect_quantities(spark.table(f"{database}.stock")) == [(1, 1), (2, 2)]
    run("reconcile --source @dump --table @stock")
    assert "extra" in capsys.readouterr().out
    run(
        "repair --source @dump --at 2025-03-03T00:00Z --table @stock --corrections @corrections"
    )
    assert collect_quantities(spark.table(f"{database}.stock")) == [(1, 1)]
    run(f"rebuild --log @log --records @topic --topic {TOPIC} --table @stock")
    assert collect_quantities(spark.table(f"{database}.stock")) == [(1, 1), (2, 2)]


def test_strict_replication_skips_snapshot_rows(spark, tmp_path, run, database):
    land_file(
        tmp_path / "log", [event("r", 1, 1, 10), event("c", 2, 2, 11)], STOCK.log_schema
    )
    run("replicate --strict --log @log --table @stock --checkpoint @checkpoint --drain")
    assert collect_quantities(spark.table(f"{database}.stock")) == [(2, 2)]


def test_topic_schema_evolution_adds_columns_to_views(spark, tmp_path, run, database):
    for key, extra_fields in enumerate([{}, {"OPEN": True}, {}]):
        change = event("c", key, key, 10)
        topic_record = record(key, change | {"after": change["after"] | extra_fields})
        land_file(tmp_path / "topic", [topic_record], RECORD_SCHEMA)
        run(
            f"follow-topic --records @topic --topic {TOPIC} --table @stock --checkpoint @a --drain"
        )
    run("compact --table @stock")
    view_df = spark.table(f"{database}.FACT_STOCK").select("QUANTITY", "OPEN")
    assert sorted(view_df.collect()) == [(0, None), (1, "true"), (2, None)]


def test_rewritten_log_syncs_to_same_state_as_original(spark, tmp_path, run, database):
    events = [
        event("u", 1, n, ts_ms)
        for n, ts_ms in enumerate([1, 2, 2 * HOUR_MS, 5 * HOUR_MS])
    ]
    land_file(tmp_path / "log", events, STOCK.log_schema)
    run("rewrite-log --log @log --into @hourly --fold-before 1970-01-01T01:00Z")
    assert spark.read.parquet(f"{tmp_path}/hourly").count() == 3
    run("sync --log @hourly --table @stock --bookmarks @bookmarks")
    assert collect_quantities(spark.table(f"{database}.stock")) == [(1, 3)]
    run("as-of --log @hourly --before 1969-01-01T00:00Z --output @too_early")
    assert spark.read.parquet(f"{tmp_path}/too_early").isEmpty()


def test_backfill_applies_late_arriving_change(spark, tmp_path, run, database):
    for command, change in [
        ("sync", event("c", 1, 1, 20)),
        ("backfill", event("c", 2, 2, 10)),
    ]:
        land_file(tmp_path / "log", [change], STOCK.log_schema)
        run(f"{command} --log @log --table @stock --bookmarks @bookmarks")
    assert collect_quantities(spark.table(f"{database}.stock")) == [(1, 1), (2, 2)]


def test_snapshot_and_repair_from_jdbc_source(spark, tmp_path, run, database_url):
    schema = "ID decimal(9,0), QUANTITY decimal(19,0), CITY string"
    frame(spark, [(1, 5, "a"), (2, None, None)], schema).write.jdbc(
        database_url, "stock"
    )
    source_config = {"url": database_url, "table": "stock", "key": "ID", "ranges": 2}
    (tmp_path / "source.json").write_text(json.dumps(source_config))

    run("snapshot --source @source.json --at 2025-03-03T00:00Z --log @log")
    run("sync --log @log --table @stock --bookmarks @bookmarks")
    frame(spark, [(3, 7, "c")], schema).write.jdbc(database_url, "stock", mode="append")
    run(
        "repair --source @source.json --at 2025-03-04T00:00Z --table @stock --corrections @fixes"
    )
    assert collect_quantities(spark.read.parquet(f"{tmp_path}/fixes")) == [(3, 7)]


def test_plan_runs_by_name_and_can_keep_its_workspace(
    spark, sample_dir, tmp_path, capsys
):
    main(
        [
            "plan",
            "replica_duplicate_cleanup",
            "--data",
            sample_dir,
            "--keep",
            str(tmp_path),
        ]
    )
    main(["plan", "advance_bookmarks", "--data", sample_dir])
    assert "high_water" in capsys.readouterr().out
    (workspace_dir,) = tmp_path.iterdir()
    assert "copies" in spark.read.parquet(f"{workspace_dir}/rows").columns


def test_later_commands_reuse_saved_models_and_sketches(
    spark, sample_dir, tmp_path, capsys
):
    def run_cli(line):
        main(line.replace("@", f"{tmp_path}/").split())

    run_cli(
        f"plan predict_product_category --data {sample_dir} --save @model --output @trained"
    )
    run_cli(
        f"categorize --lines {sample_dir}/replica_rows.parquet --model @model --output @scored"
    )
    trained, scored = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("trained", "scored")
    )
    assert set(trained.select(scored.columns).collect()) == set(scored.collect())

    run_cli(
        f"plan approx_rolling_changed_keys --data {sample_dir} --save @days --output @rolling"
    )
    run_cli("changed-keys --sketches @days --first 2025-03-04 --last 2025-03-10")
    week_row = (
        spark.read.parquet(f"{tmp_path}/rolling")
        .filter("change_date = '2025-03-10'")
        .first()
    )
    assert int(capsys.readouterr().out) == week_row.ids_7d


@pytest.mark.parametrize(
    "line",
    [
        "show --table @mistyped",
        "as-of --log @mistyped --before 2025-03-07T00:00",
        "plan replication_lag --data @mistyped",
    ],
)
def test_invalid_arguments_exit_before_writing(tmp_path, run, line):
    with pytest.raises(SystemExit):
        run(line)
    assert not (tmp_path / "mistyped").exists()
