"""Tests for log adoption, data mart loads, identifier erasure and spelling standardization."""

import pytest

from rowtide.jobs.adoption import LogAdoption
from rowtide.jobs.erasure import erase_deleted_identifiers
from rowtide.jobs.mart import DataMart
from rowtide.operators.spellings import standardize_spellings, build_spelling_mapping
from rowtide.sources.changelog import read_log
from rowtide.tables.replica import Replica
from tests.support import (
    STOCK,
    make_changes,
    event,
    get_file_mtimes,
    frame,
    land_file,
    collect_quantities,
)


def test_adoption_retry_preserves_seq_numbers_and_ingests_files_once(
    spark, tmp_path, monkeypatch
):
    def run_adoption(**files):
        for name, events in files.items():
            land_file(
                tmp_path / "bare", events, STOCK.envelope_schema, f"{name}.parquet"
            )
        job = LogAdoption(spark, STOCK, f"{tmp_path}/bare", f"{tmp_path}/adopted")
        job.run()
        return job

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(Replica, "commit", lambda *_: 1 / 0)
        run_adoption(
            m=[event("c", 1, 3, 5)], b=[event("c", 1, 1, 5), event("u", 2, 2, 5)]
        )
    run_adoption(a=[event("u", 1, 4, 1)])
    job = run_adoption()
    log_df = read_log(spark, job.log_path, STOCK).select(
        "seq", "batch_id", "after.QUANTITY"
    )
    assert sorted(log_df.collect()) == [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 4)]
    assert collect_quantities(job.history.change_set(1)) == [(1, 3)]
    assert collect_quantities(job.replica.rows()) == [(1, 4)]


def test_mart_retains_unused_surrogate_key_and_ignores_replayed_load(spark, tmp_path):
    def load_mart(load_no, ts_ms, city):
        mart = DataMart(spark, STOCK, str(tmp_path), ["quantity"], {"place": ["city"]})
        change = event("u", 1, ts_ms, ts_ms)
        mart.load(
            make_changes(spark, [change | {"after": change["after"] | {"CITY": city}}]),
            load_no,
        )
        return mart.joined().select("place_key", "place_load", "city").first()

    first = load_mart(1, 10, None)
    second = load_mart(2, 20, "north")
    assert second.place_key > first.place_key and second[1:] == (2, "north")
    assert load_mart(3, 30, None) == first
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        load_mart(4, 20, "north") == first
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_erasure_skips_blank_and_active_identifiers_and_is_idempotent(spark, tmp_path):
    # Synthetic buyer codes, stored in the stock table's string column.
    codes = [" held ", "HELD", "  ", None]
    source_df = frame(spark, [(1, 1, "held  "), (2, 2, None)], STOCK.row_schema)
    replica_df = frame(
        spark, [(n, 0, code) for n, code in enumerate(codes)], STOCK.row_schema
    )
    events = [{"before": (n, 0, code), "seq": n} for n, code in enumerate(codes)]
    log_df, replica_df = erase_deleted_identifiers(
        source_df,
        frame(spark, events, STOCK.log_schema),
        replica_df,
        ["city"],
        f"{tmp_path}/a",
    )
    expected = [(0, " held "), (1, None), (2, "  "), (3, None)]
    assert sorted(replica_df.select("id", "city").collect()) == expected
    reloaded_df = read_log(spark, f"{tmp_path}/a/log", STOCK).filter("after IS NULL")
    assert sorted(reloaded_df.select("seq", "before.CITY").collect()) == expected
    for rerun_df in erase_deleted_identifiers(
        source_df, log_df, replica_df, ["city"], f"{tmp_path}/b"
    ):
        assert rerun_df.filter("size(erased_from) > 0").isEmpty()


def test_spellings_merge_only_case_padding_and_unicode_composition_variants(spark):
    cities = ["Émar", "Émar", "émar ", "ÉMAR", "Emar", "a b", "a  b", "b", "B", None]
    df = frame(spark, list(enumerate(cities)), "id long, city string")
    cleaned = (
        standardize_spellings(df, build_spelling_mapping(df, ["city"]), ["city"])
        .orderBy("id")
        .collect()
    )
    assert [row.city for row in cleaned] == [
        *["Émar"] * 4,
        "Emar",
        "a b",
        "a  b",
        "B",
        "B",
        None,
    ]
    assert [row.respelled for row in cleaned] == [0, 0, 1, 1, 0, 0, 0, 1, 0, 0]
