"""Tests that operators avoid unnecessary shuffles and do not depend on executor-local state."""

import re

import corpus_pipeline
from rowtide.llm.__main__ import main
from rowtide.llm.queries import benchmark_leaks, page_main_text
from rowtide.llm.repeats import remove_repeats
from tests.llm.support import documents, generate_text, read_table_rows


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(["page_main_text", "--data", sample_dir, "--output", f"{tmp_path}/texts"])
    pages = read_table_rows(sample_dir, "pages", "page_id")
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(pages)


def test_extraction_and_leak_detection_run_in_one_pass_without_shuffle(
    spark, sample_dir, capsys
):
    for query, num_columns in [(page_main_text, 3), (benchmark_leaks, 2)]:
        query(spark, sample_dir).explain()
        plan = capsys.readouterr().out
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
        assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == num_columns


def test_filter_on_deduplicated_text_does_not_evaluate_udf_twice(spark, capsys):
    corpus_pipeline.substring_dedup(
        spark, documents(spark, [generate_text(1, 60)] * 2), ""
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_near_dedup_does_not_broadcast_fingerprint_variants(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    texts = [f"text number {i}" for i in range(4000)]
    deduped_df = corpus_pipeline.near_dedup(
        session, documents(session, texts + texts[:10]), ""
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(4000))


def test_result_is_recomputed_after_shuffle_output_loss(spark):
    passage = generate_text(1, 80)
    deduped_df = remove_repeats(
        documents(spark, [passage, f"a {passage} b", generate_text(2, 80)])
    )
    rows_before = sorted(deduped_df.collect())
    # Simulate executor loss by unregistering the only executor's shuffle map outputs.
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    assert sorted(deduped_df.collect()) == rows_before and rows_before[1] == (
        1,
        "a b",
        80,
    )
