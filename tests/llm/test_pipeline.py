"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm.bpe import read_tokenizer
from rowtide.llm.queries import read_table
from rowtide.llm.tasks import checkpoint
from tests.llm.support import (
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import frame

ITEM = generate_text(900, 30)
PASSAGE = generate_text(901, 70)
LONG = generate_text(902, 30_000)
# "grumk" is a synthetic toxic word used only for testing.
TEXTS = {i: f"{generate_text(i, 40, 300)}{' grumk' * (i % 5 == 0)}" for i in range(200)}
TEXTS |= {
    300: LONG,
    301: LONG,
    302: f"{LONG} again",
    310: f"{generate_text(1, 300)} {PASSAGE}",
}
TEXTS |= {
    311: f"before\n{PASSAGE} after",
    312: PASSAGE.split(" ", 20)[20],
    320: f"see {ITEM}",
}
TEXTS |= {330: None, 331: ""}


def write_corpus(spark, folder, texts):
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts if doc_id < 150]
    tables = {
        "documents": with_conflicting_columns(frame(spark, rows + rows[1:2], schema)),
        "labels": frame(spark, labels, "doc_id long, toxic int"),
        "benchmark": frame(
            spark, [(1, ITEM)][: len(texts)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, TEXTS)
    docs_df, texts = read_table(spark, input_dir, "documents"), dict(TEXTS)
    dropped_ids_by_stage = [range(0, 200, 5), [301, 302, 331], [312], [320]]
    for (stage_name, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        previous_df = docs_df
        docs_df = checkpoint(stage_fn(spark, docs_df, input_dir), stage_name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        texts |= {311: "before\nafter"} if stage_name == "substring_dedup" else {}
        assert docs_df.dtypes == previous_df.dtypes
        expected = {(doc_id, text, len(text or "")) for doc_id, text in texts.items()}
        assert (
            set(collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars")) == expected
        ), stage_name

    token_bytes = dict.fromkeys(texts, b"")
    for doc_id, _, piece in collect_sorted_tuples(
        corpus_pipeline.packing(spark, docs_df, input_dir), "doc_id", "start", "ids"
    ):
        token_bytes[doc_id] += piece
    decode = Tokenizer.from_str(read_tokenizer()).decode
    for doc_id, text in texts.items():
        assert decode(np.frombuffer(token_bytes[doc_id], "<u4")[:-1].tolist()) == (
            text or ""
        )


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_pipeline_handles_corpus_without_text(spark, tmp_path, texts):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert collect_sorted_tuples(pieces_df, "doc_id", "length") == [
        (doc_id, 1) for doc_id in texts
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_dir = write_corpus(spark, tmp_path, {1: "a", 2: "b", 3: "c"})
    output_dir = f"{tmp_path}/out"
    calls = []

    def filter_stage(spark, docs_df, sf_dir):
        calls.append("first")
        return docs_df.filter("doc_id != 2")

    def fail_once_stage(spark, docs_df, sf_dir):
        calls.append("second")
        should_fail = calls.count("second") == 1
        return docs_df.filter(
            f"assert_true(NOT {should_fail} OR doc_id = 1, 'lost') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_pipeline(spark, input_dir, output_dir)
    for _ in range(2):
        result_df = corpus_pipeline.run_pipeline(spark, input_dir, output_dir)["second"]
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
            read_table(spark, input_dir, "documents").filter("doc_id != 2")
        )
    assert calls == ["first", "second", "second"]

    other_input_dir = write_corpus(spark, tmp_path / "other", {1: "a"})
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run_pipeline(spark, other_input_dir, output_dir)
