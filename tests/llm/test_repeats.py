"""Tests for substring deduplication against a brute-force comparison of all windows."""

import hashlib
import random

import pytest

from rowtide.llm.queries import repeated_passage_removal
from rowtide.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    split_words,
)


def repeated_positions(rows, window):
    seen, positions_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        positions_by_doc[doc_id] = {
            i + j for i, w in enumerate(windows) if w in seen for j in range(window)
        }
        seen.update(windows)
    return positions_by_doc


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    removed_positions = repeated_positions(rows, 50)
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions[doc_id]
        )
        digest = hashlib.sha256(deduped_text.encode()).hexdigest()
        expected.append((doc_id, len(words), len(removed_positions[doc_id]), digest))
    assert collect_sorted_tuples(repeated_passage_removal(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("window", "task_sites"), [(1, 10_000), (9, 10_000), (12, 10_000), (10, 8)]
)
def test_finds_repeats_when_small_vocabulary_causes_anchor_collisions(
    spark, window, task_sites
):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices("ab", k=rng.randrange(70))))
        for i in rng.sample(range(99), 60)
    ]
    repeats_df = find_repeats(
        documents(spark, rows), window, chunk_bytes=600, task_sites=task_sites
    )
    covered_positions = {doc_id: set() for doc_id, _ in rows}
    words = {i: text.split() for i, text in rows}
    for doc_id, start, length, source_id, source_start in repeats_df.collect():
        assert source_id < doc_id and length >= window
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start:][:length]
        )
        covered_positions[doc_id].update(range(start, start + length))
    assert covered_positions == repeated_positions(rows, window)


def test_reports_long_repeat_as_one_row_and_ignores_repeat_below_window_size(spark):
    passage = generate_text(1, 60_000)
    short_passage = generate_text(2, 49)
    texts = [
        f"{generate_text(3, 7)} {passage} x {short_passage}",
        f"{short_passage} y {generate_text(4, 11)} {passage} z",
    ]
    assert collect_sorted_tuples(find_repeats(documents(spark, texts))) == [
        (1, 61, 60_000, 0, 7)
    ]


def test_remove_repeats_preserves_whitespace_edge_case_rows_and_other_columns(spark):
    passage = generate_text(1, 50)
    unchanged_rows = [
        (1, f"{passage} {passage}"),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    rows = [*unchanged_rows, *[(2, f" é\n\n{passage}\t\tend.\n")] * 2, (3, passage)]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeats(input_df)
    assert deduped_df.columns == [*input_df.columns, "n_removed"]
    expected = (
        [(*row, 0) for row in unchanged_rows]
        + [(2, " é\n\nend.\n", 50)] * 2
        + [(3, "", 50)]
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_removed", "spans"
    ) == sort_nulls_first((*r, "kept") for r in expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_repeats(spark, texts):
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, texts)), "n_removed"
    ) == [(0,)] * len(texts)


def test_repeats_exceeding_task_capacity_reference_first_occurrence(spark):
    passage = generate_text(70, 60)
    texts = [f"before{n % 2} {passage} after{n}" for n in range(2500)]
    repeats_df = find_repeats(documents(spark, texts))
    even_prefix_matches = [(n, 0, 61, 0, 0) for n in range(2, 2500, 2)]
    passage_only_matches = [(n, 1, 60, 0, 1) for n in range(1, 2500, 2)]
    odd_prefix_matches = [(n, 0, 50, 1, 0) for n in range(3, 2500, 2)]
    assert collect_sorted_tuples(repeats_df) == sorted(
        even_prefix_matches + passage_only_matches + odd_prefix_matches
    )
