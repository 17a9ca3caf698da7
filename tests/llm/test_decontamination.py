"""Test retrieval against exhaustive scoring, and leak detection on synthetic documents."""

import re
from random import Random

import numpy as np
import pytest

from rowtide.llm.bm25 import BlockMaxIndex
from rowtide.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    split_items,
)
from rowtide.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, rows_of

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(100, 30)
ANSWER = generate_text(101, 14)
LONG = generate_text(102, 400)


@pytest.fixture
def items(spark):
    rows = [
        (1, QUESTION, ANSWER),
        (1, QUESTION, ANSWER),
        (2, LONG, "B"),
        (3, None, None),
    ]
    rows += [(None, "Quelle est la couleur?", None)]
    return frame(
        spark,
        rows
        + [(n, generate_text(n, 25), generate_text(-n, 3)) for n in range(200, 230)],
        ITEM_SCHEMA,
    )


@pytest.mark.parametrize(
    ("block", "threshold"), [(1, 2.0), (4, 0.5), (4, 3.0), (32, 2.0)]
)
def test_wand_matches_exhaustive_scoring(block, threshold):
    rng = np.random.default_rng(block)
    has_term = rng.random((300, 150)) < 1 / np.arange(1, 301)[:, None] ** 0.7
    has_term[np.arange(300), np.arange(300) % 150] = True
    impacts = has_term * rng.random(has_term.shape)
    queries = rng.random((2000, 300)) < rng.random((2000, 1)) / 4
    index = BlockMaxIndex(*np.nonzero(has_term), impacts[has_term], block)
    query_ids, entry_ids, scores = index.search(
        np.nonzero(queries)[1], queries.sum(axis=1), threshold
    )
    expected_scores = queries @ impacts
    assert sorted(zip(query_ids, entry_ids)) == list(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    assert len(scores) and scores == pytest.approx(
        expected_scores[query_ids, entry_ids]
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalized(table_name, id_column):
        rows = read_table_rows(sample_dir, table_name, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"[^\W_]+", text.lower())))
            for row_id, text in rows
        ]

    items = read_normalized("benchmark", "item_id")
    expected = [
        (d, i)
        for d, text in read_normalized("documents", "doc_id")
        for i, item in items
        if item in text
    ]
    assert expected and collect_sorted_tuples(
        benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
    ) == sorted(expected)


def test_detects_leaks_regardless_of_position_or_formatting(spark, items):
    edited = " ".join(
        "changed" if i % 10 == 9 else w for i, w in enumerate(QUESTION.split())
    )
    texts = [
        f"{generate_text(1, 50_000)} {QUESTION}\n{ANSWER}",
        f"{generate_text(2, 110)} “{QUESTION.upper().replace(' ', ', ')}”? {generate_text(3, 90)}",
        f"{generate_text(4, 60)} {ANSWER} {generate_text(5, 60)}",
        f"{edited} {ANSWER}",
        f"{generate_text(6, 33)} {LONG}",
        "QUELLE EST LA COULEUR",
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
        f"{' '.join(QUESTION.split()[:6])} b {generate_text(7, 200)}",
    ]
    leaks_df = find_contamination(documents(spark, texts), items)
    assert collect_sorted_tuples(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [
        (0, 1, 1.0, 1.0),
        (1, 1, 1.0, 0.0),
        (2, 1, 0.0, 1.0),
        (3, 1, 0.9, 1.0),
        (4, 2, 1.0, 0.0),
        (5, None, 1.0, None),
    ]
    sharded_df = find_contamination(
        documents(spark, texts), items, MatchConfig(index_words=500)
    )
    assert_same_rows(rows_of(sharded_df), rows_of(leaks_df))


def brute_force_leaks(texts, items, config):
    """Yield the expected leaks by checking every document-item pair, without an index."""
    for doc_id, text in enumerate(f" {text} " for text in texts):
        for item_id, question, answer in items:
            words, answer_start = f"{question} {answer}".split(), len(question.split())
            ngram_size, parts = min(config.run_words, len(words)), [
                range(answer_start),
                range(answer_start, len(words)),
            ]
            spans = [
                range(i, i + ngram_size) for i in range(len(words) - ngram_size + 1)
            ]
            spans += [part for part in parts if len(part) < ngram_size]
            matched_spans = [
                s for s in spans if f" {' '.join(words[s.start : s.stop])} " in text
            ]
            matched = set().union(*matched_spans)
            overlaps = [
                len(matched & set(part)) / len(part) if part else None for part in parts
            ]
            has_min_overlap = (
                max(overlap or 0 for overlap in overlaps) >= config.min_overlap
            )
            has_min_words = len(matched) >= min(config.min_words, len(words))
            if has_min_words and has_min_overlap or len(matched) >= config.sure_words:
                yield doc_id, item_id, len(matched), *overlaps


def collect_leaks(spark, texts, items, config):
    leaks_df = find_contamination(
        documents(spark, texts), frame(spark, items, ITEM_SCHEMA), config
    )
    return collect_sorted_tuples(leaks_df.drop("score"))


@pytest.mark.parametrize("length", [60, 400])
def test_detects_minimal_leaks_of_long_item(spark, length):
    words = generate_text(length, length).split()
    answer = " ".join(words[-8:])
    filler = generate_text(1, 200, vocabulary=9)
    items = [(0, " ".join(words[:-8]), answer)]
    items += [
        (n, generate_text(n, 50), generate_text(n + 20, 8)) for n in range(10, 20)
    ]
    leaks = [" ".join(words[i : i + 13]) for i in range(length - 12)]
    leaks += [
        answer,
        f" {filler} ".join(" ".join(words[i : i + 5]) for i in (0, 20, 55)),
    ]
    texts = [
        f"{generate_text(n, n % 140, vocabulary=9)} {leak} {filler}"
        for n, leak in enumerate(leaks)
    ]
    texts += [" ".join(words[:12]), " ".join(words[-7:])]
    actual = collect_leaks(spark, texts, items, MatchConfig())
    assert [row[:2] for row in actual] == [(n, 0) for n in range(len(leaks))]
    assert actual == list(brute_force_leaks(texts, items, MatchConfig()))


@pytest.mark.parametrize(
    "rules",
    [MatchConfig(), MatchConfig(passage_words=10, min_words=3, index_words=600)],
)
def test_retrieval_matches_brute_force_for_short_or_repetitive_items(spark, rules):
    rng = Random(1)
    sizes = [(q, a) for q in (0, 1, 3, 4, 9, 130) for a in (0, 1, 4, 8) if q or a]
    items = [
        (
            n,
            generate_text(n, q, rng.choice([3, 40, 5000])),
            generate_text(n + 50, a, 40),
        )
        for n, (q, a) in enumerate(sizes)
    ]
    texts = []
    for _, question, answer in items * 10:
        words = f"{question} {answer}".split()
        starts = rng.choices(range(len(words)), k=3)
        fragments = [
            " ".join(words[start : start + rng.randint(3, 9)]) for start in starts
        ]
        filler = f" {generate_text(rng.random(), rng.choice([1, 150]), 40)} "
        texts.append(
            filler.join(rng.sample([*fragments, question, answer], rng.randint(1, 3)))
        )
    expected = list(brute_force_leaks(texts, items, rules))
    assert expected and collect_leaks(spark, texts, items, rules) == expected


def test_rejects_passages_too_short_for_run_words():
    with pytest.raises(ValueError, match="run_words"):
        MatchConfig(passage_words=6)


def test_drop_contaminated_preserves_clean_rows_and_extra_columns(spark, items):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    input_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (50, QUESTION), (None, QUESTION)])
    )
    clean_df = drop_contaminated(input_df, items, MatchConfig(index_words=1000))
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_empty_inputs_produce_no_matches(spark, items):
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert find_contamination(documents(spark, []), items).count() == 0


def test_split_items_uses_last_sentence_as_answer(spark):
    rows = [(1, "First. Why? Because.\n"), (2, "Only 3.5 here."), (3, None)]
    assert collect_sorted_tuples(
        split_items(frame(spark, rows, "item_id long, text string"))
    ) == [
        (1, "First. Why? ", "Because.\n"),
        (2, "Only 3.5 here.", ""),
        (3, None, None),
    ]
