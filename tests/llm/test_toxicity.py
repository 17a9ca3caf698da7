"""Tests for the toxicity classifier's gradients and its accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm.arrays import ranges, sliding_windows
from rowtide.llm.queries import read_table, toxicity_scores
from rowtide.llm.recurrent import AttentiveGru
from rowtide.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import frame

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # In this synthetic training data, any word starting with "grumk" is toxic.
    texts = [
        f"{generate_text(i, i % 90, 300)} {f'grumk{i}' * (i % 4 == 0)} {generate_text(-i, 20, 300)}"
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (400, 1),
        (999, 1),
    ]
    train_df = with_conflicting_columns(documents(spark, [*texts, None]))
    return fit_toxicity(train_df, frame(spark, labels, LABEL_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(3, 4, rng)
    network.weights = {
        name: rng.standard_normal(w.shape) / 2 for name, w in network.weights.items()
    }
    inputs = rng.standard_normal((6, 3, 5))
    d_logits = rng.standard_normal(5)
    mask = np.arange(6)[:, None] < np.array([6, 1, 3, 6, 5])
    gradients, d_inputs = network.traced(inputs, mask)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((network.weights[n], g) for n, g in gradients.items()),
    ]:
        perturbation = 1e-6 * rng.standard_normal(values.shape)
        baseline = network.logits(inputs, mask) @ d_logits
        values += perturbation
        delta = network.logits(inputs, mask) @ d_logits - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windows_overlap_and_cover_every_word():
    text_lengths = np.array([0, 1, 48, 49, 0, 500])
    text_indices, window_starts, window_lengths = sliding_windows(text_lengths, 48, 36)
    assert set(ranges(window_starts, window_lengths)) == set(range(text_lengths.sum()))
    assert (np.diff(window_starts[text_indices == 5]) <= 36).all() and (
        window_starts + window_lengths <= np.cumsum(text_lengths)[text_indices]
    ).all()


def test_held_out_f1_score_meets_threshold(spark, large_dir):
    scores_df = toxicity_scores(spark, large_dir).filter("held_out")
    labels_and_predictions = np.array(
        collect_sorted_tuples(
            scores_df.join(read_table(spark, large_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    f1_score = (
        2 * labels_and_predictions.all(axis=1).sum() / labels_and_predictions.sum()
    )
    assert f1_score >= 0.93


def test_detects_unseen_toxic_variant_at_end_of_long_text(model):
    clean_text = generate_text(1000, 100_000, 300)
    scores = model.score(pa.array([clean_text, f"{clean_text} GRUMKISH!", "grumkest"]))
    assert scores[0] < 0.3 and (scores[1:] > 0.5).all()


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    input_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (20, "w1 grumk w2")])
    )
    assert collect_sorted_tuples(drop_toxic(input_df, model)) == collect_sorted_tuples(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    scores = dict(
        collect_sorted_tuples(score_toxicity(input_df, model, "rank"), "doc_id", "rank")
    )
    assert scores[0] == scores[1] == scores[2] == 0 and all(
        0 <= s <= 1 for s in scores.values()
    )


@pytest.mark.parametrize("texts", [[], ["a b", "c d"]])
def test_scores_are_zero_when_training_data_is_missing_a_class(spark, texts):
    input_df = documents(spark, texts)
    model = fit_toxicity(
        input_df, frame(spark, [(i, 0) for i in range(len(texts))], LABEL_SCHEMA)
    )
    assert collect_sorted_tuples(score_toxicity(input_df, model), "score") == [
        (0.0,)
    ] * len(texts)
