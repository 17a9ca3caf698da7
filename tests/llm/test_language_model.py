"""Test the n-gram automaton's scores against a recursive Kneser-Ney reference implementation."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.llm.language_model import score_documents
from rowtide.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows_of

START, END = 0, 1


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter()
        self.counts = Counter()
        for text in texts:
            tokens = [START, *split_words(text, lower=True), END]
            self.words.update(tokens[1:])
            self.counts.update(
                tuple(tokens[max(0, i - order) : i]) for i in range(2, len(tokens) + 1)
            )
        for n in range(order, 1, -1):
            self.counts.update([ngram[1:] for ngram in self.counts if len(ngram) == n])
        self.mass = Counter()
        self.followers = Counter()
        self.sizes = Counter()
        for ngram, count in self.counts.items():
            self.mass[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1
            self.sizes[len(ngram), count] += 1
        self.total = self.words.total()

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        history = ngram[:-1]
        if not self.mass[history]:
            return lower_order_prob
        n1 = self.sizes[len(ngram), 1] + 1
        n2 = self.sizes[len(ngram), 2] + 1
        discount = n1 / (n1 + 2 * n2)
        discounted_count = max(self.counts[ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[history] * lower_order_prob
        ) / self.mass[history]

    def measures(self, text):
        tokens = [START, *split_words(text, lower=True), END]
        ngrams = [
            tuple(tokens[max(0, i - self.order) : i]) for i in range(2, len(tokens) + 1)
        ]
        counts = [self.words[token] for token in tokens[1:]]
        return {
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "train_tokens": self.total,
            "base_score": sum(
                math.log10((c + 1) / (self.total + len(self.words) + 1)) for c in counts
            ),
            "score": sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        }


def test_reference_probabilities_sum_to_one():
    model = KneserNey([generate_text(seed, 40, 6) for seed in range(5)], 3)
    for history in [
        (START,),
        (START, "w1"),
        ("w1", "w2"),
        ("new", "w3"),
        ("w1", "new"),
    ]:
        total = sum(
            model.probability((*history, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_sample_scores_match_reference_fitted_on_training_folds(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    model = KneserNey([text for doc_id, text in rows if not held_out[doc_id]], 3)
    expected = [
        {"doc_id": i, "held_out": held_out[i], **model.measures(text)}
        for i, text in rows
    ]
    assert_same_rows(rows_of(language_model_scores(spark, sample_dir)), expected)


@pytest.mark.parametrize("order", [2, 4])
def test_counts_merged_across_chunks_match_reference_model(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed, 12) for seed in range(40)),
        generate_text(0, 20_000, 3),
    ]
    rows = [
        *enumerate(texts),
        (None, "w1 w2"),
        (20, texts[20]),
        (51, generate_text(1, 700, 14)),
    ]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, _ in rows]
    model = KneserNey(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order
    )
    input_df = with_conflicting_columns(documents(spark, rows))
    scores_df = score_documents(
        input_df, F.col("doc_id") % 3 > 0, order, chunk_bytes=2000
    )
    expected = [
        {"doc_id": i, "training": is_train, **model.measures(text)}
        for (i, text), is_train in zip(rows, train_mask)
    ]
    assert_same_rows(rows_of(scores_df), expected)


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_documents(
        documents(spark, ["a b", None], 2), F.lit(False)
    ).orderBy("doc_id")
    assert [row[2:] for row in scores_df.collect()] == [
        (3, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
    ]
    assert score_documents(documents(spark, [])).count() == 0
