"""Main-text extraction as a maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of tags and words. The probability ``p`` that each kind of token is content is
estimated from labelled pages. Words score ``-log(1 - p)`` (positive), tags score ``log(p)``
(negative), and a single scan finds the contiguous region with the highest sum.

Labels come from pages that mark their article with ``<article>``, ``<main>`` or similar markup.
Each such page is used for training as is, then without the article markup, and then without its
boilerplate hints as well. This provides weights for pages that lack those signals.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.markup import (
    ARTICLE,
    BARE,
    FURNITURE,
    OUTSIDE,
    UNMARKED,
    Token,
    tokenize_html,
)
from rowtide.llm.tasks import Columns, map_texts, make_text_udf, sanitize_text

# (zone, kind, shape). The kind is "tag", "word" or "link". The shape is the normalized name of the
# tag, or of the block that encloses the word.
Feature = tuple[str, str, str]

# Prior content probabilities for each zone and for links, updated by labelled pages.
_ZONE_PRIORS = {
    ARTICLE: 0.999,
    UNMARKED: 0.5,
    BARE: 0.5,
    OUTSIDE: 0.001,
    FURNITURE: 0.001,
}
_LINK_PRIOR = 0.1
# Unmarked pages are structured differently from marked ones, so their probabilities are smoothed
# to stay at least this far from 0 and 1.
_DOUBT = 0.15


class TokenWeights:
    """Token scoring model. It has only a few hundred features, regardless of page content."""

    def __init__(self, counts: Iterable[Sequence] = ()) -> None:
        """Load one row of ``counts`` per feature: zone, kind, shape, total and content tokens."""
        self._tokens = Counter()
        self._content = Counter()
        self._scores = {}
        for zone, kind, shape, token_count, content_count in counts:
            for key in (zone, kind), (zone, kind, shape):
                self._tokens[key] += token_count
                self._content[key] += content_count

    def score(self, feature: Feature) -> float:
        """Score one word or tag. Rare features back off to the estimate for their zone and kind."""
        if feature not in self._scores:
            zone, kind, _ = feature
            is_unmarked = zone in (UNMARKED, BARE)
            prob = _LINK_PRIOR if is_unmarked and kind == "link" else _ZONE_PRIORS[zone]
            for key in (zone, kind), feature:
                prob = (self._content[key] + prob) / (self._tokens[key] + 1)
            smoothing = _DOUBT if is_unmarked else 1e-6
            prob = smoothing + (1 - 2 * smoothing) * prob
            self._scores[feature] = (
                math.log(prob) if kind == "tag" else -math.log1p(-prob)
            )
        return self._scores[feature]

    def main_text(self, html: str) -> str:
        """Return the text of the blocks in the highest-scoring region, excluding boilerplate."""
        tokens = tokenize_html(html)
        scores = (
            self.score(_token_feature(t, t.element.zone)) * _effective_token_count(t)
            for t in tokens
        )
        region = tokens[find_max_subarray(scores)]
        if not region:
            return ""
        blocks = range(region[0].block, region[-1].block + 1)
        content = (
            t
            for t in tokens
            if t.text and t.block in blocks and t.element.zone != FURNITURE
        )
        texts = (
            "".join(t.text for t in block)
            for _, block in groupby(content, attrgetter("block"))
        )
        return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))


def fit_weights(pages: DataFrame, sample_size: int = 5000) -> TokenWeights:
    """Fit token weights on a hash-based sample of about ``sample_size`` pages.

    Only pages with article markup are used. If there are none, the weights stay at their priors.
    """
    modulus = max(1, math.ceil(pages.count() / sample_size))
    sample = pages.filter(F.pmod(F.xxhash64("html"), F.lit(modulus)) == 0)
    schema = "zone string, kind string, shape string, tokens long, content long"
    counts = map_texts(
        sample.select(sanitize_text("html").alias("text")), _count_labels, schema
    )
    return TokenWeights(
        counts.groupBy("zone", "kind", "shape").sum("tokens", "content").collect()
    )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights | None = None, output_col: str = "text"
) -> DataFrame:
    """Extract the main text of ``html`` into ``output_col``, replacing any column of that name.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Pages are never truncated. A null page or one with no article
    produces an empty string. Ties go to the earliest region. If ``weights`` is omitted, it is
    fitted on ``pages``.

    All rows and other columns are preserved, including duplicates. Empty input gives empty output.
    """
    weights = weights or fit_weights(pages)

    def extract(html_batch: pa.Array) -> list[str]:
        return [weights.main_text(html) for html in html_batch.to_pylist()]

    return pages.withColumn(
        output_col, make_text_udf(pages.sparkSession, extract, "string")("html")
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _token_feature(token: Token, zone: str) -> Feature:
    element = token.element
    if token.text is None:
        return zone, "tag", element.shape
    return zone, "link" if element.linked else "word", (element.block or element).shape


def _effective_token_count(token: Token) -> int:
    """Return the word count for text, 1 for a tag, or 0 for a tag nested in boilerplate.

    Counting only the outer tags stops a large boilerplate element from splitting an article.
    """
    return token.words if token.text else int(token.element.parent.zone != FURNITURE)


def _count_labels(batch: pa.RecordBatch) -> Iterator[Columns]:
    token_counts = Counter()
    content_counts = Counter()
    for html in batch["text"].to_pylist():
        tokens = tokenize_html(html)
        if any(token.element.zone == ARTICLE for token in tokens):
            for token in tokens:
                zone, count = token.element.zone, _effective_token_count(token)
                for zone_variant in {
                    zone,
                    zone if zone == FURNITURE else UNMARKED,
                    BARE,
                }:
                    feature = _token_feature(token, zone_variant)
                    token_counts[feature] += count
                    content_counts[feature] += count * (zone == ARTICLE)
    if token_counts:
        rows = [
            (*feature, count, content_counts[feature])
            for feature, count in token_counts.items()
        ]
        yield dict(zip(("zone", "kind", "shape", "tokens", "content"), zip(*rows)))
