"""Word and character n-gram embeddings for a text classifier.

Each word is looked up both whole and by its character n-grams, so out-of-vocabulary forms and
spellings still resemble known ones. Each vector has learned weights and one count-based feature: a
lower confidence bound on the positive rate of labelled documents containing that word or n-gram.
This feature lets a small network pick up rare, predictive words within a few hundred steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rowtide.llm.arrays import lengths_to_offsets, distinct, lengths_to_run_ids, ranges
from rowtide.llm.words import EncodedWords, join_with_offsets

# The flattened feature keys of all words, and the number of keys per word (at least one).
Features = tuple[np.ndarray, np.ndarray]

WIDTH = 4
# Prefix, suffix and interior n-gram lengths in UTF-8 bytes. Prefixes and suffixes include the
# space at the word boundary.
_PREFIXES = np.arange(4, 9)
_SUFFIXES = np.arange(4, 6)
_INNER = 5
_WILSON_Z = 2.0


def whole_words(vocabulary: pa.Array) -> Features:
    """Hash each word to a single feature key."""
    words = join_with_offsets(vocabulary)[0].split(b" ")[:-1]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64), np.ones(
        len(words), np.int64
    )


def character_grams(vocabulary: pa.Array) -> Features:
    """Extract the character n-grams of each word, using their raw bytes as feature keys."""
    buffer, offsets = join_with_offsets(vocabulary)
    buffer = b" " + buffer + bytes(8)
    byte_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    word_starts = offsets[:-1, None]
    spans = np.diff(offsets)[:, None] + 1
    sizes = np.minimum(np.concatenate([_PREFIXES, _SUFFIXES]), spans)
    starts = np.where(
        np.arange(sizes.shape[1]) < len(_PREFIXES),
        word_starts,
        word_starts + spans - sizes,
    )
    inner_counts = np.maximum(spans[:, 0] - 1 - _INNER, 0)

    counts = sizes.shape[1] + inner_counts
    keys = np.empty(counts.sum(), np.uint64)
    key_offsets = lengths_to_offsets(counts)[:-1]
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    keys[key_offsets[:, None] + np.arange(sizes.shape[1])] = (
        byte_windows[starts] & masks[sizes]
    )
    inner_keys = (
        byte_windows[ranges(word_starts[:, 0] + 1, inner_counts)] & masks[_INNER]
    )
    keys[ranges(key_offsets + sizes.shape[1], inner_counts)] = inner_keys
    return keys, counts


FEATURE_KINDS = (whole_words, character_grams)


def compute_document_frequencies(
    words: EncodedWords, is_positive: np.ndarray, kind: Callable[[pa.Array], Features]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct feature keys with their total and positive document frequencies."""
    keys, counts = kind(words.vocabulary)
    key_codes, keys = pd.factorize(keys)
    doc_ids, word_ids = np.divmod(
        distinct(lengths_to_run_ids(words.lengths) << 32 | words.codes), 1 << 32
    )
    doc_features = key_codes[
        ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
    ]
    doc_ids, key_ids = np.divmod(
        distinct(np.repeat(doc_ids, counts[word_ids]) << 32 | doc_features), 1 << 32
    )
    return (
        keys,
        np.bincount(key_ids),
        np.bincount(key_ids[is_positive[doc_ids]], minlength=len(keys)),
    )


@dataclass(frozen=True)
class FeatureLookup:
    """Embedding table rows for a vocabulary; word ``i`` uses ``rows[bounds[i]:bounds[i + 1]]``."""

    rows: np.ndarray
    bounds: np.ndarray

    def take(self, word_ids: np.ndarray) -> FeatureLookup:
        counts = self.bounds[word_ids + 1] - self.bounds[word_ids]
        return FeatureLookup(
            self.rows[ranges(self.bounds[word_ids], counts)], lengths_to_offsets(counts)
        )


class Embedding:
    """Embedding table for one feature kind. A word's vector is max-pooled over its features."""

    def __init__(
        self,
        kind: Callable[[pa.Array], Features],
        counts: Sequence[np.ndarray],
        base_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Initialize the table from the ``counts`` returned by ``compute_document_frequencies``.

        Out-of-vocabulary features share the last row.
        """
        keys, doc_freqs, positives = counts
        self._kind, self._index = kind, pd.Index(keys)
        self._learnt = 0.01 * rng.standard_normal(
            (WIDTH - 1, len(keys) + 1), np.float32
        )
        # Use leave-one-out counts for training documents to avoid label leakage. The three variants
        # exclude one negative document, exclude one positive document, and include all documents.
        variants = [
            (positives, doc_freqs - 1),
            (positives - 1, doc_freqs - 1),
            (positives, doc_freqs),
        ]
        lower_bounds = [
            np.append(_wilson_lower_bound(*variant), 0) for variant in variants
        ]
        lift = np.maximum(np.array(lower_bounds) - base_rate, 0) / (1 - base_rate)
        self._evidence = (4 * lift).astype(np.float32)

    def look_up(self, vocabulary: pa.Array) -> FeatureLookup:
        keys, counts = self._kind(vocabulary)
        return FeatureLookup(
            self._index.get_indexer(keys).astype(np.int32), lengths_to_offsets(counts)
        )

    def vectors(
        self, lookup: FeatureLookup, exclude_label: int | None = None
    ) -> np.ndarray:
        """Return one column vector per word.

        If the document was included in the counts, pass its label as ``exclude_label``.
        """
        evidence = self._evidence[2 if exclude_label is None else exclude_label]
        starts = lookup.bounds[:-1]
        tables = [evidence, *self._learnt]
        return np.stack(
            [np.maximum.reduceat(table[lookup.rows], starts) for table in tables]
        )

    def descend(
        self, lookup: FeatureLookup, vectors: np.ndarray, updates: np.ndarray
    ) -> None:
        """Subtract ``updates`` from the learned weights that max pooling chose for ``vectors``."""
        word_ids = lengths_to_run_ids(np.diff(lookup.bounds))
        for table, pooled, update in zip(self._learnt, vectors[1:], updates[1:]):
            argmax = np.flatnonzero(table[lookup.rows] == pooled[word_ids])
            np.subtract.at(
                table, lookup.rows[argmax], update[word_ids[argmax]].astype(np.float32)
            )


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _WILSON_Z
    successes = np.clip(successes, 0, trials)
    margin = z * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z * z / 4
    )
    return (successes + z * z / 2 - margin) / (trials + z * z)
