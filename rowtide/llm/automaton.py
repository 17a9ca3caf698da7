"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each state represents a history. An arc consumes a word observed after that history and is weighted
by its smoothed probability. Any other word follows the state's failure arc to the next shorter
history and incurs the backoff weight (Allauzen, Mohri and Roark, 2003).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from rowtide.llm.arrays import lengths_to_offsets, lengths_to_run_ids, ranges

_ROOT = 0
# Long texts are split into segments of this many tokens, which are scored as a vectorized batch.
_LANE = 128


class NgramTable(NamedTuple):
    """Distinct n-grams sorted by ``history`` and ``word``.

    ``history`` and ``suffix`` are the IDs of the leading and trailing (n-1)-grams, respectively.
    """

    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """An automaton over word IDs ``0 .. size - 1``, built one order at a time from unigrams up."""

    def __init__(self, size: int, uniform: float) -> None:
        self._size = size
        self._order = 0
        self._unknown = np.log10(uniform)
        self._arc_keys = pd.Index([], np.int64)
        self._arc_targets = np.zeros(0, np.int32)
        self._arc_weights = np.zeros(0)
        self._failure_targets = np.zeros(1, np.int32)
        self._failure_weights = np.zeros(0)
        self._shorter = np.array([uniform])

    def add_order(
        self,
        ngrams: NgramTable,
        counts: np.ndarray,
        totals: np.ndarray,
        num_successors: np.ndarray,
        discount: float,
        is_max_order: bool,
    ) -> None:
        """Add arcs for the next n-gram order and failure weights for their source states.

        ``totals`` and ``num_successors`` hold each history's total count and number of distinct
        next words, including words missing from ``ngrams``.
        """
        state_offset = len(self._failure_weights)
        denominator = np.maximum(totals, 1)
        backoff = np.where(totals > 0, discount * num_successors / denominator, 1.0)
        probability = np.maximum(counts - discount, 0) / denominator[ngrams.history]
        probability += backoff[ngrams.history] * self._shorter[ngrams.suffix]

        seen = np.flatnonzero(counts)
        sources = state_offset + ngrams.history[seen].astype(np.int64)
        targets = state_offset + (
            ngrams.suffix[seen] if is_max_order else len(totals) + seen
        )
        keys = sources * self._size + ngrams.word[seen]
        self._arc_keys = pd.Index(np.append(self._arc_keys, keys))
        self._arc_targets = np.append(self._arc_targets, targets.astype(np.int32))
        self._arc_weights = np.append(self._arc_weights, np.log10(probability[seen]))
        self._failure_weights = np.append(self._failure_weights, np.log10(backoff))
        if not is_max_order:
            self._failure_targets = np.append(
                self._failure_targets, state_offset + ngrams.suffix
            )
        self._shorter, self._order = probability, self._order + 1

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and log10 transition weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] * self._size + words[pending]
            arcs = self._arc_keys.get_indexer(keys)
            has_arc = arcs >= 0
            matched, arcs = pending[has_arc], arcs[has_arc]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]

            pending = pending[~has_arc]
            sources = states[pending]
            weights[pending] += self._failure_weights[sources] + self._unknown * (
                sources == _ROOT
            )
            states[pending] = self._failure_targets[sources]
            pending = pending[sources != _ROOT]
        return states, weights

    def score(
        self, tokens: np.ndarray, lengths: np.ndarray, start_token: int
    ) -> np.ndarray:
        """Return the log10 probability of each text, scored left to right from ``start_token``.

        A segment that starts mid-text first consumes the preceding tokens as unscored context,
        so it reaches the same state as a sequential pass over the whole text.
        """
        segment_counts = (lengths + _LANE - 1) // _LANE
        text_ids = lengths_to_run_ids(segment_counts)
        starts = ranges(0, segment_counts) * _LANE
        text_offsets = lengths_to_offsets(lengths)[text_ids]
        text_lengths = lengths[text_ids]
        states = np.full(len(text_ids), 1 + start_token)
        log_probs = np.zeros(len(text_ids))
        for offset in range(1 - self._order, _LANE):
            active = np.flatnonzero(
                (starts + offset >= 0) & (starts + offset < text_lengths)
            )
            words = tokens[text_offsets[active] + starts[active] + offset]
            states[active], weights = self.step(states[active], words)
            if offset >= 0:
                log_probs[active] += weights
        return np.bincount(text_ids, log_probs, len(lengths))
