"""An inverted index for batched score-threshold queries using block-max WAND.

Posting lists are split into blocks aligned on document ID, each storing its maximum impact
(Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A document range is pruned if a
query's block maxima sum to less than the threshold. In the other ranges, WAND advances one cursor
per term from pivot to pivot. The threshold is fixed, so all queries and ranges run in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import (
    lengths_to_offsets,
    ranges,
    find_run_starts,
    run_sums,
    slices,
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Cursor limit per batch, small enough to fit in the CPU cache.
_CURSORS = 1 << 17


class BlockMaxIndex:
    """An index of ``(term, doc_id, impact)`` postings. Term and doc IDs are contiguous from 0."""

    def __init__(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ) -> None:
        order = np.lexsort((doc_ids, terms))
        terms = terms[order].astype(np.int64)
        doc_ids = doc_ids[order].astype(np.int64)
        self._block = block_size
        self._ranges = int(doc_ids.max(initial=0)) // block_size + 1
        self._impacts = impacts[order]
        self._offsets = doc_ids % block_size
        starts = find_run_starts(terms * self._ranges + doc_ids // block_size)
        self._block_bounds = np.append(starts, len(terms))
        self._block_range = doc_ids[starts] // block_size
        self._block_max = np.maximum.reduceat(self._impacts, starts)
        self._term_blocks = np.bincount(terms[starts])
        self._term_start = lengths_to_offsets(self._term_blocks)

    def search(self, terms: np.ndarray, lengths: np.ndarray, threshold: float) -> Hits:
        """Return query IDs, doc IDs and scores for all hits at or above a positive ``threshold``.

        ``terms`` concatenates each query's distinct terms; ``lengths`` holds the count per query.
        """
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        offsets = lengths_to_offsets(lengths)
        n_cursors = run_sums(self._term_blocks[terms], lengths)
        for batch in slices(n_cursors + self._ranges, _CURSORS):
            batch_terms = terms[offsets[batch.start] : offsets[batch.stop]]
            blocks = ranges(
                self._term_start[batch_terms], self._term_blocks[batch_terms]
            )
            # Group blocks by (query, document range).
            base_group_ids = np.arange(batch.stop - batch.start) * self._ranges
            group_ids = (
                np.repeat(base_group_ids, n_cursors[batch]) + self._block_range[blocks]
            )
            is_candidate = np.bincount(group_ids, self._block_max[blocks]) >= threshold
            query_ids, range_ids = np.divmod(np.flatnonzero(is_candidate), self._ranges)
            candidates = np.flatnonzero(is_candidate[group_ids])
            dense_ids = (np.cumsum(is_candidate) - 1)[group_ids[candidates]]
            for hits, doc_offsets, scores in self._wand(
                blocks[candidates], dense_ids, len(query_ids), threshold
            ):
                doc_ids = range_ids[hits] * self._block + doc_offsets
                results.append((batch.start + query_ids[hits], doc_ids, scores))
        return tuple(map(np.concatenate, zip(*results)))

    def _wand(
        self, blocks: np.ndarray, group_ids: np.ndarray, n_groups: int, threshold: float
    ) -> Iterator[Hits]:
        size = self._block
        cursor = self._block_bounds[blocks]
        end = self._block_bounds[blocks + 1]
        block_max = self._block_max[blocks]
        while len(cursor):
            # The pivot is the first document whose cumulative upper bound reaches the threshold.
            offset = self._offsets[cursor]
            max_scores = np.bincount(
                group_ids * size + offset, block_max, n_groups * size
            ).reshape(n_groups, size)
            pivot = (max_scores.cumsum(axis=1) < threshold).sum(axis=1)
            target = pivot[group_ids]
            cursor = np.where(target < size, cursor, end)
            lagging = np.flatnonzero((offset < target) & (cursor < end))
            while len(lagging):
                cursor[lagging] += 1
                lagging = lagging[cursor[lagging] < end[lagging]]
                offset[lagging] = self._offsets[cursor[lagging]]
                lagging = lagging[offset[lagging] < target[lagging]]

            on_pivot = np.flatnonzero(offset == target)
            scores = np.bincount(
                group_ids[on_pivot], self._impacts[cursor[on_pivot]], n_groups
            )
            hits = np.flatnonzero(scores >= threshold)
            yield hits, pivot[hits], scores[hits]
            cursor[on_pivot] += 1
            active = np.flatnonzero(cursor < end)
            cursor = cursor[active]
            end = end[active]
            block_max = block_max[active]
            group_ids = group_ids[active]
