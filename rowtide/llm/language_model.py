"""Score documents with an n-gram model of the corpus, evaluated as a weighted backoff automaton.

The model uses interpolated Kneser-Ney smoothing over all training n-grams with no pruning, so it
is too large for one machine and is never fully materialized. Partial counts from each corpus chunk
are aggregated by hash bucket, one order at a time. Each chunk then receives the global counts for
only its own n-grams, which cover every part of the automaton that its documents can reach.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    lengths_to_run_ids,
    ranges,
    find_run_starts,
    run_sums,
    splitmix64_mix,
    sort_with_indices,
)
from rowtide.llm.automaton import BackoffAutomaton, NgramTable
from rowtide.llm.chunks import (
    CHUNK_BYTES,
    Chunk,
    ChunkedCorpus,
    BucketRouting,
    pack_counts,
    unpack_counts,
)
from rowtide.llm.tasks import Columns, map_groups, checkpoint, sanitize_text

_REQUESTS_SCHEMA = "chunk int, bucket int, keys binary, small binary, large binary"
_RESPONSES_SCHEMA = (
    "chunk int, bucket int, n int, owned binary, small binary, large binary, "
    "types long, once long, twice long, mass long, tokens long"
)
_SCORES_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)

# Column indices of the aggregates for each n-gram: its Kneser-Ney count; the total count and the
# number of distinct (n+1)-grams that have it as a prefix; and, for unigrams, the raw frequency.
_COUNT, _MASS, _FOLLOWERS, _OCCURRENCES = range(4)


def score_documents(
    documents: DataFrame,
    training_filter: Column | None = None,
    order: int = 3,
    *,
    chunk_bytes: int = CHUNK_BYTES // 2,
) -> DataFrame:
    """Train on the documents matching ``training_filter`` (default: all) and score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Returns one
    row per input row, including duplicates and null ids, with ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the text's
    log10 probability) and ``base_score`` (the same under an add-one unigram baseline). All
    out-of-vocabulary words map to a single unknown word. Null text is treated as empty, and a null
    ``training_filter`` value as false. With no training documents, both scores are 0.

    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    is_training = (
        F.lit(True)
        if training_filter is None
        else F.coalesce(training_filter, F.lit(False))
    )
    input_df = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        is_training.alias("marked"),
    )
    corpus = ChunkedCorpus.of(input_df, chunk_bytes, lower=True)

    responses = None
    for n in range(order, 0, -1):
        build_requests = partial(
            _build_count_requests, n=n, order=order, buckets=corpus.buckets
        )
        if responses is None:
            requests = corpus.map(
                partial(build_requests, answers=None), _REQUESTS_SCHEMA
            )
        else:
            ownership = responses.select("chunk", "bucket", "n", "owned")
            requests = corpus.map_with(ownership, build_requests, _REQUESTS_SCHEMA)
        aggregate = partial(_pool, n=n, order=order)
        counts = checkpoint(
            map_groups(
                requests, "bucket", corpus.buckets, aggregate, _RESPONSES_SCHEMA
            ),
            "ngrams",
        )
        responses = counts if responses is None else responses.unionByName(counts)

    sums = [F.sum(name) for name in _NgramStats.__annotations__]
    totals = {
        n: _NgramStats(*values)
        for n, *values in responses.groupBy("n").agg(*sums).collect()
    }
    score_chunk = partial(_scores, order=order, buckets=corpus.buckets, totals=totals)
    return corpus.map_with(
        responses.select("chunk", "bucket", "n", "small", "large"),
        score_chunk,
        _SCORES_SCHEMA,
    )


@dataclass(frozen=True)
class _NgramStats:
    """Global statistics for one n-gram order.

    Holds the number of distinct n-grams, the numbers with a count of one and of two, the sum of
    all counts, and the total occurrences.
    """

    types: int
    once: int
    twice: int
    mass: int
    tokens: int

    @property
    def discount(self) -> float:
        """Ney's discount estimate, add-one smoothed so that it stays strictly between 0 and 1."""
        return (self.once + 1) / (self.once + 2 * self.twice + 3)


class _Ngrams:
    """The distinct n-grams of a chunk, with each document padded by start and end tokens."""

    def __init__(self, chunk: Chunk, order: int, buckets: int) -> None:
        self.buckets = buckets
        self.end = len(chunk.vocabulary)
        self.start = len(chunk.vocabulary) + 1
        vocab_size = self.start + 1
        lengths = chunk.lengths + 2
        starts = lengths_to_offsets(lengths)[:-1]
        self.tokens = np.full(lengths.sum(), self.end, np.int32)
        self.tokens[starts] = self.start
        self.tokens[ranges(starts + 1, chunk.lengths)] = chunk.codes
        boundary_hashes = splitmix64_mix(np.arange(1, 5, dtype=np.uint64)).reshape(2, 2)
        self._word_hashes = np.concatenate(
            [chunk.word_hashes(), boundary_hashes]
        ).T.copy()

        pos_in_doc = ranges(0, lengths)
        is_training = np.repeat(chunk.marked, lengths)
        root = np.zeros(vocab_size, np.int32)
        ngram_ids = self.tokens
        self.grams = {1: NgramTable(root, np.arange(vocab_size, dtype=np.int32), root)}
        self.occurrences = {
            1: np.bincount(
                self.tokens[is_training & (pos_in_doc > 0)], minlength=vocab_size
            )
        }
        self.opening = {1: np.arange(vocab_size) == self.start}
        for n in range(2, order + 1):
            ends = np.flatnonzero(pos_in_doc >= n - 1)
            keys = ngram_ids[ends - 1].astype(np.int64) * vocab_size + self.tokens[ends]
            keys, sort_indices = sort_with_indices(keys)
            ends = ends[sort_indices]
            run_starts = find_run_starts(keys)
            first_ends = ends[run_starts]
            self.grams[n] = NgramTable(
                ngram_ids[first_ends - 1],
                self.tokens[first_ends],
                ngram_ids[first_ends],
            )
            run_lengths = np.diff(run_starts, append=len(ends))
            self.occurrences[n] = run_sums(is_training[ends], run_lengths)
            self.opening[n] = pos_in_doc[first_ends] == n - 1
            ngram_ids = np.zeros(len(pos_in_doc), np.int32)
            ngram_ids[ends] = lengths_to_run_ids(run_lengths)

    def hashes(self, n: int, hash_index: int) -> np.ndarray:
        """Return one of two independent hashes of each n-gram, consistent across chunks."""
        word_hashes = self._word_hashes[hash_index]
        if n == 1:
            return word_hashes
        table = self.grams[n]
        return splitmix64_mix(
            self.hashes(n - 1, hash_index)[table.history] * np.uint64(3)
            + word_hashes[table.word]
        )

    def routing(self, n: int) -> BucketRouting:
        return BucketRouting(self.hashes(n, 0), self.buckets)


def _key_bytes(n: int) -> int:
    """Return the width in bytes of the keys that identify n-grams within a bucket.

    Buckets are assigned by an independent hash and hold under a million keys each, so the collision
    rate is about one n-gram in a billion.
    """
    return 8 if n == 1 else 6


def _num_count_columns(n: int, order: int) -> int:
    return 1 if n == order else 4 if n == 1 else 3


def _filter_by_order(answers: pa.Table, n: int) -> pa.Table:
    return answers.filter(pc.field("n") == n).sort_by("bucket")


def _build_count_requests(
    chunk: Chunk, answers: pa.Table | None, n: int, order: int, buckets: int
) -> Columns:
    """Compute a chunk's partial counts for order ``n``, grouped by hash bucket.

    Lower orders use continuation counts, the number of distinct longer n-grams. These can be summed
    across chunks because each longer n-gram is counted only by the owner its bucket assigned.
    """
    ngrams = _Ngrams(chunk, order, buckets)
    partial_counts = [ngrams.occurrences[order]]
    for higher_order in range(order, n, -1):
        flags = flatten_bytes(_filter_by_order(answers, higher_order)["owned"])[0]
        is_owned = ngrams.routing(higher_order).restore(flags) > 0
        table = ngrams.grams[higher_order]
        occurrences = ngrams.occurrences[higher_order - 1]
        bincount = partial(np.bincount, minlength=len(occurrences))
        partial_counts = [
            np.where(
                ngrams.opening[higher_order - 1],
                occurrences,
                bincount(table.suffix[is_owned]),
            ),
            bincount(table.history, partial_counts[_COUNT]).astype(np.int64),
            bincount(table.history[is_owned]),
            occurrences,
        ]
    routing = ngrams.routing(n)
    keys = (
        ngrams.hashes(n, 1).astype("<u8")[routing.order].view(np.uint8).reshape(-1, 8)
    )
    counts = np.stack(
        [col[routing.order] for col in partial_counts[: _num_count_columns(n, order)]],
        axis=1,
    )
    return {
        "chunk": chunk.number,
        "bucket": routing.buckets,
        "keys": to_binary_array(keys[:, : _key_bytes(n)], routing.bounds),
        **pack_counts(counts, routing.bounds),
    }


def _pool(bucket: pa.Table, n: int, order: int) -> Columns:
    """Sum a bucket's partial counts and return the totals and ownership flags for each chunk."""
    bucket = bucket.sort_by("chunk")
    data, offsets = flatten_bytes(bucket["keys"])
    offsets = offsets // _key_bytes(n)
    keys = np.zeros((offsets[-1], 8), np.uint8)
    keys[:, : _key_bytes(n)] = data.reshape(-1, _key_bytes(n))
    ngram_ids, unique_keys = pd.factorize(keys.view("<u8").reshape(-1))

    partial_counts = unpack_counts(bucket, _num_count_columns(n, order))
    sums = np.stack(
        [np.bincount(ngram_ids, col)[ngram_ids] for col in partial_counts.T], axis=1
    ).astype(np.int64)
    nonzero_rows = np.flatnonzero(partial_counts[:, _COUNT])
    owner_rows = np.full(len(unique_keys), len(ngram_ids))
    np.minimum.at(owner_rows, ngram_ids[nonzero_rows], nonzero_rows)
    is_owned = owner_rows[ngram_ids] == np.arange(len(ngram_ids))

    sum_per_chunk = partial(run_sums, lengths=np.diff(offsets))
    return {
        "chunk": bucket["chunk"],
        "bucket": bucket["bucket"],
        "n": n,
        "owned": to_binary_array(is_owned.view(np.uint8), offsets),
        **pack_counts(sums, offsets),
        "types": sum_per_chunk(is_owned),
        "once": sum_per_chunk(is_owned & (sums[:, _COUNT] == 1)),
        "twice": sum_per_chunk(is_owned & (sums[:, _COUNT] == 2)),
        "mass": sum_per_chunk(partial_counts[:, _COUNT]),
        "tokens": sum_per_chunk(partial_counts[:, _OCCURRENCES]) if n == 1 else 0,
    }


def _scores(
    chunk: Chunk,
    answers: pa.Table,
    order: int,
    buckets: int,
    totals: Mapping[int, _NgramStats],
) -> Columns:
    ngrams = _Ngrams(chunk, order, buckets)
    unigram_stats = totals[1]
    automaton = BackoffAutomaton(
        ngrams.start + 1, uniform=1 / (unigram_stats.types + 1)
    )
    mass = np.array([unigram_stats.mass])
    followers = np.array([unigram_stats.types])
    for n in range(1, order + 1):
        counts = ngrams.routing(n).restore(
            unpack_counts(_filter_by_order(answers, n), _num_count_columns(n, order))
        )
        automaton.add_order(
            ngrams.grams[n],
            counts[:, _COUNT],
            mass,
            followers,
            totals[n].discount,
            n == order,
        )
        if n < order:
            mass = counts[:, _MASS]
            followers = counts[:, _FOLLOWERS]
        if n == 1:
            occurrences = counts[:, _OCCURRENCES]

    tokens = ngrams.tokens[ngrams.tokens != ngrams.start]
    lengths = chunk.lengths + 1
    base_log_probs = np.log10(
        (occurrences + 1) / (unigram_stats.tokens + unigram_stats.types + 1)
    )
    starts = lengths_to_offsets(lengths)[:-1]
    return {
        "doc_id": chunk.doc_ids,
        "training": chunk.marked,
        "n_tokens": lengths,
        "n_known": run_sums(occurrences[tokens] > 0, lengths),
        "train_tokens": unigram_stats.tokens,
        "base_score": np.add.reduceat(base_log_probs[tokens], starts),
        "score": automaton.score(tokens, lengths, ngrams.start),
    }
