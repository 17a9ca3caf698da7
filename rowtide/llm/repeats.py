"""Substring deduplication using fixed-block anchors.

Any ``window`` consecutive words of a document contain one of its non-overlapping blocks of half
that length. All blocks are indexed, every block-length rolling window probes the index, and each
hit is extended word by word in both directions against the earliest document containing the block.

Comparing only against the earliest occurrence keeps the cost linear in the number of hits. No
matches are missed: when an extension stops at a mismatch, the mismatched word is added to the
anchor, which is then compared against the earliest occurrence of that longer anchor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowtide.llm.arrays import (
    lengths_to_offsets,
    distinct,
    flatten_bytes,
    lengths_to_run_ids,
    ranges,
    find_run_starts,
    splitmix64_mix,
)
from rowtide.llm.chunks import CHUNK_BYTES, Chunk, ChunkedCorpus, BucketRouting
from rowtide.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    map_partitions,
    checkpoint,
    sanitize_text,
)
from rowtide.llm.words import join_with_offsets
from rowtide.operators.joins import lookup_join

_PROBES_SCHEMA = "chunk int, bucket int, keys binary, flags binary"
_HITS_SCHEMA = "chunk int, anchors binary"
_OCCURRENCES_SCHEMA = (
    "anchor binary, doc_id long, start int, size int, before binary, after binary"
)
# Rows with a source are repeats; rows without one are occurrences of an extended anchor.
_EXTENSIONS_SCHEMA = f"{_OCCURRENCES_SCHEMA}, source_id long, source_start int"

_IS_BLOCK, _IS_SHARED = 1, 2
_HASH_BASE = 0x9E3779B97F4A7C15
# Below this many occurrences, distributing an anchor costs more than resolving it in one task.
_FEW_OCCURRENCES_THRESHOLD = 1000


def find_repeats(
    documents: DataFrame,
    window: int = 50,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    task_sites: int = 50_000,
) -> DataFrame:
    """Find passages of at least ``window`` words that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``start`` and ``length`` in words, plus the ``source_id`` and
    ``source_start`` of the earlier occurrence. Each repeated window is attributed to its earliest
    occurrence, and each row is a maximal run of consecutive windows from one source. Words are
    split on ASCII whitespace and compared without normalization. Matches within a document, or
    between rows with the same id, are ignored. Null texts are treated as empty, and rows with a
    null id are excluded.

    Anchors with more occurrences than the per-task average, or than ``task_sites``, are treated as
    hot keys and extended across multiple tasks. This does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    texts_df = select_id_and_text(documents).where(F.col("doc_id").isNotNull())
    corpus = ChunkedCorpus.of(texts_df.withColumn("marked", F.lit(True)), chunk_bytes)
    params = {"window": window, "buckets": corpus.buckets}
    probes = corpus.map(partial(_build_probes, **params), _PROBES_SCHEMA)
    hits = checkpoint(
        map_groups(probes, "bucket", corpus.buckets, _probe_index, _HITS_SCHEMA), "hits"
    )
    occurrences = checkpoint(
        corpus.map_with(
            hits, partial(_collect_occurrences, **params), _OCCURRENCES_SCHEMA
        ),
        "sites",
    )

    match_dfs = []
    while not match_dfs or not occurrences.isEmpty():
        extensions = checkpoint(
            _extend_occurrences(occurrences, window, task_sites), "extensions"
        )
        match_dfs.append(extensions.where(F.col("source_id").isNotNull()))
        occurrences = extensions.where(F.col("source_id").isNull()).select(
            occurrences.columns
        )
    return _merge_overlapping_repeats(reduce(DataFrame.unionByName, match_dfs))


def remove_repeats(
    documents: DataFrame, window: int = 50, *, count_column: str | None = "n_removed"
) -> DataFrame:
    """Remove passages found by ``find_repeats`` from ``text``, keeping their first occurrence.

    All rows and columns are preserved. The number of removed words is written to ``count_column``,
    overwriting any existing column of that name. Each passage is removed with its trailing
    whitespace; the remaining text and null texts are unchanged. Rows with the same id have the same
    word positions removed. Texts are never truncated, and empty input produces empty output.
    """
    spans = (
        find_repeats(documents, window)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    # Spans grow with the corpus and compress so well that Spark would underestimate their size and
    # broadcast them. A shuffle hash join keeps memory bounded and avoids sorting the texts.
    keyed_df = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    joined_df = keyed_df.join(spans.hint("shuffle_hash"), "doc_id", "left")
    # Only texts with repeats are sent to Python. Marking the UDF nondeterministic prevents a
    # downstream filter from evaluating it again in a second worker.
    affected_text = F.when(
        F.isnotnull("spans") & F.isnotnull("row.text"), sanitize_text("row.text")
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_removed long"
    ).asNondeterministic()
    cleaned_df = joined_df.select(
        "row", remove_spans_udf(affected_text, "spans").alias("cut")
    )

    columns = {name: F.col("row")[name] for name in documents.columns}
    columns["text"] = F.coalesce("cut.text", "row.text")
    if count_column:
        columns[count_column] = F.col("cut.n_removed")
    return cleaned_df.select([column.alias(name) for name, column in columns.items()])


class _RollingWindows:
    """Block-length rolling windows and their hashes, skipping documents shorter than ``window``."""

    def __init__(self, chunk: Chunk, window: int) -> None:
        self.block = (window + 1) // 2
        self.bounds = lengths_to_offsets(chunk.lengths)
        window_counts = np.where(
            chunk.lengths >= window, chunk.lengths - self.block + 1, 0
        )
        self.document = lengths_to_run_ids(window_counts)
        self.position = ranges(self.bounds[:-1], window_counts)

        num_words = len(chunk.codes)
        powers = np.cumprod(np.full(num_words, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(num_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(chunk.word_hashes()[:, 0][chunk.codes] * powers, out=prefix_sums[1:])
        window_sums = (
            prefix_sums[self.position + self.block] - prefix_sums[self.position]
        )
        self.hash = splitmix64_mix(window_sums * inverse_powers[self.position])


def _build_probes(chunk: Chunk, window: int, buckets: int) -> Columns:
    """Return a chunk's distinct window hashes, flagging blocks and windows shared by documents.

    The upper half of each hash selects the bucket and the lower half is sent as the key. False
    positives from hash collisions are discarded during extension.
    """
    windows = _RollingWindows(chunk, window)
    sort_order = np.argsort(windows.hash)
    run_starts = find_run_starts(windows.hash[sort_order])
    hashes = windows.hash[sort_order[run_starts]]
    hash_idx = lengths_to_run_ids(np.diff(run_starts, append=len(sort_order)))
    doc_idx = windows.document[sort_order]
    is_aligned = (
        windows.position - windows.bounds[windows.document]
    ) % windows.block == 0

    flags = np.zeros(len(hashes), np.uint8)
    flags[hash_idx[is_aligned[sort_order]]] = _IS_BLOCK
    flags[hash_idx[doc_idx != doc_idx[run_starts][hash_idx]]] |= _IS_SHARED
    routing = BucketRouting(hashes >> np.uint64(32), buckets)
    return {
        "chunk": chunk.number,
        "bucket": routing.buckets,
        "keys": routing.pack(hashes.astype("<u4")),
        "flags": routing.pack(flags),
    }


def _probe_index(bucket: pa.Table) -> Columns:
    """Index a bucket's blocks and return each chunk's hits on blocks in multiple documents."""
    keys = flatten_bytes(bucket["keys"])[0].view("<u4")
    flags, offsets = flatten_bytes(bucket["flags"])
    block_idx = pd.Index(distinct(keys[flags & _IS_BLOCK > 0])).get_indexer(keys)
    hits = np.flatnonzero(block_idx >= 0)
    min_doc_counts = np.bincount(block_idx[hits], 1 + (flags[hits] & _IS_SHARED > 0))
    hits = hits[min_doc_counts[block_idx[hits]] > 1]

    anchors = (bucket["bucket"][0].as_py() << 32 | keys[hits].astype(np.int64)).astype(
        "<u8"
    )
    row_idx = np.searchsorted(offsets, hits, "right") - 1
    run_starts = find_run_starts(row_idx)
    anchors_by_chunk = np.split(anchors, run_starts)[1:]
    return {
        "chunk": bucket["chunk"].take(row_idx[run_starts]),
        "anchors": [a.tobytes() for a in anchors_by_chunk],
    }


def _collect_occurrences(
    chunk: Chunk, hits: pa.Table, window: int, buckets: int
) -> Columns:
    """Select the hits to extend and return them with their surrounding words.

    Each window needs only one anchor, so it uses the hit with the smallest hash (its minimizer).
    That choice depends only on the window's words, so all its occurrences get the same anchor.
    """
    windows = _RollingWindows(chunk, window)
    block_size = windows.block
    key_bits = np.uint64(32)
    bucket = (windows.hash >> key_bits) % np.uint64(buckets)
    lookup_keys = bucket << key_bits | windows.hash.astype(np.uint32)
    anchors = flatten_bytes(hits["anchors"])[0].view("<u8")
    hit_idx = np.flatnonzero(
        pc.is_in(lookup_keys, pa.array(anchors)).to_numpy(zero_copy_only=False)
    )
    positions, doc_idx, hashes = (
        windows.position[hit_idx],
        windows.document[hit_idx],
        windows.hash[hit_idx],
    )

    # The windows anchored on a hit lie in [low, high), which excludes any higher-priority hit.
    low = np.maximum(positions + block_size - window, windows.bounds[doc_idx])
    high = np.minimum(positions + window, windows.bounds[doc_idx + 1])
    for lag in range(1, min(window - block_size + 1, len(hit_idx))):
        left_is_min = hashes[:-lag] <= hashes[lag:]
        np.maximum(low[lag:], positions[:-lag] + 1, out=low[lag:], where=left_is_min)
        np.minimum(
            high[:-lag],
            positions[lag:] + block_size - 1,
            out=high[:-lag],
            where=~left_is_min,
        )
    is_minimizer = high - low >= window
    positions, doc_idx, low, high = (
        array[is_minimizer] for array in (positions, doc_idx, low, high)
    )

    vocabulary = pa.array(chunk.vocabulary, pa.string())
    joined_text, offsets = join_with_offsets(
        vocabulary.take(chunk.codes[ranges(low, high - low)])
    )
    starts = lengths_to_offsets(high - low)[:-1]
    bounds = (
        starts,
        starts + positions - low,
        starts + positions - low + block_size,
        starts + high - low,
    )
    context_starts, anchor_starts, anchor_ends, context_ends = (
        offsets[bound].tolist() for bound in bounds
    )
    return {
        "anchor": [
            xxh3_128_digest(joined_text[i:j])
            for i, j in zip(anchor_starts, anchor_ends)
        ],
        "doc_id": chunk.doc_ids.take(doc_idx),
        "start": (positions - windows.bounds[doc_idx]).astype(np.int32),
        "size": block_size,
        "before": [joined_text[i:j] for i, j in zip(context_starts, anchor_starts)],
        "after": [joined_text[i:j] for i, j in zip(anchor_ends, context_ends)],
    }


class _Occurrence(NamedTuple):
    """A ``size``-word span at word ``start``: a repeat if it has a source, otherwise an anchor."""

    anchor: bytes | None
    doc_id: int
    start: int
    size: int
    before: bytes | None
    after: bytes | None
    source_id: int | None = None
    source_start: int | None = None


def _extend_occurrences(
    occurrences: DataFrame, window: int, task_sites: int
) -> DataFrame:
    """Fully resolve anchors that fit in one task, and extend hot anchors by one iteration."""
    sort_columns = ["doc_id", "start", "before", "after"]
    anchor_counts = occurrences.groupBy("anchor").count()
    num_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = min(
        task_sites,
        max(_FEW_OCCURRENCES_THRESHOLD, occurrences.count() // num_partitions),
    )
    hot_anchors = checkpoint(
        anchor_counts.where(F.col("count") > skew_threshold).select("anchor"), "crowded"
    )

    def resolve_anchors(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("anchor").sortWithinPartitions(
            "anchor", *sort_columns
        )
        return map_partitions(
            sorted_df,
            partial(_resolve_anchor_groups, window=window),
            _EXTENSIONS_SCHEMA,
        )

    if hot_anchors.isEmpty():
        return resolve_anchors(occurrences)
    hot_occurrences = lookup_join(occurrences, hot_anchors, ["anchor"], "left_semi")
    earliest_df = hot_occurrences.groupBy("anchor").agg(
        F.min(F.struct(*occurrences.columns)).alias("earliest")
    )
    paired_df = lookup_join(
        hot_occurrences, checkpoint(earliest_df, "earliest"), ["anchor"]
    )
    extended_df = map_partitions(
        paired_df, partial(_extend_pairs_once, window=window), _EXTENSIONS_SCHEMA
    )
    return resolve_anchors(
        lookup_join(occurrences, hot_anchors, ["anchor"], "left_anti")
    ).unionByName(extended_df)


def _resolve_anchor_groups(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    def iter_repeats() -> Iterator[_Occurrence]:
        occurrences = (
            occurrence
            for batch in batches
            for occurrence in _deserialize_occurrences(batch.columns)
        )
        for _, group in groupby(occurrences, attrgetter("anchor")):
            pending = [list(group)]
            while pending:
                earliest, *later = pending.pop()
                extensions_by_anchor = defaultdict(list)
                for occurrence in later:
                    for extension in _extend_match(occurrence, earliest, window):
                        extensions_by_anchor[extension.anchor].append(extension)
                yield from extensions_by_anchor.pop(None, ())
                pending += extensions_by_anchor.values()

    return _serialize_occurrences(iter_repeats())


def _extend_pairs_once(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for batch in batches:
        pairs = zip(
            _deserialize_occurrences(batch.columns[:-1]),
            _deserialize_occurrences(batch["earliest"].flatten()),
        )
        yield from _serialize_occurrences(
            out
            for occurrence, earliest in pairs
            for out in _extend_match(occurrence, earliest, window)
        )


def _extend_match(
    occurrence: _Occurrence, earliest: _Occurrence, window: int
) -> Iterator[_Occurrence]:
    """Extend a hit in both directions while it matches the earliest occurrence of its anchor.

    Yields the repeat if it is long enough, plus a longer anchor for each side that ended in a
    mismatch. A window that spans both mismatches is assigned to the left anchor.
    """
    before = occurrence.before.split()[::-1]
    after = occurrence.after.split()
    left_len = _common_prefix_length(before, earliest.before.split()[::-1])
    right_len = _common_prefix_length(after, earliest.after.split())
    if (
        earliest.doc_id < occurrence.doc_id
        and left_len + occurrence.size + right_len >= window
    ):
        source = earliest.doc_id, earliest.start - left_len
        match_len = left_len + occurrence.size + right_len
        yield _Occurrence(
            None,
            occurrence.doc_id,
            occurrence.start - left_len,
            match_len,
            None,
            None,
            *source,
        )

    def extend_anchor(
        side: bytes, added_words: list, start: int, preceding: list, following: list
    ) -> Iterator[_Occurrence]:
        remaining = window - occurrence.size - len(added_words)
        if len(preceding) + len(following) >= remaining:
            anchor = xxh3_128_digest(occurrence.anchor + side + b" ".join(added_words))
            context = b" ".join(preceding[:remaining][::-1]), b" ".join(
                following[:remaining]
            )
            yield _Occurrence(
                anchor, occurrence.doc_id, start, window - remaining, *context
            )

    if left_len < len(before):
        yield from extend_anchor(
            b"<",
            before[: left_len + 1],
            occurrence.start - left_len - 1,
            before[left_len + 1 :],
            after,
        )
    if right_len < len(after):
        yield from extend_anchor(
            b">",
            after[: right_len + 1],
            occurrence.start,
            before[:left_len],
            after[right_len + 1 :],
        )


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    min_len = min(len(left), len(right))
    if left[:min_len] == right[:min_len]:
        return min_len
    return next(i for i in range(min_len) if left[i] != right[i])


def _deserialize_occurrences(columns: list[pa.Array]) -> Iterator[_Occurrence]:
    return map(
        _Occurrence,
        *(column.to_numpy(zero_copy_only=False).tolist() for column in columns),
    )


def _serialize_occurrences(occurrences: Iterable[_Occurrence]) -> Iterator[Columns]:
    occurrences = iter(occurrences)
    while batch := list(islice(occurrences, 10_000)):
        yield dict(zip(_Occurrence._fields, zip(*batch)))


def _merge_overlapping_repeats(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches from neighbouring anchors into maximal repeats."""
    shift = (F.col("source_start") - F.col("start")).alias("shift")
    end = (F.col("start") + F.col("size")).alias("end")
    alignment_keys = ["doc_id", "source_id", "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("doc_id", "source_id", "start", shift, end)
        .repartition("doc_id")
        .withColumn("gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("gap").over(window_spec))
        .groupBy(*alignment_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            "doc_id",
            "start",
            "end - start AS length",
            "source_id",
            "start + shift AS source_start",
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row_idx in np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False)):
        text_bytes = np.frombuffer(texts[row_idx].as_buffer(), np.uint8)
        is_whitespace = np.append(
            True, (text_bytes == 32) | ((text_bytes >= 9) & (text_bytes <= 13))
        )
        word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
        keep_mask = np.ones(len(word_starts), bool)
        for span in spans[row_idx].as_py():
            keep_mask[span["start"] : span["start"] + span["length"]] = False
        byte_lengths = np.diff(word_starts, prepend=0, append=len(text_bytes))
        cleaned_texts[row_idx] = text_bytes[
            np.repeat(np.append(True, keep_mask), byte_lengths)
        ].tobytes()
        removed_counts[row_idx] = len(keep_mask) - keep_mask.sum()
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), removed_counts], ["text", "n_removed"]
    )
