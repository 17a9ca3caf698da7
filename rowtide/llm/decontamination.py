"""Detect benchmark contamination in training text with BM25 retrieval and overlap verification.

Benchmark items are indexed, and each overlapping passage of a document is used as a query. The
question and answer of each candidate item are then verified against the full document. Matching
ignores case and punctuation.

Retrieval never misses a match that verification would accept. Every match contains a seed, a
minimal n-gram of the item that counts as matched, so each item segment uses its lowest seed score
as its retrieval threshold. Common words can also reach that threshold, which makes searching
expensive. Documents with no seed cannot be contaminated, so they skip the search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lengths_to_run_ids,
    ranges,
    splitmix64_mix,
    sliding_windows,
)
from rowtide.llm.bm25 import BlockMaxIndex
from rowtide.llm.tasks import checkpoint, make_text_udf
from rowtide.llm.words import normalize_texts, split_words
from rowtide.operators.joins import lookup_join

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, score: double, matched_words: int, "
    "question_overlap: double, answer_overlap: double>>"
)
# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Floating-point tolerance, so that a seed meets its own threshold in any summation order.
_EPSILON = 1e-9
# Passages per search batch, limited because each one may retrieve much of the index.
_PASSAGES = 128


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and index settings for contamination detection.

    Passages are ``passage_words`` long and overlap by half. Items are indexed in segments of half
    that length, so a leaked segment fits within one passage. An item word is matched if it is in
    an n-gram of ``run_words`` words that also occurs in the document. A document is contaminated
    if it matches at least ``min_words`` words (or all of a shorter item) and these cover
    ``min_overlap`` of the question or the answer. Matching ``sure_words`` words always suffices.

    Each index shard holds about ``index_words`` item words. Sharding does not change the result,
    but each shard requires one pass over the documents.
    """

    passage_words: int = 128
    run_words: int = 5
    min_words: int = 8
    min_overlap: float = 0.5
    sure_words: int = 13
    index_words: int = 1_000_000

    def __post_init__(self) -> None:
        if self.run_words > self.passage_words // 2:
            raise ValueError(
                "run_words must be at most half of passage_words, or runs are cut"
            )


def find_contamination(
    documents: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item found in it.

    ``items`` must have ``item_id``, ``question`` and ``answer``. The result has ``doc_id``,
    ``item_id``, the best passage's ``score``, ``matched_words``, and the matched fractions
    ``question_overlap`` and ``answer_overlap`` (null if that field has no words). The score is
    normalized by the item segment's score against its own text.

    Null texts are treated as empty and match nothing. Items are deduplicated, duplicate documents
    are each reported, and null ids are passed through. Texts are never truncated, other columns
    are ignored, and either DataFrame may be empty.
    """
    shard_dfs = []
    for match_udf, is_last in _iter_matchers(items, config):
        matches_df = documents.select(
            F.col("doc_id").cast("long"), F.inline(match_udf("text"))
        )
        shard_dfs.append(matches_df if is_last else checkpoint(matches_df, "leaks"))
    return reduce(DataFrame.unionByName, shard_dfs)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, unchanged and without a shuffle."""
    for match_udf, is_last in _iter_matchers(items, config):
        clean_df = documents.filter(F.size(match_udf("text")) == 0)
        documents = clean_df if is_last else checkpoint(clean_df, "clean")
    return documents


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, keeping ``item_id``.

    The last sentence or line is the answer. A single sentence is a question with an empty answer.
    """
    question = F.regexp_extract("text", r"(?s)^(.*(?:[.?!]\s|\n))\s*\S", 1)
    split_pos = F.coalesce(F.nullif(F.length(question), F.lit(0)), F.length("text"))
    return benchmark.select(
        "item_id",
        F.left("text", split_pos).alias("question"),
        F.substr("text", split_pos + 1).alias("answer"),
    )


def _iter_matchers(
    items: DataFrame, config: MatchConfig
) -> Iterator[tuple[Callable[[str], Column], bool]]:
    """Yield ``(match_udf, is_last)`` for each index shard. There is always at least one shard."""
    spark = items.sparkSession
    tokenize_udf = make_text_udf(spark, _tokenize_normalized, "array<string>")
    tokenized = items.select(
        F.col("item_id").cast("long"),
        tokenize_udf("question").alias("question"),
        tokenize_udf("answer").alias("answer"),
    )
    numbered = tokenized.distinct().withColumn("item", F.monotonically_increasing_id())
    items = checkpoint(numbered, "items").withColumn(
        "words", F.concat("question", "answer")
    )
    items = items.withColumn(
        "parts", F.ceil(F.size("words") / (config.passage_words // 2))
    )
    items = items.filter("parts > 0")
    totals = items.agg(F.sum(F.size("words")), F.sum("parts")).first()
    num_words, num_entries = (total or 0 for total in totals)
    postings = checkpoint(
        _build_postings(items, num_entries, num_words / max(num_entries, 1)), "postings"
    )

    num_shards = 1 + num_words // config.index_words
    for shard in range(num_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        shard_items = (
            items.filter(in_shard)
            .select("item", "item_id", "question", "answer")
            .toArrow()
        )
        matcher = _Matcher(shard_items, postings.filter(in_shard).toArrow(), config)
        yield make_text_udf(
            spark, matcher.matches, _MATCHES_SCHEMA
        ), shard == num_shards - 1


def _build_postings(
    items: DataFrame, num_entries: int, mean_length: float
) -> DataFrame:
    """Compute BM25 term weights for each item segment, normalized to sum to 1 per segment."""
    exploded = items.select(
        "item", "parts", F.size("words").alias("size"), F.posexplode("words")
    )
    segment = F.expr("pos * parts DIV size").alias("part")
    term_freqs = exploded.groupBy("item", segment, F.col("col").alias("term")).agg(
        F.count("*").alias("tf")
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))

    entry_window = Window.partitionBy("item", "part")
    idf = F.log(1 + (num_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.sum("tf").over(entry_window) / mean_length)
    weight = idf * F.col("tf") * (_K1 + 1) / (F.col("tf") + length_norm)
    weighted = lookup_join(term_freqs, doc_freqs, ["term"]).withColumn("weight", weight)
    impact = F.col("weight") / F.sum("weight").over(entry_window)
    return weighted.select("item", "part", "term", impact.alias("impact"))


def _tokenize_normalized(texts: pa.Array) -> pa.Array:
    words, lengths = split_words(normalize_texts(texts))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), words)


class _Matcher:
    """A BM25 index shard and the tokenized items used to verify its candidates."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: MatchConfig
    ) -> None:
        self._item_ids = items["item_id"].to_pylist()
        self._matching = config
        terms = postings["term"].combine_chunks().dictionary_encode()
        item_rows = pc.index_in(
            postings["item"], items["item"].combine_chunks()
        ).to_numpy()
        segment_keys = item_rows.astype(np.int64) << 32 | postings["part"].to_numpy()
        segment_keys, entry_ids = np.unique(segment_keys, return_inverse=True)
        self._terms = terms.dictionary
        self._item_of_entry = segment_keys >> 32
        self._questions, self._answers = (
            self._as_terms(items[n]) for n in ("question", "answer")
        )

        term_ids = terms.indices.to_numpy()
        impacts = postings["impact"].to_numpy()
        self._seed_keys = {}
        self._thresholds = np.ones(len(segment_keys))
        for seeds, seed_entries in self._seeds():
            self._seed_keys[len(seeds)] = pa.array(distinct(_hash_ngrams(list(seeds))))
            scores = _score_seeds(
                seeds, seed_entries, entry_ids << 32 | term_ids, impacts
            )
            np.minimum.at(self._thresholds, seed_entries, scores)
        self._index = BlockMaxIndex(
            term_ids, entry_ids, impacts / self._thresholds[entry_ids]
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words, lengths = split_words(normalize_texts(texts))
        term_ids = pc.index_in(words, self._terms).fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(lengths)
        # Hash collisions and n-grams spanning two texts add a search but do not affect results.
        has_seed = np.zeros(len(lengths), bool)
        for size, seed_keys in self._seed_keys.items():
            num_ngrams = max(len(term_ids) - size + 1, 0)
            keys = _hash_ngrams(
                [term_ids[shift : shift + num_ngrams] for shift in range(size)]
            )
            starts = np.flatnonzero(
                pc.is_in(keys, seed_keys).to_numpy(zero_copy_only=False)
            )
            has_seed[np.searchsorted(offsets, starts, "right") - 1] = True

        results = [[] for _ in lengths]
        for row in np.flatnonzero(has_seed):
            results[row] = list(self._leaks(term_ids[offsets[row] : offsets[row + 1]]))
        return results

    def _leaks(self, doc_terms: np.ndarray) -> Iterator[tuple]:
        best_scores = self._retrieve(doc_terms)
        words = doc_terms.tolist()
        get_ngrams = cache(lambda size: set(_iter_ngrams(words, size)))
        for item in np.flatnonzero(best_scores):
            question = self._questions[item].tolist()
            answer = self._answers[item].tolist()
            if overlap := self._verify(question, answer, get_ngrams):
                yield self._item_ids[item], float(best_scores[item]), *overlap

    def _retrieve(self, doc_terms: np.ndarray) -> np.ndarray:
        """Return each item's best score over a document's passages, or 0 if never retrieved."""
        size = self._matching.passage_words
        best_scores = np.zeros(len(self._item_ids))
        _, starts, lengths = sliding_windows(
            np.array([len(doc_terms)]), size, size // 2
        )
        for i in range(0, len(starts), _PASSAGES):
            batch_starts = starts[i : i + _PASSAGES]
            batch_lengths = lengths[i : i + _PASSAGES]
            term_ids = doc_terms[ranges(batch_starts, batch_lengths)]
            pairs = distinct(
                (lengths_to_run_ids(batch_lengths) << 32 | term_ids)[term_ids >= 0]
            )
            counts = np.bincount(pairs >> 32, minlength=len(batch_starts))
            _, entry_ids, scores = self._index.search(
                pairs & 0xFFFFFFFF, counts, 1 - _EPSILON
            )
            np.maximum.at(
                best_scores,
                self._item_of_entry[entry_ids],
                scores * self._thresholds[entry_ids],
            )
        return best_scores

    def _as_terms(self, word_lists: pa.ChunkedArray) -> list[np.ndarray]:
        term_ids = pc.index_in(pc.list_flatten(word_lists), self._terms).to_numpy()
        return np.split(
            term_ids, np.cumsum(pc.list_value_length(word_lists).to_numpy())
        )

    def _seeds(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per length, the seeds (one per column) and the entry id of each middle word."""
        by_size = defaultdict(list)
        for item, num_segments in enumerate(np.bincount(self._item_of_entry)):
            words = np.concatenate([self._questions[item], self._answers[item]])
            for size, starts in self._seed_starts(
                len(self._questions[item]), len(words)
            ):
                segments = (starts + size // 2) * num_segments // len(words)
                entry_ids = np.searchsorted(self._item_of_entry, item) + segments
                by_size[size].append(
                    (words[np.arange(size)[:, None] + starts], entry_ids)
                )
        return (tuple(map(np.hstack, zip(*seeds))) for seeds in by_size.values())

    def _seed_starts(
        self, question_len: int, num_words: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the lengths and start positions of an item's seeds, measured in words."""
        ngram_size = min(self._matching.run_words, num_words)
        yield ngram_size, np.arange(num_words - ngram_size + 1)
        # A match without a full n-gram consists of short fields, and the longest one is its seed.
        matched = [False] * num_words
        for size, start in sorted(
            [(question_len, 0), (num_words - question_len, question_len)]
        ):
            if 0 < size < ngram_size:
                matched[start : start + size] = [True] * size
                if self._judge(matched, question_len):
                    yield size, np.array([start])

    def _verify(
        self,
        question: list[int],
        answer: list[int],
        get_ngrams: Callable[[int], set[tuple]],
    ) -> tuple:
        """Check an item's overlap with a document whose n-grams are given by ``get_ngrams(n)``."""
        config, words = self._matching, question + answer
        matched = [False] * len(words)
        # A question or answer shorter than an n-gram can also match in full, apart from the other.
        for start, span in ((0, words), (0, question), (len(question), answer)):
            size = min(config.run_words, len(span))
            if size and (span is words or size < config.run_words):
                doc_ngrams = get_ngrams(size)
                for pos, ngram in enumerate(_iter_ngrams(span, size), start):
                    if ngram in doc_ngrams:
                        matched[pos : pos + size] = [True] * size
        return self._judge(matched, len(question))

    def _judge(self, matched: list[bool], question_len: int) -> tuple:
        """Return (matched words, question overlap, answer overlap) if contaminated, else ()."""
        config, num_matched = self._matching, sum(matched)
        masks = matched[:question_len], matched[question_len:]
        overlaps = [sum(mask) / len(mask) if mask else None for mask in masks]
        has_min_words = num_matched >= min(config.min_words, len(matched))
        has_min_overlap = any(
            ratio is not None and ratio >= config.min_overlap for ratio in overlaps
        )
        return (
            (num_matched, *overlaps)
            if has_min_words and has_min_overlap or num_matched >= config.sure_words
            else ()
        )


def _score_seeds(
    seeds: np.ndarray,
    entry_ids: np.ndarray,
    posting_keys: np.ndarray,
    impacts: np.ndarray,
) -> np.ndarray:
    """Score each seed against its own index entry. ``posting_keys`` are ``entry << 32 | term``."""
    term_ids = np.sort(seeds, axis=0)
    posting_indices = pc.index_in(
        (entry_ids << 32 | term_ids).ravel(), pa.array(posting_keys)
    )
    weights = (
        pc.take(impacts, posting_indices)
        .fill_null(0)
        .to_numpy()
        .reshape(term_ids.shape)
    )
    # Query terms are deduplicated, so count each term only once.
    return weights.sum(axis=0, where=np.diff(term_ids, axis=0, prepend=-1) > 0)


def _hash_ngrams(terms: list[np.ndarray]) -> np.ndarray:
    """Hash each n-gram to a 64-bit key. ``terms[i]`` holds the i-th term of every n-gram."""
    keys = terms[0].astype(np.uint64)
    for term_ids in terms[1:]:
        keys = splitmix64_mix(keys) + term_ids.astype(np.uint64)
    return keys


def _iter_ngrams(words: list[int], size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(size)))
