"""Count tokens without materializing them, running BPE once per distinct pre-token in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import lengths_to_run_ids, run_sums
from rowtide.llm.bpe import load_tokenizer, read_tokenizer
from rowtide.llm.tasks import (
    SLICE_BYTES,
    Columns,
    select_id_and_text,
    map_batches,
    map_texts,
    checkpoint,
)
from rowtide.operators.joins import lookup_join

# Rows with a null pre-token are document-level rows; their frequency is the partial token count.
_FREQUENCIES_SCHEMA = (
    "doc_id long, variant int, n_bytes long, pre_token binary, frequency long"
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Each document's pre-token frequencies are joined to ``piece_counts`` and summed. The most
    frequent pre-tokens, which would be the join's hot keys, are broadcast up to a limit of
    ``broadcast_bytes``; the rest use a shuffle join. No special tokens are added, and a special
    token that appears in a text counts as one token. Null texts have zero bytes and zero tokens.
    Each input row produces one output row, even if its id is null or duplicated, and empty input
    produces empty output. Texts are never truncated, and other columns are ignored.
    """
    texts_df = select_id_and_text(documents).withColumn("variant", F.hash("text"))
    vocabulary = checkpoint(piece_counts(documents, tokenizer_path), "pre_tokens")
    min_frequency = _min_broadcast_frequency(vocabulary, broadcast_bytes)
    common_pre_tokens = (
        vocabulary.filter(F.col("frequency") >= min_frequency)
        .drop("frequency")
        .toArrow()
    )
    rare_pre_tokens = vocabulary.filter(F.col("frequency") < min_frequency).drop(
        "frequency"
    )

    count_batch = partial(
        _count_pre_tokens,
        definition=read_tokenizer(tokenizer_path),
        common=common_pre_tokens,
    )
    frequencies = map_texts(texts_df, count_batch, _FREQUENCIES_SCHEMA)
    # Document-level rows match nothing. Salt their null join key to spread them across partitions.
    salted_key = F.concat(
        F.lit(b"\xff"), F.concat_ws(" ", "doc_id", "variant").cast("binary")
    )
    salted_df = frequencies.withColumn("pre_token", F.coalesce("pre_token", salted_key))
    return (
        lookup_join(salted_df, rare_pre_tokens, ["pre_token"], "left")
        .groupBy("doc_id", "variant")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.count("n_bytes").alias("copies"),
            F.sum(F.col("frequency") * F.coalesce("pieces", F.lit(1))).alias("total"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .selectExpr("doc_id", "n_bytes", "total DIV copies AS n_tokens")
    )


def piece_counts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``frequency`` and number of BPE ``pieces``."""
    definition = read_tokenizer(tokenizer_path)

    def count_frequencies(batch: pa.RecordBatch) -> Iterator[Columns]:
        pre_tokens = load_tokenizer(definition).pre_tokens(batch["text"])
        yield {
            "pre_token": pre_tokens.vocabulary,
            "frequency": np.bincount(pre_tokens.codes),
        }

    def count_pieces(batch: pa.RecordBatch) -> Iterator[Columns]:
        num_pieces = load_tokenizer(definition).piece_counts(batch["pre_token"])
        yield {
            "pre_token": batch["pre_token"],
            "frequency": batch["frequency"],
            "pieces": num_pieces,
        }

    texts_df = select_id_and_text(documents).select("text")
    partial_counts = map_texts(
        texts_df, count_frequencies, "pre_token binary, frequency long", 2 * SLICE_BYTES
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_batches(
        total_counts, count_pieces, "pre_token binary, frequency long, pieces int"
    )


def _min_broadcast_frequency(vocabulary: DataFrame, limit: int) -> int:
    """Return the lowest power-of-two frequency cutoff whose pre-tokens fit in ``limit`` bytes."""
    frequency_bits = F.length(F.bin("frequency")).alias("bits")
    bucket_sizes = (
        vocabulary.groupBy(frequency_bits)
        .agg(F.sum(F.length("pre_token") + 8))
        .collect()
    )
    for bit_length, size_bytes in sorted(bucket_sizes, reverse=True):
        limit -= size_bytes
        if limit < 0:
            return 1 << bit_length
    return 1


def _count_pre_tokens(
    batch: pa.RecordBatch, definition: str, common: pa.Table
) -> Iterator[Columns]:
    pre_tokens = load_tokenizer(definition).pre_tokens(batch["text"])
    vocab_size = len(pre_tokens.vocabulary)
    num_pieces = np.zeros(vocab_size + 1, np.int64)
    vocab_idx = (
        pc.index_in(common["pre_token"], pre_tokens.vocabulary)
        .fill_null(vocab_size)
        .to_numpy()
    )
    num_pieces[vocab_idx] = common["pieces"].to_numpy()
    token_counts = num_pieces[pre_tokens.codes]
    yield {
        "doc_id": batch["doc_id"],
        "variant": batch["variant"],
        "n_bytes": pc.binary_length(batch["text"]),
        "frequency": run_sums(token_counts, pre_tokens.lengths),
    }

    is_rare = token_counts == 0
    pair_keys = (
        lengths_to_run_ids(pre_tokens.lengths)[is_rare] * vocab_size
        + pre_tokens.codes[is_rare]
    )
    pair_keys, frequency = np.unique(pair_keys, return_counts=True)
    doc_idx, vocab_idx = np.divmod(pair_keys, max(vocab_size, 1))
    yield {
        "doc_id": batch["doc_id"].take(doc_idx),
        "variant": batch["variant"].take(doc_idx),
        "pre_token": pre_tokens.vocabulary.take(vocab_idx),
        "frequency": frequency,
    }
