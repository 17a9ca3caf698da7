"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each sequence has limits on its tokens, segments and loss tokens. It is filled greedily by adding
the piece whose demand vector has the largest dot product with the remaining capacity
(Panigrahy, Talwar, Uyeda and Wieder, 2011).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    lengths_to_run_ids,
    run_sums,
    slices,
)
from rowtide.llm.bpe import load_tokenizer, read_tokenizer
from rowtide.llm.tasks import (
    SLICE_BYTES,
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    checkpoint,
    sanitize_text,
)

_PIECES_SCHEMA = (
    "example_id long, start long, length long, loss_tokens long, example_tokens long, "
    "ids binary, loss_mask binary"
)
_PACKED_SCHEMA = f"{_PIECES_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments (pieces) and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_documents(
    documents: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Pack documents into sequences, appending ``end_id`` to each. All tokens contribute to loss.

    Examples that fit in a sequence are not split. Longer ones are split into the longest pieces
    that fit, without truncation. Returns one row per piece: ``doc_id``, ``start`` and ``length`` in
    its example, ``loss_tokens``, ``example_tokens``, ``ids`` (little-endian unsigned 32-bit),
    ``loss_mask`` (one byte per token), ``sequence_id`` and ``offset`` in that sequence.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, each packed independently.
    This mixes sources and duplicates, and makes the result independent of input partitioning.
    Null text yields only the end token. Rows with null or duplicate ids are still packed. Ties
    between pieces go to the smaller id. Other columns are ignored; empty input gives empty output.
    """
    turn = F.struct("text", F.lit(True).alias("loss"))
    examples = select_id_and_text(documents).select(
        F.col("doc_id").alias("example_id"),
        F.array(turn).alias("turns"),
        F.octet_length("text").alias("size"),
    )
    packed = _pack_examples(examples, limits, tokenizer_path, end_id, pool_pieces)
    return packed.withColumnRenamed("example_id", "doc_id")


def pack_conversations(
    turns: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    end_id: int = 0,
    pool_pieces: int = 4096,
    turns_per_part: int = 256,
) -> DataFrame:
    """Pack instruction data with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Every turn ends with ``end_id``, and only turns from ``loss_roles`` contribute to loss. The
    output matches ``pack_documents``, with ``conv_id`` and ``part`` in place of ``doc_id``. Each
    range of ``turns_per_part`` turn numbers is a separate example, so no task has to hold an
    unbounded conversation. Rows are deduplicated by conversation and turn, keeping the greatest
    (role, text). Null ids form one conversation, a null turn becomes -1, a null role is masked
    from the loss, and null text is treated as empty.
    """
    message = F.max(F.struct("role", sanitize_text("text").alias("text"))).alias("said")
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn")
    deduplicated = turns.groupBy(
        F.col("conv_id").cast("long").alias("example_id"), turn_number
    ).agg(message)
    is_loss_role = F.coalesce(
        F.col("said.role").isin(list(loss_roles)), F.lit(False)
    ).alias("loss")
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part")
    examples = deduplicated.groupBy("example_id", part).agg(
        F.sort_array(F.collect_list(F.struct("turn", "said.text", is_loss_role))).alias(
            "turns"
        ),
        F.sum(F.octet_length("said.text") + 1).alias("size"),
    )
    packed = _pack_examples(
        checkpoint(examples, "conversations"),
        limits,
        tokenizer_path,
        end_id,
        pool_pieces,
    )
    return packed.withColumnRenamed("example_id", "conv_id")


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Build training rows with ``sequence_id``, ``ids``, ``loss_mask`` and ``segment_lengths``.

    A sequence is padded to ``length`` tokens unless its own length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("p"), F.sum("length").alias("n")
    )
    pad_length = (
        F.when(F.bit_count("n") == 1, 0).otherwise(length - F.col("n")).cast("int")
    )

    def concat_and_pad(column: str, pad_value: bytes):
        parts = F.concat(f"p.{column}", F.array_repeat(F.lit(pad_value), pad_length))
        return F.aggregate(
            parts, F.lit(b""), lambda acc, part: F.concat(acc, part)
        ).alias(column)

    return grouped.select(
        "sequence_id",
        concat_and_pad("ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", b"\0"),
        F.col("p.length").alias("segment_lengths"),
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items (columns of ``demands``) and return their bins and first-dimension offsets.

    Dimensions are normalised by capacity and weighted by total demand, so the most constrained
    dimension dominates. Ties go to the earlier item.
    """
    num_items = demands.shape[1]
    bins = np.zeros(num_items, np.int64)
    offsets = np.zeros(num_items, np.int64)
    # Skip the search for items too large to share a bin with even the smallest item.
    needs_own_bin = (
        demands + demands.min(axis=1, keepdims=True) > capacity[:, None]
    ).any(axis=0)
    current_bin = int(needs_own_bin.sum())
    bins[needs_own_bin] = np.arange(current_bin)
    items = np.flatnonzero(~needs_own_bin)
    demands = np.ascontiguousarray(demands[:, items])
    normalised = demands / capacity[:, None]
    weighted = normalised * (normalised.sum(axis=1) / capacity)[:, None]

    unassigned = np.ones(len(items), bool)
    remaining_capacity = capacity.copy()
    for _ in items:
        fits = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining_capacity = capacity.copy()
            fits = unassigned
        best_idx = np.argmax(
            (weighted * remaining_capacity[:, None]).sum(axis=0) * fits
        )
        bins[items[best_idx]], offsets[items[best_idx]] = (
            current_bin,
            capacity[0] - remaining_capacity[0],
        )
        unassigned[best_idx] = False
        remaining_capacity -= demands[:, best_idx]
    return bins, offsets


def _pack_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    tokenizer_path: str | None,
    end_id: int,
    pool_pieces: int,
) -> DataFrame:
    num_examples, total_bytes = examples.agg(F.count("*"), F.sum("size")).first()
    # Assume about three bytes per token. The estimate only affects pool sizes.
    estimated_pieces = num_examples + (total_bytes or 0) // (
        3 * min(limits.tokens, limits.loss_tokens)
    )
    pools = 1 + estimated_pieces // pool_pieces

    schema_prefix = "part long, " if "part" in examples.columns else ""
    split_fn = partial(
        _tokenize_and_split,
        definition=read_tokenizer(tokenizer_path),
        limits=limits,
        end_id=end_id,
    )
    pieces = map_batches(examples, split_fn, schema_prefix + _PIECES_SCHEMA)
    piece_hash = F.xxhash64(*pieces.drop("ids", "loss_mask").columns)
    pooled = pieces.withColumn("pool", F.pmod(piece_hash, F.lit(pools)).cast("int"))
    pack_fn = partial(_pack_pool, limits=limits, pools=pools)
    return map_groups(pooled, "pool", pools, pack_fn, schema_prefix + _PACKED_SCHEMA)


def _tokenize_and_split(
    batch: pa.RecordBatch, definition: str, limits: SequenceLimits, end_id: int
) -> Iterator[Columns]:
    for chunk in slices(batch["size"].to_numpy(), 2 * SLICE_BYTES):
        examples = batch[chunk]
        turns = examples["turns"].flatten()
        token_ids, token_counts = load_tokenizer(definition).encode(turns.field("text"))
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype("<u4")
        loss_mask = np.repeat(
            turns.field("loss").to_numpy(zero_copy_only=False), token_counts + 1
        )
        example_lengths = run_sums(
            token_counts + 1, examples["turns"].value_lengths().to_numpy()
        )

        example_offsets = lengths_to_offsets(example_lengths)
        loss_cumsum = lengths_to_offsets(loss_mask)
        piece_offsets = [0]
        for end in example_offsets[1:].tolist():
            while (start := piece_offsets[-1]) < end:
                loss_limit_end = (
                    np.searchsorted(
                        loss_cumsum, loss_cumsum[start] + limits.loss_tokens, "right"
                    )
                    - 1
                )
                piece_offsets.append(
                    min(end, start + limits.tokens, int(loss_limit_end))
                )
        piece_offsets = np.array(piece_offsets)
        example_idx = lengths_to_run_ids(
            np.diff(np.searchsorted(piece_offsets, example_offsets))
        )
        keys = examples.drop_columns(["turns", "size"]).take(example_idx)
        yield {
            **dict(zip(keys.column_names, keys.columns)),
            "start": piece_offsets[:-1] - example_offsets[example_idx],
            "length": np.diff(piece_offsets),
            "loss_tokens": np.diff(loss_cumsum[piece_offsets]),
            "example_tokens": example_lengths[example_idx],
            "ids": to_binary_array(token_ids, piece_offsets),
            "loss_mask": to_binary_array(loss_mask.view(np.uint8), piece_offsets),
        }


def _pack_pool(pool: pa.Table, limits: SequenceLimits, pools: int) -> Columns:
    pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
    tokens = pool["length"].to_numpy()
    loss_tokens = pool["loss_tokens"].to_numpy()
    demands = np.stack([tokens, np.ones_like(tokens), loss_tokens])
    bins, offsets = pack_bins(demands, np.array(astuple(limits)))
    return {
        **dict(zip(pool.column_names, pool.columns)),
        "sequence_id": bins * pools + pool["pool"][0].as_py(),
        "offset": offsets,
    }
