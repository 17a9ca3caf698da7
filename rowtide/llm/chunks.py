"""Dictionary-encoded corpus chunks and batched key lookups across them.

Jobs that look up a key for every word would shuffle many times their input size with one row per
key. Instead, each chunk deduplicates its keys, packs them into one row per hash bucket, and
receives one row of results from each bucket. This limits skew: even a hot key reaches its bucket
only once per chunk, and the number of buckets scales with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.measures import high_water, total
from rowtide.llm.arrays import to_binary_array, flatten_bytes, find_run_starts
from rowtide.llm.tasks import (
    Columns,
    repartition_round_robin,
    map_batches,
    map_cogroups,
    map_texts,
    checkpoint,
)
from rowtide.llm.words import EncodedWords, join_with_offsets

CHUNK_BYTES = 8 << 20

_SCHEMA = (
    "n_tokens long, doc_ids array<long>, marked array<boolean>, lengths array<long>, "
    "vocabulary binary, codes binary"
)


@dataclass(frozen=True)
class Chunk:
    """A batch of whole documents, with words stored as ``codes`` into a local ``vocabulary``."""

    number: int
    doc_ids: pa.Array
    marked: np.ndarray
    lengths: np.ndarray
    vocabulary: list[bytes]
    codes: np.ndarray

    @classmethod
    def decode(cls, batch: pa.Table | pa.RecordBatch, row_idx: int = 0) -> Chunk:
        byte_planes = np.frombuffer(
            zstandard.decompress(batch["codes"][row_idx].as_py()), np.uint8
        )
        return cls(
            batch["chunk"][row_idx].as_py(),
            batch["doc_ids"][row_idx].values,
            batch["marked"][row_idx].values.to_numpy(zero_copy_only=False),
            batch["lengths"][row_idx].values.to_numpy(),
            zstandard.decompress(batch["vocabulary"][row_idx].as_py()).split(b" ")[:-1],
            np.stack(np.split(byte_planes, 4), axis=1).reshape(-1).view("<i4"),
        )

    def word_hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes for each word in the vocabulary."""
        digests = b"".join(map(xxhash.xxh3_128_digest, self.vocabulary))
        return np.frombuffer(digests, "<u8").reshape(-1, 2)


@dataclass(frozen=True)
class ChunkedCorpus:
    """Corpus chunks, checkpointed to shared storage so they are stable across task retries."""

    chunks: DataFrame
    size: int
    buckets: int

    @classmethod
    def of(cls, df: DataFrame, chunk_bytes: int, lower: bool = False) -> ChunkedCorpus:
        """Encode rows of ``doc_id``, ``text`` and a caller-defined ``marked`` flag into chunks.

        ``lower`` lowercases ASCII letters only.
        """
        encoded_df = map_texts(
            df, partial(_encode_chunk, lower=lower), _SCHEMA, chunk_bytes
        )
        id_cols = {
            "task": F.spark_partition_id(),
            "turn": F.monotonically_increasing_id() % 2**33,
        }
        chunks_df = checkpoint(encoded_df.withColumns(id_cols), "chunks")
        stats_df = chunks_df.agg(
            total("n_tokens"), high_water("task") + 1, high_water("turn") + 1
        )
        n_tokens, n_partitions, max_chunks_per_partition = stats_df.first()
        chunk_id = (F.col("turn") * n_partitions + F.col("task")).cast("int")
        chunks_df = chunks_df.withColumn("chunk", chunk_id).drop(*id_cols)
        # Assuming eight bytes per word, each bucket receives about one chunk's worth of keys.
        return cls(
            chunks_df,
            n_partitions * max_chunks_per_partition,
            1 + 8 * n_tokens // chunk_bytes,
        )

    def map(self, func: Callable[[Chunk], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each chunk and return the resulting rows."""

        def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            return (func(Chunk.decode(batch, row_idx)) for row_idx in range(len(batch)))

        return map_batches(self.chunks, process_batch, schema)

    def map_with(
        self,
        answers: DataFrame,
        func: Callable[[Chunk, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup chunks with ``answers`` by chunk ID and apply ``func`` to each group."""
        chunks_df, answers = (
            repartition_round_robin(df, "chunk", self.size)
            for df in (self.chunks, answers)
        )
        return map_cogroups(
            chunks_df,
            answers,
            ["chunk"],
            lambda left, right: func(Chunk.decode(left), right),
            schema,
        )


class BucketRouting:
    """Hash-partitions a chunk's keys: ``order`` sorts by bucket, ``bounds`` holds the offsets."""

    def __init__(self, hashes: np.ndarray, buckets: int) -> None:
        bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        self.order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[self.order])
        self.buckets = bucket_ids[self.order[starts]].astype(np.int64)
        self.bounds = np.append(starts, len(bucket_ids))

    def pack(self, values: np.ndarray) -> pa.Array:
        """Pack fixed-width values, one per key, into one binary value per bucket."""
        return to_binary_array(np.take(values, self.order, axis=0), self.bounds)

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Restore bucket-sorted values to the original key order."""
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return np.take(values, inverse_order, axis=0)


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> Columns:
    """Pack a count matrix, split at row ``offsets``, into binary columns ``small`` and ``large``.

    Most counts fit in one byte of ``small``; the sentinel 255 refers to the next ``large`` value.
    """
    flat = counts.reshape(-1)
    offsets = offsets * counts.shape[1]
    overflow = np.flatnonzero(flat >= 255)
    return {
        "small": to_binary_array(np.minimum(flat, 255).astype(np.uint8), offsets),
        "large": to_binary_array(
            flat[overflow].astype("<i8"), np.searchsorted(overflow, offsets)
        ),
    }


def unpack_counts(table: pa.Table, n_cols: int) -> np.ndarray:
    """Reconstruct a count matrix from the output of ``pack_counts``."""
    small = flatten_bytes(table["small"])[0]
    counts = small.astype(np.int64)
    counts[small == 255] = flatten_bytes(table["large"])[0].view("<i8")
    return counts.reshape(-1, n_cols)


def _encode_chunk(batch: pa.RecordBatch, lower: bool) -> Iterator[Columns]:
    words = EncodedWords.of(pc.ascii_lower(batch["text"]) if lower else batch["text"])
    # Byte-shuffle the codes: their high bytes are mostly zero and compress better when contiguous.
    byte_planes = words.codes.astype("<i4").view(np.uint8).reshape(-1, 4).T
    yield {
        "n_tokens": [len(words.codes) + len(batch)],
        "doc_ids": [batch["doc_id"].to_pylist()],
        "marked": [batch["marked"].to_pylist()],
        "lengths": [words.lengths],
        "vocabulary": [zstandard.compress(join_with_offsets(words.vocabulary)[0], 1)],
        "codes": [zstandard.compress(np.ascontiguousarray(byte_planes).tobytes(), 1)],
    }
