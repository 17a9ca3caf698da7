"""A Bloom filter of keys stored as a table, so it does not have to fit on a single machine.

It uses a split-block layout (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007). Each key hashes to one block, stored as a table row, and sets one bit in
each of the block's words. At 16 bits per key, the false positive rate is about 0.1%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32


def build_key_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter from the keys of ``df``. Duplicate keys do not affect the result."""
    hashes = df.select(F.xxhash64(*key).alias("_hash"))
    num_blocks = (
        hashes.agg(F.approx_count_distinct("_hash")).first()[0] // _KEYS_PER_BLOCK + 1
    )
    return (
        hashes.groupBy(_block(num_blocks).alias("block"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _key_bit_masks().items()])
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def filter_definitely_absent(
    df: DataFrame, key: Sequence[str], key_filter: DataFrame
) -> DataFrame:
    """Return rows whose key is definitely not in the Bloom filter.

    The key columns must have the same data types as those used to build the filter.
    """
    size_row = key_filter.select("blocks").first()
    if size_row is None:
        return df
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    might_contain = [F.col("block") == _block(size_row.blocks)]
    might_contain += [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _key_bit_masks().items()
    ]
    return hashed.join(key_filter, might_contain, "left_anti").drop("_hash")


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("_hash"), F.lit(num_blocks))


def _key_bit_masks() -> dict[str, Column]:
    """Return a key's single-bit mask for each word, using successive 6-bit chunks of its hash."""
    return {
        word: F.expr(f"shiftleft(1L, CAST(shiftright(_hash, {6 * index}) & 63 AS INT))")
        for index, word in enumerate(_WORDS)
    }
