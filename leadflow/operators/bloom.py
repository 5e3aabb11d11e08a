"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond one machine.

A key hashes to one block and sets one bit in each of the block's words. Building the filter is an
aggregation and probing it is a join on the block number. Spark broadcasts the filter when it is small enough.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.joins import lookup_join

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 1 in 3,000.
BITS_PER_KEY = 20

_BLOCK_BITS = 64 * WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter backed by ``blocks``, which has ``block_count`` rows with the columns ``block`` and ``words``."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, keys_df: DataFrame, key_col: str, key_count: int) -> "BloomFilter":
        """Build a filter sized for ``key_count`` distinct keys; the keys themselves are not stored."""
        block_count = max(1, math.ceil(key_count * BITS_PER_KEY / _BLOCK_BITS))
        key_masks_df = keys_df.select(
            _block(key_col, block_count).alias("block"),
            F.expr(f"array({_block_masks_sql(key_col)}) AS words"),
        )
        empty_blocks_df = keys_df.sparkSession.range(block_count).selectExpr(
            "id", f"array_repeat(0L, {WORDS_PER_BLOCK})"
        )
        words_sql = ", ".join(
            f"bit_or(words[{word_idx}])" for word_idx in range(WORDS_PER_BLOCK)
        )
        return cls(
            key_masks_df.union(empty_blocks_df)
            .groupBy("block")
            .agg(F.expr(f"array({words_sql}) AS words")),
            block_count,
        )

    @classmethod
    def from_blocks(cls, blocks_df: DataFrame) -> "BloomFilter":
        """Load a filter from a stored ``blocks`` table."""
        return cls(blocks_df, blocks_df.count())

    @property
    def size_bytes(self) -> int:
        return self.block_count * 8 * (WORDS_PER_BLOCK + 1)

    def screen(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the membership flag ``output_col``: true for all inserted keys and rare false positives; false for null."""
        all_bits_set_sql = " AND ".join(
            f"(words[{word_idx}] & {_mask_sql(key_col, word_idx)}) != 0"
            for word_idx in range(WORDS_PER_BLOCK)
        )
        joined_df = lookup_join(
            df.withColumn("block", _block(key_col, self.block_count)),
            self.blocks,
            "block",
        )
        return joined_df.withColumn(
            output_col, F.expr(f"{key_col} IS NOT NULL AND {all_bits_set_sql}")
        ).drop("block", "words")


def _block(key_col: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(block_count))


def _mask_sql(key_col: str, word_idx: int) -> str:
    """Return SQL for the key's bitmask in one word, using six bits of a second hash as the bit position."""
    return f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key_col}, 1), {6 * word_idx}) & 63))"


def _block_masks_sql(key_col: str) -> str:
    return ", ".join(
        _mask_sql(key_col, word_idx) for word_idx in range(WORDS_PER_BLOCK)
    )
