"""A blocked Bloom filter: each key sets one bit in every word of a single cache line."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from propensity.llm.tables import arrow_function

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
MAX_BYTES = 64 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter with no false negatives and a 0.1% false positive rate at 16 bits per key."""

    block_count: int
    blocks: Broadcast

    @classmethod
    def build(
        cls, keys_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> BlockedBloomFilter:
        """Build the filter by aggregating the ``key`` column, and broadcast its blocks.

        The size is capped at ``max_bytes``. Beyond that, more keys raise the false positive rate.
        """
        required_blocks = math.ceil(
            keys_df.count() * BITS_PER_KEY / (64 * WORDS_PER_BLOCK)
        )
        block_count = max(min(required_blocks, max_bytes // (8 * WORDS_PER_BLOCK)), 1)
        block, pattern = _hashes(col("key"), block_count)
        word_aggs = [
            bit_or(expr(f"shiftleft(1L, int(shiftright(pattern, {6 * word}) & 63))"))
            for word in range(WORDS_PER_BLOCK)
        ]
        hashed_df = keys_df.select(block.alias("block"), pattern.alias("pattern"))
        block_ids, *columns = (
            hashed_df.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        blocks = np.zeros((block_count, WORDS_PER_BLOCK), np.int64)
        blocks[block_ids.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in columns]
        )
        return cls(block_count, keys_df.sparkSession.sparkContext.broadcast(blocks))

    def might_contain(self, key: Column) -> Column:
        blocks = self.blocks

        @arrow_function("boolean")
        def probe(block: pa.Array, pattern: pa.Array) -> pa.Array:
            bit_positions = (
                pattern.to_numpy()[:, None] >> 6 * np.arange(WORDS_PER_BLOCK)
            ) & 63
            return pa.array(
                ((blocks.value[block.to_numpy()] >> bit_positions) & 1).all(axis=1)
            )

        return probe(*_hashes(key, self.block_count))


def _hashes(key: Column, block_count: int) -> tuple[Column, Column]:
    """Return the key's block index and a second hash that encodes a 6-bit position per word."""
    return pmod(xxhash64(key), block_count), xxhash64(key, lit(1))
