"""Range-partition a corpus by document id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from propensity.llm.tables import ROW_OVERHEAD_BYTES, text_or_empty
from propensity.operators.ordered import RANGE_COLUMN, RangeBuckets

BLOCK_BYTES = 32 << 20
MAX_BLOCKS = 1 << 15
SAMPLES_PER_BLOCK = 16


def ordered_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id`` and ``text``, globally sorted in partitions of about ``block_bytes`` each.

    Null ids sort first, and ties are broken by text. Blocks exceed ``block_bytes`` when there would
    otherwise be more than ``MAX_BLOCKS``. Unlike ``repartitionByRange``, the boundaries balance
    bytes rather than row counts and depend only on the data, so the partitioning is deterministic.
    """
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    bounds = _sample_block_boundaries(docs, block_bytes)
    bucketed_df = (
        RangeBuckets("doc_id", bounds).assign(df)
        if bounds
        else df.withColumn(RANGE_COLUMN, lit(0))
    )
    partition_id = coalesce(col(RANGE_COLUMN).cast("int"), lit(0))
    partitioned_df = bucketed_df.repartitionById(len(bounds) + 1, partition_id)
    return partitioned_df.sortWithinPartitions("doc_id", "text").drop(RANGE_COLUMN)


def _sample_block_boundaries(docs: DataFrame, block_bytes: int) -> tuple[float, ...]:
    """Return boundary ids about ``block_bytes`` apart, using size-weighted hash sampling."""
    row_bytes = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    sample_key = (
        pmod(xxhash64("doc_id"), max(block_bytes // SAMPLES_PER_BLOCK, 1)) / row_bytes
    )
    sample_df = (
        docs.select(
            col("doc_id").cast("double").alias("doc_id"), sample_key.alias("draw")
        )
        .filter(isnotnull("doc_id") & (col("draw") < 1))
        .orderBy("draw", "doc_id")
        .limit(MAX_BLOCKS * SAMPLES_PER_BLOCK)
    )
    ids = np.sort(sample_df.toArrow()["doc_id"].to_numpy())
    return tuple(np.unique(ids[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]).tolist())
