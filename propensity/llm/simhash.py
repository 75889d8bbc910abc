"""Near-duplicate detection with SimHash and an exact Hamming distance search.

Fingerprints are deduplicated, then compared in tiles using XOR and popcount. Tiles are sorted by
popcount, and a pair of tiles is skipped if their popcounts differ by more than the radius, since it
cannot contain a match.

An all-pairs comparison would be quadratic in the corpus size, so fingerprints are only compared
within buckets: if the bits are split into ``b`` bands, two fingerprints within Hamming distance
``r`` agree on at least ``b - r`` of them, and each such combination of bands defines a bucket key.
A bucket too large for one task is split into blocks (``panel`` in column names), and the block
pairs are distributed across tasks. No matching pair is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from propensity.functions.columns import literal_array
from propensity.llm.batches import group_bounds, rebatch_by_group
from propensity.llm.components import connected_components
from propensity.llm.tables import (
    arrow_function,
    join_results,
    utf8_bytes,
    document_key,
    unused_column_name,
    map_batches,
)
from propensity.runtime import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE = 256
BLOCK_SIZE = 4096
# Chunks end on word boundaries and are small enough that per-bit vote counts fit in uint16.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
BLOCK_PAIR_KEYS = ["bucket", "first_panel", "second_panel"]


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null texts and texts without words have fingerprint 0
    and are matched like any other. Rows with null ids are matched too, but ``component_id`` is null
    only if every id in the component is null.
    """
    return _assign_groups(documents, shingle_words, radius).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, even if it is duplicated."""
    key_col = unused_column_name(documents, "key")
    row_num_col = unused_column_name(documents, "copy")
    groups_df = _assign_groups(documents, shingle_words, radius)
    canonical_df = materialize(
        groups_df.select(col("leader").alias(key_col)).distinct()
    )
    # The join reuses the window's shuffle only if both join keys have exactly the same type.
    return (
        documents.withColumn(
            key_col, document_key().cast(canonical_df.schema[key_col].dataType)
        )
        .withColumn(
            row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        .filter(col(row_num_col) == 1)
        .join(canonical_df, key_col)
        .drop(key_col, row_num_col)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle is
    treated as a single shingle.
    """
    votes, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(
        np.packbits(2 * votes > num_shingles, bitorder="little"), "little"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = RADIUS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be a materialized DataFrame of distinct ``fingerprint`` values.
    """
    masks = literal_array(bucket_masks(fingerprints.count(), radius), "long")
    bucketed_df = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
        bit_count("fingerprint").alias("ones"),
    )
    return (
        _replicate_to_block_pairs(bucketed_df, radius, block_size)
        .repartition(*BLOCK_PAIR_KEYS)
        .sortWithinPartitions(
            *BLOCK_PAIR_KEYS, "in_second", bit_count("fingerprint"), "fingerprint"
        )
        .transform(
            map_batches,
            partial(_link_block_pairs, radius=radius),
            "node long, other long",
        )
    )


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` agree on at least one.

    Uses the fewest bands that reduce the expected bucket size to a quarter of ``BLOCK_SIZE``. The
    number of bands affects only performance, never the results.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    num_bands = radius + 1
    while num_bands < 64 and num_fingerprints > BLOCK_SIZE / 4 * 2 ** (
        64 * (num_bands - radius) / num_bands
    ):
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(band_masks, num_bands - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``radius``, per tile, for two arrays sorted by popcount.

    If both arguments are the same array, only tiles on and above the diagonal are compared.
    """
    left_popcounts = np.bitwise_count(left).astype(int)
    right_popcounts = np.bitwise_count(right).astype(int)
    for row in range(0, len(left), TILE):
        rows = slice(row, row + TILE)
        min_popcount = left_popcounts[row] - radius
        max_popcount = left_popcounts[rows][-1] + radius
        for column in range(row if left is right else 0, len(right), TILE):
            columns = slice(column, column + TILE)
            if (
                right_popcounts[column] <= max_popcount
                and right_popcounts[columns][-1] >= min_popcount
            ):
                distances = np.bitwise_count(left[rows, None] ^ right[columns])
                row_offsets, col_offsets = np.divmod(
                    np.flatnonzero(distances <= radius), distances.shape[1]
                )
                yield row + row_offsets, column + col_offsets


def _assign_groups(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``leader``."""

    @arrow_function("long")
    def simhash(texts: pa.Array) -> pa.Array:
        unsigned_hashes = [fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(np.array(unsigned_hashes, np.uint64).view(np.int64))

    hashed_df = materialize(
        documents.select(
            document_key().alias("key"), simhash(utf8_bytes()).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(_first_key().alias("key"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius)
    ).withColumnRenamed("node", "key")
    components_df = join_results(distinct_df, col("fingerprint"), roots_df)
    root = coalesce("root", "fingerprint")
    canonical_df = components_df.groupBy(root.alias("group")).agg(
        _first_key().alias("leader")
    )
    lookup_df = join_results(
        components_df, root, canonical_df.withColumnRenamed("group", "key")
    )
    return join_results(
        hashed_df,
        col("fingerprint"),
        lookup_df.select(lookup_df.fingerprint.alias("key"), "leader"),
    )


def _first_key() -> Column:
    return min_by("key", struct(isnull("key.doc_id"), "key"))


def _replicate_to_block_pairs(
    bucketed_df: DataFrame, radius: int, block_size: int
) -> DataFrame:
    """Replicate each row to every pairing of its own block with a block that may hold a match.

    Rows are positioned within a bucket by popcount, using only aggregated counts: among rows with
    equal popcount, a hash determines the position. A bucket that fits in one block produces the
    single pair (0, 0).
    """
    popcount_window = Window.partitionBy("bucket").orderBy("ones")
    radius_window = popcount_window.rangeBetween(-radius, radius)
    oversized_buckets_df = (
        bucketed_df.groupBy("bucket", "ones")
        .agg(count("*").alias("size"))
        .withColumn("total", F.sum("size").over(Window.partitionBy("bucket")))
        .filter(col("total") > block_size)
        .withColumn("before", F.sum("size").over(popcount_window) - col("size"))
        .select(
            struct("bucket", "ones").alias("key"),
            "before",
            "size",
            F.min("before").over(radius_window).alias("nearest"),
            F.max(col("before") + col("size") - 1)
            .over(radius_window)
            .alias("farthest"),
        )
    )

    def get_block_index(position: Column) -> Column:
        return coalesce(floor(position / block_size), lit(0))

    own_block = get_block_index(col("before") + pmod(xxhash64("fingerprint"), "size"))
    candidate_blocks = sequence(
        get_block_index(col("nearest")), get_block_index(col("farthest"))
    )
    return (
        join_results(bucketed_df, struct("bucket", "ones"), oversized_buckets_df)
        .select(
            "bucket",
            "fingerprint",
            own_block.alias("own"),
            explode(candidate_blocks).alias("partner"),
        )
        .select(
            "bucket",
            least("own", "partner").alias("first_panel"),
            greatest("own", "partner").alias("second_panel"),
            (col("own") > col("partner")).cast("byte").alias("in_second"),
            "fingerprint",
        )
    )


def _link_block_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per row, to its union-find root, regardless of how many pairs match."""
    for batch in rebatch_by_group(batches, BLOCK_PAIR_KEYS):
        signed_hashes = batch["fingerprint"].to_numpy()
        in_second = batch["in_second"].to_numpy()
        unsigned_hashes = signed_hashes.view(np.uint64)
        is_self_pair = (
            batch["first_panel"].to_numpy() == batch["second_panel"].to_numpy()
        )
        roots = np.arange(batch.num_rows)
        for start, stop in pairwise(group_bounds(batch, BLOCK_PAIR_KEYS)):
            right_start = stop - np.count_nonzero(in_second[start:stop])
            left = unsigned_hashes[start:right_start]
            right, right_offset = (
                (left, 0)
                if is_self_pair[start]
                else (unsigned_hashes[right_start:stop], len(left))
            )
            local_roots = np.arange(stop - start)
            for left_indices, right_indices in find_pairs_within_radius(
                left, right, radius
            ):
                _union_components(
                    local_roots, left_indices, right_offset + right_indices
                )
            roots[start:stop] = start + local_roots
        has_edge = signed_hashes[roots] != signed_hashes
        yield pa.record_batch(
            {"node": signed_hashes[has_edge], "other": signed_hashes[roots[has_edge]]}
        )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each (``src``, ``dst``) pair in place, with full path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]
