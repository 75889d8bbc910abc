"""Partition documents by metadata into shards of nearly equal byte size, using a k-d tree.

The tree is built level by level. Each node is split along its widest dimension at the weighted
median, so that each child receives bytes in proportion to its number of leaves. The medians are
exact. They are computed for all nodes of a level at once by iterative histogram refinement, so no
task sorts a node's rows, and only one row per node is collected to the driver.

Along a dimension, rows are ordered by a 63-bit sort key: their coordinate, then a hash of their
text, then a hash of their id. Heavily skewed values can therefore be split like any other, and
duplicate texts with equal metadata stay adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from propensity.functions.columns import column, literal_array
from propensity.llm.tables import text_or_empty
from propensity.operators.ordered import (
    RangeBuckets,
    with_running_totals,
    cumulative_window,
)
from propensity.runtime import materialize

RECORD_OVERHEAD = 16
MAX_SHARDS = 1 << 20
COORDINATE_BITS, TEXT_BITS, ID_BITS = 16, 24, 23
HISTOGRAM_BITS = 12
GROUP_SLACK = 0.01
SPLIT_TYPE = "struct<dimension: int, low: double, high: double, last_key: long>"
SEARCH_TYPE = "struct<first: long, last: long, wanted: long, bin_bits: int>"


class Split(NamedTuple):
    """A node's split dimension, its bounds in that dimension, and the left child's maximum key."""

    dimension: int
    low: float
    high: float
    last_key: int | None = None


@dataclass(frozen=True)
class KdTree:
    """A fitted partitioning of the metadata space, which can also be applied to new documents.

    The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. A node without a
    split routes all its rows to the right child.
    """

    dimensions: tuple[str, ...]
    shards: int
    splits: Mapping[int, Split]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        dimensions: Sequence[str],
        shards: int | None = None,
        target_bytes: int | None = None,
    ) -> KdTree:
        """Fit a tree with ``shards`` balanced leaves, or with about ``target_bytes`` per leaf.

        Numeric values are used directly as coordinates and other values are hashed; null and NaN
        sort first. A dimension's width is normalized by its width in the whole corpus, with ties
        going to the first dimension. Duplicate texts with equal metadata are split across shards
        only if their total size exceeds both the largest document and ``GROUP_SLACK`` of a shard.
        Exact duplicate rows are never split. With too few documents, some shards stay empty.
        """
        if (shards is None) == (target_bytes is None) or not dimensions:
            raise ValueError("Give some dimensions, and either shards or target_bytes")
        points = materialize(
            documents.select(*_point_columns(documents, dimensions), record_size())
        )
        total_bytes, max_record_bytes = (
            points.agg(F.sum("size"), F.max("size")).fillna(0).first()
        )
        shards = (
            max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
        )
        if not 0 < shards <= MAX_SHARDS:
            raise ValueError(
                f"There must be from 1 to {MAX_SHARDS} shards, not {shards}"
            )
        tolerance_bytes = max(max_record_bytes, GROUP_SLACK * total_bytes / shards)

        splits, root_box = {}, None
        for _ in range(_depth(shards)):
            boxes = _bounding_boxes(points, len(dimensions))
            root_box = root_box or boxes.get(1)
            level_splits, left_bytes = {}, {}
            for node, box in boxes.items():
                if (num_leaves := len(_shards_below(node, shards))) > 1:
                    level_splits[node] = box.widest(root_box)
                    left_bytes[node] = box.size * (num_leaves // 2) // num_leaves
            key = _key(
                struct("coordinates", "tie"),
                _lookup_by_node(level_splits, SPLIT_TYPE, col("node")),
            )
            keyed_df = materialize(points.withColumn("key", key))
            for node, median in _weighted_medians(
                keyed_df, left_bytes, tolerance_bytes
            ).items():
                splits[node] = level_splits[node]._replace(last_key=median)
            split = _lookup_by_node(splits, SPLIT_TYPE, col("node"))
            points = keyed_df.withColumn("node", _child(col("node"), col("key"), split))
        return cls(tuple(dimensions), shards, splits)

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by id.

        Null ids sort first, and duplicate rows get consecutive slots. The rows are shuffled once.
        """

        def descend(point: Column, _: Column) -> Column:
            split = _lookup_by_node(self.splits, SPLIT_TYPE, point["node"])
            return point.withField(
                "node", _child(point["node"], _key(point, split), split)
            )

        depth = _depth(self.shards)
        root = struct(_point_columns(documents, self.dimensions))
        leaf = (
            aggregate(literal_array(range(depth), "int"), root, descend)["node"]
            - 2**depth
        )
        shard_by_leaf = [
            _shards_below(2**depth + index, self.shards).start
            for index in range(2**depth)
        ]
        sharded_df = documents.select(
            struct(*map(column, documents.columns)).alias("row"),
            "doc_id",
            get(literal_array(shard_by_leaf, "int"), leaf).alias("shard"),
            lit(1).cast("long").alias("rows"),
        )
        numbered_df = with_running_totals(
            sharded_df, RangeBuckets.of(documents, "doc_id"), ["shard"], ["rows"]
        )
        passthrough_cols = [
            name for name in documents.columns if name.lower() not in ("shard", "slot")
        ]
        return numbered_df.select(
            *[col("row")[name].alias(name) for name in passthrough_cols],
            "shard",
            (col("rows_through") - 1).alias("slot"),
        )


def record_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length plus ``RECORD_OVERHEAD``."""
    return (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by ``shard``, with a contiguous range of slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(folder, partitionBy="shard")


class _BoundingBox(NamedTuple):
    size: int
    lows: list[float]
    highs: list[float]

    def widest(self, root_box: _BoundingBox) -> Split:
        relative_widths = [
            (high - low) / (root_high - root_low or 1)
            for low, high, root_low, root_high in zip(
                self.lows, self.highs, root_box.lows, root_box.highs
            )
        ]
        dimension = relative_widths.index(max(relative_widths))
        return Split(dimension, self.lows[dimension], self.highs[dimension])


class _MedianSearch(NamedTuple):
    """The key range containing a node's median, and the median's byte offset within that range."""

    first: int
    last: int
    wanted: int
    bin_bits: int

    @classmethod
    def among(cls, first: int, last: int, target_offset: int) -> _MedianSearch:
        """Create a search over a key range, binning on id bits only once all higher bits match."""
        unresolved_bits = (first ^ last).bit_length()
        min_bin_bits = ID_BITS if unresolved_bits > ID_BITS else 0
        return cls(
            first,
            last,
            target_offset,
            max(unresolved_bits - HISTOGRAM_BITS, min_bin_bits),
        )


def _point_columns(documents: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Return a row's ``coordinates``, its key's tie-breaker bits (``tie``) and the root ``node``."""

    def to_coordinate(name: str) -> Column:
        value = column(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            return when(F.abs(value.cast("double")) < 1e300, value.cast("double"))
        return when(value.isNotNull(), xxhash64(value).cast("double"))

    text_hash = pmod(xxhash64(text_or_empty()), 1 << TEXT_BITS)
    tie_breaker = shiftleft(text_hash, ID_BITS) + pmod(xxhash64("doc_id"), 1 << ID_BITS)
    coordinates = array(*map(to_coordinate, dimensions))
    return [
        coordinates.alias("coordinates"),
        tie_breaker.alias("tie"),
        lit(1).alias("node"),
    ]


def _depth(shards: int) -> int:
    return (shards - 1).bit_length()


def _shards_below(node: int, shards: int) -> range:
    if node == 1:
        return range(shards)
    parent_shards = _shards_below(node // 2, shards)
    return (
        parent_shards[len(parent_shards) // 2 :]
        if node % 2
        else parent_shards[: len(parent_shards) // 2]
    )


def _bounding_boxes(points: DataFrame, num_dimensions: int) -> dict[int, _BoundingBox]:
    axes = [col("coordinates")[index] for index in range(num_dimensions)]
    bounds = [
        array([coalesce(agg_fn(axis), lit(0.0)) for axis in axes])
        for agg_fn in (F.min, F.max)
    ]
    node_stats_df = points.groupBy("node").agg(F.sum("size"), *bounds)
    return {node: _BoundingBox(*box) for node, *box in node_stats_df.collect()}


def _lookup_by_node(
    entries: Mapping[int, Split | _MedianSearch], entry_type: str, node: Column
) -> Column:
    """Return a node's entry, or null. The entries, fewer than the shards, are a plan literal."""
    node_ids = range(max(entries, default=0) + 1)
    lookup = [
        entries[node_id]._asdict() if node_id in entries else None
        for node_id in node_ids
    ]
    return get(literal_array(lookup, entry_type), node)


def _key(point: Column, split: Column) -> Column:
    """Return a row's sort key along its node's split dimension."""
    value = get(point["coordinates"], split["dimension"])
    normalized = try_divide(value - split["low"], split["high"] - split["low"])
    clamped = least(greatest(normalized, lit(0.0)), lit(1.0))
    quantized = floor(clamped * ((1 << COORDINATE_BITS) - 1))
    return shiftleft(quantized, TEXT_BITS + ID_BITS) + point["tie"]


def _child(node: Column, key: Column, split: Column) -> Column:
    return 2 * node + when(key <= split["last_key"], 0).otherwise(1)


def _weighted_medians(
    keyed_df: DataFrame, left_bytes: dict[int, int], tolerance_bytes: float
) -> dict[int, int]:
    """For each node, find the key at which the cumulative size is closest to its ``left_bytes``."""
    searches = {
        node: _MedianSearch.among(0, 2**63 - 1, target)
        for node, target in left_bytes.items()
    }
    medians = {}
    while searches:
        bins = _median_bins(keyed_df, searches)
        searches = {}
        for node, first, last, size, target_offset in bins:
            is_single_text = first >> ID_BITS == last >> ID_BITS
            if first == last or (is_single_text and size <= tolerance_bytes):
                medians[node] = last if 2 * target_offset >= size else first - 1
            else:
                searches[node] = _MedianSearch.among(first, last, target_offset)
    return medians


def _median_bins(
    keyed_df: DataFrame, searches: Mapping[int, _MedianSearch]
) -> list[tuple]:
    """Return the histogram bin containing each search's target byte, and the offset within it."""
    search = _lookup_by_node(searches, SEARCH_TYPE, col("node"))
    key = col("key")
    preceding_bytes = F.sum("size").over(cumulative_window(["node"], "first")) - col(
        "size"
    )
    return (
        keyed_df.filter(key.between(search["first"], search["last"]))
        .groupBy("node", call_function("shiftright", key, search["bin_bits"]))
        .agg(
            F.min(key).alias("first"),
            F.max(key).alias("last"),
            F.sum("size").alias("size"),
        )
        .select(
            "node",
            "first",
            "last",
            "size",
            (search["wanted"] - preceding_bytes).alias("within"),
        )
        .filter(col("within").between(1, col("size")))
        .collect()
    )
