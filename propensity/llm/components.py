"""Distributed connected components for graphs of any size.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It takes O(log^2 n) iterations at worst and never increases the edge count.
Neighbours are only aggregated to their minimum, so no task holds a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from propensity.llm.tables import join_results
from propensity.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Input edges have the columns ``node`` and ``other``. Nodes that are their own root are omitted.
    """
    edges_df = _canonicalize_edges(edges_df)
    while True:
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        node_stats_df = symmetric_df.groupBy("node").agg(
            F.min("other").alias("least"), count("*").alias("degree")
        )
        # In a converged component, only the root has multiple neighbours.
        is_unconverged = (col("least") < col("node")) & (col("degree") > 1)
        unconverged_df = materialize(node_stats_df.filter(is_unconverged))
        if unconverged_df.isEmpty():
            return edges_df.withColumnRenamed("other", "root")
        edges_df = _canonicalize_edges(
            _small_star(_large_star(edges_df, unconverged_df))
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return materialize(
        edges_df.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Reconnect the larger neighbours of each node in ``nodes_df`` to its smallest neighbour."""
    joined_df = edges_df.join(
        nodes_df.select(col("node").alias("other"), "least"), "other", "left"
    )
    return joined_df.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_df = edges_df.groupBy(col("node").alias("key")).agg(
        F.min("other").alias("least")
    )
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    joined_df = join_results(edges_df, col("node"), min_df)
    return joined_df.select(new_source.alias("node"), col("least").alias("other"))
