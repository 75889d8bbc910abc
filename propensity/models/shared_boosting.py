"""Train all gradient-boosted tree ensembles of a grid search in shared passes over the data.

All cross-validation splits read the same weighted rows, binned on the union of their bin edges,
with a weight per fold. Each pass adds a level to the current tree of every ensemble, so the number
of passes is independent of the number of folds and the grid size. Only the histograms (totals per
node and bin) are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, get, inline, lit

from propensity.functions.columns import column, literal_array, position_in
from propensity.models import histograms
from propensity.models.binning import Bins
from propensity.models.dataset import TrainingSet
from propensity.models.histograms import Ensemble, Tree
from propensity.runtime import materialize

# Below this size, task launch overhead exceeds the cost of computing one level of all trees.
MIN_CELLS_PER_TASK = 20_000
# Maximum number of partial histograms merged by a single reducer in treeReduce.
MERGE_FAN_IN = 64
TREES_PER_CHECKPOINT = 10
SCORE_SCHEMA = "points array<int>, split_no int, label double, probability array<double>, weight array<long>"


class Fit(NamedTuple):
    """An ensemble's hyperparameters, candidate splits, and tree count for each grid point."""

    settings: Any
    candidates: np.ndarray
    stages: Mapping[int, int]


def boost_and_score(
    splits: Sequence[TrainingSet], shared_fits: Mapping[Any, Mapping[int, int]]
) -> DataFrame:
    """Train the ensembles and score their held-out folds, as in ``Model.score_held_out``.

    ``shared_fits`` maps the settings of each fit to the tree count of each grid point it covers.
    """
    spark = splits[0].stored.sparkSession
    bin_counts = sorted({settings.max_bins for settings in shared_fits})
    bins_by_split = Bins.learn(splits, bin_counts)
    binnings = {
        count: Bins.covering([bins[count] for bins in bins_by_split])
        for count in bin_counts
    }
    codes = {
        name: {category: code for code, category in enumerate(categories)}
        for name, categories in splits[0].with_all_folds().encoding.categories.items()
    }
    widths = [len(column_codes) for column_codes in codes.values()]
    for name in splits[0].spec.numeric:
        widths.append(max(len(bins.edges[name]) for bins in binnings.values()) + 1)

    fits, known_codes = {}, []
    for split_no, (split, split_bins) in enumerate(zip(splits, bins_by_split)):
        categories = split.encoding.categories
        known_codes.append(
            [[codes[name][value] for value in categories[name]] for name in codes]
        )
        for settings, stages in shared_fits.items():
            max_bins = settings.max_bins
            candidates = _candidate_splits(
                split, codes, split_bins[max_bins], binnings[max_bins]
            )
            fits[Ensemble(len(fits), max_bins, split_no)] = Fit(
                settings, candidates, stages
            )

    scores = []
    for tree_count, blocks in _boost(_build_blocks(splits, binnings), fits, widths):
        points_to_score = {
            ensemble: points
            for ensemble, fit in fits.items()
            if (
                points := [
                    point for point, stage in fit.stages.items() if stage == tree_count
                ]
            )
        }
        if points_to_score:
            scores_rdd = blocks.flatMap(
                partial(
                    histograms.held_out_scores,
                    points=points_to_score,
                    known=known_codes,
                )
            )
            scores_df = spark.createDataFrame(
                scores_rdd, SCORE_SCHEMA, verifySchema=False
            )
            scores.append(materialize(_explode_scores(scores_df)))
    fold = get(literal_array([split.held_out for split in splits], "int"), "split_no")
    return (
        reduce(DataFrame.unionByName, scores).withColumn("fold", fold).drop("split_no")
    )


def _candidate_splits(
    training: TrainingSet,
    codes: Mapping[str, Mapping[str, int]],
    training_bins: Bins,
    shared_bins: Bins,
) -> np.ndarray:
    """Return the candidate tree splits for a training set's encoding and bins, in slot order."""
    candidates = []
    for input_no, (name, block) in enumerate(training.encoding.layout.blocks.items()):
        candidates += [
            (input_no, codes[name][value], codes[name][value] + 1) for value in block
        ]
    for input_no, (name, edges) in enumerate(shared_bins.edges.items(), len(codes)):
        start_bins = np.searchsorted(edges, training_bins.edges[name], "right")
        candidates += [
            (input_no, start_bin, len(edges) + 1) for start_bin in start_bins
        ]
    return np.array(candidates, int).T


def _build_blocks(splits: Sequence[TrainingSet], binnings: Mapping[int, Bins]) -> RDD:
    """Build an RDD of ``histograms.Block`` for all binnings in one pass over the training set."""
    full_set = splits[0].with_all_folds()
    finest_bins = Bins.covering(list(binnings.values()))
    category_cols = {
        f"_category_{index}": position_in(column(name), categories) - 1
        for index, (name, categories) in enumerate(full_set.encoding.categories.items())
    }
    fold_filters = [lit(True), *(col("fold") == split.held_out for split in splits)]
    masks = [
        in_fold & (col("label") == label)
        for in_fold in fold_filters
        for label in (1.0, 0.0)
    ]
    weight_cols = {
        f"_rows_{index}": col("weight") * mask.cast("long")
        for index, mask in enumerate(masks)
    }
    weight_sums = [F.sum(name).alias(name) for name in weight_cols]
    rounded_df = finest_bins.round_up(full_set.cells()).withColumns(
        category_cols | weight_cols
    )
    aggregated_df = materialize(
        rounded_df.groupBy(*category_cols, *map(column, finest_bins.edges)).agg(
            *weight_sums
        )
    )

    def aggregate_by_bin(max_bins: int, bins: Bins) -> DataFrame:
        bin_cols = [col(name).cast("int").alias(name) for name in bins.bin_columns]
        cells_df = (
            bins.with_bins(aggregated_df)
            .groupBy(*category_cols, *bin_cols)
            .agg(*weight_sums)
        )
        return cells_df.select(lit(max_bins).alias("max_bins"), "*")

    parallelism = aggregated_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(aggregated_df.count() * len(binnings) / MIN_CELLS_PER_TASK),
        parallelism,
    )
    cells_df = reduce(
        DataFrame.unionByName, map(aggregate_by_bin, binnings, binnings.values())
    )
    to_blocks = partial(histograms.to_blocks, input_count=len(full_set.spec.inputs))
    return cells_df.repartition(num_partitions).rdd.mapPartitions(to_blocks)


def _boost(
    blocks: RDD, fits: Mapping[Ensemble, Fit], widths: Sequence[int]
) -> Iterator[tuple[int, RDD]]:
    """Add one tree per round to each unfinished ensemble, yielding the tree count and blocks."""
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for tree_count in range(
            1, max(fit.settings.tree_count for fit in fits.values()) + 1
        ):
            fits = {
                key: fit
                for key, fit in fits.items()
                if fit.settings.tree_count >= tree_count
            }
            trees = _grow(blocks, fits, widths)
            if tree_count > 1:
                cached_rdds.pop(0).unpersist()
                for key, tree in trees.items():
                    trees[key] = tree._replace(
                        values=fits[key].settings.step_size * tree.values
                    )
            blocks = blocks.map(partial(histograms.add_trees, trees=trees))
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if tree_count % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            yield tree_count, blocks
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow(
    blocks: RDD, fits: Mapping[Ensemble, Fit], widths: Sequence[int]
) -> dict[Ensemble, Tree]:
    """Grow the next tree of every ensemble, using one pass per level."""
    reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), MERGE_FAN_IN)), 1)
    trees = dict.fromkeys(fits, Tree.root())
    while active_trees := {key: tree for key, tree in trees.items() if tree.open_nodes}:
        partial_histograms = blocks.mapPartitions(
            partial(histograms.level_histograms, trees=active_trees, widths=widths)
        )
        totals = partial_histograms.treeReduce(
            histograms.merge_histograms, reduce_depth
        )
        for key, tree in active_trees.items():
            settings, candidates, _ = fits[key]
            trees[key] = tree.deepen(
                totals[key.number], widths, candidates, settings.max_depth
            )
    return trees


def _explode_scores(scores_df: DataFrame) -> DataFrame:
    """Explode the score arrays into one row per grid point and probability."""
    exploded_df = scores_df.withColumn("point", explode("points"))
    pairs = inline(arrays_zip("probability", "weight"))
    return exploded_df.select("point", "split_no", "label", pairs)
