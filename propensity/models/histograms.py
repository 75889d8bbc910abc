"""Histogram-based, level-wise split finding for gradient-boosted trees.

Spark sums ``level_histograms`` over all cells, and ``Tree.deepen`` selects splits from the totals.
The trees match MLlib's: the first is fitted to labels of -1 and 1, later ones to the negative
gradient of the log loss, and all maximise variance reduction. A margin is half the log odds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CELLS = 1 << 15
# Results must not depend on summation order: gains this close are tied, and values are rounded.
TIE_TOLERANCE = 1e-9
VALUE_PLACES = 12
# A variance reduction this small is floating-point noise.
MIN_GAIN = 1e-18


class Ensemble(NamedTuple):
    """Identifies one fit by its ID, the binning of its input cells, and its training split."""

    number: int
    max_bins: int
    split_no: int


# A batch of cells with the same binning: max bins, a row of bin codes per feature, positive and
# negative counts (for all folds, then for each split's held-out fold), and margins by ensemble ID.
Block = tuple[int, np.ndarray, np.ndarray, dict[int, np.ndarray]]


class Tree(NamedTuple):
    """A tree stored in level order, whose last ``open_nodes`` nodes may still be split.

    ``tests`` holds each node's feature and half-open range of bin codes. Cells in the range go to
    ``children + 1``, others to ``children``. A leaf has an empty range and is its own child.
    """

    tests: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int
    open_nodes: int

    @classmethod
    def root(cls) -> Tree:
        return cls(np.zeros((3, 1), int), np.zeros(1, int), np.zeros(1), 0, 1)

    def nodes_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the index of the deepest node that each cell reaches."""
        count = codes.shape[1]
        (features, start, stop), cell_ids, nodes = (
            self.tests,
            np.arange(count),
            np.zeros(1, int),
        )
        for _ in range(self.depth):
            code = codes.take((features * count)[nodes] + cell_ids)
            nodes = self.children[nodes] + (
                (code >= start[nodes]) & (code < stop[nodes])
            )
        return np.broadcast_to(nodes, count)

    def deepen(
        self,
        histograms: np.ndarray,
        widths: Sequence[int],
        candidates: np.ndarray,
        max_depth: int,
    ) -> Tree:
        """Split each open node on the candidate with the highest gain, taking the first on ties."""
        first_open = len(self.values) - self.open_nodes
        parent = histograms[:, :, : widths[0]].sum(axis=2, keepdims=True)
        values = np.append(self.values[:first_open], _means(parent))
        if self.depth == max_depth or not candidates.size:
            return self._replace(values=values.round(VALUE_PLACES), open_nodes=0)

        features, start, stop = candidates
        offsets = np.cumsum([0, *widths])[features]
        prefix_sums = np.concatenate(
            [np.zeros_like(parent), histograms.cumsum(axis=2)], axis=2
        )
        right = prefix_sums[:, :, offsets + stop] - prefix_sums[:, :, offsets + start]
        left = parent - right
        gains = left[0] * right[0] * ((_means(left) - _means(right)) / parent[0]) ** 2
        max_gain = gains.max(axis=1, keepdims=True)
        to_split = np.flatnonzero(max_gain > MIN_GAIN)
        best = (gains >= max_gain * (1 - TIE_TOLERANCE)).argmax(axis=1)[to_split]

        new_nodes = len(values) + np.arange(2 * len(to_split))
        tests = np.hstack([self.tests, np.zeros((3, len(new_nodes)), int)])
        children = np.append(self.children, new_nodes)
        tests[:, first_open + to_split], children[first_open + to_split] = (
            candidates[:, best],
            new_nodes[::2],
        )
        child_sums = np.stack(
            [left[:, to_split, best], right[:, to_split, best]], axis=2
        )
        values = np.append(values, _means(child_sums)).round(VALUE_PLACES)
        depth = self.depth + 1
        return Tree(
            tests, children, values, depth, len(new_nodes) if depth < max_depth else 0
        )


def to_blocks(cells: Iterable[Sequence[int]], input_count: int) -> Iterator[Block]:
    """Pack rows into blocks. Each row holds the ``Block`` fields in order, except the margins."""
    cells = iter(cells)
    while batch := list(map(tuple, islice(cells, BLOCK_CELLS))):
        matrix = np.array(batch)
        for max_bins in np.unique(matrix[:, 0]).tolist():
            parts = np.split(matrix[matrix[:, 0] == max_bins, 1:].T, [input_count])
            codes, counts = (
                part.astype(np.min_scalar_type(part.max()), "C") for part in parts
            )
            yield max_bins, codes, counts.reshape(-1, 2, counts.shape[1]), {}


def level_histograms(
    blocks: Iterable[Block], trees: Mapping[Ensemble, Tree], widths: Sequence[int]
) -> Iterator[dict[int, np.ndarray]]:
    """Yield row counts and target sums per open node and feature bin, keyed by ensemble ID."""
    histograms, offsets = {}, np.cumsum([0, *widths])
    for max_bins, codes, counts, margins in blocks:
        codes = codes.astype(int)
        counts = counts.astype(float)
        for (ensemble_id, _, split_no), tree in _filter_by_max_bins(max_bins, trees):
            pos, neg = counts[0] - counts[1 + split_no]
            weight = pos + neg
            target = (
                4 * (pos - weight * _probability(margins[ensemble_id]))
                if margins
                else pos - neg
            )
            # Bucket 0 collects the cells that have already reached a leaf.
            num_buckets = tree.open_nodes + 1
            bucket = np.maximum(
                tree.nodes_of(codes) - (len(tree.values) - num_buckets), 0
            )
            hist = histograms.setdefault(
                ensemble_id, np.zeros((2, tree.open_nodes, offsets[-1]))
            )
            for code, offset, width in zip(codes, offsets, widths):
                flat_index = bucket * width + code
                for total, measure in zip(hist, (weight, target)):
                    bin_sums = np.bincount(flat_index, measure, num_buckets * width)
                    total[:, offset : offset + width] += bin_sums.reshape(
                        num_buckets, width
                    )[1:]
    yield histograms


def merge_histograms(
    these: dict[int, np.ndarray], those: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {key: these.get(key, 0) + those.get(key, 0) for key in these | those}


def add_trees(block: Block, trees: Mapping[Ensemble, Tree]) -> Block:
    """Add each tree's predictions to its ensemble's margins, dropping all other margins."""
    max_bins, codes, counts, margins = block
    updated_margins = {
        ensemble_id: margins.get(ensemble_id, 0.0) + tree.values[tree.nodes_of(codes)]
        for (ensemble_id, _, _), tree in _filter_by_max_bins(max_bins, trees)
    }
    return max_bins, codes, counts, updated_margins


def held_out_scores(
    block: Block,
    points: Mapping[Ensemble, list[int]],
    known: Sequence[Sequence[Sequence[int]]],
) -> Iterator[tuple]:
    """Yield (grid points, split, label, probabilities, row counts) per ensemble and label.

    ``known`` lists each split's category codes per feature. Cells with unseen codes are skipped.
    """
    max_bins, codes, counts, margins = block
    for (ensemble_id, _, split_no), grid_points in _filter_by_max_bins(
        max_bins, points
    ):
        is_known = np.all(
            [np.isin(*pair) for pair in zip(codes, known[split_no])], axis=0
        )
        for label, weight in zip((1.0, 0.0), counts[1 + split_no]):
            mask = is_known & (weight > 0)
            unique_margins, inverse = np.unique(
                margins[ensemble_id][mask], return_inverse=True
            )
            weights = np.bincount(inverse, weight[mask]).astype(int)
            yield grid_points, split_no, label, _probability(
                unique_margins
            ).tolist(), weights.tolist()


def _filter_by_max_bins(
    max_bins: int, by_ensemble: Mapping[Ensemble, object]
) -> list[tuple]:
    return [entry for entry in by_ensemble.items() if entry[0].max_bins == max_bins]


def _means(sums: np.ndarray) -> np.ndarray:
    return sums[1] / np.maximum(sums[0], 1)


def _probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * margins))
