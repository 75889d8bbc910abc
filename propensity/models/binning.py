"""Equal-frequency binning for the numeric features of tree models.

By default, MLlib chooses bin edges from a sample and scans every row for each level of each tree.
Precomputing the edges from exact quantiles makes them deterministic and lets rows with the same
bins and label be aggregated into one weighted row (a cell). The hundreds of passes in a boosting
grid search then scan a table whose size is bounded by the number of bin combinations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, nanvl, posexplode

from propensity.functions.columns import column, literal_array
from propensity.models.dataset import TrainingSet
from propensity.operators.encoding import Encoding, FeatureLayout, FeatureSlot
from propensity.operators.quantiles import exact_quantiles, unpivot_numeric
from propensity.operators.reshape import deduplicate_with_weights
from propensity.runtime import checkpoint

VECTOR = "_vector"
# With fewer rows per task, scheduling overhead exceeds the compute time for a tree level.
MIN_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges per numeric column. Edge i is the inclusive upper bound of bin i."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def learn(
        cls, splits: Sequence[TrainingSet], bin_counts: Sequence[int]
    ) -> list[dict[int, Bins]]:
        """Fit bins for each split of one training set in a single pass, keyed by bin count.

        Values are counted per fold, and only those counts are replicated to the splits that train
        on the fold. Quantiles are computed once, at a resolution that covers every bin count.
        """
        numeric_cols = splits[0].spec.numeric
        num_quantiles = math.lcm(*bin_counts)
        quantiles = {}
        if numeric_cols:
            values = unpivot_numeric(
                splits[0].with_all_folds().cells(), numeric_cols, ["fold"], "weight"
            )
            exploded_splits = posexplode(
                literal_array([split.held_out for split in splits], "int")
            )
            split_value_counts = (
                deduplicate_with_weights(
                    values, ["fold", "column_name", "value"], "weight"
                )
                .select("*", exploded_splits.alias("split_no", "held_out"))
                .filter(~col("fold").eqNullSafe(col("held_out")))
            )
            quantile_rows = exact_quantiles(
                split_value_counts, ["split_no", "column_name"], num_quantiles
            ).collect()
            quantiles = {
                (row.split_no, row.column_name): row.quantiles for row in quantile_rows
            }

        def build_bins(split_no: int, step: int) -> Bins:
            inner_edges = {
                name: quantiles[split_no, name][step:-1:step] for name in numeric_cols
            }
            return cls(
                {
                    name: sorted(set(map(float, edges)))
                    for name, edges in inner_edges.items()
                }
            )

        return [
            {n: build_bins(split_no, num_quantiles // n) for n in bin_counts}
            for split_no in range(len(splits))
        ]

    @classmethod
    def covering(cls, binnings: Sequence[Bins]) -> Bins:
        """Merge binnings by taking the union of their edges, so no input edge falls inside a bin."""
        names = binnings[0].edges
        return cls(
            {
                n: sorted({edge for bins in binnings for edge in bins.edges[n]})
                for n in names
            }
        )

    def round_up(self, df: DataFrame) -> DataFrame:
        """Round each value up to its bin's upper bound, which preserves its bin assignment."""
        upper_bounds = {
            name: get(
                literal_array([*edges, math.inf], "double"), col(bin_col).cast("int")
            )
            for (name, edges), bin_col in zip(self.edges.items(), self.bin_columns)
        }
        return self.with_bins(df).withColumns(upper_bounds).drop(*self.bin_columns)

    def vectors(
        self, df: DataFrame, encoding: Encoding, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate by bin into the ``keep`` columns, a feature vector, ``label`` and ``weight``."""
        keys = [*keep, *encoding.categories, *self.bin_columns, "label"]
        aggregated_df = deduplicate_with_weights(self.with_bins(df), keys, "weight")
        return self._with_vector(aggregated_df, encoding).select(
            *keep, VECTOR, "label", "weight"
        )

    def with_vector(self, df: DataFrame, encoding: Encoding) -> DataFrame:
        """Add a feature vector of encoded categories and bin indices."""
        return self._with_vector(self.with_bins(df), encoding).drop(*self.bin_columns)

    def threshold(self, slot: FeatureSlot, split_point: float) -> float:
        """Convert a split point on the binned vector to the units of the input column."""
        if slot.category is not None:
            return split_point
        return self.edges[slot.column_name][math.floor(split_point)]

    @property
    def bin_columns(self) -> list[str]:
        return [f"_bin_{index}" for index in range(len(self.edges))]

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add the ``bin_columns``, which hold the bin index of each numeric value."""
        if not self.edges:
            return df
        # Impute missing values with 0 so scoring does not fail; the caller masks those scores.
        imputed_cols = {
            f"_number_{index}": coalesce(nanvl(column(name), lit(0.0)), lit(0.0))
            for index, name in enumerate(self.edges)
        }
        # Bucketizer's upper bounds are exclusive, so place each split just above its edge.
        splits = [
            [-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf]
            for edges in self.edges.values()
        ]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(imputed_cols),
            outputCols=self.bin_columns,
        )
        return bucketizer.transform(df.withColumns(imputed_cols)).drop(*imputed_cols)

    def _with_vector(self, binned_df: DataFrame, encoding: Encoding) -> DataFrame:
        return FeatureLayout(encoding.layout.blocks, self.bin_columns).with_vector(
            binned_df, VECTOR
        )


@dataclass(frozen=True)
class BinnedSet:
    """A training set with its bins and its feature vectors, checkpointed for repeated scans."""

    training: TrainingSet
    max_bins: int
    bins: Bins
    vectors: DataFrame
    cell_count: int
    held_out: DataFrame | None

    @classmethod
    def of(cls, training: TrainingSet, max_bins: int, bins: Bins) -> BinnedSet:
        """Checkpoint the feature vectors of the training rows and the held-out fold, if any."""
        vectors = checkpoint(bins.vectors(training.cells(), training.encoding))
        held_out_vectors = None
        if training.held_out is not None:
            held_out_df = training.held_out_cells()
            held_out_vectors = checkpoint(
                bins.vectors(held_out_df, training.encoding, ["fold"])
            )
        cell_count = vectors.count()
        num_partitions = math.ceil(cell_count / MIN_CELLS_PER_TASK)
        return cls(
            training,
            max_bins,
            bins,
            vectors.coalesce(num_partitions),
            cell_count,
            held_out_vectors,
        )
