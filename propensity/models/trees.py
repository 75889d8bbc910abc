"""Decision trees and gradient-boosted trees, trained with MLlib on binned, weighted rows.

Both are trained in *stages*: a tree level by level, an ensemble tree by tree. A model contains all
its earlier stages, so one fit covers every grid point that differs only in stopping at an earlier
stage. The fits of a boosting grid search also share passes over the data; see ``shared_boosting``.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    element_at,
    explode,
    get,
    map_from_arrays,
    transform,
    when,
    zip_with,
)

from propensity.functions.arithmetic import sigmoid
from propensity.functions.columns import literal_array
from propensity.models.base import Model
from propensity.models.binning import VECTOR, BinnedSet, Bins
from propensity.models.dataset import TrainingSet
from propensity.models.shared_boosting import boost_and_score
from propensity.operators.encoding import Encoding
from propensity.operators.reshape import deduplicate_with_weights
from propensity.operators.sampling import SEED
from propensity.runtime import run_concurrently, new_checkpoint_path, materialize

# MLlib output columns. Spark prunes any that the query plan does not use.
LEAVES = "_leaves"
CLASSES = "_classes"
PREDICTED = "_predicted"
MLLIB_OUTPUTS = (LEAVES, CLASSES, PREDICTED)
# Schema of a node saved by MLlib. Ids are in preorder: parent, left subtree, right subtree.
SAVED_NODE = (
    "id int, prediction double, impurityStats array<double>, gain double, leftChild int, "
    "rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 5
    max_bins: int = 32


@dataclass(frozen=True)
class BoostedSettings:
    max_depth: int = 5
    max_bins: int = 32
    tree_count: int = 20
    step_size: float = 0.1


class Node(NamedTuple):
    """A tree node. The root is 1; rows with ``slot`` value <= ``threshold`` go to ``2 * node_id``."""

    node_id: int
    slot: int | None
    threshold: float | None
    row_count: int
    yes_rows: int

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1

    @property
    def yes_share(self) -> float:
        return self.yes_rows / self.row_count

    @property
    def impurity(self) -> float:
        """The Gini impurity."""
        return 2 * self.yes_share * (1 - self.yes_share)


@dataclass(frozen=True)
class StagedModel(Model):
    """An MLlib tree model and its bins. Lookup tables map the predicted leaves to scores."""

    stage_setting: ClassVar[str]
    mllib_type: ClassVar[type]

    settings: Any
    encoding: Encoding
    bins: Bins
    grown: Any

    def score_cells(self, cells: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        predictions_df = self.grown.transform(
            self.bins.vectors(cells, self.encoding, keep)
        )
        probability = self._final_probability().alias("probability")
        return predictions_df.select(*keep, "label", probability, "weight")

    def score_stages(
        self, vectors_df: DataFrame, stages: Mapping[int, int], key_col: str
    ) -> DataFrame:
        """Return one score per binned vector and entry of ``stages``, with its key in ``key_col``."""
        probabilities = self._stage_probabilities(list(stages.values()))
        stage_scores = explode(
            map_from_arrays(literal_array(stages, "int"), probabilities)
        )
        scored_df = self.grown.transform(vectors_df).select(
            "*", stage_scores.alias(key_col, "probability")
        )
        return scored_df.drop(VECTOR, *MLLIB_OUTPUTS)

    @abstractmethod
    def importances(self) -> list[float]:
        """Return each feature slot's share of the total gain, or all zeros if there are no splits."""

    @classmethod
    def score_held_out(cls, splits: Sequence[TrainingSet], grid: Sequence) -> DataFrame:
        spark = splits[0].stored.sparkSession
        shared_fits = cls._shared_fits(grid)

        def fit_and_score(binned: BinnedSet, settings: Any) -> DataFrame:
            model = cls._grow(binned, settings)
            return model.score_stages(binned.held_out, shared_fits[settings], "point")

        bins_by_split = Bins.learn(
            splits, sorted({settings.max_bins for settings in grid})
        )
        # Deduplicate rows that fall in the same bins in every split, and reuse the result.
        finest_bins = Bins.covering(
            [bins for by_count in bins_by_split for bins in by_count.values()]
        )
        group_cols = ["fold", *splits[0].spec.inputs, "label"]
        rounded_df = materialize(
            deduplicate_with_weights(
                finest_bins.round_up(splits[0].stored), group_cols, "weight"
            )
        )
        binning_tasks = [
            partial(BinnedSet.of, replace(split, stored=rounded_df), max_bins, bins)
            for split, by_count in zip(splits, bins_by_split)
            for max_bins, bins in by_count.items()
        ]
        binned_sets = run_concurrently(spark, binning_tasks)
        # Start the deepest fits first to avoid stragglers.
        fit_tasks = [
            partial(fit_and_score, binned, settings)
            for settings in sorted(
                shared_fits, key=lambda fit: fit.max_depth, reverse=True
            )
            for binned in binned_sets
            if binned.max_bins == settings.max_bins
        ]
        return materialize(
            reduce(DataFrame.unionByName, run_concurrently(spark, fit_tasks))
        )

    @classmethod
    def restore(
        cls, settings: Any, encoding: Encoding, fitted: dict, folder: str
    ) -> Self:
        return cls(
            settings, encoding, Bins(**fitted), cls.mllib_type.load(f"{folder}/trees")
        )

    @classmethod
    def _shared_fits(cls, grid: Sequence) -> dict[Any, dict[int, int]]:
        """Map the settings of each required fit to the stage of every grid point it covers."""
        groups = defaultdict(dict)
        for point, settings in enumerate(grid):
            stage = getattr(settings, cls.stage_setting)
            groups[replace(settings, **{cls.stage_setting: 0})][point] = stage
        return {
            replace(base_settings, **{cls.stage_setting: max(stages.values())}): stages
            for base_settings, stages in groups.items()
        }

    @classmethod
    def _fit(cls, training: TrainingSet, settings: Any) -> Self:
        [bins_by_count] = Bins.learn([training], [settings.max_bins])
        binned = BinnedSet.of(
            training, settings.max_bins, bins_by_count[settings.max_bins]
        )
        return cls._grow(binned, settings)

    @classmethod
    def _grow(cls, binned: BinnedSet, settings: Any) -> Self:
        estimator = cls._estimator(settings).setParams(
            featuresCol=VECTOR,
            weightCol="weight",
            leafCol=LEAVES,
            predictionCol=PREDICTED,
            maxDepth=settings.max_depth,
            # The inputs are already binned, so raising maxBins adds no bins. MLlib finds split
            # points from a sample of maxBins ** 2 rows, which must not miss a rare category.
            maxBins=max(settings.max_bins, math.isqrt(binned.cell_count) + 1),
            seed=SEED,
        )
        return cls(
            settings,
            binned.training.encoding,
            binned.bins,
            estimator.fit(binned.vectors),
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        predictions_df = self.grown.transform(self.bins.with_vector(df, self.encoding))
        probability = when(self.encoding.can_encode(), self._final_probability())
        return predictions_df.withColumn("probability", probability).drop(
            VECTOR, *MLLIB_OUTPUTS
        )

    def _saved_nodes(self, schema: str) -> DataFrame:
        """Save the model and read its nodes from Parquet, the only place PySpark exposes them."""
        spark = SparkSession.active()
        folder = new_checkpoint_path(spark, "trees")
        self.grown.save(folder)
        return spark.read.schema(schema).parquet(f"{folder}/data")

    def _save_fitted(self, folder: str) -> dict:
        self.grown.save(f"{folder}/trees")
        return {"edges": self.bins.edges}

    @classmethod
    @abstractmethod
    def _estimator(cls, settings: Any) -> Estimator:
        """Create the MLlib estimator with the parameters specific to this model family."""

    @abstractmethod
    def _final_probability(self) -> Column:
        """Return the full model's probability, computed from the MLlib output columns."""

    @abstractmethod
    def _stage_probabilities(self, stages: Sequence[int]) -> Column:
        """Return an array of probabilities at ``stages``, using left-to-right leaf indices."""


class TreeModel(StagedModel):
    """A decision tree split by Gini impurity that predicts the positive rate of a row's leaf.

    It is trained as a regression on the 0/1 label. Variance is half the Gini impurity, so the
    splits are the same, but MLlib's classifier would merge sibling leaves that predict the same
    class and so lose the difference between their probabilities.
    """

    family = "tree"
    settings_type = TreeSettings
    # Default search grid: depths 1 to 9.
    default_grid = tuple(TreeSettings(max_depth) for max_depth in range(1, 10))
    stage_setting = "max_depth"
    mllib_type = DecisionTreeRegressionModel

    @cached_property
    def nodes(self) -> dict[int, Node]:
        """The nodes keyed by id, in preorder."""
        saved_nodes = {row.id: row for row in self._saved_nodes(SAVED_NODE).collect()}
        slots = self.encoding.layout.slots

        def walk(row: Row, node_id: int) -> Iterator[Node]:
            row_count, positive_count = map(round, row.impurityStats[:2])
            if row.leftChild < 0:
                yield Node(node_id, None, None, row_count, positive_count)
                return
            slot = row.split.featureIndex
            threshold = self.bins.threshold(
                slots[slot], row.split.leftCategoriesOrThreshold[0]
            )
            yield Node(node_id, slot, threshold, row_count, positive_count)
            yield from walk(saved_nodes[row.leftChild], 2 * node_id)
            yield from walk(saved_nodes[row.rightChild], 2 * node_id + 1)

        return {node.node_id: node for node in walk(saved_nodes[0], 1)}

    def importances(self) -> list[float]:
        weighted_gini = {
            node_id: node.row_count * node.impurity
            for node_id, node in self.nodes.items()
        }
        gains = [0.0] * len(self.encoding.layout.slots)
        for node_id, node in self.nodes.items():
            if node.slot is not None:
                gains[node.slot] += (
                    weighted_gini[node_id]
                    - weighted_gini[2 * node_id]
                    - weighted_gini[2 * node_id + 1]
                )
        total = sum(gains) or 1.0
        return [gain / total for gain in gains]

    @classmethod
    def _estimator(cls, settings: TreeSettings) -> Estimator:
        # A tiny minimum gain prevents splits on floating-point rounding error.
        return DecisionTreeRegressor(minInfoGain=1e-14)

    def _final_probability(self) -> Column:
        return get(self._stage_probabilities([self.settings.max_depth]), 0)

    def _stage_probabilities(self, stages: Sequence[int]) -> Column:
        leaf_probabilities = [
            [
                self.nodes[leaf.node_id >> max(leaf.depth - depth, 0)].yes_share
                for depth in stages
            ]
            for leaf in self.nodes.values()
            if leaf.slot is None
        ]
        return get(
            literal_array(leaf_probabilities, "array<double>"), col(LEAVES).cast("int")
        )


class BoostedModel(StagedModel):
    """Gradient-boosted trees with logistic loss."""

    family = "boosted"
    settings_type = BoostedSettings
    # Default search grid: 12 hyperparameter combinations.
    default_grid = tuple(
        BoostedSettings(max_depth, max_bins, tree_count)
        for max_depth in (2, 4, 6)
        for max_bins in (20, 60)
        for tree_count in (10, 20)
    )
    stage_setting = "tree_count"
    mllib_type = GBTClassificationModel

    def importances(self) -> list[float]:
        return self.grown.featureImportances.toArray().tolist()

    @classmethod
    def score_held_out(cls, splits: Sequence[TrainingSet], grid: Sequence) -> DataFrame:
        return boost_and_score(splits, cls._shared_fits(grid))

    @classmethod
    def _estimator(cls, settings: BoostedSettings) -> Estimator:
        estimator = GBTClassifier(
            maxIter=settings.tree_count, stepSize=settings.step_size
        )
        return estimator.setProbabilityCol(CLASSES).setRawPredictionCol("")

    def _final_probability(self) -> Column:
        return vector_to_array(CLASSES)[1]

    def _stage_probabilities(self, stages: Sequence[int]) -> Column:
        outputs = literal_array(self._leaf_outputs(), "array<double>")
        terms = zip_with(outputs, vector_to_array(LEAVES).cast("array<int>"), get)

        def accumulate_margin(margins: Column, term: Column) -> Column:
            return concat(margins, array(element_at(margins, -1) + term))

        def to_stage_probabilities(margins: Column) -> Column:
            # MLlib's margin is half the log odds.
            return transform(
                literal_array(stages, "int"), lambda n: sigmoid(2 * margins[n])
            )

        return aggregate(
            terms,
            literal_array([0.0], "double"),
            accumulate_margin,
            to_stage_probabilities,
        )

    def _leaf_outputs(self) -> list[list[float]]:
        """Return each leaf's contribution to the margin, per tree, in left-to-right order."""
        nodes_df = self._saved_nodes(f"treeID int, nodeData struct<{SAVED_NODE}>")
        leaves_df = nodes_df.select("treeID", "nodeData.*").filter("leftChild < 0")
        weights = self.grown.treeWeights
        outputs = [[] for _ in weights]
        for tree_id, _, prediction in sorted(
            leaves_df.select("treeID", "id", "prediction").collect()
        ):
            outputs[tree_id].append(weights[tree_id] * prediction)
        return outputs
