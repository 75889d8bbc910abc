"""Regularised logistic regression: fit one model with MLlib, or many in shared data passes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    element_at,
    get,
    lit,
    nanvl,
    posexplode_outer,
    when,
)

from propensity.functions.arithmetic import sigmoid
from propensity.functions.columns import literal_array
from propensity.models.base import Model
from propensity.models.dataset import TrainingSet
from propensity.models.shared_passes import Problem, solve_problems
from propensity.operators.encoding import Encoding, FeatureLayout

# MLlib's default of 100 can stop a weakly regularised fit before it converges.
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LogisticSettings:
    """Elastic net parameters: the penalty on standardised coefficients and its L1 ratio."""

    penalty: float = 1.0
    l1_share: float = 0.0

    @property
    def l1(self) -> float:
        return self.penalty * self.l1_share

    @property
    def l2(self) -> float:
        return self.penalty * (1 - self.l1_share)


@dataclass(frozen=True)
class LogisticModel(Model):
    """A fitted intercept and one coefficient per slot, on the original feature scale."""

    family = "logistic"
    settings_type = LogisticSettings
    # The default 3 x 3 hyperparameter grid for tuning.
    default_grid = tuple(
        LogisticSettings(penalty, l1_ratio)
        for penalty in (0.01, 0.5, 2.0)
        for l1_ratio in (0.0, 0.5, 1.0)
    )

    settings: LogisticSettings
    encoding: Encoding
    intercept: float
    coefficients: Sequence[float]

    def probability(self) -> Column:
        """Return the probability as a column expression; null if a row cannot be encoded."""
        log_odds = self.encoding.layout.dot(literal_array(self.coefficients, "double"))
        return when(self.encoding.can_encode(), sigmoid(log_odds + self.intercept))

    def effect_of(self, name: str) -> Column:
        """Return one input column's additive effect on the log odds."""
        layout = self.encoding.layout
        coefs = [
            c
            for slot, c in zip(layout.slots, self.coefficients)
            if slot.column_name == name
        ]
        block = layout.blocks.get(name)
        sublayout = (
            FeatureLayout({}, [name])
            if block is None
            else FeatureLayout({name: block}, [])
        )
        return sublayout.dot(literal_array(coefs, "double"))

    def as_array(self, layout: FeatureLayout) -> list[float]:
        """Return the coefficients aligned to ``layout``, followed by the intercept.

        Categories unseen by this model get NaN, which propagates to the score.
        """
        known = self.encoding.categories
        by_slot = dict.fromkeys(FeatureLayout(known, ()).slots, 0.0)
        by_slot.update(zip(self.encoding.layout.slots, self.coefficients))
        coefs = [
            by_slot.get(s, math.nan if s.column_name in known else 0.0)
            for s in layout.slots
        ]
        return [*coefs, self.intercept]

    @classmethod
    def score_held_out(
        cls, splits: Sequence[TrainingSet], grid: Sequence[LogisticSettings]
    ) -> DataFrame:
        models = iter(
            fit_models([(split, settings) for split in splits for settings in grid])
        )
        models_by_fold = {
            split.held_out: [next(models) for _ in grid] for split in splits
        }
        training = splits[0].with_all_folds()
        scored_df = score_by_fold(
            training.cells(), training.encoding, models_by_fold, "point"
        )
        return scored_df.filter(col("probability").isNotNull())

    @classmethod
    def restore(
        cls, settings: LogisticSettings, encoding: Encoding, fitted: dict, folder: str
    ) -> LogisticModel:
        return cls(settings, encoding, **fitted)

    @classmethod
    def _fit(cls, training: TrainingSet, settings: LogisticSettings) -> LogisticModel:
        if settings.l1:
            # With an L1 term MLlib needs about sixty passes, versus five for Newton's method.
            return fit_models([(training, settings)])[0]
        return _fit_with_mllib(training, settings)

    def _with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", self.probability())

    def _save_fitted(self, folder: str) -> dict:
        return {"intercept": self.intercept, "coefficients": self.coefficients}


def fit_models(
    fits: Sequence[tuple[TrainingSet, LogisticSettings]],
) -> list[LogisticModel]:
    """Fit one model per (training set, settings) pair. All sets must share their stored cells."""
    if not fits:
        return []
    for training, _ in fits:
        training.require_both_classes()
    layout = FeatureLayout.covering(training.encoding.layout for training, _ in fits)
    problems = [
        Problem(training, settings.l1, settings.l2) for training, settings in fits
    ]
    return [
        LogisticModel(settings, training.encoding, *solution)
        for (training, settings), solution in zip(
            fits, solve_problems(problems, layout)
        )
    ]


def score_models(
    df: DataFrame, models: Sequence[LogisticModel], index_col: str
) -> DataFrame:
    """Return a ``probability`` per input row and model, with the model's index in ``index_col``.

    All models must be able to encode all rows.
    """
    layout = FeatureLayout.covering(model.encoding.layout for model in models)
    arrays = literal_array(
        [model.as_array(layout) for model in models], "array<double>"
    )
    return _score_arrays(df, layout, arrays, index_col)


def score_out_of_fold(
    df: DataFrame, training: TrainingSet, settings: LogisticSettings
) -> DataFrame:
    """Add a ``probability`` to each training row, from a model fitted on the other folds.

    The probability is null if those folds lack a class or one of the row's categories.
    """
    splits = training.without_each_fold()
    models = fit_models([(split, settings) for split in splits])
    models_by_fold = {split.held_out: [model] for split, model in zip(splits, models)}
    return score_by_fold(df, training.encoding, models_by_fold, "_number").drop(
        "_number"
    )


def score_by_fold(
    df: DataFrame,
    encoding: Encoding,
    models: Mapping[int, Sequence[LogisticModel]],
    index_col: str,
) -> DataFrame:
    """Score each row with the models for its ``fold``. ``encoding`` must cover all categories."""
    layout = FeatureLayout(encoding.categories, encoding.numeric)
    arrays_by_fold = [
        [model.as_array(layout) for model in models.get(fold, [])]
        for fold in range(max(models, default=0) + 1)
    ]
    fold_models = get(literal_array(arrays_by_fold, "array<array<double>>"), "fold")
    return _score_arrays(df, layout, fold_models, index_col)


def _score_arrays(
    df: DataFrame, layout: FeatureLayout, models: Column, index_col: str
) -> DataFrame:
    """Score models passed as array data, so generated code does not grow with the model count."""
    log_odds = layout.dot(col("_model")) + element_at("_model", -1)
    exploded_df = df.select("*", posexplode_outer(models).alias(index_col, "_model"))
    return exploded_df.withColumn(
        "probability", nanvl(sigmoid(log_odds), lit(None))
    ).drop("_model")


def _fit_with_mllib(training: TrainingSet, settings: LogisticSettings) -> LogisticModel:
    """Fit a single L2-regularised model with MLlib."""
    penalty = settings.l2 / _stddev_inflation(training) ** 2
    estimator = LogisticRegression(
        featuresCol="_vector",
        weightCol="weight",
        regParam=penalty,
        maxIter=MAX_ITERATIONS,
    )
    features_df = training.encoding.layout.with_vector(training.cells(), "_vector")
    fitted = estimator.fit(features_df.select("_vector", "label", "weight"))
    coefficients = fitted.coefficients.toArray().tolist()
    return LogisticModel(settings, training.encoding, fitted.intercept, coefficients)


def _stddev_inflation(training: TrainingSet) -> float:
    """Return the ratio of MLlib's weighted standard deviations to those of the expanded rows.

    MLlib uses reliability weights rather than frequency weights, so its variance has a different
    denominator. The ratio is the same for all slots, so rescaling the penalty compensates for it.
    """
    row_count = training.row_count
    return math.sqrt(
        (row_count - 1) / (row_count - training.squared_weights / row_count)
    )
