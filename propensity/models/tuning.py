"""Hyperparameter tuning with cross-validated grid search."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at

from propensity.functions.columns import literal_array
from propensity.models.base import Model
from propensity.models.dataset import TrainingSet
from propensity.operators.metrics import evaluate
from propensity.sources.tables import create_dataframe

SQL_TYPES = {"int": "int", "float": "double"}


@dataclass(frozen=True)
class GridSearch:
    """The mean held-out AUC of each grid point, or None if no fold could be evaluated."""

    grid: Sequence
    mean_aucs: Sequence[float | None]

    @property
    def best_point(self) -> int:
        """The index of the highest mean AUC. Ties go to the earliest grid point."""
        return max(
            range(len(self.grid)), key=lambda point: self.mean_aucs[point] or 0.0
        )

    @property
    def best(self) -> Any:
        return self.grid[self.best_point]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid point: 1-based ``point_no``, settings, ``mean_auc``, ``is_best``."""
        grid_df = settings_table(
            spark, "point_no int", dict(enumerate(self.grid, 1)), self.grid
        )
        point_no = col("point_no")
        return grid_df.select(
            "*",
            element_at(literal_array(self.mean_aucs, "double"), point_no).alias(
                "mean_auc"
            ),
            (point_no == self.best_point + 1).alias("is_best"),
        )


def settings_table(
    spark: SparkSession, key: str, settings_by_key: Mapping, grid: Sequence
) -> DataFrame:
    """Return one row per entry, with its ``key`` column and the settings that vary in ``grid``."""
    tuned_fields = [
        field
        for field in fields(grid[0])
        if len({getattr(p, field.name) for p in grid}) > 1
    ]
    rows = [
        (name, *(getattr(settings, field.name) for field in tuned_fields))
        for name, settings in settings_by_key.items()
    ]
    columns = [
        key,
        *(f"{field.name} {SQL_TYPES[field.type]}" for field in tuned_fields),
    ]
    return create_dataframe(spark, rows, ", ".join(columns))


def cross_validate(
    family: type[Model], training: TrainingSet, grid: Sequence | None = None
) -> GridSearch:
    """Evaluate every grid point by its exact AUC on each fold, after fitting on the other folds.

    The encoding and bins are refitted on the training folds. Rows with the same key share a fold,
    so oversampled duplicates cannot leak into validation. A fold is used only if both it and its
    training data contain both classes.
    """
    grid = grid or family.default_grid
    usable_splits = [
        split
        for split in training.without_each_fold()
        if split.holds_out_both_classes()
    ]
    fold_aucs = defaultdict(list)
    if usable_splits:
        metrics_df = evaluate(
            family.score_held_out(usable_splits, grid), ["point", "fold"], "weight"
        )
        for point, auc in (
            metrics_df.filter("auc IS NOT NULL").select("point", "auc").collect()
        ):
            fold_aucs[point].append(auc)
    # Use an exact sum so that tied grid points stay tied regardless of fold order.
    mean_aucs = {
        point: math.fsum(aucs) / len(aucs) for point, aucs in fold_aucs.items()
    }
    return GridSearch(grid, [mean_aucs.get(point) for point in range(len(grid))])
