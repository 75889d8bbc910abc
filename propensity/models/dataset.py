"""Training and test datasets, aggregated once and reused across fits.

Rows with identical inputs and label are deduplicated into one *cell* with a ``weight``.
Oversampling multiplies weights instead of copying rows. Neither changes the result of a fit
compared with using the full rows, but each training pass scans a table whose size is bounded by
the number of distinct input combinations rather than by the row count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from propensity.operators.encoding import Encoding
from propensity.operators.outliers import Fences
from propensity.operators.reshape import deduplicate_with_weights, unpivot_categorical
from propensity.operators.sampling import (
    ClassBalance,
    assign_fold,
    in_split,
    split_usable_rows,
)
from propensity.runtime import materialize
from propensity.spec import FeatureSpec

# Caps the category counts collected to the driver. A model needs a slot per category anyway.
MAX_TALLY_ROWS = 1_000_000
# A constant column whose category counts give the row count per class.
ALL_ROWS = "_all_rows"
NO_FOLD = -1


class CategoryCount(NamedTuple):
    """Row count and sum of squared cell weights for one fold, class and category."""

    fold: int
    label: float
    column_name: str
    category: str
    rows: int
    squares: float


def count_categories(
    cells: DataFrame, spec: FeatureSpec, num_sets: int = 1
) -> list[CategoryCount]:
    """Collect category counts for cells whose folds span ``num_sets`` training sets."""
    marked_df = cells.withColumn(ALL_ROWS, lit(""))
    limit = MAX_TALLY_ROWS * num_sets
    long_df = unpivot_categorical(
        marked_df, [ALL_ROWS, *spec.categorical], ["fold", "label", "weight"]
    )
    grouped = long_df.groupBy("fold", "label", "column_name", "category")
    counts = grouped.agg(F.sum("weight"), F.sum(F.pow("weight", 2))).take(
        min(limit + 1, 2**31 - 1)
    )
    if len(counts) > limit:
        raise ValueError(
            "The categorical inputs have too many values to encode one-hot"
        )
    return [CategoryCount(*row) for row in counts]


@dataclass(frozen=True)
class TrainingSet:
    """Stored cells with ``label``, ``fold`` and ``weight`` columns, plus their category counts.

    Class counts and encodings are derived from ``tally``, so the variants used for tuning and
    comparisons (oversampled, without a fold, without a column) need no extra scan. Training sets
    may share stored cells; each one includes and counts only those inside its ``within`` bounds.
    """

    spec: FeatureSpec
    stored: DataFrame
    tally: Sequence[CategoryCount]
    oversampled: bool = False
    held_out: int | None = None
    within: Fences = Fences({})

    @classmethod
    def of(
        cls, cells: DataFrame, spec: FeatureSpec, oversampled: bool = False
    ) -> TrainingSet:
        return cls(spec, cells, count_categories(cells, spec), oversampled)

    def plain(self) -> TrainingSet:
        """Return a copy with oversampling disabled."""
        return replace(self, oversampled=False)

    def without_fold(self, fold: int) -> TrainingSet:
        """Hold out ``fold``, keeping the oversampling factors of the full training set."""
        return replace(self, held_out=fold)

    def without_each_fold(self) -> list[TrainingSet]:
        """Return ``without_fold`` for every fold whose removal leaves both classes."""
        folds = sorted({entry.fold for entry in self.tally})
        if NO_FOLD in folds:
            raise ValueError(
                "The dataset has no folds; prepare it with folds=2 or more"
            )
        return [
            split for split in map(self.without_fold, folds) if split.has_both_classes()
        ]

    def with_all_folds(self) -> TrainingSet:
        return replace(self, held_out=None)

    def without_column(self, name: str) -> TrainingSet:
        return replace(self, spec=self.spec.without(name))

    @cached_property
    def balance(self) -> ClassBalance:
        """The class counts across all folds, before oversampling."""
        row_counts = Counter()
        for entry in self.tally:
            if entry.column_name == ALL_ROWS:
                row_counts[entry.label] += entry.rows
        return ClassBalance(dict(row_counts))

    def repeats(self, label: float) -> int:
        return self.balance.repeats(label) if self.oversampled else 1

    @property
    def row_count(self) -> int:
        """The number of training rows, after any oversampling."""
        return self._counts(ALL_ROWS).total()

    @property
    def yes_share(self) -> float:
        positive_count = sum(
            entry.rows for entry in self._entries(ALL_ROWS) if entry.label == 1.0
        )
        return positive_count * self.repeats(1.0) / self.row_count

    @property
    def squared_weights(self) -> float:
        """The sum of the squared weights of ``cells``."""
        return sum(
            e.squares * self.repeats(e.label) ** 2 for e in self._entries(ALL_ROWS)
        )

    @cached_property
    def encoding(self) -> Encoding:
        counts = {name: self._counts(name) for name in self.spec.categorical}
        return Encoding.from_counts(counts, self.spec.numeric)

    def has_both_classes(self) -> bool:
        return len({entry.label for entry in self._entries(ALL_ROWS)}) == 2

    def holds_out_both_classes(self) -> bool:
        return (
            len({entry.label for entry in self.tally if entry.fold == self.held_out})
            == 2
        )

    def require_both_classes(self) -> None:
        if not self.has_both_classes():
            raise ValueError(
                f"The training set must hold both classes of {self.spec.outcome}: "
                f"{self.spec.positive!r} and {self.spec.negative!r}"
            )

    def cells(self) -> DataFrame:
        """Return the training cells, with any oversampling applied to ``weight``."""
        if self.held_out is None:
            return self._weighted()
        return self._weighted().filter(col("fold") != self.held_out)

    def held_out_cells(self) -> DataFrame:
        """Return the held-out cells, excluding those with a category unseen in the other folds."""
        return self._weighted().filter(
            (col("fold") == self.held_out) & self.encoding.knows()
        )

    def _weighted(self) -> DataFrame:
        repeats = when(col("label") == 1.0, self.repeats(1.0)).otherwise(
            self.repeats(0.0)
        )
        return self.within.keep(self.stored).withColumn(
            "weight", col("weight") * repeats
        )

    def _entries(self, column_name: str) -> list[CategoryCount]:
        return [
            e
            for e in self.tally
            if e.column_name == column_name and e.fold != self.held_out
        ]

    def _counts(self, column_name: str) -> Counter:
        counts = Counter()
        for entry in self._entries(column_name):
            counts[entry.category] += entry.rows * self.repeats(entry.label)
        return counts


@dataclass(frozen=True)
class Dataset:
    """A table split by key into an oversampled training set and an unmodified test set."""

    rows: DataFrame
    training: TrainingSet
    test_cells: DataFrame

    @classmethod
    def prepare(cls, clean_df: DataFrame, spec: FeatureSpec, **options: Any) -> Dataset:
        """Split the usable rows 70/30 by key, then delegate to ``from_split``."""
        return cls.from_split(split_usable_rows(clean_df, spec), spec, **options)

    @classmethod
    def from_split(
        cls,
        split_df: DataFrame,
        spec: FeatureSpec,
        *,
        folds: int = 1,
        oversample: bool = True,
        keep: Sequence[str] = (),
        store: Callable[[DataFrame], DataFrame] | None = materialize,
    ) -> Dataset:
        """Deduplicate usable rows with a ``data_split`` column into weighted cells, in one pass.

        Set ``folds`` above 1 for cross-validation. The ``keep`` columns are added to the
        deduplication key. ``store`` writes the cells and returns the written table. If it is None,
        each row is its own cell and nothing is shuffled or written, for jobs that fit no model.
        """
        fold = assign_fold(spec.key, folds) if folds > 1 else lit(NO_FOLD)
        df = split_df.withColumns(
            {"label": spec.label(), "fold": when(in_split("train"), fold)}
        )
        columns = ["data_split", "fold", *keep, *spec.inputs, "label"]
        cells = (
            store(deduplicate_with_weights(df, columns))
            if store
            else df.withColumn("weight", lit(1))
        )
        training = TrainingSet.of(cells.filter(in_split("train")), spec, oversample)
        return cls(df, training, cells.filter(in_split("test")))

    @property
    def spec(self) -> FeatureSpec:
        return self.training.spec

    def repeated_rows(self) -> DataFrame:
        """Return the training and test rows, with any oversampling expanded into duplicate rows."""
        if not self.training.oversampled:
            return self.rows
        return self.training.balance.oversample_training(self.rows, self.spec)

    def test_rows(self) -> DataFrame:
        """Return the test rows, excluding those with a category unseen in training."""
        return self.rows.filter(in_split("test") & self.training.encoding.knows())

    def known_test_cells(self) -> DataFrame:
        """Return ``test_rows`` as weighted cells."""
        return self.test_cells.filter(self.training.encoding.knows())
