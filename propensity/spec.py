"""Key, feature and outcome column definitions for a binary classifier."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import when

from propensity.functions.columns import all_of, column, is_number

ADDED_COLUMNS = {"data_split", "fold", "label", "weight", "probability", "prediction"}


@dataclass(frozen=True)
class FeatureSpec:
    """The key, feature and outcome columns of a model.

    The positive class is set explicitly rather than inferred from class frequencies, so the sign
    of a coefficient means the same in every split and fold.
    """

    key: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    outcome: str
    positive: str = "yes"
    negative: str = "no"

    def __post_init__(self) -> None:
        collisions = sorted(
            ADDED_COLUMNS & {n.lower() for n in (self.key, *self.inputs, self.outcome)}
        )
        if collisions:
            raise ValueError(
                f"Rename {', '.join(collisions)}: the library adds a column of that name"
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def without(self, name: str) -> FeatureSpec:
        """Return a copy of this spec without the given feature."""
        return replace(
            self,
            categorical=tuple(
                feature for feature in self.categorical if feature != name
            ),
            numeric=tuple(feature for feature in self.numeric if feature != name),
        )

    def has_label(self) -> Column:
        """Return true where the outcome exactly matches the positive or negative class."""
        return column(self.outcome).isin(self.positive, self.negative)

    def has_inputs(self) -> Column:
        """Return true where no feature is null or NaN."""
        has_categoricals = all_of(column(name).isNotNull() for name in self.categorical)
        return has_categoricals & all_of(map(is_number, self.numeric))

    def label(self) -> Column:
        """Encode the outcome as 1.0 (positive class), 0.0 (negative class) or null (otherwise)."""
        outcome = column(self.outcome)
        return when(outcome == self.positive, 1.0).when(outcome == self.negative, 0.0)
