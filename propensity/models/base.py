"""Base class for the three model families."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from propensity.models.dataset import TrainingSet
from propensity.operators.encoding import Encoding
from propensity.operators.metrics import prediction
from propensity.sources.storage import StoragePath

MODEL_FILE = "model.json"


class Model(ABC):
    """A fitted classifier bundled with its settings and encoding, so it can score raw columns."""

    family: ClassVar[str]
    settings_type: ClassVar[type]
    default_grid: ClassVar[Sequence]

    settings: Any
    encoding: Encoding

    @classmethod
    def fit(cls, training: TrainingSet, settings: Any = None) -> Self:
        """Fit with the given or default settings. Raises if the training set is missing a class."""
        training.require_both_classes()
        return cls._fit(training, settings or cls.settings_type())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, which are null where a row cannot be encoded.

        Does not shuffle or drop rows. Also supports streaming DataFrames.
        """
        return self._with_probability(df).withColumn("prediction", prediction())

    def score_cells(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Score weighted rows (cells) that the model can encode.

        Returns the ``keep`` columns, ``label``, ``probability`` and ``weight``. Rows with identical
        encoded features may be aggregated into one.
        """
        return self.score(df).select(*keep, "label", "probability", "weight")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. Use ``load_model`` to restore it."""
        model_data = {
            "family": self.family,
            "settings": asdict(self.settings),
            "fitted": self._save_fitted(folder),
        }
        StoragePath(spark, f"{folder}/{MODEL_FILE}").write_json(model_data)
        self.encoding.save(spark, folder)

    @classmethod
    @abstractmethod
    def score_held_out(cls, splits: Sequence[TrainingSet], grid: Sequence) -> DataFrame:
        """Fit every grid point on every split and score that split's held-out rows.

        The result has columns ``point`` (an index into ``grid``), ``fold``, ``label``, ``weight``
        and ``probability``.
        """

    @classmethod
    @abstractmethod
    def restore(
        cls, settings: Any, encoding: Encoding, fitted: dict, folder: str
    ) -> Self:
        """Rebuild the model from the artifacts written by ``save``."""

    @classmethod
    @abstractmethod
    def _fit(cls, training: TrainingSet, settings: Any) -> Self:
        """Fit on a training set that contains both classes."""

    @abstractmethod
    def _with_probability(self, df: DataFrame) -> DataFrame:
        """Add only the ``probability`` column."""

    @abstractmethod
    def _save_fitted(self, folder: str) -> dict:
        """Return the JSON-serializable fitted parameters and write any others to ``folder``."""
