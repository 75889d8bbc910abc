"""Load saved models and score new rows, recording a reason for any row left unscored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from propensity.models.base import MODEL_FILE, Model
from propensity.models.logistic import LogisticModel
from propensity.models.trees import BoostedModel, TreeModel
from propensity.operators.encoding import Encoding
from propensity.operators.outliers import Fences
from propensity.sources.storage import StoragePath

FAMILIES = {
    model_cls.family: model_cls
    for model_cls in (LogisticModel, TreeModel, BoostedModel)
}
FENCES_FILE = "fences.json"


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model of any family from a folder written by its ``save`` method."""
    metadata = StoragePath(spark, f"{folder}/{MODEL_FILE}").read_json()
    model_cls = FAMILIES[metadata["family"]]
    settings = model_cls.settings_type(**metadata["settings"])
    return model_cls.restore(
        settings, Encoding.load(spark, folder), metadata["fitted"], folder
    )


@dataclass(frozen=True)
class Scorer:
    """A model and its training data's outlier fences. Rows outside the fences are not scored."""

    fences: Fences
    model: Model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorer:
        bounds = StoragePath(spark, f"{folder}/{FENCES_FILE}").read_json()
        fences = Fences({name: tuple(pair) for name, pair in bounds.items()})
        return cls(fences, load_model(spark, folder))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.save(spark, folder)
        StoragePath(spark, f"{folder}/{FENCES_FILE}").write_json(self.fences.bounds)

    def assess(self, df: DataFrame, is_valid: Column) -> DataFrame:
        """Add ``status``, plus ``probability`` and ``prediction`` for rows with status ``scored``.

        The other statuses are, in order of precedence, ``invalid``, ``outlier`` and ``unseen``
        (a null or new category). Bad rows never fail the job. Supports streaming DataFrames.
        """
        status = (
            when(~is_valid.eqNullSafe(True), "invalid")
            .when(~self.fences.hold(), "outlier")
            .when(~self.model.encoding.knows(), "unseen")
            .otherwise("scored")
        )
        scored_df = self.model.score(df.withColumn("status", status))
        is_scored = col("status") == "scored"
        return scored_df.withColumns(
            {name: when(is_scored, col(name)) for name in ("probability", "prediction")}
        )
