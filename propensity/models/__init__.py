"""Fit, tune, save and explain binary classifiers."""

from propensity.models.base import Model
from propensity.models.dataset import Dataset, TrainingSet
from propensity.models.logistic import LogisticModel, LogisticSettings
from propensity.models.scorer import Scorer, load_model
from propensity.models.trees import (
    BoostedModel,
    BoostedSettings,
    TreeModel,
    TreeSettings,
)
from propensity.models.tuning import GridSearch, cross_validate

__all__ = [
    "BoostedModel",
    "BoostedSettings",
    "Dataset",
    "GridSearch",
    "LogisticModel",
    "LogisticSettings",
    "Model",
    "Scorer",
    "TrainingSet",
    "TreeModel",
    "TreeSettings",
    "cross_validate",
    "load_model",
]
