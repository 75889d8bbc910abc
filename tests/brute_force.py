"""Brute-force reference models and metrics for verifying the distributed implementations."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from propensity.campaign import SPEC
from propensity.plans.training_data_sql import FOLD, PREPARED_CTES
from tests.support import to_pandas, run_duckdb


def load_train_test_sets(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Build the training and test sets in DuckDB, with label, fold and branch columns."""
    statement = f"""WITH {PREPARED_CTES}
        SELECT *, (y = 'yes')::DOUBLE AS label, {FOLD} AS fold
        FROM prepared JOIN (SELECT DISTINCT call_id, branch_id FROM bank_calls) USING (call_id)"""
    df = to_pandas(run_duckdb(data_dir, statement))
    return df[df.data_split == "train"], df[df.data_split == "test"]


def quantile(values, probability: float):
    return sorted(values)[max(math.ceil(probability * len(values)), 1) - 1]


def fences(values) -> tuple[float, float]:
    q1 = quantile(values, 0.25)
    q3 = quantile(values, 0.75)
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def auc(label, score) -> float | None:
    """Compute ROC AUC by comparing the scores of every (positive, negative) pair."""
    label = np.asarray(label)
    score = np.asarray(score)
    margins = score[label == 1][:, None] - score[label == 0][None, :]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def accuracy(label, score) -> float:
    return float(((np.asarray(score) > 0.5) == (np.asarray(label) == 1)).mean())


@dataclass
class ReferenceEncoder:
    train: pd.DataFrame
    left_out: str | None = None

    def known(self, df: pd.DataFrame) -> pd.DataFrame:
        known_masks = [df[name].isin(self.train[name]) for name in SPEC.categorical]
        return df[np.all(known_masks, axis=0)]

    def features(self, df: pd.DataFrame) -> np.ndarray:
        columns = []
        for name in SPEC.inputs:
            if name == self.left_out:
                continue
            if name in SPEC.numeric:
                columns.append(df[name])
                continue
            counts = self.train[name].value_counts().items()
            ranked_categories = sorted((-count, value) for value, count in counts)
            columns += [df[name] == value for _, value in ranked_categories[:-1]]
        return np.column_stack(columns).astype(float)


class ReferenceLogisticRegression:
    """Elastic-net logistic regression fit on individual rows by accelerated proximal gradient."""

    def __init__(self, train, penalty=1.0, l1_ratio=0.0, encoder=None):
        self.encoder = encoder or ReferenceEncoder(train)
        features = self.encoder.features(train)
        label = train.label.to_numpy()
        mean = features.mean(axis=0)
        std = features.std(axis=0, ddof=1)
        std[std == 0] = np.inf
        design = np.column_stack([np.ones(len(label)), (features - mean) / std])
        penalty_mask = np.arange(design.shape[1]) > 0
        l1 = penalty * l1_ratio * penalty_mask
        l2 = penalty * (1 - l1_ratio) * penalty_mask
        step = 1 / (np.linalg.norm(design, 2) ** 2 / len(label) / 4 + penalty)

        weights = lookahead = np.zeros(design.shape[1])
        while True:
            errors = 1 / (1 + np.exp(-design @ lookahead)) - label
            updated = lookahead - step * (errors @ design / len(label) + l2 * lookahead)
            previous = weights
            weights = np.sign(updated) * np.maximum(np.abs(updated) - step * l1, 0)
            if np.abs(weights - lookahead).max() < 1e-12:
                break
            lookahead = weights + 0.8 * (weights - previous)
        self.coefficients = weights[1:] / std
        self.intercept = weights[0] - mean @ self.coefficients

    def score(self, df: pd.DataFrame) -> pd.DataFrame:
        """Drop rows with unseen categories and add the predicted probability to the rest."""
        known_df = self.encoder.known(df)
        log_odds = self.intercept + (
            self.encoder.features(known_df) * self.coefficients
        ).sum(axis=1)
        return known_df.assign(probability=1 / (1 + np.exp(-log_odds)))

    def judge(self, df: pd.DataFrame) -> tuple[int, float | None, float]:
        """Evaluate the model on ``df`` and return the scored row count, AUC and accuracy."""
        scored = self.score(df)
        labels_and_scores = scored.label, scored.probability
        return len(scored), auc(*labels_and_scores), accuracy(*labels_and_scores)
