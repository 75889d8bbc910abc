"""Newton solver routines for regularised logistic regression.

MLlib fits one model at a time, with dozens of passes each. To fit many models, Spark instead
aggregates ``SparseRows.loss_sums`` for all of them in one pass, and ``NewtonState.advance``
updates each model's coefficients from its totals. It takes about five passes to minimise

    mean log loss + l1 * sum |s * w| + l2 / 2 * sum (s * w)^2

where s is a slot's sample standard deviation and the intercept is not penalised. See Friedman,
Hastie and Tibshirani (2010) for the method and Lee et al. (2007) for the active-set search.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Far more than any regularised fit needs; reaching this limit is treated as an error.
MAX_PASSES = 200
# Convergence is quadratic: after a step this small, the remaining error is about its square.
STEP_TOLERANCE = 1e-3
# Differences this small are floating-point noise.
ROUNDING_TOLERANCE = 1e-12
# Keeps the Hessian invertible when features are collinear. It does not change the optimum.
DAMPING = 1e-10


class SparseSums(NamedTuple):
    """A sparse vector concatenating total weight, log loss, gradient and row-major Hessian.

    ``values`` may be two-dimensional, with one column per model.
    """

    positions: np.ndarray
    values: np.ndarray

    def plus(self, other: SparseSums) -> SparseSums:
        positions = np.union1d(self.positions, other.positions)
        values = np.zeros((len(positions), *self.values.shape[1:]))
        for operand in (self, other):
            values[np.searchsorted(positions, operand.positions)] += operand.values
        return SparseSums(positions, values)


class NewtonState(NamedTuple):
    """Optimiser state for one fit. A point is the intercept followed by one coefficient per slot.

    Shift numeric features by an observed value, or a large offset can cause catastrophic
    cancellation in their variance.
    """

    trial: np.ndarray
    accepted: np.ndarray
    objective: float
    scale: np.ndarray
    done: bool

    @classmethod
    def start(cls, slot_mask: np.ndarray, positive_rate: float) -> NewtonState:
        """Initialise at the best intercept-only model. Slots outside ``slot_mask`` stay at 0."""
        point = np.append(
            np.log(positive_rate / (1 - positive_rate)), np.zeros(len(slot_mask))
        )
        return cls(point, point, np.inf, np.asarray(slot_mask, float), False)

    def advance(self, totals: SparseSums, l1: float, l2: float) -> NewtonState:
        """Take one Newton step, given the aggregated ``loss_sums`` at ``trial``."""
        size = len(self.trial)
        sums = np.bincount(
            totals.positions, totals.values, minlength=2 + size + size**2
        )
        n_rows = sums[0]
        loss = sums[1] / n_rows
        gradient = sums[2 : 2 + size] / n_rows
        hessian = sums[2 + size :].reshape(size, size) / n_rows

        # Centre the features to eliminate the unpenalised intercept from the subproblem.
        means = hessian[0, 1:] / hessian[0, 0]
        centred_hessian = hessian[1:, 1:] - np.outer(means, hessian[0, 1:])
        centred_grad = gradient[1:] - means * gradient[0]

        scale = self.scale
        if np.isinf(self.objective):
            # All rows start with the same curvature, so the Hessian gives the feature variances.
            diagonal = np.diag(centred_hessian)
            varies = (scale > 0) & (
                diagonal > ROUNDING_TOLERANCE * np.diag(hessian)[1:]
            )
            scale = np.sqrt(
                np.where(varies, diagonal, 0) / hessian[0, 0] * n_rows / (n_rows - 1)
            )
        free = scale > 0
        s = scale[free]
        beta = self.trial[1:][free] * s

        objective = loss + l1 * np.abs(beta).sum() + l2 / 2 * beta @ beta
        if objective > self.objective + ROUNDING_TOLERANCE:
            return self._replace(trial=(self.trial + self.accepted) / 2)

        identity = np.eye(len(s))
        scaled_hessian = (
            centred_hessian[np.ix_(free, free)] / np.outer(s, s) + DAMPING * identity
        )
        new_beta = _minimize_l1_quadratic(
            scaled_hessian + l2 * identity,
            scaled_hessian @ beta - centred_grad[free] / s,
            l1,
            beta,
        )
        coefficients = np.zeros(size - 1)
        coefficients[free] = new_beta / s
        intercept_step = -gradient[0] / hessian[0, 0]
        intercept = (
            self.trial[0] + intercept_step - means @ (coefficients - self.trial[1:])
        )

        step = new_beta - beta
        converged = np.abs(step) <= STEP_TOLERANCE * np.maximum(
            np.abs(new_beta), np.minimum(s, 1)
        )
        # Under a pure L1 penalty, weight can shift between collinear features indefinitely.
        is_flat = (
            l2 == 0 and step @ scaled_hessian @ step <= ROUNDING_TOLERANCE * objective
        )
        done = bool(
            (converged.all() or is_flat) and abs(intercept_step) <= STEP_TOLERANCE
        )
        return NewtonState(
            np.append(intercept, coefficients), self.trial, objective, scale, done
        )


def arrow_to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), len(arrays[0]))


class SparseRows:
    """Rows stored as each category's active slot (or -1), plus numeric values for the last slots.

    The cost per row scales with the number of input columns, not slots. Rows with identical
    categories are pre-aggregated, and only those sums are scattered into the gradient and Hessian.
    This requires sorting the rows, so all per-row input and output arrays follow ``order``.
    """

    def __init__(
        self, active_slots: np.ndarray, numeric_values: np.ndarray, slot_count: int
    ):
        (n_rows, n_categorical), size = active_slots.shape, 1 + slot_count
        self.order = np.lexsort([np.zeros(n_rows), *active_slots.T])
        active_slots = active_slots[self.order]
        self.starts = np.flatnonzero(
            np.append(True, (active_slots[1:] != active_slots[:-1]).any(axis=1))
        )
        self.sizes = np.diff(self.starts, append=n_rows)

        # Measure 0 is the constant 1, shared by the intercept and all one-hot features.
        self.measures = np.vstack([np.ones(n_rows), numeric_values[self.order].T])
        self.measured_slots = np.append(
            0, np.arange(size - numeric_values.shape[1], size)
        )
        self.category_slots = np.where(active_slots < 0, -1, active_slots + 1)[
            self.starts
        ].T
        slots = np.vstack(
            [self.category_slots, self.measured_slots[:, None] + 0 * self.starts]
        )
        self.measure_of = np.append(
            np.zeros(n_categorical, int), np.arange(len(self.measures))
        )
        row_idx, col_idx = np.triu_indices(len(self.measures))
        self.products = self.measures[row_idx] * self.measures[col_idx]
        product_index = np.zeros((len(self.measures),) * 2, int)
        product_index[row_idx, col_idx] = product_index[col_idx, row_idx] = np.arange(
            len(row_idx)
        )
        self.product_of = product_index[np.ix_(self.measure_of, self.measure_of)]

        self.is_set = slots >= 0
        self.both_set = self.is_set[:, None] & self.is_set
        hessian_positions = 2 + size + (slots[:, None] * size + slots)[self.both_set]
        all_positions = np.concatenate(
            [[0, 1], 2 + slots[self.is_set], hessian_positions]
        )
        self.positions, self.position_of = np.unique(all_positions, return_inverse=True)

    @classmethod
    def of(cls, batch: pa.RecordBatch, slot_count: int) -> SparseRows:
        return cls(
            arrow_to_matrix(batch["set_slots"]),
            arrow_to_matrix(batch["numbers"]),
            slot_count,
        )

    def log_odds(self, point: np.ndarray) -> np.ndarray:
        category_terms = np.append(point, 0.0)[self.category_slots].sum(axis=0)
        return (
            np.repeat(category_terms, self.sizes)
            + point[self.measured_slots] @ self.measures
        )

    def loss_sums(
        self, log_odds: np.ndarray, label: np.ndarray, weight: np.ndarray
    ) -> SparseSums:
        """Sum the weight, log loss, gradient and Hessian over the rows."""
        softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
        prob = np.exp(log_odds - softplus)
        loss = weight @ (softplus - label * log_odds)
        residual = weight * (prob - label)
        curvature = weight * prob * (1 - prob)
        gradient = np.add.reduceat(self.measures * residual, self.starts, axis=1)[
            self.measure_of
        ]
        hessian = np.add.reduceat(self.products * curvature, self.starts, axis=1)[
            self.product_of
        ]
        entries = [[weight.sum(), loss], gradient[self.is_set], hessian[self.both_set]]
        return SparseSums(
            self.positions, np.bincount(self.position_of, np.concatenate(entries))
        )


def _minimize_l1_quadratic(
    hessian: np.ndarray, linear: np.ndarray, l1: float, initial: np.ndarray
) -> np.ndarray:
    """Minimise ``b @ hessian @ b / 2 - linear @ b + l1 * sum |b|``; return b with exact zeros."""
    if l1 == 0 or len(initial) == 0:
        return np.linalg.solve(hessian, linear)
    point, signs = initial.copy(), np.sign(initial)
    for _ in range(100 * len(initial)):
        active = signs != 0
        target = np.zeros_like(point)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear - l1 * signs)[active]
        )
        crossing = np.flatnonzero(target * signs < 0)
        if len(crossing):
            # Step to the first zero crossing and remove that coefficient from the active set.
            step_sizes = point[crossing] / (point[crossing] - target[crossing])
            point += step_sizes.min() * (target - point)
            point[crossing[step_sizes.argmin()]] = signs[
                crossing[step_sizes.argmin()]
            ] = 0
            continue
        point = target
        neg_gradient = np.where(active, 0, linear - hessian @ point)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= l1 + ROUNDING_TOLERANCE:
            return point
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    raise ArithmeticError("The search for the non-zero coefficients did not settle")
