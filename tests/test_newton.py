"""Check that the Newton solver satisfies the optimality conditions on ill-conditioned data."""

import numpy as np
import pytest

from propensity.models import LogisticModel, LogisticSettings
from propensity.models.newton import MAX_PASSES, NewtonState, SparseRows


def generate_ill_conditioned_data(seed):
    """Generate a small, often separable dataset.

    It has rare, duplicate and constant features and highly skewed sample weights.
    """
    rng = np.random.default_rng(seed)
    num_rows = rng.choice([2, 3, 5, 12, 60, 300])
    one_hot = np.eye(6)[np.minimum(rng.geometric(0.6, num_rows) - 1, 5)]
    numeric = rng.exponential([1, 1000], (num_rows, 2)).round()
    shifted = numeric - numeric[0]
    features = np.column_stack([one_hot, one_hot[:, :2], np.ones(num_rows), shifted])
    label = (rng.random(num_rows) < numeric[:, 1] / rng.choice([1e3, 1e4, 1e9])).astype(
        float
    )
    label[:2] = 0, 1
    weight = rng.integers(1, 10, num_rows).astype(float)
    weight[rng.integers(num_rows)] *= rng.choice([1, 1e3, 1e6, 1e9])
    return features, label, weight


def fit_until_converged(design, label, weight, settings):
    state = NewtonState.start(
        np.ones(design.shape[1] - 1), np.average(label, weights=weight)
    )
    # Two one-hot blocks (the second may be all zeros), followed by a constant feature.
    category = design[:, 1:7].argmax(axis=1)
    active_indices = np.column_stack(
        [category, np.where(category < 2, category + 6, -1), np.full_like(category, 8)]
    )
    rows = SparseRows(active_indices, design[:, -2:], design.shape[1] - 1)
    for _ in range(MAX_PASSES):
        sums = rows.loss_sums(
            rows.log_odds(state.trial), label[rows.order], weight[rows.order]
        )
        state = state.advance(sums, settings.l1, settings.l2)
        if state.done:
            return state.trial
    raise AssertionError("no convergence")


@pytest.mark.parametrize(
    "settings", [LogisticSettings(), *LogisticModel.default_grid], ids=str
)
def test_solver_converges_to_stationary_point(settings):
    for seed in range(1000):
        features, label, weight = generate_ill_conditioned_data(seed)
        design = np.column_stack([np.ones(len(label)), features])
        coefs = fit_until_converged(design, label, weight, settings)

        residuals = (
            weight * (np.exp(-np.logaddexp(0, -design @ coefs)) - label) / weight.sum()
        )
        centred = features - np.average(features, axis=0, weights=weight)
        non_constant = np.ptp(features, axis=0) > 0
        stddev = np.sqrt(weight @ centred**2 / (weight.sum() - 1))[non_constant]
        scaled_coefs = coefs[1:][non_constant] * stddev
        gradient = (residuals @ centred)[
            non_constant
        ] / stddev + settings.l2 * scaled_coefs
        kkt_violation = np.where(
            scaled_coefs == 0,
            np.abs(gradient) - settings.l1,
            np.abs(gradient + settings.l1 * np.sign(scaled_coefs)),
        )
        assert abs(residuals.sum()) < 1e-5 and (kkt_violation < 1e-5).all(), seed
        assert not coefs[1:][~non_constant].any(), seed
