"""Model tests on a high-cardinality categorical feature, such as a free-text column."""

import random

import numpy as np
import pytest

from propensity.campaign import history_dataset
from propensity.models import LogisticModel, LogisticSettings, cross_validate
from propensity.plans import fitting
from tests import brute_force, odd_tables
from tests.brute_force import ReferenceEncoder, ReferenceLogisticRegression
from tests.support import to_pandas


def write_history(folder, num_categories):
    """Write valid calls for three branches. Only the ``agent`` channel predicts the outcome."""
    rng, calls = random.Random(5), []
    defaults = {
        "marital": "single",
        "education": "primary",
        "housing": "no",
        "campaign": 1,
    }
    for call_id in range(5 * num_categories):
        is_agent_call = call_id % 5 == 0
        call = {
            "call_id": call_id,
            "branch_id": call_id % 3,
            "contact": "agent" if is_agent_call else f"channel {call_id // 5}",
            "balance": rng.randrange(1000),
            "duration": rng.randrange(300),
            "y": "yes" if rng.random() < (0.95 if is_agent_call else 0.3) else "no",
        }
        calls.append(defaults | call)
    odd_tables.write(
        folder, {"bank_calls": odd_tables.to_arrow_table("bank_calls", calls)}
    )
    return str(folder), *brute_force.load_train_test_sets(folder)


@pytest.fixture(scope="module")
def wide(tmp_path_factory):
    data_dir, train, test = write_history(tmp_path_factory.mktemp("wide"), 1020)
    assert train.contact.nunique() > 1000
    return data_dir, train, test


def assert_same_probabilities(actual, expected):
    probabilities = actual.set_index("call_id").probability[expected.call_id]
    assert list(probabilities) == pytest.approx(list(expected.probability), abs=1e-5)


def test_logistic_fit_converges_to_optimum(spark, wide):
    data_dir, train, test = wide
    scored = to_pandas(fitting.logistic_fit(spark, data_dir))
    assert_same_probabilities(scored, ReferenceLogisticRegression(train).score(test))


def test_each_branch_model_converges_to_optimum(spark, wide):
    data_dir, train, test = wide
    scored = to_pandas(fitting.branch_models(spark, data_dir))
    for branch_id, branch_train in train.groupby("branch_id"):
        reference = ReferenceLogisticRegression(
            branch_train, encoder=ReferenceEncoder(train)
        )
        assert_same_probabilities(
            scored, reference.score(test[test.branch_id == branch_id])
        )


def test_tree_finds_the_only_predictive_category(spark, wide):
    scored = to_pandas(fitting.tree_fit(spark, wide[0]))
    agent_scores = scored.probability[scored.call_id % 5 == 0]
    assert (
        agent_scores.mean() > 0.9
        and scored.probability.drop(agent_scores.index).mean() < 0.35
    )


def test_grid_search_with_over_300_features_matches_reference(spark, tmp_path):
    data_dir, train, _ = write_history(tmp_path, 320)
    training = history_dataset(spark, data_dir, folds=5).training
    assert len(training.encoding.layout.slots) > 300
    grid = [
        LogisticSettings(0.5),
        LogisticSettings(0.02, 0.5),
        LogisticSettings(0.02, 1.0),
    ]
    for params, mean_auc in zip(
        grid, cross_validate(LogisticModel, training, grid).mean_aucs
    ):
        aucs = [
            ReferenceLogisticRegression(
                train[train.fold != fold], params.penalty, params.l1_share
            ).judge(held_out)[1]
            for fold, held_out in train.groupby("fold")
        ]
        assert mean_auc == pytest.approx(np.mean(aucs), abs=1e-4)
