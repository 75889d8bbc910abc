import math

import pytest

from propensity import FeatureSpec
from propensity.models import Dataset, TreeModel, cross_validate, dataset
from propensity.sources.tables import create_dataframe
from tests import brute_force
from tests.support import to_pandas

SPEC = FeatureSpec(key="id", categorical=("c",), numeric=("x",), outcome="y")
SCHEMA = "id int, c string, x double, y string"


def test_cell_weights_match_oversampled_row_counts(odd_data, odd_dir):
    train, _ = brute_force.load_train_test_sets(odd_dir)
    group_keys = [*odd_data.spec.inputs, "fold", "label"]
    weights = to_pandas(odd_data.training.cells()).set_index(group_keys).weight
    assert dict(weights) == dict(train.groupby(group_keys).size())
    for split in odd_data.training.without_each_fold():
        rows = train[train.fold != split.held_out]
        assert (split.row_count, split.yes_share) == (
            len(rows),
            pytest.approx(rows.label.mean()),
        )


def test_drops_rows_with_missing_feature_or_invalid_label(spark):
    rows = [
        (1, "a", 1.0, "no"),
        (2, None, 1.0, "no"),
        (3, "a", math.nan, "no"),
        (4, "a", 1.0, ""),
    ]
    data = Dataset.prepare(create_dataframe(spark, rows, SCHEMA), SPEC, store=None)
    assert [row.id for row in data.rows.collect()] == [1]


def test_cross_validation_requires_folds(spark):
    rows = [(key, "a", 1.0, "yes" if key % 2 else "no") for key in range(20)]
    data = Dataset.prepare(create_dataframe(spark, rows, SCHEMA), SPEC, store=None)
    with pytest.raises(ValueError, match="no folds"):
        cross_validate(TreeModel, data.training)


def test_high_cardinality_column_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(dataset, "MAX_TALLY_ROWS", 10)
    rows = [(key, str(key), 1.0, "no") for key in range(50)]
    with pytest.raises(ValueError, match="too many values"):
        Dataset.prepare(create_dataframe(spark, rows, SCHEMA), SPEC, store=None)


def test_feature_spec_rejects_reserved_column_name():
    with pytest.raises(ValueError, match="Rename weight"):
        FeatureSpec(key="id", categorical=(), numeric=("Weight",), outcome="y")
