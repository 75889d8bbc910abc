"""Tests that tree cross-validation pre-aggregates its cells once, before binning each fold."""

from pyspark.sql.functions import col, when

from propensity import FeatureSpec
from propensity.models import Dataset, TreeModel, TreeSettings, cross_validate
from propensity.models.binning import BinnedSet


def test_shared_preaggregation_preserves_per_fold_vectors(spark, monkeypatch):
    outcome = when(col("id") % 3 == 0, "yes").otherwise("no")
    df = spark.range(3000).withColumns({"x": col("id").cast("int"), "y": outcome})
    spec = FeatureSpec(key="id", categorical=(), numeric=("x",), outcome="y")
    training = Dataset.prepare(df, spec, folds=3).training
    captured_args, original_of = [], BinnedSet.of

    def spy_of(split, count, bins):
        captured_args.append((split, bins))
        return original_of(split, count, bins)

    monkeypatch.setattr(BinnedSet, "of", spy_of)
    cross_validate(TreeModel, training, [TreeSettings(max_depth=1, max_bins=4)])
    assert len(captured_args) == 3
    for split, bins in captured_args:
        assert split.stored.count() <= 60
        actual, expected = (
            set(bins.vectors(source.cells(), split.encoding).collect())
            for source in (split, training.without_fold(split.held_out))
        )
        assert actual == expected
