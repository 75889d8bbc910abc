import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from propensity import FeatureSpec
from propensity.campaign import SPEC, read_table
from propensity.models import (
    BoostedModel,
    BoostedSettings,
    Dataset,
    LogisticModel,
    TreeModel,
    TreeSettings,
    cross_validate,
    explain,
    load_model,
)
from propensity.models.binning import BinnedSet, Bins
from propensity.plans import explanations, fitting
from tests import brute_force
from tests.support import to_pandas, collect_sorted_rows

SMALL_ENSEMBLE_SETTINGS = BoostedSettings(max_depth=2, tree_count=3)


def compute_weighted_gini_impurity(labels):
    return 2 * labels.sum() * (1 - labels.mean()) if len(labels) else 0.0


@pytest.fixture(scope="module")
def duration_auc(sample_dir):
    """Return the sample's baseline test AUC, using call duration alone as the score."""
    _, test = brute_force.load_train_test_sets(sample_dir)
    return brute_force.auc(test.label, test.duration)


def test_tree_node_counts_splits_and_importances_match_reference(spark, odd_dir):
    train, _ = brute_force.load_train_test_sets(odd_dir)
    features = brute_force.ReferenceEncoder(train).features(train)
    labels = train.label.to_numpy()
    candidate_splits = [(slot, 0.5) for slot in range(features.shape[1] - 3)] + [
        (slot, brute_force.quantile(features[:, slot], k / 32))
        for slot in (-3, -2, -1)
        for k in range(1, 32)
    ]

    def compute_gain(mask, slot, threshold):
        left = features[:, slot] <= threshold
        child_impurity = compute_weighted_gini_impurity(
            labels[mask & left]
        ) + compute_weighted_gini_impurity(labels[mask & ~left])
        return compute_weighted_gini_impurity(labels[mask]) - child_impurity

    node_masks = {1: np.ones(len(labels), bool)}
    gains = np.zeros(features.shape[1])
    for node in explanations.tree_nodes(spark, odd_dir).orderBy("node_id").collect():
        mask = node_masks.pop(node.node_id)
        assert (node.row_count, node.yes_rows) == (mask.sum(), labels[mask].sum())
        assert node.impurity == pytest.approx(
            compute_weighted_gini_impurity(labels[mask]) / mask.sum()
        )
        assert node.prediction == (labels[mask].mean() > 0.5)
        best_gain = max(
            compute_gain(mask, *candidate) for candidate in candidate_splits
        )
        if node.slot is None:
            assert node.depth == 5 or best_gain < 1e-9
            continue
        assert best_gain > 0 and compute_gain(
            mask, node.slot, node.threshold
        ) == pytest.approx(best_gain)
        gains[node.slot] += best_gain
        left = features[:, node.slot] <= node.threshold
        node_masks.update(
            {2 * node.node_id: mask & left, 2 * node.node_id + 1: mask & ~left}
        )
    assert not node_masks
    importances = [
        row[-1]
        for row in collect_sorted_rows(explanations.tree_importances(spark, odd_dir))
    ]
    assert importances == pytest.approx(gains / gains.sum())


def test_tree_predicts_leaf_positive_rate_and_beats_baseline(
    spark, sample_dir, duration_auc
):
    scored = to_pandas(fitting.tree_fit(spark, sample_dir))
    train, test = (scored[scored.data_split == split] for split in ("train", "test"))
    positive_rates = train.groupby("probability").label.mean()
    assert scored.probability.nunique() <= 32
    assert list(positive_rates) == pytest.approx(list(positive_rates.index))
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert brute_force.auc(test.label, test.probability) > duration_auc


def test_boosting_beats_baseline_and_matches_end_of_learning_curve(
    spark, sample_dir, duration_auc
):
    scored = to_pandas(fitting.boosted_fit(spark, sample_dir))
    test = scored[scored.data_split == "test"]
    test_auc = brute_force.auc(test.label, test.probability)
    test_loss = -np.log(
        np.where(test.label, test.probability, 1 - test.probability)
    ).mean()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert test_auc > duration_auc
    train = scored[scored.data_split == "train"]
    train_loss, base_rate_loss = (
        -np.log(np.where(train.label, probability, 1 - probability)).mean()
        for probability in (train.probability, train.label.mean())
    )
    assert train_loss < base_rate_loss

    curve = to_pandas(fitting.boosted_learning_curve(spark, sample_dir))
    curve = curve.set_index(["data_split", "tree_count"]).sort_index()
    assert len(curve) == 40 and curve.log_loss["train"].is_monotonic_decreasing
    assert list(curve.loc["test", 20]) == pytest.approx(
        [len(test), test_loss, test_auc], abs=1e-3
    )


def test_duration_is_top_feature_for_both_tree_families(spark, sample_dir):
    importances = to_pandas(explanations.column_importances(spark, sample_dir))
    assert set(importances.family) == {"tree", "boosted"}
    for _, family_importances in importances.groupby("family"):
        ranked = family_importances.sort_values("importance_rank")
        assert set(ranked.column_name) == set(SPEC.inputs)
        assert ranked.column_name.iloc[0] == "duration"
        assert ranked.importance.is_monotonic_decreasing
        assert ranked.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "family, settings", [(TreeModel, None), (BoostedModel, SMALL_ENSEMBLE_SETTINGS)]
)
def test_slot_importances_map_to_source_columns(spark, family, settings):
    x = col("id") % 10
    df = spark.range(400).select(
        "id",
        floor(col("id") / 100).cast("string").alias("c"),
        x.alias("x"),
        when(x >= 5, "yes").otherwise("no").alias("y"),
    )
    spec = FeatureSpec(key="id", categorical=("c",), numeric=("x",), outcome="y")
    model = family.fit(Dataset.prepare(df, spec).training, settings)
    slot_importances = [
        (row[1], row[3])
        for row in collect_sorted_rows(explain.slot_importances(spark, model))
    ]
    assert slot_importances == [("c", pytest.approx(0))] * 3 + [("x", pytest.approx(1))]
    column_importances = [
        row[1:] for row in collect_sorted_rows(explain.column_importances(spark, model))
    ]
    assert column_importances == [
        ("c", 3, pytest.approx(0), 2),
        ("x", 1, pytest.approx(1), 1),
    ]


def test_leaf_table_probabilities_match_mllib(odd_data):
    model = BoostedModel.fit(odd_data.training, SMALL_ENSEMBLE_SETTINGS)
    vectors_df = model.bins.with_vector(
        model.score(odd_data.test_rows()), model.encoding
    )
    mllib_scores_df = vectors_df.withColumnRenamed("probability", "native")
    comparison = to_pandas(
        model.score_stages(
            mllib_scores_df, {0: SMALL_ENSEMBLE_SETTINGS.tree_count}, "stage"
        )
    )
    assert list(comparison.probability) == pytest.approx(list(comparison.native))


@pytest.mark.parametrize(
    "family, grid",
    [
        (TreeModel, [TreeSettings(max_depth=2), TreeSettings(max_depth=6)]),
        (BoostedModel, [BoostedSettings(2, 20, tree_count) for tree_count in (2, 4)]),
    ],
)
def test_early_stage_auc_of_shared_fit_matches_independent_fit(
    odd_data, odd_dir, family, grid
):
    train, _ = brute_force.load_train_test_sets(odd_dir)
    fold_aucs = []
    for fold, held_out in train.groupby("fold"):
        model = family.fit(odd_data.training.without_fold(fold), grid[0])
        scores = to_pandas(
            model.score(odd_data.rows).select("call_id", "probability").distinct()
        )
        scored = held_out.merge(scores).dropna(subset="probability")
        assert len(scored) == len(
            brute_force.ReferenceEncoder(train[train.fold != fold]).known(held_out)
        )
        fold_aucs.append(brute_force.auc(scored.label, scored.probability))
    search = cross_validate(family, odd_data.training, grid)
    assert search.mean_aucs[0] == pytest.approx(np.mean(fold_aucs))
    assert search.best == grid[np.argmax(search.mean_aucs)]


@pytest.mark.parametrize(
    "family, settings",
    [(LogisticModel, None), (TreeModel, None), (BoostedModel, SMALL_ENSEMBLE_SETTINGS)],
)
def test_loaded_model_matches_original_and_scores_unencodable_rows_as_null(
    spark, odd_data, odd_dir, tmp_path, family, settings
):
    model = family.fit(odd_data.training, settings)
    model.save(spark, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    calls_df = read_table(spark, odd_dir, "open_calls")
    scored = to_pandas(loaded_model.score(calls_df))
    assert loaded_model.settings == model.settings
    assert list(scored.columns) == [*calls_df.columns, "probability", "prediction"]
    pd.testing.assert_frame_equal(scored, to_pandas(model.score(calls_df)))
    unencodable = (
        scored.duration.isna() | scored.marital.isna() | (scored.marital == "widowed")
    )
    assert (
        scored.probability[unencodable].isna().all()
        and scored.probability.notna().any()
    )


def test_boosted_importances_cover_all_slots_and_sum_to_one(spark, odd_dir, odd_data):
    rows = collect_sorted_rows(explanations.boosted_importances(spark, odd_dir))
    importances = [row[3] for row in rows]
    assert [row[1:3] for row in rows] == odd_data.training.encoding.layout.slots
    assert min(importances) >= 0 and sum(importances) == pytest.approx(1)


def test_tuning_breaks_ties_by_grid_order(spark, odd_dir, monkeypatch):
    # Both settings produce the same decision stump because the first tree ignores the step size.
    grid = [BoostedSettings(1, 20, 1, step_size) for step_size in (0.1, 0.2)]
    monkeypatch.setattr(BoostedModel, "default_grid", grid)
    first, second = fitting.boosted_tune(spark, odd_dir).orderBy("point_no").collect()
    assert first.mean_auc == second.mean_auc is not None
    assert (first.step_size, first.is_best, second.is_best) == (0.1, True, False)


def test_oversampling_before_split_inflates_deep_tree_test_auc(spark, sample_dir):
    report = to_pandas(fitting.split_order_effect(spark, sample_dir))
    auc = report.set_index(["data_split", "variant"]).auc
    assert auc["train", "oversample_first"] == pytest.approx(
        auc["train", "split_first"], abs=0.02
    )
    assert auc["test", "oversample_first"] > auc["test", "split_first"] + 0.05


def test_boosted_importances_match_normalized_split_gains(
    spark, odd_data, odd_dir, tmp_path
):
    model = BoostedModel.fit(
        odd_data.training, BoostedSettings(max_depth=3, tree_count=4)
    )
    model.save(spark, str(tmp_path))
    node_rows = spark.read.parquet(str(tmp_path / "trees" / "data")).collect()
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}
    train, _ = brute_force.load_train_test_sets(odd_dir)
    features = brute_force.ReferenceEncoder(train).features(train)
    signed_labels = 2 * train.label.to_numpy() - 1
    slots = model.encoding.layout.slots
    gains = np.zeros(features.shape[1])
    margins = 0 * signed_labels

    def traverse_tree(tree_id, node, mask, target):
        if node.leftChild < 0:
            margins[mask] += (0.1 if tree_id else 1.0) * target[mask].mean()
            return
        slot, [split_point] = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left = features[:, slot] <= model.bins.threshold(slots[slot], split_point)
        gains[slot] += mask.sum() * target[mask].var()
        for child_id, child_mask in (
            (node.leftChild, mask & left),
            (node.rightChild, mask & ~left),
        ):
            gains[slot] -= child_mask.sum() * target[child_mask].var()
            traverse_tree(tree_id, nodes[tree_id, child_id], child_mask, target)

    for tree_id in range(4):
        target = (
            4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))
            if tree_id
            else signed_labels
        )
        traverse_tree(
            tree_id, nodes[tree_id, 0], np.ones(len(signed_labels), bool), target
        )
    assert model.importances() == pytest.approx(gains / gains.sum())


def test_best_boosting_auc_is_at_least_duration_baseline(spark, sample_dir):
    train, _ = brute_force.load_train_test_sets(sample_dir)
    search = to_pandas(fitting.boosted_tune(spark, sample_dir))
    assert len(search) == 12 and search.mean_auc.between(0.65, 1).all()
    assert search.mean_auc.max() >= brute_force.auc(train.label, train.duration)


def test_single_pass_learns_bin_edges_per_split(odd_data, odd_dir):
    train, _ = brute_force.load_train_test_sets(odd_dir)
    splits = [odd_data.training, *odd_data.training.without_each_fold()]
    for split, bins_by_count in zip(splits, Bins.learn(splits, [4, 6])):
        values = sorted(train.balance[train.fold != split.held_out])
        for bin_count, bins in bins_by_count.items():
            expected_edges = {
                values[-(-k * len(values) // bin_count) - 1]
                for k in range(1, bin_count)
            }
            assert bins.edges["balance"] == sorted(expected_edges)


def test_tree_fit_is_independent_of_partition_count(odd_data, configure, monkeypatch):
    baseline_model = TreeModel.fit(odd_data.training, TreeSettings(max_depth=3))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("propensity.models.binning.MIN_CELLS_PER_TASK", 50)
    vectors_df = BinnedSet.of(odd_data.training, 32, baseline_model.bins).vectors
    assert vectors_df.select(spark_partition_id()).distinct().count() > 3
    assert (
        TreeModel.fit(odd_data.training, TreeSettings(max_depth=3)).nodes
        == baseline_model.nodes
    )
