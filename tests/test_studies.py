import numpy as np
import pytest

from propensity.models import BoostedModel, BoostedSettings, Model, load_model
from propensity.plans import studies
from propensity.sources.output import OutputFolder
from tests import brute_force
from tests.support import to_pandas, collect_sorted_rows, write_csv_files


def test_logistic_study_matches_reference_and_writes_consistent_outputs(
    spark, odd_dir, tmp_path
):
    scorecard = to_pandas(studies.logistic_study(spark, odd_dir, str(tmp_path)))
    output = OutputFolder(spark, str(tmp_path))
    train, test = brute_force.load_train_test_sets(odd_dir)
    assert len(scorecard) == 4
    for row in scorecard.itertuples():
        reference_model = brute_force.ReferenceLogisticRegression(
            train, row.penalty, row.l1_share
        )
        expected = reference_model.judge(train if row.data_split == "train" else test)
        assert (row.row_count, row.auc, row.accuracy) == pytest.approx(
            expected, abs=0.002
        )

    tuned = scorecard.set_index(["variant", "data_split"]).loc["tuned", "test"]
    best_params = output.read("search").where("is_best").first()
    assert (tuned.penalty, tuned.l1_share) == (
        best_params.penalty,
        best_params.l1_share,
    )
    assert spark.table("logistic_predictions").count() == tuned.row_count
    assert (
        to_pandas(output.read("confusion_by_contact")).row_count.sum()
        == tuned.row_count
    )
    roc_curve = to_pandas(output.read("roc_curve")).sort_values("point_no")
    assert np.trapezoid(roc_curve.tpr, roc_curve.fpr) == pytest.approx(tuned.auc)
    saved_model = load_model(spark, output.location("tuned_model"))
    written_coefficients = [
        row[3] for row in collect_sorted_rows(output.read("coefficients"))
    ]
    assert written_coefficients == [saved_model.intercept, *saved_model.coefficients]


def test_tree_study_tunes_max_depth_and_explains_best_model(
    spark, sample_dir, tmp_path
):
    scorecard = to_pandas(studies.tree_study(spark, sample_dir, str(tmp_path)))
    scorecard = scorecard.set_index(["variant", "data_split"])
    output = OutputFolder(spark, str(tmp_path))
    search = to_pandas(output.read("search")).set_index("max_depth").sort_index()
    tuned = scorecard.loc["tuned", "test"]
    nodes = to_pandas(output.read("nodes"))

    assert list(search.index) == list(search.point_no) == list(range(1, 10))
    assert (
        search.mean_auc.min() > 0.6
        and search.mean_auc.max() > search.mean_auc[1] + 0.03
    )
    assert tuned.max_depth == search.mean_auc.idxmax() == nodes.depth.max()
    assert scorecard.max_depth["untuned", "test"] == 5
    assert nodes.row_count.max() == scorecard.row_count["tuned", "train"]
    predictions = to_pandas(spark.table("tree_predictions"))
    assert tuned.auc == pytest.approx(
        brute_force.auc(predictions.label, predictions.probability)
    )
    assert (
        to_pandas(output.read("confusion_by_campaign")).row_count.sum()
        == tuned.row_count
    )
    assert to_pandas(output.read("importances")).importance.is_monotonic_decreasing


def test_boosted_study_searches_full_param_grid(spark, sample_dir, tmp_path):
    scorecard = to_pandas(studies.boosted_study(spark, sample_dir, str(tmp_path)))
    scorecard = scorecard.set_index(["variant", "data_split"])
    output = OutputFolder(spark, str(tmp_path))
    search = to_pandas(output.read("search")).sort_values("point_no")
    param_cols = ["max_depth", "max_bins", "tree_count"]

    grid = [
        [depth, bins, trees]
        for depth in (2, 4, 6)
        for bins in (20, 60)
        for trees in (10, 20)
    ]
    assert search[param_cols].to_numpy().tolist() == grid
    assert list(scorecard.loc["untuned", "test"][param_cols]) == [5, 32, 20]
    assert (
        list(scorecard.loc["tuned", "test"][param_cols])
        == grid[search.mean_auc.argmax()]
    )
    predictions = to_pandas(spark.table("boosted_predictions"))
    test_auc = brute_force.auc(predictions.label, predictions.probability)
    assert scorecard.auc["tuned", "test"] == pytest.approx(test_auc)
    assert test_auc > brute_force.auc(predictions.label, predictions.duration)
    assert search.mean_auc.min() > 0.65
    assert to_pandas(output.read("importances")).importance.sum() == pytest.approx(1)


def test_interrupted_full_study_resumes_without_recomputing(
    spark, odd_dir, tmp_path, monkeypatch
):
    csv_dir = write_csv_files(odd_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    # The full boosting grid is covered above; a small grid is enough to test resuming.
    small_grid = (
        BoostedSettings(2, 20, tree_count=1),
        BoostedSettings(2, 20, tree_count=2),
    )
    monkeypatch.setattr(BoostedModel, "default_grid", small_grid)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(studies, "judge_on_both_splits", raise_interrupted)
        with pytest.raises(InterruptedError):
            studies.full_study(spark, csv_dir, str(output_dir))

    monkeypatch.setattr(Model, "fit", raise_interrupted)
    monkeypatch.setattr(studies, "cross_validate", raise_interrupted)
    scorecard_df = studies.full_study(spark, csv_dir, str(output_dir))
    scorecard = (
        to_pandas(scorecard_df)
        .set_index(["data_split", "family", "variant"])
        .sort_index()
    )
    assert len(scorecard) == 14 and scorecard.index.is_unique
    assert scorecard.row_count["test"].nunique() == 1
    assert scorecard.row_count["train"].idxmin() == ("logistic", "plain")
    assert collect_sorted_rows(
        studies.full_study(spark, csv_dir, str(output_dir))
    ) == collect_sorted_rows(scorecard_df)
    assert len(list(output_dir.rglob("model.json"))) == 7
    assert not list(output_dir.rglob("v000002"))

    with pytest.raises(ValueError, match="holds a study of"):
        studies.full_study(spark, str(tmp_path), str(output_dir))
