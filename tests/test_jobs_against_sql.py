"""Compare every job that has a SQL equivalent against DuckDB, on sample and edge-case data."""

import pytest

from propensity.plans import (
    cleaning,
    cleaning_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    outcomes,
    outcomes_sql,
    profiling,
    profiling_sql,
    score_log,
    score_log_sql,
    training_data,
    training_data_sql,
)
from tests.support import assert_same_table, run_duckdb, write_csv_files

TABLE_JOBS = {
    exports.csv_file_audit: exports_sql.CSV_FILE_AUDIT,
    exports.csv_inferred_schema: exports_sql.CSV_INFERRED_SCHEMA,
    profiling.table_shape: profiling_sql.TABLE_SHAPE,
    profiling.preview: profiling_sql.PREVIEW,
    profiling.summary_stats: profiling_sql.SUMMARY_STATS,
    profiling.valid_rows_sql: profiling_sql.VALID_ROWS,
    profiling.adhoc_sql: profiling_sql.ACCURACY_BY_HOUSING,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.duplicate_count: profiling_sql.DUPLICATE_COUNT,
    profiling.distinct_rows: profiling_sql.DISTINCT_ROWS,
    profiling.category_distribution: profiling_sql.CATEGORY_DISTRIBUTION,
    profiling.numeric_histogram: profiling_sql.NUMERIC_HISTOGRAM,
    profiling.extreme_calls: profiling_sql.EXTREME_CALLS,
    cleaning.iqr_fences: cleaning_sql.IQR_FENCES,
    cleaning.branch_fences: cleaning_sql.BRANCH_FENCES,
    cleaning.monthly_fences: cleaning_sql.MONTHLY_FENCES,
    cleaning.outlier_flags: cleaning_sql.OUTLIER_FLAGS,
    cleaning.remove_outliers: cleaning_sql.REMOVE_OUTLIERS,
    cleaning.row_loss: cleaning_sql.ROW_LOSS,
    cleaning.clean_summary: cleaning_sql.CLEAN_SUMMARY,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    training_data.class_distribution: training_data_sql.CLASS_DISTRIBUTION,
    training_data.class_rows: training_data_sql.CLASS_ROWS,
    training_data.oversample: training_data_sql.OVERSAMPLE,
    training_data.train_test_split: training_data_sql.TRAIN_TEST_SPLIT,
    training_data.split_sizes: training_data_sql.SPLIT_SIZES,
    training_data.prepare_training_data: training_data_sql.PREPARE_TRAINING_DATA,
    training_data.kfold_assign: training_data_sql.KFOLD_ASSIGN,
    features.category_index: features_sql.CATEGORY_INDEX,
    features.string_index: features_sql.STRING_INDEX,
    features.feature_slots: features_sql.FEATURE_SLOTS,
    features.encode_features: features_sql.ENCODE_FEATURES,
    features.unseen_categories: features_sql.UNSEEN_CATEGORIES,
    features.feature_shift: features_sql.FEATURE_SHIFT,
    outcomes.merge_outcomes: outcomes_sql.MERGE_OUTCOMES,
    score_log.roc_auc: score_log_sql.ROC_AUC,
    score_log.accuracy: score_log_sql.ACCURACY,
    score_log.roc_curve: score_log_sql.ROC_CURVE,
    score_log.scorecard: score_log_sql.SCORECARD,
    score_log.confusion_by_contact: score_log_sql.CONFUSION_BY_CONTACT,
    score_log.confusion_by_campaign: score_log_sql.CONFUSION_BY_CAMPAIGN,
    score_log.branch_scorecard: score_log_sql.BRANCH_SCORECARD,
    score_log.best_threshold: score_log_sql.BEST_THRESHOLD,
    score_log.gains_by_decile: score_log_sql.GAINS_BY_DECILE,
    score_log.score_calibration: score_log_sql.SCORE_CALIBRATION,
    score_log.score_quartiles: score_log_sql.SCORE_QUARTILES,
    score_log.paired_model_comparison: score_log_sql.PAIRED_MODEL_COMPARISON,
}
CSV_JOBS = {
    exports.csv_ingest: exports_sql.CSV_INGEST,
    exports.profile_export: exports_sql.PROFILE_EXPORT,
    exports.clean_export: exports_sql.CLEAN_EXPORT,
}
# Expected row counts for reports that still return rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    profiling.table_shape: 1,
    profiling.summary_stats: 18,
    profiling.null_counts: 15,
    profiling.duplicate_count: 2,
    cleaning.iqr_fences: 3,
    cleaning.row_loss: 1,
    cleaning.clean_summary: 3,
    features.feature_slots: 3,
    features.feature_shift: 7,
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_table_job_matches_duckdb(spark, data_dir, job):
    assert_same_table(job(spark, data_dir), run_duckdb(data_dir, TABLE_JOBS[job]))


@pytest.mark.parametrize("job", CSV_JOBS)
def test_csv_job_matches_duckdb(spark, data_dir, job, tmp_path):
    csv_dir = write_csv_files(data_dir, tmp_path)
    assert_same_table(job(spark, csv_dir), run_duckdb(data_dir, CSV_JOBS[job]))


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_job_handles_empty_tables(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
