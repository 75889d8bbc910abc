"""Jobs that profile the call history: shape, nulls, duplicates, distributions and ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensity import campaign
from propensity.campaign import SPEC, read_table, valid_calls
from propensity.operators import associations, metrics, profile, ranking
from propensity.operators.reshape import union_tagged
from propensity.plans.cleaning import remove_outliers
from propensity.sources.tables import register_temp_view, run_sql

__all__ = [
    "adhoc_sql",
    "approx_distinct_counts",
    "category_distribution",
    "column_associations",
    "distinct_rows",
    "duplicate_count",
    "extreme_calls",
    "null_counts",
    "numeric_histogram",
    "preview",
    "summary_stats",
    "table_shape",
    "valid_rows_sql",
]

VALID_VIEW = "data"
TEXT_COLUMNS = ("marital", "education", "in_default", "housing", "contact")
CAMPAIGN_COLUMNS = (*TEXT_COLUMNS, *SPEC.numeric, SPEC.outcome)
BIN_WIDTHS = {"balance": 250, "duration": 30, "campaign": 1}
EXTREME_LIST_SIZE = 20

# Pre-aggregate predictions and deduplicate calls so that duplicates cannot cause join fan-out.
ACCURACY_BY_HOUSING = """
    SELECT p.model_name, d.housing,
           sum(p.scores) AS row_count,
           sum(p.right_scores) / sum(p.scores) AS accuracy
    FROM (SELECT model_name, call_id, count(*) AS scores,
                 count_if(prediction = label) AS right_scores
          FROM predictions
          WHERE data_split = 'test'
          GROUP BY model_name, call_id) AS p
    JOIN (SELECT DISTINCT call_id, housing FROM data) AS d ON d.call_id = p.call_id
    GROUP BY p.model_name, d.housing
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the call history."""
    return profile.shape(read_table(spark, data_dir, "bank_calls"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the call history by call id, without truncating values."""
    return profile.preview(read_table(spark, data_dir, "bank_calls"), order=[SPEC.key])


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history's campaign columns before and after invalid calls are dropped."""
    return summarize_by_stage(
        read_table(spark, data_dir, "bank_calls").select(*CAMPAIGN_COLUMNS)
    )


def valid_rows_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop calls with a negative or null balance and register the rest as temp view ``data``."""
    return register_temp_view(valid_calls(spark, data_dir), VALID_VIEW)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = ACCURACY_BY_HOUSING
) -> DataFrame:
    """Run ad hoc SQL over the valid calls (``data``) and logged scores (``predictions``).

    The default statement computes each model's test accuracy by housing loan status.
    """
    scores = campaign.usable_scores(read_table(spark, data_dir, "score_log"))
    tables = {
        VALID_VIEW: valid_calls(spark, data_dir),
        "predictions": scores.withColumn("prediction", metrics.prediction()),
    }
    return run_sql(spark, statement, **tables)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the valid calls."""
    return profile.null_counts(valid_calls(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates among the valid calls, on all columns and on campaign columns only."""
    valid = valid_calls(spark, data_dir)
    # Rows with the same id are exact duplicates, so compare ids and skip the long note column.
    counts = {
        "all_columns": profile.duplicate_count(valid, [SPEC.key]),
        "campaign_columns": profile.duplicate_count(valid, CAMPAIGN_COLUMNS),
    }
    return union_tagged("compared_on", counts)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid calls with exact duplicates removed."""
    return valid_calls(spark, data_dir).distinct()


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each categorical column of the valid calls, by outcome."""
    return profile.category_distribution(
        valid_calls(spark, data_dir), TEXT_COLUMNS, SPEC.outcome
    )


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of balance, duration and contact attempts, by outcome."""
    return profile.compute_histogram(
        valid_calls(spark, data_dir), BIN_WIDTHS, SPEC.outcome
    )


def column_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations among the features and outcome of the cleaned calls."""
    labelled = remove_outliers(spark, data_dir).filter(SPEC.has_label())
    return associations.pairwise_associations(
        labelled, [*SPEC.categorical, SPEC.outcome], SPEC.numeric
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to identify candidates for categorical encoding."""
    return profile.estimate_distinct_counts(read_table(spark, data_dir, "bank_calls"))


def extreme_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty highest and twenty lowest calls by each numeric feature, for inspection."""
    calls = read_table(spark, data_dir, "bank_calls")
    return ranking.find_extremes(calls, SPEC.key, SPEC.numeric, EXTREME_LIST_SIZE)


def summarize_by_stage(calls: DataFrame) -> DataFrame:
    """Compute column summary statistics for all calls (``loaded``) and the ``valid`` subset."""
    stages = {"loaded": lit(True), "valid": campaign.is_valid()}
    return profile.summarize_subsets(calls, "stage", stages).drop("null_count")
