"""Outlier jobs for balance, duration and attempts: IQR fences, removal and resulting row loss."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from propensity.campaign import (
    SPEC,
    clean_calls,
    is_valid,
    fit_outlier_fences,
    read_table,
    valid_calls,
)
from propensity.operators import outliers, profile
from propensity.sources.tables import create_dataframe

__all__ = [
    "approx_fences",
    "branch_fences",
    "clean_summary",
    "cleaning_funnel",
    "iqr_fences",
    "iterated_outlier_trim",
    "monthly_fences",
    "outlier_flags",
    "remove_outliers",
    "row_loss",
]

FLAG_COLUMNS = tuple(f"{name}_out" for name in SPEC.numeric)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and outlier fences for the numeric inputs of valid calls."""
    return outliers.compute_fences(valid_calls(spark, data_dir), SPEC.numeric)


def approx_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cheaper, approximate quartiles and fences with bounded rank error."""
    return outliers.compute_approx_fences(valid_calls(spark, data_dir), SPEC.numeric)


def branch_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, fences and outlier counts separately for each branch."""
    return outliers.count_outliers_by_group(
        valid_calls(spark, data_dir), SPEC.numeric, ["branch_id"]
    )


def monthly_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fences over the cumulative history up to and including each load month."""
    valid_df = valid_calls(spark, data_dir)
    fences_df = outliers.compute_cumulative_monthly_fences(
        valid_df, SPEC.numeric, "loaded_at"
    )
    return fences_df.withColumnRenamed("month", "load_month")


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlying or missing numeric values in each valid call and count its flags."""
    valid_df = valid_calls(spark, data_dir)
    return fit_outlier_fences(valid_df).flag(valid_df.select(SPEC.key, *SPEC.numeric))


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and modelling columns of the valid calls that have no outliers."""
    return clean_calls(valid_calls(spark, data_dir))


def row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of valid calls dropped by outlier removal."""
    valid_df = valid_calls(spark, data_dir)
    return fit_outlier_fences(valid_df).loss(valid_df)


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric inputs after outlier removal."""
    return summarize_numeric_inputs(remove_outliers(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per cleaning stage and outlier flag, by area and outcome.

    Calls are pre-aggregated per branch, so only the counts are joined to the branches table.
    """
    calls = read_table(spark, data_dir, "bank_calls")
    is_valid_call = is_valid()
    stage_conditions = {
        "loaded_rows": lit(True),
        "valid_rows": is_valid_call,
        **{flag: is_valid_call & (col(flag) == 1) for flag in FLAG_COLUMNS},
        "clean_rows": is_valid_call & (col("outliers") == 0),
    }
    outcome = (
        when(SPEC.has_label(), col(SPEC.outcome)).otherwise("other").alias("outcome")
    )
    per_branch_df = (
        fit_outlier_fences(calls.filter(is_valid_call))
        .flag(calls)
        .groupBy("branch_id", outcome)
        .agg(
            *[
                count_if(condition).alias(stage)
                for stage, condition in stage_conditions.items()
            ]
        )
    )
    return (
        per_branch_df.join(read_table(spark, data_dir, "branches"), "branch_id", "left")
        .groupBy("area", "outcome")
        .agg(*[F.sum(stage).alias(stage) for stage in stage_conditions])
    )


def iterated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the fences and remove outliers until convergence, returning one row per iteration."""
    iterations = outliers.trim_until_stable(valid_calls(spark, data_dir), SPEC.numeric)
    rows = [
        (
            round_no,
            result.rows_in,
            result.rows_kept,
            *chain(*result.fences.bounds.values()),
        )
        for round_no, result in enumerate(iterations, start=1)
    ]
    fence_schema = ", ".join(
        f"{name}_lower double, {name}_upper double" for name in SPEC.numeric
    )
    return create_dataframe(
        spark, rows, f"round_no int, rows_in bigint, rows_kept bigint, {fence_schema}"
    )


def summarize_numeric_inputs(calls: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each numeric input."""
    return profile.summarize(calls, SPEC.numeric).drop("row_count", "null_count")
