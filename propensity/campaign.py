"""Schemas, columns and validation rules for the telemarketing campaign used by the built-in jobs.

A bank calls its customers to offer a savings product and records in ``y`` whether they accept.
Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.models.dataset import Dataset
from propensity.operators.outliers import Fences
from propensity.sources.tables import stream_parquet
from propensity.spec import FeatureSpec

# The model's seven features, in feature vector order, and its target column.
SPEC = FeatureSpec(
    key="call_id",
    categorical=("marital", "education", "housing", "contact"),
    numeric=("balance", "duration", "campaign"),
    outcome="y",
)

# Call attributes, in table column order. No model uses in_default.
CALL_FIELDS = (
    "marital string, education string, in_default string, housing string, balance int, "
    "contact string, duration int, campaign int"
)
INPUT_COLUMNS = (
    "marital",
    "education",
    "housing",
    "balance",
    "contact",
    "duration",
    "campaign",
)
MODELLING_COLUMNS = ("call_id", *INPUT_COLUMNS, "y")

CALL_IDENTITY = (
    "call_id bigint, customer_id bigint, branch_id bigint, called_at timestamp_ntz, "
    "loaded_at timestamp_ntz"
)
TABLE_SCHEMAS = {
    "bank_calls": f"{CALL_IDENTITY}, {CALL_FIELDS}, y string, agent_note string",
    "open_calls": f"{CALL_IDENTITY}, {CALL_FIELDS}, agent_note string",
    "export_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "score_log": (
        "score_id bigint, call_id bigint, model_name string, data_split string, "
        "scored_at timestamp_ntz, contact string, campaign int, y string, score double"
    ),
    "outcome_updates": (
        "update_id bigint, call_id bigint, decided_at timestamp_ntz, loaded_at timestamp_ntz, "
        "y string"
    ),
    "branches": "branch_id bigint, branch_name string, area string",
}

# Layout of the CSV exports from external call centres.
EXPORT_HEADER = (
    "call_id,marital,education,default,housing,balance,contact,duration,campaign,y"
)
EXPORT_SCHEMA = f"call_id bigint, {CALL_FIELDS}, y string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def is_valid() -> Column:
    """A call is valid if its balance is non-null and non-negative."""
    return col("balance") >= 0


def valid_calls(
    spark: SparkSession, data_dir: str, table: str = "bank_calls"
) -> DataFrame:
    """Read the valid rows of a calls table, without deduplicating redelivered records."""
    return read_table(spark, data_dir, table).filter(is_valid())


def fit_outlier_fences(valid_df: DataFrame) -> Fences:
    return Fences.learn(valid_df, SPEC.numeric)


def clean_calls(valid_df: DataFrame, fences: Fences | None = None) -> DataFrame:
    """Drop outliers and select the modelling columns, fitting fences on the input by default."""
    return (
        (fences or fit_outlier_fences(valid_df))
        .keep(valid_df)
        .select(*MODELLING_COLUMNS)
    )


def history_dataset(spark: SparkSession, data_dir: str, **options: Any) -> Dataset:
    """Load, clean and split the labelled call history. See ``Dataset.from_split`` for options."""
    return history_dataset_with_fences(spark, data_dir, **options)[1]


def history_dataset_with_fences(
    spark: SparkSession, data_dir: str, **options: Any
) -> tuple[Fences, Dataset]:
    """Like ``history_dataset``, but also return the fitted outlier fences for scoring new calls."""
    valid_df = valid_calls(spark, data_dir)
    fences = fit_outlier_fences(valid_df)
    return fences, Dataset.prepare(clean_calls(valid_df, fences), SPEC, **options)


def usable_scores(score_log_df: DataFrame) -> DataFrame:
    """Return labelled log entries with a score in [0, 1], with ``probability`` and ``label``."""
    usable_df = score_log_df.filter(SPEC.has_label() & col("score").between(0, 1))
    return usable_df.withColumnRenamed("score", "probability").withColumn(
        "label", SPEC.label()
    )
