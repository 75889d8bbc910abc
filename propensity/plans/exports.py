"""Jobs that ingest, validate, profile and clean CSV exports from external call centres."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from propensity import campaign
from propensity.campaign import EXPORT_SCHEMA, SPEC
from propensity.operators import csv_lines, profile
from propensity.operators.outliers import Fences, compute_fences
from propensity.plans.cleaning import summarize_numeric_inputs
from propensity.plans.profiling import VALID_VIEW, summarize_by_stage
from propensity.sources.csv_files import (
    FileNamingStrategy,
    default_file_naming,
    read_lines,
)
from propensity.sources.output import OutputFolder
from propensity.sources.storage import StoragePath
from propensity.sources.tables import register_temp_view, create_dataframe

__all__ = [
    "clean_export",
    "csv_file_audit",
    "csv_folder_intake",
    "csv_inferred_rows",
    "csv_inferred_schema",
    "csv_ingest",
    "profile_export",
]

INTAKE_REPORT_SCHEMA = (
    "column_no int, column_name string, type_name string, null_count bigint, min_number double, "
    "max_number double, min_text string, max_text string, loaded_rows bigint, "
    "rejected_lines bigint, skipped_lines bigint"
)


def csv_ingest(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    naming: FileNamingStrategy = default_file_naming,
) -> DataFrame:
    """Load a folder of CSV exports into a typed table, quarantining malformed lines.

    Writes every line to ``lines``, partitioned into ``verdict=good`` (parsed calls),
    ``verdict=bad`` (quarantined lines) and ``verdict=skipped`` (header and blank lines). The files
    are read once, and all partitions are committed atomically.
    """
    return select_parsed_calls(
        load_exports(csv_dir, OutputFolder(spark, output_dir), naming)
    )


def profile_export(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    naming: FileNamingStrategy = default_file_naming,
) -> DataFrame:
    """Summarise a folder of CSV exports before and after negative balances are dropped.

    Writes ``lines``, ``schema``, ``shape``, ``preview`` and ``summary``, and registers the valid
    rows as the temp view ``data``.
    """
    output = OutputFolder(spark, output_dir)
    lines = load_exports(csv_dir, output, naming)
    register_temp_view(
        select_parsed_calls(lines).filter(campaign.is_valid()), VALID_VIEW
    )
    return output.publish_all(build_profile_reports(lines))["summary"]


def clean_export(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    naming: FileNamingStrategy = default_file_naming,
) -> DataFrame:
    """Build a modelling table from a folder of CSV exports, dropping invalid rows and outliers.

    Writes ``lines``, ``clean_calls`` and the audit tables ``fences``, ``null_counts``,
    ``duplicates``, ``clean_summary`` and ``row_loss``. Duplicate rows are counted but not removed.
    """
    output = OutputFolder(spark, output_dir)
    valid = select_parsed_calls(load_exports(csv_dir, output, naming)).filter(
        campaign.is_valid()
    )
    fences_df = output.publish("fences", compute_fences(valid, SPEC.numeric))
    return output.publish_all(build_cleaning_results(valid, fences_df))["clean_calls"]


def csv_file_audit(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Count skipped, bad and good lines per export file, to identify files that need resending.

    The folder contains either the CSV files or their lines as the table ``export_lines``.
    """
    return csv_lines.audit_files(
        validate_export_lines(_read_folder_lines(spark, csv_dir))
    )


def csv_inferred_schema(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Infer column names and types from raw CSV lines.

    The folder contains either the CSV files or their lines as the table ``export_lines``.
    """
    return csv_lines.infer_schema(_read_folder_lines(spark, csv_dir))


def csv_inferred_rows(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    naming: FileNamingStrategy = default_file_naming,
) -> DataFrame:
    """Read CSV files without a declared schema, using header names and inferred types.

    The folder contains either the CSV files or their lines as the table ``export_lines``. Writes
    parsed records to ``rows``, malformed lines to ``rejects``, and per-file ``line_counts``.
    """
    inferred = csv_lines.infer_table(_read_folder_lines(spark, csv_dir, naming))
    if inferred is None:
        raise ValueError(f"No CSV header was found in {csv_dir}")
    return _publish_inferred(inferred, OutputFolder(spark, output_dir))["rows"]


def csv_folder_intake(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    naming: FileNamingStrategy = default_file_naming,
) -> DataFrame:
    """Load CSV files with an inferred schema, and report column statistics and total line counts.

    The header is the first line of the first file by name; without one the report is empty. Writes
    the same tables as ``csv_inferred_rows``. Every line counts as loaded, rejected or skipped.
    """
    inferred = csv_lines.infer_table(read_lines(spark, csv_dir, naming))
    if inferred is None:
        return create_dataframe(spark, [], INTAKE_REPORT_SCHEMA)
    published = _publish_inferred(inferred, OutputFolder(spark, output_dir))
    all_files = published["line_counts"].groupBy()
    totals = all_files.sum("good_lines", "bad_lines", "skipped_lines").first()
    ranges = {
        name: stats
        for name, *stats in profile.compute_value_ranges(published["rows"]).collect()
    }
    columns = zip(inferred.columns, published["rows"].columns)
    report = [
        (*column_info[:3], *ranges[name], *totals) for column_info, name in columns
    ]
    return create_dataframe(spark, report, INTAKE_REPORT_SCHEMA)


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines against the export schema, nulling ``line_text`` for good lines."""
    validated = csv_lines.validate_files(lines, EXPORT_SCHEMA, required=[SPEC.key])
    return validated.withColumn(
        "line_text", when(col("verdict") != "good", col("line_text"))
    )


def load_exports(
    csv_dir: str, output: OutputFolder, naming: FileNamingStrategy = default_file_naming
) -> DataFrame:
    """Publish and return the table ``lines``, partitioned by ``verdict``."""
    if output.is_finished("lines"):
        return output.read("lines")
    validated = validate_export_lines(read_lines(output.spark, csv_dir, naming))
    return output.publish("lines", validated, partition_by=["verdict"])


def select_parsed_calls(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` followed by the typed call columns from successfully parsed lines."""
    export_columns = StructType.fromDDL(EXPORT_SCHEMA).names
    return lines.filter(col("verdict") == "good").select(
        *extra_columns, *export_columns
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Return the file name, line number and raw text of each line that failed validation."""
    return lines.filter(col("verdict") == "bad").select(
        "file_name", "line_no", "line_text"
    )


def build_profile_reports(lines: DataFrame) -> Mapping[str, DataFrame]:
    """Build profiling reports for the calls in validated lines, keyed by report name."""
    calls = select_parsed_calls(lines)
    return {
        "schema": profile.describe_schema(calls),
        "shape": profile.shape(calls),
        "preview": profile.preview(
            select_parsed_calls(lines, "line_id"), order=["line_id"]
        ).drop("line_id"),
        "summary": summarize_by_stage(calls.drop(SPEC.key)),
    }


def build_cleaning_results(
    valid: DataFrame, fences_df: DataFrame
) -> Mapping[str, DataFrame]:
    """Build the cleaned table and its audit tables, keyed by table name."""
    fences = Fences.from_rows(fences_df.collect(), SPEC.numeric)
    clean = campaign.clean_calls(valid, fences)
    return {
        "clean_calls": clean,
        "null_counts": profile.null_counts(valid),
        "duplicates": profile.duplicate_count(valid),
        "clean_summary": summarize_numeric_inputs(clean),
        "row_loss": fences.loss(valid),
    }


def _read_folder_lines(
    spark: SparkSession, folder: str, naming: FileNamingStrategy = default_file_naming
) -> DataFrame:
    if StoragePath(spark, f"{folder}/export_lines.parquet").exists():
        return campaign.read_table(spark, folder, "export_lines")
    return read_lines(spark, folder, naming)


def _publish_inferred(
    inferred: csv_lines.InferredTable, output: OutputFolder
) -> dict[str, DataFrame]:
    return output.publish_all(
        {
            "rows": inferred.records,
            "rejects": quarantine(inferred.lines),
            "line_counts": csv_lines.audit_files(inferred.lines),
        }
    )
