"""Streaming jobs for call ingestion, deduplication, outlier screening and scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from propensity.campaign import EXPORT_SCHEMA, SPEC, is_valid, stream_table
from propensity.operators.outliers import Fences
from propensity.plans import exports
from propensity.plans.cleaning import FLAG_COLUMNS, iqr_fences
from propensity.plans.scoring import SCORE_COLUMNS, load_or_train_scorer
from propensity.sources.csv_files import (
    FileNamingStrategy,
    number_lines,
    default_file_naming,
    stream_lines,
    with_positions,
)
from propensity.sources.output import OutputFolder
from propensity.streaming import sinks
from propensity.streaming.sinks import BatchTable

__all__ = [
    "stream_csv_ingest",
    "stream_distinct_calls",
    "stream_outlier_screen",
    "stream_scoring",
]

QUARANTINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def stream_csv_ingest(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    naming: FileNamingStrategy = default_file_naming,
) -> DataFrame:
    """Ingest valid rows from new CSV exports exactly once and quarantine invalid lines.

    Writes ``calls`` and ``quarantine``. Files must be placed in ``csv_dir`` atomically.
    """
    output = OutputFolder(spark, output_dir)
    calls = BatchTable(
        output, "calls", StructType.fromDDL(f"file_name string, {EXPORT_SCHEMA}")
    )
    quarantine = BatchTable(output, "quarantine", StructType.fromDDL(QUARANTINE_SCHEMA))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        # Validate lines on read. Headers are dropped later, once line numbers are assigned.
        unnumbered = with_positions(batch).withColumn("line_no", lit(None).cast("long"))
        with sinks.held(exports.validate_export_lines(unnumbered)) as validated:
            lines = number_lines(validated, naming).filter(col("line_no") > 1)
            calls.append(exports.select_parsed_calls(lines, "file_name"), batch_id)
            quarantine.append(exports.quarantine(lines), batch_id)

    sinks.run_foreach_batch(output, "calls", stream_lines(spark, csv_dir), ingest_batch)
    return calls.read()


def stream_distinct_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming open calls by key and append them to ``calls``."""
    output = OutputFolder(spark, output_dir)
    call_stream = stream_table(spark, data_dir, "open_calls")
    calls = BatchTable(output, "calls", call_stream.schema)
    sinks.run_foreach_batch(
        output, "calls", call_stream, partial(calls.append_new, key=SPEC.key)
    )
    return calls.read()


def stream_outlier_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check incoming open calls against historical IQR fences and route them by ``verdict``.

    Full rows are written to ``clean_calls`` or ``rejected_calls``. The ``fences`` are computed on
    the first run and reused on later runs.
    """
    output = OutputFolder(spark, output_dir, resume=True)
    fences_df = output.publish("fences", iqr_fences(spark, data_dir))
    fences = Fences.from_rows(fences_df.collect(), SPEC.numeric)
    verdict = (
        when(~is_valid().eqNullSafe(True), "invalid")
        .when(col("outliers") > 0, "outlier")
        .otherwise("clean")
    )
    calls = stream_table(spark, data_dir, "open_calls")
    screened = fences.flag(calls).withColumn("verdict", verdict)
    clean_calls = BatchTable(output, "clean_calls", screened.schema)
    rejected_calls = BatchTable(output, "rejected_calls", screened.schema)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with sinks.held(batch):
            clean_calls.append(batch.filter(col("verdict") == "clean"), batch_id)
            rejected_calls.append(batch.filter(col("verdict") != "clean"), batch_id)

    sinks.run_foreach_batch(output, "screened", screened, route_batch)
    return (
        clean_calls.read()
        .unionByName(rejected_calls.read())
        .select(SPEC.key, *FLAG_COLUMNS, "verdict")
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming open call's score, or the reason it was not scored, to ``scores``.

    The ``scorer`` is trained on historical data on the first run, and loaded on every run.
    """
    output = OutputFolder(spark, output_dir)
    calls = stream_table(spark, data_dir, "open_calls")
    scores = (
        load_or_train_scorer(data_dir, output)
        .assess(calls, is_valid())
        .select(*SCORE_COLUMNS)
    )
    return sinks.append(output, "scores", scores)
