"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import os
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from propensity.plans import scoring
from propensity.sources.output import OutputFolder
from propensity.sources.tables import FILES_PER_BATCH_SETTING
from propensity.streaming import (
    calls,
    calls_sql,
    monitors,
    monitors_sql,
    outcomes,
    outcomes_sql,
)
from tests import odd_tables
from tests.support import (
    assert_same_table,
    largest_file_share,
    read_batches,
    collect_sorted_rows,
    run_duckdb,
    write_csv_files,
)

STREAMING_JOB_QUERIES = {
    calls.stream_distinct_calls: calls_sql.DISTINCT_CALLS,
    monitors.stream_summary: monitors_sql.SUMMARY_BY_CLASS,
    monitors.stream_daily_classes: monitors_sql.DAILY_CLASSES,
    monitors.stream_rolling_accuracy: monitors_sql.ROLLING_ACCURACY,
    outcomes.stream_outcome_match: outcomes_sql.OUTCOME_MATCH,
    outcomes.stream_latest_outcome: outcomes_sql.LATEST_OUTCOME,
}


@pytest.fixture
def halves(configure):
    """Split the edge-case tables in half and limit streams to one file per micro-batch."""
    configure(FILES_PER_BATCH_SETTING, "1")
    tables = odd_tables.build()
    return (
        {name: table[: len(table) // 2] for name, table in tables.items()},
        {name: table[len(table) // 2 :] for name, table in tables.items()},
    )


def remove_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("_progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").split(".")[0] == str(last_batch_id):
                path.unlink()


@pytest.mark.parametrize("job", STREAMING_JOB_QUERIES)
def test_stream_matches_batch_result_for_single_file(spark, sample_dir, job):
    assert_same_table(
        job(spark, sample_dir), run_duckdb(sample_dir, STREAMING_JOB_QUERIES[job])
    )


@pytest.mark.parametrize("job", STREAMING_JOB_QUERIES)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, halves, tmp_path, job
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for tables in halves:
        remove_last_commit(output_dir)
        odd_tables.write(data_dir, tables)
        result_df = job(spark, str(data_dir), str(output_dir))
        assert_same_table(result_df, run_duckdb(data_dir, STREAMING_JOB_QUERIES[job]))
    assert list(output_dir.glob("_progress/*/commits/3"))


@pytest.mark.parametrize("job", STREAMING_JOB_QUERIES)
def test_stream_returns_empty_result_without_input_files(spark, tmp_path, job):
    for name in ("bank_calls", "open_calls", "score_log", "outcome_updates"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()


def test_failed_batch_fails_job_and_is_retried_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(OutputFolder, "publish", raise_interrupted)
        with pytest.raises(StreamingQueryException):
            monitors.stream_summary(spark, odd_dir, str(tmp_path))
    summary_df = monitors.stream_summary(spark, odd_dir, str(tmp_path))
    assert_same_table(summary_df, run_duckdb(odd_dir, monitors_sql.SUMMARY_BY_CLASS))


def test_csv_files_are_ingested_exactly_once_regardless_of_age(
    spark, odd_dir, halves, tmp_path
):
    files = sorted(Path(write_csv_files(odd_dir, tmp_path / "all")).iterdir())
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    os.utime(files[1], (1_000_000, 1_000_000))
    for new_files in (files[:1], files[1:], []):
        remove_last_commit(output_dir)
        for file in new_files:
            shutil.copy2(file, input_dir)
        ingested_df = calls.stream_csv_ingest(spark, str(input_dir), str(output_dir))
    assert_same_table(ingested_df, run_duckdb(odd_dir, calls_sql.DELIVERED_CALLS))
    quarantine_df = read_batches(spark, output_dir / "quarantine")
    assert quarantine_df.count() == Counter(odd_tables.EDGE_CASE_LINES.values())["bad"]


def run_with_changing_history(spark, job, halves, tmp_path):
    """Process the open calls in two runs, appending outliers to the history between runs."""
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    history = odd_tables.build()["bank_calls"]
    outliers = [{**call, "balance": 10**6} for call in history.to_pylist()]
    for history_batch, tables in zip(
        [history, odd_tables.to_arrow_table("bank_calls", outliers)], halves
    ):
        remove_last_commit(output_dir)
        odd_tables.write(
            data_dir, {"bank_calls": history_batch, "open_calls": tables["open_calls"]}
        )
        result_df = job(spark, str(data_dir), str(output_dir))
    return result_df


def test_outlier_screen_reuses_initial_fences_and_routes_by_verdict(
    spark, odd_dir, halves, tmp_path
):
    screened_df = run_with_changing_history(
        spark, calls.stream_outlier_screen, halves, tmp_path
    )
    assert_same_table(screened_df, run_duckdb(odd_dir, calls_sql.OUTLIER_SCREEN))
    for name, verdicts in (
        ("clean_calls", {"clean"}),
        ("rejected_calls", {"invalid", "outlier"}),
    ):
        df = read_batches(spark, tmp_path / "out" / name)
        assert {row.verdict for row in df.collect()} == verdicts


def test_scoring_reuses_initial_model_and_scores_every_duplicate(
    spark, odd_dir, halves, tmp_path
):
    stream_scores = collect_sorted_rows(
        run_with_changing_history(spark, calls.stream_scoring, halves, tmp_path)
    )
    batch_scores = {
        row[0]: row
        for row in collect_sorted_rows(scoring.score_open_calls(spark, odd_dir))
    }
    input_ids = collect_sorted_rows(
        run_duckdb(odd_dir, "SELECT call_id FROM open_calls")
    )
    assert stream_scores == [
        pytest.approx(batch_scores[call_id]) for (call_id,) in input_ids
    ]


def test_outcome_match_avoids_skew_and_stays_in_jvm_with_hot_keys(
    spark, configure, monkeypatch, tmp_path
):
    call = {
        **odd_tables.build()["open_calls"].to_pylist()[0],
        "called_at": odd_tables.START,
    }
    update = {"decided_at": odd_tables.START, "y": "yes"}
    # Call 0 is the hot key: it accounts for a third of the calls and 40% of the distinct updates.
    open_calls = [{**call, "call_id": max(n, 0)} for n in range(-1500, 3000)]
    updates = [
        {**update, "update_id": n, "call_id": max(n, 0)} for n in range(-2000, 3000)
    ]
    inputs = {"open_calls": open_calls, "outcome_updates": updates + updates[:1] * 2500}
    odd_tables.write(
        tmp_path, {n: odd_tables.to_arrow_table(n, rows) for n, rows in inputs.items()}
    )
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)

    output_dir = tmp_path / "out"
    assert (
        outcomes.stream_outcome_match(spark, str(tmp_path), str(output_dir)).count()
        == 5000
    )
    for name, count in {"calls": 3000, "updates": 5000, "matches": 5000}.items():
        assert read_batches(spark, output_dir / name).count() == count
        assert largest_file_share(output_dir / name) < 0.3


def test_stream_leaves_session_config_unchanged(spark, odd_dir):
    original_conf = spark.conf.getAll
    calls.stream_distinct_calls(spark, odd_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
