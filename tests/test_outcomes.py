from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from propensity.operators.joins import KeyFilter
from propensity.plans import outcomes
from propensity.plans.outcomes_sql import MERGE_OUTCOMES, UNUSABLE_UPDATES
from propensity.sources.output import OutputFolder
from propensity.sources.storage import StoragePath
from propensity.sources.tables import create_dataframe
from propensity.sources.upserts import LAYERS_FILE, UpsertTable
from tests import odd_tables
from tests.support import (
    assert_same_table,
    largest_file_share,
    collect_sorted_rows,
    count_input_records,
    run_duckdb,
)


def test_merge_is_idempotent_and_quarantines_unusable_updates(spark, odd_dir, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    first_result = collect_sorted_rows(
        outcomes.merge_outcomes(spark, odd_dir, output.path)
    )
    merged_df = outcomes.merge_outcomes(spark, odd_dir, output.path)

    assert collect_sorted_rows(merged_df) == first_result
    assert spark.read.parquet(output.location("history")).isEmpty()
    assert_same_table(merged_df, run_duckdb(odd_dir, MERGE_OUTCOMES))
    assert_same_table(output.read("set_aside"), run_duckdb(odd_dir, UNUSABLE_UPDATES))
    assert (
        len(Counter(row[0] for row in collect_sorted_rows(output.read("set_aside"))))
        == 2
    )


def test_late_arriving_update_does_not_overwrite_newer_outcome(
    spark, odd_dir, tmp_path
):
    tables = odd_tables.build()
    updates = tables["outcome_updates"]
    for batch_id, batch in enumerate([updates[:500], updates[500:]]):
        batch_dir = tmp_path / f"delivery-{batch_id}"
        odd_tables.write(batch_dir, {**tables, "outcome_updates": batch})
        merged_df = outcomes.merge_outcomes(
            spark, str(batch_dir), str(tmp_path / "out")
        )
    assert_same_table(merged_df, run_duckdb(odd_dir, MERGE_OUTCOMES))


def test_single_update_appends_one_row_to_stored_history(spark, odd_dir, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "out"))
    tables = odd_tables.build()
    outcomes.merge_outcomes(spark, odd_dir, output.path)
    existing_files = set((tmp_path / "out" / "history").rglob("*.parquet"))
    later_timestamp = odd_tables.START.replace(year=2030)
    update = {"update_id": 1, "call_id": 7, "decided_at": later_timestamp, "y": "yes"}
    tables["outcome_updates"] = odd_tables.to_arrow_table("outcome_updates", [update])
    odd_tables.write(tmp_path, tables)

    merged_df = outcomes.merge_outcomes(spark, str(tmp_path), output.path)
    new_files = set((tmp_path / "out" / "history").rglob("*.parquet")) - existing_files
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, new_files)).select("call_id", "y")
    ) == [(7, "yes")]
    assert collect_sorted_rows(
        merged_df.filter("call_id = 7").select("y", "change_kind")
    ) == [("yes", "updated")]


def test_initial_merge_result_scans_stored_history_once(spark, sample_dir, tmp_path):
    merged_df = outcomes.merge_outcomes(spark, sample_dir, str(tmp_path))
    stored_count = spark.read.parquet(str(tmp_path / "history" / "v000001")).count()
    assert (
        stored_count < count_input_records(spark, merged_df.toArrow) < 2 * stored_count
    )


@pytest.mark.parametrize("filter_words", [1, 16])
def test_key_filter_false_positives_are_left_unchanged(
    spark, odd_dir, monkeypatch, filter_words
):
    monkeypatch.setattr("propensity.operators.joins.FILTER_WORDS", filter_words)
    merged_df = outcomes.merge_outcomes(spark, odd_dir)
    assert any("/v000001/" in file for file in merged_df.inputFiles())
    assert_same_table(merged_df, run_duckdb(odd_dir, MERGE_OUTCOMES))


@pytest.mark.parametrize("name", ["bank_calls", "open_calls", "outcome_updates"])
def test_merge_handles_empty_input_table(spark, tmp_path, name):
    output = OutputFolder(spark, str(tmp_path / "out"))
    tables = odd_tables.build()
    odd_tables.write(tmp_path, {**tables, name: tables[name][:0]})
    merged_df = outcomes.merge_outcomes(spark, str(tmp_path), output.path)
    assert_same_table(merged_df, run_duckdb(tmp_path, MERGE_OUTCOMES))
    assert_same_table(output.read("set_aside"), run_duckdb(tmp_path, UNUSABLE_UPDATES))


@pytest.fixture
def table(spark, tmp_path):
    initial_df = spark.range(20_000).withColumn("version", lit(5))
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)), "rows", initial_df.schema, "id", ["version"]
    )
    table.merge(initial_df)
    return table


def test_upsert_shuffles_only_changed_keys(spark, table):
    changes_df = create_dataframe(
        spark, [(1, 6), (2, None), (19_999, 7), (-3, 1)], "id long, version int"
    )
    key_filter = KeyFilter.of(changes_df, "id")
    assert collect_sorted_rows(key_filter.may_match(table.read())) == [
        (1, 5),
        (2, 5),
        (19_999, 5),
    ]
    assert key_filter.cannot_match(table.read()).count() == 19_997
    table.merge(changes_df)
    assert collect_sorted_rows(table.read().filter("version <> 5")) == [
        (-3, 1),
        (1, 6),
        (19_999, 7),
    ]
    assert table.read().count() == 20_001


def test_layer_row_count_is_recorded_without_rescanning(spark, table):
    changes_df = spark.range(4000).select(
        (col("id") % 3000).alias("id"), lit(6).alias("version")
    )
    assert count_input_records(spark, lambda: table.merge(changes_df)) < 4000 + 3000
    table.merge(changes_df.limit(0))
    layers = StoragePath(
        spark, f"{table.output.location('rows')}/{LAYERS_FILE}"
    ).read_json()
    assert list(layers.values()) == [20_000, 3000, 0]


def test_upsert_is_correct_with_saturated_key_filter(spark, table, monkeypatch):
    monkeypatch.setattr("propensity.operators.joins.FILTER_WORDS", 1)
    table.merge(spark.range(0, 20_000, 500).withColumn("version", lit(6)))
    assert Counter(version for _, version in collect_sorted_rows(table.read())) == {
        5: 19_960,
        6: 40,
    }


def test_contiguous_keys_are_written_by_multiple_tasks(
    spark, table, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table.merge(
        create_dataframe(
            spark, [(key, 6) for key in range(4000)], "id long, version int"
        )
    )
    assert largest_file_share(tmp_path / "rows" / "v000002") < 0.2


def test_large_deltas_are_compacted_into_full_snapshot(spark, table):
    for start in (0, 6000):
        table.merge(spark.range(start, start + 6000).withColumn("version", lit(6)))
    latest_path = table.output.location("rows")
    assert all(latest_path in file for file in table.read().inputFiles())
    assert Counter(version for _, version in collect_sorted_rows(table.read())) == {
        5: 8000,
        6: 12_000,
    }


def test_interrupted_merge_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_interrupted(_):
        raise InterruptedError

    changes_df = spark.range(10).withColumn("version", lit(6))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "create_empty", raise_interrupted)
        table.merge(changes_df)
    assert table.read().filter("version = 6").isEmpty()
    table.merge(changes_df)
    assert table.read().filter("version = 6").count() == 10
