import math
from itertools import product

import pytest
from pyspark.sql.functions import col, collate

from propensity.operators import profile
from propensity.operators.drift import compute_distribution_shift
from propensity.plans import profiling
from propensity.sources.tables import create_dataframe
from tests.support import collect_sorted_rows, run_duckdb


def test_only_nulls_count_as_missing_and_nulls_compare_equal(spark):
    rows = [(1.0, "a"), (1.0, "a"), (None, None), (None, None), (math.nan, "unknown")]
    df = create_dataframe(spark, rows, "`emp.rate` double, weight string")
    assert collect_sorted_rows(profile.null_counts(df)) == [
        ("emp.rate", 5, 2),
        ("weight", 5, 2),
    ]
    assert collect_sorted_rows(profile.duplicate_count(df)) == [(5, 3, 2)]


def test_duplicate_count_distinguishes_edge_case_strings(spark):
    # Synthetic values: delimiters, escapes, composed and decomposed Unicode, and invalid UTF-8.
    strings = [
        "",
        " ",
        "a",
        "A",
        "a ",
        ",",
        "a,",
        ",a",
        "\\",
        "\\,",
        ",\\",
        "\\N",
        "\xe9",
        "é",
    ]
    values = [None, b"\xe9", b"\xe8", b"\xe9,", *map(str.encode, strings)]
    rows = list(product(values, values, [None, 0, -(2**31)]))
    df = create_dataframe(spark, rows + rows[:100], "a binary, b binary, n int")
    string_df = df.withColumns({name: col(name).cast("string") for name in "ab"})
    assert collect_sorted_rows(profile.duplicate_count(string_df)) == [
        (len(rows) + 100, len(rows), 100)
    ]
    assert collect_sorted_rows(profile.duplicate_count(string_df.filter("n > 0"))) == [
        (0, 0, 0)
    ]


def test_duplicate_count_matches_distinct_for_doubles_and_collated_strings(spark):
    rows = [
        ("a", 1, 0.0, "x"),
        ("a", 1, -0.0, "X"),
        ("a", 1, math.nan, "x"),
        ("a", 2, 0.0, "x"),
    ]
    df = create_dataframe(spark, rows, "t string, n int, d double, c string")
    case_insensitive_df = df.withColumn("c", collate("c", "UTF8_LCASE"))
    assert collect_sorted_rows(profile.duplicate_count(case_insensitive_df)) == [
        (4, 3, 1)
    ]


def test_summary_orders_numbers_numerically_and_strings_lexicographically(spark):
    df = create_dataframe(
        spark, [(9, "9"), (10, "10"), (None, None)], "n int, t string"
    )
    assert collect_sorted_rows(profile.summarize(df, ["n", "t"])) == [
        ("n", 3, 2, 1, 9.5, pytest.approx(math.sqrt(0.5)), "9", "10"),
        ("t", 3, 2, 1, None, None, "10", "9"),
    ]


def test_preview_respects_sort_order(spark):
    shuffled_df = spark.range(100).repartition(5)
    assert [
        row.id for row in profile.preview(shuffled_df, 3, order=["id"]).collect()
    ] == [0, 1, 2]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    estimates = collect_sorted_rows(profiling.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == 15
    for name, value_count, estimate in estimates:
        statement = f"SELECT count({name}), count(DISTINCT {name}) FROM bank_calls"
        [(non_null_count, distinct_count)] = collect_sorted_rows(
            run_duckdb(data_dir, statement)
        )
        assert value_count == non_null_count
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_rerun_replaces_registered_table(spark, odd_dir, empty_dir):
    assert (
        profiling.valid_rows_sql(spark, odd_dir).count()
        == spark.table("data").count()
        > 0
    )
    profiling.valid_rows_sql(spark, empty_dir)
    assert spark.table("data").isEmpty()


def test_distribution_shift_ranges_from_zero_to_one_and_is_null_without_values(spark):
    schema = "same string, apart string, moved double, missing double"
    baseline_df = create_dataframe(
        spark, [("a", "a", 1.0, 1.0), ("b", "b", 2.0, 2.0)], schema
    )
    current_df = create_dataframe(
        spark, [("b", "c", 2.0, None), ("a", None, 3.0, math.nan)], schema
    )
    assert collect_sorted_rows(
        compute_distribution_shift(
            baseline_df, current_df, ["same", "apart"], ["moved", "missing"]
        )
    ) == [
        ("apart", 2, 1, 1.0),
        ("missing", 2, 0, None),
        ("moved", 2, 2, 0.5),
        ("same", 2, 2, 0.0),
    ]
