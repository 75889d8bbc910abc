import math
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, exp, randn

from propensity.campaign import SPEC
from propensity.functions.arithmetic import rounded_ratio
from propensity.operators.outliers import Fences, compute_fences
from propensity.operators.quantiles import column_quantiles, fit_quantile_cuts
from propensity.plans import cleaning
from propensity.plans.profiling_sql import VALID_ROWS
from propensity.sources.tables import create_dataframe
from tests import brute_force
from tests.support import to_pandas, collect_sorted_rows, run_duckdb

NUMERIC_STRATEGIES = {
    "int": st.integers(-(2**31), 2**31 - 1) | st.integers(0, 3),
    "bigint": st.integers(-(2**63), 2**63 - 1) | st.integers(2**60, 2**60 + 3),
    "double": st.floats() | st.sampled_from([0.5, 0.5 + 1e-15]),
}


@pytest.mark.parametrize("type_name", NUMERIC_STRATEGIES)
@settings(max_examples=3, deadline=None, derandomize=True)
@given(data=st.data(), parts=st.integers(1, 9))
def test_grouped_quantiles_match_nearest_rank_values(spark, type_name, data, parts):
    row_strategy = st.tuples(
        st.sampled_from(["a", "b", None]), st.none() | NUMERIC_STRATEGIES[type_name]
    )
    rows = [("no values", None), *data.draw(st.lists(row_strategy, min_size=30))]
    df = create_dataframe(spark, rows, f"g string, v {type_name}")
    actual = collect_sorted_rows(column_quantiles(df, ["v"], parts, by=["g"]))
    assert {group for group, *_ in actual} == {group for group, _ in rows}
    for group, _, count, quantiles in actual:
        values = sorted(
            v for g, v in rows if g == group and v is not None and not math.isnan(v)
        )
        ranks = [max(-(-k * len(values) // parts), 1) for k in range(parts + 1)]
        assert count == len(values)
        assert quantiles == [values[rank - 1] for rank in ranks if values]


@pytest.mark.parametrize("centre", [0, 2**16 - 20, -(2**16), 10**9])
def test_quantile_cuts_are_exact_across_range_buckets_and_at_int_limits(spark, centre):
    values = [centre + n * n - 30 for n in range(11)] + [-(2**31), 2**31 - 1]
    df = create_dataframe(
        spark, [(value, 2) for value in [*values, None]], "v int, w int"
    )
    expected = [
        brute_force.quantile(values, probability) for probability in (0.25, 0.5, 0.75)
    ]
    assert fit_quantile_cuts(df, ["v"], 4, weight="w") == {"v": (26, expected)}


def test_quartiles_match_spark_exact_quantiles(spark):
    df = spark.range(5000).select(exp(randn(1)).alias("v"))
    expected = df.approxQuantile("v", [0.25, 0.5, 0.75], 0)
    assert fit_quantile_cuts(df, ["v"], 4)["v"].points == expected


def test_fences_are_inclusive_and_flag_nulls_as_outliers(spark):
    df = create_dataframe(
        spark, [[v] for v in (-4, 2, 3, 4, 5, 6, 12, 13, None)], "v int"
    )
    assert collect_sorted_rows(compute_fences(df, ["v"])) == [
        ("v", 8, 2.0, 6.0, -4.0, 12.0)
    ]
    fences = Fences.learn(df, ["v"])
    assert collect_sorted_rows(fences.flag(df).where("outliers > 0")) == [
        (None, 1, 1),
        (13, 1, 1),
    ]
    assert fences.keep(df).count() == 7
    assert fences.keep(df, keep_missing=True).count() == 8


def test_all_null_column_has_no_fences_and_rejects_all_rows(spark):
    df = create_dataframe(spark, [(1, None)], "a int, b int")
    fences = Fences.learn(df, ["a", "b"])
    assert fences.bounds == {"a": (1.0, 1.0), "b": (None, None)}
    assert collect_sorted_rows(fences.loss(df)) == [(1, 0, 1.0)]


def test_rounded_ratio_rounds_exact_fraction_half_to_even(spark):
    cases = [
        (1, 20000, 0.0),
        (3, 20000, 0.0002),
        (10**12 + 1, 2 * 10**16, 0.0001),
        (0, 0, None),
    ]
    df = create_dataframe(spark, cases, "part bigint, whole bigint, expected double")
    ratios_df = df.select("expected", rounded_ratio(col("part"), col("whole"), 4))
    assert all(expected == actual for expected, actual in ratios_df.collect())


def test_approx_quartiles_stay_within_rank_error(spark, sample_dir):
    valid_pdf = to_pandas(run_duckdb(sample_dir, VALID_ROWS))
    for name, count, q1, q3, lower, upper in collect_sorted_rows(
        cleaning.approx_fences(spark, sample_dir)
    ):
        values = sorted(valid_pdf[name].dropna())
        assert count == len(values)
        for probability, estimate in ((0.25, q1), (0.75, q3)):
            rank = math.ceil(probability * count)
            tolerance = 0.0001 * count + 1
            assert (
                bisect_left(values, estimate) - tolerance
                < rank
                <= bisect_right(values, estimate) + tolerance
            )
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def test_iterative_trimming_matches_pandas_reference(spark, odd_dir):
    pdf, expected = to_pandas(run_duckdb(odd_dir, VALID_ROWS)), []
    while not expected or expected[-1][1] != expected[-1][2]:
        bounds = {name: brute_force.fences(pdf[name].dropna()) for name in SPEC.numeric}
        input_count = len(pdf)
        for name, (lower, upper) in bounds.items():
            pdf = pdf[pdf[name].between(lower, upper)]
        expected.append(
            (len(expected) + 1, input_count, len(pdf), *sum(bounds.values(), ()))
        )
    assert len(expected) > 2
    assert (
        collect_sorted_rows(cleaning.iterated_outlier_trim(spark, odd_dir)) == expected
    )


def test_trimming_empty_input_stops_after_one_iteration(spark, empty_dir):
    assert collect_sorted_rows(cleaning.iterated_outlier_trim(spark, empty_dir)) == [
        (1, 0, 0, *[None] * 6)
    ]
