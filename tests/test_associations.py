from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from propensity.campaign import SPEC
from propensity.operators.associations import pairwise_associations
from propensity.plans import profiling
from propensity.plans.cleaning_sql import REMOVE_OUTLIERS
from propensity.sources.tables import create_dataframe
from tests.support import to_pandas, collect_sorted_rows, run_duckdb


def reference_association(calls, a, b):
    pair = calls[[a, b]].dropna()
    numeric_cols = [name for name in (a, b) if name in SPEC.numeric]
    if len(numeric_cols) == 2:
        return a, b, "pearson", len(pair), pair[a].corr(pair[b])
    if numeric_cols:
        values = pair[numeric_cols[0]]
        means = values.groupby(pair.drop(columns=numeric_cols).squeeze()).transform(
            "mean"
        )
        return a, b, "eta", len(pair), np.sqrt(means.var() / values.var())
    counts = pd.crosstab(pair[a], pair[b]).to_numpy()
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / len(pair)
    chi_square = ((counts - expected) ** 2 / expected).sum()
    return (
        a,
        b,
        "cramers_v",
        len(pair),
        np.sqrt(chi_square / len(pair) / (min(counts.shape) - 1)),
    )


def test_column_associations_match_reference(spark, odd_dir):
    calls = to_pandas(run_duckdb(odd_dir, REMOVE_OUTLIERS)).query("y in ('yes', 'no')")
    pairs = combinations(sorted([*SPEC.inputs, SPEC.outcome]), 2)
    expected = [
        pytest.approx(reference_association(calls, *pair), abs=1e-10) for pair in pairs
    ]
    assert (
        collect_sorted_rows(profiling.column_associations(spark, odd_dir)) == expected
    )


def test_association_is_zero_for_independent_and_null_for_constant_columns(spark):
    rows = [(a, b, "same", n, 0.1) for a in "xyz" for b in "pq" for n in (1, 2)]
    df = create_dataframe(spark, rows, "a string, b string, c string, n int, k double")
    actual = {
        row[:2]: row[-1]
        for row in collect_sorted_rows(
            pairwise_associations(df, ["a", "b", "c"], ["n", "k"])
        )
    }
    non_null = {pair: value for pair, value in actual.items() if value is not None}
    assert len(actual) == 10 and non_null == {
        ("a", "b"): 0,
        ("a", "n"): 0,
        ("b", "n"): 0,
    }


def test_empty_input_returns_all_column_pairs(spark, empty_dir):
    actual = collect_sorted_rows(profiling.column_associations(spark, empty_dir))
    assert [row[3:] for row in actual] == [(0, None)] * 28
