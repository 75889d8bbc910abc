"""Pairwise association between columns, with the measure chosen by column type.

Each pair uses the rows where both values are non-null, and gets a null ``strength`` if either column
is constant over them. Rows are aggregated to counts and moments per category before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    covar_pop,
    inline,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from propensity.functions.columns import column, nan_as_null
from propensity.operators.joins import with_group_totals
from propensity.operators.reshape import deduplicate_with_weights
from propensity.runtime import materialize
from propensity.sources.tables import create_dataframe


def pairwise_associations(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Return the ``measure``, ``row_count`` and ``strength`` for every pair of columns.

    Uses Pearson's correlation for numeric pairs, Cramer's V for categorical pairs, and the
    correlation ratio (eta) for mixed pairs, with one pass over the data per measure. The column
    names within each pair are sorted by code point.
    """
    values = {name: column(name).cast("string") for name in categorical}
    values |= {name: nan_as_null(df, name).cast("double") for name in numeric}
    measures = [
        ("pearson", _pearson, list(combinations(numeric, 2))),
        ("cramers_v", _cramers_v, list(combinations(categorical, 2))),
        ("eta", _eta, list(product(categorical, numeric))),
    ]
    pair_rows, result_dfs = [], []
    for measure, compute, pairs in measures:
        pair_structs = [
            struct(
                lit(pair_id).alias("pair"), values[a].alias("a"), values[b].alias("b")
            )
            for pair_id, (a, b) in enumerate(pairs, start=len(pair_rows))
        ]
        pair_rows += [
            (n, *sorted(pair), measure)
            for n, pair in enumerate(pairs, start=len(pair_rows))
        ]
        if pair_structs:
            result_dfs.append(compute(df.select(inline(array(pair_structs))).dropna()))

    schema = "pair int, column_a string, column_b string, measure string"
    pairs_df = create_dataframe(df.sparkSession, pair_rows, schema)
    strengths_df = reduce(DataFrame.unionByName, result_dfs)
    return (
        pairs_df.join(strengths_df, "pair", "left")
        .fillna({"row_count": 0})
        .drop("pair")
    )


def _pearson(pairs: DataFrame) -> DataFrame:
    strength = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return _aggregate_by_pair(pairs, count("*"), strength, F.min("b") < F.max("b"))


def _cramers_v(pairs: DataFrame) -> DataFrame:
    contingency_df = materialize(deduplicate_with_weights(pairs, ["pair", "a", "b"]))
    marginals_df = contingency_df
    for name, keys in {
        "of_a": ["pair", "a"],
        "of_b": ["pair", "b"],
        "of_all": ["pair"],
    }.items():
        marginals_df = marginals_df.join(
            contingency_df.groupBy(*keys).agg(F.sum("weight").alias(name)), keys
        )

    row_count = F.sum("weight")
    expected = col("of_a") / col("of_all") * col("of_b")
    # Each empty cell adds its expected count to chi-square. Sum these in exact integer arithmetic.
    exact_type = "decimal(19, 0)"
    empty_numerator = row_count.cast(exact_type) * row_count - F.sum(
        col("of_a").cast(exact_type) * col("of_b")
    )
    nonempty_term = F.sum((col("weight") - expected) ** 2 / expected)
    chi_square = nonempty_term + empty_numerator.cast("double") / row_count
    min_cardinality = least(count_distinct("a"), count_distinct("b"))
    strength = sqrt(try_divide(chi_square / row_count, min_cardinality - 1))
    return _aggregate_by_pair(marginals_df, row_count, strength, min_cardinality > 1)


def _eta(pairs: DataFrame) -> DataFrame:
    group_stats_df = pairs.groupBy("pair", "a").agg(
        count("*").alias("rows"),
        F.sum("b").alias("sum"),
        (var_pop("b") * count("*")).alias("within"),
        F.min("b").alias("low"),
        F.max("b").alias("high"),
    )
    totals_df = with_group_totals(
        materialize(group_stats_df), ["pair"], ["rows", "sum"]
    )
    mean_diff = col("sum") / col("rows") - col("sum_total") / col("rows_total")
    ss_between = F.sum(col("rows") * mean_diff**2)
    strength = sqrt(try_divide(ss_between, ss_between + F.sum("within")))
    return _aggregate_by_pair(
        totals_df, F.sum("rows"), strength, F.min("low") < F.max("high")
    )


def _aggregate_by_pair(
    df: DataFrame, row_count: Column, strength: Column, b_varies: Column
) -> DataFrame:
    both_vary = (F.min("a") < F.max("a")) & b_varies
    agg_exprs = row_count.alias("row_count"), when(both_vary, strength).alias(
        "strength"
    )
    return df.groupBy("pair").agg(*agg_exprs)
