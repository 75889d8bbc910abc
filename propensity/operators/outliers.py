"""Fit and apply Tukey outlier fences, 1.5 interquartile ranges (IQR) beyond the quartiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, get, lit, trunc, when

from propensity.functions.arithmetic import rounded_ratio
from propensity.functions.columns import all_of, column, literal_array
from propensity.operators.joins import join_null_safe
from propensity.operators.quantiles import (
    QuantileCuts,
    column_quantiles,
    exact_quantiles,
    fit_quantile_cuts,
    unpivot_numeric,
    approx_column_quantiles,
)
from propensity.operators.reshape import deduplicate_with_weights
from propensity.runtime import materialize

# Distance from a quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5

Bound = TypeVar("Bound", float, Column)


@dataclass(frozen=True)
class Fences:
    """Inclusive lower and upper bounds per column; both are None for a column without values.

    The bounds are literals in the plan, so the ``keep`` filter is pushed down to the Parquet scan.
    """

    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        iqr_multiplier: float = IQR_MULTIPLIER,
    ) -> Fences:
        return cls.around(fit_quantile_cuts(df, columns, 4), iqr_multiplier)

    @classmethod
    def around(
        cls,
        quartiles: Mapping[str, QuantileCuts],
        iqr_multiplier: float = IQR_MULTIPLIER,
    ) -> Fences:
        return cls(
            {
                name: (
                    _iqr_bounds(float(cuts[0]), float(cuts[2]), iqr_multiplier)
                    if cuts
                    else (None, None)
                )
                for name, (_, cuts) in quartiles.items()
            }
        )

    @classmethod
    def from_rows(cls, rows: Iterable[Row], columns: Sequence[str]) -> Fences:
        """Build fences from the rows of an ungrouped fence table."""
        bounds = {row.column_name: (row.lower_fence, row.upper_fence) for row in rows}
        return cls({name: bounds[name] for name in columns})

    def __and__(self, other: Fences) -> Fences:
        """Intersect the bounds, so a row passes only if it passes both sets of fences."""
        bounds = {}
        for name in self.bounds:
            lowers, uppers = zip(self.bounds[name], other.bounds[name])
            bounds[name] = (
                (None, None) if None in lowers else (max(lowers), min(uppers))
            )
        return Fences(bounds)

    def hold(self, keep_missing: bool = False) -> Column:
        """Return true where all values are within bounds. Nulls fail unless ``keep_missing``."""
        if keep_missing:
            return all_of(
                self._inside(name) | column(name).isNull() for name in self.bounds
            )
        return all_of(self._inside(name) for name in self.bounds)

    def keep(self, df: DataFrame, keep_missing: bool = False) -> DataFrame:
        """Filter out rows that contain outliers."""
        return df.filter(self.hold(keep_missing))

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 flag ``<column>_out`` per column, and their sum as ``outliers``."""
        flags = {
            f"{name}_out": (~self._inside(name)).cast("int") for name in self.bounds
        }
        return df.withColumns(flags).withColumn("outliers", sum(map(column, flags)))

    def loss(self, df: DataFrame) -> DataFrame:
        """Return one row: input ``valid_rows``, retained ``clean_rows``, 4-decimal ``lost_share``."""
        input_count = count("*")
        retained_count = count_if(self.hold())
        return df.agg(
            input_count.alias("valid_rows"),
            retained_count.alias("clean_rows"),
            rounded_ratio(input_count - retained_count, input_count, 4).alias(
                "lost_share"
            ),
        )

    def _inside(self, name: str) -> Column:
        lower, upper = self.bounds[name]
        if lower is None:
            return lit(False)
        value = column(name)
        return value.isNotNull() & value.between(lower, upper)


@dataclass(frozen=True)
class TrimPass:
    """The result of one trimming iteration, with fences refitted on the remaining rows."""

    fences: Fences
    rows_in: int
    rows_kept: int


def compute_fences(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute exact quartiles and fences per group and column."""
    return _fences_from_quartiles(
        column_quantiles(df, columns, 4, group_cols), iqr_multiplier
    )


def compute_approx_fences(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute approximate quartiles (within 0.01% rank error) and their fences in a single pass."""
    return _fences_from_quartiles(
        approx_column_quantiles(df, columns, 4), iqr_multiplier
    )


def count_outliers_by_group(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's fences and the ``outlier_count`` of values outside them.

    The input is scanned once; both fences and outlier counts are derived from its value counts.
    """
    keys = [*group_cols, "column_name"]
    counts = materialize(
        deduplicate_with_weights(
            unpivot_numeric(df, columns, group_cols), [*keys, "value"], "weight"
        )
    )
    fences = materialize(
        _fences_from_quartiles(exact_quantiles(counts, keys, 4), IQR_MULTIPLIER)
    )
    is_outlier = ~col("value").between(col("lower_fence"), col("upper_fence"))
    return (
        join_null_safe(counts, fences, keys)
        .groupBy(*fences.columns)
        .agg(F.sum(when(is_outlier, col("weight")).otherwise(0)).alias("outlier_count"))
    )


def compute_cumulative_monthly_fences(
    df: DataFrame, columns: Sequence[str], time_col: str
) -> DataFrame:
    """For each ``month`` in ``time_col``, compute fences over all rows through that month's end.

    The input is aggregated to counts per month and value, and only those counts are replicated to
    later months. The collected list of months is bounded by the date range, not the row count.
    """
    dated_df = df.filter(column(time_col).isNotNull()).withColumn(
        "month", trunc(time_col, "month")
    )
    long_df = unpivot_numeric(dated_df, columns, ["month"])
    counts = materialize(
        deduplicate_with_weights(long_df, ["month", "column_name", "value"], "weight")
    )
    months = [
        row[0]
        for row in counts.select(col("month").cast("string")).distinct().collect()
    ]
    target_months = F.filter(
        literal_array(months, "date"), lambda month: month >= col("month")
    )
    exploded_counts = counts.withColumn("month", explode(target_months))
    return _fences_from_quartiles(
        exact_quantiles(exploded_counts, ["month", "column_name"], 4), IQR_MULTIPLIER
    )


def trim_until_stable(df: DataFrame, columns: Sequence[str]) -> Iterator[TrimPass]:
    """Iteratively refit fences and remove outliers until a pass removes no rows.

    The input is scanned once. Every pass filters the same materialized, weighted distinct rows.
    """
    weighted_df = materialize(deduplicate_with_weights(df, columns))
    input_count = weighted_df.agg(F.sum("weight")).first()[0] or 0
    quartiles = fit_quantile_cuts(weighted_df, columns, 4, "weight")
    combined_fences = Fences.around(quartiles)
    while True:
        fences = Fences.around(quartiles)
        combined_fences &= fences
        quartiles = fit_quantile_cuts(
            combined_fences.keep(weighted_df), columns, 4, "weight"
        )
        # Retained rows have no nulls, so any column's value count equals the row count.
        retained_count = quartiles[columns[0]].value_count
        yield TrimPass(fences, input_count, retained_count)
        if retained_count == input_count:
            return
        input_count = retained_count


def _fences_from_quartiles(quartiles: DataFrame, iqr_multiplier: float) -> DataFrame:
    q1, q3 = (get("quantiles", index).cast("double") for index in (1, 3))
    lower, upper = _iqr_bounds(q1, q3, iqr_multiplier)
    fence_cols = {"q1": q1, "q3": q3, "lower_fence": lower, "upper_fence": upper}
    return quartiles.withColumns(fence_cols).drop("quantiles")


def _iqr_bounds(q1: Bound, q3: Bound, iqr_multiplier: float) -> tuple[Bound, Bound]:
    margin = iqr_multiplier * (q3 - q1)
    return q1 - margin, q3 + margin
