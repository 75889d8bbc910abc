"""Tests that a backtest fits all months in shared passes over the data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, pmod, when, xxhash64

from propensity import FeatureSpec
from propensity.models import backtest
from tests.support import count_spark_jobs, collect_sorted_rows

SPEC = FeatureSpec(key="id", categorical=("c",), numeric=("x",), outcome="y")


def run_drifting_backtest(spark, num_months):
    """Backtest on data with feature drift, a new category per month and a single-class first month."""
    month = (col("id") % num_months).cast("int")
    x = F.pow(pmod(xxhash64("id"), 100) / 30, 4).cast("int") + 5 * month
    is_positive = (month > 0) & (pmod(F.hash("id"), 200) < x)
    df = spark.range(2400).select(
        "id",
        add_months(lit("2024-11-15").cast("date"), month).alias("day"),
        pmod(xxhash64("id", "id"), month + 2).cast("string").alias("c"),
        x.alias("x"),
        when(is_positive, "yes").otherwise("no").alias("y"),
    )
    return collect_sorted_rows(
        backtest.backtest_by_month(df, SPEC, lit(True), col("day"), col("day"))
    )


def test_extra_months_add_few_spark_jobs(spark):
    assert (
        count_spark_jobs(spark, lambda: run_drifting_backtest(spark, 12))
        < count_spark_jobs(spark, lambda: run_drifting_backtest(spark, 3)) + 9
    )


def test_batched_fit_matches_per_month_fits(spark, monkeypatch):
    batched = run_drifting_backtest(spark, 5)
    assert [row[3] is None for row in batched] == [True, True, False, False, False]
    assert batched[0][1:3] == (0, 0) and min(batched[1][1:3]) > 0
    monkeypatch.setattr(backtest, "MAX_NEWTON_SLOTS", 0)
    assert batched == [
        pytest.approx(row, abs=1e-4) for row in run_drifting_backtest(spark, 5)
    ]
