"""Walk-forward backtesting: clean, rebalance and fit each month using only historical data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    year,
)

from propensity.functions.columns import all_of, column, literal_array
from propensity.models.binning import Bins
from propensity.models.dataset import NO_FOLD, TrainingSet, count_categories
from propensity.models.logistic import (
    LogisticModel,
    LogisticSettings,
    fit_models,
    score_by_fold,
)
from propensity.operators.encoding import Encoding, FeatureLayout
from propensity.operators.metrics import evaluate
from propensity.operators.outliers import Fences
from propensity.operators.quantiles import (
    QuantileCuts,
    exact_quantiles,
    unpivot_numeric,
)
from propensity.operators.reshape import deduplicate_with_weights
from propensity.runtime import run_concurrently, materialize
from propensity.sources.tables import create_dataframe
from propensity.spec import FeatureSpec

REPORT_SCHEMA = (
    "test_month date, train_rows bigint, test_rows bigint, auc double, accuracy double"
)
# A Newton step solves an n x n system for n feature slots. Wider models are fit separately by MLlib.
MAX_NEWTON_SLOTS = 2000


def backtest_by_month(
    rows: DataFrame,
    spec: FeatureSpec,
    is_valid: Column,
    event_time: Column,
    available_at: Column,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """For each event month, train a logistic model on earlier data and evaluate it on that month.

    Outlier fences, oversampling, encoding and the model are refit on the rows available before the
    month began. ``auc`` and ``accuracy`` are null if those rows are missing a class. The source is
    read once, and each pass over the materialized inputs is shared by all months.
    """
    spark = rows.sparkSession
    derived_cols = {
        "_month": _month_number(event_time),
        "_known": _month_number(available_at),
        "_valid": is_valid,
        "label": spec.label(),
        "fold": lit(NO_FOLD),
        "weight": lit(1).cast("long"),
    }
    projected_df = rows.withColumns(derived_cols).select(
        *derived_cols, *map(column, spec.inputs)
    )
    # Sorting by availability lets each month's fit skip entire batches of later rows.
    materialized_df = materialize(projected_df.sortWithinPartitions("_known"))
    months = sorted(
        month for [month] in materialized_df.select("_month").distinct().collect()
    )
    if not months:
        return create_dataframe(spark, [], REPORT_SCHEMA)
    valid_df = materialized_df.filter("_valid")
    fences = _fit_monthly_fences(valid_df, spec, months)
    usable_df = _widest_fences(fences).keep(
        valid_df.filter(isnotnull("label") & spec.has_inputs())
    )
    training_sets = _monthly_training_sets(usable_df, spec, months, fences)
    scores = materialize(
        _score(usable_df, months, fences, _fit(training_sets, settings))
    )
    metric_rows = evaluate(scores.dropna(subset="probability"), ["fold"]).collect()
    metrics_by_fold = {
        row.fold: (row.row_count, row.auc, row.accuracy) for row in metric_rows
    }

    report = []
    for index, (month, training) in enumerate(zip(months, training_sets)):
        test_rows, *metrics = metrics_by_fold.get(index, (0, None, None))
        metrics = metrics if training.has_both_classes() else (None, None)
        month_start = date(month // 12, month % 12 + 1, 1)
        report.append((month_start, training.row_count, test_rows, *metrics))
    return create_dataframe(spark, report, REPORT_SCHEMA)


def _month_number(timestamp: Column) -> Column:
    return year(timestamp) * 12 + F.month(timestamp) - 1


def _fit_monthly_fences(
    df: DataFrame, spec: FeatureSpec, months: list[int]
) -> list[Fences]:
    """Fit outlier fences for each month. Only value counts are replicated to later months."""
    values = unpivot_numeric(df, spec.numeric, ["_known"], "weight")
    historical_counts = (
        materialize(
            deduplicate_with_weights(
                values, ["_known", "column_name", "value"], "weight"
            )
        )
        .withColumn("month", explode(literal_array(months, "int")))
        .filter(col("_known") < col("month"))
    )
    quartiles = {
        month: dict.fromkeys(spec.numeric, QuantileCuts(0, [])) for month in months
    }
    for row in exact_quantiles(
        historical_counts, ["month", "column_name"], 4
    ).collect():
        quartiles[row.month][row.column_name] = QuantileCuts(
            row.value_count, row.quantiles[1:-1]
        )
    return [Fences.around(month_quartiles) for month_quartiles in quartiles.values()]


def _widest_fences(fences: Sequence[Fences]) -> Fences:
    """Return outlier fences that accept every row accepted by any of the given fences."""
    bounds = {}
    for name in fences[0].bounds:
        endpoints = [bound for pair in _non_null_bounds(fences, name) for bound in pair]
        bounds[name] = (min(endpoints, default=None), max(endpoints, default=None))
    return Fences(bounds)


def _non_null_bounds(fences: Sequence[Fences], name: str) -> list[tuple[float, float]]:
    return [fence.bounds[name] for fence in fences if None not in fence.bounds[name]]


def _within_fold_fences(fences: Sequence[Fences]) -> Column:
    """Return a predicate that checks each row against the fences indexed by its ``fold``."""

    def is_within_bounds(name: str) -> Column:
        bounds = get(
            literal_array([fence.bounds[name] for fence in fences], "array<double>"),
            "fold",
        )
        return column(name).between(bounds[0], bounds[1])

    return all_of(map(is_within_bounds, fences[0].bounds))


def _monthly_training_sets(
    df: DataFrame, spec: FeatureSpec, months: Sequence[int], fences: Sequence[Fences]
) -> list[TrainingSet]:
    """Build each month's training set, pre-aggregating rows by fence interval for all months."""
    training_bounds = [
        Fences({"_known": (-math.inf, month - 1), **fence.bounds})
        for month, fence in zip(months, fences)
    ]
    edges = {name: {0.0} for name in spec.numeric}
    for name, col_edges in edges.items():
        for lower, upper in _non_null_bounds(fences, name):
            col_edges.update(
                filter(math.isfinite, (math.nextafter(lower, -math.inf), upper))
            )
    binned_df = Bins(
        {name: sorted(col_edges) for name, col_edges in edges.items()}
    ).round_up(df)
    monthly_df = (
        deduplicate_with_weights(binned_df, ["_known", "label", *spec.inputs], "weight")
        .withColumn("fold", explode(literal_array(range(len(months)), "int")))
        .filter(_within_fold_fences(training_bounds))
    )
    monthly_counts = [[] for _ in months]
    for entry in count_categories(monthly_df, spec, len(months)):
        # Every input row has weight 1, so the sum of squared weights equals the row count.
        monthly_counts[entry.fold].append(
            entry._replace(fold=NO_FOLD, squares=entry.rows)
        )
    return [
        TrainingSet(spec, df, counts, oversampled=True, within=bounds)
        for counts, bounds in zip(monthly_counts, training_bounds)
    ]


def _fit(
    training_sets: Sequence[TrainingSet], settings: LogisticSettings
) -> list[LogisticModel]:
    """Fit one model per training set. If a class is missing, it predicts 0.5 for encodable rows."""
    models = [
        LogisticModel(
            settings,
            training.encoding,
            0.0,
            [0.0] * len(training.encoding.layout.slots),
        )
        for training in training_sets
    ]
    trainable = [
        index
        for index, training in enumerate(training_sets)
        if training.has_both_classes()
    ]
    mllib_indices = [
        index
        for index in trainable
        if len(models[index].coefficients) > MAX_NEWTON_SLOTS
    ]
    newton_indices = [index for index in trainable if index not in mllib_indices]
    newton_models = fit_models(
        [(training_sets[index], settings) for index in newton_indices]
    )
    fit_jobs = [
        partial(LogisticModel.fit, training_sets[index], settings)
        for index in mllib_indices
    ]
    mllib_models = run_concurrently(training_sets[0].stored.sparkSession, fit_jobs)
    fitted = dict(zip(newton_indices + mllib_indices, newton_models + mllib_models))
    return [fitted.get(index, fallback) for index, fallback in enumerate(models)]


def _score(
    df: DataFrame,
    months: list[int],
    fences: Sequence[Fences],
    models: Sequence[LogisticModel],
) -> DataFrame:
    """Return ``label`` and ``probability`` for the clean rows, with the month index as ``fold``.

    The probability is null for rows with a category unseen by that month's model.
    """
    categories = FeatureLayout.covering(
        FeatureLayout(model.encoding.categories, ()) for model in models
    ).blocks
    base_encoding = models[0].encoding
    merged_encoding = Encoding(
        {name: categories.get(name, []) for name in base_encoding.categories},
        base_encoding.numeric,
    )
    month_index = (
        array_position(literal_array(months, "int"), col("_month")).cast("int") - 1
    )
    clean_df = df.withColumn("fold", month_index).filter(
        _within_fold_fences(fences) & merged_encoding.knows()
    )
    scored_df = score_by_fold(
        clean_df,
        merged_encoding,
        dict(enumerate([model] for model in models)),
        "_number",
    )
    return scored_df.select("fold", "label", "probability")
