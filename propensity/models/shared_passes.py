"""Fit multiple logistic regression models in shared passes over the same weighted rows.

The 45 fits of a grid search take about five scans in total. Each task aggregates the losses of its
partition, and only the totals for co-occurring pairs of feature slots are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from propensity.functions.columns import column
from propensity.models.dataset import TrainingSet
from propensity.models.newton import MAX_PASSES, NewtonState, SparseRows, SparseSums
from propensity.operators.encoding import FeatureLayout

# Prefix for the unshifted copy of a column, used to apply each training set's range filter.
BOUNDED = "_bounded_"


class Problem(NamedTuple):
    """A model to fit: a variant of the training set with its L1 and L2 penalties."""

    training: TrainingSet
    l1: float
    l2: float


def solve_problems(
    problems: Sequence[Problem], layout: FeatureLayout
) -> list[tuple[float, list[float]]]:
    """Return each problem's intercept and coefficients. ``layout`` must cover all their slots."""
    stored_df = problems[0].training.stored
    if any(problem.training.stored is not stored_df for problem in problems):
        raise ValueError(
            "Models can share passes only if they share their stored cells"
        )

    # Center numeric features on an actual row to keep large offsets out of the sums of squares.
    largest_set = max(
        (problem.training for problem in problems),
        key=lambda training: training.row_count,
    )
    reference_row = largest_set.within.keep(stored_df).first()
    origin = {name: float(reference_row[name]) for name in layout.numeric}
    bounded_cols = {
        BOUNDED + name: column(name)
        for p in problems
        for name in p.training.within.bounds
    }
    shifted_df = stored_df.withColumns(
        bounded_cols | {name: column(name) - offset for name, offset in origin.items()}
    )
    passthrough_cols = ["label", "weight", "fold", *map(column, bounded_cols)]
    cells_df = shifted_df.select(*compact_features(layout), *passthrough_cols)

    slot_to_index = {slot: index for index, slot in enumerate(layout.slots)}
    problem_slots = [
        [slot_to_index[slot] for slot in p.training.encoding.layout.slots]
        for p in problems
    ]
    initial_states = [
        NewtonState.start(
            np.isin(np.arange(len(slot_to_index)), indices), problem.training.yes_share
        )
        for problem, indices in zip(problems, problem_slots)
    ]
    offsets = np.array([origin.get(slot.column_name, 0.0) for slot in layout.slots])
    return [
        (float(params[0] - offsets @ params[1:]), params[1:][indices].tolist())
        for params, indices in zip(
            _run_newton(cells_df, problems, initial_states), problem_slots
        )
    ]


def compact_features(layout: FeatureLayout) -> list[Column]:
    """Build the feature arrays for ``SparseRows``: one value per input column, not per slot."""
    return [
        array(*layout.set_slots()).cast("array<int>").alias("set_slots"),
        array(*map(column, layout.numeric)).cast("array<double>").alias("numbers"),
    ]


def _run_newton(
    cells_df: DataFrame,
    problems: Sequence[Problem],
    initial_states: Sequence[NewtonState],
) -> list[np.ndarray]:
    """Advance each unconverged solver one step per pass and return the final parameter vectors."""
    states = list(initial_states)
    for _ in range(MAX_PASSES):
        unconverged = [index for index, state in enumerate(states) if not state.done]
        if not unconverged:
            return [state.trial for state in states]
        trials = [
            (problems[index].training, states[index].trial) for index in unconverged
        ]
        for index, sums in zip(unconverged, _aggregate_losses(cells_df, trials)):
            states[index] = states[index].advance(
                sums, problems[index].l1, problems[index].l2
            )
    raise ArithmeticError("A logistic fit did not converge; it needs a larger penalty")


def _aggregate_losses(
    cells_df: DataFrame, trials: Sequence[tuple[TrainingSet, np.ndarray]]
) -> list[SparseSums]:
    """Aggregate ``loss_sums`` for each training set at its trial parameters in a single pass."""
    slot_count = len(trials[0][1]) - 1
    trial_specs = [
        (
            training.held_out,
            _bounds(training),
            training.repeats(0.0),
            training.repeats(1.0),
            tuple(params),
        )
        for training, params in trials
    ]
    # Deduplicate trials: fits that differ only in their penalty start from the same parameters.
    unique_specs = list(dict.fromkeys(trial_specs))
    bounded_cols = [name for name in cells_df.columns if name.startswith(BOUNDED)]

    def sum_batch(batch: pa.RecordBatch) -> SparseSums:
        rows = SparseRows.of(batch, slot_count)
        label, weight, fold = (
            batch[n].to_numpy()[rows.order] for n in ("label", "weight", "fold")
        )
        values = {
            name: batch[name].to_numpy(zero_copy_only=False)[rows.order]
            for name in bounded_cols
        }
        sums = np.zeros((len(rows.positions), len(unique_specs)))
        for index, (
            held_out,
            bounds,
            negative_repeats,
            positive_repeats,
            params,
        ) in enumerate(unique_specs):
            train_mask = fold != held_out
            for name, lower, upper in bounds:
                train_mask &= (values[name] >= lower) & (values[name] <= upper)
            if train_mask.any():
                sample_weight = (
                    weight
                    * np.where(label, positive_repeats, negative_repeats)
                    * train_mask
                )
                log_odds = rows.log_odds(np.array(params))
                sums[:, index] = rows.loss_sums(log_odds, label, sample_weight).values
        return SparseSums(rows.positions, sums)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_sums = SparseSums(np.zeros(0, int), np.zeros((0, len(unique_specs))))
        positions, values = reduce(SparseSums.plus, map(sum_batch, batches), empty_sums)
        entries = positions[:, None] * len(unique_specs) + np.arange(len(unique_specs))
        yield pa.record_batch({"entry": entries.ravel(), "part": values.ravel()})

    partial_sums_df = cells_df.mapInArrow(sum_partition, "entry long, part double")
    totals = (
        partial_sums_df.groupBy("entry")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    positions = totals["entry"].to_numpy()[:: len(unique_specs)] // len(unique_specs)
    values = totals["total"].to_numpy().reshape(-1, len(unique_specs))
    return [
        SparseSums(positions, values[:, unique_specs.index(spec)])
        for spec in trial_specs
    ]


def _bounds(training: TrainingSet) -> tuple[tuple[str, float, float], ...]:
    return tuple(
        (BOUNDED + name, *limits) for name, limits in training.within.bounds.items()
    )
