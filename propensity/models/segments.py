"""Per-segment logistic regression that scales with both the number and the size of segments.

A segment's rows are never collected in one place. In each pass, every task computes partial loss
sums for its partition, and only those sums are aggregated by segment for a Newton step. The
coefficients stay in a DataFrame throughout, so they need not fit on a single machine either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    element_at,
    get,
    inline,
    lit,
    log,
    when,
)

from propensity.functions.arithmetic import sigmoid
from propensity.functions.columns import column
from propensity.models.dataset import TrainingSet
from propensity.models.logistic import LogisticSettings
from propensity.models.newton import MAX_PASSES, NewtonState, SparseRows, SparseSums
from propensity.models.shared_passes import compact_features
from propensity.operators.encoding import Encoding, FeatureLayout
from propensity.operators.metrics import class_counts
from propensity.runtime import materialize


@dataclass(frozen=True)
class SegmentModels:
    """A ``table`` of ``train_rows``, ``intercept`` and ``coefficients`` per segment."""

    segment: str
    encoding: Encoding
    table: DataFrame

    @classmethod
    def fit(
        cls, training: TrainingSet, segment: str, settings: LogisticSettings
    ) -> SegmentModels:
        """Fit a model per non-null segment with both classes. Cells need the ``segment`` column.

        The encoding is shared; the mean loss and standard deviations are computed per segment.
        """
        layout = training.encoding.layout
        cells = training.cells().withColumn("_segment", column(segment))
        states = materialize(_initial_states(cells, layout))
        for _ in range(MAX_PASSES):
            pending = states.filter("NOT done")
            if pending.isEmpty():
                return cls(
                    segment,
                    training.encoding,
                    _coefficient_table(states, segment, layout),
                )
            updated = _apply_newton_step(
                pending, _aggregate_losses(cells, pending, layout), settings
            )
            states = materialize(updated.unionByName(states.filter("done")))
        raise ArithmeticError(
            "A segment's fit did not converge; it needs a larger penalty"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``train_rows`` and ``probability`` (0 and null if the segment has no model)."""
        log_odds = self.encoding.layout.dot(col("coefficients")) + col("intercept")
        return df.join(self.table, self.segment, "left").select(
            *map(column, df.columns),
            coalesce("train_rows", lit(0)).alias("train_rows"),
            when(self.encoding.can_encode(), sigmoid(log_odds)).alias("probability"),
        )


def _initial_states(cells: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return the row count, origin and ``NewtonState.start`` fields per segment with both classes.

    The origin holds the numeric features' minima. Subtracting it keeps large offsets out of sums.
    """
    origin = array(*[F.min(column(name)) for name in layout.numeric]).cast(
        "array<double>"
    )
    segment_stats = cells.groupBy("_segment").agg(
        *class_counts("weight"), origin.alias("origin")
    )
    pos = col("yes_rows")
    neg = col("no_rows")
    slot_count = len(layout.slots)
    initial_point = array_prepend(array_repeat(lit(0.0), slot_count), log(pos / neg))
    return segment_stats.filter(
        col("_segment").isNotNull() & (pos > 0) & (neg > 0)
    ).select(
        "_segment",
        (pos + neg).alias("train_rows"),
        "origin",
        initial_point.alias("trial"),
        initial_point.alias("accepted"),
        lit(np.inf).alias("objective"),
        array_repeat(lit(1.0), slot_count).alias("scale"),
        lit(False).alias("done"),
    )


def _aggregate_losses(
    cells: DataFrame, states: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Aggregate ``loss_sums`` at the trial points by segment and ``position``, in one pass."""
    slot_count = len(layout.slots)

    def sum_segment_runs(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Scalar, SparseSums]]:
        runs = pc.run_end_encode(batch["_segment"])
        for key, (start, end) in zip(
            runs.values, pairwise([0, *runs.run_ends.to_pylist()])
        ):
            run = batch[start:end]
            rows = SparseRows.of(run, slot_count)
            arrays = (
                run[name].to_numpy()[rows.order]
                for name in ("log_odds", "label", "weight")
            )
            yield key, rows.loss_sums(*arrays)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in sum_segment_runs(batch))
        for key, group in groupby(runs, itemgetter(0)):
            positions, values = reduce(SparseSums.plus, (sums for _, sums in group))
            yield pa.record_batch(
                {"_segment": [key], "positions": [positions], "parts": [values]}
            )

    trial_points = states.select(
        "_segment",
        col("origin").alias("_origin"),
        get("trial", 0).alias("_intercept"),
        F.slice("trial", 2, slot_count).alias("_coefficients"),
    )
    shifted = {
        name: column(name) - get("_origin", i) for i, name in enumerate(layout.numeric)
    }
    log_odds = (col("_intercept") + layout.dot(col("_coefficients"))).alias("log_odds")
    key_type = states.schema["_segment"].dataType.simpleString()
    schema = f"_segment {key_type}, positions array<long>, parts array<double>"
    return (
        cells.join(trial_points, "_segment")
        .withColumns(shifted)
        .select("_segment", *compact_features(layout), log_odds, "label", "weight")
        .sortWithinPartitions("_segment")
        .mapInArrow(sum_partition, schema)
        .select(
            "_segment",
            inline(arrays_zip("positions", "parts")).alias("position", "part"),
        )
        .groupBy("_segment", "position")
        .agg(F.sum("part").alias("total"))
    )


def _apply_newton_step(
    states: DataFrame, losses: DataFrame, settings: LogisticSettings
) -> DataFrame:
    """Return each segment's state after one Newton step on its aggregated losses."""
    l1, l2 = settings.l1, settings.l2

    def update_state(state_table: pa.Table, totals: pa.Table) -> pa.Table:
        [row] = state_table.to_pylist()
        state = NewtonState(*(np.array(row[name]) for name in NewtonState._fields))
        sums = SparseSums(totals["position"].to_numpy(), totals["total"].to_numpy())
        for name, value in state.advance(sums, l1, l2)._asdict().items():
            row[name] = np.asarray(value).tolist()
        return pa.Table.from_pylist([row], state_table.schema)

    cogrouped = states.groupBy("_segment").cogroup(losses.groupBy("_segment"))
    return cogrouped.applyInArrow(update_state, states.schema)


def _coefficient_table(
    states: DataFrame, segment: str, layout: FeatureLayout
) -> DataFrame:
    intercept = get("trial", 0)
    for reverse_index in range(1, len(layout.numeric) + 1):
        intercept -= element_at("trial", -reverse_index) * element_at(
            "origin", -reverse_index
        )
    return states.select(
        col("_segment").alias(segment),
        "train_rows",
        intercept.alias("intercept"),
        F.slice("trial", 2, len(layout.slots)).alias("coefficients"),
    )
