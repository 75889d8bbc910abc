"""Streaming jobs for outcome updates, which may arrive out of order or before their call."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.campaign import INPUT_COLUMNS, SPEC, stream_table
from propensity.operators.joins import KeyFilter, join_skewed_lookup
from propensity.plans.outcomes import DECISION_ORDER, filter_valid_updates
from propensity.runtime import run_concurrently
from propensity.sources.output import OutputFolder
from propensity.sources.upserts import UpsertTable
from propensity.streaming import sinks
from propensity.streaming.sinks import BatchTable

__all__ = ["stream_latest_outcome", "stream_outcome_match"]

DECISION_PERIOD = timedelta(days=30)


def stream_outcome_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join open calls to outcomes decided within 30 days and append the results to ``matches``.

    Either side may arrive arbitrarily late, so both are deduplicated and stored in the ``calls``
    and ``updates`` tables. A match is emitted in the batch in which its second side arrives.
    """
    output = OutputFolder(spark, output_dir)
    call_stream = (
        stream_table(spark, data_dir, "open_calls")
        .select(SPEC.key, "called_at", *INPUT_COLUMNS)
        .dropna(subset="called_at")
    )
    valid_updates = filter_valid_updates(
        stream_table(spark, data_dir, "outcome_updates")
    )
    update_stream = valid_updates.dropna(subset="decided_at")
    combined_stream = call_stream.unionByName(
        update_stream, allowMissingColumns=True
    ).select(
        "update_id", SPEC.key, "called_at", "decided_at", *INPUT_COLUMNS, SPEC.outcome
    )
    calls = BatchTable(output, "calls", call_stream.schema)
    updates = BatchTable(output, "updates", update_stream.schema)
    matches = BatchTable(output, "matches", combined_stream.schema)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        append_tasks = [
            partial(
                calls.append_new, batch.dropna(subset="called_at"), batch_id, SPEC.key
            ),
            partial(
                updates.append_new,
                batch.dropna(subset="decided_at"),
                batch_id,
                "update_id",
            ),
        ]
        new_calls, new_updates = run_concurrently(spark, append_tasks)
        candidate_calls = KeyFilter.of(new_updates, SPEC.key).may_match(calls.read())
        pending_updates = KeyFilter.of(new_calls, SPEC.key).may_match(
            updates.read(before=batch_id)
        )
        joined = _join_updates_within_period(new_updates, candidate_calls)
        matches.append(
            joined.unionByName(_join_updates_within_period(pending_updates, new_calls)),
            batch_id,
        )

    sinks.run_foreach_batch(output, "matches", combined_stream, join_batch)
    return matches.read()


def stream_latest_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each call's latest outcome into ``outcomes``, regardless of arrival order."""
    updates = filter_valid_updates(stream_table(spark, data_dir, "outcome_updates"))
    output = OutputFolder(spark, output_dir)
    outcomes = UpsertTable(output, "outcomes", updates.schema, SPEC.key, DECISION_ORDER)
    sinks.run_foreach_batch(
        output, "outcomes", updates, lambda batch, _: outcomes.merge(batch)
    )
    return outcomes.read()


def _join_updates_within_period(updates: DataFrame, calls: DataFrame) -> DataFrame:
    """Join updates to calls within the decision period, splitting skewed keys across tasks."""
    called_at = col("called_at")
    joined = join_skewed_lookup(updates, calls, SPEC.key, "inner")
    return joined.filter(
        col("decided_at").between(called_at, called_at + DECISION_PERIOD)
    )
