"""Jobs that upsert late-arriving outcomes and evaluate the model against them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, trunc, when

from propensity import campaign
from propensity.campaign import MODELLING_COLUMNS, SPEC, read_table
from propensity.models import Dataset, LogisticModel, Model
from propensity.models.comparison import evaluate_on_test
from propensity.operators.joins import KeyFilter, join_skewed_lookup
from propensity.operators.metrics import evaluate
from propensity.operators.ranking import latest_per_key
from propensity.operators.reshape import union_tagged
from propensity.plans.scoring import scored_open_calls
from propensity.runtime import run_concurrently, materialize
from propensity.sources.output import OutputFolder
from propensity.sources.upserts import CachedBaseSubset, UpsertTable

__all__ = ["later_outcome_check", "merge_outcomes", "retrain_after_outcomes"]

# The latest decision for a call takes precedence, with ties broken by the highest update id.
DECISION_ORDER = ("decided_at", "update_id")
MERGE_METADATA_COLUMNS = ("first_y", "inserted", "decision")


def merge_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert outcomes into the stored history: update labels and insert newly labelled open calls.

    The first run initialises ``history`` with the labelled calls. Each merge appends only the
    changed rows. Updates with an invalid label or an unknown call id are written to ``set_aside``.
    ``change_kind`` is relative to the initial history snapshot, so rerunning the merge is
    idempotent.
    """
    output = OutputFolder(spark, output_dir)
    initial_history = init_history(read_table(spark, data_dir, "bank_calls"))
    history = UpsertTable(
        output, "history", initial_history.schema, SPEC.key, ["decision"]
    )
    is_first_run = not output.has(history.name)
    if is_first_run:
        history.merge(initial_history)

    updates = read_table(spark, data_dir, "outcome_updates")
    key_filter = KeyFilter.of(updates, SPEC.key)
    open_calls = key_filter.may_match(read_table(spark, data_dir, "open_calls"))
    calls = materialize(with_open_calls(history.read_matching(key_filter), open_calls))
    publish_rejected = partial(
        output.publish, "set_aside", get_rejected_updates(calls, updates)
    )
    run_concurrently(
        spark,
        [partial(history.merge, get_changed_rows(calls, updates)), publish_rejected],
    )

    change_kind = (
        when(col("inserted"), "inserted")
        .when(col("y").eqNullSafe(col("first_y")), "unchanged")
        .otherwise("updated")
    )
    # On the first run, ``calls`` already contains every base row that a delta may replace.
    base_subset = (
        CachedBaseSubset(key_filter, calls.filter(~col("inserted")))
        if is_first_run
        else None
    )
    return (
        history.read(base_subset)
        .withColumn("change_kind", change_kind)
        .drop(*MERGE_METADATA_COLUMNS)
    )


def later_outcome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model by month on open calls that are absent from the history."""
    history_ids = read_table(spark, data_dir, "bank_calls").select(SPEC.key).distinct()
    outcomes = get_latest_outcomes(read_table(spark, data_dir, "outcome_updates"))
    out_of_sample_scores = (
        scored_open_calls(spark, data_dir, "called_at")
        .join(history_ids, SPEC.key, "left_anti")
        .join(outcomes, SPEC.key, "left")
        .select(
            trunc("called_at", "month").alias("call_month"),
            SPEC.label().alias("label"),
            "probability",
        )
    )
    return evaluate(materialize(out_of_sample_scores), ["call_month"]).select(
        "call_month",
        col("row_count").alias("scored_calls"),
        (col("yes_rows") + col("no_rows")).alias("settled_calls"),
        col("yes_rows").alias("yes_calls"),
        "auc",
        "accuracy",
    )


def retrain_after_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic model with new outcomes merged in, and compare it with the old one.

    Each call keeps its train/test assignment, so neither model is trained on the new test set.
    """
    calls = read_table(spark, data_dir, "bank_calls").select(*MODELLING_COLUMNS)

    def train(history: DataFrame) -> tuple[Model, Dataset]:
        data = Dataset.prepare(
            campaign.clean_calls(history.filter(campaign.is_valid())), SPEC
        )
        return LogisticModel.fit(data.training), data

    def retrain() -> tuple[Model, Dataset]:
        open_calls = read_table(spark, data_dir, "open_calls").select(
            SPEC.key, *SPEC.inputs
        )
        updates = read_table(spark, data_dir, "outcome_updates")
        history = init_history(calls)
        changed = get_changed_rows(with_open_calls(history, open_calls), updates)
        merged = latest_per_key(history.unionByName(changed), [SPEC.key], ["decision"])
        return train(materialize(merged.select(*MODELLING_COLUMNS)))

    (old_model, old_data), (new_model, new_data) = run_concurrently(
        spark, [partial(train, calls), retrain]
    )
    variants = {
        "old": (old_model, old_data.training),
        "new": (new_model, new_data.training),
    }
    return evaluate_on_test(variants, new_data.test_cells)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates labelled yes or no, dropping the arrival timestamp."""
    return updates.filter(SPEC.has_label()).select(
        SPEC.key, "update_id", "decided_at", "y"
    )


def get_latest_outcomes(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each call. A null ``decided_at`` sorts as earliest."""
    return latest_per_key(filter_valid_updates(updates), [SPEC.key], DECISION_ORDER)


def init_history(calls: DataFrame) -> DataFrame:
    """Add the metadata columns required by later merges to the labelled calls."""
    null_decision = lit(None).cast(
        "struct<decided_at: timestamp_ntz, update_id: bigint>"
    )
    metadata_columns = {
        "first_y": col("y"),
        "inserted": lit(False),
        "decision": null_decision,
    }
    return calls.withColumns(metadata_columns)


def with_open_calls(history: DataFrame, open_calls: DataFrame) -> DataFrame:
    """Add open calls flagged as ``inserted`` and deduplicate by key, preferring history rows."""
    insert_candidates = open_calls.withColumn("inserted", lit(True))
    combined = history.unionByName(insert_candidates, allowMissingColumns=True)
    with_priority = combined.withColumn("_in_history", ~col("inserted"))
    return latest_per_key(with_priority, [SPEC.key], ["_in_history"]).drop(
        "_in_history"
    )


def get_changed_rows(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply newer decisions to the output of ``with_open_calls`` and return only the updated rows.

    Each row stores the ``decision`` that set its label, so an out-of-order update cannot overwrite
    it. Both sides of the join have one row per call, even if the source tables contain duplicates.
    """
    latest_outcomes = get_latest_outcomes(updates).select(
        SPEC.key, col("y").alias("new_y"), struct(*DECISION_ORDER).alias("new_decision")
    )
    return (
        calls.join(latest_outcomes, SPEC.key)
        .filter(isnull("decision") | (col("new_decision") > col("decision")))
        .withColumns({"y": col("new_y"), "decision": col("new_decision")})
        .select(*calls.columns)
    )


def get_rejected_updates(calls: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct rejected updates with a ``reason``. ``calls`` must be unique by key."""
    has_valid_label = SPEC.has_label().eqNullSafe(True)
    unmatched = join_skewed_lookup(
        updates.filter(has_valid_label), calls, SPEC.key, "left_anti"
    ).distinct()
    unlabelled = updates.filter(~has_valid_label).distinct()
    return union_tagged(
        "reason", {"unusable_label": unlabelled, "unknown_call": unmatched}
    )
