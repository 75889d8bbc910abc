"""Document quality filtering using two heuristic rules and boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from propensity.llm.batches import iter_chunks
from propensity.llm.boosting import Forest, Settings
from propensity.llm.tables import arrow_function, text_or_empty, with_fields
from propensity.llm.text_statistics import STATISTICS, measure

Counts = Mapping[str, np.ndarray]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5
TRAINING_ROWS = 20_000
TEXT_BATCH_BYTES = 1 << 18

# Model features as (numerator, denominator, monotonic constraint). A constraint of -1 guarantees
# that a higher value never raises a document's score, regardless of the labels.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", +1),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    settings: Settings = Settings(),
) -> Forest:
    """Train on at most ``training_rows`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for poor. Other values and labels
    without a matching document are ignored, and conflicting labels resolve to 0. With no labels,
    the model accepts every document.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    stats = with_fields(labelled, _statistics_struct(lambda counts: {}, [])).drop(
        "text"
    )
    sample = stats.distinct().orderBy(*stats.columns).limit(training_rows).toArrow()
    counts = {name: sample[name].to_numpy() for name in STATISTICS}
    constraints = [constraint for _, _, constraint in FEATURES]
    return Forest.fit(
        feature_matrix(counts), sample["quality"].to_numpy(), constraints, settings
    )


def score_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``STATISTICS``, ``base_failed``, ``quality_score`` and ``kept``, without a shuffle.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and
    empty text) or over ``MAX_REPEAT_PERCENT`` of its words are in repeated n-grams. Otherwise it is
    kept if its model score is at least ``min_score``.
    """
    return with_fields(documents, _quality_struct(model, min_score))


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as kept, without adding columns."""
    return documents.filter(_quality_struct(model, min_score)["kept"])


def feature_matrix(counts: Counts) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )


def _quality_struct(model: Forest, min_score: float) -> Column:
    def score_batch(counts: Counts) -> Counts:
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probability(feature_matrix(counts))
        is_kept = ~base_failed & (score >= min_score)
        return {"base_failed": base_failed, "quality_score": score, "kept": is_kept}

    fields = ["base_failed boolean", "quality_score double", "kept boolean"]
    return _statistics_struct(score_batch, fields)


def _statistics_struct(
    derive: Callable[[Counts], Counts], derived_fields: list[str]
) -> Column:
    """Return a struct column of text statistics and the fields ``derive`` computes from them."""

    @arrow_function(
        ", ".join([*(f"{name} long" for name in STATISTICS), *derived_fields])
    )
    def compute_statistics(texts: pa.Array) -> pa.Array:
        chunk_counts = map(measure, iter_chunks(texts, TEXT_BATCH_BYTES))
        batches = [pa.record_batch(counts | derive(counts)) for counts in chunk_counts]
        return pa.concat_batches(batches).to_struct_array()

    return compute_statistics(text_or_empty())
