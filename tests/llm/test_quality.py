import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm.boosting import Forest
from propensity.llm.quality import drop_low_quality, fit_quality_model, score_quality
from propensity.llm.tables import read_table
from propensity.llm.text_statistics import measure
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)

BASE_FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_features(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.text("a é#\n \r\x85", max_size=60), min_size=1, max_size=6))
@settings(derandomize=True, deadline=None, max_examples=500)
def test_text_statistics_match_brute_force(texts):
    stats = measure(pa.array(["not wanted", *texts])[1:])
    assert list(zip(*(stats[name] for name in BASE_FEATURES))) == list(
        map(reference_quality_features, texts)
    )


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(2)
    features = rng.random((4000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 2
    labels = (signal > rng.normal(0, 0.2, len(signal))).astype(int)
    unconstrained, constrained = (
        Forest.fit(features, labels, constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.9
    for feature, direction in enumerate([1, -1]):
        perturbed = features.copy()
        perturbed[:, feature] += direction * rng.random(len(perturbed)) / 3
        assert (
            unconstrained.probability(perturbed) - unconstrained.probability(features)
        ).min() < -0.1
        delta = constrained.probability(perturbed) - constrained.probability(features)
        assert delta.min() > -1e-12 and delta.max() > 0.1


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(3).random((200, 2))
    forest = Forest.fit(features, (features.sum(axis=1) > 1).astype(int), [1, 0])

    def get_leaf_value(row, node):
        while forest.left[node] != node:
            goes_left = row[forest.feature[node]] <= forest.threshold[node]
            node = (forest.left if goes_left else forest.right)[node]
        return forest.value[node]

    leaf_sums = np.array(
        [sum(get_leaf_value(row, root) for root in forest.roots) for row in features]
    )
    assert np.allclose(
        forest.probability(features), 1 / (1 + np.exp(-forest.bias - leaf_sums))
    )


def test_model_predicts_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents_df, labels_df.where("doc_id % 2 = 0"))
    scored_df = score_quality(documents_df, model)
    holdout_pdf = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert ((holdout_pdf.quality_score >= 0.5) == holdout_pdf.quality).mean() > 0.95
    retention_by_label = (
        holdout_pdf[~holdout_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.2


def test_edge_case_rows_and_base_rule_boundaries(spark):
    def make_unique_words(count):
        return " ".join(f"w{number}" for number in range(count))

    boundary_rows = [
        (20, make_unique_words(49)),
        (21, make_unique_words(50)),
        (22, "a " * 30 + make_unique_words(30)),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_rows,
        (23, "a " * 31 + make_unique_words(30)),
    ]
    documents_df = with_colliding_columns(make_documents_df(spark, rows))
    labels_df = create_dataframe(
        spark, [(None, 0), (8, None), (8, 1), (8, 1), (9, 7), (99, 0)], LABEL_SCHEMA
    )
    model = fit_quality_model(documents_df, labels_df)

    expected = Counter()
    for doc_id, text in rows:
        features = reference_quality_features(text or "")
        base_failed = features[0] < 50 or 2 * features[4] > features[0]
        expected[doc_id, *features, base_failed, not base_failed] += 1
    scored_df = score_quality(documents_df, model)
    filtered_df = drop_low_quality(documents_df, model)
    assert (
        collect_multiset(
            scored_df.select("doc_id", *BASE_FEATURES, "base_failed", "kept")
        )
        == expected
    )
    assert collect_multiset(filtered_df.select("doc_id")) == collect_multiset(
        scored_df.where("kept").select("doc_id")
    )
    assert_colliding_columns_preserved(scored_df, replaced=["n_words", "kept"])
    assert_colliding_columns_preserved(filtered_df)


def test_model_fit_on_empty_input_rejects_no_documents(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    assert (
        drop_low_quality(
            make_documents_df(spark, [(1, generate_text(1, 60))]), model
        ).count()
        == 1
    )
