import math
import random
import re
from collections import Counter

import pytest

from propensity.llm import jobs, jobs_sql
from propensity.llm.decontamination import drop_contaminated, mark_contamination
from propensity.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_table, run_duckdb

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (2, generate_text(8, 120)[100:300]),
    (10, generate_text(8, 120)[100:300]),
    (10, generate_text(10, 90)[:200].replace(" ", "_")),
    (None, generate_text(11, 100)[-150:]),
    (3, "ONE!"),
    (4, "🙂🙂 İß"),
    (5, "one more word than that"),
    (6, None),
    (7, "?!"),
    (8, "σς"),
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(rows, items, containment=1.0):
    def is_match(span, window):
        if containment == 1:
            return span == window
        offsets = range(max(len(window) - 2, 1))
        trigram_matches = [span[i : i + 3] == window[i : i + 3] for i in offsets]
        return sum(trigram_matches) >= math.ceil(containment * len(trigram_matches))

    windows = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(words[start : start + len(window)], window):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def collect_contamination_stats(marked_df):
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in marked_df.collect()
    )


def test_edge_cases_match_brute_force(spark):
    documents = with_colliding_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    items = with_colliding_columns(create_dataframe(spark, ITEMS, ITEM_SCHEMA))
    expected = list(reference_contamination(EDGE_CASE_DOCUMENTS, ITEMS))
    marked_df = mark_contamination(documents, items)
    clean_df = drop_contaminated(documents, items)
    assert collect_contamination_stats(marked_df) == Counter(expected)
    assert collect_multiset(clean_df.select("doc_id")) == Counter(
        row[:1] for row in expected if not row[2]
    )
    assert_colliding_columns_preserved(marked_df, replaced=["n_words", "spans"])
    assert_colliding_columns_preserved(clean_df)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_near_duplicates_match_brute_force_without_broadcast(
    spark, monkeypatch, configure, containment
):
    monkeypatch.setattr("propensity.llm.tables.MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices("aAb", k=n))) for n in range(60)]
    items = [(n, "-".join(rng.choices("ab", k=n))) for n in range(6, 15)]
    benchmark = create_dataframe(spark, items, ITEM_SCHEMA)
    marked_df = mark_contamination(
        make_documents_df(spark, rows), benchmark, min_containment=containment
    )
    assert collect_contamination_stats(marked_df) == Counter(
        reference_contamination(rows, items, containment)
    )


def test_empty_tables(spark):
    items = create_dataframe(spark, ITEMS, ITEM_SCHEMA)
    empty_items = create_dataframe(spark, [], ITEM_SCHEMA)
    assert mark_contamination(make_documents_df(spark, []), items).collect() == []
    assert collect_contamination_stats(
        mark_contamination(make_documents_df(spark, [(1, "a b")]), empty_items)
    ) == {(1, 2, 0, ()): 1}


def test_benchmark_overlap_job_matches_sql(spark, sample_dir):
    expected = run_duckdb(sample_dir, jobs_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(jobs.benchmark_overlap(spark, sample_dir), expected)
