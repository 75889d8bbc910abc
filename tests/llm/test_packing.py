from itertools import groupby
from operator import attrgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propensity.llm import jobs
from propensity.llm.packing import (
    PackingCosts,
    find_optimal_cuts,
    pack,
    find_candidate_cuts,
    assemble_sequences,
)
from propensity.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    sort_by_id,
    generate_text,
    with_colliding_columns,
)

ROWS = EDGE_CASE_DOCUMENTS + [
    (100 + seed, generate_text(seed, 10 * seed)) for seed in range(60)
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(jobs.ID_TOKENIZER)


@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 12)), min_size=1, max_size=40)
)
@settings(derandomize=True, deadline=None, max_examples=300)
def test_optimal_cuts_minimize_total_cost(candidates):
    positions = np.cumsum([0, *(gap for gap, _ in candidates)])
    penalties = np.array([0, *(penalty for _, penalty in candidates)])
    min_costs = {0: 0}
    for end, penalty in zip(positions[1:], penalties[1:]):
        reachable = [
            (start, cost) for start, cost in min_costs.items() if end - start <= 9
        ]
        min_costs[end] = penalty + min(
            cost + 9 - (end - start) for start, cost in reachable
        )

    cuts = find_optimal_cuts(positions, penalties, 9)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and np.diff(cuts).max() <= 9
    padding = (9 - np.diff(cuts)).sum()
    assert (
        padding + penalties[np.isin(positions, cuts)].sum() == min_costs[positions[-1]]
    )


def test_only_long_sentences_can_be_split():
    costs = PackingCosts(window=64, between_sentences=3, inside_sentence=20)
    positions, penalties = find_candidate_cuts(
        np.array([0, 25, 65]), np.array([5, 25]), costs
    )
    assert dict(zip(positions, penalties)) == {0: 0, 5: 3, 25: 0, 41: 20, 57: 20, 65: 0}


@pytest.mark.parametrize("window", [5, 256])
def test_sequences_contain_every_token_once_in_order(spark, tokenizer_file, window):
    documents = with_colliding_columns(make_documents_df(spark, ROWS))
    packed = pack(
        documents, tokenizer_file, 1, PackingCosts(window), block_bytes=30_000
    )
    segments = packed.sort("sequence_id", "offset").collect()
    assert len({segment.sequence_id >> 32 for segment in segments}) > 1
    for _, sequence_segments in groupby(segments, attrgetter("sequence_id")):
        sequence_length = 0
        for segment in sequence_segments:
            assert segment.offset == sequence_length and segment.length > 0
            sequence_length += segment.length
        assert sequence_length <= window

    tokenizer = Tokenizer.from_file(tokenizer_file)
    segment_iter = iter(segments)
    for doc_id, text in sort_by_id(ROWS):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        actual = []
        while len(actual) < len(expected):
            segment = next(segment_iter)
            assert (segment.doc_id, segment.start) == (doc_id, len(actual))
            assert segment.doc_tokens == len(expected)
            actual += np.frombuffer(segment.token_ids, "<u4").tolist()
        assert actual == expected
    assert next(segment_iter, None) is None


def test_packing_is_independent_of_input_order_and_partitioning(
    spark, tokenizer_file, configure
):
    expected = collect_multiset(
        pack(make_documents_df(spark, ROWS), tokenizer_file, 1, block_bytes=30_000)
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    shuffled = make_documents_df(spark, ROWS[::-1]).repartition(5)
    assert (
        collect_multiset(pack(shuffled, tokenizer_file, 1, block_bytes=30_000))
        == expected
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer_file):
    for word_count, expected_length in [(3, 4), (4, 16)]:
        segments = pack(
            make_documents_df(spark, [(1, "a " * word_count)]),
            tokenizer_file,
            1,
            PackingCosts(16),
        )
        [sequence] = assemble_sequences(segments, pad_id=9, window=16).collect()
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert ids[word_count:] == [1] + [9] * (expected_length - word_count - 1)


def test_empty_input_produces_no_segments(spark, tokenizer_file):
    assert pack(make_documents_df(spark, []), tokenizer_file, 1).count() == 0


def test_packing_job_padding_is_under_one_percent(spark, sample_dir):
    segments = jobs.packing_plan(spark, sample_dir).toPandas()
    assert segments.length.sum() > 0.99 * 2048 * segments.sequence_id.nunique()
