import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm import anchors, jobs
from propensity.llm.batches import flat_bytes
from propensity.llm.repeats import mark_repeats, remove_repeats
from propensity.llm.run_length_index import RunLengthIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import sample_folder

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def reference_repeated_spans(texts, window_size):
    """Yield each text's maximal byte spans covered by repeated windows."""
    windows = [
        [text[pos : pos + window_size] for pos in range(len(text) - window_size + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    for text, text_windows in zip(texts, windows):
        is_repeated = np.zeros(len(text) + 1, bool)
        for pos, window in enumerate(text_windows):
            if counts[window] > 1:
                is_repeated[pos : pos + window_size] = True
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False)).tolist()
        yield tuple(zip(boundaries[0::2], boundaries[1::2]))


def word_spans(texts, window_size):
    return reference_repeated_spans(
        [tuple(text.split()) for text in texts], window_size
    )


def assert_spans_match_reference(marked_df, rows, window_size):
    expected_spans = reference_repeated_spans(
        [(text or "").encode() for _, text in rows], window_size
    )
    actual = [(row.doc_id, tuple(map(tuple, row.spans))) for row in marked_df.collect()]
    assert Counter(actual) == Counter(
        (doc_id, spans) for (doc_id, _), spans in zip(rows, expected_spans)
    )


@given(STRINGS, STRINGS)
@settings(derandomize=True, deadline=None)
def test_matching_statistics_agree_with_brute_force(first, second):
    expected = []
    for strings in (first, second):
        suffixes = [
            string[pos:] for string in strings for pos in range(len(string) + 1)
        ]
        for pos, suffix in enumerate(suffixes):
            others = suffixes[:pos] + suffixes[pos + 1 :]
            expected.append(
                max(
                    [
                        0,
                        *(
                            len(os.path.commonprefix([suffix, other]))
                            for other in others
                        ),
                    ]
                )
            )
    collection_offsets = np.cumsum([0, len(first), len(second)])
    index = RunLengthIndex.build(
        *flat_bytes(pa.array(first + second)), collection_offsets
    )
    assert index.matching_statistics().tolist() == expected


def test_each_duplicate_adds_one_run_to_index():
    def count_runs(num_copies):
        strings = pa.array([generate_text(1, 100)] * num_copies)
        return len(
            RunLengthIndex.build(
                *flat_bytes(strings), np.array([0, num_copies])
            ).run_lengths
        )

    assert count_runs(200) == count_runs(1) + 199


@given(STRINGS, st.integers(1, 8), st.integers(1, 8))
@settings(derandomize=True, deadline=None, max_examples=500)
def test_duplicate_windows_share_anchor_across_segments(
    texts, window_size, num_candidates
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "WINDOWS_AT_ONCE", 17)
        segments = anchors.split_into_segments(
            *flat_bytes(pa.array(texts)), window_size, min(num_candidates, window_size)
        )
    positions = []
    anchors_by_window = defaultdict(list)
    for text_index, start, length, anchor in zip(*segments):
        for pos in range(start, start + length - window_size + 1):
            positions.append((text_index, pos))
            anchors_by_window[texts[text_index][pos : pos + window_size]].append(anchor)
    assert positions == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]
    for window_anchors in anchors_by_window.values():
        assert len(set(window_anchors)) == 1 and (
            len(window_anchors) == 1 or (segments[3] == window_anchors[0]).sum() > 1
        )


def test_edge_case_rows_and_min_bytes_boundary(spark):
    passage = generate_text(40, 200).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"<{passage[:400]}>"),
        (21, f"[{passage[:400]}]"),
    ]
    rows += [(22, f"<{passage[400:799]}>"), (23, f"[{passage[400:799]}]")]
    rows += [(24, "y" * 400), (25, "z" * 401), (26, "q" * 300), (27, "q" * 300)]
    marked_df = mark_repeats(with_colliding_columns(make_documents_df(spark, rows)))
    assert_spans_match_reference(marked_df, rows, 400)
    assert_colliding_columns_preserved(marked_df, replaced=["spans"])


def test_finds_all_repeats_with_skewed_anchors(spark):
    passage = generate_text(50, 12)
    rows = [
        (n, generate_text(n, 4) + passage[n % 20 : 40 + n % 45] + generate_text(-n, 4))
        for n in range(300)
    ]
    rows += [(n, passage) for n in range(300, 450)] + [(450, "ab" * 900)]
    marked_df = mark_repeats(
        make_documents_df(spark, rows), min_bytes=40, max_index_bytes=400
    )
    assert_spans_match_reference(marked_df, rows, 40)


def test_removal_preserves_valid_utf8_and_drops_only_emptied_rows(spark):
    shared = "0123456789"
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"c©{shared}èd"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "ok"),
    ]
    deduplicated_df = remove_repeats(
        with_colliding_columns(make_documents_df(spark, rows)), min_bytes=10
    )
    expected = [(1, "ab"), (2, "cd"), (4, None), (5, ""), (6, "ok")]
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        expected
    )
    assert_colliding_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("max_index_bytes", [1 << 21, 1600])
def test_marks_51_word_passages_regardless_of_byte_length(spark, max_index_bytes):
    letters = [chr(code) for code in range(40, 91)]
    fifty_words = " ".join(letters[:0:-1])
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, f"so {' '.join(letters)} on"),
        (21, "\n ".join(letters)),
    ]
    rows += [(22, f"up {fifty_words} to"), (23, f"at {fifty_words} by")]
    marked_df = mark_repeats(
        make_documents_df(spark, rows), max_index_bytes=max_index_bytes, min_words=51
    )
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.word_spans))) for row in marked_df.collect()
    )
    expected_spans = word_spans([(text or "").encode() for _, text in rows], 51)
    assert actual == Counter(
        (doc_id, spans) for (doc_id, _), spans in zip(rows, expected_spans)
    )
    assert {(20, ((1, 52),)), (21, ((0, 51),)), (22, ()), (23, ())} <= set(actual)
    assert_spans_match_reference(marked_df, rows, 400)


def test_empty_input(spark):
    assert mark_repeats(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    data_dir = sample_folder("sf0.001")
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    texts = [text.encode() for text in documents["text"]]
    expected = Counter()
    reference_rows = zip(
        documents["doc_id"],
        texts,
        reference_repeated_spans(texts, 400),
        word_spans(texts, 51),
    )
    for doc_id, text, byte_spans, passage_spans in reference_rows:
        remaining_bytes = bytearray(text)
        for start, end in reversed(byte_spans):
            del remaining_bytes[start:end]
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        repeated_word_count = sum(end - start for start, end in passage_spans)
        expected[
            doc_id,
            len(text),
            len(text) - len(remaining_bytes),
            len(byte_spans),
            digest,
            repeated_word_count,
        ] += 1
    assert collect_multiset(jobs.repeated_passages(spark, data_dir)) == expected
