from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from propensity.llm.jobs import COUNT_TOKENIZER
from propensity.llm.token_counts import UnigramCounter, count_tokens
from propensity.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    with_colliding_columns,
)

# Use a small alphabet and integer scores so that segmentations often tie.
SCORES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-4, -1).map(float), min_size=1
)


def make_unigram_model(scores, byte_fallback):
    fallback_pieces = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback),
    ]
    return Unigram(
        [*((piece, 0.0) for piece in fallback_pieces), *scores.items()],
        0,
        byte_fallback,
    )


@given(SCORES, st.text("abé語", max_size=30), st.booleans())
@settings(derandomize=True, deadline=None, max_examples=1500)
def test_counts_match_reference_tokenizer_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    tokens = make_unigram_model(scores, byte_fallback).tokenize(text)
    assert UnigramCounter(scores, byte_fallback).count(text) == len(tokens)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cde": -2.0, "abc": -2.0, "de": -2.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcde") == 3


def test_document_token_counts_match_full_text_tokenization(spark, sample_dir):
    model_file = tokenizer_path(COUNT_TOKENIZER)
    processor = SentencePieceProcessor(model_file=model_file)
    normal_piece_ids = [
        id_ for id_ in range(3, processor.vocab_size()) if not processor.is_byte(id_)
    ]
    model = make_unigram_model(
        dict(
            zip(
                processor.id_to_piece(normal_piece_ids),
                processor.get_score(normal_piece_ids),
            )
        ),
        True,
    )
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (0, "  runs   of ▁ spaces  "),
        *enumerate(sample_texts),
    ]

    counts_df = count_tokens(
        with_colliding_columns(make_documents_df(spark, rows)), model_file
    )
    expected = [
        (id_, len(model.tokenize(processor.normalize(text or ""))))
        for id_, text in rows
    ]
    assert collect_multiset(counts_df.select("doc_id", "n_tokens")) == Counter(expected)
    assert_colliding_columns_preserved(counts_df, replaced=["n_tokens"])
    assert count_tokens(make_documents_df(spark, []), model_file).collect() == []
