from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

FRAGMENTS = [*" \t\n\r\x0b\x1c\x85 ́'.<|1AİΣé語", "'s", "ab", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    encoder = Encoder(Path(tokenizer_path(request.param)).read_text(encoding="utf-8"))
    assert encoder.wordwise == request.param.startswith("word")
    return encoder


def assert_same_ids(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        expected_ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert token_ids[start:end].tolist() == [*expected_ids, 7]


@given(TEXTS)
@settings(derandomize=True, deadline=None, max_examples=300)
def test_token_ids_match_full_text_tokenization(encoder, texts):
    assert_same_ids(encoder, texts)


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr("propensity.llm.tokenizing.REMEMBERED_WORDS", 100)
    for seed in range(5):
        assert_same_ids(
            encoder, [generate_text(seed, 200), generate_text(seed + 1, 200)]
        )
    assert_same_ids(encoder, [text or "" for _, text in EDGE_CASE_DOCUMENTS])
