"""Exact text statistics, vectorized over batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Lines end at a line feed.

- ``n_words``, ``n_distinct_words``; ``n_short_words``: words of up to three characters
- ``word_chars``: total characters in words
- ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line
- ``n_repeat_words``: words covered by a word trigram that occurs more than once
- one count for each class in ``CHARACTER_CLASSES``
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensity.llm.batches import flat_bytes

REPEAT_WINDOW = 3
SHORT_WORD = 3
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_stops": ".?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text. The texts must not be null."""
    return _word_counts(texts) | _line_counts(texts) | _character_counts(texts)


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(word_lists.flatten()).to_numpy()
    text_indices, word_ids = _factorize_per_text(word_lists, lengths > 0)
    lengths = lengths[lengths > 0]

    # Word ids are never shared between texts, so an n-gram spanning two texts occurs only once.
    ngram_ids = word_ids
    for shift in range(1, REPEAT_WINDOW):
        ngram_ids = _number(ngram_ids[:-1] * len(word_ids) + word_ids[shift:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + shift] = True

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    return {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(lengths),
        "n_distinct_words": sum_per_text(_is_first_occurrence(word_ids)),
        "n_short_words": sum_per_text(lengths <= SHORT_WORD),
        "n_repeat_words": sum_per_text(in_repeated_ngram),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten())).to_numpy() > 0
    )
    text_indices, line_ids = _factorize_per_text(line_lists, has_word)
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_indices[~_is_first_occurrence(line_ids)], minlength=len(texts)
        ),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(chars.encode())] = class_id
    data, offsets = flat_bytes(texts)
    class_ids = np.frombuffer(
        data.tobytes().translate(class_by_byte.tobytes()), np.uint8
    )
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(CHARACTER_CLASSES, 1)
    }


def _factorize_per_text(
    string_lists: pa.ListArray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected string's text index and an integer code for its (text, string) pair."""
    text_indices = pc.list_parent_indices(string_lists).to_numpy()[mask]
    return text_indices, _number(
        text_indices * len(mask) + _number(string_lists.flatten())[mask]
    )


def _number(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
