"""Tokenize text with a ``tokenizers`` file, caching IDs per word when results are identical."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1_250_000
TEXTS_PER_CALL = 2048
ID_LISTS = pa.list_(pa.uint32())

# Normalizers that never operate across whitespace, and pre-tokenizers that discard it.
WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir`` (default: the TOKENIZER_DIR env variable)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    A few frequent words make up most of a corpus. If the tokenizer processes whitespace-delimited
    words independently, each distinct word is tokenized once and its IDs are cached. Otherwise,
    texts are tokenized in full.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.wordwise = _is_wordwise(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)
        self._idle = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, with ``end_id`` after each text, and the text offsets."""
        if self.wordwise:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = pc.dictionary_encode(words.flatten())
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = id_lists.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            id_lists = self._tokenize(texts)
            offsets = id_lists.offsets.to_numpy()
        # Arrow's pool would otherwise retain its hash table memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct words in the LRU cache, tokenizing only the misses."""
        if len(self._words) > REMEMBERED_WORDS:
            retained = np.argsort(self._idle, kind="stable")[
                : REMEMBERED_WORDS * 3 // 4
            ]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._idle = self._idle[retained]

        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._idle = np.pad(
            np.where(input_indices >= 0, 0, self._idle + 1), (0, len(misses))
        )
        return self._ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        id_lists = [pa.array([], ID_LISTS)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts.slice(start, TEXTS_PER_CALL).to_pylist()
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            id_lists.append(pa.array([encoding.ids for encoding in encoded], ID_LISTS))
        return pa.concat_arrays(id_lists)


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the IDs between consecutive offsets as little-endian uint32 byte strings."""
    byte_offsets = (4 * offsets).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _is_wordwise(config: dict) -> bool:
    normalizers = _steps(config["normalizer"], "normalizers")
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step == COLLAPSE_WHITESPACE or step["type"] in WORDWISE_NORMALIZERS
            for step in normalizers
        )
        and bool(pre_tokenizers)
        and (
            pre_tokenizers[0] == WORD_PRE_TOKENIZER
            or pre_tokenizers[0]["type"] in WHITESPACE_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
