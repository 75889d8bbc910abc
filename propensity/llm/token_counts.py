"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass over
those matches keeps only the best path's score and token count at each position, so no lattice,
backpointers or token list are needed.

Tie-breaking and unknown characters follow the unigram model of the ``tokenizers`` library: scores
are summed in double precision; ties go to the path with the longer last piece; and an
out-of-vocabulary character scores ``UNKNOWN_PENALTY`` below the lowest-scoring piece.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from propensity.llm.tables import arrow_function, text_or_empty

UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 40
WORD = re.compile("▁+[^▁]*|[^▁]+")


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, using the pieces, scores and normalizer of a SentencePiece model file.

    A null or empty text has zero tokens. An unknown character counts as one token per UTF-8 byte if
    the model has byte fallback; otherwise each run of unknown characters counts as one token.
    """
    model = Path(model_file).read_bytes()

    @arrow_function("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter_for(model)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return documents.withColumn("n_tokens", count(make_valid_utf8(text_or_empty())))


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation of a string."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, text: str) -> int:
        # Matches are ordered by end position, then longest first, so ties go to the longest piece.
        matches = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            unknown_matches = [
                (pos, None)
                for pos, char in enumerate(text)
                if char not in self.characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        unknown_run_end = None
        for last_pos, piece in matches:
            end = last_pos + 1
            length, score = piece or (1, self.unknown_score)
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if piece:
                    token_counts[end] = token_counts[end - length] + 1
                elif self.byte_fallback:
                    token_counts[end] = token_counts[last_pos] + len(
                        text[last_pos].encode()
                    )
                else:
                    token_counts[end] = token_counts[last_pos] + (
                        unknown_run_end != last_pos
                    )
                    unknown_run_end = end
        return token_counts[-1]


class _TextCounter(dict):
    """Counts tokens word by word and caches the counts, unless a piece can span two words."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(id_): processor.get_score(id_)
            for id_ in ids
            if not any(is_special(id_) for is_special in special_checks)
        }
        self.counter = UnigramCounter(scores, any(map(processor.is_byte, ids)))
        self.wordwise = "▁" in scores and all(map(WORD.fullmatch, scores))

    def count(self, text: str) -> int:
        text = self.processor.normalize(text)
        if not self.wordwise:
            return self.counter.count(text)
        return sum(map(self.__getitem__, map(re.Match.group, WORD.finditer(text))))

    def __missing__(self, word: str) -> int:
        count = self.counter.count(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


@lru_cache(maxsize=1)
def _counter_for(model: bytes) -> _TextCounter:
    return _TextCounter(model)
