"""Pack documents into training sequences in document id order.

Cutting the token stream has no penalty between documents, a small one between sentences and a
larger one inside a long sentence. Dynamic programming finds the cuts that minimize padding plus
penalties. It is solved exactly for each chunk of ``CHUNK_BYTES`` of text, which bounds task memory
at the cost of one partially filled sequence in several hundred.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from propensity.llm.batches import (
    byte_lengths,
    expand_counts,
    group_bounds,
    rebatch_by_group,
)
from propensity.llm.blocks import BLOCK_BYTES, ordered_blocks
from propensity.llm.tables import ROW_OVERHEAD_BYTES, map_batches
from propensity.llm.tokenizing import encoder_for, serialize_ids

CHUNK_BYTES = 4 << 20
TRUNCATION_STRIDE = 16
SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_ids binary"
)


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and cut penalties, with penalties measured in padding tokens."""

    window: int = 2048
    between_sentences: int = 8
    inside_sentence: int = 48

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A sequence must hold at least one token")


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack documents and return one row per document piece, with exactly ``PIECE_SCHEMA``.

    ``start`` is the piece's token offset in its document and ``offset`` is that in its sequence.
    ``token_ids`` holds little-endian 32-bit ids. Sequence ids increase in document order, with gaps
    between blocks. Every row is packed, including duplicates; null or empty text encodes to just
    ``end_id``, and null ids sort first. Ties between cuts are broken in favour of the later one.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    pack_block = partial(_pack_block, definition=definition, end_id=end_id, costs=costs)
    return ordered_blocks(documents, block_bytes).transform(
        map_batches, pack_block, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = PackingCosts.window
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and padded ``token_ids``.

    A sequence is padded to ``window`` unless its length is already a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "token_ids")))
    ids = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part.token_ids))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ids.alias("ids")
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded = rpad("ids", (4 * length).cast("int"), lit(pad_id.to_bytes(4, "little")))
    return sequences.select("sequence_id", "n_tokens", padded.alias("token_ids"))


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the minimum-cost subset of the ascending ``positions``, including the first and last.

    Tokens plus padding total ``window`` per sequence, so a position's cost is ``window`` plus its
    penalty plus the minimum cost within the preceding window. A monotonic queue tracks that
    minimum, so the search runs in linear time.
    """
    candidates, predecessors = positions.tolist(), [0]
    queue = deque([(0, candidates[0], 0)])
    for index, (position, penalty) in enumerate(
        zip(candidates[1:], penalties[1:].tolist()), 1
    ):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, predecessor = queue[0]
        cost += window + penalty
        predecessors.append(predecessor)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    path = [len(candidates) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


def find_candidate_cuts(
    document_bounds: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions, at most one window apart, and their penalties."""
    boundaries = np.sort(np.concatenate([document_bounds, sentence_ends]))
    gaps = np.diff(boundaries)
    stride = min(TRUNCATION_STRIDE, costs.window)
    is_long = gaps > min(costs.inside_sentence, costs.window)
    gap_index, step = expand_counts(np.where(is_long, -(-gaps // stride), gaps > 0))

    positions = np.append(boundaries[gap_index] + step * stride, boundaries[-1])
    penalties = np.append(
        np.where(step > 0, costs.inside_sentence, costs.between_sentences), 0
    )
    penalties[np.searchsorted(positions, document_bounds)] = 0
    return positions, penalties


def _pack_block(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, costs: PackingCosts
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    for chunk in _rebatch_by_size(batches):
        ids, bounds = encoder_for(definition).encode(chunk["text"], end_id)
        sentence_ends = (
            np.flatnonzero(_sentence_end_mask(definition).take(ids, mode="clip")) + 1
        )
        cuts = find_optimal_cuts(
            *find_candidate_cuts(bounds, sentence_ends, costs), costs.window
        )

        piece_bounds = np.union1d(bounds, cuts)
        doc_index = np.searchsorted(bounds, piece_bounds[:-1], "right") - 1
        sequence_index = np.searchsorted(cuts, piece_bounds[:-1], "right") - 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_index),
                "start": piece_bounds[:-1] - bounds[doc_index],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(bounds)[doc_index],
                "sequence_id": next_sequence_id + sequence_index,
                "offset": piece_bounds[:-1] - cuts[sequence_index],
                "token_ids": serialize_ids(ids, piece_bounds),
            }
        )
        next_sequence_id += len(cuts) - 1


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks by cumulative size, independent of input batch boundaries."""

    def with_chunk_ids() -> Iterator[pa.RecordBatch]:
        total_bytes = 0
        for batch in batches:
            sizes = byte_lengths(batch["text"]) + ROW_OVERHEAD_BYTES
            starts = total_bytes + np.cumsum(sizes) - sizes
            total_bytes += sizes.sum()
            yield batch.append_column("stretch", pa.array(starts // CHUNK_BYTES))

    for batch in rebatch_by_group(with_chunk_ids(), ["stretch"]):
        for start, stop in pairwise(group_bounds(batch, ["stretch"])):
            yield batch[start:stop]


@lru_cache(maxsize=1)
def _sentence_end_mask(definition: str) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that end a sentence."""
    vocabulary = encoder_for(definition).tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[[id_ for token, id_ in vocabulary.items() if SENTENCE_END.search(token)]] = (
        True
    )
    return mask
