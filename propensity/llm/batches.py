"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and each string's offset into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand element counts into each element's parent index and position within that parent."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - lengths_to_offsets(counts)[parent_idx],
    )


def chunk_bounds(sizes: np.ndarray, max_size: int) -> np.ndarray:
    """Return boundaries of chunks of at most ``max_size``. An oversized item gets its own chunk."""
    offsets, bounds = lengths_to_offsets(sizes), [0]
    while (start := bounds[-1]) < len(sizes):
        bounds.append(
            max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_size, "right") - 1,
            )
        )
    return np.array(bounds)


def iter_chunks(strings: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes."""
    for start, stop in pairwise(chunk_bounds(byte_lengths(strings), chunk_bytes)):
        yield strings[start:stop]


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the row indices where the numeric keys change, bracketed by 0 and the row count."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by numeric keys so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = group_bounds(batch, keys)[-2]
        key_changed = pending and any(
            pending[-1][key][-1] != batch[key][0] for key in keys
        )
        if last_group_start or key_changed:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
