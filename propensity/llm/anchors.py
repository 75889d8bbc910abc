"""Split texts into overlapping segments so that identical windows shuffle to the same partition.

A window's anchor (its minimizer) is the smallest hash among its ``choices`` equal-length
substrings, and depends only on the window's bytes. Adjacent windows usually share an anchor, and a
run of them forms a segment. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from propensity.llm.batches import expand_counts

WINDOWS_AT_ONCE = 1 << 15
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index, start within that text, length and anchor.

    Texts are delimited by ``offsets``. A segment contains at most ``choices`` windows. If a window
    occurs twice, at least two segments have its anchor, even when the occurrences overlap.
    """
    breaks, anchors = _anchor_changes(data, offsets, window, choices)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([breaks, offsets[:-1], stops]))
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1

    run_idx, part_idx = expand_counts(
        np.where(starts < stops[text_idx], -(-sizes // choices), 0)
    )
    starts = starts[run_idx] + part_idx * choices
    text_idx = text_idx[run_idx]
    lengths = np.minimum(sizes[run_idx] - part_idx * choices, choices) + window - 1
    segment_anchors = anchors[np.searchsorted(breaks, starts, "right") - 1]
    return text_idx, starts - offsets[text_idx], lengths, segment_anchors.view(np.int64)


def _anchor_changes(
    data: np.ndarray, offsets: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows that start a segment."""
    breaks = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for base in range(0, len(data) - window + 1, WINDOWS_AT_ONCE):
        # Include one extra window to detect an anchor change at the chunk boundary.
        hashes = data[base : base + WINDOWS_AT_ONCE + window] * MULTIPLIER
        for shift in _doubling_shifts(window - choices + 1):
            hashes = (hashes[:-shift] * MULTIPLIER) ^ hashes[shift:]
        min_hashes = hashes
        for shift in _doubling_shifts(choices):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

        same_anchor = min_hashes[1:] == min_hashes[:-1]
        changes = np.flatnonzero(~same_anchor)
        # If the anchor is unchanged after its substring leaves the window, it must occur again.
        repeats = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == min_hashes[:-1])
        )
        runs = np.searchsorted(changes, repeats) + np.searchsorted(
            offsets, base + repeats, "right"
        )
        first_repeats = repeats[np.diff(runs, prepend=-1) > 0]
        chunk_breaks = np.sort(np.concatenate([changes, first_repeats])) + 1
        chunk_breaks = chunk_breaks if base else np.append(0, chunk_breaks)
        breaks.append(base + chunk_breaks)
        anchors.append(min_hashes[chunk_breaks])
    return np.concatenate(breaks), np.concatenate(anchors)


def _doubling_shifts(span: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each entry covers ``span`` elements."""
    covered = 1
    while covered < span:
        shift = min(covered, span - covered)
        yield shift
        covered += shift
