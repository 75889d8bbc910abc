"""A run-length Burrows-Wheeler transform (BWT) index with streaming matching statistics.

Repetitive text has few runs of equal symbols in its BWT. The index stores one entry per run and
samples the suffix array only at run boundaries (Gagie, Navarro and Prezza, 2018). Each string is
streamed through the index backwards. While its row is inside a run, the match with the adjacent
row grows by one; at a run boundary, the sample from the nearest run of the same symbol identifies
the next best match (Boucher et al., "PHONI", 2021).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from propensity.llm.batches import lengths_to_offsets

ALPHABET = 256
# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 1 << 21
MAX_STRIDE = 128


@dataclass(frozen=True)
class RunLengthIndex:
    """An index over several collections of byte strings, with one BWT per collection.

    ``text`` holds the concatenated strings, each with a unique terminator at ``ends`` so that no
    match crosses a string boundary. ``end_rows`` holds the terminators' BWT rows. The other arrays
    have one entry per run; run symbols are offset so that collections never share a symbol.
    """

    text: np.ndarray
    ends: np.ndarray
    end_rows: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, collection_bounds: np.ndarray
    ) -> RunLengthIndex:
        """Index the strings delimited by ``offsets``, grouped by ``collection_bounds``."""
        count = len(offsets) - 1
        text = np.insert(
            data.astype(np.int32), offsets[1:], ALPHABET + np.arange(count)
        )
        starts = offsets + np.arange(count + 1)
        runs, end_rows = [], []
        for collection_id, (first, stop) in enumerate(pairwise(collection_bounds)):
            base = starts[first]
            collection_text = text[starts[first] : starts[stop]]
            suffixes = suffix_array(collection_text)
            bwt = collection_text[suffixes - 1]
            heads = np.flatnonzero(np.diff(bwt, prepend=-1))
            tails = np.append(heads[1:], len(collection_text)) - 1
            symbols = bwt[heads].astype(np.int64) + collection_id * (ALPHABET + count)
            samples = base + suffixes[heads], base + suffixes[tails]
            runs.append([symbols, tails - heads + 1, *samples])
            # Terminators sort after all byte values, in string order.
            end_rows.append(np.arange(starts[stop] - (stop - first), starts[stop]))
        return cls(
            text,
            starts[1:] - 1,
            np.concatenate(end_rows),
            *map(np.concatenate, zip(*runs)),
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each ``text`` position.

        A substring is repeated if it also starts at another position in the same collection. All
        strings are streamed together, one symbol per step.
        """
        bounds = lengths_to_offsets(self.run_lengths)
        find_run = _RunFinder(bounds)
        lf_offsets, match_above, match_below = self._transitions(bounds)

        lengths = np.diff(self.ends, prepend=-1) - 1
        longest_first = np.argsort(-lengths)
        row = self.end_rows[longest_first]
        position = self.ends[longest_first]
        above = below = np.zeros(len(row), np.int64)
        statistics = np.zeros(len(self.text), np.int32)
        for num_active in len(row) - np.cumsum(np.bincount(lengths))[:-1]:
            row = row[:num_active]
            position = position[:num_active] - 1
            run = find_run(row)
            above = np.where(
                row == bounds[run], match_above[run], above[:num_active] + 1
            )
            below = np.where(
                row + 1 == bounds[run + 1], match_below[run], below[:num_active] + 1
            )
            statistics[position] = np.maximum(above, below)
            row = row + lf_offsets[run]
        return statistics

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (string index, start, end) of spans covered by matches of at least ``min_length``."""
        bounds = np.flatnonzero(
            np.diff(self.matching_statistics() >= min_length, prepend=False)
        )
        start, stop = bounds[0::2], bounds[1::2]
        string_index = np.searchsorted(self.ends, start)
        base = np.append(0, self.ends + 1)[string_index]
        return string_index, start - base, stop - base + min_length - 1

    def _transitions(
        self, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's LF-mapping offset and the new match lengths at its two boundaries."""
        count = len(self.run_symbols)
        order = np.sort(self.run_symbols * count + np.arange(count)) % count
        lf_offsets, match_above, match_below = np.zeros((3, count), np.int32)
        lf_offsets[order] = (
            lengths_to_offsets(self.run_lengths[order])[:-1] - bounds[order]
        )

        same_symbol = np.diff(self.run_symbols[order]) == 0
        upper = order[:-1][same_symbol]
        lower = order[1:][same_symbol]
        lcp = _common_prefix_lengths(
            self.text, self.last_samples[upper], self.first_samples[lower]
        )
        match_below[upper] = match_above[lower] = lcp + 1
        return lf_offsets, match_above, match_below


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique terminator.

    Each pass sorts by a key that packs the position with as many previous-pass ranks as will fit.
    """
    size = len(text)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A collection may hold {MAX_SYMBOLS} symbols, not {size}")
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = text.astype(np.uint64)
    max_rank = int(text.max())
    depth = 1
    while True:
        rank_bits = max_rank.bit_length()
        num_fields = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for field in range(1, num_fields):
            keys <<= rank_bits
            keys[: -field * depth] |= ranks[field * depth :]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        keys >>= position_bits
        sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1])
        max_rank = int(sorted_ranks[-1])
        if max_rank == size - 1:
            return order
        ranks[order] = sorted_ranks.view(np.uint64)
        depth *= num_fields


class _RunFinder:
    """Map BWT rows to run indices using rank queries on a bit vector of run starts."""

    def __init__(self, bounds: np.ndarray):
        is_run_start = np.zeros(bounds[-1] + -bounds[-1] % 64, np.uint8)
        is_run_start[bounds[:-1]] = 1
        self.words = np.packbits(is_run_start, bitorder="little").view("<u8")
        self.last_before = lengths_to_offsets(np.bitwise_count(self.words)) - 1

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        word = rows >> 6
        prefix_bits = self.words[word] << (~rows & 63).view(np.uint64)
        return self.last_before[word] + np.bitwise_count(prefix_bits)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct suffix positions."""
    padded = np.pad(text, (0, MAX_STRIDE))
    lengths = np.zeros(len(left), np.int64)
    pending, stride = np.arange(len(left)), 8
    while len(pending):
        windows = sliding_window_view(padded, stride)
        offsets = lengths[pending]
        mismatches = (
            windows[left[pending] + offsets] != windows[right[pending] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[pending] += np.where(all_equal, stride, first_mismatch)
        pending = pending[all_equal]
        stride = min(2 * stride, MAX_STRIDE)
    return lengths
