"""Find maximal repeats in short byte strings using an enhanced suffix array.

Implements the bottom-up traversal of the longest common prefix (LCP) interval tree from
Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from holdbook.llm.arrays import (
    sizes_to_bounds,
    to_binary_array,
    byte_view,
    segment_ids,
    concat_ranges,
)

_ROWS_PER_BATCH = 2**13
_NO_BYTE = -1


class Occurrences(NamedTuple):
    """Occurrences of all repeats. Repeat ``i`` occupies the slice ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    length: np.ndarray
    text: np.ndarray
    offset: np.ndarray


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i : i + width]``, zero-padded past the end."""
    return sliding_window_view(np.concatenate((data, np.zeros(width, np.uint8))), width)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping slices of ``data`` into a binary array."""
    width = int(lengths.max(initial=1))
    windows = _sliding_windows(data, width)
    masks = np.tri(width + 1, width, -1, dtype=bool)
    bounds = sizes_to_bounds(lengths)
    buffer = np.empty(bounds[-1], np.uint8)
    for start in range(0, len(starts), _ROWS_PER_BATCH):
        end = min(start + _ROWS_PER_BATCH, len(starts))
        buffer[bounds[start] : bounds[end]] = windows[starts[start:end]][
            masks[lengths[start:end]]
        ]
    return to_binary_array(buffer, bounds)


def _lcp_array(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and the next, with zero for the last."""
    windows = _sliding_windows(data, int(lengths.max(initial=0)) + 1)
    lcp = np.minimum(lengths, np.append(lengths[1:], 0))
    for start in range(0, len(starts) - 1, _ROWS_PER_BATCH):
        suffixes = windows[starts[start : start + _ROWS_PER_BATCH + 1]]
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        batch_lcp = lcp[start : start + len(mismatches)]
        np.minimum(batch_lcp, mismatches.argmax(axis=1), out=batch_lcp)
    return lcp


def _left_diverse_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, first, last)`` for each left-diverse LCP interval.

    An LCP interval is a maximal run of suffixes sharing a prefix of ``length`` bytes, so that
    prefix is right-maximal. It is also left-maximal if the suffixes' ``prev_bytes`` differ.
    """
    # An interval is left-diverse if change_counts[last] > change_counts[first].
    change_counts = sizes_to_bounds(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _NO_BYTE)
    )
    # Prune top-level intervals that are not left-diverse, since none of their children can be.
    top_level_bounds = np.append(0, np.flatnonzero(lcp == 0) + 1)
    firsts = top_level_bounds[:-1]
    lasts = top_level_bounds[1:] - 1
    is_diverse = change_counts[lasts] > change_counts[firsts]
    ranks = concat_ranges(firsts[is_diverse], np.diff(top_level_bounds)[is_diverse])

    stack = [(0, 0, 0)]
    for rank, depth, changes in zip(
        ranks.tolist(), lcp[ranks].tolist(), change_counts[ranks].tolist()
    ):
        first, changes_at_first = rank, changes
        while stack[-1][0] > depth:
            length, first, changes_at_first = stack.pop()
            if changes > changes_at_first:
                yield length, first, rank
        if stack[-1][0] < depth:
            stack.append((depth, first, changes_at_first))


def find_maximal_repeats(
    texts: pa.Array, has_duplicates: np.ndarray, min_length: int
) -> Occurrences:
    """Find the maximal repeats of at least ``min_length`` bytes in ``texts``.

    Every text must be at least ``min_length`` bytes long. A text flagged in ``has_duplicates``
    represents several identical copies and is therefore a repeat itself. The start and end of each
    text act as unique sentinels that match no byte and no other text boundary.
    """
    data, bounds = byte_view(texts)
    suffix_counts = np.diff(bounds) - min_length + 1
    starts = concat_ranges(bounds[:-1], suffix_counts)
    text_ids = segment_ids(suffix_counts)
    lengths = bounds[text_ids + 1] - starts
    order = (
        pc.sort_indices(substrings(data, starts, lengths)).to_numpy().astype(np.int64)
    )

    # List the full-text suffix of a duplicated text twice to create the interval its copies would share.
    is_full_text = starts == bounds[text_ids]
    order = np.repeat(order, 1 + (is_full_text & has_duplicates[text_ids])[order])
    lcp = _lcp_array(data, starts[order], lengths[order])
    lcp[lcp < min_length] = 0
    prev_bytes = np.where(is_full_text, _NO_BYTE, data[starts - 1].astype(np.int16))[
        order
    ]
    length, first, last = np.fromiter(
        _left_diverse_intervals(lcp, prev_bytes), (np.int64, 3)
    ).T

    is_original = np.diff(order, prepend=-1) != 0
    rank = np.cumsum(is_original) - 1
    sizes = rank[last] - rank[first] + 1
    suffixes = order[is_original][concat_ranges(rank[first], sizes)]
    match_text_ids = text_ids[suffixes]
    return Occurrences(
        sizes_to_bounds(sizes),
        np.repeat(length, sizes),
        match_text_ids,
        starts[suffixes] - bounds[match_text_ids],
    )
