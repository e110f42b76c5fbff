"""Split texts into overlapping fragments by minimizer, so that equal windows get equal hashes.

A *window* is any substring of ``window`` bytes within one text. Its *minimizer* is the smallest
hash among its substrings of half that length. Adjacent windows usually share a minimizer, and a
run of such windows forms one *fragment*. Every window belongs to exactly one fragment, and all
other occurrences of it belong to fragments with the same hash (``mark``). See Roberts et al.,
"Reducing storage requirements for biological sequence comparison" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdbook.llm.arrays import segment_ids, concat_ranges

# Hashes are computed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Fragments(NamedTuple):
    """The start offset, window count and unsigned 64-bit hash (``mark``) of each fragment."""

    start: np.ndarray
    windows: np.ndarray
    mark: np.ndarray

    def take(self, indices: np.ndarray) -> Fragments:
        return Fragments(*(column[indices] for column in self))


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that combine single elements into ranges of ``width`` by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(width)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
            + hashes[step:]
        )
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _minimizers(data: np.ndarray, window: int) -> np.ndarray:
    min_hashes = _rolling_hashes(data, window - window // 2)
    for step in _doubling_steps(window // 2 + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return min_hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash, since minimum hashes are not uniformly distributed."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)
    return hashes


def split_fragments(data: np.ndarray, bounds: np.ndarray, window: int) -> Fragments:
    """Split concatenated texts into fragments of at most 1.5 times the window length."""
    if len(data) < window:
        return Fragments(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
    run_starts = [np.zeros(1, np.int64)]
    hashes = [_minimizers(data[:window], window)]
    for chunk_start in range(0, len(data) - window, _CHUNK_SIZE):
        min_hashes = _minimizers(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window], window
        )
        change_offsets = np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1
        run_starts.append(change_offsets + chunk_start)
        hashes.append(min_hashes[change_offsets])
    run_starts = np.concatenate(run_starts)
    hashes = np.concatenate(hashes)

    # Split runs at text boundaries. Also cap their length: periodic text never changes minimizer.
    splits = np.insert(run_starts, np.searchsorted(run_starts, bounds), bounds)
    hashes = np.insert(
        hashes,
        np.searchsorted(run_starts, bounds),
        hashes[np.searchsorted(run_starts, bounds) - 1],
    )
    text_ends = np.repeat(bounds[1:], np.diff(np.searchsorted(splits, bounds)))
    ends = np.minimum(splits[1 : len(text_ends) + 1], text_ends - window + 1)
    max_windows = window // 2 + 1
    fragment_counts = np.maximum(0, -((splits[: len(ends)] - ends) // max_windows))
    run_ids = segment_ids(fragment_counts)
    starts = splits[run_ids] + max_windows * concat_ranges(
        np.zeros_like(fragment_counts), fragment_counts
    )
    return Fragments(
        starts,
        np.minimum(max_windows, ends[run_ids] - starts),
        _mix_hashes(hashes[run_ids]),
    )


def expand_to_windows(data: np.ndarray, fragments: Fragments, window: int) -> Fragments:
    """Expand ``fragments`` into one fragment per window, hashed on all of the window's bytes."""
    starts = np.sort(concat_ranges(fragments.start, fragments.windows))
    window_hashes = np.empty(len(starts), np.uint64)
    for chunk_start in np.unique(starts // _CHUNK_SIZE) * _CHUNK_SIZE:
        in_chunk = slice(
            *np.searchsorted(starts, (chunk_start, chunk_start + _CHUNK_SIZE))
        )
        chunk_hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window], window
        )
        window_hashes[in_chunk] = chunk_hashes[starts[in_chunk] - chunk_start]
    return Fragments(starts, np.ones_like(starts), _mix_hashes(window_hashes))
