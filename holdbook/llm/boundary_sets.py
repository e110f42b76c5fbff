"""A compressed offset set with rank and select, based on Roaring bitmaps (Lemire et al., 2016).

Offsets are partitioned by their high bits into chunks of 65,536. Each non-empty chunk uses the
smallest of three *containers*: a sorted array, a bitmap or a list of runs. The set stores the
containers' cumulative cardinalities, so a query is a binary search for the container followed by
a lookup within it. All queries are vectorized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from holdbook.llm.arrays import sizes_to_bounds, run_bounds

CHUNK_SIZE = 2**16
_WORD_BITS = 64


class ArrayContainer:
    """Sorted array for sparse chunks, using two bytes per offset."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)
        self.size = len(self._members)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks]


class BitmapContainer:
    """Bitmap for dense chunks: one bit per position, plus the cumulative count before each word."""

    def __init__(self, mask: np.ndarray):
        self._words = np.packbits(mask, bitorder="little").view("<u8")
        cum_counts = sizes_to_bounds(np.bitwise_count(self._words))
        self._before = cum_counts[:-1].astype(np.uint16)
        self.size = int(cum_counts[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(offsets, _WORD_BITS)
        lower_bits = (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & lower_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._before, ranks, "right") - 1
        bits = np.unpackbits(
            self._words[word, None].view(np.uint8), axis=1, bitorder="little"
        )
        before_target = bits.cumsum(axis=1) <= (ranks - self._before[word])[:, None]
        return word * _WORD_BITS + before_target.sum(axis=1)


class RunContainer:
    """Run-length encoding for consecutive offsets: each run's start and the count before it."""

    def __init__(self, mask: np.ndarray):
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        cum_counts = sizes_to_bounds(ends - starts)
        self._starts = starts.astype(np.uint16)
        self._before = cum_counts[:-1].astype(np.uint16)
        self.size = int(cum_counts[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run = np.maximum(np.searchsorted(self._starts, offsets, "right") - 1, 0)
        max_rank = np.append(self._before, self.size)[run + 1]
        return np.clip(offsets - self._starts[run] + self._before[run], 0, max_rank)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self._before, ranks, "right") - 1
        return ranks - self._before[run] + self._starts[run]


def _build_smallest_container(
    mask: np.ndarray,
) -> ArrayContainer | BitmapContainer | RunContainer:
    num_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    byte_sizes = {
        ArrayContainer: 2 * np.count_nonzero(mask),
        RunContainer: 4 * num_runs,
        BitmapContainer: CHUNK_SIZE // 8,
    }
    return min(byte_sizes, key=byte_sizes.get)(mask)


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield keys[order[start]], order[start:end]


class BoundarySet:
    """The set of offsets where a boolean mask is true, built from chunks of ``CHUNK_SIZE``."""

    def __init__(self, chunks: Iterable[np.ndarray]):
        by_chunk = {
            key: _build_smallest_container(mask)
            for key, mask in enumerate(chunks)
            if mask.any()
        }
        self.containers = list(by_chunk.values())
        self._bases = np.fromiter(by_chunk, np.int64) * CHUNK_SIZE
        self._before = sizes_to_bounds(
            np.array([c.size for c in self.containers], np.int64)
        )

    def __len__(self) -> int:
        return int(self._before[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Count the members strictly less than each offset."""
        container_ids = np.searchsorted(self._bases + CHUNK_SIZE, offsets, "right")
        ranks = self._before[container_ids]
        for container_id, indices in _group_indices(container_ids):
            if container_id < len(self.containers):
                local_offsets = np.maximum(
                    offsets[indices] - self._bases[container_id], 0
                )
                ranks[indices] += self.containers[container_id].rank(local_offsets)
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        container_ids = np.searchsorted(self._before, ranks, "right") - 1
        offsets = self._bases[container_ids]
        for container_id, indices in _group_indices(container_ids):
            offsets[indices] += self.containers[container_id].select(
                ranks[indices] - self._before[container_id]
            )
        return offsets
