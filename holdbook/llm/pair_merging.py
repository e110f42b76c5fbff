"""Byte pair encoding (BPE) of pre-tokenized pieces (Sennrich et al., 2016; Radford et al., 2019).

Within a piece, the adjacent token pair whose concatenated bytes have the lowest rank is merged,
leftmost first, until no adjacent pair forms a token. A token's rank is also its id.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa

from holdbook.llm.arrays import sizes_to_bounds, byte_view, lists

_NO_MERGE = 2**31 - 1
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1

# Maximum piece size for the vectorized path. It takes one iteration per merge, so longer pieces
# would need too many iterations.
_LONGEST_IN_STEP = 128
_CACHED_PIECES = 250_000
# Chunk size for merging long pieces, and the initial overlap with the previous chunk.
_STRETCH_BYTES, _OVERLAP_TOKENS = 2**12, 4


class MergeTable:
    """Lookup table from a pair of token ids to the id of their concatenation, if it is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << _POSITION_BITS | right)
        ]

    def _single_bytes(
        self, data: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's token id and the rank of its merge with the next byte in its piece."""
        ids = self._byte_ids[data]
        merges = self._merges(ids, np.roll(ids, -1))
        merges[ends - 1] = _NO_MERGE
        return ids, merges

    def merge_short(self, pieces: pa.Array) -> pa.Array:
        """Encode a batch of non-empty pieces, applying one merge to every piece per iteration."""
        data, bounds = byte_view(pieces)
        ids, merges = self._single_bytes(data, bounds[1:])
        piece_idx = np.arange(len(pieces))
        sizes = np.diff(bounds)
        finished = [(piece_idx[:0], sizes[:0], ids[:0])]
        while len(piece_idx):
            starts = sizes_to_bounds(sizes)[:-1]
            merge_keys = merges.astype(np.int64) << _POSITION_BITS | np.arange(len(ids))
            best = np.minimum.reduceat(merge_keys, starts)
            active = best >> _POSITION_BITS != _NO_MERGE
            keep = np.repeat(active, sizes)
            finished.append((piece_idx[~active], sizes[~active], ids[~keep]))

            pos = best[active] & _POSITION_MASK
            starts = starts[active]
            sizes = sizes[active]
            ids[pos], merges[pos], keep[pos + 1] = merges[pos], _NO_MERGE, False
            with_prev = pos[pos > starts]
            with_next = pos[pos + 2 < starts + sizes]
            merges[with_prev - 1] = self._merges(ids[with_prev - 1], ids[with_prev])
            merges[with_next] = self._merges(ids[with_next], ids[with_next + 2])
            ids = ids[keep]
            merges = merges[keep]
            piece_idx = piece_idx[active]
            sizes = sizes - 1
        piece_idx, sizes, ids = map(np.concatenate, zip(*finished))
        return lists(ids, sizes_to_bounds(sizes)).take(np.argsort(piece_idx))

    def merge_long(
        self, piece: bytes, ranks: Mapping[bytes, int], stretch: int = _STRETCH_BYTES
    ) -> np.ndarray:
        """Encode a single piece of any length, in chunks of ``stretch`` bytes.

        A token sequence is the piece's encoding if and only if every adjacent pair is the encoding
        of its own bytes: the first merge across a token boundary would also occur for that pair in
        isolation. Each chunk therefore overlaps the previous one by a few tokens. If re-encoding
        reproduces the first overlapping token, all adjacent pairs are valid. Otherwise the chunk is
        retried with twice the overlap.
        """
        ids = np.empty(len(piece), np.int32)
        sizes = np.empty(len(piece), np.int32)
        count = 0
        for offset in range(0, len(piece), stretch):
            first = max(count - _OVERLAP_TOKENS, 0)
            while True:
                chunk = piece[offset - sizes[first:count].sum() : offset + stretch]
                chunk_ids = self._merge_by_heap(chunk, ranks)
                if not first or chunk_ids[0] == ids[first]:
                    break
                first = max(2 * first - count, 0)
            starts = np.flatnonzero(chunk_ids >= 0)
            count = first + len(starts)
            ids[first:count], sizes[first:count] = chunk_ids[starts], np.diff(
                starts, append=len(chunk)
            )
        return ids[:count]

    def _merge_by_heap(self, piece: bytes, ranks: Mapping[bytes, int]) -> np.ndarray:
        """Encode a piece using a min-heap of candidate pairs over a doubly linked list.

        Return the id of the token that starts at each byte, or -1 where none does.
        """
        size = len(piece)
        ids, merges = self._single_bytes(
            np.frombuffer(piece, np.uint8), np.array([size])
        )
        positions = np.flatnonzero(merges != _NO_MERGE)
        heap = np.sort(
            merges[positions].astype(np.int64) << _POSITION_BITS | positions
        ).tolist()
        tokens = memoryview(ids)
        pending = memoryview(merges)
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 2))
        while heap:
            rank, pos = divmod(heapq.heappop(heap), _POSITION_MASK + 1)
            if pending[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], pending[right] = rank, -1, _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]], pending[pos] = (
                next_pos[right],
                pos,
                _NO_MERGE,
            )
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pending[left] = ranks.get(
                        piece[left : next_pos[next_pos[left]]], _NO_MERGE
                    )
                    if pending[left] != _NO_MERGE:
                        heapq.heappush(heap, pending[left] << _POSITION_BITS | left)
        return ids


class PieceCache:
    """Cache of token ids by piece, so that repeated pieces are not merged again.

    The cache is seeded with the vocabulary, so a piece that is itself a token is never split. To
    bound memory, it resets to the vocabulary when full and does not store long pieces.
    """

    def __init__(self, ranks: Mapping[bytes, int], table: MergeTable):
        self._ranks, self._table = ranks, table
        self._forget()

    def _forget(self) -> None:
        self._places = dict(zip(self._ranks, range(len(self._ranks))))
        ids = np.fromiter(self._ranks.values(), np.int32)
        self._ids = lists(ids, np.arange(len(ids) + 1))

    def encode(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of all ``pieces``."""
        if len(self._places) > len(self._ranks) + _CACHED_PIECES:
            self._forget()
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._places.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        is_short = np.diff(byte_view(dict_array.dictionary)[1]) <= _LONGEST_IN_STEP
        short_misses = np.flatnonzero((slots < 0) & is_short)
        long_misses = np.flatnonzero((slots < 0) & ~is_short)
        slots[np.append(short_misses, long_misses)] = len(self._ids) + np.arange(
            len(short_misses) + len(long_misses)
        )

        short_ids = self._table.merge_short(dict_array.dictionary.take(short_misses))
        all_ids = self._ids = pa.concat_arrays([self._ids, short_ids])
        self._places.update(zip(distinct[short_misses], slots[short_misses].tolist()))
        if len(long_misses):
            long_ids = [
                self._table.merge_long(piece, self._ranks)
                for piece in distinct[long_misses]
            ]
            all_ids = pa.concat_arrays([all_ids, pa.array(long_ids, all_ids.type)])
        return all_ids.take(slots[dict_array.indices.to_numpy()]).flatten().to_numpy()
