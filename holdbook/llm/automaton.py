"""An Aho-Corasick automaton over word ids, stored in flat arrays (Aho and Corasick, 1975).

The patterns are all n-grams of a set of items. They overlap so heavily that a plain trie would
need ten nodes per input word. Instead, a state is encoded as a pair: its ``depth``, and the
position ``pos`` at which its word sequence first occurs in the concatenated items. As a result:

* The transition on the next word at that position is implicit. Every other transition leads to a
  position where an n-gram first diverges from all earlier ones, so a hash table of positions
  stores them all.
* The failure link drops the first word. It moves to the next position, and from there to the first
  occurrence of the remaining suffix.

This uses about 35 bytes per word. Scanning is vectorized by splitting the text into many short
lanes that advance in lockstep.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdbook.llm.arrays import sizes_to_bounds, segment_ids, concat_ranges

# Id for out-of-vocabulary words, which appear in no item. Also used as a separator between texts.
UNKNOWN = -2
_ITEM_SEPARATOR = -1
_LANE_WORDS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Matches(NamedTuple):
    """Parallel arrays of each match's last word index, length in words, and automaton state."""

    last: np.ndarray
    size: np.ndarray
    state: np.ndarray


class Automaton:
    """Matches every n-gram of ``window`` words from each item. Shorter items are matched in full.

    ``words`` holds the concatenated word ids of all items, and ``sizes`` the length of each item.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, window: int):
        self._window = window
        self._words = np.insert(
            words.astype(np.int32), sizes_to_bounds(sizes), _ITEM_SEPARATOR
        )
        length = len(self._words)
        depth_dtype = np.min_scalar_type(window + 1)
        # Per position: length of the longest prefix seen earlier, and where it first occurs.
        self._shared = np.zeros(length, depth_dtype)
        self._earlier = np.zeros(length, np.int32)
        self._shortest_ending = np.full(length, window + 1, depth_dtype)

        positions = np.flatnonzero(self._words != _ITEM_SEPARATOR).astype(np.int32)
        item_ids = segment_ids(sizes).astype(np.int32)
        first_pos = np.zeros(len(positions), np.int32)
        is_branch, outputs = np.zeros(length, bool), []
        for depth in range(1, window + 1):
            edges = (
                first_pos.astype(np.int64) << 32 | self._words[positions + depth - 1]
            )
            _, first_idx, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            first_pos = positions[first_idx][inverse]
            is_repeat = first_pos != positions
            is_branch[positions[first_idx]] = True
            self._shared[positions[is_repeat]], self._earlier[positions[is_repeat]] = (
                depth,
                first_pos[is_repeat],
            )

            has_next = self._words[positions + depth] != _ITEM_SEPARATOR
            is_pattern = (self._words[positions - 1] == _ITEM_SEPARATOR) & ~has_next | (
                depth == window
            )
            outputs.append(
                (self._state(depth, first_pos[is_pattern]), item_ids[is_pattern])
            )
            ends = (
                positions[np.isin(first_pos, first_pos[is_pattern], kind="table")]
                + depth
                - 1
            )
            self._shortest_ending[ends] = np.minimum(self._shortest_ending[ends], depth)
            positions = positions[has_next]
            item_ids = item_ids[has_next]
            first_pos = first_pos[has_next]

        states, item_ids = map(np.concatenate, zip(*outputs))
        order = np.argsort(states, kind="stable")
        self._output_states = states[order]
        self._output_items = item_ids[order]
        self._fill_table(np.flatnonzero(is_branch).astype(np.int32))

    @property
    def nbytes(self) -> int:
        return sum(
            attr.nbytes for attr in vars(self).values() if isinstance(attr, np.ndarray)
        )

    def scan(self, text: np.ndarray) -> Matches:
        """Find all pattern matches in an array of word ids."""
        # A state depends on at most one window of words, so lanes overlap by window - 1 words.
        overlap = self._window - 1
        num_lanes = len(text) // _LANE_WORDS + 1
        padded = np.pad(
            text,
            (overlap, num_lanes * _LANE_WORDS - len(text)),
            constant_values=UNKNOWN,
        )
        steps = sliding_window_view(padded, overlap + _LANE_WORDS)[
            ::_LANE_WORDS
        ].T.copy()
        depth = np.zeros(num_lanes, np.int64)
        pos = np.zeros(num_lanes, np.int64)
        accepting = []
        for offset, words in enumerate(steps, -overlap):
            self._step(depth, pos, words)
            if offset >= 0:
                matched = np.flatnonzero(
                    self._shortest_ending[pos + depth - 1] <= depth
                )
                accepting.append(
                    (matched * _LANE_WORDS + offset, depth[matched], pos[matched])
                )
        return self._outputs(*map(np.concatenate, zip(*accepting)))

    def items_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the items containing each state's pattern, and per-state counts."""
        starts = np.searchsorted(self._output_states, states)
        counts = np.searchsorted(self._output_states, states, "right") - starts
        return self._output_items[concat_ranges(starts, counts)], counts

    @staticmethod
    def _state(depth: np.ndarray | int, pos: np.ndarray) -> np.ndarray:
        return depth << 32 | pos.astype(np.int64)

    def _slots(
        self, depth: np.ndarray, pos: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        state = self._state(depth.astype(np.int64), pos).view(np.uint64)
        hashes = (state * _HASH_MULTIPLIER + words.astype(np.uint64)) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(65 - len(self._table).bit_length())).view(np.int64)

    def _fill_table(self, branches: np.ndarray) -> None:
        """Build the transition hash table using linear probing and a load factor of at most 0.5.

        Position 0 never holds a word, so 0 marks an empty slot.
        """
        self._table = np.zeros(2 << len(branches).bit_length(), np.int32)
        depth = self._shared[branches]
        slots = self._slots(
            depth, self._earlier[branches], self._words[branches + depth]
        )
        while len(branches):
            is_free = self._table[slots] == 0
            self._table[slots[is_free]] = branches[is_free]
            collided = self._table[slots] != branches
            branches = branches[collided]
            slots = (slots[collided] + 1) % len(self._table)

    def _goto(
        self, depth: np.ndarray, pos: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the next state's position for each word, or 0 if there is no transition."""
        can_extend = depth < self._window
        next_pos = np.where(can_extend & (self._words[pos + depth] == words), pos, 0)
        pending = np.flatnonzero(can_extend & (next_pos == 0))
        slots = self._slots(depth[pending], pos[pending], words[pending])
        while len(pending):
            branch = self._table[slots]
            prefix_len = self._shared[branch]
            is_match = (prefix_len == depth[pending]) & (
                self._earlier[branch] == pos[pending]
            )
            is_match &= self._words[branch + prefix_len] == words[pending]
            next_pos[pending[is_match]] = branch[is_match]
            collided = ~is_match & (branch != 0)
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._table)
        return next_pos

    def _fail(
        self, depth: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        depth, pos = depth - 1, np.where(depth > 1, pos + 1, 0)
        pending = np.flatnonzero(depth)
        while len(pending := pending[depth[pending] <= self._shared[pos[pending]]]):
            pos[pending] = self._earlier[pos[pending]]
        return depth, pos

    def _step(self, depth: np.ndarray, pos: np.ndarray, words: np.ndarray) -> None:
        """Advance every lane by one word, updating ``depth`` and ``pos`` in place."""
        is_known = words != UNKNOWN
        depth *= is_known
        pos *= is_known
        lanes = np.flatnonzero(is_known)
        while len(lanes):
            next_pos = self._goto(depth[lanes], pos[lanes], words[lanes])
            advanced = lanes[next_pos != 0]
            lanes = lanes[(next_pos == 0) & (depth[lanes] > 0)]
            depth[advanced] += 1
            pos[advanced] = next_pos[next_pos != 0]
            depth[lanes], pos[lanes] = self._fail(depth[lanes], pos[lanes])

    def _outputs(self, last: np.ndarray, depth: np.ndarray, pos: np.ndarray) -> Matches:
        """Collect matches from accepting states, following failure links to shorter patterns."""
        matches = [(last[:0],) * 3]
        while len(last):
            state = self._state(depth, pos)
            candidate = self._output_states.take(
                self._output_states.searchsorted(state), mode="clip"
            )
            matches.append(
                tuple(column[candidate == state] for column in (last, depth, state))
            )
            has_shorter = self._shortest_ending[pos + depth - 1] < depth
            last = last[has_shorter]
            depth, pos = self._fail(depth[has_shorter], pos[has_shorter])
        return Matches(*map(np.concatenate, zip(*matches)))
