r"""Regex-free pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes.

Pre-tokens are the matches of this pattern, which the common byte-level vocabularies share::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends on the class of that character and the next, and on
the state of a small finite automaton. Each class defines a state transition function, and function
composition is associative, so a parallel prefix scan (Hillis and Steele, 1986) computes the state
at every character in a few vectorized passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdbook.llm.arrays import to_binary_array

# Character classes. Letters that appear in contractions get dedicated classes.
_CLASSES = range(11)
OTHER, QUOTE, SPACE, WHITE, DIGIT, LETTER, STMD, RV, LETTER_E, LETTER_L, END = _CLASSES
_ASCII_CLASSES = {
    "'": QUOTE,
    " ": SPACE,
    "stmd": STMD,
    "rv": RV,
    "e": LETTER_E,
    "l": LETTER_L,
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    "\x1c\x1d\x1e\x1f": OTHER,
}

# Automaton states, describing how the text scanned so far ends. The state is FRESH at the start
# of a text and after a complete contraction.
_STATES = range(9)
(
    FRESH,
    LETTERS,
    DIGITS,
    OTHERS,
    AFTER_SPACE,
    AFTER_WHITE,
    AFTER_QUOTE,
    WANTS_E,
    WANTS_L,
) = _STATES
_CONTRACTION_TRANSITIONS = {
    (AFTER_QUOTE, STMD): FRESH,
    (AFTER_QUOTE, RV): WANTS_E,
    (AFTER_QUOTE, LETTER_L): WANTS_L,
    (WANTS_E, LETTER_E): FRESH,
    (WANTS_L, LETTER_L): FRESH,
}
_CLASS_TO_RUN = {
    OTHER: OTHERS,
    QUOTE: OTHERS,
    SPACE: AFTER_SPACE,
    WHITE: AFTER_WHITE,
    DIGIT: DIGITS,
    **dict.fromkeys((LETTER, STMD, RV, LETTER_E, LETTER_L), LETTERS),
    END: FRESH,
}
_STATE_TO_RUN = {AFTER_QUOTE: OTHERS, WANTS_E: LETTERS, WANTS_L: LETTERS}

BLOCK_BYTES = 2**18


def _step(state: int, char_class: int) -> int:
    if char_class == QUOTE and state not in (OTHERS, AFTER_QUOTE, AFTER_SPACE):
        return AFTER_QUOTE
    return _CONTRACTION_TRANSITIONS.get((state, char_class), _CLASS_TO_RUN[char_class])


def _starts_piece(state: int, char_class: int, next_class: int) -> bool:
    if char_class in (SPACE, WHITE):
        # The last whitespace character before non-whitespace is split from the rest of its run.
        return state not in (AFTER_SPACE, AFTER_WHITE) or next_class not in (
            SPACE,
            WHITE,
            END,
        )
    if state == AFTER_SPACE:
        return False
    next_state = _CONTRACTION_TRANSITIONS.get((state, char_class))
    if FRESH in (next_state, _CONTRACTION_TRANSITIONS.get((next_state, next_class))):
        return False
    return _STATE_TO_RUN.get(state, state) != _CLASS_TO_RUN[char_class]


def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode data."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = to_binary_array(data, bounds).view(pa.large_string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        DIGIT: pc.utf8_is_numeric,
        WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    for chars, char_class in _ASCII_CLASSES.items():
        table[list(chars.encode())] = char_class
    return table


def _decode_code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 sequences that begin at ``starts`` into code points."""
    code_points = data[starts].astype(np.int32)
    multibyte = np.flatnonzero(code_points >= 0xC0)
    lead_bytes = code_points[multibyte]
    offsets = starts[multibyte]
    num_trailing = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    decoded = lead_bytes & 0x3F >> num_trailing
    for i in (1, 2, 3):
        has_byte = num_trailing >= i
        decoded[has_byte] = decoded[has_byte] << 6 | data[offsets[has_byte] + i] & 0x3F
    code_points[multibyte] = decoded
    return code_points


def _next_char_start(data: np.ndarray, offset: int) -> int:
    """Return the first character boundary at or after ``offset``, or the end of ``data``."""
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += 1
    return min(offset, len(data))


class PreTokenizer:
    """Pre-tokenizer backed by precomputed lookup tables for the prefix scan.

    Every composition of the per-class transition functions gets an id, and a table maps each pair
    of ids to the id of their composition. Constant functions come first, so the id of each one
    equals the state it returns.
    """

    def __init__(self):
        transitions = [
            tuple(_step(state, char_class) for state in _STATES)
            for char_class in _CLASSES
        ]
        functions = list(
            dict.fromkeys(
                [*((state,) * len(_STATES) for state in _STATES), *transitions]
            )
        )
        for func in functions:
            candidates = (
                tuple(transition[state] for state in func) for transition in transitions
            )
            functions += [
                candidate
                for candidate in dict.fromkeys(candidates)
                if candidate not in functions
            ]
        function_ids = {func: func_id for func_id, func in enumerate(functions)}
        pairs = product(functions, repeat=2)
        composed = [
            function_ids[tuple(second[state] for state in first)]
            for first, second in pairs
        ]
        self._composed = np.array(composed, np.uint16).reshape(len(functions), -1)
        self._function_of_class = np.array(
            [function_ids[transition] for transition in transitions], np.uint16
        )
        cases = product(_STATES, _CLASSES, _CLASSES)
        self._opens = np.array([_starts_piece(*case) for case in cases])
        self._class_of_point = _build_class_table()

    def piece_starts(
        self, data: np.ndarray, bounds: np.ndarray, block_bytes: int = BLOCK_BYTES
    ) -> Iterator[np.ndarray]:
        """Yield the start byte offsets of pre-tokens, block by block. Texts must be valid UTF-8.

        Only the automaton state carries over between blocks, so memory use is bounded by the
        block size regardless of text length.
        """
        start, state = 0, FRESH
        while start < len(data):
            end = _next_char_start(data, start + block_bytes)
            # Include one character of lookahead. The final block uses an END sentinel instead.
            window = data[start : _next_char_start(data, end + 1)]
            char_starts = np.flatnonzero(window & 0xC0 != 0x80)
            classes = self._class_of_point.take(
                _decode_code_points(window, char_starts)
            )
            if end == len(data):
                char_starts = np.append(char_starts, end - start)
                classes = np.append(classes, np.uint8(END))
            bounds_in_block = bounds[slice(*np.searchsorted(bounds, [start, end + 1]))]
            text_starts = np.searchsorted(char_starts, bounds_in_block - start)
            states = self._states_before(classes[:-1], text_starts, state)
            lookahead = classes.copy()
            lookahead[text_starts] = END
            cases = (states[:-1] * len(_CLASSES) + classes[:-1]) * len(
                _CLASSES
            ) + lookahead[1:]
            yield start + char_starts[:-1][self._opens.take(cases)]
            start, state = end, states[-1]

    def _states_before(
        self, classes: np.ndarray, text_starts: np.ndarray, initial_state: int
    ) -> np.ndarray:
        """Return the state before each character and after the last, reset at ``text_starts``."""
        function_ids = np.append(
            np.uint16(initial_state), self._function_of_class.take(classes)
        )
        function_ids[text_starts] = FRESH
        stride = 1
        # Earlier input cannot affect a constant function, so stop once all functions are constant.
        while function_ids.max() >= len(_STATES):
            pairs = function_ids[:-stride] * len(self._composed) + function_ids[stride:]
            function_ids[stride:] = self._composed.take(pairs)
            stride *= 2
        return function_ids
