"""Tokenise texts into normalised words while preserving their original byte offsets."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdbook.llm.arrays import sizes_to_bounds, to_binary_array, byte_view


def build_translation_table(extra_chars: str = "") -> bytes:
    """Build a byte translation table that lowercases A-Z and maps non-word bytes to zero.

    Word bytes are ASCII letters, ``extra_chars`` and all non-ASCII bytes.
    """
    word_bytes = (string.ascii_letters + extra_chars).encode() + bytes(
        range(0x80, 0x100)
    )
    return bytes(byte if byte in word_bytes else 0 for byte in range(256)).lower()


class Words(NamedTuple):
    """The words of concatenated texts. ``bounds[i:i + 2]`` is the word range of text ``i``."""

    spelled: pa.DictionaryArray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into maximal runs of word bytes and return them with their byte offsets.

    ``translation_table`` comes from :func:`build_translation_table`. Null texts yield no words.
    """
    data, bounds = byte_view(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    tokens = to_binary_array(
        normalized[in_word], sizes_to_bounds(ends - starts)
    ).dictionary_encode()
    return Words(tokens, starts, ends, np.searchsorted(starts, bounds))
