"""Executor-side batch tokenization with a ``tokenizers`` or ``sentencepiece`` vocabulary.

Texts are split at *safe boundaries*, which no token can span, so encoding the pieces gives the
same token IDs as encoding the full text. A very long text then needs no more memory than a batch
of short ones, and pieces are cached, so most words are not encoded again. Chinese and Japanese
have no spaces and are split at CJK punctuation when using a ``.json`` vocabulary. A span with no
safe boundary is encoded in one call and needs over 100 times its size in memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdbook.llm.arrays import (
    batch_ranges,
    sizes_to_bounds,
    to_binary_array,
    byte_view,
    lists,
    concat_ranges,
)

BATCH_BYTES = 4 * 2**20
_MAX_CACHE_BYTES = 40 * 2**20
_CHUNK_BYTES = 2**15
_PIECES_PER_CALL = 64

# Byte-level vocabularies map whitespace and non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isspace() or not chr(byte).isprintable()
]
_BYTE_LEVEL_CODE_POINTS = [
    256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]

# Split before whitespace that follows other text, and before ASCII or three-byte CJK punctuation
# that follows a letter. Each rule is (whitespace, ASCII punctuation, CJK punctuation). Rules are
# tried in order, and the first that is safe for the vocabulary is used.
_SPLIT_BOUNDARY_RULES = (
    (b" \n", b".,!?;:", "。、，！？；：".encode()),
    (b" \n", b".,!?;:", b""),
    (b" ", b"", b""),
)
# Inclusive character ranges for hiragana, katakana, common CJK ideographs and hangul.
_CJK_LETTER_RANGES = ("ぁゖ", "ァヺ", "一龥", "가힣")
_ASCII_LETTERS = bytes(range(ord("A"), ord("Z") + 1)) + bytes(
    range(ord("a"), ord("z") + 1)
)
# Non-ASCII whitespace, plus the SentencePiece whitespace marker.
_UNICODE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:], "big") for space in _UNICODE_SPACES
]

# A boundary rule is considered safe if these texts give the same tokens split and unsplit.
_PROBE_TEXTS = (
    "It's 3.14, isn't it?! Yes: e.g. www.example.com; so.\nNext line.\n\nNew\r\n  one ",
    " lead  two   three \n\t tab \u00a0 \u2003 x \u0301é ΟΔΟΣ. 東京 は a... b,'s (c) \n",
    "你好，世界。。真的？！はい、そう；カナ：한글。 1。a，'s",
)


class Vocabulary(NamedTuple):
    """Contents of a tokenizer file, serialized with each task so executors do not need the file."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a ``.json`` or ``.model`` file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _BACKENDS_BY_SUFFIX:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())


def _to_token_id_array(rows: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(rows), np.uint32)
    return lists(ids, sizes_to_bounds(np.fromiter(map(len, rows), np.int64)))


def _is_word(piece: str) -> bool:
    """Return whether a piece is an optional space followed by Latin, Greek or Cyrillic letters."""
    letters = piece.removeprefix(" ")
    return letters.isalpha() and (letters.isascii() or max(letters) < "\u0530")


class _HuggingFaceBackend:
    """Backend for ``.json`` vocabularies.

    Special-token strings in the input are encoded as special tokens, as they are by default.
    """

    lead = b""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = tokenizer.get_added_tokens_decoder()
        self._tokenize = tokenizer.model.tokenize
        pre_tokenizer = tokenizer.pre_tokenizer
        self._passes_words_on = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and not pre_tokenizer.add_prefix_space
            and not any(token.content.isalpha() for token in self._added.values())
        )

    def whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def pieces(self, texts: list[str]) -> list[list[int]]:
        """Encode pieces, skipping the expensive preprocessing for words it would leave unchanged."""
        fast_path_mask = [self._passes_words_on and _is_word(text) for text in texts]
        remaining = [
            text for text, is_fast in zip(texts, fast_path_mask) if not is_fast
        ]
        batches = (
            remaining[i : i + _PIECES_PER_CALL]
            for i in range(0, len(remaining), _PIECES_PER_CALL)
        )
        encoded = chain.from_iterable(map(self._joined, batches))
        return [
            self._word(text) if is_fast else next(encoded)
            for text, is_fast in zip(texts, fast_path_mask)
        ]

    def _word(self, text: str) -> list[int]:
        byte_level_text = (
            text.encode().decode("latin-1").translate(_BYTE_LEVEL_CODE_POINTS)
        )
        return [token.id for token in self._tokenize(byte_level_text)]

    def _joined(self, texts: list[str]) -> list[list[int]]:
        """Encode pieces as one string delimited by a special token.

        The delimiter prevents merges across pieces, and this costs half as much as separate calls.
        """
        if self._added:
            separator_id, token = next(iter(self._added.items()))
            [ids] = self.whole([token.content.join(texts)])
            separators = [
                i for i, token_id in enumerate(ids) if token_id == separator_id
            ]
            if len(separators) == len(texts) - 1:
                return [
                    ids[sep + 1 : end]
                    for sep, end in zip([-1, *separators], [*separators, None])
                ]
        return self.whole(texts)

    def keeps_apart(self, pieces: list[str], delimiters: bytes) -> bool:
        """Return whether the pre-tokenizer splits at every piece boundary and no added token spans one."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            token.lstrip
            or token.rstrip
            or set(token.content.encode()) & set(delimiters)
            for token in self._added.values()
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        return pre_tokenize("".join(pieces)) == [
            word for piece in pieces for word in pre_tokenize(piece)
        ]


class _SentencePieceBackend:
    """Backend for ``.model`` vocabularies.

    SentencePiece prepends a space to every input. To compensate, texts are prefixed with a space
    before splitting, and each piece's leading space is removed before encoding.
    """

    lead = b" "

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [self._processor.encode(text) for text in texts]

    def pieces(self, texts: list[str]) -> list[list[int]]:
        encode = self._processor.encode
        space_ids = [self._processor.piece_to_id("▁")]
        return [space_ids if text == " " else encode(text[1:]) for text in texts]

    def keeps_apart(self, pieces: list[str], delimiters: bytes) -> bool:
        """Return whether space is the only delimiter and no token has a space after a non-space."""
        tokens = map(self._processor.id_to_piece, range(self._processor.vocab_size()))
        return delimiters == b" " and not any(
            "▁" in token.lstrip("▁") for token in tokens
        )


_BACKENDS_BY_SUFFIX = {".json": _HuggingFaceBackend, ".model": _SentencePieceBackend}


def _byte_isin(values: np.ndarray, members: bytes) -> np.ndarray:
    table = bytes(value in members for value in range(256))
    return np.frombuffer(values.tobytes().translate(table), bool)


def _read_uint24(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Read three bytes at each offset as a big-endian integer, which preserves character order."""
    return data[offsets[:, None] + np.arange(3)] @ np.array([1 << 16, 1 << 8, 1])


def _cjk_char_codes(characters: bytes) -> np.ndarray:
    return _read_uint24(
        np.frombuffer(characters, np.uint8), np.arange(0, len(characters), 3)
    )


def _find_cjk_boundaries(data: np.ndarray, cjk_punctuation: bytes) -> np.ndarray:
    """Return the offsets where a three-byte ``cjk_punctuation`` character follows a CJK letter."""
    offsets = np.flatnonzero(_byte_isin(data[3:-2], cjk_punctuation[::3])) + 3
    offsets = offsets[
        np.isin(_read_uint24(data, offsets), _cjk_char_codes(cjk_punctuation))
    ]
    prev_codes = _read_uint24(data, offsets - 3)
    min_codes, max_codes = (
        _cjk_char_codes("".join(_CJK_LETTER_RANGES).encode()).reshape(-1, 2).T
    )
    in_script = (
        (min_codes <= prev_codes[:, None]) & (prev_codes[:, None] <= max_codes)
    ).any(axis=1)
    is_single_char = prev_codes & 0xC0C0 == 0x8080
    return offsets[in_script & is_single_char]


def _find_safe_boundaries(
    data: np.ndarray, spaces: bytes, punctuation: bytes, cjk_punctuation: bytes
) -> np.ndarray:
    """Return the safe split offsets in ``data``, skipping the first two bytes, which lack context."""
    offsets = np.flatnonzero(_byte_isin(data[2:], spaces + punctuation)) + 2
    prev_bytes = data[offsets - 1]
    is_safe = np.where(
        _byte_isin(data[offsets], spaces),
        prev_bytes > ord(" "),
        _byte_isin(prev_bytes, _ASCII_LETTERS),
    )
    multibyte_idx = np.flatnonzero(prev_bytes >= 0x80)
    suffixes = (
        data[offsets[multibyte_idx] - 2].astype(np.int32) << 8
        | prev_bytes[multibyte_idx]
    )
    is_safe[multibyte_idx] &= ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    offsets = offsets[is_safe]
    cjk_offsets = _find_cjk_boundaries(data, cjk_punctuation)
    return np.insert(offsets, np.searchsorted(offsets, cjk_offsets), cjk_offsets)


def _decode_pieces(pieces: pa.Array) -> list[str]:
    return [
        piece.decode(errors="replace")
        for piece in pieces.to_numpy(zero_copy_only=False)
    ]


class Encoder:
    """Encodes Arrow text arrays, matching the tokenizer library's output on each full text.

    No BOS, EOS or padding tokens are added, and nothing is truncated. Nulls are treated as empty
    strings, and invalid UTF-8 is replaced with U+FFFD. If no boundary rule is safe for the
    vocabulary, texts are encoded without splitting.
    """

    def __init__(self, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES):
        self._library = _BACKENDS_BY_SUFFIX[vocabulary.suffix](vocabulary.content)
        self._batch_bytes = batch_bytes
        self.boundaries = next(filter(self._is_safe, _SPLIT_BOUNDARY_RULES), None)
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        counts = np.zeros(len(texts), np.int64)
        for text_indices, cache_indices in self._batches(texts):
            np.add.at(counts, text_indices, self._sizes[cache_indices])
        return counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each."""
        ids = [np.empty(0, np.uint32)]
        counts = np.zeros(len(texts), np.int64)
        for text_indices, cache_indices in self._batches(texts):
            np.add.at(counts, text_indices, self._sizes[cache_indices])
            ids.append(self._ids.take(cache_indices).flatten().to_numpy())
        return np.concatenate(ids), counts

    def _is_safe(self, rule: tuple[bytes, bytes, bytes]) -> bool:
        backend = self._library
        for probe in _PROBE_TEXTS:
            data = np.frombuffer(backend.lead + probe.encode(), np.uint8)
            pieces = _decode_pieces(
                to_binary_array(
                    data, [0, *_find_safe_boundaries(data, *rule), len(data)]
                )
            )
            if not backend.keeps_apart(pieces, b"".join(rule)):
                return False
            if [list(chain.from_iterable(backend.pieces(pieces)))] != backend.whole(
                [probe]
            ):
                return False
        return True

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.large_binary()), _to_token_id_array([])
        self._sizes = np.empty(0, np.int64)

    def _segments(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return ``bounds`` plus a safe boundary roughly every half batch within oversized texts."""
        step, splits = self._batch_bytes // 2, [bounds]
        for text_idx in np.flatnonzero(np.diff(bounds) > self._batch_bytes):
            for start in range(bounds[text_idx] + step, bounds[text_idx + 1], step):
                chunk = data[start : min(start + step, bounds[text_idx + 1])]
                splits.append(
                    start + _find_safe_boundaries(chunk, *self.boundaries)[:1]
                )
        return np.sort(np.concatenate(splits))

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each piece's text index and cache index, in batches of roughly equal byte size."""
        data, bounds = byte_view(texts)
        if self.boundaries and self._library.lead:
            non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][non_empty], ord(self._library.lead))
            bounds = bounds + sizes_to_bounds(non_empty)
        segments = self._segments(data, bounds) if self.boundaries else bounds
        for start, end in batch_ranges(segments, self._batch_bytes):
            splits = segments[start : end + 1]
            if self.boundaries:
                inner_splits = splits[0] + _find_safe_boundaries(
                    data[splits[0] : splits[-1]], *self.boundaries
                )
                # Drop boundaries at the very start of a text, whose context includes the previous text.
                drop_starts = np.searchsorted(inner_splits, splits)
                inner_splits = np.delete(
                    inner_splits,
                    concat_ranges(
                        drop_starts,
                        np.searchsorted(inner_splits, splits + 3) - drop_starts,
                    ),
                )
                splits = np.insert(
                    inner_splits, np.searchsorted(inner_splits, splits), splits
                )
            piece_counts = np.diff(
                np.searchsorted(splits[:-1], bounds[:-1]), append=len(splits) - 1
            )
            text_indices = np.repeat(np.arange(len(texts)), piece_counts)
            yield text_indices, self._remember(to_binary_array(data, splits))

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of every piece."""
        if self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        hit_indices = pc.index_in(self._known, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[hit_indices[hit_indices >= 0]] = np.flatnonzero(hit_indices >= 0)
        uncached = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        encode = self._library.pieces if self.boundaries else self._library.whole
        chunk_ranges = batch_ranges(byte_view(uncached)[1], _CHUNK_BYTES)
        encoded = [
            _to_token_id_array(encode(_decode_pieces(uncached[start:end])))
            for start, end in chunk_ranges
        ]
        self._known = pa.concat_arrays([self._known, uncached])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._sizes = self._ids.value_lengths().to_numpy().astype(np.int64)
        return cache_indices[dict_encoded.indices.to_numpy()]
