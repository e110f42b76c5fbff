"""Split texts into sentences of normalised words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdbook.llm.arrays import (
    batch_ranges,
    sizes_to_bounds,
    to_binary_array,
    byte_view,
    concat_ranges,
)

BATCH_BYTES = 2**20
_SENTENCE_TERMINATORS = list(b".!?")
_PUNCTUATION = list(b".!?,;:")


class Sentences(NamedTuple):
    """Dictionary-encoded sentences.

    Sentence ``i`` is ``words[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> Sentences:
        """Return the sentences at ``indices``, with the vocabulary pruned to the words they use."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        used_ids, word_ids = np.unique(
            self.words[concat_ranges(self.bounds[indices], sizes)], return_inverse=True
        )
        return Sentences(
            self.vocabulary.take(used_ids), word_ids, sizes_to_bounds(sizes)
        )

    def with_words(self, words: list[str]) -> Sentences:
        """Return a copy with each of ``words`` appended as a single-word sentence."""
        offsets = np.arange(len(words))
        return Sentences(
            pa.concat_arrays([self.vocabulary, pa.array(words, self.vocabulary.type)]),
            np.append(self.words, len(self.vocabulary) + offsets),
            np.append(self.bounds, self.bounds[-1] + 1 + offsets),
        )


def split_sentences(texts: pa.Array) -> tuple[Sentences, np.ndarray]:
    """Split ``texts`` into sentences, and return them with each text's sentence index bounds.

    A sentence ends at a line break, or at ``.``, ``?`` or ``!`` followed by whitespace. Words are
    split on whitespace, lowercased and stripped of non-letters, so ``Fo.o-l`` becomes ``fool``.
    Consecutive single-character tokens, as in ``f o o l``, are merged into one word. Runs of the
    same ASCII letter are collapsed to two, so ``foooool`` also becomes ``fool``. A null text has
    no sentences.
    """
    batches = list(batch_ranges(byte_view(texts)[1], BATCH_BYTES))
    if len(batches) <= 1:
        return _split_batch(texts)
    parts, text_bounds = zip(
        *(_split_batch(texts[start:end]) for start, end in batches)
    )
    merged_vocab = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    id_maps = np.split(
        merged_vocab.indices.to_numpy(), np.cumsum([len(p.vocabulary) for p in parts])
    )
    word_ids = np.concatenate(
        [id_map[part.words] for id_map, part in zip(id_maps, parts)]
    )
    bounds = sizes_to_bounds(np.concatenate([np.diff(part.bounds) for part in parts]))
    sentence_counts = np.concatenate(
        [np.diff(batch_bounds) for batch_bounds in text_bounds]
    )
    return Sentences(merged_vocab.dictionary, word_ids, bounds), sizes_to_bounds(
        sentence_counts
    )


def _collapse_repeated_chars(words: pa.Array) -> pa.Array:
    data, bounds = byte_view(words)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (data[1:] == data[:-1]) & (data[1:] < 0x80)
    is_repeat[bounds] = False
    drop_indices = np.flatnonzero(is_repeat[:-1] & is_repeat[1:])
    collapsed = to_binary_array(
        np.delete(data, drop_indices), bounds - np.searchsorted(drop_indices, bounds)
    )
    return collapsed.view(pa.large_string())


def _split_batch(texts: pa.Array) -> tuple[Sentences, np.ndarray]:
    single_line_texts = pc.replace_substring(
        texts.cast(pa.large_string()).fill_null(""), "\n", ". "
    )
    token_lists = pc.utf8_split_whitespace(single_line_texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    tokens = tokens.filter(is_nonempty)
    text_bounds = sizes_to_bounds(is_nonempty)[token_lists.offsets.to_numpy()]
    data, bounds = byte_view(tokens)

    last_byte = data[bounds[1:] - 1]
    ends_with_punct = np.isin(last_byte, _PUNCTUATION)
    is_single_char = pc.utf8_length(tokens).to_numpy() - ends_with_punct == 1
    is_word_boundary = np.ones(len(bounds), bool)
    is_word_boundary[1:-1] = ends_with_punct[:-1] | ~(
        is_single_char[:-1] & is_single_char[1:]
    )
    is_sentence_boundary = np.append(True, np.isin(last_byte, _SENTENCE_TERMINATORS))
    is_word_boundary[text_bounds] = is_sentence_boundary[text_bounds] = True

    raw_words = to_binary_array(data, bounds[is_word_boundary]).dictionary_encode()
    lowercased = pc.utf8_lower(raw_words.dictionary.cast(pa.large_string()))
    normalised = _collapse_repeated_chars(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", "")
    ).dictionary_encode()
    word_ids = normalised.indices.to_numpy()[raw_words.indices.to_numpy()]
    sentences = Sentences(
        normalised.dictionary,
        word_ids,
        np.flatnonzero(is_sentence_boundary[is_word_boundary]),
    )
    return sentences, np.cumsum(is_sentence_boundary)[text_bounds] - 1
