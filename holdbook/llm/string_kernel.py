"""Support vector machine for sentence classification, using a subsequence string kernel.

Words are compared by their shared character subsequences, with a penalty for gaps (Lodhi et al.,
"Text classification using string kernels", 2002), which makes the similarity robust to inserted,
repeated or deleted characters. The kernel of two sentences is the sum over all their word pairs.
It is approximated with the Nyström method using a few hundred landmark words (Williams and
Seeger, 2001), so scoring is linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdbook.llm.arrays import (
    batch_ranges,
    sizes_to_bounds,
    byte_view,
    segment_ids,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from holdbook.llm.sentences import Sentences

# Subsequences have SUBSEQUENCE_LENGTH characters, including word boundary markers, and skip at
# most MAX_GAPS characters. Each skip multiplies the weight by DECAY. The normalised kernel is
# squared so that weak matches from many benign words do not add up to a false positive.
SUBSEQUENCE_LENGTH = 4
MAX_GAPS = 2
DECAY = 0.8

_SLOT_BITS = 20
_GAP_BITS = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORDS_PER_BATCH = 512
_LETTERS_PER_BATCH = 2**16
_SENTENCE_WORDS_PER_BATCH = 2**12
_SUPPORT_PARTS = 8
_NEWTON_STEPS = 30


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the total weight of each. ``keys`` must be sorted."""
    run_starts = run_bounds(keys)[:-1]
    return keys[run_starts], np.add.reduceat(weights, run_starts)


def _merged(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, weights = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    return _sum_by_key(keys[order], weights[order])


def _leading_entries(
    code_points: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (word, hash slot) keys and weights for subsequences starting in the first batch."""
    keys = []
    for shifts in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_GAPS), SUBSEQUENCE_LENGTH - 1
    ):
        count = min(max(0, len(word_ids) - shifts[-1]), _LETTERS_PER_BATCH)
        hashes = code_points[:count] * _HASH_MULTIPLIER
        for shift in shifts:
            hashes = (hashes + code_points[shift : shift + count]) * _HASH_MULTIPLIER
        feature_keys = word_ids[:count] << _SLOT_BITS | hashes >> 32 - _SLOT_BITS
        within_word = word_ids[:count] == word_ids[shifts[-1] : shifts[-1] + count]
        keys.append(
            feature_keys[within_word] << _GAP_BITS | shifts[-1] + 1 - SUBSEQUENCE_LENGTH
        )
    keys = np.sort(np.concatenate(keys))
    decays = DECAY ** np.arange(2**_GAP_BITS)
    return _sum_by_key(keys >> _GAP_BITS, decays[keys & 2**_GAP_BITS - 1])


def _subsequence_features(
    words: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised hashed subsequence features as sparse ``(word_ids, slots, weights)``.

    Features are accumulated in batches of characters, because a text without spaces is a single,
    arbitrarily long word.
    """
    code_points = np.frombuffer(
        ("^" + "$^".join(words) + "$").encode("utf-32-le"), np.uint32
    )
    word_ids = segment_ids(np.fromiter(map(len, words), np.int64) + 2)
    starts = range(0, len(code_points), _LETTERS_PER_BATCH)
    keys, weights = reduce(
        _merged, (_leading_entries(code_points[i:], word_ids[i:]) for i in starts)
    )
    word_ids = keys >> _SLOT_BITS
    return (
        word_ids,
        keys & 2**_SLOT_BITS - 1,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Landmark words for kernel evaluation, stored in an inverted index by subsequence hash."""

    def __init__(self, words: list[str]):
        self.words = words
        word_ids, slots, weights = _subsequence_features(words)
        order = np.argsort(slots, kind="stable")
        self._word = word_ids[order]
        self._weight = weights[order]
        self._bounds = sizes_to_bounds(
            np.bincount(slots, minlength=2**_SLOT_BITS)
        ).astype(np.int32)
        self._used = np.diff(self._bounds) > 0

    def __reduce__(self):
        return Landmarks, (self.words,)

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in batches of rows."""
        costs = np.maximum(
            np.diff(byte_view(words)[1]), _LETTERS_PER_BATCH // _WORDS_PER_BATCH
        )
        for start, end in list(
            batch_ranges(sizes_to_bounds(costs), _LETTERS_PER_BATCH)
        ) or [(0, 0)]:
            batch = words[start:end].to_numpy(zero_copy_only=False).tolist()
            word_ids, slots, weights = _subsequence_features(batch)
            matched = np.flatnonzero(self._used[slots])
            starts = self._bounds[slots[matched]]
            sizes = self._bounds[slots[matched] + 1] - starts
            query_idx = np.repeat(matched, sizes)
            landmark_idx = concat_ranges(starts, sizes)
            cosines = np.bincount(
                word_ids[query_idx] * len(self.words) + self._word[landmark_idx],
                weights[query_idx] * self._weight[landmark_idx],
                len(batch) * len(self.words),
            ).astype(np.float32)
            yield np.square(cosines, out=cosines).reshape(len(batch), len(self.words))

    def sentence_kernel(self, sentences: Sentences) -> np.ndarray:
        """Return the kernel matrix between ``sentences`` and the landmarks."""
        vocabulary, word_ids, bounds = sentences
        return segment_sums(
            np.concatenate([*self.kernel(vocabulary)])[word_ids], bounds
        )

    def whitening(self) -> np.ndarray:
        """Return the Nyström map from kernel rows to features whose dot products approximate the kernel."""
        gram_matrix = np.concatenate([*self.kernel(pa.array(self.words, pa.string()))])
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
        is_significant = eigenvalues > 1e-4
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)


class SentenceSvm(NamedTuple):
    """Fitted SVM. A sentence's margin is ``bias`` plus its word scores; positive means label 1."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def word_scores(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(
            [rows @ self.weights for rows in self.landmarks.kernel(words)]
        )


def fit_svm(
    sentences: Sentences, labels: np.ndarray, landmarks: Landmarks, cost: float = 8.0
) -> SentenceSvm:
    """Fit an SVM by minimising the squared hinge loss over Nyström features with Newton's method."""
    whitening = landmarks.whitening()
    features = np.ones((len(labels), whitening.shape[1] + 1), np.float32)
    batches = [
        np.arange(*batch)
        for batch in batch_ranges(sentences.bounds, _SENTENCE_WORDS_PER_BATCH)
    ]
    for batch in batches:
        features[batch, :-1] = (
            landmarks.sentence_kernel(sentences.take(batch)) @ whitening
        )
    features *= np.where(labels, 1, -1).astype(np.float32)[:, None]

    def loss(coef: np.ndarray) -> float:
        return coef @ coef / 2 + cost * np.sum(np.maximum(0, 1 - features @ coef) ** 2)

    coef = np.zeros(features.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(len(coef)) / (2 * cost)
        rhs = np.zeros(len(coef))
        for rows in np.array_split(np.flatnonzero(features @ coef < 1), _SUPPORT_PARTS):
            support_vectors = features[rows]
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.sum(axis=0)
        step = np.linalg.solve(hessian, rhs).astype(np.float32) - coef
        next_coef = min((coef + step / 2**halvings for halvings in range(6)), key=loss)
        if loss(next_coef) >= 0.999 * loss(coef):
            break
        coef = next_coef
    return SentenceSvm(
        landmarks, (whitening @ coef[:-1]).astype(np.float64), float(coef[-1])
    )
