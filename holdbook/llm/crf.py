"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Each step of a sequence has named features and a *link type* describing its relation to the
previous step. Each feature has a weight in favour of label 1, and each link type has its own
transition matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count, repeat
from typing import NamedTuple

import numpy as np

from holdbook.llm.arrays import sizes_to_bounds, segment_ids, concat_ranges

Step = tuple[list[str], int]

# Training is vectorized across sequences, so long ones are split to limit the sequential steps.
_MAX_TRAINING_CHAIN_LENGTH = 48


class Crf(NamedTuple):
    """CRF parameters. ``transitions[link_type][a][b]`` scores label ``b`` following label ``a``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, sequence: Iterable[Step]) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        score0, score1, backpointers = 0.0, -np.inf, []
        for features, link_type in sequence:
            (t00, t01), (t10, t11) = self.transitions[link_type]
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            score0, score1 = max(score0 + t00, score1 + t10), max(
                score0 + t01, score1 + t11
            )
            score1 += sum(map(self.weights.get, features, repeat(0.0)))
        labels = [score1 > score0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[int(labels[-1])])
        return labels[-2::-1]


def _pair_marginals(
    scores: np.ndarray, steps_by_position: list[np.ndarray]
) -> np.ndarray:
    """Compute the marginal probability of each (previous label, label) pair at every step.

    Uses the forward-backward algorithm. ``steps_by_position[t]`` holds the indices of the steps at
    position ``t`` of their sequences, longest sequence first.
    """
    potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    forward_cache = []
    forward = np.tile([1.0, 0.0], (len(steps_by_position[0]), 1))
    for steps in steps_by_position:
        joint = forward[: len(steps), :, None] * potentials[steps]
        unnormalized = joint[:, 0] + joint[:, 1]
        forward = unnormalized / unnormalized.sum(axis=1, keepdims=True)
        forward_cache.append((joint / unnormalized[:, None], forward))

    marginals = np.empty_like(scores)
    prev_label_probs = np.empty((0, 2))
    for steps, (conditional, forward) in zip(
        reversed(steps_by_position), reversed(forward_cache)
    ):
        label_probs = np.concatenate(
            (prev_label_probs, forward[len(prev_label_probs) :])
        )
        marginals[steps] = joint = conditional * label_probs[:, None]
        prev_label_probs = joint[:, :, 0] + joint[:, :, 1]
    return marginals


def fit_crf(
    sequences: Sequence[tuple[list[Step], list[bool]]],
    link_kinds: int,
    l2_penalty: float = 0.3,
    n_iterations: int = 120,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood of the labels with Adam."""
    steps = [step for seq, _ in sequences for step in seq]
    transitions = np.zeros((link_kinds, 2, 2))
    if not steps:
        return Crf({}, transitions.tolist())
    vocabulary = defaultdict(count().__next__)
    feature_ids = np.array(
        [vocabulary[name] for features, _ in steps for name in sorted(features)]
    )
    step_ids = segment_ids([len(features) for features, _ in steps])
    link_types = np.array([link_type for _, link_type in steps])
    labels = np.array(
        [label for _, seq_labels in sequences for label in seq_labels], int
    )

    lengths = np.array([len(seq) for seq, _ in sequences])
    starts = np.flatnonzero(
        concat_ranges(0 * lengths, lengths) % _MAX_TRAINING_CHAIN_LENGTH == 0
    )
    lengths = np.diff(starts, append=len(steps))
    by_length = np.argsort(-lengths, kind="stable")
    steps_by_position = [
        starts[by_length[: np.sum(lengths > t)]] + t for t in range(lengths.max())
    ]
    prev_labels = np.roll(labels, 1)
    prev_labels[sizes_to_bounds([len(seq) for seq, _ in sequences if seq])[:-1]] = 0
    observed = np.zeros((len(steps), 2, 2))
    observed[np.arange(len(steps)), prev_labels, labels] = 1
    # Forward-backward assumes an initial previous label of 0. Where a split follows label 1, swap
    # the two previous-label rows.
    swapped = starts[prev_labels[starts] == 1]

    params = np.zeros(len(vocabulary) + transitions.size)
    weights = params[: len(vocabulary)]
    transitions = params[len(vocabulary) :].reshape(-1, 2, 2)
    m = np.zeros_like(params)
    v = np.zeros_like(params)
    link_one_hot = np.eye(link_kinds)[link_types].T
    for iteration in range(1, n_iterations + 1):
        scores = transitions[link_types]
        scores[:, :, 1] += np.bincount(step_ids, weights[feature_ids], len(steps))[
            :, None
        ]
        scores[swapped] = scores[swapped, ::-1]
        expected = _pair_marginals(scores, steps_by_position)
        expected[swapped] = expected[swapped, ::-1]
        residual = observed - expected
        weight_grad = np.bincount(
            feature_ids, (residual[:, 0, 1] + residual[:, 1, 1])[step_ids]
        )
        grad = (
            np.append(weight_grad, link_one_hot @ residual.reshape(-1, 4))
            - l2_penalty * params
        )
        m += 0.2 * (grad - m)
        v += 0.1 * (grad**2 - v)
        lr = 0.25 * (1 - iteration / (n_iterations + 1))
        params += (
            lr * m / (1 - 0.8**iteration) / (np.sqrt(v / (1 - 0.9**iteration)) + 1e-8)
        )
    return Crf(dict(zip(vocabulary, weights.tolist())), transitions.tolist())
