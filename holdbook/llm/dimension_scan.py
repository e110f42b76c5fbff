"""Scan vectors one block of dimensions at a time, pruning unlikely candidates early.

After a random rotation, the leading dimensions of the difference between two vectors are a random
sample of the whole. Their fraction of its squared norm follows a beta distribution, regardless of
the data. A partial distance that is too large under that distribution therefore rejects the
hypothesis that a candidate is a nearest neighbor. See Gao and Long, "High-dimensional approximate
nearest neighbor search: with reliable and efficient distance comparison operations" (2023).

Similarity is the inner product. It reaches a lower bound ``f`` if and only if the squared distance
between the two unit vectors is at most ``2 - 2 f / (|q| |x|)``, so that is the radius tested.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from holdbook.llm.arrays import run_bounds

_PAIR_BATCH_SIZE = 2**15
# Unit vectors are float32. This tolerance keeps rounding errors from pruning a tie.
_TOLERANCE = 1e-4


class Vectors(NamedTuple):
    """The float64 ``originals`` and their rotated unit vectors, split into column ``blocks``."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Vectors:
        return Vectors(
            self.ids[indices], self.originals[indices], self.blocks[:, indices]
        )


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / l2_norms(vectors)[:, None]).astype(np.float32)


def random_rotation(
    dimension: int, block_width: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a random rotation of shape ``(block, dimension, column)``.

    Multiplying unit vectors by it gives their column blocks.
    """
    n_blocks = -(-dimension // block_width)
    orthonormal = np.linalg.qr(
        rng.standard_normal((n_blocks * block_width, dimension))
    )[0]
    return (
        orthonormal.reshape(n_blocks, block_width, dimension)
        .swapaxes(1, 2)
        .astype(np.float32)
    )


def rejection_thresholds(
    n_blocks: int, block_width: int, significance: float
) -> np.ndarray:
    """Compute the pruning threshold after each block, as a fraction of the squared norm.

    The fraction scanned so far exceeds the threshold only with probability ``significance``.
    """
    grid = np.linspace(0, 1, 10_001)[1:-1]
    thresholds = np.ones(n_blocks, np.float32)
    for n_scanned in range(1, n_blocks):
        a = n_scanned * block_width / 2
        b = (n_blocks - n_scanned) * block_width / 2
        log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds[n_scanned - 1] = grid[
            np.searchsorted(cdf, (1 - significance) * cdf[-1])
        ]
    return thresholds


def top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` highest scores, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, query_idx))
    bounds = run_bounds(query_idx[order])
    return order[np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds)) < k]


def prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the test after every block.

    ``shares`` holds the :func:`rejection_thresholds`. Later blocks are not read for pruned pairs.
    """
    q_first, c_first = queries[0], candidates[0]
    sq_dist = (
        (q_first**2).sum(axis=1)[:, None]
        + (c_first**2).sum(axis=1)
        - 2 * q_first @ c_first.T
    )
    passed = np.flatnonzero(sq_dist <= radii * shares[0])
    q_idx, c_idx = np.divmod(passed, len(c_first))
    sq_dist, radii = sq_dist.take(passed), radii.take(passed)
    for q_block, c_block, threshold in zip(queries[1:], candidates[1:], shares[1:]):
        diffs = q_block.take(q_idx, axis=0) - c_block.take(c_idx, axis=0)
        sq_dist += np.einsum("ij,ij->i", diffs, diffs)
        passed = np.flatnonzero(sq_dist <= radii * threshold)
        q_idx, c_idx, sq_dist, radii = (
            a[passed] for a in (q_idx, c_idx, sq_dist, radii)
        )
    return q_idx, c_idx


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products row by row, so a pair's score is independent of its batch."""
    return (left * right).sum(axis=-1)


def _initial_lower_bounds(queries: Vectors, cell: Vectors, k: int) -> np.ndarray:
    """Derive score lower bounds from the candidates that rank highest on the first block.

    The bound is negative infinity if there are too few candidates.
    """
    if len(cell.ids) < k:
        return np.full(len(queries.ids), -np.inf)
    shortlist = np.argsort(-queries.blocks[0] @ cell.blocks[0].T, axis=1)[:, : 3 * k]
    scores = _inner_products(queries.originals[:, None], cell.originals[shortlist])
    scores[cell.ids[shortlist] == queries.ids[:, None]] = -np.inf
    return np.sort(scores, axis=1)[:, -k]


def scan(
    queries: Vectors,
    lower_bounds: np.ndarray,
    cell: Vectors,
    k: int,
    shares: np.ndarray,
) -> list[np.ndarray]:
    """Find up to ``k`` vectors in ``cell`` per query that score at least its lower bound.

    Returns arrays of query ids, neighbor ids and exact scores. A lower bound of negative infinity
    is first tightened using the cell's own vectors. A query never matches its own id.
    """
    results = []
    batch_size = max(1, _PAIR_BATCH_SIZE // len(cell.ids))
    inverse_norms = 1 / l2_norms(cell.originals)
    for start in range(0, len(lower_bounds), batch_size):
        batch_slice = slice(start, start + batch_size)
        batch = queries.take(batch_slice)
        min_scores = lower_bounds[batch_slice]
        if np.isneginf(min_scores).any():
            min_scores = np.maximum(min_scores, _initial_lower_bounds(batch, cell, k))
        min_cosines = np.outer(
            min_scores / l2_norms(batch.originals), inverse_norms
        ).clip(-1e6, 2)
        radii = 2 + _TOLERANCE - 2 * min_cosines.astype(np.float32)
        q_idx, c_idx = prune_candidates(batch.blocks, cell.blocks, radii, shares)

        ids = cell.ids[c_idx]
        scores = _inner_products(batch.originals[q_idx], cell.originals[c_idx])
        valid = np.flatnonzero(
            (scores >= min_scores[q_idx]) & (ids != batch.ids[q_idx])
        )
        top_k = valid[top_k_per_query(q_idx[valid], ids[valid], scores[valid], k)]
        results.append((batch.ids[q_idx[top_k]], ids[top_k], scores[top_k]))
    return [np.concatenate(column) for column in zip(*results)]
