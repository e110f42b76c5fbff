"""Test approximate nearest-neighbour search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from holdbook.llm.dimension_scan import (
    l2_normalize,
    random_rotation,
    rejection_thresholds,
    prune_candidates,
)
from holdbook.llm.neighbours import build_index, estimate_probes, search
from tests.llm.corpora import table, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def reference_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def test_pruning_rejects_most_candidates_early_with_high_recall():
    rng = np.random.default_rng(0)
    # The norm is concentrated in the leading dimensions, so the rotation must spread it evenly.
    unit_vectors = l2_normalize(rng.normal(size=(1500, 64)) / np.arange(1, 65) ** 0.5)
    blocks = unit_vectors @ random_rotation(64, 16, rng)
    thresholds = rejection_thresholds(4, 16, 0.002)
    distances = 2 - 2 * unit_vectors[:100] @ unit_vectors.T
    radii = np.broadcast_to(
        np.sort(distances, axis=1)[:, 20:21] + 1e-5, distances.shape
    )

    remaining_at_halfway, _ = prune_candidates(
        blocks[:2, :100], blocks[:2], radii, thresholds
    )
    query_idx, candidate_idx = prune_candidates(
        blocks[:, :100], blocks, radii, thresholds
    )
    assert len(remaining_at_halfway) < distances.size / 2
    assert np.all(
        distances[query_idx, candidate_idx] <= radii[query_idx, candidate_idx] + 1e-5
    )
    assert len(query_idx) >= 0.98 * np.sum(distances <= radii)


@pytest.mark.parametrize("kind", ["even", "clusters of uneven length, a third copies"])
def test_recall_is_high_and_scores_are_exact(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 40))
    if kind != "even":
        vectors += 2 * rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
        vectors[::3] = 3 * vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    actual = sorted(
        search(
            build_index(embeddings_df),
            embeddings_df.filter("vec_id % 10 = 0"),
            trials=100,
        ).collect()
    )

    query_ids, true_positives = range(0, 3000, 10), 0
    assert [row[:2] for row in actual] == [
        (q, rank) for q in query_ids for rank in range(1, 21)
    ]
    for query_id, start in zip(query_ids, range(0, len(actual), 20)):
        _, _, ids, scores = map(list, zip(*actual[start : start + 20]))
        assert np.allclose(scores, vectors[ids] @ vectors[query_id], rtol=1e-12, atol=0)
        assert sorted(set(zip(np.negative(scores), ids))) == list(
            zip(np.negative(scores), ids)
        )
        true_positives += len(
            set(ids) & set(reference_neighbours(vectors, query_id, 20))
        )
    assert true_positives >= 0.9 * len(actual)


def test_list_count_grows_and_probe_fraction_falls_as_clustered_data_grows(spark):
    rng = np.random.default_rng(3)
    probe_fractions = []
    for count in (1_600, 40_000):
        centroids = rng.normal(size=(60, 16))[rng.integers(60, size=count)]
        embeddings_df = make_embeddings_df(
            spark, list(enumerate(rng.normal(1.5 * centroids).tolist()))
        )
        # A single fit on a sample of this size supports only 20 inverted lists.
        index = build_index(embeddings_df, max_sample=800)
        [n_lists] = index.regions.selectExpr("sum(n_lists)").first()
        assert 0.8 < n_lists / math.sqrt(count) < 1.2
        assert index.cells.selectExpr("sum(length(ids)) div 8").first()[0] == count
        probe_fractions.append(
            estimate_probes(index, embeddings_df.filter("vec_id % 20 = 0")).lists
            / n_lists
        )
    assert probe_fractions[1] < probe_fractions[0] / 2


def test_indexes_all_duplicates_and_skips_excess_without_changing_results(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 1024)).astype(np.float32)
    duplicate_ids = [n for n in range(1500) if n % 100]
    vectors[duplicate_ids] = vectors[1]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df)
    n_indexed, n_scanned = (
        cells_df.selectExpr("sum(length(ids)) div 8").first()[0]
        for cells_df in (index.cells, index.contenders(5))
    )
    assert n_indexed == 1500 and n_scanned < 1100

    query_ids = [1, 5, 6, 7, 1499]
    actual = search(
        index, embeddings_df.filter(embeddings_df.vec_id.isin(query_ids)), k=5
    ).collect()
    expected = {
        query_id: reference_neighbours(vectors, query_id, 5) for query_id in query_ids
    }
    assert {
        q: [row.vec_id for row in sorted(actual) if row[0] == q] for q in query_ids
    } == expected


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 0]),
        (4, [2, 0]),
        (4, [2, 0]),
        (3, [-1, 0]),
        (2, [0, 1e-30]),
    ]
    invalid_rows = [
        (20, None),
        (21, []),
        (22, [0, 0]),
        (23, [1, None]),
        (24, [math.nan, 1]),
    ]
    invalid_rows += [(25, [math.inf, 1]), (26, [1, 2, 3]), (None, [9, 9]), (3, [7, 7])]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, valid_rows + invalid_rows), "id", "vector", "score"
    )
    actual = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 0 OR vec_id >= 20")
    ).collect()
    assert sorted(actual) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 2, 0.0),
        (0, 4, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert search(
        build_index(make_embeddings_df(spark, rows)),
        make_embeddings_df(spark, [(0, [1.0])]),
    ).isEmpty()
