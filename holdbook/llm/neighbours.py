"""Approximate nearest neighbour search by inner product, with an adaptive dimension scan.

The index is a two-level inverted file (IVF). Each vector is assigned to its nearest coarse cluster
(*region*), then to the nearest inverted *list* in that region. Only the region centroids are held
on the driver; the list centroids are a DataFrame, so their number can scale with the data. Each
list is stored in bounded-size chunks (*cells*), rotated and split into column blocks. A query
probes its nearest lists, where hypothesis tests prune most candidates after a few blocks (see
:mod:`~holdbook.llm.dimension_scan`). The nearest lists are probed first, so that their top scores
tighten the pruning threshold for the rest. Short lists are combined into a list group (*shelf*),
and a query is sent to each group once, however many of its lists it probes.

The number of regions and lists to probe depends on the data. It is calibrated for each search
against the brute-force neighbours of a sample of the queries.

Duplicate vectors have equal scores, and ties are broken by the smaller id. The index therefore
records each vector's number of preceding duplicates with smaller ids (*seniors*). A vector with
more than ``k`` of them can never be in the top ``k``, even if one is the query itself, so a search
can skip it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.llm.arrays import lists, run_bounds
from holdbook.llm.dimension_scan import (
    Vectors,
    top_k_per_query,
    l2_normalize,
    random_rotation,
    rejection_thresholds,
    scan,
)
from holdbook.llm.frames import bounded_sample
from holdbook.operators.joins import broadcast_if_small, lookup_join
from holdbook.session import materialize

_VALUES_PER_CELL = 2**17
_VALUES_PER_ROUTING_BATCH = 2**19
_VALUES_PER_TASK = 2**22
_SAMPLES_PER_LIST = 40
# list_no = region * _REGION_STRIDE + the list's index within the region.
_REGION_STRIDE = 2**32
# The lists that a query probes within a list group must fit in a single integer bitmask.
_MAX_LIST_GROUP_BITS = 5
_KMEANS_ITERATIONS = 12
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


class Quantizer(NamedTuple):
    """Coarse quantizer: the region ``centroids`` and the ``rotation`` into column blocks."""

    centroids: np.ndarray
    rotation: np.ndarray

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.centroids.T


class Probes(NamedTuple):
    """How many ``regions`` a query probes, and how many ``lists`` in total across them."""

    regions: int
    lists: int


_EXHAUSTIVE_PROBES = Probes(2**30, 2**30)


class VectorIndex(NamedTuple):
    """A two-level IVF index stored as DataFrames.

    ``regions`` has one row per ``region``, with the packed ``centroids`` of its ``n_lists`` lists.
    ``cells`` has one row per cell, with its ``list_no``, its minimum preceding-duplicate count
    (``fewest_seniors``), and the packed arrays ``ids``, ``originals``, ``blocks`` and ``seniors``.
    ``shelf_lists`` is the number of consecutive lists per list group. ``tasks`` caps the task count
    of Python stages. It scales with the data size, since every task starts a Python worker however
    small its partition is.
    """

    quantizer: Quantizer
    regions: DataFrame
    cells: DataFrame
    shelf_lists: int
    tasks: int

    def contenders(self, k: int) -> DataFrame:
        """Return the cells with at least one vector that could rank in the top ``k``."""
        return self.cells.filter(F.col("fewest_seniors") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, and deduplicate by id."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], max_values: int = _VALUES_PER_CELL
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices of up to about ``max_values`` values, each with its vector matrix."""
    for batch in (batch for batch in batches if len(batch)):
        matrix = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        step = max(1, max_values // max(matrix.shape[1], 32))
        for start in range(0, len(batch), step):
            yield batch.slice(start, step), matrix[start : start + step]


def _to_matrix(table: pa.Table) -> np.ndarray:
    return np.concatenate([matrix for _, matrix in _iter_matrices(table.to_batches())])


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    return zip(keys[order[bounds[:-1]]].tolist(), np.split(order, bounds[1:-1]))


def _pack_row(**fields: int | np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch, serializing array fields to bytes."""
    row = {
        name: value if np.isscalar(value) else value.tobytes()
        for name, value in fields.items()
    }
    return pa.RecordBatch.from_pylist([row])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_vectors(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(
        len(ids) // 8, -1
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _fit_centroids(unit_vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit centroids with spherical k-means. An empty cluster keeps its previous centroid."""
    centroids = np.unique(unit_vectors[:n_clusters], axis=0)
    chunks = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / 2048))
    for _ in range(_KMEANS_ITERATIONS):
        sums = 1e-3 * centroids
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = l2_normalize(sums)
    return centroids


def _fit_regions(sample: DataFrame, quantizer: Quantizer, max_sample: int) -> DataFrame:
    """Fit each region's list centroids independently, with one list per 40 sampled vectors.

    Each region's centroid is added to its sample, so that every region gets at least one list.
    """

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_matrices(batches):
            yield batch.append_column(
                "region", pa.array(quantizer.closeness(matrix).argmax(1))
            )

    def fit_lists(group: pa.Table) -> pa.Table:
        unit_vectors = l2_normalize(_to_matrix(group.sort_by("turn")))
        centroids = _fit_centroids(
            unit_vectors, max(1, round(len(group) / _SAMPLES_PER_LIST))
        )
        row = _pack_row(
            region=group["region"][0].as_py(),
            n_lists=len(centroids),
            centroids=centroids,
        )
        return pa.table(row)

    vectors = _matrix_to_list_array(quantizer.centroids.astype(np.float64))
    seeds = pa.table({"vector": vectors, "region": np.arange(len(vectors))})
    sample_window = Window.partitionBy("region").orderBy(F.xxhash64("id"), "id")
    return (
        sample.mapInArrow(
            assign_regions, "id bigint, vector array<double>, region bigint"
        )
        .unionByName(
            sample.sparkSession.createDataFrame(seeds), allowMissingColumns=True
        )
        .withColumn("turn", F.row_number().over(sample_window))
        .filter(F.col("turn") <= max_sample)
        .groupBy("region")
        .applyInArrow(fit_lists, "region bigint, n_lists bigint, centroids binary")
    )


def _route_to_regions(
    df: DataFrame, quantizer: Quantizer, regions: DataFrame, n_regions: int
) -> DataFrame:
    """Batch vectors by their ``n_regions`` nearest regions and join each region's centroids."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_matrices(batches, _VALUES_PER_ROUTING_BATCH):
            nearest = np.argsort(-quantizer.closeness(matrix), axis=1, kind="stable")[
                :, :n_regions
            ]
            for region, flat_idx in _group_indices(nearest.ravel()):
                idx = flat_idx // nearest.shape[1]
                yield _pack_row(
                    region=region, ids=batch["id"].to_numpy()[idx], vectors=matrix[idx]
                )

    routed_df = df.mapInArrow(route, "region bigint, ids binary, vectors binary")
    return lookup_join(routed_df, regions, ["region"], "inner")


def _score_lists(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a packed row's ids, vectors and cosine similarities to its region's list centroids."""
    ids, matrix = _unpack_vectors(row["ids"], row["vectors"])
    centroids = np.frombuffer(row["centroids"], np.float32).reshape(row["n_lists"], -1)
    return ids, matrix, l2_normalize(matrix) @ centroids.T


def _assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        ids, matrix, similarity = _score_lists(row)
        list_nos = row["region"] * _REGION_STRIDE + similarity.argmax(axis=1)
        yield pa.record_batch(
            {"id": ids, "vector": _matrix_to_list_array(matrix), "list_no": list_nos}
        )


def _count_preceding_duplicates(
    matrix: np.ndarray, prev_row: np.ndarray | None, prev_count: int
) -> np.ndarray:
    """Count the consecutive duplicates immediately before each row.

    The count carries over from the previous batch, which ended in ``prev_count`` copies of
    ``prev_row``.
    """
    indices = np.arange(len(matrix))
    first_run_start = -prev_count if np.array_equal(matrix[0], prev_row) else 0
    is_new_run = np.append(False, (matrix[1:] != matrix[:-1]).any(axis=1))
    return indices - np.maximum.accumulate(
        np.where(is_new_run, indices, first_run_start)
    )


def _build_cells(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    """Pack rows into cells. Input must be sorted by list, with duplicates adjacent in id order."""
    prev_row, prev_count = None, 0
    for batch, matrix in _iter_matrices(batches):
        ids = batch["id"].to_numpy()
        blocks = l2_normalize(matrix) @ quantizer.rotation
        duplicate_counts = _count_preceding_duplicates(matrix, prev_row, prev_count)
        prev_row = matrix[-1]
        prev_count = duplicate_counts[-1] + 1
        for list_no, idx in _group_indices(batch["list_no"].to_numpy()):
            vectors = Vectors(ids, matrix, blocks).take(idx)._asdict()
            counts = duplicate_counts[idx]
            yield _pack_row(
                list_no=list_no, **vectors, seniors=counts, fewest_seniors=counts.min()
            )


def build_index(
    vectors: DataFrame, max_sample: int = 65_536, block_width: int = 16
) -> VectorIndex:
    """Index every valid ``embedding`` by its ``vec_id``, using about sqrt(n) inverted lists.

    Sampling is used only to fit the centroids, at about 40 vectors per list. No single fit, whether
    of the regions or of one region's lists, reads more than ``max_sample`` vectors. Skewed lists,
    such as one with many duplicates of a vector, are split across cells and partitions.

    Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or
    non-finite value, or differ from the most common dimension. If an id has several vectors, the
    smallest is kept. Other columns are ignored, and an empty input produces an empty index.
    """
    valid_df = materialize(_filter_valid_vectors(vectors))
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    cores = valid_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(cores, math.ceil(count * dimension / _VALUES_PER_TASK))
    n_tasks = min(n_tasks, 1 + count * dimension // _VALUES_PER_CELL)
    valid_df = valid_df.filter(F.size("vector") == dimension).coalesce(n_tasks)

    n_lists = max(1, math.isqrt(count))
    sample_size = n_lists * _SAMPLES_PER_LIST
    sample = bounded_sample(valid_df, "id", min(max_sample, sample_size)).toArrow()
    points = _to_matrix(sample) if len(sample) else np.ones((1, dimension))
    quantizer = Quantizer(
        _fit_centroids(l2_normalize(points), math.isqrt(n_lists)),
        random_rotation(dimension, block_width, np.random.default_rng(0)),
    )
    is_sampled = F.pmod(F.xxhash64("id"), F.lit(max(count, 1))) < sample_size
    regions = _fit_regions(valid_df.filter(is_sampled), quantizer, max_sample)
    regions = broadcast_if_small(materialize(regions))
    assigned_df = _route_to_regions(valid_df, quantizer, regions, 1).mapInArrow(
        _assign_lists, "id bigint, vector array<double>, list_no bigint"
    )
    sort_keys = ("list_no", F.xxhash64("vector"), "id")
    sorted_df = (
        materialize(assigned_df)
        .repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    cells = sorted_df.mapInArrow(
        partial(_build_cells, quantizer=quantizer),
        "list_no bigint, ids binary, originals binary, blocks binary, seniors binary, "
        "fewest_seniors bigint",
    )
    lists_per_cell = max(1, _VALUES_PER_CELL // (dimension * n_lists))
    lists_per_group = 2 ** min(lists_per_cell.bit_length() - 1, _MAX_LIST_GROUP_BITS)
    return VectorIndex(quantizer, regions, materialize(cells), lists_per_group, n_tasks)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` per query. Spark also applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact top ``k`` within a partition's cells, with their list numbers."""
    best = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0),
        np.empty(0, np.int64),
    ]
    min_scores = np.full(len(ids), -np.inf)
    for cell in _iter_rows(batches):
        vec_ids, vectors = _unpack_vectors(cell["ids"], cell["originals"])
        scores = queries @ vectors.T
        query_idx, vec_idx = np.nonzero(
            (scores >= min_scores[:, None]) & (ids[:, None] != vec_ids)
        )
        candidates = (
            query_idx,
            vec_ids[vec_idx],
            scores[query_idx, vec_idx],
            np.full(len(query_idx), cell["list_no"]),
        )
        best = [np.concatenate(pair) for pair in zip(best, candidates)]
        top_idx = top_k_per_query(*best[:3], k)
        best = [column[top_idx] for column in best]
        bounds = run_bounds(best[0])
        kth_idx = bounds[1:][np.diff(bounds) == k] - 1
        min_scores[best[0][kth_idx]] = best[2][kth_idx]
    yield pa.record_batch(
        [ids[best[0]], *best[1:]], ["query_id", "vec_id", "score", "list_no"]
    )


def _find_nearest_lists(
    index: VectorIndex, queries: DataFrame, probes: Probes
) -> DataFrame:
    """Return each query's ``id`` and the numbers of the ``lists`` to probe, nearest first."""

    def rank_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            ids, _, similarity = _score_lists(row)
            nearest = np.argsort(-similarity, axis=1, kind="stable")[:, : probes.lists]
            distances = _matrix_to_list_array(
                1 - np.take_along_axis(similarity, nearest, axis=1)
            )
            list_nos = _matrix_to_list_array(row["region"] * _REGION_STRIDE + nearest)
            yield pa.record_batch({"id": ids, "gaps": distances, "lists": list_nos})

    top_lists_expr = (
        f"slice(sort_array(arrays_zip(gaps, lists)), 1, {probes.lists}).lists AS lists"
    )
    return (
        _route_to_regions(
            queries.coalesce(index.tasks),
            index.quantizer,
            index.regions,
            probes.regions,
        )
        .mapInArrow(rank_lists, "id bigint, gaps array<float>, lists array<bigint>")
        .groupBy("id")
        .agg(F.expr("collect_list(struct(gaps, lists)) AS offers"))
        .selectExpr(
            "id", "flatten(offers.gaps) AS gaps", "flatten(offers.lists) AS lists"
        )
        .selectExpr("id", top_lists_expr)
    )


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    dimension = index.quantizer.rotation.shape[1]
    return materialize(
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == dimension)
        .coalesce(index.tasks)
    )


def _estimate_probes(
    index: VectorIndex, valid_queries: DataFrame, k: int, recall: float, trials: int
) -> Probes:
    sample = bounded_sample(valid_queries, "id", trials).toArrow().combine_chunks()
    if not len(sample):
        return Probes(1, 1)
    ids = sample["id"].to_numpy()
    matrix = _to_matrix(sample)
    exact_df = index.contenders(k).mapInArrow(
        partial(_brute_force_search, ids=ids, queries=matrix, k=k),
        f"{_RESULT_SCHEMA}, list_no bigint",
    )
    ground_truth = materialize(
        _rank_top_k(exact_df, k).selectExpr("query_id AS id", "list_no")
    )
    region_ranks = (
        np.argsort(np.argsort(-index.quantizer.closeness(matrix), kind="stable")) + 1
    )
    ranks_by_query = dict(zip(ids.tolist(), region_ranks))
    ranks = sorted(
        ranks_by_query[query_id][list_no // _REGION_STRIDE]
        for query_id, list_no in ground_truth.collect()
    )
    # Regions are cheap to probe, so they get only a quarter of the allowed recall loss.
    n_regions = int(max(ranks[: math.ceil((3 + recall) / 4 * len(ranks))], default=1))

    sample_df = valid_queries.sparkSession.createDataFrame(sample)
    probed_df = _find_nearest_lists(
        index, sample_df, _EXHAUSTIVE_PROBES._replace(regions=n_regions)
    ).join(ground_truth, "id")
    list_ranks = probed_df.selectExpr("array_position(lists, list_no) AS place").filter(
        "place > 0"
    )
    required_ranks = sorted(rank for [rank] in list_ranks.collect())[
        : math.ceil(recall * len(ranks))
    ]
    return Probes(n_regions, max(required_ranks, default=1))


def estimate_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trials: int = 256,
) -> Probes:
    """Estimate the fewest probes that reach the target ``recall`` on ``trials`` sampled queries.

    :func:`search` uses the same probe counts, so this predicts its cost.
    """
    return _estimate_probes(index, _prepare_queries(index, queries), k, recall, trials)


def _route_queries(
    batches: Iterator[pa.RecordBatch], shelf_lists: int
) -> Iterator[pa.RecordBatch]:
    """Pack queries into bounded batches per list group, with a bitmask of the lists each probes."""
    for batch, matrix in _iter_matrices(batches):
        ids = batch["id"].to_numpy()
        min_scores = batch["floor"].fill_null(-np.inf).to_numpy()
        query_idx = np.repeat(
            np.arange(len(ids)), batch["lists"].value_lengths().to_numpy()
        )
        groups, slots = np.divmod(batch["lists"].flatten().to_numpy(), shelf_lists)
        for group, probe_idx in _group_indices(groups):
            starts = run_bounds(query_idx[probe_idx])[:-1]
            idx = query_idx[probe_idx[starts]]
            masks = np.add.reduceat(1 << slots[probe_idx], starts)
            yield _pack_row(
                shelf=group,
                query_ids=ids[idx],
                queries=matrix[idx],
                floors=min_scores[idx],
                wants=masks,
            )


def _scan_cells(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, k: int, shares: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        query_idx = np.flatnonzero(
            np.frombuffer(row["wants"], np.int64) >> row["slot"] & 1
        )
        if not len(query_idx):
            continue
        query_ids, matrix = (
            arr[query_idx] for arr in _unpack_vectors(row["query_ids"], row["queries"])
        )
        queries = Vectors(query_ids, matrix, l2_normalize(matrix) @ rotation)
        ids, originals = _unpack_vectors(row["ids"], row["originals"])
        blocks = np.frombuffer(row["blocks"], np.float32).reshape(
            len(rotation), len(ids), -1
        )
        cell = Vectors(ids, originals, blocks).take(
            np.frombuffer(row["seniors"], np.int64) <= k
        )
        matches = scan(
            queries, np.frombuffer(row["floors"])[query_idx], cell, k, shares
        )
        yield pa.record_batch(matches, ["query_id", "vec_id", "score"])


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    significance: float = 0.002,
    trials: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product of the original vectors, in double precision. Ties are
    broken by the smaller id, and a query never matches its own id. If there are fewer than ``k``
    candidates, all are returned. ``queries`` is validated as in :func:`build_index`.

    Enough lists are probed to reach the target ``recall`` on ``trials`` sampled queries. Each
    hypothesis test prunes a true neighbour with probability at most ``significance``.
    """
    rotation = index.quantizer.rotation
    lists_per_group = index.shelf_lists
    thresholds = rejection_thresholds(len(rotation), rotation.shape[2], significance)
    group_exprs = (
        f"list_no div {lists_per_group} AS shelf",
        f"list_no % {lists_per_group} AS slot",
    )
    cells = index.contenders(k).selectExpr("*", *group_exprs)

    def probe_lists(df: DataFrame) -> DataFrame:
        routed_df = df.mapInArrow(
            partial(_route_queries, shelf_lists=lists_per_group),
            "shelf bigint, query_ids binary, queries binary, floors binary, wants binary",
        )
        joined_df = lookup_join(routed_df, cells, ["shelf"], "inner").coalesce(
            index.tasks
        )
        return joined_df.mapInArrow(
            partial(_scan_cells, rotation=rotation, k=k, shares=thresholds),
            _RESULT_SCHEMA,
        )

    def partition_by_nearest_list(df: DataFrame) -> DataFrame:
        """Co-locate similar queries: they probe the same lists, giving fewer, fuller batches."""
        sort_keys = (F.col("lists")[0], "id")
        materialized_df = materialize(df.coalesce(index.tasks))
        return materialized_df.repartitionByRange(
            query_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)

    valid_queries = _prepare_queries(index, queries)
    probes = _estimate_probes(index, valid_queries, k, recall, trials)
    initial_lists = f"slice(lists, 1, {math.ceil(probes.lists / 10)})"
    query_tasks = min(
        index.tasks, 1 + valid_queries.count() * rotation.shape[1] // _VALUES_PER_CELL
    )
    probe_plan = partition_by_nearest_list(
        valid_queries.join(_find_nearest_lists(index, valid_queries, probes), "id")
    )
    first_pass = probe_plan.selectExpr(
        "id", "vector", f"{initial_lists} AS lists", "double(NULL) AS floor"
    )
    initial_top_k = materialize(
        _rank_top_k(probe_lists(first_pass), k).coalesce(index.tasks)
    )

    # Queries with fewer than k candidates after the first pass fall back to probing all other lists.
    min_scores = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    fallback_lists = _find_nearest_lists(
        index, valid_queries.join(min_scores, "id", "left_anti"), _EXHAUSTIVE_PROBES
    )
    second_pass = partition_by_nearest_list(
        probe_plan.join(min_scores, "id", "left").join(
            fallback_lists.toDF("id", "all_lists"), "id", "left"
        )
    )
    remaining_lists = (
        f"array_except(coalesce(all_lists, lists), {initial_lists}) AS lists"
    )
    candidates = initial_top_k.drop("rank").union(
        probe_lists(second_pass.selectExpr("id", "vector", remaining_lists, "floor"))
    )
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")
