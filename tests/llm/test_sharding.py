"""Tests for sharding: weighted-median splits, balance, locality and write/read round trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import table, with_conflicting_columns


def make_metadata_df(spark, rows):
    types = {
        "size": pa.int64(),
        "x": pa.float64(),
        "source": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, doc_id=pa.int64(), **types)


def run_shard_assignment(df, dimensions, **kwargs):
    return assign_shards(df, F.col("size"), dimensions, F.col("text"), **kwargs)


def group_by_shard(assignments_df):
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_single_dimension_splits_at_weighted_medians(spark):
    rng = Random(2)
    rows = [(n, rng.randint(50, 900), n**1.5, "", str(n)) for n in range(120)]

    def split_at_median(subset):
        cum_sizes = list(accumulate(row[1] for row in subset))
        split_idx = 1 + min(
            range(len(subset)), key=lambda i: abs(cum_sizes[i] - cum_sizes[-1] / 2)
        )
        return subset[:split_idx], subset[split_idx:]

    total_bytes = sum(row[1] for row in rows)
    shards = group_by_shard(
        run_shard_assignment(
            make_metadata_df(spark, rows), ["x"], target_bytes=total_bytes // 4 + 1
        )
    )
    assert [sorted(row[:5] for row in shards[n]) for n in range(4)] == [
        quarter for half in split_at_median(rows) for quarter in split_at_median(half)
    ]


def test_each_cell_splits_along_its_widest_dimension(spark):
    rng = Random(5)
    points = [(n, 1, n / 63, rng.uniform(0, 1 if n < 32 else 0.2)) for n in range(64)]
    points_df = table(
        spark,
        points,
        doc_id=pa.int64(),
        size=pa.int64(),
        x=pa.float64(),
        y=pa.float64(),
    )

    def extent(cell, axis):
        return max(row[axis] for row in cell) - min(row[axis] for row in cell)

    def build_kd_leaves(cell, axis, depth):
        if not depth:
            return [sorted(row[0] for row in cell)]
        axis = axis or max(
            (2, 3), key=lambda dim: extent(cell, dim) / extent(points, dim)
        )
        cell = sorted(cell, key=lambda row: row[axis])
        halves = cell[: len(cell) // 2], cell[len(cell) // 2 :]
        return [
            leaf for half in halves for leaf in build_kd_leaves(half, None, depth - 1)
        ]

    shards = group_by_shard(
        assign_shards(points_df, F.col("size"), ["x", "y"], F.col("doc_id"), shards=8)
    )
    actual = [sorted(row.doc_id for row in shards[n]) for n in range(8)]
    # Both dimensions span their full range at the root, so the first split may use either.
    assert actual in (build_kd_leaves(points, 2, 3), build_kd_leaves(points, 3, 3))


def test_shards_stay_balanced_with_skewed_source_and_oversized_group(spark):
    rng = Random(3)
    unique_docs = [(rng.randint(20, 400), rng.random(), str(n)) for n in range(3000)]
    skewed_docs = unique_docs + unique_docs[:200] + [unique_docs[-1]] * 1600
    rows = [
        (n, size, x, rng.choice(["hot", "hot", "a", "b", "c", None]), text)
        for n, (size, x, text) in enumerate(skewed_docs)
    ]
    assignments_df = run_shard_assignment(
        make_metadata_df(spark, rows), ["x", "source"], shards=7
    )
    assert (
        "Python" not in assignments_df._jdf.queryExecution().executedPlan().toString()
    )
    shards = group_by_shard(assignments_df)
    sizes = [sum(row.size for row in shards[n]) for n in range(7)]
    assert Counter(row[:5] for shard in shards.values() for row in shard) == Counter(
        rows
    )
    assert max(sizes) < 1.05 * min(sizes)

    shards_per_text = Counter(
        text for _, text in {(n, row.text) for n in shards for row in shards[n]}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        unique_docs[-1][2]
    ]
    x_ranges = [
        max(row.x for row in shard) - min(row.x for row in shard)
        for shard in shards.values()
    ]
    assert sum(x_ranges) < 0.7 * len(x_ranges)


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [(1, 10, 1.0, "a", "t")] * 2 + [(None,) * 5, (2, 0, float("inf"), "", "")]
    rows += [(3, 10**9, -1e308, "b", "long"), (4, 5, 1e308, "b", "u")]
    docs_df = with_conflicting_columns(
        make_metadata_df(spark, rows), "shard", "keys", "row", "cell", "weight", "group"
    )
    assignments_df = run_shard_assignment(docs_df, ["x", "source"], shards=4)
    assert assignments_df.columns == [*docs_df.columns, "slot"]
    assigned = [
        row for shard in group_by_shard(assignments_df).values() for row in shard
    ]
    assert Counter(row[:5] for row in assigned) == Counter(rows)
    assert all(0 <= row.shard < 4 and row.cell == "mine" for row in assigned)

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written = (
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    )
    assert Counter(map(tuple, written)) == Counter(
        (row.doc_id, row.shard) for row in assigned
    )


@pytest.mark.parametrize("goal", [{"shards": 2}, {}])
def test_empty_input_returns_no_assignments(spark, goal):
    assert run_shard_assignment(
        make_metadata_df(spark, []), ["x", "source"], **goal
    ).isEmpty()
