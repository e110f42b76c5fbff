"""Partition rows into balanced shards that co-locate similar rows, using a k-d tree on metadata.

All cells of a tree level are split at once, each along its widest dimension at its weighted median.
The median is found by iteratively refining distributed histograms, so no cell is ever sorted or
collected. The finished tree is evaluated as a single expression over a row's metadata. Only
built-in Spark functions are used, and only one row per cell is returned to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdbook.functions.columns import lookup_by_index
from holdbook.operators.joins import with_group_totals
from holdbook.operators.ranking import with_row_number
from holdbook.session import materialize

# A row's key along a dimension is its coordinate followed by tie-break bits, so even a skewed
# value (say, one shared by a third of all rows) can be split like any other range.
_COORDINATE_BITS = 20
_TIE_BREAK_BITS = 42
_NUM_BINS = 4096

# Allowed deviation of a split from the median, as a fraction of the target shard size.
_PRECISION = 0.001


class _TreeLevel(NamedTuple):
    """The split dimension and the left child's inclusive upper key for each cell of a level."""

    axes: list[int]
    cuts: list[int]


def _with_cells(points: DataFrame, levels: list[_TreeLevel]) -> DataFrame:
    """Add the ``cell`` that each point reaches by traversing ``levels``.

    The traversal is a fold, so the expression does not grow with tree depth. Nodes use binary heap
    numbering, and ``cell`` is relative to the first node below the last level.
    """
    axes = [axis for level in levels for axis in level.axes]
    cuts = [cut for level in levels for cut in level.cuts]

    def descend(node: Column, _: Column) -> Column:
        goes_right = F.col("keys")[lookup_by_index(axes, node)] > lookup_by_index(
            cuts, node
        )
        return 2 * node + 1 + goes_right.cast("int")

    leaf_node = F.aggregate(F.array_repeat(F.lit(0), len(levels)), F.lit(0), descend)
    return points.withColumn("cell", leaf_node - len(axes))


def _find_widest_ranges(
    points: DataFrame, dimensions: int
) -> dict[int, tuple[int, int, int]]:
    """Return each non-empty cell's widest dimension and its min and max key along it."""
    keys = [F.col("keys")[axis] for axis in range(dimensions)]
    extents = points.groupBy("cell").agg(
        F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    return {
        cell: max(
            zip(range(dimensions), lows, highs),
            key=lambda extent: extent[2] - extent[1],
        )
        for cell, lows, highs in extents.collect()
    }


def _find_median_bins(
    points: DataFrame,
    axes: list[int],
    ranges: list[tuple[int, int]],
    shard_counts: list[int],
) -> DataFrame:
    """Return each cell's histogram bin where cumulative weight reaches the left child's target."""
    cell = F.col("cell")
    key = F.col("keys")[lookup_by_index(axes, cell)]
    low = lookup_by_index((low for low, _ in ranges), cell)
    bin_width = lookup_by_index(
        ((high - low) // _NUM_BINS + 1 for low, high in ranges), cell
    )
    overflow_bin = F.when(key < low, -1).when(
        key > lookup_by_index((high for _, high in ranges), cell), _NUM_BINS
    )
    bins = points.groupBy(
        cell,
        overflow_bin.otherwise(F.call_function("div", key - low, bin_width)).alias(
            "bin"
        ),
    ).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.sum("weight").alias("weight"),
    )

    cell_window = Window.partitionBy(cell)
    shard_count = lookup_by_index(shard_counts, cell)
    target_weight = F.sum("weight").over(cell_window) * (
        F.floor(shard_count / 2) / shard_count
    )
    excess = F.sum("weight").over(cell_window.orderBy("bin")) - target_weight
    return (
        bins.withColumn("excess", excess)
        .filter("excess >= 0 AND excess < weight")
        .drop("bin")
    )


def _split_level(
    points: DataFrame, dimensions: int, shard_counts: list[int], tolerance: float
) -> _TreeLevel:
    """Split each multi-shard cell in proportion to the number of shards each child will get."""
    # A single-shard cell keeps a split point below all keys, so all its rows go to the right child.
    level = _TreeLevel([0] * len(shard_counts), [-1] * len(shard_counts))
    ranges = [(0, 0)] * len(shard_counts)
    pending_cells = set()
    for cell, (axis, low, high) in _find_widest_ranges(points, dimensions).items():
        if shard_counts[cell] > 1:
            level.axes[cell], ranges[cell] = axis, (low, high)
            pending_cells.add(cell)
    while pending_cells:
        bins = _find_median_bins(points, level.axes, ranges, shard_counts).collect()
        bins, pending_cells = [row for row in bins if row.cell in pending_cells], set()
        for cell, low, high, weight, excess in bins:
            level.cuts[cell], ranges[cell] = (
                high if excess <= weight / 2 else low - 1
            ), (low, high)
            if low < high and min(excess, weight - excess) > tolerance:
                pending_cells.add(cell)
    return level


def _to_numeric_position(df: DataFrame, column: str) -> Column:
    """Convert a column to double: cast numbers (null if non-finite) and hash all other types."""
    if isinstance(df.select(column).schema[0].dataType, NumericType):
        value = F.col(column).cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.xxhash64(column).cast("double")


def _scale_coordinate(
    position: Column, low: float | None, high: float | None
) -> Column:
    """Min-max scale a position to an integer from 1 up, so dimensions are comparable; null is 0."""
    fraction = F.try_divide(
        position / 2 - F.lit(low) / 2, F.lit(high) / 2 - F.lit(low) / 2
    )
    return F.coalesce(F.floor(fraction * (2**_COORDINATE_BITS - 2)) + 1, F.lit(0))


def assign_shards(
    df: DataFrame,
    weight: Column,
    dimensions: Sequence[str],
    group: Column,
    shards: int | None = None,
    target_bytes: int = 2**28,
    whole_group_share: float = 0.01,
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, ordered by ``doc_id``.

    Cells are split until each weighs about ``target_bytes``, or into exactly ``shards`` if given.
    A cell with an odd shard count is split at the corresponding quantile. Rows with the same
    ``group``, such as identical texts, take the coordinates of the group's first row. They share a
    shard unless the group is heavier than both ``whole_group_share`` of a shard and the heaviest
    single row, in which case it may be split to keep shards balanced. ``df`` is scanned several
    times, so pass metadata rather than full texts.

    A null or non-finite dimension is treated as a separate value. The minimum row weight is one.
    Duplicate rows share a shard but get distinct slots. With too few rows, some shards are empty.
    Existing ``shard`` or ``slot`` columns are overwritten.
    """
    axes = range(len(dimensions))
    features_df = df.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.greatest(weight.cast("bigint"), F.lit(1)).alias("weight"),
        F.array(*(_to_numeric_position(df, name) for name in dimensions)).alias(
            "positions"
        ),
        F.xxhash64(group).alias("group"),
    )
    positions = [F.col("positions")[axis] for axis in axes]
    total_weight, max_row_weight, lows, highs = features_df.agg(
        F.coalesce(F.sum("weight"), F.lit(1)),
        F.coalesce(F.max("weight"), F.lit(1)),
        F.array(*map(F.min, positions)),
        F.array(*map(F.max, positions)),
    ).first()
    shards = shards or math.ceil(total_weight / target_bytes)
    max_group_weight = max(max_row_weight, whole_group_share * total_weight / shards)

    salt = F.pmod(
        F.xxhash64("doc_id"), F.ceil(F.col("group_weight") / max_group_weight)
    )
    tiebreaker = F.shiftrightunsigned("group", 65 - _TIE_BREAK_BITS) + salt
    coordinates = (
        _scale_coordinate(F.col("lead.positions")[a], lows[a], highs[a]) for a in axes
    )
    keyed_df = with_group_totals(
        features_df,
        ["group"],
        "sum(weight) AS group_weight",
        "min(struct(doc_id, positions)) AS lead",
    ).select(
        "row",
        "doc_id",
        "weight",
        F.array(
            *(F.shiftleft(coord, _TIE_BREAK_BITS) + tiebreaker for coord in coordinates)
        ).alias("keys"),
    )

    points, levels, shard_counts = (
        materialize(keyed_df.drop("row", "doc_id")),
        [],
        [shards],
    )
    tolerance = _PRECISION * total_weight / shards
    while max(shard_counts) > 1:
        levels.append(
            _split_level(
                _with_cells(points, levels), len(dimensions), shard_counts, tolerance
            )
        )
        shard_counts = [
            half for count in shard_counts for half in (count // 2, count - count // 2)
        ]
    shard_offsets = accumulate(shard_counts, initial=0)
    sharded_df = _with_cells(keyed_df, levels).select(
        "row",
        "doc_id",
        "keys",
        lookup_by_index(shard_offsets, F.col("cell")).cast("int").alias("shard"),
    )
    numbered_df = with_row_number(
        sharded_df, ["shard"], ["doc_id", "keys"], "slot", "bigint"
    )
    output_row = F.col("row").withField("shard", F.col("shard"))
    output_row = output_row.withField("slot", F.col("slot") - 1)
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` to a new directory as Parquet, partitioned by shard and sorted by slot.

    ``assignments`` is the output of :func:`assign_shards` for the documents' metadata. Rows that
    share a ``doc_id``, including a null one, all get the first shard and slot assigned to that id.
    """
    first_assignments = assignments.groupBy(F.struct("doc_id").alias("id")).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    sharded_df = docs.select(
        F.struct("doc_id").alias("id"), F.struct("*").alias("row")
    ).join(first_assignments, "id")
    output_row = F.col("row").withField("shard", F.col("place.shard"))
    sharded_df = sharded_df.select(
        output_row.withField("slot", F.col("place.slot")).alias("row")
    ).select("row.*")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
