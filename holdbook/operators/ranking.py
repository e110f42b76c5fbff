"""Row numbering and ranking that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdbook.functions.columns import lookup_by_index
from holdbook.operators.joins import with_group_totals
from holdbook.session import materialize

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def with_sequential_ids(df: DataFrame, output_col: str, offset: int = 0) -> DataFrame:
    """Assign consecutive IDs starting at ``offset + 1``, in the existing row order.

    Each partition is offset by the row count of the preceding partitions, so no sort is needed.
    """
    indexed_df = materialize(df.withColumn(output_col, F.monotonically_increasing_id()))
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    sequential_id = (
        lookup_by_index(partition_offsets, partition_id)
        + F.col(output_col) % 2**_ROW_BITS
        + (offset + 1)
    )
    return indexed_df.withColumn(output_col, sequential_id)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    sql_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number per group, cast to ``sql_type``. ``order_by`` should have no ties.

    A plain ``row_number`` window would sort each group in a single task. Instead, rows are
    range-partitioned on the sort order and numbered within each partition. A group that spans
    several partitions is offset by its row count in the preceding ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_keys = [*keys, "slice_no"]
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .count()
        .select(
            F.struct(*partition_keys).alias("part"),
            F.sum("count").over(preceding_window).alias("shift"),
        )
        .filter("shift IS NOT NULL")
    )
    numbered_df = partitioned_df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
    )
    # Only a partition's first group can have an offset, so at most one row per partition is broadcast.
    return (
        numbered_df.join(
            F.broadcast(offsets), F.struct(*partition_keys) == F.col("part"), "left"
        )
        .withColumn(
            output_col, F.expr(f"CAST({output_col} + coalesce(shift, 0) AS {sql_type})")
        )
        .drop("slice_no", "part", "shift")
    )


def with_average_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's non-null values in ascending order from 1, giving ties their average rank."""
    tiebreakers = [column for column in df.columns if column not in (*keys, value_col)]
    numbered_df = with_row_number(
        df.filter(f"{value_col} IS NOT NULL"), keys, [value_col, *tiebreakers], "place"
    )
    return with_group_totals(
        numbered_df, [*keys, value_col], f"avg(place) AS {output_col}"
    ).drop("place")
