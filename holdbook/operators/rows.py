"""Operators for deduplicating rows by key, unioning DataFrames and blocking filter pushdown."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.functions.columns import ColumnLike, as_column


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Use one aggregate per column so Spark can prune unused columns.
        order_col = as_column(order_by[0])
        agg_exprs = (
            agg_func(F.expr(name), order_col).alias(name) for name in value_cols
        )
        return df.groupBy(*keys).agg(*agg_exprs)
    selected_row = agg_func(F.struct(*value_cols), F.struct(*map(as_column, order_by)))
    return df.groupBy(*keys).agg(selected_row.alias("winner")).select(*keys, "winner.*")


def keep_first(df: DataFrame, keys: Sequence[str], *order_by: ColumnLike) -> DataFrame:
    """Deduplicate by key, keeping the first row. ``order_by`` must have no ties or nulls.

    Uses an aggregate instead of a ranking window, so partial aggregation reduces each key
    to one row per task before the shuffle. Also supports streaming DataFrames.
    """
    return _select_row_per_key(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: ColumnLike) -> DataFrame:
    """Deduplicate by key, keeping the last row; see :func:`keep_first`."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on ``columns`` from being pushed down. Rows are unchanged.

    Spark pushes a filter through a projection by inlining the projection's expressions,
    which would repeat expensive parsing. It cannot push a filter through a generator.
    """
    other_cols = (name for name in df.columns if name not in columns)
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")
