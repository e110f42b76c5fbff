"""Daily time series operators: date spines, forward fills and as-of joins.

A series has at most one row per key and day, so window sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdbook.functions.columns import ColumnLike, as_column
from holdbook.functions.dates import date_literal, in_date_range
from holdbook.operators.joins import lookup_join, with_group_totals
from holdbook.operators.rows import union_by_name

_DAYS_PER_WEEK = 7
_DAY_BIT_SQL = "shiftleft(1L, dayofmonth({}))"


def date_ordered_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date_col)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Frame an ordered window from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def explode_date_range(start: ColumnLike, end: ColumnLike) -> Column:
    """Generate one row per day in the inclusive range, or none if ``end`` is before ``start``."""
    start, end = as_column(start), as_column(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def get_date_bounds(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str | None = None
) -> DataFrame:
    """Return each key's ``first_date`` and ``last_date`` from a date column or date range."""
    return df.groupBy(*keys).agg(
        F.min(start_col).alias("first_date"),
        F.max(end_col or start_col).alias("last_date"),
    )


def get_latest_rows(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return all rows on each key's latest date."""
    with_max_date = with_group_totals(df, keys, f"max({date_col}) AS newest_date")
    return with_max_date.filter(f"{date_col} = newest_date").drop("newest_date")


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace nulls with the key's last non-null value, independently for each column."""
    fill_window = cumulative_window(date_ordered_window(keys, date_col))
    return df.withColumns(
        {c: F.last(c, ignorenulls=True).over(fill_window) for c in columns}
    )


def forward_fill_daily(
    observations: DataFrame,
    keys: Sequence[str],
    date_col: str,
    end: date,
    start: date | None = None,
) -> DataFrame:
    """Forward-fill to one row per day, from each key's first observation through ``end``.

    The window runs over the observations only; each is then repeated until the next one. If
    ``start`` is given, observations up to that date are first collapsed into one row per key,
    so no earlier days are generated.
    """
    value_cols = [
        name for name in observations.columns if name not in (*keys, date_col)
    ]
    if start is not None:
        latest_exprs = (
            F.expr(f"max_by({c}, if({c} IS NULL, NULL, {date_col})) AS {c}")
            for c in value_cols
        )
        initial_values = (
            observations.filter(in_date_range(date_col, None, start))
            .groupBy(*keys)
            .agg(*latest_exprs)
        )
        after_start = observations.filter(F.col(date_col) > date_literal(start))
        observations = after_start.unionByName(
            initial_values.withColumn(date_col, date_literal(start))
        )
    window = date_ordered_window(keys, date_col)
    fill_window = cumulative_window(window)
    valid_until = F.coalesce(
        F.date_sub(F.lead(date_col).over(window), 1), date_literal(end)
    )
    filled = observations.filter(in_date_range(date_col, None, end)).select(
        *keys,
        date_col,
        valid_until.alias("valid_until"),
        *(F.last(c, ignorenulls=True).over(fill_window).alias(c) for c in value_cols),
    )
    return filled.select(
        *keys, explode_date_range(date_col, "valid_until").alias(date_col), *value_cols
    )


def pack_months(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    map_col: str,
    with_eve: bool = False,
) -> DataFrame:
    """Pack a series into one row per key and month, with ``map_col`` mapping dates to values.

    Date ranges can be joined to the result with :func:`join_month` before they are exploded
    into days, so the many daily rows use a map lookup instead of a shuffle join.
    ``with_eve`` also includes the last day of the previous month in each map.
    """
    value_cols_sql = ", ".join(
        column for column in series.columns if column not in (*keys, date_col)
    )
    packed_keys = (F.expr(f"{key} AS packed_key_{i}") for i, key in enumerate(keys))
    month_sql = f"trunc({date_col}, 'month')"
    if with_eve:
        both_months_sql = f"array({month_sql}, date_add({date_col}, 1))"
        month_sql = f"explode(if({date_col} = last_day({date_col}), {both_months_sql}, array({month_sql})))"
    with_month = series.selectExpr("*", f"{month_sql} AS packed_month")
    return with_month.groupBy(*packed_keys, "packed_month").agg(
        F.expr(
            f"map_from_entries(collect_list(struct({date_col}, struct({value_cols_sql})))) AS {map_col}"
        )
    )


def join_month(
    df: DataFrame,
    monthly_maps: DataFrame,
    keys: Sequence[str],
    date_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join the maps from :func:`pack_months` on ``keys`` and the month of ``date_col``.

    By default, adaptive query execution sizes the join's partitions by input bytes. If
    ``num_partitions`` is given, it neither coalesces nor splits them.
    """
    join_keys = {f"packed_key_{i}": key for i, key in enumerate(keys)}
    join_keys["packed_month"] = f"trunc({date_col}, 'month')"
    keyed = df.selectExpr(
        "*", *(f"{expr} AS {alias}" for alias, expr in join_keys.items())
    )
    if num_partitions:
        keyed, monthly_maps = (
            side.repartition(num_partitions, *join_keys)
            for side in (keyed, monthly_maps)
        )
        return keyed.join(monthly_maps, list(join_keys), "left").drop(*join_keys)
    return lookup_join(keyed, monthly_maps, list(join_keys)).drop(*join_keys)


def join_month_copartitioned(
    df: DataFrame, monthly_maps: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Apply :func:`join_month` without a shuffle to inputs co-partitioned by ``key``.

    Each row scans all months for its key, so the cost per row is bounded by the date range.
    """
    join_condition = f"{key} = packed_key_0 AND {date_col} >= packed_month AND {date_col} <= packed_end"
    month_ranges = monthly_maps.withColumn(
        "packed_end", F.last_day("packed_month")
    ).hint("merge")
    joined = df.join(month_ranges, F.expr(join_condition), "left")
    return joined.drop("packed_key_0", "packed_month", "packed_end")


def join_span_values(
    monthly_spans: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add an array of each span's daily ``value_col`` values; see :func:`span_value_expr`.

    Spans must be split at month boundaries. Unlike a full month's map, the array is small
    enough to carry through another shuffle.
    """
    monthly_maps = pack_months(
        series.select(*keys, date_col, value_col), keys, date_col, value_col
    )
    dates_sql = "sequence(packed_month, last_day(packed_month))"
    monthly_arrays = monthly_maps.withColumn(
        value_col, F.expr(f"transform({dates_sql}, d -> {value_col}[d].{value_col})")
    )
    slice_sql = f"slice({value_col}, dayofmonth(span_start), datediff(span_end, span_start) + 1)"
    return join_month(monthly_spans, monthly_arrays, keys, "month").withColumns(
        {value_col: F.expr(slice_sql), f"{value_col}_from": F.col("span_start")}
    )


def span_value_expr(value_col: str, date_col: str) -> str:
    """Return SQL that reads one day's value from the array added by :func:`join_span_values`."""
    return f"{value_col}[datediff({date_col}, {value_col}_from)]"


def pack_day_bitmasks(df: DataFrame, date_col: str) -> DataFrame:
    """Collapse rows in the same month that differ only by date into one row with a bitmask.

    The date becomes the first of the month, and bit n of ``day_bits`` is set for day n.
    Consecutive days are colocated, so partial aggregation combines them before the shuffle.
    """
    with_day_bit = df.selectExpr("*", f"{_DAY_BIT_SQL.format(date_col)} AS day_bits")
    by_month = with_day_bit.withColumn(date_col, F.trunc(date_col, "month")).groupBy(
        *df.columns
    )
    return by_month.agg(F.expr("bit_or(day_bits) AS day_bits"))


def pack_changed_days(old: DataFrame, new: DataFrame, date_col: str) -> list[DataFrame]:
    """Pack two versions of a series like :func:`pack_day_bitmasks`, excluding unchanged rows."""
    versions = {"old": old, "new": new}
    day_bit_sql = _DAY_BIT_SQL.format(date_col)
    bitmasks = (
        union_by_name(
            df.selectExpr("*", f"{day_bit_sql} AS {version}")
            for version, df in versions.items()
        )
        .withColumn(date_col, F.trunc(date_col, "month"))
        .groupBy(*old.columns)
        .agg(
            *(
                F.expr(f"coalesce(bit_or({version}), 0) AS {version}")
                for version in versions
            )
        )
    )
    return [
        bitmasks.selectExpr(*old.columns, f"{diff_sql} AS day_bits").filter(
            "day_bits <> 0"
        )
        for diff_sql in ("old & ~new", "new & ~old")
    ]


def bitmasks_to_spans(bitmasks: DataFrame, date_col: str) -> DataFrame:
    """Convert :func:`pack_day_bitmasks` rows to spans of consecutive days within each month."""
    first_day_sql = "bit_count(day_bits ^ (day_bits - 1)) - 1"
    is_single_run_sql = "bit_count(day_bits & ~shiftleft(day_bits, 1)) = 1"
    run_length_sql = "bit_count(shiftright(day_bits, day_no) ^ (shiftright(day_bits, day_no) + 1)) - 1"
    run_starts = (
        bitmasks.filter("day_bits <> 0")
        .selectExpr(
            "*",
            f"explode(sequence({first_day_sql}, if({is_single_run_sql}, {first_day_sql}, 31))) AS day_no",
        )
        .filter("getbit(day_bits, day_no) > getbit(day_bits, day_no - 1)")
    )
    return run_starts.selectExpr(
        *bitmasks.drop(date_col, "day_bits").columns,
        f"{date_col} AS month",
        f"date_add({date_col}, day_no - 1) AS span_start",
        f"date_add({date_col}, day_no - 2 + {run_length_sql}) AS span_end",
    )


def join_day_bitmasks(
    old: DataFrame, new: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Full outer join two :func:`pack_day_bitmasks` outputs by day, without exploding to days.

    Each row has the ``old`` and ``new`` value structs and the ``day_bits`` on which they apply.
    A struct is null on days that exist only in the other version.
    """
    value_cols = old.drop(*keys, date_col, "day_bits").columns
    entry_sql = f"struct(day_bits, struct({', '.join(value_cols)}) AS state)"
    versions = {"old": old, "new": new}
    monthly_entries = (
        union_by_name(
            df.selectExpr(*keys, date_col, f"{entry_sql} AS {version}")
            for version, df in versions.items()
        )
        .groupBy(*keys, date_col)
        .agg(*(F.collect_list(version).alias(version) for version in versions))
    )
    for version in versions:
        missing_days_sql = (
            f"~aggregate({version}.day_bits, 0L, (seen, own) -> seen | own) AS day_bits"
        )
        null_entry_sql = (
            f"struct({missing_days_sql}, get({version}, -1).state AS state)"
        )
        monthly_entries = monthly_entries.withColumn(
            version, F.expr(f"concat({version}, array({null_entry_sql}))")
        )
    pairs = monthly_entries.withColumn("old", F.explode("old")).withColumn(
        "new", F.explode("new")
    )
    return pairs.selectExpr(
        *keys,
        date_col,
        "old.day_bits & new.day_bits AS day_bits",
        "old.state old",
        "new.state new",
    ).filter("day_bits <> 0 AND (old IS NOT NULL OR new IS NOT NULL)")


def sum_by_day(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Mapping[str, str],
    num_partitions: int | None = None,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum each named SQL expression in ``measures`` per key and day, treating nulls as 0.

    A key's rows are usually spread over many partitions, so a plain partial aggregate would
    combine little and shuffle nearly every row. Consecutive days are colocated, so each week
    is pivoted into one row with seven slots, which shuffles a seventh as many rows.

    The final aggregation uses the session's shuffle partitions unless ``num_partitions`` is set.
    In that case, weeks are first aggregated locally by the input's existing ``partition_cols``.
    """
    slots = range(_DAYS_PER_WEEK)
    sum_exprs = (
        f"sum({m}) FILTER (WHERE slot = {s}) AS {m}_{s}"
        for s in slots
        for m in measures
    )
    slotted = df.selectExpr(
        *keys,
        *(partition_cols if num_partitions else ()),
        f"pmod(unix_date({date_col}), {_DAYS_PER_WEEK}) AS slot",
        f"date_sub({date_col}, slot) AS week",
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in measures.items()),
    )
    if num_partitions:
        partial_sums = slotted.groupBy(*partition_cols, *keys, "week").agg(
            *map(F.expr, sum_exprs)
        )
        slotted = partial_sums.repartition(num_partitions, *keys, "week")
        sum_exprs = (f"sum({m}_{s}) AS {m}_{s}" for s in slots for m in measures)
    weekly_sums = slotted.groupBy(*keys, "week").agg(*map(F.expr, sum_exprs))
    day_exprs = (
        ", ".join([f"date_add(week, {s})", *(f"{m}_{s}" for m in measures)])
        for s in slots
    )
    unpivot_sql = f"stack({len(slots)}, {', '.join(day_exprs)}) AS ({', '.join([date_col, *measures])})"
    return weekly_sums.selectExpr(*keys, unpivot_sql).filter(
        f"{next(iter(measures))} IS NOT NULL"
    )


def asof_join(
    facts: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    fact_date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Left join each fact to the latest ``series`` row for its key on or before the fact's date.

    Only distinct fact dates pass through the window, and the matches are joined back by key
    and date, so a key with very many facts does not skew a single partition.
    """
    value_cols = [name for name in series.columns if name not in keys]
    observations = series.select(
        *keys,
        F.col(series_date_col).alias(fact_date_col),
        F.struct(*value_cols).alias("answer"),
    )
    lookup_dates = facts.select(*keys, fact_date_col).distinct()
    timeline = union_by_name([observations, lookup_dates]).selectExpr(
        "*", "answer IS NULL AS is_question"
    )
    fill_window = cumulative_window(
        Window.partitionBy(*keys).orderBy(fact_date_col, "is_question")
    )
    matches = (
        timeline.withColumn(
            "answer", F.last("answer", ignorenulls=True).over(fill_window)
        )
        .filter("is_question")
        .select(*keys, fact_date_col, "answer.*")
    )
    return facts.join(matches, [*keys, fact_date_col], "left")


def explode_periods(monthly_df: DataFrame) -> DataFrame:
    """Repeat each row per period: ``month``, ``year`` and ``all`` (null ``period_start``)."""
    periods_sql = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL)"
    return monthly_df.selectExpr("*", f"{periods_sql} AS (period_kind, period_start)")
