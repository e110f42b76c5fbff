"""Indices and commodities, and comparisons with them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.finance import annualized_pct
from holdbook.functions.numbers import finite
from holdbook.operators.market import first_stored_bars
from holdbook.operators.ranking import number_rows
from holdbook.operators.rows import stack
from holdbook.operators.timeseries import date_bounds, each_day, in_date_order, so_far
from holdbook.session import materialize

OWN_SERIES = "own"
MIN_BETA_OBSERVATIONS = 30


def benchmark_levels(bars: DataFrame) -> DataFrame:
    """Each benchmark's total-return ``level`` on the days that it has a bar."""
    return first_stored_bars(bars, "series_bar_id").select(
        "ticker",
        "price_date",
        "series_kind",
        "series_name",
        finite("adjusted_dividends_price").alias("level"),
    )


def series_choices(bars: DataFrame) -> DataFrame:
    """Each kind's series names in sorted order with their dates, and the dates of all indices."""
    series = materialize(
        date_bounds(bars, ["series_kind", "series_name"], "price_date")
    )
    indices = series.filter("series_kind = 'index'")
    first, last = date_bounds(indices, [], "first_date", "last_date").first()
    named = series.filter("series_name IS NOT NULL")
    return number_rows(named, ["series_kind"], ["series_name"], "sort_position").select(
        "series_kind",
        "series_name",
        "sort_position",
        "first_date",
        "last_date",
        F.lit(first).cast("date").alias("range_min"),
        F.lit(last).cast("date").alias("range_max"),
    )


def rebase(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restate each series from 100 on its first day, with the days since and a yearly rate."""
    since_start = so_far(in_date_order(keys, "price_date"))
    growth = F.try_divide("level", F.first("level").over(since_start))
    days = F.datediff("price_date", F.first("price_date").over(since_start))
    return (
        levels.withColumns({"days_elapsed": days, "index_level": growth * 100})
        .withColumn(
            "annualized_pct", annualized_pct("index_level / 100", "days_elapsed")
        )
        .drop("level")
    )


def compare_to_benchmarks(
    index: DataFrame, levels: DataFrame, tickers: Sequence[str]
) -> DataFrame:
    """Each investor's return index and the chosen benchmarks as one long series.

    A benchmark starts from 100 at its first bar within the investor's own dates, and stays
    in its own currency. ``index`` is read twice.
    """
    ranges = date_bounds(index, ["investor_id"], "panel_date")
    days = ranges.select("*", each_day("first_date", "last_date").alias("price_date"))
    series = in_date_order(["ticker"], "price_date")
    after_previous = F.coalesce(
        F.date_add(F.lag("price_date").over(series), 1), "price_date"
    )
    chosen = levels.filter(F.col("ticker").isin(*tickers)).withColumns(
        {
            "series_start": F.first("price_date").over(so_far(series)),
            "since": after_previous,
        }
    )
    bases = chosen.select(
        "ticker",
        each_day("since", "price_date").alias("base_date"),
        F.expr("level AS base"),
    )
    # Each has a row per named ticker and calendar day at most, however large the tables grow.
    benchmarks = (
        days.join(F.broadcast(chosen), "price_date")
        .withColumn("base_date", F.greatest("first_date", "series_start"))
        .join(F.broadcast(bases), ["ticker", "base_date"])
        .selectExpr(
            "investor_id",
            "ticker AS series_code",
            "price_date AS series_date",
            "series_name",
            "try_divide(level, base) * 100 AS index_level",
        )
    )
    own = index.selectExpr(
        "investor_id",
        f"'{OWN_SERIES}' AS series_code",
        "panel_date AS series_date",
        "twr_index AS index_level",
    )
    return stack([benchmarks, own])


def market_betas(
    closes: DataFrame,
    levels: DataFrame,
    index: str,
    min_observations: int = MIN_BETA_OBSERVATIONS,
) -> DataFrame:
    """Least-squares fit of each security's total returns to those of the ticker ``index``.

    Returns run between consecutive days on which both have a price, so differing holidays
    do not misalign them.
    """
    market = levels.filter((F.col("ticker") == index) & F.expr("level > 0"))
    # One ticker has one level per calendar day, however large the tables grow.
    common = closes.filter("adjusted_dividends_price > 0").join(
        F.broadcast(market.select("price_date", "level")), "price_date"
    )
    series = in_date_order(["ticker"], "price_date")
    returns = common.select(
        "ticker",
        *(
            (F.expr(price) / F.lag(price).over(series) - 1).alias(name)
            for name, price in (("x", "level"), ("y", "adjusted_dividends_price"))
        ),
    )
    moments = returns.groupBy("ticker").agg(
        F.expr("count(x) AS observations"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr("if(min(x) < max(x), var_pop(x), NULL) AS variance_x"),
        F.expr("if(min(y) < max(y), var_pop(y), NULL) AS variance_y"),
        F.expr("covar_pop(x, y) AS covariance"),
    )
    beta = "try_divide(covariance, variance_x)"
    return moments.filter(f"observations >= {min_observations}").selectExpr(
        "ticker",
        "observations",
        f"mean_y - {beta} * mean_x AS alpha",
        f"{beta} AS beta",
        f"{beta} * try_divide(covariance, variance_y) AS r_squared",
    )
