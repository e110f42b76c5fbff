"""Attribute each investor's yearly return to individual securities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.operators.market import Market
from holdbook.operators.panel import value_monthly_spans_with_previous
from holdbook.operators.rows import union_by_name
from holdbook.operators.timeseries import (
    date_ordered_window,
    join_span_values,
    span_value_expr,
)
from holdbook.session import materialize

_YEAR_KEY = ("investor_id", "calendar_year")


def _compute_contribution_factors(return_index: DataFrame) -> DataFrame:
    """Compute, per day, the percentage points that a 1 EUR gain adds to the yearly return.

    The factor is 1 EUR as a percentage of the day's capital, compounded by the year-to-date return
    through the previous day. Years with an undefined return on any day are excluded.
    """
    previous_capital = F.lag(F.expr("total_value_eur + balance"))
    capital = F.coalesce(
        previous_capital.over(date_ordered_window(["investor_id"], "panel_date")),
        F.abs("external_flow"),
    )
    year_window = Window.partitionBy(*_YEAR_KEY)
    preceding_window = year_window.orderBy("panel_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    growth = F.coalesce(F.product("twr_factor").over(preceding_window), F.lit(1.0))
    daily_factors = return_index.withColumns(
        {"capital": capital, "calendar_year": F.year("panel_date")}
    ).select(
        *_YEAR_KEY,
        "panel_date",
        "twr_factor",
        F.try_divide(100 * growth, "capital").alias("points"),
        F.expr("bool_and(twr_factor IS NOT NULL)")
        .over(year_window)
        .alias("has_return"),
    )
    return daily_factors.filter("has_return").drop("has_return")


def compute_yearly_contributions(
    return_index: DataFrame, spans: DataFrame, market: Market
) -> DataFrame:
    """Compute each security's ``contribution_pct`` to each yearly return in ``return_index``.

    ``spans`` is the output of :func:`.positions.with_previous_day`, and ``return_index`` must be
    derived from the same positions. Daily factors are joined to the spans by month, so the panel
    is never shuffled.

    A row with a null ticker holds the residual, so a year's rows sum to its return. The residual
    is non-zero when dividends were spent on their payment date, which the index excludes.
    """
    daily_factors = materialize(_compute_contribution_factors(return_index))
    spans = join_span_values(
        spans, daily_factors, ["investor_id"], "panel_date", "points"
    )
    previous_value = """if(previous_date = date_sub(panel_date, 1),
        previous_quantity * previous_closing_price * previous_market_exchange_rate, NULL)"""
    gain = f"coalesce(value_eur, 0) - coalesce({previous_value}, 0) + trade_cash_eur + dividend_eur"
    contributions = materialize(
        value_monthly_spans_with_previous(spans.filter("points IS NOT NULL"), market)
        .groupBy("investor_id", F.year("panel_date").alias("calendar_year"), "ticker")
        .agg(
            F.expr(
                f"sum({span_value_expr('points', 'panel_date')} * ({gain})) AS contribution_pct"
            )
        )
    )
    yearly_returns = daily_factors.groupBy(*_YEAR_KEY).agg(
        (100 * (F.product("twr_factor") - 1)).alias("part")
    )
    residuals = (
        union_by_name(
            [
                yearly_returns,
                contributions.selectExpr(*_YEAR_KEY, "-contribution_pct AS part"),
            ]
        )
        .groupBy(*_YEAR_KEY)
        .agg(F.expr("sum(part) AS contribution_pct"))
    )
    return union_by_name([contributions, residuals])
