"""Account value, cash balance and time-weighted return.

An account is the group identified by ``keys``, an investor by default. The panel is first
aggregated to one row per account and day, so window partition sizes do not depend on how
many positions an investor holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from holdbook.defaults import DAYS_PER_YEAR
from holdbook.functions.finance import annualized_pct
from holdbook.functions.numbers import safe_divide
from holdbook.operators.timeseries import (
    date_ordered_window,
    explode_periods,
    cumulative_window,
    sum_by_day,
)

INVESTOR_KEY = ("investor_id",)
INDEX_COLUMNS = (
    "total_value_eur",
    "balance",
    "external_flow",
    "twr_factor",
    "twr_index",
)


class DividendTreatment(str, Enum):
    """How dividends are treated in the time-weighted return."""

    REINVESTED = "reinvested"
    """Dividends are credited to cash and fund later purchases."""
    IGNORED = "ignored"
    """Dividends are excluded, giving the price return."""
    HELD = "held"
    """Dividends count towards capital but never fund purchases."""


def compute_daily_totals(
    panel: DataFrame, keys: Sequence[str] = INVESTOR_KEY
) -> DataFrame:
    """Sum market value, trade cash and dividends per account and day; unpriced rows add 0."""
    sum_columns = {
        "total_value_eur": "value_eur",
        "trade_flow": "trade_cash_eur",
        "dividend_flow": "dividend_eur",
    }
    return sum_by_day(panel, keys, "panel_date", sum_columns)


def with_cumulative_flows(
    daily_totals: DataFrame, keys: Sequence[str] = INVESTOR_KEY
) -> DataFrame:
    """Add the running totals ``trade_flow_cum`` and ``dividend_cum``."""
    running_window = cumulative_window(date_ordered_window(keys, "panel_date"))
    return daily_totals.withColumns(
        {
            "trade_flow_cum": F.sum("trade_flow").over(running_window),
            "dividend_cum": F.sum("dividend_flow").over(running_window),
        }
    )


def with_cash_balance(
    daily_totals: DataFrame,
    dividend_treatment: DividendTreatment = DividendTreatment.REINVESTED,
    keys: Sequence[str] = INVESTOR_KEY,
) -> DataFrame:
    """Add the cash ``balance``, its ``account_flow`` and the ``external_flow``.

    Cash follows the recurrence ``balance = max(0, balance + account_flow)``. Its closed form is
    the cumulative flow minus its running minimum, where that minimum is negative (Lindley, 1952).
    The external flow is the part of a day's purchases that the previous balance does not cover.
    """
    account_window = date_ordered_window(keys, "panel_date")
    running_window = cumulative_window(account_window)
    flow = F.expr(
        "trade_flow + dividend_flow"
        if dividend_treatment == DividendTreatment.REINVESTED
        else "trade_flow"
    )
    shortfall = F.expr("min(least(net_flow, 0))").over(running_window)
    cash_after_trades = F.lag("balance", 1, 0.0).over(account_window) + F.expr(
        "trade_flow"
    )
    return (
        daily_totals.withColumns(
            {"account_flow": flow, "net_flow": F.sum(flow).over(running_window)}
        )
        .withColumn("balance", F.expr("net_flow") - shortfall)
        .withColumn("external_flow", F.least(cash_after_trades, F.lit(0.0)))
        .drop("net_flow")
    )


def _product_or_null(factor_col: str, window: WindowSpec | None = None) -> Column:
    """Return a null-propagating product. Spark skips nulls, so they are encoded as NaN."""
    product = F.product(F.expr(f"coalesce({factor_col}, double('NaN'))"))
    return F.nanvl(product.over(window) if window else product, F.lit(None))


def compute_time_weighted_index(
    daily_totals: DataFrame,
    dividend_treatment: DividendTreatment = DividendTreatment.REINVESTED,
    keys: Sequence[str] = INVESTOR_KEY,
    inceptions: DataFrame | None = None,
) -> DataFrame:
    """Compound daily growth, net of external cash flows, into ``twr_index``.

    A day's ``twr_factor`` is its capital net of contributions, divided by the previous row's
    capital. On an investor's inception date it is the value bought per euro paid. When
    ``daily_totals`` is a filtered subset, ``inceptions`` supplies that date, and a series that
    begins on any other date starts at 100. The index is null from the first null factor onward.
    """
    dividend_treatment = DividendTreatment(dividend_treatment)
    account_window = date_ordered_window(keys, "panel_date")
    accounts = with_cash_balance(
        with_cumulative_flows(daily_totals, keys), dividend_treatment, keys
    )
    capital = F.expr("total_value_eur + balance")
    if dividend_treatment == DividendTreatment.HELD:
        capital += F.expr("dividend_cum")
    accounts = accounts.withColumn(
        "previous_capital", F.lag(capital).over(account_window)
    )

    initial_capital = "abs(external_flow)"
    if inceptions is not None:
        accounts = accounts.join(inceptions, "investor_id", "left")
        initial_capital = (
            f"if(panel_date = inception_date, {initial_capital}, total_value_eur)"
        )
    factor = F.when(
        F.expr("previous_capital IS NULL"),
        safe_divide("total_value_eur", initial_capital),
    ).otherwise(safe_divide(capital + F.expr("external_flow"), "previous_capital"))
    return (
        accounts.withColumn("twr_factor", factor)
        .withColumn(
            "twr_index",
            _product_or_null("twr_factor", cumulative_window(account_window)) * 100,
        )
        .drop("previous_capital", "inception_date")
    )


def compute_period_returns(index_df: DataFrame) -> DataFrame:
    """Compute each investor's time-weighted return per ``month``, per ``year`` and over ``all`` days.

    Daily factors are compounded into months once, and the months into the longer periods.
    """
    monthly_growth = index_df.groupBy(
        "investor_id", F.expr("trunc(panel_date, 'month') AS month")
    ).agg(
        F.expr("min(panel_date) AS first_date"),
        F.expr("max(panel_date) AS last_date"),
        F.expr("max_by(total_value_eur, panel_date) AS end_value_eur"),
        _product_or_null("twr_factor").alias("growth"),
    )
    periods = explode_periods(monthly_growth)
    period_growth = periods.groupBy("investor_id", "period_kind", "period_start").agg(
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("max_by(end_value_eur, last_date) AS end_value_eur"),
        _product_or_null("growth").alias("growth"),
    )
    return period_growth.select(
        "investor_id",
        "period_kind",
        F.expr("coalesce(period_start, first_date) AS period_start"),
        "first_date",
        "last_date",
        "end_value_eur",
        F.expr("100 * (growth - 1) AS return_pct"),
        annualized_pct("growth", "datediff(last_date, first_date)").alias(
            "annualized_pct"
        ),
    )


def compute_risk_metrics(index_df: DataFrame) -> DataFrame:
    """Compute each investor's annualized volatility, worst daily return and maximum drawdown.

    All three are percentages. Days with a null index are ignored, and the starting level of
    100 counts as the first peak.
    """
    running_max = F.max("twr_index").over(
        cumulative_window(date_ordered_window(INVESTOR_KEY, "panel_date"))
    )
    days = index_df.select(
        "investor_id",
        "twr_index",
        F.expr("if(twr_index IS NULL, NULL, twr_factor) AS factor"),
        F.greatest(running_max, F.lit(100.0)).alias("peak"),
    )
    return days.groupBy("investor_id").agg(
        F.expr("count(twr_index) AS day_count"),
        F.expr(f"100 * stddev_samp(factor) * sqrt({DAYS_PER_YEAR}) AS volatility_pct"),
        F.expr("100 * (min(factor) - 1) AS worst_day_pct"),
        F.expr("max(100 * (1 - twr_index / peak)) AS max_drawdown_pct"),
    )
