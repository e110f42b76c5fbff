"""Liquidity metrics: position size relative to average market turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.functions.numbers import finite, divide_by_amount
from holdbook.operators.market import deduplicate_bars
from holdbook.schemas import BAR_KEY, POSITION_KEY

TURNOVER_WINDOW_BARS = 20


def compute_closes_with_turnover(
    bars: DataFrame, window_size: int = TURNOVER_WINDOW_BARS
) -> DataFrame:
    """Return each bar's close, volume, turnover and ``window_size``-bar moving average turnover.

    The result serves as the closes of a :class:`~holdbook.operators.market.Market`, so the moving
    average is computed once per security and joined to the panel along with the prices.
    """
    value_cols = ("closing_price", "trading_volume")
    deduplicated = deduplicate_bars(bars.select("bar_id", *BAR_KEY, *value_cols))
    cleaned = deduplicated.select(
        *BAR_KEY, *(finite(name).alias(name) for name in value_cols)
    )
    # Sort null turnovers last so they stay out of the window frames of bars that have a turnover.
    ticker_window = Window.partitionBy("ticker").orderBy(
        F.isnull("turnover"), "price_date"
    )
    moving_avg = F.avg("turnover").over(
        ticker_window.rowsBetween(1 - window_size, Window.currentRow)
    )
    with_turnover = cleaned.withColumn(
        "turnover", F.expr("trading_volume * closing_price")
    )
    return with_turnover.withColumn(
        "average_turnover", F.when(F.isnotnull("turnover"), moving_avg)
    )


def with_days_to_trade(panel: DataFrame) -> DataFrame:
    """Add ``days_to_trade`` (absolute value / average turnover) to a panel built on :func:`compute_closes_with_turnover`."""
    avg_turnover_sql = "average_turnover * market_exchange_rate AS average_turnover_eur"
    output_cols = (
        *POSITION_KEY,
        "panel_date",
        "value_eur",
        "trading_volume",
        "turnover",
        avg_turnover_sql,
    )
    days_to_trade = divide_by_amount("abs(value_eur)", "average_turnover_eur")
    return panel.selectExpr(*output_cols).withColumn("days_to_trade", days_to_trade)
