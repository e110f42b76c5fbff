"""Position reports: weights, holding periods, yearly results and exposure.

These aggregate the panel in the same tasks that expand it, so only partial aggregates are
shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.functions.numbers import safe_divide
from holdbook.operators.market import Market
from holdbook.operators.panel import (
    build_panel,
    materialize_holdings,
    value_monthly_spans,
    value_monthly_spans_with_previous,
)
from holdbook.operators.performance import compute_daily_totals
from holdbook.operators.positions import split_spans_by_month, with_previous_day
from holdbook.operators.timeseries import (
    date_ordered_window,
    explode_periods,
    join_span_values,
    span_value_expr,
    cumulative_window,
)
from holdbook.schemas import POSITION_KEY


def trade_total_aggs() -> list[Column]:
    """Return the ``purchases_eur`` and ``sales_eur`` aggregates: absolute cash per side, or 0."""
    return [
        F.expr(
            f"abs(sum(if(transaction_type = '{side}', trade_cash_eur, 0))) AS {name}"
        )
        for side, name in (("buy", "purchases_eur"), ("sell", "sales_eur"))
    ]


def position_weights(spans: DataFrame, market: Market) -> DataFrame:
    """Compute each position's daily value and its ``weight`` in the investor's total.

    Totals are joined back by month, like prices, because a window would shuffle the whole
    panel. Each span carries only the totals for its own date range.
    """
    monthly_spans = split_spans_by_month(materialize_holdings(spans))
    total_col = "total_value_eur"
    daily_totals = compute_daily_totals(value_monthly_spans(monthly_spans, market))
    return (
        value_monthly_spans(
            join_span_values(
                monthly_spans, daily_totals, ["investor_id"], "panel_date", total_col
            ),
            market,
        )
        .withColumn(total_col, F.expr(span_value_expr(total_col, "panel_date")))
        .select(*POSITION_KEY, "panel_date", "value_eur", total_col)
        .withColumn("weight", safe_divide("value_eur", "total_value_eur"))
    )


def holding_periods(spans: DataFrame, market: Market) -> DataFrame:
    """Return each position's continuous holding periods with their profit or loss.

    A period ends on any day that closes at zero quantity, even if the position reopens the next day.
    """
    position_window = date_ordered_window(POSITION_KEY, "event_date")
    held_through = F.lag(F.expr("if(quantity_cum = 0, NULL, span_end)")).over(
        position_window
    )
    period_start_sql = (
        "max(if(date_add(held_through, 1) <=> span_start, NULL, span_start))"
    )
    periods = spans.withColumn("held_through", held_through).withColumn(
        "start_date", F.expr(period_start_sql).over(cumulative_window(position_window))
    )
    totals = (
        build_panel(periods, market)
        .groupBy(*POSITION_KEY, "start_date")
        .agg(
            F.expr("max(panel_date) AS end_date"),
            F.expr("int(count(*)) AS days_held"),
            F.expr("max_by(quantity_cum <> 0, panel_date) AS is_open"),
            F.expr("sum(trade_cash_eur) AS trade_cash_eur"),
            F.expr("sum(dividend_eur) AS dividend_eur"),
            F.expr(
                "max_by(if(quantity_cum = 0, 0, value_eur), panel_date) AS end_value_eur"
            ),
        )
    )
    return totals.selectExpr(
        "*", "trade_cash_eur + dividend_eur + end_value_eur AS profit_eur"
    )


def yearly_statement(panel: DataFrame, as_of: date) -> DataFrame:
    """Summarize purchases, sales, dividends, opening and closing value and result per position and year.

    A year-end value is 0 when nothing is held, and null when the holding has no price. An
    incomplete year closes on ``as_of``, the panel's last day.
    """
    year_end = f"least(make_date(year(panel_date), 12, 31), DATE '{as_of}')"
    held_at_year_end = f"quantity_cum <> 0 AND panel_date = {year_end}"
    yearly_totals = panel.groupBy(
        *POSITION_KEY, F.expr("year(panel_date) AS calendar_year")
    ).agg(
        *trade_total_aggs(),
        F.expr("sum(trade_cash_eur) AS net_cash_eur"),
        F.expr("sum(dividend_eur) AS dividends_eur"),
        F.expr(
            f"max_by(if({held_at_year_end}, value_eur, 0), panel_date) AS closing_value_eur"
        ),
    )
    position_window = date_ordered_window(POSITION_KEY, "calendar_year")
    is_consecutive_year = F.lag("calendar_year").over(position_window) == F.expr(
        "calendar_year - 1"
    )
    opening_value = F.when(
        is_consecutive_year, F.lag("closing_value_eur").over(position_window)
    ).otherwise(0.0)
    return yearly_totals.withColumn("opening_value_eur", opening_value).selectExpr(
        *POSITION_KEY,
        "calendar_year",
        "purchases_eur",
        "sales_eur",
        "dividends_eur",
        "opening_value_eur",
        "closing_value_eur",
        "closing_value_eur - opening_value_eur + net_cash_eur + dividends_eur AS result_eur",
    )


def currency_effect(spans: DataFrame, market: Market) -> DataFrame:
    """Split each investor's monthly gain per currency into currency and security components.

    A day is included if the position was held overnight and priced in the same currency on both
    days. The currency component is the gain on the previous day's value from the rate change alone.
    """
    overnight_positions = value_monthly_spans_with_previous(
        with_previous_day(spans), market
    ).filter(
        "datediff(panel_date, previous_date) = 1 AND previous_quantity <> 0"
        " AND transaction_currency = previous_currency"
    )
    daily_gains = overnight_positions.selectExpr(
        "investor_id",
        "transaction_currency",
        "trunc(panel_date, 'month') AS month_start",
        "previous_quantity * previous_closing_price * previous_market_exchange_rate AS before",
        "value_eur - before + trade_cash_eur + dividend_eur AS gain",
        "before * (try_divide(market_exchange_rate, previous_market_exchange_rate) - 1) AS by_rate",
    )
    monthly_gains = daily_gains.groupBy(
        "investor_id", "transaction_currency", "month_start"
    ).agg(
        F.expr("count(gain) AS position_days"),
        F.expr("sum(gain) AS gain_eur"),
        F.expr("sum(by_rate) FILTER (WHERE gain IS NOT NULL) AS currency_gain_eur"),
    )
    return monthly_gains.filter("position_days > 0").selectExpr(
        "*", "gain_eur - currency_gain_eur AS security_gain_eur"
    )


def total_exposure(panel: DataFrame) -> DataFrame:
    """Aggregate all holdings per security and day, with the largest holder and their share."""
    long_filter = "FILTER (WHERE quantity_cum > 0)"
    return (
        panel.filter("quantity_cum <> 0")
        .groupBy("ticker", "panel_date")
        .agg(
            F.expr(f"count(*) {long_filter} AS long_holders"),
            F.expr("count(*) FILTER (WHERE quantity_cum < 0) AS short_holders"),
            F.expr("sum(quantity_cum) AS net_quantity"),
            F.expr("sum(value_eur) AS net_value_eur"),
            F.expr(f"min(struct(-quantity_cum, investor_id)) {long_filter}")
            .getField("investor_id")
            .alias("top_investor_id"),
            F.expr(f"max(quantity_cum) / sum(quantity_cum) {long_filter} AS top_share"),
        )
    )


def count_holders(spans: DataFrame) -> DataFrame:
    """Count the distinct long holders of each security per ``month``, per ``year`` and in ``all``.

    Spans are already partitioned by position, so reducing each investor to one row per period
    needs no shuffle. Counting those rows is exact and costs no more than an approximate count.
    """
    position_months = (
        split_spans_by_month(spans.filter("quantity_cum > 0"))
        .groupBy(*POSITION_KEY, "month")
        .agg(
            F.expr("min(span_start) AS first_day"),
            F.expr("sum(datediff(span_end, span_start) + 1) AS days"),
        )
    )
    periods = explode_periods(position_months)
    period_key = ("ticker", "period_kind", "period_start")
    holders = periods.groupBy("investor_id", *period_key).agg(
        F.expr("min(first_day) AS first_day"), F.expr("sum(days) AS days")
    )
    holder_counts = holders.groupBy(*period_key).agg(
        F.expr("min(first_day) AS first_day"),
        F.expr("sum(days) AS position_days"),
        F.expr("count(*) AS holders"),
    )
    period_start = F.coalesce("period_start", "first_day")
    return holder_counts.withColumn("period_start", period_start).drop("first_day")
