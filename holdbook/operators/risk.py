"""One-day value at risk (VaR) of current holdings, by historical simulation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.defaults import BASE_CURRENCY
from holdbook.operators.joins import lookup_join
from holdbook.operators.market import Market, forward_fill_closes, forward_fill_rates
from holdbook.operators.timeseries import date_ordered_window, sum_by_day

CONFIDENCE_PCTS = (95, 99)
_LISTING_KEY = ["ticker", "transaction_currency"]


def _collect_weekday_returns(positions: DataFrame, market: Market) -> DataFrame:
    """Collect each past weekday's EUR total return into ``moves``, per ticker and currency held."""
    prices = forward_fill_closes(market.closes, market.as_of).filter(
        "weekday(price_date) < 5"
    )
    rates = forward_fill_rates(market.rates, market.as_of).selectExpr(
        "currency AS transaction_currency",
        "rate_date AS price_date",
        "market_exchange_rate",
    )
    rate_expr = f"if(transaction_currency = '{BASE_CURRENCY}', 1, market_exchange_rate)"
    return (
        prices.join(positions.select(*_LISTING_KEY).distinct(), "ticker")
        # Safe to broadcast: rates cover only the configured symbols, with one row per day each.
        .join(F.broadcast(rates), ["transaction_currency", "price_date"], "left")
        .withColumn("price", F.expr(f"adjusted_dividends_price * {rate_expr}"))
        .withColumn(
            "previous",
            F.lag("price").over(date_ordered_window(_LISTING_KEY, "price_date")),
        )
        .filter("price > 0 AND previous > 0")
        .groupBy(*_LISTING_KEY)
        .agg(
            F.expr(
                "collect_list(struct(price_date, price / previous - 1 AS move)) AS moves"
            )
        )
    )


def value_at_risk(
    positions: DataFrame,
    market: Market,
    confidence_pcts: Sequence[int] = CONFIDENCE_PCTS,
) -> DataFrame:
    """Compute value at risk and expected shortfall per investor and confidence level.

    ``positions`` holds one day's valued holdings and is read three times. Each past weekday with
    a return for any of an investor's holdings is a scenario. With no scenarios, both metrics are
    null. Losses are pre-aggregated by day before the shuffle, so the data per investor in a task
    is bounded by the number of days, regardless of how many positions they hold.
    """
    positions_with_returns = lookup_join(
        positions, _collect_weekday_returns(positions, market), _LISTING_KEY, "inner"
    )
    daily_returns = positions_with_returns.selectExpr(
        "investor_id", "value_eur", "inline(moves)"
    )
    scenarios = sum_by_day(
        daily_returns, ["investor_id"], "price_date", {"loss": "-value_eur * move"}
    )

    investor_window = Window.partitionBy("investor_id")
    confidence = F.explode(F.lit(list(confidence_pcts))).alias("confidence_pct")
    tail_metrics = (
        scenarios.withColumn(
            "place", F.row_number().over(investor_window.orderBy(F.desc("loss")))
        )
        .withColumn("scenario_days", F.count("*").over(investor_window))
        .select("*", confidence)
        .filter("100 * (place - 1) < scenario_days * (100 - confidence_pct)")
        .groupBy("investor_id", "confidence_pct", "scenario_days")
        .agg(F.expr("min(loss) AS var_eur"), F.expr("avg(loss) AS shortfall_eur"))
    )
    exposures = positions.groupBy("investor_id").agg(
        F.expr("sum(value_eur) AS exposure_eur")
    )
    join_keys = ["investor_id", "confidence_pct"]
    return (
        exposures.select("*", confidence)
        .join(tail_metrics, join_keys, "left")
        .fillna(0, ["scenario_days"])
        .select(*join_keys, "scenario_days", "exposure_eur", "var_eur", "shortfall_eur")
    )
