"""Build the panel: one row per position and calendar day, with prices, rates and EUR values.

The panel is by far the largest table, so it is built without shuffling daily rows. Spans are
split at month boundaries and joined to one month of quotes each. Only then are they exploded
into days, which look up their quotes within the row. Joining on ticker and month also reduces
skew from widely held securities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.defaults import BASE_CURRENCY
from holdbook.operators.market import Market
from holdbook.operators.positions import split_spans_by_month, expand_days
from holdbook.operators.rows import union_by_name
from holdbook.operators.timeseries import (
    forward_fill,
    date_ordered_window,
    join_month,
    join_month_copartitioned,
    join_span_values,
    span_value_expr,
    pack_months,
)
from holdbook.schemas import POSITION_KEY
from holdbook.session import materialize

_RATE_COLUMN = "market_exchange_rate"

# Default values of the event columns on the days of a span after its event date.
_NON_EVENT_DEFAULTS = {
    "financial_institution": "NULL",
    "transaction_type": "NULL",
    "trade_quantity": "0",
    "trade_cash_eur": "0",
    "split_ratio": "NULL",
    "dividend": "NULL",
}
_EVENT_DAY_EXPRS = {
    name: f"if(panel_date = event_date, {name}, {default})"
    for name, default in _NON_EVENT_DEFAULTS.items()
}
# Dividends are paid on the end-of-day quantity, so shares bought that day also qualify.
_VALUE_EXPRS = {
    "value_eur": "{quantity_cum} * {closing_price} * {market_exchange_rate}",
    "dividend_eur": "coalesce({dividend} * {quantity_cum} * {market_exchange_rate}, 0)",
}
# SQL predicate that matches panel rows where any event column differs from its default.
HAS_EVENT = " OR ".join(
    f"NOT {name} <=> {default}" for name, default in _NON_EVENT_DEFAULTS.items()
)


def build_panel(spans: DataFrame, market: Market) -> DataFrame:
    """Value every day of ``spans`` at the latest price and rate known on that day.

    Days without a price or rate are kept with a null value. Any extra span columns are
    passed through.
    """
    return value_monthly_spans(split_spans_by_month(spans), market)


def value_monthly_spans(monthly_spans: DataFrame, market: Market) -> DataFrame:
    """Build the panel like :func:`build_panel`, from spans already split by month."""
    return _with_values(
        _extract_daily_quotes(
            _expand_with_monthly_quotes(monthly_spans, market), market
        )
    )


def value_monthly_spans_with_previous(
    monthly_spans: DataFrame, market: Market
) -> DataFrame:
    """Extend :func:`value_monthly_spans` with each position's previous row in ``previous_`` columns.

    The input comes from :func:`.positions.with_previous_day`. Within a monthly span the previous
    row is the day before, so this emulates ``lag`` without a window over the panel. Each month's
    quotes include the last day of the prior month, so only positions that reopen or change
    currency need an extra quote lookup.
    """
    needs_lookup = """(previous_date IS NOT NULL AND
        (previous_date < date_sub(month, 1) OR NOT previous_currency <=> transaction_currency))"""
    quoted_spans = with_quotes(monthly_spans.filter(needs_lookup), market, "previous")
    days = _expand_with_monthly_quotes(
        union_by_name([monthly_spans.filter(f"NOT {needs_lookup}"), quoted_spans]),
        market,
    )
    within_span_exprs = {
        "date": "date_sub(panel_date, 1)",
        "currency": "transaction_currency",
        "quantity": "quantity_cum",
    }
    within_month_exprs = _build_quote_exprs(
        market, "previous_date", "previous_currency"
    )
    for is_populated, fallbacks in (
        ("panel_date = span_start", within_span_exprs),
        (needs_lookup, within_month_exprs),
    ):
        days = days.withColumns(
            {
                f"previous_{name}": F.expr(
                    f"if({is_populated}, previous_{name}, {expr})"
                )
                for name, expr in fallbacks.items()
            }
        )
    return _with_values(_extract_daily_quotes(days, market))


def value_old_and_new(
    monthly_spans: DataFrame,
    old_closes: DataFrame,
    old_rates: DataFrame,
    market: Market,
) -> DataFrame:
    """Return each day of ``monthly_spans`` with its ``old`` and ``new`` panel rows as structs.

    The input has ``old`` and ``new`` holding structs, each null if that holding does not exist.
    The old holding is valued at the daily quotes in ``old_closes`` and ``old_rates``, and the
    new one at the quotes in ``market``.
    """
    old_prices = pack_months(old_closes, ["ticker"], "price_date", "old_prices")
    prices = market.price_months.join(
        old_prices, old_prices.drop("old_prices").columns, "full"
    )
    old_rate_months = F.broadcast(
        pack_months(old_rates, ["currency"], "rate_date", "old_rates")
    )
    quoted_spans = join_month(monthly_spans, prices, ["ticker"], "month")
    quoted_spans = join_month(
        quoted_spans, old_rate_months, ["old.transaction_currency"], "month"
    )
    quoted_spans = join_month(
        quoted_spans, market.rate_months, ["new.transaction_currency"], "month"
    )

    def build_row_expr(side: str, prefix: str) -> str:
        field_exprs = {
            name: f"{side}.{name}" for name in monthly_spans.schema[side].dataType.names
        }
        field_exprs |= _build_quote_exprs(
            market, "panel_date", field_exprs["transaction_currency"], prefix
        )
        field_exprs |= {
            name: template.format(**field_exprs)
            for name, template in _VALUE_EXPRS.items()
        }
        fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
        return f"if({side} IS NULL, NULL, struct({fields})) AS {side}"

    row_exprs = (build_row_expr("old", "old_"), build_row_expr("new", ""))
    return expand_days(quoted_spans).selectExpr(*POSITION_KEY, "panel_date", *row_exprs)


def materialize_holdings(spans: DataFrame, *event_columns: str) -> DataFrame:
    """Materialize ``spans`` for a report that reads only the given event columns.

    The other event columns are pruned beforehand and replaced with their non-event defaults.
    """
    dtypes = dict(spans.dtypes)
    unused_defaults = {
        name: F.expr(default).cast(dtypes[name])
        for name, default in _NON_EVENT_DEFAULTS.items()
        if name not in event_columns
    }
    return materialize(spans.drop(*unused_defaults)).withColumns(unused_defaults)


def expand_holding_days(spans: DataFrame) -> DataFrame:
    """Expand ``spans`` into daily panel rows without quotes or values."""
    return expand_days(spans).withColumns(
        {c: F.expr(v) for c, v in _EVENT_DAY_EXPRS.items()}
    )


def with_quotes(spans: DataFrame, market: Market, prefix: str) -> DataFrame:
    """Add the quotes for ``<prefix>_date`` and ``<prefix>_currency`` as ``<prefix>_`` columns."""
    date_col = f"{prefix}_date"
    currency_col = f"{prefix}_currency"
    quote_exprs = (
        f"{expr} AS {prefix}_{name}"
        for name, expr in _build_quote_exprs(market, date_col, currency_col).items()
    )
    return _join_monthly_quotes(spans, market, date_col, currency_col).selectExpr(
        *spans.columns, *quote_exprs
    )


def build_panel_from_held_days(
    spans: DataFrame,
    market: Market,
    event_columns: Sequence[str] = tuple(_NON_EVENT_DEFAULTS),
) -> DataFrame:
    """Build the panel with the legacy forward-fill rule, which uses only quotes from days held.

    A position opened on a holiday has no price until the next bar, and a reopened position
    starts with the price it had when it closed. Rates follow the same rule across all of an
    investor's positions in a currency. Prices are forward-filled across monthly spans rather
    than daily rows, so this panel is not shuffled either. For ``event_columns``, see
    :func:`materialize_holdings`.
    """
    monthly_spans = split_spans_by_month(materialize_holdings(spans, *event_columns))
    account_key = ["investor_id", "transaction_currency"]
    observed_rates = market.rates.withColumnRenamed("currency", "transaction_currency")
    days_held = (
        expand_days(monthly_spans.filter(f"transaction_currency <> '{BASE_CURRENCY}'"))
        .selectExpr(*account_key, "panel_date AS rate_date")
        .distinct()
        .join(observed_rates, ["transaction_currency", "rate_date"], "left")
    )
    filled_rates = forward_fill(days_held, account_key, "rate_date", [_RATE_COLUMN])
    price_cols = market.price_columns
    quote_date_exprs = (
        f"nvl2({name}, price_date, NULL) AS {name}_on" for name in price_cols
    )
    prices = replace(
        market, closes=market.closes.selectExpr("*", *quote_date_exprs)
    ).price_months

    def span_price_expr(name: str, date_col: str) -> str:
        """Return SQL for the latest price as of ``date_col``, or null if it predates the span."""
        return f"if(prices[{date_col}].{name}_on >= span_start, prices[{date_col}].{name}, NULL)"

    end_price_exprs = (
        f"{span_price_expr(name, 'span_end')} AS {name}" for name in price_cols
    )
    end_prices = join_month(monthly_spans, prices, ["ticker"], "month").selectExpr(
        *monthly_spans.columns, *end_price_exprs
    )
    preceding_window = date_ordered_window(POSITION_KEY, "span_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_prices = end_prices.withColumns(
        {c: F.last(c, ignorenulls=True).over(preceding_window) for c in price_cols}
    )
    spans_with_rates = join_span_values(
        opening_prices, filled_rates, account_key, "rate_date", _RATE_COLUMN
    )
    rate_expr = f"if(transaction_currency = '{BASE_CURRENCY}', 1, {span_value_expr(_RATE_COLUMN, 'panel_date')})"
    quote_exprs = {
        **{c: f"coalesce({span_price_expr(c, 'panel_date')}, {c})" for c in price_cols},
        _RATE_COLUMN: rate_expr,
    }
    days = expand_days(join_month(spans_with_rates, prices, ["ticker"], "month"))
    return _with_values(
        _with_daily_columns(days, quote_exprs).drop(f"{_RATE_COLUMN}_from")
    )


def _join_monthly_quotes(
    spans: DataFrame,
    market: Market,
    date_col: str,
    currency_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    if market.is_gathered:
        priced_spans = join_month_copartitioned(
            spans, market.price_months, "ticker", date_col
        )
    else:
        priced_spans = join_month(
            spans, market.price_months, ["ticker"], date_col, num_partitions
        )
    return join_month(priced_spans, market.rate_months, [currency_col], date_col)


def _expand_with_monthly_quotes(monthly_spans: DataFrame, market: Market) -> DataFrame:
    return expand_days(
        _join_monthly_quotes(
            monthly_spans, market, "month", "transaction_currency", market.tasks
        )
    )


def _build_quote_exprs(
    market: Market, date_col: str, currency_col: str, prefix: str = ""
) -> dict[str, str]:
    """Build SQL expressions that look up one day's quotes in the joined monthly quotes."""
    price_exprs = {
        name: f"{prefix}prices[{date_col}].{name}" for name in market.price_columns
    }
    rate_expr = f"if({currency_col} = '{BASE_CURRENCY}', 1, {prefix}rates[{date_col}].{_RATE_COLUMN})"
    return {**price_exprs, _RATE_COLUMN: rate_expr}


def _extract_daily_quotes(days: DataFrame, market: Market) -> DataFrame:
    return _with_daily_columns(
        days, _build_quote_exprs(market, "panel_date", "transaction_currency")
    )


def _with_daily_columns(days: DataFrame, quote_exprs: dict[str, str]) -> DataFrame:
    excluded_cols = {
        "event_date",
        "span_start",
        "span_end",
        "month",
        "prices",
        "rates",
        *_NON_EVENT_DEFAULTS,
    }
    return days.selectExpr(
        *(
            name
            for name in days.columns
            if name not in excluded_cols and name not in quote_exprs
        ),
        *(f"{expr} AS {name}" for name, expr in _EVENT_DAY_EXPRS.items()),
        *(f"{expr} AS {name}" for name, expr in quote_exprs.items()),
    )


def _with_values(days: DataFrame) -> DataFrame:
    column_refs = dict(zip(days.columns, days.columns))
    return days.selectExpr(
        "*",
        *(f"{v.format(**column_refs)} AS {name}" for name, v in _VALUE_EXPRS.items()),
    )
