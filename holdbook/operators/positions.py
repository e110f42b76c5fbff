"""Derive position histories from ledger rows.

A position is one investor's holding of one ticker. Its *events* are the days with a
trade, a dividend or a split. The share count is constant between events, so the history
is stored as *spans*: one row per event with the inclusive date range, ``span_start`` to
``span_end``, in which its ``quantity_cum`` applies. There are about as many spans as trades,
but at least ten times as many daily rows, so shuffles are done on spans wherever possible.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.dates import date_literal, in_date_range
from holdbook.functions.numbers import finite
from holdbook.operators.joins import lookup_join
from holdbook.operators.rows import union_by_name
from holdbook.operators.timeseries import (
    forward_fill,
    date_ordered_window,
    cumulative_window,
)
from holdbook.schemas import POSITION_KEY, TRADE_STRING_COLUMNS

# Decimal places for reported share counts. A position that rounds to 0 is closed.
QUANTITY_DECIMALS = 4

_EVENT_KEY = (*POSITION_KEY, "event_date")


def filter_valid_trades(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the buys and sells that have a ticker and a date, up to and including ``as_of``."""
    return ledger.filter(
        F.expr("ticker IS NOT NULL AND transaction_type IN ('buy', 'sell')")
        & in_date_range("transaction_date", None, as_of)
    )


def get_inception_dates(ledger: DataFrame) -> DataFrame:
    """Return each investor's first trade date, which is the start of their history."""
    trades = filter_valid_trades(ledger)
    return trades.groupBy("investor_id").agg(
        F.expr("min(transaction_date) AS inception_date")
    )


def get_daily_corporate_actions(actions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per ticker and ``event_date`` with its ``split_ratio`` and ``dividend``.

    Conflicting rows are deduplicated by keeping the valid one with the lowest ``action_id``.
    A dividend on a split date is declared per pre-split share, so it is restated per
    post-split share.
    """
    valid_actions = actions.filter(
        F.expr("action_kind IN ('dividend', 'split')")
        & (finite("action_value") > 0)
        & in_date_range("transaction_date", None, as_of)
    )
    daily_actions = valid_actions.groupBy("ticker", "transaction_date").agg(
        F.expr(
            "min_by(action_value, if(action_kind = 'split', action_id, NULL)) AS split_ratio"
        ),
        F.expr(
            "min_by(action_value, if(action_kind = 'dividend', action_id, NULL)) AS declared"
        ),
    )
    return daily_actions.selectExpr(
        "ticker",
        "transaction_date AS event_date",
        "split_ratio",
        "declared * coalesce(split_ratio, 1) AS dividend",
    )


def position_events(
    ledger: DataFrame,
    actions: DataFrame,
    as_of: date,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build one row per position and day with a trade, dividend or split, from its first trade on.

    Same-day trades are summed and take their string columns from the highest ``entry_id``.
    ``repartition_fn`` can first partition the rows by ticker, in which case no further shuffle
    is needed to build the spans.
    """
    trades = filter_valid_trades(ledger, as_of).withColumnRenamed(
        "transaction_date", "event_date"
    )
    open_dates = trades.groupBy(*POSITION_KEY).agg(
        F.expr("min(event_date) AS opened_on")
    )
    entitlements = open_dates.join(
        get_daily_corporate_actions(actions, as_of), "ticker"
    ).filter("event_date >= opened_on")
    events = union_by_name([trades, entitlements])
    sum_columns = {
        "trade_quantity": "quantity",
        "trade_cash_eur": "transaction_amount_eur",
    }
    grouped = (repartition_fn(events) if repartition_fn else events).groupBy(
        *_EVENT_KEY
    )
    return grouped.agg(
        *(
            F.expr(f"max_by({name}, entry_id) AS {name}")
            for name in TRADE_STRING_COLUMNS
        ),
        *(
            F.coalesce(F.sum(finite(source_col)), F.lit(0.0)).alias(name)
            for name, source_col in sum_columns.items()
        ),
        *(F.max(name).alias(name) for name in ("split_ratio", "dividend")),
    )


def _mask_out_of_scope_trades(events: DataFrame) -> DataFrame:
    """Zero the quantity and cash of trades that are not ``in_scope``; they remain trade days."""
    masked_cols = ("trade_quantity", "trade_cash_eur")
    return events.withColumns(
        {c: F.expr(f"if(in_scope, {c}, 0)") for c in masked_cols}
    ).drop("in_scope")


def _forward_fill_currency(events: DataFrame) -> DataFrame:
    return forward_fill(events, POSITION_KEY, "event_date", ["transaction_currency"])


def scope_to_institutions(events: DataFrame, institutions: Sequence[str]) -> DataFrame:
    """Restrict events so that only trades at ``institutions`` count; an empty list means all.

    A position starts with its first in-scope trade, so splits and dividends apply only to the
    shares in scope. Its currency is still derived from all of its trades.
    """
    if not institutions:
        return events
    in_scope = F.col("financial_institution").isin(*institutions)
    has_entered_scope = F.bool_or(in_scope).over(
        cumulative_window(date_ordered_window(POSITION_KEY, "event_date"))
    )
    flagged_events = _forward_fill_currency(events).withColumns(
        {"in_scope": in_scope, "entered": has_entered_scope}
    )
    return _mask_out_of_scope_trades(flagged_events.filter("entered").drop("entered"))


def scope_to_each_institution(events: DataFrame) -> DataFrame:
    """Apply :func:`scope_to_institutions` to every institution at once, keyed by ``scope``."""
    seen_institutions = F.collect_set("financial_institution").over(
        cumulative_window(date_ordered_window(POSITION_KEY, "event_date"))
    )
    exploded_events = (
        _forward_fill_currency(events)
        .withColumn("scope", seen_institutions)
        .withColumn("scope", F.explode("scope"))
        .withColumn("in_scope", F.expr("financial_institution = scope"))
    )
    return _mask_out_of_scope_trades(exploded_events)


def compute_running_balances(
    events: DataFrame,
    as_of: date,
    *,
    compound_splits: bool = True,
    keys: Sequence[str] = POSITION_KEY,
) -> DataFrame:
    """Convert each event to a span, flagged ``is_active`` if the position is open or traded.

    The share count follows the recurrence ``held = held / split_ratio + trade_quantity``.
    Expressed in ``units`` (shares before any split) it is a cumulative sum, so no iteration is
    needed. ``basis`` is the number of units per share.

    With ``compound_splits=False`` the legacy rule applies: a split multiplies only the traded
    shares, not those from earlier splits, and replaces that day's trade.
    """
    position_window = date_ordered_window(keys, "event_date")
    running_window = cumulative_window(position_window)
    if compound_splits:
        basis = F.product(F.expr("coalesce(split_ratio, 1)")).over(running_window)
        units_expr = "sum(trade_quantity * basis)"
        shares_held = F.try_divide("units", "basis")
    else:
        basis = F.sum("trade_quantity").over(running_window)
        units_expr = "sum(coalesce(basis / split_ratio - basis, trade_quantity))"
        shares_held = F.col("units")
    day_before_next_event = F.date_sub(F.lead("event_date").over(position_window), 1)
    spans = events.withColumns(
        {
            "basis": basis,
            "transaction_currency": F.last(
                "transaction_currency", ignorenulls=True
            ).over(running_window),
            "span_start": F.expr("event_date"),
            "span_end": F.coalesce(day_before_next_event, date_literal(as_of)),
        }
    )
    return (
        spans.withColumn("units", F.expr(units_expr).over(running_window))
        .withColumn("quantity_cum", F.bround(shares_held, QUANTITY_DECIMALS))
        .withColumn(
            "is_active", F.expr("transaction_type IS NOT NULL OR quantity_cum <> 0")
        )
        .withColumn("span_end", F.expr("if(quantity_cum = 0, span_start, span_end)"))
    )


def filter_active_spans(balances: DataFrame) -> DataFrame:
    return balances.filter("is_active").drop("is_active", "units", "basis")


def build_holding_spans(
    events: DataFrame,
    as_of: date,
    *,
    compound_splits: bool = True,
    keys: Sequence[str] = POSITION_KEY,
) -> DataFrame:
    """Return the :func:`compute_running_balances` spans where a position is open or a trade closes it."""
    return filter_active_spans(
        compute_running_balances(
            events, as_of, compound_splits=compound_splits, keys=keys
        )
    )


def clip_spans(spans: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Clip spans to a date range. Quantities accumulated before ``start`` carry over."""
    if start is not None:
        spans = spans.withColumn(
            "span_start", F.greatest("span_start", date_literal(start))
        )
    if end is not None:
        spans = spans.withColumn("span_end", F.least("span_end", date_literal(end)))
    return spans.filter("span_start <= span_end")


def split_spans_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add ``month``, the first day of each span's month."""
    month_expr = "explode(sequence(trunc(span_start, 'month'), span_end, INTERVAL 1 MONTH)) AS month"
    return spans.selectExpr("*", month_expr).withColumns(
        {
            "span_start": F.expr("greatest(span_start, month)"),
            "span_end": F.expr("least(span_end, last_day(month))"),
        }
    )


def with_first_day(spans: DataFrame) -> DataFrame:
    """Add each position's ``first_date`` in ``spans`` and its ``first_currency`` on that date."""
    running_window = cumulative_window(date_ordered_window(POSITION_KEY, "event_date"))
    return spans.withColumns(
        {
            "first_date": F.first("span_start").over(running_window),
            "first_currency": F.first("transaction_currency").over(running_window),
        }
    )


def with_previous_day(spans: DataFrame) -> DataFrame:
    """Split spans by month and add the position's state on its last day before each monthly span.

    Adds ``previous_date``, ``previous_currency`` and ``previous_quantity``. The previous date
    may precede a gap during which the position was closed.
    """

    def build_state_expr(date_expr: str) -> str:
        return (
            f"struct({date_expr} AS previous_date, transaction_currency AS previous_currency,"
            " quantity_cum AS previous_quantity)"
        )

    previous_span_state = F.lag(F.expr(build_state_expr("span_end"))).over(
        date_ordered_window(POSITION_KEY, "event_date")
    )
    lagged_spans = spans.withColumns(
        {"previous": previous_span_state, "uncut_start": F.expr("span_start")}
    )
    previous_expr = f"if(span_start = uncut_start, previous, {build_state_expr('date_sub(span_start, 1)')})"
    monthly_spans = split_spans_by_month(lagged_spans).withColumn(
        "previous", F.expr(previous_expr)
    )
    return monthly_spans.select(*spans.columns, "month", "previous.*")


def get_last_day_spans(spans: DataFrame) -> DataFrame:
    """Return a one-day span for each position's last day, which is all that many reports need."""
    next_event_date = F.lead("event_date").over(
        date_ordered_window(POSITION_KEY, "event_date")
    )
    last_day = F.when(next_event_date.isNull(), F.expr("span_end"))
    return spans.withColumn("span_start", last_day).filter("span_start IS NOT NULL")


def expand_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``panel_date``."""
    return spans.selectExpr(
        "*", "explode(sequence(span_start, span_end)) AS panel_date"
    )


def collect_split_histories(actions: DataFrame, as_of: date) -> DataFrame:
    """Collect each ticker's stock splits into a sorted ``splits`` array, at most one per day."""
    splits = get_daily_corporate_actions(actions, as_of).filter(
        "split_ratio IS NOT NULL"
    )
    return splits.groupBy("ticker").agg(
        F.expr("sort_array(collect_list(struct(event_date, split_ratio))) AS splits")
    )


def compute_current_holdings(
    ledger: DataFrame, splits: DataFrame, as_of: date
) -> DataFrame:
    """Compute each position's share count on ``as_of``.

    ``splits`` is the output of :func:`collect_split_histories` for the same date. Each trade is
    first adjusted for later splits, so the holding is an order-independent sum that also works
    on a streaming DataFrame.
    """
    split_factor_expr = (
        "aggregate(coalesce(splits, array()), 1D,"
        " (ratio, s) -> ratio * if(s.event_date > transaction_date, s.split_ratio, 1))"
    )
    adjusted_shares = F.try_divide(finite("quantity"), F.expr(split_factor_expr))
    trades = filter_valid_trades(ledger, as_of).select(
        "entry_id", *POSITION_KEY, "transaction_date", "quantity"
    )
    return (
        lookup_join(trades, splits, ["ticker"])
        .groupBy(*POSITION_KEY)
        .agg(
            F.bround(
                F.coalesce(F.sum(adjusted_shares), F.lit(0.0)), QUANTITY_DECIMALS
            ).alias("quantity_cum"),
            F.expr("count(*) AS trade_count"),
            F.expr("min(transaction_date) AS first_trade_date"),
            F.expr("max(transaction_date) AS last_trade_date"),
        )
    )
