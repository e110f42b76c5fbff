"""Data quality checks for valuation inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.functions.dates import weekdays_between
from holdbook.functions.numbers import ZERO_TOLERANCE
from holdbook.operators.joins import KeySet
from holdbook.operators.positions import filter_valid_trades, expand_days
from holdbook.operators.rows import union_by_name
from holdbook.operators.timeseries import (
    join_day_bitmasks,
    pack_changed_days,
    bitmasks_to_spans,
    date_ordered_window,
)
from holdbook.schemas import BAR_KEY, POSITION_KEY, TRADE_COLUMNS, TRADE_DAY_KEY

MAX_PRICE_AGE_DAYS = 7
# Dividends move the adjusted close by less than this factor, and splits by more.
MIN_SPLIT_JUMP = 1.2
_PRICE_TOLERANCE = 1e-9


def find_valuation_issues(
    panel: DataFrame, max_price_age: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """Return the count and date range of affected holding days per position and valuation issue."""
    checks = {
        "no_price": "closing_price IS NULL",
        "stale_price": f"datediff(panel_date, close_date) > {max_price_age}",
        "no_rate": "market_exchange_rate IS NULL",
        "negative_holding": "quantity_cum < 0",
    }
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)" for issue, condition in checks.items()
    )
    return (
        panel.filter(f"quantity_cum <> 0 AND ({' OR '.join(checks.values())})")
        .selectExpr(
            *POSITION_KEY, "panel_date", f"explode(array({issue_exprs})) AS issue"
        )
        .filter("issue IS NOT NULL")
        .groupBy(*POSITION_KEY, "issue")
        .agg(
            F.expr("count(*) AS days_affected"),
            F.expr("min(panel_date) AS first_date"),
            F.expr("max(panel_date) AS last_date"),
        )
    )


def find_price_gaps(bars: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Find weekday gaps between stored bars and count the days that landed files could backfill.

    Stored and landed dates are unioned into one timeline per ticker, and each date is grouped
    by the preceding stored date. This avoids a range join.
    """
    stored = bars.filter("price_date IS NOT NULL").selectExpr(
        *BAR_KEY, "true AS is_stored"
    )
    landed = landed_lines.filter(
        "closing_price IS NOT NULL AND weekday(price_date) < 5"
    ).selectExpr(*BAR_KEY, "false AS is_stored")
    timeline = (
        union_by_name([stored, landed])
        .groupBy(*BAR_KEY)
        .agg(F.max("is_stored").alias("is_stored"))
    )
    last_stored_date = "max(if(is_stored, price_date, NULL))"
    preceding_window = date_ordered_window(["ticker"], "price_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gaps = (
        timeline.withColumn(
            "bar_before", F.expr(last_stored_date).over(preceding_window)
        )
        .groupBy("ticker", "bar_before")
        .agg(
            F.expr(f"{last_stored_date} AS bar_after"),
            F.expr("int(count_if(NOT is_stored)) AS fillable_days"),
        )
    )
    missing_weekdays = weekdays_between("bar_before", "bar_after").alias(
        "missing_weekdays"
    )
    return gaps.select(
        "ticker", "bar_before", "bar_after", missing_weekdays, "fillable_days"
    ).filter("missing_weekdays > 0")


def find_price_restatements(closes: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Summarise, per ticker, how incoming bars differ from the stored closes for the same dates."""
    incoming_closes = incoming_bars.selectExpr(
        *BAR_KEY,
        "closing_price AS fresh_close",
        "adjusted_dividends_price AS fresh_adjusted",
    )
    compared = closes.join(incoming_closes, list(BAR_KEY)).selectExpr(
        *BAR_KEY,
        f"abs(fresh_close - closing_price) > {_PRICE_TOLERANCE} AS close_differs",
        f"abs(fresh_adjusted - adjusted_dividends_price) > {_PRICE_TOLERANCE} AS restated",
        "try_divide(fresh_adjusted, adjusted_dividends_price) AS change",
    )
    return compared.groupBy("ticker").agg(
        F.expr("count(*) AS compared_days"),
        F.expr("count_if(close_differs) AS close_changes"),
        F.expr("count_if(restated) AS adjusted_changes"),
        F.expr("min(price_date) FILTER (WHERE restated) AS first_changed_date"),
        F.expr("max(price_date) FILTER (WHERE restated) AS last_changed_date"),
        F.expr("min(change) FILTER (WHERE restated) AS min_ratio"),
        F.expr("max(change) FILTER (WHERE restated) AS max_ratio"),
    )


def diff_panels(
    before: DataFrame, after: DataFrame, key_filter: KeySet | None = None
) -> DataFrame:
    """Return the position days that were ``added``, ``removed`` or ``changed`` in quantity or cash.

    Quantity and cash are often constant for many days, so days are packed into bitmasks before
    ``key_filter`` is applied and the panels are compared. Only the changes are expanded to days.
    """
    key_cols = [*POSITION_KEY, "panel_date"]
    holdings = (
        panel.select(*key_cols, "quantity_cum", "trade_cash_eur")
        for panel in (before, after)
    )
    old, new = pack_changed_days(*holdings, "panel_date")
    if key_filter is not None:
        old = key_filter.inside(old)
        new = key_filter.inside(new)
    value_cols = {
        "quantity_before": F.col("old.quantity_cum"),
        "quantity_after": F.col("new.quantity_cum"),
        "cash_before": F.col("old.trade_cash_eur"),
        "cash_after": F.col("new.trade_cash_eur"),
    }
    outcome = f"""CASE
        WHEN quantity_before IS NULL THEN 'added'
        WHEN quantity_after IS NULL THEN 'removed'
        WHEN abs(quantity_after - quantity_before) > {ZERO_TOLERANCE}
          OR abs(cash_after - cash_before) > {ZERO_TOLERANCE} THEN 'changed'
    END AS outcome"""
    changes = (
        join_day_bitmasks(old, new, POSITION_KEY, "panel_date")
        .withColumns(value_cols)
        .selectExpr(*key_cols, "day_bits", outcome, *value_cols)
        .filter("outcome IS NOT NULL")
    )
    return expand_days(bitmasks_to_spans(changes, "panel_date")).select(
        *key_cols, "outcome", *value_cols
    )


def find_duplicate_trades(ledger: DataFrame) -> DataFrame:
    """Find ledger trades that are identical except for their id.

    Each row has the number of ``bookings`` and the excess quantity and cash from the duplicates.
    """
    grouped = filter_valid_trades(ledger).groupBy(*TRADE_COLUMNS)
    return (
        grouped.agg(
            F.expr("min(entry_id) AS first_entry_id"), F.expr("count(*) AS bookings")
        )
        .filter("bookings > 1")
        .selectExpr(
            "first_entry_id",
            *TRADE_DAY_KEY,
            "bookings",
            "(bookings - 1) * quantity AS excess_quantity",
            "(bookings - 1) * transaction_amount_eur AS excess_cash_eur",
        )
    )


def check_splits(
    closes: DataFrame, actions: DataFrame, min_jump: float = MIN_SPLIT_JUMP
) -> DataFrame:
    """Reconcile recorded stock splits with those implied by the prices of consecutive bars.

    ``actions`` is the output of :func:`.positions.get_daily_corporate_actions`. A split moves the
    raw close but not the adjusted close, so the change in their ratio is the ``implied_ratio``.
    The ``finding`` is ``confirmed`` if that is within a factor of ``min_jump`` of the
    ``recorded_ratio``, ``contradicted`` if it is not, and ``unrecorded`` if no split is recorded.
    """
    bars = closes.filter("closing_price > 0 AND closing_adjusted_price > 0").selectExpr(
        *BAR_KEY, "closing_price / closing_adjusted_price AS scale"
    )
    splits = actions.filter("split_ratio IS NOT NULL").selectExpr(
        "ticker", "event_date AS price_date", "split_ratio"
    )
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("price_date", F.asc_nulls_first("scale"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = union_by_name([bars, splits]).withColumns(
        {
            "bar_before": F.expr("max(if(scale IS NULL, NULL, price_date))").over(
                preceding_window
            ),
            "change": F.try_divide(
                "scale", F.last("scale", ignorenulls=True).over(preceding_window)
            ),
        }
    )
    intervals = timeline.groupBy("ticker", "bar_before").agg(
        F.expr("max(price_date) AS price_date"),
        F.expr("max(change) AS implied_ratio"),
        F.product("split_ratio").alias("recorded_ratio"),
    )
    ratios_match = f"abs(ln(try_divide(implied_ratio, coalesce(recorded_ratio, 1)))) < ln({min_jump})"
    finding = (
        f"CASE WHEN recorded_ratio IS NULL THEN 'unrecorded' WHEN {ratios_match} THEN 'confirmed'"
        " ELSE 'contradicted' END AS finding"
    )
    is_reportable = f"implied_ratio IS NOT NULL AND (recorded_ratio IS NOT NULL OR NOT {ratios_match})"
    return intervals.filter(is_reportable).selectExpr("*", finding)
