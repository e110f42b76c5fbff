"""First-in, first-out (FIFO) matching of sales to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.functions.numbers import ZERO_TOLERANCE
from holdbook.operators.timeseries import date_ordered_window, cumulative_window
from holdbook.schemas import POSITION_KEY


def match_lots(events: DataFrame) -> DataFrame:
    """Return one row per matched purchase day and sale day, with split-adjusted quantities.

    The nth share sold matches the nth share bought, even if the purchase came later. Each side's
    cash is allocated pro rata by shares. Unmatched purchases and sales have null for the other side
    and for the gain. A day whose trades net to zero realises its cash, with zero quantity.

    Purchases and sales are never joined. Both are ordered by cumulative shares, and consecutive
    totals delimit the matched lots, so a position yields no more rows than it has trade days.
    """
    position_window = Window.partitionBy(*POSITION_KEY)
    later_events_window = position_window.orderBy(F.desc("event_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_factor = F.coalesce(
        F.product("split_ratio").over(later_events_window), F.lit(1.0)
    )
    daily_trades = events.withColumn(
        "shares", F.try_divide("trade_quantity", split_factor)
    ).selectExpr(
        *POSITION_KEY,
        "event_date",
        f"if(abs(shares) > {ZERO_TOLERANCE}, sign(shares), 0) AS side",
        "struct(event_date AS day, abs(shares) AS shares, trade_cash_eur AS cash) AS trade",
    )

    running_window = cumulative_window(date_ordered_window(POSITION_KEY, "event_date"))
    cum_bought, cum_sold = (
        F.expr(f"sum(if(side = {side}, trade.shares, 0))").over(running_window)
        for side in (1, -1)
    )
    cum_shares = (
        F.when(F.expr("side = 1"), cum_bought)
        .when(F.expr("side = -1"), cum_sold)
        .otherwise(0)
    )
    # In descending order of cumulative shares, a lot belongs to the last purchase and sale seen.
    shares_desc_window = position_window.orderBy(F.desc("reach"), F.desc("event_date"))
    purchase, sale = (
        F.last(F.expr(f"if(side IN (0, {side}), trade, NULL)"), True).over(
            cumulative_window(shares_desc_window)
        )
        for side in (1, -1)
    )
    quantity = F.col("reach") - F.lead("reach", 1, 0.0).over(shares_desc_window)
    return (
        daily_trades.filter("side <> 0 OR trade.cash <> 0")
        .withColumn("reach", cum_shares)
        .withColumns({"purchase": purchase, "sale": sale, "quantity": quantity})
        .filter(f"side = 0 OR quantity > {ZERO_TOLERANCE}")
        .selectExpr(
            *POSITION_KEY,
            "purchase.day AS purchase_date",
            "sale.day AS sale_date",
            "quantity",
            "if(side = 0, 0, -purchase.cash * quantity / purchase.shares) AS cost_eur",
            "if(side = 0, sale.cash, sale.cash * quantity / sale.shares) AS proceeds_eur",
            "proceeds_eur - cost_eur AS gain_eur",
        )
    )
