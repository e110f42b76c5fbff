"""Summary metrics for the investor overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.numbers import format_amount, round_half_even
from holdbook.operators.holdings import trade_total_aggs
from holdbook.schemas import POSITION_KEY


def compute_summary_metrics(twr_index: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each investor's latest return and value, best and worst position returns, and trade totals.

    ``returns`` is a panel with return columns, and ``twr_index`` is its time-weighted return index.
    """
    latest_metrics = twr_index.groupBy("investor_id").agg(
        F.expr("max(panel_date) AS last_date"),
        round_half_even("max_by(twr_index, panel_date) - 100", 2).alias("return_pct"),
        round_half_even("max_by(total_value_eur, panel_date)", 1).alias("value_eur"),
    )
    return_extremes = (
        returns.groupBy(*POSITION_KEY)
        .agg(F.expr("max_by(local_index, panel_date) - 100 AS final_pct"))
        .groupBy("investor_id")
        .agg(
            F.expr("max(final_pct) AS best_return_pct"),
            F.expr("min(final_pct) AS worst_return_pct"),
        )
    )
    trade_totals = returns.groupBy("investor_id").agg(*trade_total_aggs())
    cols_to_round = (
        "best_return_pct",
        "worst_return_pct",
        "purchases_eur",
        "sales_eur",
    )
    return (
        latest_metrics.join(return_extremes, "investor_id")
        .join(trade_totals, "investor_id")
        .select(
            *latest_metrics.columns,
            *(round_half_even(name, 2).alias(name) for name in cols_to_round),
            format_amount("return_pct").alias("return_text"),
            format_amount("value_eur").alias("value_text"),
        )
    )
