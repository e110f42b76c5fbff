"""Trading fees and gold storage fees charged by financial institutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.defaults import VAULT
from holdbook.functions.numbers import finite, divide_by_amount


def compute_yearly_costs(trades: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Compute fees per investor, institution and year, as percentages of amounts traded and held.

    ``daily_totals`` has each investor's total value per day across all institutions, and the amount
    held is its yearly average. Storage fees are booked as zero-price sales by the vault with a
    negative fee, and do not count as trades.
    """
    is_storage = F.expr(
        f"financial_institution <=> '{VAULT}' AND transaction_type = 'sell'"
        " AND transaction_price <=> 0"
    )

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))

    fee = finite("transaction_fee_eur")
    year = F.expr("year(transaction_date) AS calendar_year")
    charges = trades.groupBy("investor_id", "financial_institution", year).agg(
        F.count_if(~is_storage).alias("trade_count"),
        sum_if(F.abs(finite("transaction_amount_eur")), ~is_storage).alias(
            "traded_eur"
        ),
        sum_if(fee, ~is_storage).alias("trading_fees_eur"),
        sum_if(-fee, is_storage).alias("storage_fees_eur"),
    )
    average_values = daily_totals.groupBy(
        "investor_id", F.expr("year(panel_date) AS calendar_year")
    ).agg(F.expr("avg(total_value_eur) AS average_value_eur"))
    cost_pct_numerator = "100 * (trading_fees_eur + storage_fees_eur)"
    return charges.join(
        average_values, ["investor_id", "calendar_year"], "left"
    ).select(
        *charges.columns,
        divide_by_amount("100 * trading_fees_eur", "traded_eur").alias("fee_pct"),
        "average_value_eur",
        divide_by_amount(cost_pct_numerator, "average_value_eur").alias("cost_pct"),
    )
