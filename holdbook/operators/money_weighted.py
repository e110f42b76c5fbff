"""Money-weighted return: the annual internal rate of return (IRR) on an investor's deposits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.defaults import DAYS_PER_YEAR

# Search bounds for the annual rate: from -99% to +10,000%.
LOWEST_RATE, HIGHEST_RATE = -0.99, 100.0
MIN_DEPOSIT_EUR = 0.001

_BISECTION_ITERATIONS = 36


def _future_value(log_rate: Column) -> Column:
    """Return the value of ``deposits`` on ``last_date`` at a continuously compounded annual rate."""

    def add_compounded_deposit(acc: Column, deposit: Column) -> Column:
        years = F.datediff("last_date", deposit["panel_date"]) / DAYS_PER_YEAR
        return acc + deposit["amount"] * F.exp(log_rate * years)

    return F.aggregate("deposits", F.lit(0.0), add_compounded_deposit)


def compute_money_weighted_returns(accounts: DataFrame) -> DataFrame:
    """Compute each investor's total deposits, final wealth and IRR (``annual_rate``).

    ``accounts`` has a row per investor and day with value, cash balance and external flow.
    There are no withdrawals, so the future value increases with the rate and bisection finds
    the unique root. An investor has at most one deposit per calendar day, which bounds the
    size of the collected array. The rate is null if there is no solution within the bounds.
    """
    is_deposit = f"external_flow < -{MIN_DEPOSIT_EUR}"
    investors = accounts.groupBy("investor_id").agg(
        F.expr("max(panel_date) AS last_date"),
        F.expr(f"sum(if({is_deposit}, -external_flow, 0)) AS deposits_eur"),
        F.expr("max_by(balance + total_value_eur, panel_date) AS final_wealth_eur"),
        F.expr(f"min(if({is_deposit}, panel_date, NULL)) AS first_deposit_date"),
        F.expr(
            f"collect_list(if({is_deposit}, struct(panel_date, -external_flow AS amount), NULL))"
            " AS deposits"
        ),
    )
    low = math.log1p(LOWEST_RATE)
    high = math.log1p(HIGHEST_RATE)
    final_wealth = F.expr("final_wealth_eur")

    def bisect_step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + F.pow(F.lit(0.5), iteration) * (high - low)
        return F.when(_future_value(midpoint) <= final_wealth, midpoint).otherwise(
            lower_bound
        )

    root = F.aggregate(
        F.expr(f"sequence(1, {_BISECTION_ITERATIONS})"), F.lit(low), bisect_step
    )
    is_solvable = F.expr("first_deposit_date < last_date") & final_wealth.between(
        _future_value(F.lit(low)), _future_value(F.lit(high))
    )
    return investors.withColumn("annual_rate", F.when(is_solvable, F.expm1(root))).drop(
        "first_deposit_date", "deposits"
    )
