"""Formulas for settlement amounts, gold unit conversions and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdbook.defaults import DAYS_PER_YEAR, GRAMS_PER_TROY_OUNCE
from holdbook.functions.columns import ColumnLike, as_column
from holdbook.functions.numbers import to_micro_units

# Returns over shorter periods cannot be meaningfully annualized.
MIN_ANNUALIZED_DAYS = 250

# Lower bounds, in percent, of the return bands used to colour the holdings map.
RETURN_BAND_EDGES = (-100, -50, -30, -20, -10, 0, 10, 20, 50, 100)


def settlement_amount(
    quantity: ColumnLike, price: ColumnLike, fee: ColumnLike
) -> Column:
    """Compute a trade's cash flow, net of fees, from its signed quantity. Buys are negative."""
    return -(as_column(quantity) * as_column(price) + as_column(fee))


def grams_to_troy_ounces(grams: ColumnLike) -> Column:
    return as_column(grams) / GRAMS_PER_TROY_OUNCE


def price_per_troy_ounce(price_per_gram: ColumnLike) -> Column:
    return as_column(price_per_gram) * GRAMS_PER_TROY_OUNCE


def annualized_pct(
    growth: ColumnLike, days_elapsed: ColumnLike, min_days: int = MIN_ANNUALIZED_DAYS
) -> Column:
    """Convert the cumulative factor ``growth`` to an annualized percentage return.

    The period includes both its first and last day. Returns null for periods shorter than
    ``min_days`` and for negative growth factors, which have no real root.
    """
    growth = as_column(growth)
    days = as_column(days_elapsed)
    annual_growth = F.pow(growth, F.try_divide(F.lit(DAYS_PER_YEAR), days + 1))
    return F.when((days >= min_days) & (growth >= 0), (annual_growth - 1) * 100)


def return_band(
    return_pct: ColumnLike, edges: Sequence[int] = RETURN_BAND_EDGES
) -> Column:
    """Bucket ``return_pct`` by the highest edge at or below it, or null if below all edges."""
    return_micros = to_micro_units(return_pct)
    band = F
    for edge in sorted(edges, reverse=True):
        band = band.when(return_micros >= edge * 1e6, edge)
    return band
