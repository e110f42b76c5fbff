"""Look-through analysis: each investor's pro rata share of company financial statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdbook.defaults import BASE_CURRENCY
from holdbook.functions.dates import in_date_range
from holdbook.functions.numbers import divide_by_amount
from holdbook.operators.joins import lookup_join

# Four quarters count as a trailing year only if their end dates span at most this many days.
MAX_YEAR_SPAN_DAYS = 300

_ITEM_KEY = ("statement_name", "item_name")
_REQUIRED_QUARTERS_SQL = "if(statement_name = 'Balance_Sheet', 1, 4)"
_EUR_RATE_SQL = f"if(currency_symbol = '{BASE_CURRENCY}', 1, rate * if(currency_symbol = 'GBP', 100, 1))"


def compute_trailing_figures(
    quarters: DataFrame, rates: DataFrame, as_of: date
) -> DataFrame:
    """Compute line items in EUR: the latest balance sheet, and trailing-year sums for other statements.

    An item is omitted unless every required quarter reports it in a currency that has a rate on
    ``as_of``. UK statements are in pounds (GBP), whereas prices are in pence (GBX).
    """
    latest_rates = (
        rates.filter(in_date_range("rate_date", None, as_of))
        .groupBy("currency")
        .agg(F.expr("max_by(market_exchange_rate, rate_date) AS rate"))
    )
    newest_first = Window.partitionBy("ticker", "statement_name").orderBy(
        F.desc("period_date")
    )
    recent_items = (
        quarters.filter(
            in_date_range("period_date", None, as_of) & (F.size("items") > 0)
        )
        .withColumn("age", F.row_number().over(newest_first))
        .filter(f"age <= {_REQUIRED_QUARTERS_SQL}")
        .withColumn(
            "currency", F.expr("if(currency_symbol = 'GBP', 'GBX', currency_symbol)")
        )
        # Safe to broadcast: there is one rate per configured FX symbol.
        .join(F.broadcast(latest_rates), "currency", "left")
        .selectExpr("*", "explode(items) AS (item_name, item_value)")
        .withColumn("value_eur", F.expr(f"item_value * {_EUR_RATE_SQL}"))
    )
    is_complete_sql = (
        f"count(value_eur) = {_REQUIRED_QUARTERS_SQL}"
        f" AND datediff(max(period_date), min(period_date)) <= {MAX_YEAR_SPAN_DAYS} AS is_whole"
    )
    item_totals = recent_items.groupBy("ticker", *_ITEM_KEY).agg(
        F.expr("sum(value_eur) figure"), F.expr(is_complete_sql)
    )
    return item_totals.filter("is_whole").drop("is_whole")


def compute_look_through_figures(
    positions: DataFrame, current_figures: DataFrame, trailing_figures: DataFrame
) -> DataFrame:
    """Compute each investor's share of each :func:`compute_trailing_figures` item and its price multiple.

    ``positions`` is one day of the panel, and ``current_figures`` provides each company's shares
    outstanding. The multiple uses only the value of positions whose company reports the item.
    """
    shares_outstanding = current_figures.filter(
        "figure_name = 'SharesOutstanding' AND figure_value > 0"
    )
    # Collect each company's items into one row so holders are joined once rather than once per item.
    companies = (
        trailing_figures.groupBy("ticker")
        .agg(F.collect_list(F.struct(*_ITEM_KEY, "figure")).alias("figures"))
        .join(
            shares_outstanding.selectExpr("ticker", "figure_value AS shares"), "ticker"
        )
    )
    open_positions = positions.filter("quantity_cum <> 0 AND value_eur IS NOT NULL")
    return (
        lookup_join(open_positions, companies, ["ticker"], "inner")
        .selectExpr(
            "investor_id",
            "quantity_cum / shares AS stake",
            "value_eur",
            "inline(figures)",
        )
        .groupBy("investor_id", *_ITEM_KEY)
        .agg(
            F.expr("count(*) AS positions"),
            F.expr("sum(stake * figure) AS owned_eur"),
            F.expr("sum(value_eur) AS covered_value_eur"),
        )
        .withColumn(
            "price_multiple", divide_by_amount("covered_value_eur", "owned_eur")
        )
    )
