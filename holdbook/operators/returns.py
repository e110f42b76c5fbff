"""Returns and rankings for individual holdings and groups of holdings.

A holding's return is measured from its first day in the input spans, including across gaps
when the position was closed. The market data must include both adjusted close columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.finance import annualized_pct, return_band
from holdbook.functions.numbers import to_micro_units, safe_divide, round_half_even
from holdbook.operators.joins import lookup_join, with_group_totals
from holdbook.operators.market import Market
from holdbook.operators.panel import (
    build_panel,
    value_monthly_spans_with_previous,
    with_quotes,
)
from holdbook.operators.positions import (
    get_last_day_spans,
    with_first_day,
    with_previous_day,
)
from holdbook.operators.ranking import with_average_rank, with_row_number
from holdbook.operators.securities import display_name, with_classes
from holdbook.operators.timeseries import sum_by_day
from holdbook.schemas import POSITION_KEY


def _with_returns(panel: DataFrame) -> DataFrame:
    def eur_growth_expr(price_col: str) -> str:
        rate_col = "market_exchange_rate"
        return f"try_divide({price_col} * {rate_col}, first_{price_col} * first_{rate_col})"

    local_growth_expr = (
        "try_divide(adjusted_dividends_price, first_adjusted_dividends_price)"
    )
    return panel.withColumns(
        {
            "local_index": F.expr(f"100 * {local_growth_expr}"),
            "total_return_eur": F.expr(
                f"{eur_growth_expr('adjusted_dividends_price')} - 1"
            ),
            "return_eur_pct": round_half_even(
                f"100 * ({eur_growth_expr('closing_adjusted_price')} - 1)", 2
            ),
            "annualized_pct": annualized_pct(
                local_growth_expr, "datediff(panel_date, first_date)"
            ),
        }
    )


def build_panel_with_returns(
    spans: DataFrame, market: Market, classifications: DataFrame
) -> DataFrame:
    """Build the panel with each holding's classifications and cumulative returns.

    ``local_index`` is the total return index in the security's local currency (base 100), and
    ``annualized_pct`` is its annualized rate. ``total_return_eur`` is the total return in EUR as
    a fraction, and ``return_eur_pct`` is the rounded return of the adjusted close in EUR.
    """
    spans_with_first_day = with_first_day(spans)
    if market.is_gathered and market.tasks:
        spans_with_first_day, classifications = (
            df.repartition(market.tasks, "ticker")
            for df in (spans_with_first_day, classifications)
        )
        quoted_spans = with_quotes(spans_with_first_day, market, "first")
        classified_spans = quoted_spans.join(
            classifications.hint("merge"), "ticker", "left"
        )
    else:
        classified_spans = with_classes(
            with_quotes(spans_with_first_day, market, "first"), classifications
        )
    return _with_returns(build_panel(classified_spans, market))


def compute_final_returns(spans: DataFrame, market: Market) -> DataFrame:
    """Compute the :func:`build_panel_with_returns` returns for each position's last day only."""
    last_day_spans = with_quotes(
        get_last_day_spans(with_first_day(spans)), market, "first"
    )
    return _with_returns(build_panel(last_day_spans, market))


def compute_return_series(spans: DataFrame, market: Market) -> DataFrame:
    """Compute the :func:`build_panel_with_returns` returns and ``daily_growth`` since the previous row."""
    monthly_spans = with_quotes(
        with_previous_day(with_first_day(spans)), market, "first"
    )
    return _with_returns(
        value_monthly_spans_with_previous(monthly_spans, market)
    ).selectExpr(
        *POSITION_KEY,
        "panel_date",
        "local_index",
        "try_divide(adjusted_dividends_price, previous_adjusted_dividends_price) AS daily_growth",
        "total_return_eur",
        "return_eur_pct",
        "annualized_pct",
    )


def compute_group_returns(
    returns: DataFrame, group_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Compute the value-weighted mean EUR total return per investor, group and day.

    Only ``positions`` with both a value and a return are counted, so an unpriced position never
    makes its group's return null. If ``returns`` is partitioned by ticker, ``num_partitions``
    can set the parallelism of the aggregation.
    """
    group_keys = ["investor_id", *group_cols]
    sum_exprs = {
        "positions": "int(total_return_eur * value_eur IS NOT NULL)",
        "weighted": "total_return_eur * value_eur",
        "weights": "if(total_return_eur IS NULL, NULL, value_eur)",
    }
    weighted_mean = round_half_even(safe_divide("100 * weighted", "weights"), 2)
    return sum_by_day(
        returns, group_keys, "panel_date", sum_exprs, num_partitions, ["ticker"]
    ).select(*group_keys, "panel_date", "positions", weighted_mean.alias("return_pct"))


def rank_industries(latest_returns: DataFrame) -> DataFrame:
    """Rank each investor's industries by their latest return, highest first."""
    industries = compute_group_returns(latest_returns, ["sector", "industry"]).drop(
        "positions"
    )
    order_by = [F.desc_nulls_last("return_pct"), "industry", "sector"]
    return with_row_number(industries, ["investor_id"], order_by, "ranking")


def rank_securities(latest_returns: DataFrame) -> DataFrame:
    """Rank each investor's latest holdings by total return in local currency, highest first."""
    securities = latest_returns.selectExpr(
        *POSITION_KEY,
        "panel_date",
        "display_name",
        "country",
        "local_index - 100 AS return_local_pct",
        "return_eur_pct",
    )
    order_by = [
        to_micro_units("return_local_pct").desc_nulls_last(),
        "display_name",
        "ticker",
    ]
    return with_row_number(securities, ["investor_id"], order_by, "ranking")


def best_and_worst(final_returns: DataFrame) -> DataFrame:
    """Return each investor's holdings with the highest and lowest total return, including ties."""
    returns = final_returns.filter("local_index IS NOT NULL").select(
        *POSITION_KEY,
        "display_name",
        round_half_even("local_index - 100", 2).alias("return_pct"),
        to_micro_units("local_index - 100").alias("score"),
    )
    side_expr = "explode(array(if(score = best, 'best', NULL), if(score = worst, 'worst', NULL)))"
    return (
        with_group_totals(
            returns, ["investor_id"], "max(score) AS best", "min(score) AS worst"
        )
        .selectExpr(
            "investor_id",
            f"{side_expr} AS side",
            "ticker",
            "display_name",
            "return_pct",
        )
        .filter("side IS NOT NULL")
    )


def get_top_movers(latest_returns: DataFrame, top_n: int) -> DataFrame:
    """Return each investor's top and bottom ``top_n`` holdings by average rank of EUR return."""
    returns = latest_returns.selectExpr(
        *POSITION_KEY, "display_name", "return_eur_pct AS return_pct"
    )
    ranked = with_average_rank(returns, ["investor_id"], "return_pct", "mean_rank")
    return (
        with_group_totals(ranked, ["investor_id"], "max(mean_rank) AS highest")
        .filter(f"mean_rank <= {top_n} OR mean_rank >= highest - {top_n - 1}")
        .select(*returns.columns, "mean_rank")
    )


def join_returns_to_locations(
    final_returns: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each position in a geocoded company, with its total return and return band."""
    return lookup_join(
        final_returns, companies.filter("lon IS NOT NULL"), ["ticker"], "inner"
    ).select(
        *POSITION_KEY,
        "panel_date",
        display_name(),
        "address",
        "lon",
        "lat",
        F.expr("local_index - 100 AS return_pct"),
        return_band("local_index - 100").alias("band_floor"),
    )
