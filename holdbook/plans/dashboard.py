"""Plans that build the dashboard tables for one selection across all investors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook.defaults import COMPARISON_INDICES, VALUATION_DATE
from holdbook.functions.dates import year_start
from holdbook.operators import returns
from holdbook.operators.allocation import (
    BY_COUNTRY,
    BY_SECTOR,
    compute_allocation,
    rank_allocation,
)
from holdbook.operators.benchmarks import get_benchmark_levels, compare_to_benchmarks
from holdbook.operators.joins import lookup_join
from holdbook.operators.overview import compute_summary_metrics
from holdbook.operators.performance import DividendTreatment
from holdbook.operators.securities import CLASS_COLUMNS, with_classes
from holdbook.operators.selection import Selection
from holdbook.operators.timeseries import get_latest_rows
from holdbook.plans.book import Book
from holdbook.plans.performance import compute_selection_index
from holdbook.plans.positions import default_selection
from holdbook.plans.returns import get_movers
from holdbook.schemas import ADJUSTED_CLOSE_COLUMNS, POSITION_KEY
from holdbook.session import materialize, run_concurrently

_HOLDING_COLUMNS = (
    *POSITION_KEY,
    "panel_date",
    *CLASS_COLUMNS,
    "transaction_type",
    "trade_cash_eur",
    "dividend_eur",
    "value_eur",
    "local_index",
    "total_return_eur",
    "return_eur_pct",
)


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
    dividends: DividendTreatment = DividendTreatment.REINVESTED,
    benchmarks: Sequence[str] = COMPARISON_INDICES,
) -> DataFrame:
    """Write the dashboard tables for a selection and return one summary row per investor.

    The selection defaults to everything held in the last three months. Holdings are valued
    once and written to ``dashboard_holdings``. That table feeds the return index, the
    comparison with ``benchmarks``, the returns and allocations by country and by sector, and
    the overview. Each is written to a ``dashboard_`` table that a front end can serve directly.
    """
    book = Book(
        spark, data_dir, warehouse_dir, as_of, selection or Selection.recent(as_of)
    )

    def publish(name: str, df: DataFrame) -> DataFrame:
        return book.warehouse.publish(f"dashboard_{name}", df)

    spans = materialize(book.spans)
    market = book.market(*ADJUSTED_CLOSE_COLUMNS, held=spans)
    panel = returns.build_panel_with_returns(spans, market, book.classes)
    holdings = publish("holdings", panel.select(*_HOLDING_COLUMNS))

    def publish_performance() -> DataFrame:
        index = publish("index", compute_selection_index(book, holdings, dividends))
        levels = get_benchmark_levels(book.benchmark_bars)
        overview, _ = run_concurrently(
            spark,
            lambda: publish("overview", compute_summary_metrics(index, holdings)),
            lambda: publish(
                "benchmarks", compare_to_benchmarks(index, levels, benchmarks)
            ),
        )
        return overview

    def publish_allocations() -> None:
        values = holdings.select(
            *POSITION_KEY, "panel_date", *CLASS_COLUMNS, "value_eur"
        )
        latest = materialize(get_latest_rows(values, ["investor_id"], "panel_date"))
        publish("sector_allocation", compute_allocation(latest, BY_SECTOR))
        publish("country_allocation", compute_allocation(latest, BY_COUNTRY))

    def publish_returns(dimension: str) -> None:
        publish(
            f"{dimension}_returns", returns.compute_group_returns(holdings, [dimension])
        )

    overview, *_ = run_concurrently(
        spark,
        publish_performance,
        publish_allocations,
        partial(publish_returns, "country"),
        partial(publish_returns, "sector"),
    )
    return overview


def main_view_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
    charted: Sequence[str] = (),
) -> DataFrame:
    """Write the main view's series, ranking, allocation and map tables for one selection.

    The selection, by default :func:`.positions.default_selection`, is applied once, so the six
    ``main_view_`` tables are consistent. Daily series are written for the ``charted`` tickers or
    display names, or else for each investor's year-to-date top movers. Returns one row per
    selected position, joined with its values from those tables.
    """
    book = Book(
        spark, data_dir, warehouse_dir, as_of, selection or default_selection(as_of)
    )
    join_key = list(POSITION_KEY)
    spans = materialize(book.spans)
    market = book.market(*ADJUSTED_CLOSE_COLUMNS, held=spans)
    final_returns = with_classes(
        returns.compute_final_returns(spans, market), book.classes
    )
    final_returns = materialize(final_returns.select(*_HOLDING_COLUMNS))
    latest = materialize(get_latest_rows(final_returns, ["investor_id"], "panel_date"))

    def build_chart_series() -> DataFrame:
        if charted:
            selected = final_returns.filter(
                F.col("ticker").isin(*charted)
                | final_returns.display_name.isin(*charted)
            )
        else:
            selected = get_movers(book.reopened(selection=Selection(year_start(as_of))))
        return returns.compute_return_series(
            spans.join(selected, join_key, "left_semi"), market
        )

    def publish(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return book.warehouse.publish(f"main_view_{name}", build())

    outputs = {
        "series": build_chart_series,
        "security_ranking": lambda: returns.rank_securities(latest),
        "industry_ranking": lambda: returns.rank_industries(latest),
        "allocation": lambda: compute_allocation(latest, BY_SECTOR),
        "allocation_ranking": lambda: rank_allocation(latest),
        "map": lambda: returns.join_returns_to_locations(
            final_returns, book.located_companies
        ),
    }
    (
        series,
        security_ranking,
        industry_ranking,
        allocation,
        allocation_ranking,
        map_points,
    ) = run_concurrently(
        spark, *(partial(publish, *output) for output in outputs.items())
    )
    industry_key = ["investor_id", "sector", "industry"]
    industry_ranks = industry_ranking.selectExpr(
        *industry_key, "ranking AS industry_rank"
    )
    return (
        lookup_join(final_returns, industry_ranks, industry_key)
        .join(
            security_ranking.selectExpr(*join_key, "ranking AS return_rank"),
            join_key,
            "left",
        )
        .join(
            allocation_ranking.selectExpr(*join_key, "ranking AS value_rank"),
            join_key,
            "left",
        )
        .join(allocation.select(*join_key, "amount_eur", "share_pct"), join_key, "left")
        .join(
            map_points.select(*join_key, "lon", "lat", "band_floor"), join_key, "left"
        )
        .join(
            series.selectExpr(*join_key, "true AS is_charted").distinct(),
            join_key,
            "left",
        )
        .selectExpr(
            *join_key,
            "panel_date AS last_date",
            "local_index - 100 AS return_local_pct",
            "return_eur_pct",
            *("return_rank", "industry_rank", "value_rank", "amount_eur", "share_pct"),
            *("lon", "lat", "band_floor", "is_charted IS NOT NULL AS is_charted"),
        )
    )
