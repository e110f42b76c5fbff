"""Return and allocation reports for securities, security groups and market benchmarks.

Reports that accept a ``selection`` cover each investor's full history by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook.defaults import MARKET_INDEX, VALUATION_DATE
from holdbook.functions.dates import in_date_range, year_start
from holdbook.operators import allocation, benchmarks, peers, returns
from holdbook.operators.panel import build_panel
from holdbook.operators.positions import get_last_day_spans
from holdbook.operators.securities import with_classes
from holdbook.operators.selection import Selection
from holdbook.operators.timeseries import get_latest_rows
from holdbook.plans.book import Book
from holdbook.schemas import ADJUSTED_CLOSE_COLUMNS, POSITION_KEY
from holdbook.session import materialize

MOVERS_PER_END = 3


def _load_final_returns(book: Book) -> DataFrame:
    return returns.compute_final_returns(
        book.spans, book.market(*ADJUSTED_CLOSE_COLUMNS)
    )


def _materialize_with_classes(
    book: Book, final_rows: DataFrame, *columns: str
) -> DataFrame:
    """Add classifications to each position's last row; materialize since reports read it twice."""
    projected = final_rows.select(*POSITION_KEY, "panel_date", *columns)
    return materialize(with_classes(projected, book.classes))


def _load_latest_returns(book: Book, *columns: str) -> DataFrame:
    """Load classified positions on each investor's latest date, with the given return columns."""
    classified = _materialize_with_classes(book, _load_final_returns(book), *columns)
    return get_latest_rows(classified, ["investor_id"], "panel_date")


def _load_latest_values(book: Book) -> DataFrame:
    """Load classified positions on each investor's latest date, with their EUR values."""
    classified = _materialize_with_classes(
        book, build_panel(get_last_day_spans(book.spans), book.market()), "value_eur"
    )
    return get_latest_rows(classified, ["investor_id"], "panel_date")


def security_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Compute daily total return, growth, annual rate and cumulative EUR returns per holding."""
    book = Book(spark, data_dir, as_of=as_of, selection=selection)
    return returns.compute_return_series(
        book.spans, book.market(*ADJUSTED_CLOSE_COLUMNS)
    )


def _load_group_returns(book: Book, *labels: str) -> DataFrame:
    market = book.in_lanes(book.market_for_sums(*ADJUSTED_CLOSE_COLUMNS))
    # Each task holds two copies of its aggregates, so use twice the task count of `book.lanes`.
    num_tasks = 2 * book.lanes.tasks if market.is_gathered else None
    market = replace(market, tasks=num_tasks or market.tasks)
    classes = book.lanes.copy(book.classes)
    panel = returns.build_panel_with_returns(book.spans_in_lanes, market, classes)
    return returns.compute_group_returns(panel, labels, num_tasks)


def country_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Compute each investor's daily value-weighted cumulative EUR return by country."""
    return _load_group_returns(
        Book(spark, data_dir, as_of=as_of, selection=selection), "country"
    )


def sector_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Compute each investor's daily value-weighted cumulative EUR return by sector."""
    return _load_group_returns(
        Book(spark, data_dir, as_of=as_of, selection=selection), "sector"
    )


def industry_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Compute each investor's daily value-weighted cumulative EUR return by sector and industry."""
    book = Book(spark, data_dir, as_of=as_of, selection=selection)
    return _load_group_returns(book, "sector", "industry")


def industry_return_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Rank each investor's industries by value-weighted EUR return on their latest date."""
    book = Book(spark, data_dir, as_of=as_of, selection=selection)
    return returns.rank_industries(
        _load_latest_returns(book, "value_eur", "total_return_eur")
    )


def security_return_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Rank each investor's latest holdings by local-currency total return, with the EUR return."""
    book = Book(spark, data_dir, as_of=as_of, selection=selection)
    return returns.rank_securities(
        _load_latest_returns(book, "local_index", "return_eur_pct")
    )


def best_and_worst(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Return each investor's best and worst security by total return while held, including ties."""
    book = Book(spark, data_dir, as_of=as_of, selection=selection)
    return returns.best_and_worst(
        _materialize_with_classes(book, _load_final_returns(book), "local_index")
    )


def get_movers(book: Book, count: int = MOVERS_PER_END) -> DataFrame:
    """Return each investor's best and worst current holdings by EUR return in the selection."""
    return returns.get_top_movers(_load_latest_returns(book, "return_eur_pct"), count)


def top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    count: int = MOVERS_PER_END,
) -> DataFrame:
    """Return each investor's best and worst current holdings by year-to-date EUR return."""
    return get_movers(
        Book(spark, data_dir, as_of=as_of, selection=Selection(year_start(as_of))),
        count,
    )


def geo_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Build each investor's map points: one per geolocated company held, with return and band."""
    book = Book(spark, data_dir, as_of=as_of, selection=selection)
    return returns.join_returns_to_locations(
        _load_final_returns(book), book.located_companies
    )


def sector_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Return each investor's latest value by sector, industry and security as treemap nodes."""
    latest = _load_latest_values(
        Book(spark, data_dir, as_of=as_of, selection=selection)
    )
    return allocation.compute_allocation(latest, allocation.BY_SECTOR)


def country_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Return each investor's latest value by country and security as treemap nodes."""
    latest = _load_latest_values(
        Book(spark, data_dir, as_of=as_of, selection=selection)
    )
    return allocation.compute_allocation(latest, allocation.BY_COUNTRY)


def allocation_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Rank each investor's securities and industries separately by latest value."""
    latest = _load_latest_values(
        Book(spark, data_dir, as_of=as_of, selection=selection)
    )
    return allocation.rank_allocation(latest)


def investor_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    count: int = peers.SEGMENT_COUNT,
) -> DataFrame:
    """Cluster investors into peer groups by sector allocation.

    Each segment's size and mean weights are written to the ``segment_profiles`` table.
    """
    book = Book(spark, data_dir, warehouse_dir, as_of)
    sector_amounts = materialize(
        peers.compute_sector_amounts(_load_latest_values(book))
    )
    segments = book.warehouse.publish(
        "investor_segments", peers.segment_investors(sector_amounts, count)
    )
    book.warehouse.publish(
        "segment_profiles", peers.segment_profiles(sector_amounts, segments)
    )
    return segments


def benchmark_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available indices and commodities in sorted order, with each one's date range.

    ``range_min`` and ``range_max`` give the overall date range across all indices, which bounds
    the range of :func:`macro_view`.
    """
    return benchmarks.list_series_options(Book(spark, data_dir).benchmark_bars)


def macro_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    start: date | None = None,
    series_names: Sequence[str] = (),
) -> DataFrame:
    """Return indices and commodities rebased to 100 and annualised, year to date by default.

    All series are included if ``series_names`` is empty.
    """
    bars = Book(spark, data_dir).benchmark_bars
    levels = benchmarks.get_benchmark_levels(
        bars.filter(in_date_range("price_date", start or year_start(as_of), as_of))
    )
    if series_names:
        levels = levels.filter(F.col("series_name").isin(*series_names))
    return benchmarks.rebase(levels, ["ticker"])


def benchmark_beta(
    spark: SparkSession, data_dir: str, *, index: str = MARKET_INDEX
) -> DataFrame:
    """Compute each security's beta, alpha and fit against an index, even without a vendor beta."""
    book = Book(spark, data_dir)
    levels = benchmarks.get_benchmark_levels(book.benchmark_bars)
    return benchmarks.compute_market_betas(book.closes, levels, index)
