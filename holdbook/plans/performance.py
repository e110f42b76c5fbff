"""Investor performance reports: value, cash, returns, and benchmark and peer comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdbook.defaults import COMPARISON_INDICES, VALUATION_DATE
from holdbook.operators import attribution, costs, performance, positions, risk
from holdbook.operators.benchmarks import get_benchmark_levels, compare_to_benchmarks
from holdbook.operators.money_weighted import compute_money_weighted_returns
from holdbook.operators.panel import (
    build_panel,
    materialize_holdings,
    value_monthly_spans,
)
from holdbook.operators.peers import compute_index_percentiles
from holdbook.operators.performance import INDEX_COLUMNS, DividendTreatment
from holdbook.operators.selection import Selection
from holdbook.plans.book import Book
from holdbook.plans.positions import default_selection
from holdbook.schemas import POSITION_KEY
from holdbook.session import materialize

_DAY_KEY = ("investor_id", "panel_date")


def _load_daily_totals(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return performance.compute_daily_totals(Book(spark, data_dir, as_of=as_of).panel())


def daily_value_and_flows(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return each investor's daily market value, trade cash and dividends, with running totals."""
    return performance.with_cumulative_flows(_load_daily_totals(spark, data_dir, as_of))


def trading_costs(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute yearly costs per investor and institution, relative to turnover and holdings."""
    book = Book(spark, data_dir, as_of=as_of)
    trades = positions.filter_valid_trades(book.ledger, as_of)
    return costs.compute_yearly_costs(
        trades, performance.compute_daily_totals(book.panel())
    )


def cash_account(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return each investor's cash balance and the external inflows needed to fund purchases."""
    accounts = performance.with_cash_balance(_load_daily_totals(spark, data_dir, as_of))
    return accounts.select(*_DAY_KEY, "account_flow", "balance", "external_flow")


def time_weighted_return(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    dividends: DividendTreatment = DividendTreatment.REINVESTED,
) -> DataFrame:
    """Compute each investor's daily time-weighted return (TWR) index over their full history.

    TWR measures the performance of the holdings independently of the timing of deposits.
    """
    index = performance.compute_time_weighted_index(
        _load_daily_totals(spark, data_dir, as_of), dividends
    )
    dividend_columns = ["dividend_cum"] if dividends == DividendTreatment.HELD else []
    return index.select(*_DAY_KEY, *INDEX_COLUMNS, *dividend_columns)


def twr_reinvested(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute the TWR with dividends credited to cash and used to fund later purchases."""
    return time_weighted_return(
        spark, data_dir, as_of=as_of, dividends=DividendTreatment.REINVESTED
    )


def twr_price_only(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute the TWR excluding dividends."""
    return time_weighted_return(
        spark, data_dir, as_of=as_of, dividends=DividendTreatment.IGNORED
    )


def twr_dividends_held(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute the TWR with dividends added to capital but never reinvested."""
    return time_weighted_return(
        spark, data_dir, as_of=as_of, dividends=DividendTreatment.HELD
    )


def compute_selection_index(
    book: Book, panel: DataFrame, dividends: DividendTreatment
) -> DataFrame:
    """Compute the TWR index for a subset of the panel, resetting cash and index at its start."""
    daily_totals = performance.compute_daily_totals(panel)
    inception_dates = positions.get_inception_dates(book.ledger)
    index = performance.compute_time_weighted_index(
        daily_totals, dividends, inceptions=inception_dates
    )
    return index.select(*_DAY_KEY, *INDEX_COLUMNS)


def twr_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
    dividends: DividendTreatment = DividendTreatment.REINVESTED,
) -> DataFrame:
    """Compute the TWR for a selection, carrying holdings forward but resetting cash and index."""
    book = Book(
        spark, data_dir, as_of=as_of, selection=selection or default_selection(as_of)
    )
    return compute_selection_index(book, book.panel(), dividends)


def twr_by_institution(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    dividends: DividendTreatment = DividendTreatment.REINVESTED,
) -> DataFrame:
    """Compute the TWR per investor and institution in a single pass."""
    book = Book(spark, data_dir, as_of=as_of)
    account_key = ("investor_id", "scope")
    events = positions.scope_to_each_institution(book.events)
    spans = positions.build_holding_spans(events, as_of, keys=(*POSITION_KEY, "scope"))
    daily_totals = performance.compute_daily_totals(
        build_panel(spans, book.market()), account_key
    )
    index = performance.compute_time_weighted_index(
        daily_totals, dividends, account_key, positions.get_inception_dates(book.ledger)
    )
    return index.selectExpr("scope AS financial_institution", *_DAY_KEY, *INDEX_COLUMNS)


def twr_vs_benchmarks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    benchmarks: Sequence[str] = COMPARISON_INDICES,
) -> DataFrame:
    """Compare each investor's TWR index with benchmarks rebased to that investor's date range."""
    index = time_weighted_return(spark, data_dir, as_of=as_of).select(
        *_DAY_KEY, "twr_index"
    )
    levels = get_benchmark_levels(Book(spark, data_dir).benchmark_bars)
    return compare_to_benchmarks(materialize(index), levels, benchmarks)


def twr_period_returns(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute monthly, yearly and since-inception returns per investor; annualise long periods."""
    return performance.compute_period_returns(
        time_weighted_return(spark, data_dir, as_of=as_of)
    )


def twr_risk_figures(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute each investor's volatility, worst daily return and maximum drawdown."""
    return performance.compute_risk_metrics(
        time_weighted_return(spark, data_dir, as_of=as_of)
    )


def return_attribution(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute each security's contribution to each investor's yearly TWR, in percentage points."""
    book = Book(spark, data_dir, as_of=as_of)
    spans = positions.with_previous_day(book.spans)
    market = book.market()
    monthly_spans = materialize_holdings(spans, "trade_cash_eur", "dividend")
    index = performance.compute_time_weighted_index(
        performance.compute_daily_totals(value_monthly_spans(monthly_spans, market))
    )
    return attribution.compute_yearly_contributions(index, monthly_spans, market)


def value_at_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute each investor's one-day value at risk and expected shortfall at 95% and 99%.

    Uses historical simulation: each past weekday's price and FX moves are applied to the
    positions held on ``as_of``.
    """
    snapshot = Book(
        spark, data_dir, as_of=as_of, selection=Selection(start=as_of)
    ).panel()
    valued = snapshot.filter("quantity_cum <> 0 AND value_eur IS NOT NULL")
    open_positions = materialize(
        valued.select(*POSITION_KEY, "transaction_currency", "value_eur")
    )
    history = Book(spark, data_dir, as_of=as_of).market(
        "adjusted_dividends_price", held=open_positions
    )
    return risk.value_at_risk(open_positions, history)


def money_weighted_return(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute each investor's annual internal rate of return, which reflects deposit timing."""
    return compute_money_weighted_returns(
        performance.with_cash_balance(_load_daily_totals(spark, data_dir, as_of))
    )


def peer_return_percentiles(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute daily percentiles of the TWR index across all investors, for peer comparison."""
    return compute_index_percentiles(time_weighted_return(spark, data_dir, as_of=as_of))
