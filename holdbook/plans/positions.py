"""Position pipelines: events, share counts, the daily panel and statements derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdbook.defaults import BROKER, RUN_DATE, VALUATION_DATE, VAULT
from holdbook.operators import audits, holdings, liquidity, lots, positions
from holdbook.operators.joins import KeySet
from holdbook.operators.market import Market
from holdbook.operators.panel import build_panel, build_panel_from_held_days
from holdbook.operators.securities import (
    CLASS_COLUMNS,
    ETF_LABEL,
    OTHER_LABEL,
    with_classes,
)
from holdbook.operators.selection import Selection, get_facet_values
from holdbook.plans.book import Book
from holdbook.plans.ledger import build_incoming_ledger_rows, upsert_ledger
from holdbook.plans.panel_upkeep import (
    advance_panel,
    ending_on,
    has_end_states,
    panel_end,
    store_panel,
    take_sources_along,
)
from holdbook.schemas import ADJUSTED_CLOSE_COLUMNS, POSITION_KEY, POSITION_PANEL
from holdbook.session import run_concurrently

DIRECT_INSTITUTIONS = (BROKER, VAULT)

_DAY_KEY = (*POSITION_KEY, "panel_date")
_SCOPED_COLUMNS = (
    *_DAY_KEY,
    "transaction_currency",
    "quantity_cum",
    "trade_cash_eur",
    "value_eur",
    "dividend_eur",
)


def default_selection(as_of: date) -> Selection:
    """Return the default report selection: recent direct holdings in EUR and USD."""
    return Selection.recent(
        as_of,
        institutions=DIRECT_INSTITUTIONS,
        currencies=("EUR", "USD"),
        countries=("Finland", "United States", ETF_LABEL, OTHER_LABEL),
    )


def position_events(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate trades, dividends and splits into one event per investor, security and day."""
    return Book(spark, data_dir, as_of=as_of).events


def running_holdings(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return the split-adjusted share count for each day a position is open or traded."""
    daily_positions = positions.expand_days(Book(spark, data_dir, as_of=as_of).spans)
    return daily_positions.select(*_DAY_KEY, "quantity_cum", "transaction_currency")


def position_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Rebuild the stored daily panel of holdings, prices, rates, values and dividends.

    Returns the written table, which is partitioned by year.
    """
    return store_panel(Book(spark, data_dir, warehouse_dir, as_of))


def position_panel_advance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    start: date | None = None,
) -> DataFrame:
    """Incrementally update the stored panel to ``as_of`` without ingesting data, and return it.

    Picks up changes that other jobs have written to the ledger, actions, prices and rates, and
    writes only new days and changed months. If the warehouse has no panel, one is first built for
    the days before ``start`` (by default, all completed months). Any of the four source tables
    still read from the data directory is also copied into the warehouse.
    """
    book = Book(spark, data_dir, warehouse_dir, as_of)
    take_sources_along(book)
    if panel_end(book.warehouse) is None:
        advance_panel(book.reopened((start or as_of.replace(day=1)) - timedelta(1)))
    advance_panel(book.reopened())
    return book.warehouse.read(POSITION_PANEL)


def position_panel_legacy(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    compound_splits: bool = False,
    fill_from_held_days: bool = True,
) -> DataFrame:
    """Build the panel under the legacy rules, to reconcile with previously reported figures.

    Under those rules, splits do not compound and only quotes from days a position was held are
    used. Inverting both flags gives the same values as :func:`position_panel`.
    """
    book = Book(spark, data_dir, as_of=as_of)
    spans = positions.build_holding_spans(
        book.events, as_of, compound_splits=compound_splits
    )
    build_from_held_days = partial(build_panel_from_held_days, event_columns=())
    build = build_from_held_days if fill_from_held_days else build_panel
    return build(spans, book.market()).select(
        *_DAY_KEY,
        "quantity_cum",
        "transaction_currency",
        "closing_price",
        "market_exchange_rate",
        "value_eur",
    )


def position_panel_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the exports for ``run_date`` and rebuild the panel for the affected positions only.

    Positions are rebuilt through the stored panel's end date; any other ``as_of`` raises
    ``ValueError``. A missing panel is built first, through ``as_of``. If the panel is maintained by
    daily runs, its end states are updated too. Returns the position-days that were added, removed
    or changed in share count or cash, whose statements must be reissued.
    """
    ingest_book = Book(spark, data_dir, warehouse_dir, run_date)
    store = ingest_book.warehouse
    stored_end = panel_end(store)
    if stored_end and as_of not in (None, stored_end):
        raise ValueError(
            f"the stored panel ends on {stored_end}; a refresh moves that to {as_of}"
        )
    as_of = stored_end or as_of or VALUATION_DATE
    book = ingest_book.reopened(as_of)
    stored, incoming = run_concurrently(
        spark,
        lambda: store.read(POSITION_PANEL) if stored_end else store_panel(book),
        lambda: build_incoming_ledger_rows(ingest_book),
    )
    affected_keys = KeySet(incoming, POSITION_KEY)
    trades = affected_keys.inside(upsert_ledger(book, incoming))
    if has_end_states(store):
        advance_panel(book.reopened())
        return audits.diff_panels(stored, store.read(POSITION_PANEL), affected_keys)
    spans = positions.build_holding_spans(
        positions.position_events(trades, book.actions, as_of), as_of
    )
    panel = build_panel(spans, book.market(*ADJUSTED_CLOSE_COLUMNS, held=incoming))
    months = stored.selectExpr(
        *POSITION_KEY, "trunc(panel_date, 'month') AS panel_date"
    ).distinct()
    rebuilt = store.upsert(
        POSITION_PANEL, panel, affected_keys.inside(months), ending_on(as_of)
    )
    return audits.diff_panels(stored, rebuilt, affected_keys)


def institution_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    institutions: Sequence[str] = DIRECT_INSTITUTIONS,
) -> DataFrame:
    """Build the panel from trades at ``institutions`` only, or from all trades if it is empty."""
    book = Book(
        spark, data_dir, as_of=as_of, selection=Selection(institutions=institutions)
    )
    return book.panel().select(*_SCOPED_COLUMNS)


def position_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Return classified panel rows matching the dashboard filters; see :func:`default_selection`."""
    book = Book(
        spark, data_dir, as_of=as_of, selection=selection or default_selection(as_of)
    )
    panel = build_panel(with_classes(book.spans, book.classes), book.market())
    return panel.select(*_SCOPED_COLUMNS, *CLASS_COLUMNS)


def filter_facets(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """List each investor's sorted options for every filter, with the date range each covers."""
    book = Book(spark, data_dir, as_of=as_of)
    return get_facet_values(book.spans, book.classes)


def position_weights(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute each position's daily EUR value and its weight in the investor's portfolio."""
    book = Book(spark, data_dir, as_of=as_of)
    return holdings.position_weights(book.spans, book.market())


def position_liquidity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    count: int = liquidity.TURNOVER_WINDOW_BARS,
) -> DataFrame:
    """Return daily positions with market volume, turnover and days to trade.

    Days to trade is the position's value divided by the security's mean EUR turnover over its
    latest ``count`` bars.
    """
    book = Book(spark, data_dir, as_of=as_of)
    market = Market(
        liquidity.compute_closes_with_turnover(book.bars, count), book.rates, as_of
    )
    return liquidity.with_days_to_trade(build_panel(book.spans, market))


def holding_periods(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return each position's contiguous holding periods with the profit or loss for each."""
    book = Book(spark, data_dir, as_of=as_of)
    return holdings.holding_periods(book.spans, book.market())


def yearly_statement(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Summarise yearly purchases, sales, dividends, values and P&L per investor and security."""
    return holdings.yearly_statement(Book(spark, data_dir, as_of=as_of).panel(), as_of)


def realized_gains(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Match sales to purchase lots in FIFO order and return the matches and remaining open lots."""
    return lots.match_lots(Book(spark, data_dir, as_of=as_of).events)


def currency_effect(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute the FX contribution to each investor's monthly gain per currency."""
    book = Book(spark, data_dir, as_of=as_of)
    return holdings.currency_effect(book.spans, book.market())


def total_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Aggregate all investors' holdings per security and day, and measure their concentration."""
    return holdings.total_exposure(Book(spark, data_dir, as_of=as_of).panel())


def distinct_holders(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Count the distinct investors holding each security per month, per year and overall."""
    return holdings.count_holders(Book(spark, data_dir, as_of=as_of).spans)


def valuation_coverage_audit(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Report positions with missing or stale prices, missing FX rates or negative quantities."""
    return audits.find_valuation_issues(
        Book(spark, data_dir, as_of=as_of).panel("close_date")
    )
