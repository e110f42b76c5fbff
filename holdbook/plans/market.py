"""Pipelines that load market feeds into the price, FX rate and corporate action tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook import schemas
from holdbook.defaults import RUN_DATE, VALUATION_DATE
from holdbook.functions.dates import in_date_range
from holdbook.operators import audits, prices
from holdbook.operators.joins import broadcast_if_small, lookup_join, flag_new_rows
from holdbook.operators.lookups import get_benchmark_series
from holdbook.operators.market import (
    FX_HISTORY_START,
    FX_SYMBOLS,
    forward_fill_closes,
    forward_fill_rates,
    get_observed_rates,
)
from holdbook.operators.positions import get_daily_corporate_actions
from holdbook.operators.rows import union_by_name
from holdbook.operators.securities import (
    MARKET,
    filter_by_route,
    build_universe_from_years,
)
from holdbook.plans.book import Book
from holdbook.plans.merging import append_numbered, append_unseen, with_new_ids
from holdbook.plans.summaries import (
    LEDGER_SUMMARY,
    PRICE_SUMMARY,
    TickerYears,
    highest_id,
)
from holdbook.schemas import BAR_KEY, FEED_FILES, LIVE_QUOTES, PRICE_BARS
from holdbook.session import materialize, run_concurrently
from holdbook.sources import feeds, quotes
from holdbook.sources.store import get_max_id

ACTION_KEY = ("ticker", "transaction_date", "action_kind")


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded ticker with its pricing route and first and last trade dates."""
    return Book(spark, data_dir).universe


def feed_bars_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dated line of the landed end-of-day files into a typed price bar."""
    return feeds.end_of_day_bars(Book(spark, data_dir).landing.read_spread(FEED_FILES))


def fund_navs_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dated line of the landed fund NAV files into a price bar."""
    return feeds.fund_navs(Book(spark, data_dir).landing.read_spread(FEED_FILES))


def exchange_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's exchange downloads as oldest, newest or superseded."""
    return feeds.classify_exchange_versions(
        Book(spark, data_dir).landing.read(FEED_FILES)
    )


def feed_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed feed files with no parsable rows, each with an actionable reason."""
    return feeds.find_invalid_files(
        Book(spark, data_dir).landing.read_spread(FEED_FILES)
    )


def _load_quote_bars(book: Book) -> DataFrame:
    return quotes.quoted_bars(quotes.parse_polls(book.landing.read_spread(LIVE_QUOTES)))


def live_quotes_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse polled quotes into typed bars, dropping failed polls and quotes with no open price."""
    return _load_quote_bars(Book(spark, data_dir))


def parse_file_bars(files: DataFrame) -> DataFrame:
    """Parse all candidate bars from the given feed files, including those of untraded tickers."""
    downloads = feeds.get_latest_downloads(files)
    return prices.file_candidates(
        end_of_day=feeds.end_of_day_bars(files),
        navs=feeds.fund_navs(files),
        exchange=feeds.parse_exchange_bars(downloads),
        downloads=downloads,
    )


def _load_landed_bars(book: Book) -> DataFrame:
    file_bars = parse_file_bars(book.landing.read_spread(FEED_FILES))
    return union_by_name([file_bars, prices.quote_candidates(_load_quote_bars(book))])


def _load_incoming_bars(book: Book, universe: DataFrame) -> DataFrame:
    return prices.combine_sources(_load_landed_bars(book), universe)


def fresh_price_bars(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine all five price sources into one incoming bar per traded ticker and day."""
    book = Book(spark, data_dir, warehouse_dir)
    return _load_incoming_bars(book, book.universe)


def daily_prices(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Forward-fill each security's closing prices to every calendar day."""
    return forward_fill_closes(Book(spark, data_dir).closes, as_of)


def daily_fx_rates(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Forward-fill each currency's exchange rate to every calendar day."""
    return forward_fill_rates(Book(spark, data_dir, as_of=as_of).rates, as_of)


def fx_rates_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
    start: date = FX_HISTORY_START,
    symbols: Sequence[str] = FX_SYMBOLS,
) -> DataFrame:
    """Append new dates to the stored EUR rates and return the full table.

    A rate that has been used for booking must not change, so later revisions are ignored.
    """
    book = Book(spark, data_dir, warehouse_dir)
    incoming = get_observed_rates(
        book.landing.read(schemas.FX_SERIES), as_of, start, symbols
    )
    append_unseen(book.warehouse, schemas.FX_RATES, incoming, ["currency", "rate_date"])
    return book.warehouse.read(schemas.FX_RATES)


def benchmark_bars_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new bars for the listed indices and commodities; return all bars with ``is_new``.

    Historical gaps are backfilled, but stored prices are never restated. Indices and commodities
    are stored in separate partitions.
    """
    book = Book(spark, data_dir, warehouse_dir)
    series = get_benchmark_series(book.lookups)
    files = lookup_join(book.landing.read(FEED_FILES), series, ["ticker"], "left_semi")
    lines = prices.as_benchmark_lines(feeds.end_of_day_bars(files))
    incoming = prices.newest_lines(lines, *BAR_KEY).join(series, "ticker")
    written = append_numbered(book.warehouse, schemas.BENCHMARK_BARS, incoming, BAR_KEY)
    return written.selectExpr("* EXCEPT (is_new)", feeds.TURNOVER_EXPR, "is_new")


def corporate_actions_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new dividends and splits for traded shares; return all actions with ``is_new``.

    Dividends and splits are stored in separate partitions.
    """
    book = Book(spark, data_dir, warehouse_dir)
    announced = feeds.announced_actions(book.landing.read(FEED_FILES))
    incoming = filter_by_route(
        prices.newest_lines(announced, *ACTION_KEY), book.universe, MARKET
    )
    return append_numbered(
        book.warehouse, schemas.CORPORATE_ACTIONS, incoming, ACTION_KEY
    )


def _store_initial_prices(
    book: Book, incoming: DataFrame, start_dates: DataFrame
) -> DataFrame:
    """Run the initial load as a single full-table merge, since it must copy all seed data."""
    merged = prices.merge_bars(book.bars, incoming, start_dates)
    new_id = F.monotonically_increasing_id() + (get_max_id(book.bars, PRICE_BARS) + 1)
    with_ids = merged.withColumn("bar_id", F.coalesce("bar_id", new_id)).drop(
        "is_changed"
    )
    written = book.warehouse.replace(PRICE_BARS, with_ids)
    PRICE_SUMMARY.write(book.warehouse, prices.year_summary(written, may_repeat=False))
    return written


def get_accepted_start_dates(book: Book, universe: DataFrame) -> DataFrame:
    """Return each traded ticker with its route and the earliest date accepted for new bars."""
    store = book.warehouse
    load_summary = (
        PRICE_SUMMARY.updated if store.has_written(PRICE_BARS) else PRICE_SUMMARY.read
    )
    limits = prices.summary_limits(load_summary(store), universe)
    return broadcast_if_small(materialize(prices.first_accepted(limits)))


def store_prices(
    book: Book,
    incoming: DataFrame,
    start_dates: DataFrame,
    years: TickerYears | None = None,
) -> DataFrame:
    """Upsert incoming bars into the price table and return it with each bar's ``outcome``.

    Incoming bars are first compared with the ticker-year summary, which
    :func:`get_accepted_start_dates` has already updated. Stored bars are read only for the
    ``years`` that may have changed, and only changed bars are written.
    """
    store = book.warehouse
    if not store.has_written(PRICE_BARS):
        return _store_initial_prices(book, incoming, start_dates)
    summary = PRICE_SUMMARY.read(store)
    incoming = materialize(incoming)
    checks = prices.year_checks(incoming, summary, start_dates)
    years = TickerYears(prices.open_years(summary, checks)) if years is None else years
    if not years:
        return book.bars.withColumn("outcome", F.lit("kept"))

    stored = years.read(store, PRICE_BARS)
    updates = years.keys.inside(incoming.withColumn("year", F.year("price_date")))
    merged = prices.merge_bars(stored, updates, start_dates).filter(
        "is_changed OR outcome <> 'kept'"
    )
    merged = with_new_ids(merged, PRICE_BARS, highest_id(summary))
    changed = merged.filter("is_changed")
    undated = stored.filter("price_date IS NULL")
    if not (changed.isEmpty() and undated.isEmpty()):
        store.upsert(PRICE_BARS, changed, cleared=undated)
    updated_summary = PRICE_SUMMARY.renewed(store, years)
    PRICE_SUMMARY.write(store, prices.with_merged_digests(updated_summary, checks))
    outcomes = merged.select("bar_id", "outcome")
    return (
        store.read(PRICE_BARS)
        .join(outcomes, "bar_id", "left")
        .fillna("kept", ["outcome"])
    )


def security_prices_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new prices, finalise provisional bars and restate adjusted closes.

    Only changed bars are written. Returns the full table with each bar's ``outcome``:
    ``kept``, ``replaced`` or ``added``.
    """
    book = Book(spark, data_dir, warehouse_dir)
    universe = build_universe_from_years(
        LEDGER_SUMMARY.read(book.warehouse), book.lookups
    )
    start_dates, landed_bars = run_concurrently(
        spark,
        lambda: get_accepted_start_dates(book, universe),
        lambda: _load_landed_bars(book),
    )
    return store_prices(
        book, prices.combine_sources(landed_bars, start_dates), start_dates
    ).drop("bar_id")


def price_merge_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise stored prices per ticker and year, flagging those a refresh would have to read.

    Many past years flagged ``is_open`` indicate that the vendor has restated history, so the next
    run will be slow and restate many statements. This is a dry run and writes nothing.
    """
    book = Book(spark, data_dir, warehouse_dir)
    summary = materialize(PRICE_SUMMARY.read(book.warehouse))
    universe = materialize(book.universe)
    start_dates = prices.first_accepted(prices.summary_limits(summary, universe))
    checks = prices.year_checks(
        _load_incoming_bars(book, universe), summary, start_dates
    )
    years_to_merge = prices.open_years(summary, checks).withColumn(
        "is_open", F.lit(True)
    )
    by_ticker_year = union_by_name([summary, years_to_merge]).groupBy(
        *schemas.TICKER_YEAR_KEY
    )
    return by_ticker_year.agg(
        F.expr("coalesce(max(days), 0) AS stored_days"),
        F.expr("coalesce(max(array_size(provisional_dates)), 0) AS provisional_days"),
        F.expr("max(newest_final_date) AS newest_final_date"),
        F.expr("count(is_open) > 0 AS is_open"),
    )


def exchange_export_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new bars from each ticker's latest exchange download to the price table.

    Returns the downloaded bars with ``is_new``. Older downloads are left in place
    and listed in the ``superseded_downloads`` table.
    """
    book = Book(spark, data_dir, warehouse_dir)
    files = book.landing.read(FEED_FILES)

    def append_new_bars() -> DataFrame:
        bars = feeds.parse_exchange_bars(feeds.get_latest_downloads(files)).drop(
            "version"
        )
        flagged = materialize(flag_new_rows(bars, book.bars, BAR_KEY))
        new_bars = flagged.filter("is_new").withColumn("provisional", F.lit(False))
        max_id = get_max_id(book.bars, PRICE_BARS)
        book.warehouse.append(PRICE_BARS, with_new_ids(new_bars, PRICE_BARS, max_id))
        return flagged

    superseded = feeds.classify_exchange_versions(files).filter("is_superseded")
    bars, _ = run_concurrently(
        spark,
        append_new_bars,
        lambda: book.warehouse.publish("superseded_downloads", superseded),
    )
    return bars


def price_gap_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report gaps in stored prices, which loads never backfill, and their landed file coverage."""
    book = Book(spark, data_dir, warehouse_dir)
    return audits.find_price_gaps(
        book.bars, feeds.end_of_day_bars(book.landing.read_spread(FEED_FILES))
    )


def price_restatement_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how incoming prices differ from stored ones, for review before restating history."""
    book = Book(spark, data_dir, warehouse_dir)
    return audits.find_price_restatements(
        book.closes, _load_incoming_bars(book, book.universe)
    )


def split_audit(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Reconcile stored splits against observed price jumps.

    A missing or incorrect split makes the share count wrong for every holder of the ticker.
    """
    book = Book(spark, data_dir)
    closes = book.closes.filter(in_date_range("price_date", None, as_of))
    return audits.check_splits(closes, get_daily_corporate_actions(book.actions, as_of))
