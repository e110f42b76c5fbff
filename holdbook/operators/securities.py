"""Pricing routes and classification for traded securities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.defaults import FUND_HOUSE, GOLD_TICKER
from holdbook.functions.columns import case_when
from holdbook.operators.joins import lookup_join
from holdbook.operators.lookups import (
    ETFS,
    EXCHANGE_EXPORTS,
    get_benchmark_series,
    flag_listed,
)

MARKET = "market"
FUND = "fund"
EXCHANGE = "exchange"
BULLION = "bullion"

# The feeds to fetch for a ticker on each pricing route.
ROUTE_FEEDS = {
    MARKET: ["eod", "div", "splits"],
    FUND: ["nav"],
    EXCHANGE: ["exchange"],
    BULLION: ["eod"],
}

# Sector, industry and country labels for funds, ETFs and unknown values.
FUND_LABEL = "Rahastot"
ETF_LABEL = "ETF"
OTHER_LABEL = "Muut"

CLASS_COLUMNS = ("display_name", "sector", "industry", "country")


def _aggregate_ticker_trades(ledger: DataFrame, *extra_keys: Column) -> DataFrame:
    return ledger.groupBy("ticker", *extra_keys).agg(
        F.expr(f"bool_or(financial_institution = '{FUND_HOUSE}') AS is_fund"),
        F.expr("min(transaction_date) AS first_trade_date"),
        F.expr("max(transaction_date) AS last_trade_date"),
        F.expr("max(entry_id) AS highest_id"),
    )


def summarize_ticker_years(ledger: DataFrame) -> DataFrame:
    """Summarize trades per ticker and year for :func:`build_universe_from_years`.

    The summary also includes the highest entry id.
    """
    return _aggregate_ticker_trades(ledger, F.expr("year(transaction_date) AS year"))


def ticker_universe(ledger: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each ticker in the ledger with its pricing ``route`` and trade date range."""
    return build_universe_from_years(_aggregate_ticker_trades(ledger), lookups)


def build_universe_from_years(ticker_years: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build the ticker universe from the output of :func:`summarize_ticker_years`."""
    traded_tickers = (
        ticker_years.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.expr("bool_or(is_fund) AS is_fund"),
            F.expr("min(first_trade_date) AS first_trade_date"),
            F.expr("max(last_trade_date) AS last_trade_date"),
        )
    )
    route = (
        F.when(F.expr("is_fund"), FUND)
        .when(F.expr(f"ticker = '{GOLD_TICKER}'"), BULLION)
        .when(F.expr("is_exported"), EXCHANGE)
        .otherwise(MARKET)
    )
    return flag_listed(traded_tickers, lookups, EXCHANGE_EXPORTS, "is_exported").select(
        "ticker", route.alias("route"), "first_trade_date", "last_trade_date"
    )


def filter_by_route(df: DataFrame, universe: DataFrame, route: str) -> DataFrame:
    """Keep rows whose ticker is in ``universe`` and priced by ``route``."""
    return lookup_join(
        df, universe.filter(f"route = '{route}'"), ["ticker"], "left_semi"
    )


def build_feed_requests(
    universe: DataFrame, lookups: DataFrame, extra_market_feeds: Sequence[str] = ()
) -> DataFrame:
    """Return the ticker and feed pairs to fetch for traded tickers and benchmark prices."""
    feeds_by_route = {
        **ROUTE_FEEDS,
        MARKET: [*ROUTE_FEEDS[MARKET], *extra_market_feeds],
    }
    feeds = case_when(
        "route", {route: F.lit(names) for route, names in feeds_by_route.items()}
    )
    ticker_requests = universe.select("ticker", F.explode(feeds).alias("feed"))
    benchmark_requests = get_benchmark_series(lookups).selectExpr(
        "ticker", "'eod' AS feed"
    )
    return ticker_requests.unionByName(benchmark_requests).distinct()


def display_name() -> Column:
    """Return the company name, falling back to the ticker."""
    return F.expr("coalesce(company_name, ticker) AS display_name")


def classify_securities(
    universe: DataFrame, companies: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return a non-null display name, sector, industry and country for every traded ticker.

    Funds and ETFs get their own labels. For companies, the standard classification takes
    precedence over the data vendor's, and the country comes from the company's address.
    """

    def resolve_label(*candidate_cols: str) -> Column:
        return (
            F.when(F.expr(f"route = '{FUND}'"), FUND_LABEL)
            .when(F.expr("is_etf"), ETF_LABEL)
            .otherwise(F.coalesce(*candidate_cols, F.lit(OTHER_LABEL)))
        )

    securities = flag_listed(universe, lookups, ETFS, "is_etf").join(
        companies, "ticker", "left"
    )
    return securities.select(
        "ticker",
        display_name(),
        resolve_label("sector_gic", "sector").alias("sector"),
        resolve_label("industry_gic", "industry").alias("industry"),
        resolve_label("country").alias("country"),
    )


def with_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the classification columns by joining on ticker."""
    return lookup_join(df, classes, ["ticker"])
