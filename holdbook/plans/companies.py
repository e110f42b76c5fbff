"""Plans that extract profiles, locations, metrics and histories from company documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook import schemas
from holdbook.defaults import VALUATION_DATE
from holdbook.operators import addresses, fundamentals, look_through, sector_model, wide
from holdbook.operators.joins import KeySet, unseen
from holdbook.operators.loose_geocoding import fuzzy_geocode
from holdbook.operators.rows import union_by_name
from holdbook.operators.securities import MARKET
from holdbook.operators.selection import Selection
from holdbook.plans.book import Book
from holdbook.plans.merging import append_unseen
from holdbook.schemas import (
    COMPANIES,
    COMPANY_FIGURES,
    EARNINGS,
    GAZETTEER,
    STATEMENTS,
    Table,
)
from holdbook.session import materialize, run_concurrently
from holdbook.sources import documents
from holdbook.sources.store import RESERVED_COLUMNS, TableStore

_PERIOD_COUNT_COLUMNS = {
    "Balance_Sheet": "balance_periods",
    "Income_Statement": "income_periods",
    "Cash_Flow": "cash_flow_periods",
}


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name, address and classification from its first valid document."""
    return fundamentals.extract_profiles(Book(spark, data_dir).documents())


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse company addresses into components and apply the manual corrections."""
    return Book(spark, data_dir).companies.select("ticker", *schemas.ADDRESS_COLUMNS)


def address_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each company using the most specific gazetteer match for its address."""
    return Book(spark, data_dir).located_companies.select(*addresses.LOCATION_COLUMNS)


def address_fuzzy_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company without an exact match, geocoded by fuzzy match if possible.

    ``match_level`` indicates whether the house, street, postal code or only the city matched.
    """
    book = Book(spark, data_dir)
    unmatched = materialize(book.located_companies.filter("lon IS NULL"))
    return fuzzy_geocode(unmatched, book.landing.read_spread(GAZETTEER))


def current_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and current metric, for every metric in its document."""
    return fundamentals.extract_current_figures(
        Book(spark, data_dir).documents(*documents.METRIC_SECTIONS)
    )


def earnings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and earnings period, keeping the first version received."""
    return Book(spark, data_dir).earnings


def _append_wide(
    store: TableStore, table: Table, fresh: DataFrame, keys: Sequence[str]
) -> None:
    """Append the rows of ``fresh`` with new keys, pivoting their ``items`` into columns.

    Rows are merged before pivoting, while item names are map keys and cannot collide with columns.
    The table is rewritten only if a new item is assigned the column name of an existing one.
    """
    existing = store.read(table)
    if store.has(table):
        fresh = materialize(unseen(fresh, existing, keys))
    existing_columns = wide.get_item_columns(existing, table.columns)
    reserved_names = [*table.columns, *RESERVED_COLUMNS]
    columns = wide.column_names(
        [*existing_columns, *wide.collect_item_names(fresh)], reserved_names
    )
    if existing_columns.items() <= columns.items():
        store.append(table, wide.pivot_items(fresh, columns))
    else:
        combined = wide.pack_items(existing, table.columns).unionByName(fresh)
        store.replace(table, wide.pivot_items(combined, columns))


def _store_statements(
    store: TableStore, quarters: DataFrame, keys: Sequence[str]
) -> None:
    def select_statement(statement: str) -> DataFrame:
        return quarters.filter(F.col("statement_name") == statement).selectExpr(
            "* EXCEPT (statement_name)", "size(items) AS item_count"
        )

    run_concurrently(
        store.spark,
        *(
            partial(_append_wide, store, table, select_statement(n), keys)
            for n, table in STATEMENTS.items()
        ),
    )


def statement_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per company, statement, quarter and line item, as first received.

    The quarters are also written in wide format, with one column per line item, to the tables
    ``balance_sheet``, ``income_statement`` and ``cash_flow``.
    """
    book = Book(spark, data_dir, warehouse_dir)
    quarters = materialize(
        fundamentals.extract_statement_quarters(book.documents("Financials"))
    )
    _store_statements(book.warehouse, quarters, fundamentals.PERIOD_KEY)
    return fundamentals.explode_line_items(quarters)


def _summarize_coverage(store: TableStore) -> DataFrame:
    """Return each stored company with its metric and period counts from the other five tables."""
    count_columns = (
        "figure_count",
        "earnings_periods",
        *_PERIOD_COUNT_COLUMNS.values(),
    )
    quarters = (
        store.read(STATEMENTS[name]).selectExpr(
            "ticker", f"int(item_count > 0) AS {column}"
        )
        for name, column in _PERIOD_COUNT_COLUMNS.items()
    )
    figures = store.read(COMPANY_FIGURES).select("ticker", "figure_count")
    earnings = store.read(EARNINGS).selectExpr("ticker", "1 AS earnings_periods")
    totals = (
        union_by_name([figures, earnings, *quarters])
        .groupBy("ticker")
        .agg(*(F.expr(f"sum({column}) AS {column}") for column in count_columns))
    )
    companies = store.read(COMPANIES).select(
        "ticker", "company_name", "country", "lon", "lat"
    )
    return companies.join(totals, "ticker", "left").fillna(0, count_columns)


def store_documents(
    book: Book,
    raw_documents: DataFrame,
    history_key: Sequence[str] = fundamentals.PERIOD_KEY,
) -> DataFrame:
    """Parse documents once, merge them into the six company tables and return the rejected ones."""
    store = book.warehouse
    parsed = materialize(documents.parse_documents(raw_documents))
    profiles = fundamentals.extract_profiles(parsed)

    def store_companies() -> None:
        with_addresses = addresses.with_address_parts(profiles, book.lookups)
        geocoded = addresses.geocode(with_addresses, book.landing.read(GAZETTEER))
        append_unseen(store, COMPANIES, geocoded, ["ticker"])

    def store_figures() -> None:
        figures = fundamentals.pack_figures(
            fundamentals.extract_current_figures(parsed), profiles
        )
        _append_wide(store, COMPANY_FIGURES, materialize(figures), ["ticker"])

    def store_statements() -> None:
        _store_statements(
            store,
            materialize(fundamentals.extract_statement_quarters(parsed)),
            history_key,
        )

    run_concurrently(
        book.spark,
        store_statements,
        store_companies,
        store_figures,
        lambda: append_unseen(
            store, EARNINGS, fundamentals.earnings(parsed), history_key
        ),
    )
    return documents.get_rejected_documents(parsed)


def fundamentals_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    extend_histories: bool = True,
) -> DataFrame:
    """Merge the documents of traded shares into six tables and return coverage per company.

    The tables are ``companies``, ``company_figures``, ``earnings`` and the three statements.
    The merge is insert-only. With ``extend_histories=False`` the legacy behavior applies:
    a company with any existing history gets no new periods. Invalid documents are listed
    in the ``rejected_documents`` table.
    """
    book = Book(spark, data_dir, warehouse_dir)
    share_tickers = KeySet(book.universe.filter(F.col("route") == MARKET), ["ticker"])
    raw_documents = share_tickers.inside(
        book.landing.read_spread(schemas.FUNDAMENTALS_DOCS)
    )
    history_key = fundamentals.PERIOD_KEY if extend_histories else ["ticker"]
    book.warehouse.publish(
        "rejected_documents", store_documents(book, raw_documents, history_key)
    )
    return _summarize_coverage(book.warehouse)


def security_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name, sector, industry and country of every traded security."""
    return Book(spark, data_dir).classes


def key_ratios_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = VALUATION_DATE,
    selection: Selection | None = None,
) -> DataFrame:
    """Return twenty valuation, profitability and ownership metrics for each investor's securities.

    Covers securities held within ``selection``, by default at any time in the last three months.
    """
    book = Book(
        spark, data_dir, as_of=as_of, selection=selection or Selection.recent(as_of)
    )
    return fundamentals.get_key_ratios(book.figures, book.spans)


def look_through_financials(
    spark: SparkSession, data_dir: str, *, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Compute each investor's EUR share of their companies' line items, with price multiples.

    Balance sheets use the latest quarter; income and cash flow use the trailing four quarters. The
    ``price_multiple`` of net income is therefore the portfolio's price-to-earnings ratio.
    """
    book = Book(spark, data_dir, as_of=as_of, selection=Selection(start=as_of))
    trailing_figures = look_through.compute_trailing_figures(
        book.quarters, book.rates, as_of
    )
    return look_through.compute_look_through_figures(
        book.panel(), book.figures, trailing_figures
    )


def earnings_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest published earnings, avoiding look-ahead bias."""
    book = Book(spark, data_dir)
    return fundamentals.join_earnings_asof(book.ledger, book.earnings)


def sector_inference(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict every company's sector from its metrics and prices, to classify unlabeled ones.

    A labeled company is predicted with its own label held out. The ``sector_model_accuracy`` table
    reports held-out accuracy, and ``sector_model`` stores the model for scoring new tickers.
    """
    book = Book(spark, data_dir, warehouse_dir)
    companies = book.companies.selectExpr("ticker", "sector_gic AS known_sector")
    features = materialize(
        sector_model.build_company_features(companies, book.figures, book.closes)
    )
    store = book.warehouse
    model = store.publish("sector_model", sector_model.fit(features))
    predictions = store.publish(
        "sector_predictions", sector_model.predict(model, features)
    )
    store.publish(
        "sector_model_accuracy", sector_model.compute_held_out_accuracy(predictions)
    )
    return predictions
