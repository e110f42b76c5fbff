"""Schema definitions for all landing and warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``types`` maps each column to its SQL type. ``key`` lists the columns or expressions of the
    upsert key; rows that share a key are replaced together. ``partitions`` maps each partition
    column to the SQL expression that computes it, and files are sorted by ``order``. A ``wide``
    table has additional dynamic columns whose names come from the data.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ()
    wide: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())

    @property
    def id_column(self) -> str:
        """The column that records arrival order, for tables with a sequential ID."""
        return self.columns[0]

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns used to deduplicate redelivered rows."""
        return self.key if self.id_column in self.key else (self.id_column,)

    @property
    def key_columns(self) -> list[str]:
        return self._columns_in(self.key)

    @property
    def key_fixes_partition(self) -> bool:
        """Whether all rows with the same key belong to the same partition."""
        return set(self._columns_in(self.partitions.values())) <= set(self.key_columns)

    def _columns_in(self, expressions: Iterable[str]) -> list[str]:
        return [
            name
            for name in re.findall(r"\w+", " ".join(expressions))
            if name in self.types
        ]


def _columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


POSITION_KEY = ("investor_id", "ticker")
TRADE_DAY_KEY = ("investor_id", "transaction_date", "ticker")
BAR_KEY = ("ticker", "price_date")
TICKER_YEAR_KEY = ("ticker", "year")

TRADE_STRING_COLUMNS = (
    "financial_institution",
    "transaction_type",
    "transaction_currency",
)
TRADE_NUMERIC_COLUMNS = (
    "quantity",
    "transaction_price",
    "transaction_exchange_rate",
    "transaction_fee_local",
    "transaction_fee_eur",
    "transaction_amount_local",
    "transaction_amount_eur",
)
TRADE_COLUMNS = (*TRADE_DAY_KEY, *TRADE_STRING_COLUMNS, *TRADE_NUMERIC_COLUMNS)

RAW_PRICE_COLUMNS = ("opening_price", "highest_price", "lowest_price", "closing_price")
ADJUSTED_CLOSE_COLUMNS = ("closing_adjusted_price", "adjusted_dividends_price")
CLOSE_COLUMNS = ("closing_price", *ADJUSTED_CLOSE_COLUMNS)
BAR_NUMERIC_COLUMNS = (*RAW_PRICE_COLUMNS, *ADJUSTED_CLOSE_COLUMNS, "trading_volume")

EXPORT_TEXT_COLUMNS = (
    "date_text",
    "symbol",
    "event_text",
    "quantity_text",
    "price_text",
    "currency",
    "rate_text",
    "fee_text",
    "total_text",
)
ADDRESS_COLUMNS = ("street", "house_number", "city", "state", "country", "postal_code")
STATEMENT_NAMES = ("Balance_Sheet", "Income_Statement", "Cash_Flow")

# Landing tables for raw input.

BROKER_EXPORTS = Table(
    "broker_exports",
    {
        "export_id": "bigint",
        "row_seq": "int",
        "investor_id": "bigint",
        "institution": "string",
        "landed_at": "timestamp",
        **_columns_of_type("string", *EXPORT_TEXT_COLUMNS),
    },
    key=("export_id", "row_seq"),
)
WORKBOOK_FILES = Table(
    "workbook_files",
    {
        **_columns_of_type("bigint", "workbook_id", "investor_id"),
        **_columns_of_type("string", "institution", "file_name"),
        "landed_at": "timestamp",
        "file_bytes": "binary",
    },
)
FX_SERIES = Table(
    "fx_series",
    {
        "observation_id": "bigint",
        "symbol": "string",
        "rate_date": "date",
        "fx_value": "double",
        "fetched_at": "timestamp",
    },
)
FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        **_columns_of_type("string", "feed", "ticker", "file_name"),
        "fetched_at": "timestamp",
        **_columns_of_type("string", "body", "fetch_error"),
    },
)
LIVE_QUOTES = Table(
    "live_quotes",
    {
        "quote_id": "bigint",
        "polled_ticker": "string",
        "received_at": "timestamp",
        "payload": "string",
    },
)
FUNDAMENTALS_DOCS = Table(
    "fundamentals_docs",
    {
        "document_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
GAZETTEER = Table(
    "gazetteer",
    {
        "place_id": "bigint",
        "address": "string",
        **_columns_of_type("double", "lon", "lat"),
    },
)
TICKER_LOOKUPS = Table(
    "ticker_lookups",
    {
        "lookup_id": "bigint",
        **_columns_of_type("string", "list_name", "lookup_key", "lookup_value"),
    },
)
LOOKUP_WORKBOOKS = Table(
    "lookup_workbooks",
    {"workbook_id": "bigint", "list_name": "string", "file_bytes": "binary"},
)

# Fetch metadata, stored alongside the landed responses.

NEWEST_ANSWERS = Table(
    "newest_answers",
    {
        "file_id": "bigint",
        **_columns_of_type("string", "ticker", "feed"),
        "is_failure": "boolean",
        "digest": "binary",
    },
)
FETCH_LOG = Table(
    "fetch_log",
    {
        "run_no": "int",
        **_columns_of_type("string", "ticker", "feed"),
        "attempts": "int",
        "outcome": "string",
        **_columns_of_type("bigint", "file_id", "landed_file_id"),
        "fetch_error": "string",
    },
)

# Warehouse tables.

TRADE_TYPES = {
    "investor_id": "bigint",
    "transaction_date": "date",
    **_columns_of_type("string", "ticker", *TRADE_STRING_COLUMNS),
    **_columns_of_type("double", *TRADE_NUMERIC_COLUMNS),
}
_PRICE_YEAR_PARTITIONS = {"price_year": "year(price_date)"}

TRADE_LEDGER = Table(
    "trade_ledger",
    {"entry_id": "bigint", **TRADE_TYPES},
    key=TRADE_DAY_KEY,
    partitions={"trade_year": "year(transaction_date)"},
)
PRICE_BARS = Table(
    "price_bars",
    {
        "bar_id": "bigint",
        "ticker": "string",
        "price_date": "date",
        **_columns_of_type("double", *BAR_NUMERIC_COLUMNS),
        "provisional": "boolean",
    },
    key=BAR_KEY,
    partitions=_PRICE_YEAR_PARTITIONS,
    order=("ticker",),
)
BENCHMARK_BARS = Table(
    "benchmark_bars",
    {
        "series_bar_id": "bigint",
        **_columns_of_type("string", "ticker", "series_kind", "series_name"),
        "price_date": "date",
        **_columns_of_type("double", *BAR_NUMERIC_COLUMNS),
    },
    partitions={"kind": "series_kind"},
)
CORPORATE_ACTIONS = Table(
    "corporate_actions",
    {
        "action_id": "bigint",
        "ticker": "string",
        "transaction_date": "date",
        "action_kind": "string",
        "action_value": "double",
    },
    partitions={"kind": "action_kind"},
)
LOADED_LOOKUPS = Table("loaded_lookups", TICKER_LOOKUPS.types)
FX_RATES = Table(
    "fx_rates",
    {"currency": "string", "rate_date": "date", "market_exchange_rate": "double"},
)
POSITION_PANEL = Table(
    "position_panel",
    {
        "investor_id": "bigint",
        "ticker": "string",
        "panel_date": "date",
        **_columns_of_type("string", *TRADE_STRING_COLUMNS),
        **_columns_of_type(
            "double", "trade_quantity", "trade_cash_eur", "split_ratio", "dividend"
        ),
        **_columns_of_type(
            "double", "quantity_cum", *CLOSE_COLUMNS, "market_exchange_rate"
        ),
        **_columns_of_type("double", "value_eur", "dividend_eur"),
    },
    key=(*POSITION_KEY, "trunc(panel_date, 'month')"),
    partitions={"panel_year": "year(panel_date)"},
)
COMPANIES = Table(
    "companies",
    {
        "ticker": "string",
        "document_id": "bigint",
        **_columns_of_type("string", "exchange_code", "address", "company_name"),
        **_columns_of_type(
            "string", "exchange_country", "exchange_country_iso", "sector", "industry"
        ),
        **_columns_of_type(
            "string", "sector_gic", "group_gic", "industry_gic", "subindustry_gic"
        ),
        "employees": "bigint",
        "updated_at": "date",
        **_columns_of_type("string", *ADDRESS_COLUMNS),
        "candidate_no": "int",
        "matched_address": "string",
        **_columns_of_type("double", "lon", "lat"),
    },
)
COMPANY_FIGURES = Table(
    "company_figures",
    {
        "ticker": "string",
        "figure_count": "bigint",
        "text_figures": "map<string, string>",
    },
    wide=True,
)
EARNINGS = Table(
    "earnings",
    {
        "ticker": "string",
        "period_date": "date",
        "document_id": "bigint",
        "report_date": "date",
        "currency": "string",
        **_columns_of_type(
            "double", "eps_actual", "eps_estimate", "eps_difference", "surprise_percent"
        ),
    },
)
STATEMENTS = {
    name: Table(
        name.lower(),
        {
            "ticker": "string",
            "period_date": "date",
            "document_id": "bigint",
            "filing_date": "date",
            "currency_symbol": "string",
            "item_count": "int",
        },
        wide=True,
    )
    for name in STATEMENT_NAMES
}

# Staging tables for input parsed by pipeline runs.

_CANDIDATE_BAR_TYPES = {
    **_columns_of_type("string", "ticker", "route", "bar_source"),
    "price_date": "date",
    "recency": "array<bigint>",
    **_columns_of_type("double", *BAR_NUMERIC_COLUMNS, "turnover"),
}
PARSED_BARS = Table(
    "parsed_bars", _CANDIDATE_BAR_TYPES, partitions=_PRICE_YEAR_PARTITIONS
)
PARSED_QUOTES = Table(
    "parsed_quotes", _CANDIDATE_BAR_TYPES, partitions=_PRICE_YEAR_PARTITIONS
)
PARSED_ACTIONS = Table(
    "parsed_actions",
    {
        "file_id": "bigint",
        "line_no": "int",
        "ticker": "string",
        "transaction_date": "date",
        "action_kind": "string",
        "action_value": "double",
    },
)
PARSED_EXPORTS = Table(
    "parsed_exports",
    {
        **_columns_of_type("bigint", "export_id", "workbook_id", "investor_id"),
        "row_seq": "int",
        "transaction_date": "date",
        **_columns_of_type(
            "string", "institution", "symbol", "event_label", "currency"
        ),
        **_columns_of_type("double", "quantity", "price", "rate", "fee", "total"),
    },
    # Storage fees depend on all of an investor's gold trades, so those share one partition.
    partitions={
        "shelf": "if(institution = 'vault', 'vault', string(year(transaction_date)))"
    },
)
EARLY_RATES = Table("early_rates", FX_SERIES.types)

# Summary tables that let incremental runs avoid scanning the full history.

LEDGER_YEARS = Table(
    "ledger_years",
    {
        "ticker": "string",
        "year": "int",
        "is_fund": "boolean",
        **_columns_of_type("date", "first_trade_date", "last_trade_date"),
        "highest_id": "bigint",
    },
)
PRICE_YEARS = Table(
    "price_years",
    {
        "ticker": "string",
        "year": "int",
        **_columns_of_type("date", "first_date", "last_date", "newest_final_date"),
        "provisional_dates": "array<date>",
        **_columns_of_type("bigint", "days", "highest_id", "digest", "merged_digest"),
        "is_tidy": "boolean",
        **_columns_of_type("double", *CLOSE_COLUMNS),
    },
)
TICKER_LIMITS = Table(
    "ticker_limits",
    {**_columns_of_type("string", "ticker", "route"), "first_accepted": "date"},
)
_POSITION_METRIC_TYPES = {
    "investor_id": "bigint",
    "ticker": "string",
    "panel_days": "bigint",
    **_columns_of_type("double", "trade_cash_eur", "dividend_eur"),
    "last_date": "date",
    **_columns_of_type("double", "quantity_cum", "value_eur"),
    "restated_days": "bigint",
}
POSITION_ENDS = Table(
    "position_ends",
    {
        **_POSITION_METRIC_TYPES,
        **_columns_of_type("double", "units", "basis"),
        "transaction_currency": "string",
        "is_foreign": "boolean",
        "year_ends": (
            "array<struct<year: int, units: double, basis: double, transaction_currency: string>>"
        ),
    },
)
RUN_HISTORY = Table(
    "run_history",
    {"run_no": "int", "run_date": "date", **_POSITION_METRIC_TYPES},
    partitions={"run_month": "trunc(run_date, 'month')"},
)

# Tables maintained by streaming queries.

_INGESTED_BAR_TYPES = {
    "ticker": "string",
    "price_date": "date",
    "file_id": "bigint",
    **_columns_of_type("double", *BAR_NUMERIC_COLUMNS),
}
INGESTED_BARS = Table(
    "ingested_bars",
    {**_INGESTED_BAR_TYPES, "turnover": "double"},
    partitions=_PRICE_YEAR_PARTITIONS,
)
ACCEPTED_BARS = Table(
    "accepted_bars", _INGESTED_BAR_TYPES, partitions=_PRICE_YEAR_PARTITIONS
)
ACCEPTED_MARKS = Table(
    "accepted_marks", {"ticker": "string", "newest_accepted": "date"}, key=("ticker",)
)
LIVE_BARS = Table(
    "live_bars",
    {
        "ticker": "string",
        "price_date": "date",
        "quote_id": "bigint",
        "quoted_at": "timestamp",
        **_columns_of_type("double", *RAW_PRICE_COLUMNS, "trading_volume"),
        "quote_count": "bigint",
    },
    key=BAR_KEY,
    partitions={"price_month": "trunc(price_date, 'month')"},
)
QUOTES_SET_ASIDE = Table(
    "quotes_set_aside", {**LIVE_QUOTES.types, "reason": "string"}, key=("quote_id",)
)
LIVE_PRICES = Table(
    "live_prices",
    {"ticker": "string", "quoted_at": "timestamp", "live_price": "double"},
    key=("ticker",),
)
LIVE_VALUATIONS = Table(
    "live_valuations",
    {
        **_columns_of_type("bigint", "investor_id", "positions", "quoted_positions"),
        **_columns_of_type("double", "stored_value_eur", "live_value_eur"),
        "newest_quote_at": "timestamp",
    },
    key=("investor_id",),
)
LIVE_LEDGER = Table(
    "live_ledger", TRADE_TYPES, key=TRADE_DAY_KEY, partitions=TRADE_LEDGER.partitions
)
LIVE_FILLS = Table(
    "live_fills",
    {
        "export_id": "bigint",
        **_columns_of_type("int", "row_seq", "source_rank"),
        **TRADE_TYPES,
    },
    key=BROKER_EXPORTS.key,
    partitions=TRADE_LEDGER.partitions,
    order=("transaction_date", "investor_id"),
)
FILLS_SET_ASIDE = Table(
    "fills_set_aside",
    {
        "export_id": "bigint",
        "row_seq": "int",
        "investor_id": "bigint",
        "transaction_date": "date",
        **_columns_of_type("string", "financial_institution", "ticker_raw", "reason"),
    },
    key=("export_id", "row_seq"),
)
LIVE_HOLDINGS = Table(
    "live_holdings",
    {
        "investor_id": "bigint",
        "ticker": "string",
        "quantity_cum": "double",
        "trade_count": "bigint",
        **_columns_of_type("date", "first_trade_date", "last_trade_date"),
    },
    key=POSITION_KEY,
)
LIVE_STATEMENTS = Table(
    "live_statements",
    {
        **_columns_of_type("string", "ticker", "statement_name"),
        "period_date": "date",
        "document_id": "bigint",
        "filing_date": "date",
        "currency_symbol": "string",
        "items": "map<string, double>",
    },
    key=("ticker", "statement_name", "period_date"),
)
