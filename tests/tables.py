"""Test helpers for building small input tables from dictionaries."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from holdbook import schemas

INPUT_TABLES = (
    schemas.TRADE_LEDGER,
    schemas.PRICE_BARS,
    schemas.BENCHMARK_BARS,
    schemas.CORPORATE_ACTIONS,
    schemas.BROKER_EXPORTS,
    schemas.WORKBOOK_FILES,
    schemas.FX_SERIES,
    schemas.FEED_FILES,
    schemas.LIVE_QUOTES,
    schemas.FUNDAMENTALS_DOCS,
    schemas.GAZETTEER,
    schemas.TICKER_LOOKUPS,
)
EOD_HEADER = "Date,Open,High,Low,Close,Adjusted_close,Volume"
FIRST_ARRIVAL = datetime(2025, 1, 2, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Row = dict[str, Any]


def to_arrow_table(table: schemas.Table, rows: list[Row]) -> pa.Table:
    """Build an Arrow table, deriving omitted IDs and timestamps from each row's position."""
    timestamp_cols = [
        name for name, dtype in table.types.items() if dtype == "timestamp"
    ]
    records = [
        {
            table.id_column: i,
            **dict.fromkeys(timestamp_cols, FIRST_ARRIVAL + timedelta(minutes=i)),
            **row,
        }
        for i, row in enumerate(rows, 1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: list[Row]) -> str:
    for table in INPUT_TABLES:
        rows = tables.pop(table.name, [])
        pq.write_table(to_arrow_table(table, rows), data_dir / f"{table.name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def write_landing_file(
    path: Path, content: str | bytes, offset_seconds: int = 0
) -> None:
    """Write a landing file with its mtime set to ``offset_seconds`` after ``FIRST_ARRIVAL``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (FIRST_ARRIVAL.timestamp() + offset_seconds,) * 2)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, sorted by column from left to right with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def day(number: int) -> date:
    """Return the date for a 1-based day of the year in 2024."""
    return date(2023, 12, 31) + timedelta(number)


def trade(
    day_number: int,
    quantity: float,
    cash: float = 0,
    ticker: str = "A",
    **overrides: Any,
) -> Row:
    return {
        "investor_id": 1,
        "transaction_date": day(day_number),
        "ticker": ticker,
        "financial_institution": "broker",
        "transaction_type": "sell" if quantity < 0 else "buy",
        "transaction_currency": "EUR",
        "quantity": quantity,
        "transaction_amount_eur": cash,
        **overrides,
    }


def bar(
    day_number: int, close: float | None, ticker: str = "A", **overrides: Any
) -> Row:
    closes = dict.fromkeys(schemas.CLOSE_COLUMNS, close)
    return {
        "ticker": ticker,
        "price_date": day(day_number),
        **closes,
        "provisional": False,
        **overrides,
    }


def action(day_number: int, kind: str, value: float, ticker: str = "A") -> Row:
    return {
        "ticker": ticker,
        "transaction_date": day(day_number),
        "action_kind": kind,
        "action_value": value,
    }


def make_usd_rate(day_number: int, usd_per_eur: float) -> Row:
    return {
        "symbol": "ECB/EURUSD",
        "rate_date": day(day_number),
        "fx_value": usd_per_eur,
    }


def make_lookup(list_name: str, key: str | None, value: str | None = None) -> Row:
    return {"list_name": list_name, "lookup_key": key, "lookup_value": value}


def make_feed_file(
    feed: str, ticker: str, body: str | None, file_name: str | None = None
) -> Row:
    return {
        "feed": feed,
        "ticker": ticker,
        "file_name": file_name or f"{ticker}.csv",
        "body": body,
    }


def make_eod_file(closes: dict[int, float], ticker: str = "A") -> Row:
    lines = (
        f"{day(day_number)},1,1,1,{close},{close},10"
        for day_number, close in closes.items()
    )
    return make_feed_file("eod", ticker, "\n".join([EOD_HEADER, *lines, "end"]))


def make_fund_order(day_number: int, units: int, symbol: str = "A") -> dict:
    fields = {
        "date_text": str(day(day_number)),
        "quantity_text": str(units),
        "total_text": str(-units),
    }
    return {
        "row_seq": 1,
        "investor_id": 1,
        "institution": "fund_house",
        "symbol": symbol,
        **fields,
    }
