"""Normalize typed rows from four export layouts into a single ledger.

Purchases have a positive quantity and a negative cash amount; sales have the opposite signs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.defaults import (
    BANK,
    BASE_CURRENCY,
    BROKER,
    FUND_HOUSE,
    GOLD_CURRENCY,
    GOLD_TICKER,
    VAULT,
)
from holdbook.functions.columns import ColumnLike, case_when, recode
from holdbook.functions.finance import (
    price_per_troy_ounce,
    settlement_amount,
    grams_to_troy_ounces,
)
from holdbook.functions.numbers import safe_divide
from holdbook.operators.joins import lookup_join
from holdbook.operators.lookups import SYMBOL_MAP, get_mapping
from holdbook.schemas import (
    TRADE_COLUMNS,
    TRADE_DAY_KEY,
    TRADE_NUMERIC_COLUMNS,
    TRADE_STRING_COLUMNS,
)

# Broker event labels that change share counts. A spin-off is a buy only if its total is positive.
BROKER_SELL_TYPES = ("MYYNTI", "PER LUNASTUS OTTO", "DESIM KIRJAUS OTTO")
BROKER_BUY_TYPE = "OSTO"
BROKER_SPIN_OFF_TYPE = "YHTIÖIT. IRR JÄTTÖ"

# Exchange suffix appended to unmapped broker and bank symbols, by trade currency.
EXCHANGE_SUFFIXES = {"EUR": ".HE", "GBX": ".LSE"}

FILL_COLUMNS = (
    "investor_id",
    "transaction_date",
    "ticker_raw",
    "transaction_type",
    "transaction_currency",
    *TRADE_NUMERIC_COLUMNS,
)
SECURITY_INSTITUTIONS = (BROKER, BANK, FUND_HOUSE)

_SIGNED_QUANTITY_SQL = "if(transaction_type = 'sell', -quantity, quantity)"
_SUMMED_COLUMNS = tuple(
    name
    for name in TRADE_NUMERIC_COLUMNS
    if name not in ("transaction_price", "transaction_exchange_rate")
)
_QUANTITY_EPSILON = 1e-9

# Within an institution, export rows have a null workbook_id and so sort before workbook rows.
_SOURCE_ORDER = ("source_rank", "workbook_id", "export_id", "row_seq")


class ExportLayout(NamedTuple):
    """An institution's normalization rules: trade side, row filter and column mappings."""

    side: ColumnLike
    keep: ColumnLike
    columns: Mapping[str, ColumnLike]


def _share_trade_columns(fee_local: str, fee_eur: str) -> dict[str, ColumnLike]:
    """Map share trade columns, deriving the amount from quantity, price and fee.

    The reported total is not trusted.
    """
    amount = settlement_amount(_SIGNED_QUANTITY_SQL, "price", fee_local)
    return {
        "ticker_raw": "symbol",
        "transaction_currency": "currency",
        "quantity": _SIGNED_QUANTITY_SQL,
        "transaction_price": "price",
        "transaction_exchange_rate": "rate",
        "transaction_fee_local": fee_local,
        "transaction_fee_eur": fee_eur,
        "transaction_amount_local": amount,
        "transaction_amount_eur": amount * F.expr("rate"),
    }


def _broker_layout() -> ExportLayout:
    """Return the broker layout: non-trade events are dropped, and fees are in trade currency."""
    event = F.expr("event_label")
    is_buy = (event == BROKER_BUY_TYPE) | (
        (event == BROKER_SPIN_OFF_TYPE) & F.expr("total > 0")
    )
    return ExportLayout(
        side=F.when(event.isin(*BROKER_SELL_TYPES), "sell").when(is_buy, "buy"),
        keep="transaction_type IS NOT NULL",
        columns=_share_trade_columns(fee_local="fee", fee_eur="fee * rate"),
    )


def _bank_layout() -> ExportLayout:
    """Return the bank layout: labels are case-insensitive; fees are in EUR and often missing."""
    event = F.expr("event_label")
    return ExportLayout(
        side=F.when(event.rlike(r"(?i)^OSTO\z"), "buy").when(
            event.rlike(r"(?i)^MYYNTI\z"), "sell"
        ),
        keep="transaction_type IS NOT NULL",
        columns=_share_trade_columns(
            fee_local="try_divide(coalesce(fee, 0), rate)", fee_eur="coalesce(fee, 0)"
        ),
    )


def _fund_house_layout() -> ExportLayout:
    """Return the fund house layout: only units and a EUR total, whose sign gives the side."""
    return ExportLayout(
        side="CASE WHEN total < 0 THEN 'buy' WHEN total > 0 THEN 'sell' END",
        keep="true",
        columns={
            "ticker_raw": "symbol",
            "transaction_currency": F.lit(BASE_CURRENCY),
            "quantity": "quantity",
            "transaction_price": "try_divide(abs(total), quantity)",
            "transaction_exchange_rate": F.lit(1.0),
            "transaction_fee_local": "double(NULL)",
            "transaction_fee_eur": "double(NULL)",
            "transaction_amount_local": "total",
            "transaction_amount_eur": "total",
        },
    )


def _vault_layout() -> ExportLayout:
    """Return the vault layout: grams convert to troy ounces, and EUR to USD at ``gold_rate``.

    The vault's storage fee rows are excluded; :mod:`.storage_fees` books those fees.
    """
    ounces = grams_to_troy_ounces("quantity")
    price = F.try_divide(price_per_troy_ounce("price"), "gold_rate")
    fee = F.expr("try_divide(abs(fee), gold_rate)")
    amount = F.when(F.expr("transaction_type IS NULL"), ounces * price - fee).otherwise(
        settlement_amount(ounces, price, fee)
    )
    return ExportLayout(
        side=recode("event_label", {"purchase": "buy", "sell": "sell"}),
        keep=is_gold_movement(),
        columns={
            "ticker_raw": F.lit(GOLD_TICKER),
            "transaction_currency": F.lit(GOLD_CURRENCY),
            "quantity": ounces,
            "transaction_price": price,
            "transaction_exchange_rate": F.lit(1.0),
            "transaction_fee_local": fee,
            "transaction_fee_eur": "abs(fee)",
            "transaction_amount_local": amount,
            "transaction_amount_eur": "total",
        },
    )


def is_gold_movement() -> Column:
    """Return a predicate matching vault events other than storage fees."""
    return F.expr("event_label <> 'storage_fee'")


# In ascending precedence: when same-day fills are merged, labels come from the last source.
LAYOUTS: dict[str, Callable[[], ExportLayout]] = {
    BROKER: _broker_layout,
    BANK: _bank_layout,
    FUND_HOUSE: _fund_house_layout,
    VAULT: _vault_layout,
}


def with_gold_rate(df: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Add ``gold_rate``, the EUR value of gold's booking currency on the transaction date."""
    rates = daily_rates.filter(f"currency = '{GOLD_CURRENCY}'").selectExpr(
        "rate_date AS transaction_date", "market_exchange_rate AS gold_rate"
    )
    # Safe to broadcast: a single currency has one row per day, regardless of data volume.
    return df.join(F.broadcast(rates), "transaction_date", "left")


def normalize_fills(
    df: DataFrame, institutions: Sequence[str], daily_rates: DataFrame | None = None
) -> DataFrame:
    """Normalize the typed rows of ``institutions`` into fills, in one pass over all layouts.

    Each fill keeps its position in its export or workbook and gets its layout's ``source_rank``.
    ``daily_rates`` is required if ``institutions`` includes the vault.
    """
    layouts = {name: LAYOUTS[name]() for name in institutions}

    def case_by_institution(get_rule: Callable[[ExportLayout], ColumnLike]) -> Column:
        return case_when(
            "institution", {name: get_rule(layout) for name, layout in layouts.items()}
        )

    def normalize_column(name: str) -> Column:
        return case_by_institution(lambda layout: layout.columns[name]).alias(name)

    if VAULT in layouts:
        df = with_gold_rate(df, daily_rates)
    source_ranks = {name: rank for rank, name in enumerate(LAYOUTS)}
    passthrough_cols = ("investor_id", "transaction_date", "transaction_type")
    return (
        df.withColumn(
            "transaction_type", case_by_institution(lambda layout: layout.side)
        )
        .filter(case_by_institution(lambda layout: layout.keep))
        .select(
            recode("institution", source_ranks).alias("source_rank"),
            *(name for name in _SOURCE_ORDER if name in df.columns),
            F.expr("institution AS financial_institution"),
            *(
                name if name in passthrough_cols else normalize_column(name)
                for name in FILL_COLUMNS
            ),
        )
    )


def resolve_tickers(
    fills: DataFrame,
    lookups: DataFrame,
    suffixes: Mapping[str, str] = EXCHANGE_SUFFIXES,
) -> DataFrame:
    """Add ``ticker`` from the symbol map, falling back to the symbol plus any exchange suffix."""
    suffix = F.when(
        F.col("financial_institution").isin(BROKER, BANK),
        recode("transaction_currency", suffixes),
    )
    ticker = F.coalesce("mapped", F.concat("ticker_raw", suffix), "ticker_raw")
    symbol_map = get_mapping(lookups, SYMBOL_MAP, "ticker_raw", "mapped")
    return (
        lookup_join(fills, symbol_map, ["ticker_raw"])
        .withColumn("ticker", ticker)
        .drop("mapped")
    )


def unplaced_fills(fills: DataFrame) -> DataFrame:
    """Return fills that are missing a ticker or date, with the rejection ``reason``."""
    reason_sql = (
        "concat_ws(' and ', if(ticker_raw IS NULL, 'no ticker', NULL),"
        " if(transaction_date IS NULL, 'no date', NULL)) AS reason"
    )
    rejected_fills = fills.filter("ticker_raw IS NULL OR transaction_date IS NULL")
    return rejected_fills.selectExpr("*", reason_sql).drop("source_rank")


def get_valid_fills(fills: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return fills that have both a symbol and a date, with the resolved ``ticker``."""
    return resolve_tickers(fills, lookups).filter(
        "ticker_raw IS NOT NULL AND transaction_date IS NOT NULL"
    )


def consolidate_fills(fills: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build ledger rows from the valid fills; see :func:`aggregate_daily_fills`."""
    return aggregate_daily_fills(get_valid_fills(fills, lookups))


def aggregate_daily_fills(valid_fills: DataFrame) -> DataFrame:
    """Merge fills into one ledger row per investor, day and ticker, across sides and sources.

    Quantities, fees and amounts are summed. The price is weighted by signed quantity and is
    null if the day's quantity nets to zero. Runs as one aggregate with a map-side combine.
    """
    labels = F.struct(*TRADE_STRING_COLUMNS, "transaction_exchange_rate")
    source_order = F.struct(
        *(name for name in _SOURCE_ORDER if name in valid_fills.columns)
    )
    priced_quantity_sql = "sum(if(transaction_price IS NULL, NULL, quantity))"
    daily_trades = valid_fills.groupBy(*TRADE_DAY_KEY).agg(
        F.max_by(labels, source_order).alias("last_fill"),
        safe_divide(
            "sum(quantity * transaction_price)", priced_quantity_sql, _QUANTITY_EPSILON
        ).alias("transaction_price"),
        *(F.expr(f"sum({name}) AS {name}") for name in _SUMMED_COLUMNS),
    )
    return daily_trades.select("*", "last_fill.*").select(*TRADE_COLUMNS)


def upsert_trade_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert, matching ``updates`` to ``existing`` by investor, day and ticker.

    Each row gets an ``outcome`` of ``replaced`` or ``added``. A replacement inherits the highest
    id of the rows it replaces; an added row has no id yet. ``is_changed`` is false only if the
    row replaces exactly one row and is identical to it.
    """
    join_keys = list(TRADE_DAY_KEY)
    payload_sql = (
        f"struct({', '.join((*TRADE_STRING_COLUMNS, *TRADE_NUMERIC_COLUMNS))})"
    )
    existing_by_key = existing.groupBy(*join_keys).agg(
        F.expr("max(entry_id) AS entry_id"),
        F.expr(f"if(count(*) = 1, max({payload_sql}), NULL) AS only_row"),
    )
    return updates.join(existing_by_key, join_keys, "left").selectExpr(
        "entry_id",
        *TRADE_COLUMNS,
        "if(entry_id IS NULL, 'added', 'replaced') AS outcome",
        f"NOT only_row <=> {payload_sql} AS is_changed",
    )
