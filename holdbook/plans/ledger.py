"""Plans that load trade exports into the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook.defaults import (
    BANK,
    BROKER,
    FUND_HOUSE,
    GOLD_STORAGE_RATE,
    RUN_DATE,
    VAULT,
)
from holdbook.functions.columns import recode
from holdbook.operators import audits, storage_fees, trades
from holdbook.operators.joins import KeySet
from holdbook.operators.lookups import (
    resolve_rename_chains,
    flag_effective_entries,
    replace_lists,
)
from holdbook.operators.market import forward_fill_rates
from holdbook.operators.rows import union_by_name
from holdbook.plans.book import Book
from holdbook.plans.merging import append_numbered, with_new_ids
from holdbook.plans.summaries import read_years
from holdbook.schemas import (
    BROKER_EXPORTS,
    LOADED_LOOKUPS,
    LOOKUP_WORKBOOKS,
    TRADE_DAY_KEY,
    TRADE_LEDGER,
    WORKBOOK_FILES,
)
from holdbook.session import materialize, run_concurrently
from holdbook.sources import exports, workbooks
from holdbook.sources.landing import RAW_FILE_ID_OFFSET
from holdbook.sources.store import get_max_id

# Columns that identify a ledger row in an insert-only merge.
LEDGER_MERGE_KEY = (*TRADE_DAY_KEY, "financial_institution", "transaction_type")

# An imported entry's id is its list's base id plus its row number in the sheet.
_FIRST_LIST_IDS = {
    name: RAW_FILE_ID_OFFSET + number * 10**9
    for number, name in enumerate(workbooks.LIST_HEADERS, 1)
}


def export_rows_validate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse all trade exports into typed columns and count the malformed cells in each row.

    Rows with malformed cells are also written unchanged to the ``export_rows_to_review``
    table, so that a corrected export can be requested.
    """
    book = Book(spark, data_dir, warehouse_dir)
    malformed = exports.get_malformed_rows(book.landing.read_spread(BROKER_EXPORTS))
    book.warehouse.publish("export_rows_to_review", malformed)
    return exports.parse_export_rows(book.landing.read(BROKER_EXPORTS))


def _read_typed_rows(book: Book, *institutions: str) -> DataFrame:
    return exports.parse_export_rows(book.landing.read(BROKER_EXPORTS), institutions)


def _load_institution_fills(
    book: Book, institution: str, rates: DataFrame | None = None
) -> DataFrame:
    fills = trades.normalize_fills(
        _read_typed_rows(book, institution), [institution], rates
    )
    return fills.select("export_id", "row_seq", *trades.FILL_COLUMNS)


def broker_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize broker exports to signed buys and sells, settled with a local-currency fee."""
    return _load_institution_fills(Book(spark, data_dir), BROKER)


def bank_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize bank exports to signed buys and sells, settled with a fee in EUR."""
    return _load_institution_fills(Book(spark, data_dir), BANK)


def fund_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize fund orders, deriving the unit price and inferring the side from the cash sign."""
    return _load_institution_fills(Book(spark, data_dir), FUND_HOUSE)


def bullion_trades(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Convert gold trades from grams and EUR to troy ounces and USD, to match gold quotes."""
    book = Book(spark, data_dir, as_of=as_of)
    return _load_institution_fills(book, VAULT, forward_fill_rates(book.rates, as_of))


def storage_fee_accrual(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    annual_rate: float = GOLD_STORAGE_RATE,
) -> DataFrame:
    """Compute each investor's daily gold balance and storage fee, in grams."""
    return storage_fees.accrue_fees(
        _read_typed_rows(Book(spark, data_dir), VAULT), as_of, annual_rate
    )


def _build_fee_postings(
    book: Book, rates: DataFrame, annual_rate: float = GOLD_STORAGE_RATE
) -> DataFrame:
    accruals = storage_fees.accrue_fees(
        _read_typed_rows(book, VAULT), book.as_of, annual_rate
    )
    return storage_fees.post_fees(accruals, book.benchmark_bars, rates, book.as_of)


def storage_fee_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    annual_rate: float = GOLD_STORAGE_RATE,
) -> DataFrame:
    """Return each month's storage fee as a non-cash gold sale on the first of the next month."""
    book = Book(spark, data_dir, as_of=as_of)
    postings = _build_fee_postings(
        book, forward_fill_rates(book.rates, as_of), annual_rate
    )
    return postings.select(*trades.FILL_COLUMNS, "posted_grams")


def storage_fee_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    annual_rate: float = GOLD_STORAGE_RATE,
) -> DataFrame:
    """Reconcile each month's booked storage fee against the fee reported by the vault.

    The ledger books computed fees instead of the reported ones. A discrepancy means that the
    ledger's gold balance is drifting from the vault's, for example after a fee rate change.
    """
    vault_rows = _read_typed_rows(Book(spark, data_dir), VAULT)
    accruals = storage_fees.accrue_fees(vault_rows, as_of, annual_rate)
    return storage_fees.reconcile_fees(vault_rows, accruals, as_of)


def _load_all_fills(book: Book) -> DataFrame:
    rates = forward_fill_rates(book.rates, book.as_of)
    export_fills = trades.normalize_fills(
        _read_typed_rows(book, *trades.LAYOUTS), trades.LAYOUTS, rates
    )
    return union_by_name(
        [export_fills, _build_fee_postings(book, rates).drop("posted_grams")]
    )


def trades_consolidate(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Aggregate all exported trades and storage fees to one row per investor, day and ticker."""
    book = Book(spark, data_dir, as_of=as_of)
    return trades.consolidate_fills(_load_all_fills(book), book.lookups)


def build_incoming_ledger_rows(book: Book, with_workbooks: bool = False) -> DataFrame:
    """Consolidate the exports into ledger rows and materialize the result.

    Fills without a ticker or date, and vault files without an investor, go to reject tables.
    """
    if book.landing.has_loose_files(BROKER_EXPORTS):
        book.warehouse.publish(
            "misplaced_vault_files", book.landing.misplaced_vault_files()
        )
    workbook_fills = [_import_workbooks(book)] if with_workbooks else []
    fills = materialize(union_by_name([_load_all_fills(book), *workbook_fills]))
    incoming, _ = run_concurrently(
        book.spark,
        lambda: materialize(trades.consolidate_fills(fills, book.lookups)),
        lambda: book.warehouse.publish("unplaced_fills", trades.unplaced_fills(fills)),
    )
    return incoming


def ledger_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
    with_workbooks: bool = False,
) -> DataFrame:
    """Append new exported trades to the ledger and return it with an ``is_new`` flag.

    The merge is insert-only, so corrections to a stored day are ignored, and a day whose last
    institution or side has changed is booked twice; :func:`ledger_upsert` avoids both.
    Fills without a ticker or date go to the ``unplaced_fills`` table. ``with_workbooks`` also
    loads trades from uploaded workbooks.
    """
    book = Book(spark, data_dir, warehouse_dir, as_of)
    incoming = build_incoming_ledger_rows(book, with_workbooks)
    return append_numbered(book.warehouse, TRADE_LEDGER, incoming, LEDGER_MERGE_KEY)


def upsert_ledger(
    book: Book, incoming: DataFrame, max_id: int | None = None
) -> DataFrame:
    """Upsert ``incoming`` into the ledger by trade day and return the full ledger.

    Only the years in ``incoming`` are compared and only changed rows are written, except that the
    initial write also copies all seed data. Pass ``max_id``, if known, to avoid a scan.
    """
    store = book.warehouse
    incoming_keys = KeySet(incoming, TRADE_DAY_KEY)
    is_first_write = not store.has_written(TRADE_LEDGER)
    existing = (
        book.ledger
        if is_first_write
        else read_years(store, TRADE_LEDGER, incoming, "transaction_date")
    )
    max_id = get_max_id(book.ledger, TRADE_LEDGER) if max_id is None else max_id
    merged = with_new_ids(
        trades.upsert_trade_days(incoming_keys.inside(existing), incoming),
        TRADE_LEDGER,
        max_id,
    )
    unaffected = incoming_keys.outside(book.ledger).withColumn("outcome", F.lit("kept"))
    full_ledger = unaffected.unionByName(merged.drop("is_changed"))
    if is_first_write:
        return store.replace(TRADE_LEDGER, full_ledger)
    if not merged.filter("is_changed").isEmpty():
        store.upsert(TRADE_LEDGER, merged.filter("is_changed"))
    return full_ledger


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
    with_workbooks: bool = False,
) -> DataFrame:
    """Upsert exported trades into the ledger so that a re-exported day replaces the stored one.

    Returns the written ledger with each row's ``outcome``: ``kept``, ``replaced`` or ``added``.
    ``with_workbooks`` also loads trades from uploaded workbooks.
    """
    book = Book(spark, data_dir, warehouse_dir, as_of)
    return upsert_ledger(book, build_incoming_ledger_rows(book, with_workbooks)).drop(
        "entry_id"
    )


def repeated_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades in the ledger, which inflate holdings and cash flows."""
    return audits.find_duplicate_trades(Book(spark, data_dir).ledger)


def _publish_workbook_cells(book: Book) -> DataFrame:
    files = book.landing.read_spread(WORKBOOK_FILES)
    return book.warehouse.publish("workbook_cells", workbooks.unpack_workbooks(files))


def _import_workbooks(book: Book) -> DataFrame:
    cells = _publish_workbook_cells(book)
    rows = workbooks.typed_sheet_rows(cells)
    fills = trades.normalize_fills(rows, trades.SECURITY_INSTITUTIONS)
    imported, _ = run_concurrently(
        book.spark,
        lambda: book.warehouse.publish("workbook_trades", fills),
        lambda: book.warehouse.publish(
            "workbook_problems", workbooks.import_problems(cells)
        ),
    )
    return imported


def workbook_cells_read(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the non-empty cells of each uploaded workbook's first sheet, with positions and headers.

    Files that cannot be read are listed in the ``unreadable_workbooks`` table.
    """
    book = Book(spark, data_dir, warehouse_dir)
    cells = _publish_workbook_cells(book)
    book.warehouse.publish(
        "unreadable_workbooks", workbooks.unreadable_workbooks(cells)
    )
    return workbooks.data_cells(cells)


def workbook_trades_import(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import broker, bank and fund workbooks into the ``workbook_trades`` table.

    Workbooks that are unreadable or lack a required header are listed in ``workbook_problems``.
    """
    return _import_workbooks(Book(spark, data_dir, warehouse_dir)).drop("source_rank")


def import_lists(book: Book, files: DataFrame) -> DataFrame:
    """Overwrite lookup lists from the valid workbooks in ``files``; return all imported entries.

    Row 0 of each list is stored as a keyless marker, so that an empty list still takes precedence.
    """
    rows = materialize(workbooks.list_sheet_rows(files))
    errors = rows.filter("reason IS NOT NULL").select("list_name", "reason")
    errors = book.warehouse.publish("lookup_workbook_problems", errors)
    base_id = recode("list_name", _FIRST_LIST_IDS)
    imported = (
        rows.filter("row_seq = 0 OR lookup_key IS NOT NULL")
        .join(errors, "list_name", "left_anti")
        .withColumn("lookup_id", base_id + F.col("row_seq"))
        .select(*LOADED_LOOKUPS.columns)
    )
    written = book.warehouse.replace(
        LOADED_LOOKUPS, replace_lists(book.lookups, imported)
    )
    return flag_effective_entries(written.filter(F.col("lookup_id") > base_id)).select(
        "list_name",
        (F.col("lookup_id") - base_id).cast("int").alias("row_seq"),
        "lookup_key",
        "lookup_value",
        "is_effective",
    )


def lookup_workbooks_import(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load the manually maintained symbol map and commodity list from their workbooks.

    The workbooks are read from ``lookups`` under ``landing_dir``, which defaults to ``data_dir``.
    They override those lists for all later jobs on the warehouse; other lists are unchanged.
    A workbook that is unreadable or lacks a header leaves its list unchanged and is reported in
    ``lookup_workbook_problems``. Returns the imported entries, with ``is_effective`` marking the
    entry that applies for each key.
    """
    files = Book(spark, landing_dir or data_dir, warehouse_dir).landing.read(
        LOOKUP_WORKBOOKS
    )
    return import_lists(Book(spark, data_dir, warehouse_dir), files)


def symbol_map_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of symbol renames to the current ticker and flag cycles.

    Trade loading applies only one hop of the symbol map, so this shows which entries to fix.
    """
    return resolve_rename_chains(Book(spark, data_dir).lookups)
