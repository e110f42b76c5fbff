"""Streaming jobs over broker export rows and trade ledger rows.

Trades can arrive months late and must still be counted, so neither stream has a watermark. The
ledger stream is stateless: it persists each fill to a table and re-aggregates a day when a new fill
arrives for it. The holdings stream keeps one state row per position, hence the RocksDB state store.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdbook.defaults import VALUATION_DATE
from holdbook.functions.dates import in_date_range
from holdbook.operators import positions, trades
from holdbook.operators.joins import KeySet, lookup_join
from holdbook.plans.book import Book
from holdbook.plans.summaries import read_years
from holdbook.schemas import (
    BROKER_EXPORTS,
    FILLS_SET_ASIDE,
    LIVE_FILLS,
    LIVE_HOLDINGS,
    LIVE_LEDGER,
    TRADE_DAY_KEY,
    TRADE_LEDGER,
)
from holdbook.session import materialize, run_concurrently
from holdbook.sources import exports
from holdbook.sources.store import TableStore
from holdbook.streaming.runner import (
    REPLAY_BATCHES,
    idempotent_batch_sink,
    replay,
    upsert_sink,
)


def _merge_fills(store: TableStore, valid_fills: DataFrame) -> None:
    """Re-aggregate the days that received new fills, then append those fills.

    This order makes retries idempotent: a retried batch either upserts the same days or finds its
    fills already stored and writes nothing. A redelivered fill has the same date as the original,
    so only the stored fills for the batch's own days need to be read.
    """
    day_keys = KeySet(valid_fills, TRADE_DAY_KEY)
    if day_keys.is_empty:
        return
    date_range = day_keys.rows.selectExpr(
        "min(transaction_date)", "max(transaction_date)"
    ).first()
    year_fills = read_years(store, LIVE_FILLS, day_keys.rows, "transaction_date")
    stored_fills = materialize(
        day_keys.inside(
            year_fills.filter(in_date_range("transaction_date", *date_range))
        )
    )
    new_fills = valid_fills.join(
        stored_fills, list(LIVE_FILLS.key), "left_anti"
    ).select(*LIVE_FILLS.columns)
    new_fills = materialize(new_fills)
    if not new_fills.isEmpty():
        changed_days = new_fills.select(*TRADE_DAY_KEY).distinct()
        prior_fills = lookup_join(
            stored_fills, changed_days, TRADE_DAY_KEY, "left_semi"
        )
        store.upsert(
            LIVE_LEDGER,
            trades.aggregate_daily_fills(new_fills.unionByName(prior_fills)),
        )
        store.append(LIVE_FILLS, new_fills)


def track_ledger(
    rows: DataFrame, store: TableStore, lookups: DataFrame
) -> list[DataStreamWriter]:
    """Merge broker, bank and fund export rows into ``live_ledger``, upserting changed days.

    Rows are deduplicated within each task before the shuffle, however many duplicates there are.
    """
    institutions = trades.SECURITY_INSTITUTIONS

    def upsert_rejected(rejected_fills: DataFrame) -> None:
        if not rejected_fills.isEmpty():
            store.upsert(FILLS_SET_ASIDE, rejected_fills)

    def merge_batch(batch_df: DataFrame) -> None:
        parsed_df = exports.parse_export_rows(batch_df, institutions)
        fills = materialize(trades.normalize_fills(parsed_df, institutions))
        run_concurrently(
            store.spark,
            lambda: _merge_fills(store, trades.get_valid_fills(fills, lookups)),
            lambda: upsert_rejected(trades.unplaced_fills(fills)),
        )

    return [idempotent_batch_sink(rows, store, LIVE_LEDGER, merge_batch)]


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Build a consolidated securities ledger, handling late, out-of-order and duplicate fills.

    The underlying fills are stored, deduplicated, in ``live_fills``. Fills without a ticker or date
    are quarantined in ``fills_set_aside``.
    """
    book = Book(spark, data_dir, warehouse_dir)
    job = partial(track_ledger, store=book.warehouse, lookups=book.lookups)
    replay(book, BROKER_EXPORTS, "unix_micros(landed_at)", LIVE_LEDGER, job, batches)
    return book.warehouse.read(LIVE_LEDGER)


def track_holdings(
    ledger: DataFrame, store: TableStore, splits: DataFrame, as_of: date
) -> list[DataStreamWriter]:
    """Maintain each position's share count on ``as_of`` in ``live_holdings``."""
    holdings = positions.compute_current_holdings(ledger, splits, as_of)
    return [upsert_sink(holdings, store, LIVE_HOLDINGS)]


def stream_holdings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Compute each investor's current split-adjusted holdings, including backdated trades.

    The aggregation assumes append-only input. If ledger rows have been replaced or splits have
    changed, rebuild in a new warehouse.
    """
    book = Book(spark, data_dir, warehouse_dir, as_of)
    splits = materialize(positions.collect_split_histories(book.actions, as_of))
    job = partial(track_holdings, store=book.warehouse, splits=splits, as_of=as_of)
    replay(book, TRADE_LEDGER, "entry_id", LIVE_HOLDINGS, job, batches)
    return book.warehouse.read(LIVE_HOLDINGS)
