"""Tests that streaming output is independent of batch boundaries and idempotent on redelivery."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdbook import schemas
from holdbook.catalog import JOBS
from holdbook.operators import joins
from holdbook.sources.landing import LandingZone
from holdbook.sources.store import TableStore
from holdbook.streaming import companies, ledger, market, runner
from holdbook.streaming.runner import run_available_now
from tests.comparison import SqlResults, assert_same_rows
from tests.tables import (
    FIRST_ARRIVAL,
    day,
    make_eod_file,
    write_landing_file,
    trade,
    values,
)
from tests.warehouses import commits, written

TARGET_TABLES = {
    "stream_bar_ingest": schemas.INGESTED_BARS,
    "stream_prices_append": schemas.ACCEPTED_BARS,
    "stream_live_bars": schemas.LIVE_BARS,
    "stream_live_valuation": schemas.LIVE_PRICES,
    "stream_ledger_upsert": schemas.LIVE_LEDGER,
    "stream_holdings": schemas.LIVE_HOLDINGS,
    "stream_statement_upsert": schemas.LIVE_STATEMENTS,
}


@pytest.fixture(scope="module")
def expected(awkward_dir) -> SqlResults:
    return SqlResults(awkward_dir)


def test_holdings_are_unchanged_when_splits_exceed_broadcast_limit(
    spark, awkward_dir, expected, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    holdings_df = ledger.stream_holdings(spark, awkward_dir, batches=1)
    assert_same_rows(holdings_df, expected["stream_holdings"])


def test_later_replay_processes_out_of_order_rows(spark, make_tables, warehouse):
    trades = [{**trade(1, quantity), "entry_id": quantity} for quantity in (5, 1, 9)]
    for landed_trades in (trades[:1], trades):
        holdings_df = ledger.stream_holdings(
            spark, make_tables(trade_ledger=landed_trades), warehouse
        )
    assert values(holdings_df, "quantity_cum", "trade_count") == [(15, 3)]


def test_price_append_does_not_backfill_gaps_in_earlier_files(spark, make_tables):
    files = [make_eod_file({1: 1, 2: 1, 4: 1}), make_eod_file({3: 2, 4: 2, 5: 2})]
    data_dir = make_tables(trade_ledger=[trade(2, 1)], feed_files=files)
    accepted_df = market.stream_prices_append(spark, data_dir, batches=1)
    assert values(accepted_df, "price_date", "file_id") == [
        (day(2), 1),
        (day(4), 1),
        (day(5), 2),
    ]


def test_late_future_dated_and_failed_quotes_are_quarantined(
    spark, make_tables, warehouse
):
    def make_poll(seconds_late: int) -> dict:
        quoted_at = FIRST_ARRIVAL - timedelta(seconds=seconds_late)
        quote = {"code": "A", "timestamp": quoted_at.timestamp(), "open": 1}
        return {
            "polled_ticker": "A",
            "received_at": FIRST_ARRIVAL,
            "payload": json.dumps(quote),
        }

    polls = [
        make_poll(0),
        make_poll(86_400),
        make_poll(86_401),
        make_poll(-1),
        {**make_poll(0), "payload": None},
    ]
    bars_df = market.stream_live_bars(spark, make_tables(live_quotes=polls), warehouse)
    assert values(bars_df, "quote_id") == [(1,), (2,)]
    quarantined_df = TableStore(spark, warehouse).read(schemas.QUOTES_SET_ASIDE)
    expected_reasons = [(3, "late"), (4, "stamped ahead"), (5, "poll failed")]
    assert values(quarantined_df, "quote_id", "reason") == expected_reasons


def make_quote_json(offset_seconds: int, close: float, code: str = "A") -> str:
    timestamp = FIRST_ARRIVAL.timestamp() + offset_seconds
    return json.dumps({"code": code, "timestamp": timestamp, "open": 1, "close": close})


def statement(cash: float) -> str:
    quarters = {"quarterly": {"q": {"date": "2024-03-31", "cash": cash}}}
    return json.dumps({"General": {}, "Financials": {"Cash_Flow": quarters}})


# Per file type: landing path template, A's original and updated content, and B's content.
BAR_FILES = (
    "feeds/eod/{}.csv",
    *(make_eod_file(c)["body"] for c in ({1: 1}, {1: 1, 2: 2}, {1: 3})),
)
QUOTE_FILES = (
    "quotes/{}.json",
    make_quote_json(0, 1),
    make_quote_json(1, 2),
    make_quote_json(0, 3, "B"),
)
DOCUMENT_FILES = ("fundamentals/{}.json", *map(statement, (1, 2, 3)))
REDELIVERY_CASES = {
    "stream_bar_ingest": (BAR_FILES, ["closing_price"], [(1,), (2,), (3,)]),
    "stream_prices_append": (BAR_FILES, ["closing_price"], [(1,), (2,), (3,)]),
    "stream_live_bars": (
        QUOTE_FILES,
        ["closing_price", "quote_count"],
        [(2, 2), (3, 1)],
    ),
    "stream_live_valuation": (QUOTE_FILES, ["live_value_eur"], [(2 + 30,)]),
    "stream_statement_upsert": (DOCUMENT_FILES, ["item_value"], [(2,), (3,)]),
}


@pytest.mark.parametrize("job", REDELIVERY_CASES)
def test_overwritten_and_backdated_files_are_processed_once(
    spark, make_tables, warehouse, job
):
    (path_template, original_a, updated_a, original_b), columns, expected_rows = (
        REDELIVERY_CASES[job]
    )
    data_dir = make_tables(trade_ledger=[trade(1, 1), trade(1, 10, ticker="B")])
    write_landing_file(Path(data_dir, path_template.format("A")), original_a, 100)
    JOBS[job](spark, data_dir, warehouse, batches=1)
    write_landing_file(Path(data_dir, path_template.format("A")), updated_a, 200)
    write_landing_file(Path(data_dir, path_template.format("B")), original_b, 50)
    assert (
        values(JOBS[job](spark, data_dir, warehouse, batches=2), *columns)
        == expected_rows
    )


def test_quote_received_on_time_is_processed_despite_late_landing(
    spark, make_tables, warehouse
):
    def make_poll(offset_seconds: int) -> dict:
        received_at = FIRST_ARRIVAL + timedelta(seconds=offset_seconds)
        return {
            "polled_ticker": "A",
            "received_at": received_at,
            "payload": make_quote_json(offset_seconds, 1),
        }

    polls = [make_poll(0), make_poll(3 * 86_400), make_poll(6 * 86_400), make_poll(60)]
    for landed_polls in (polls[:3], polls):
        bars_df = market.stream_live_bars(
            spark, make_tables(live_quotes=landed_polls), warehouse
        )
    assert values(bars_df, "quote_id", "quote_count") == [(2, 1), (3, 1), (4, 2)]
    assert not Path(warehouse, "_progress", "live_bars", "state").exists()
    last_commit = max(
        path for path in commits(warehouse) if path.parent.name == "live_bars"
    )
    assert written({last_commit}, schemas.LIVE_BARS, "quote_id") == [(4,)]


def test_landing_files_are_streamed_without_staging_copies(
    spark, make_tables, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 2)
    data_dir = make_tables(feed_files=[make_eod_file({1: 1})])
    for day_num in range(1, 6):
        write_landing_file(
            Path(data_dir, f"feeds/eod/A/{day_num} ä.csv"),
            make_eod_file({day_num: 2, 9: day_num})["body"],
            day_num * 10**6,
        )
    bars_df = market.stream_bar_ingest(spark, data_dir, warehouse)
    assert values(bars_df, "price_date", "closing_price") == [
        (day(day_num), 1 if day_num in (1, 9) else 2) for day_num in (1, 2, 3, 4, 5, 9)
    ]
    assert (
        len(list(Path(warehouse, "_progress/ingested_bars/commits").glob("[0-9]*")))
        == 1 + 3
    )
    parquet_files = Path(warehouse).rglob("*.parquet")
    assert not any("body" in pq.read_schema(file).names for file in parquet_files)


def test_file_landing_mid_stream_is_processed_once(spark, make_tables, warehouse):
    data_dir = make_tables()
    original_watch = LandingZone.watch
    write_landing_file(Path(data_dir, "quotes/A/1.json"), make_quote_json(0, 1), 10)

    def watch_then_write_file(*args):
        stream = original_watch(*args)
        write_landing_file(Path(data_dir, "quotes/A/2.json"), make_quote_json(0, 2), 5)
        return stream

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LandingZone, "watch", watch_then_write_file)
        bars_df = market.stream_live_bars(spark, data_dir, warehouse)
    assert values(bars_df, "closing_price", "quote_count") == [(2, 2)]
    write_landing_file(Path(data_dir, "quotes/A/2.json"), make_quote_json(0, 3), 6)
    bars_df = market.stream_live_bars(spark, data_dir, warehouse)
    assert values(bars_df, "closing_price", "quote_count") == [(3, 3)]


def test_redelivered_invalid_fill_is_quarantined_once(spark, make_tables, warehouse):
    fill = {"export_id": 1, "row_seq": 1, "investor_id": 1, "institution": "fund_house"}
    data_dir = make_tables(broker_exports=[{**fill, "symbol": "f"}] * 3)
    assert (
        values(ledger.stream_ledger_upsert(spark, data_dir, warehouse, batches=2)) == []
    )
    quarantined_df = TableStore(spark, warehouse).read(schemas.FILLS_SET_ASIDE)
    assert values(quarantined_df, "ticker_raw", "reason") == [("f", "no date")]


def make_fund_order(
    export_id: int, order_date: str, units: int, symbol: str = "f"
) -> dict:
    cells = {
        "date_text": order_date,
        "symbol": symbol,
        "quantity_text": str(units),
        "total_text": "-1",
    }
    row_key = {"export_id": export_id, "row_seq": 1}
    return {**row_key, "investor_id": 1, "institution": "fund_house", **cells}


@pytest.fixture
def deliver_orders(spark, warehouse, tmp_path):
    """Return a function that writes export rows to a new file and runs the ledger stream."""
    input_dir = tmp_path / "exports"
    store = TableStore(spark, warehouse)
    input_dir.mkdir()
    exports_df = spark.readStream.schema(schemas.BROKER_EXPORTS.ddl).json(
        str(input_dir)
    )

    def deliver(*orders: dict) -> TableStore:
        if orders:
            file = input_dir / f"{len(list(input_dir.iterdir()))}.json"
            file.write_text("\n".join(map(json.dumps, orders)))
        run_available_now(
            spark,
            ledger.track_ledger(exports_df, store, store.read(schemas.TICKER_LOOKUPS)),
        )
        return store

    return deliver


def test_only_days_with_new_fills_are_rewritten(warehouse, deliver_orders):
    initial_orders = [
        make_fund_order(1, "2023-05-02", 1),
        make_fund_order(2, "2024-05-02", 10),
    ]
    deliver_orders(*initial_orders, make_fund_order(3, "2023-05-02", 100, "g"))
    commits_before = commits(warehouse)
    deliver_orders(*initial_orders * 50)
    assert commits(warehouse) == commits_before

    store = deliver_orders(*initial_orders, *[make_fund_order(4, "2023-05-02", 2)] * 50)
    assert written(
        commits(warehouse) - commits_before, schemas.LIVE_LEDGER, "quantity"
    ) == [(3,)]
    assert values(store.read(schemas.LIVE_LEDGER), "quantity") == [(3,), (10,), (100,)]
    assert values(store.read(schemas.LIVE_FILLS), "export_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert not Path(warehouse, "_progress", "live_ledger", "state").exists()


@pytest.mark.parametrize(
    "last", [schemas.LIVE_LEDGER, schemas.LIVE_FILLS], ids=lambda t: t.name
)
def test_late_fill_is_applied_once_after_failure_following_either_commit(
    deliver_orders, last
):
    deliver_orders(make_fund_order(1, "2023-05-02", 1))
    original_commit = TableStore._commit

    def commit_then_fail(store, table, rows, kind, **kwargs):
        path = original_commit(store, table, rows, kind, **kwargs)
        if table is last:
            raise InterruptedError
        return path

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "_commit", commit_then_fail)
        deliver_orders(make_fund_order(2, "2023-05-02", 2))
    store = deliver_orders()
    assert values(store.read(schemas.LIVE_LEDGER), "quantity") == [(3,)]
    assert values(store.read(schemas.LIVE_FILLS), "quantity") == [(1,), (2,)]


def test_running_stream_processes_polls_as_they_arrive(spark, warehouse, tmp_path):
    input_dir = tmp_path / "polls"
    store = TableStore(spark, warehouse)
    input_dir.mkdir()
    polls_df = spark.readStream.schema(schemas.LIVE_QUOTES.ddl).json(str(input_dir))
    bars_writer, _ = market.track_live_bars(polls_df, store)
    query = bars_writer.trigger(processingTime="100 milliseconds").start()
    try:
        for poll_num in (1, 2):
            quote = {
                "code": "A",
                "timestamp": FIRST_ARRIVAL.timestamp(),
                "open": poll_num,
            }
            poll = {"quote_id": poll_num, "received_at": FIRST_ARRIVAL.isoformat()}
            # Files must appear atomically, so write outside the input directory first.
            staged_file = tmp_path / f"{poll_num}.json"
            staged_file.write_text(json.dumps({**poll, "payload": json.dumps(quote)}))
            (input_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
            current_bars = values(
                store.read(schemas.LIVE_BARS), "opening_price", "quote_count"
            )
            assert current_bars == [(poll_num, poll_num)]
    finally:
        query.stop()
