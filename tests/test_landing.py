"""Tests for ingesting raw files from the landing zone."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from holdbook import schemas
from holdbook.plans import companies, ledger, market
from holdbook.sources.landing import RAW_FILE_ID_OFFSET, NO_INVESTOR_REASON, LandingZone
from holdbook.sources.store import TableStore
from tests.comparison import assert_same_rows
from tests.tables import day, make_eod_file, write_landing_file, trade, values


@pytest.fixture(scope="module")
def loose_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample feeds, quotes, documents and workbooks to a directory as raw files."""
    root = tmp_path_factory.mktemp("loose files")
    layouts = {
        "feed_files": ("feeds/{feed}/{ticker}/{file_id}/{file_name}", "body"),
        "live_quotes": ("quotes/{polled_ticker}/{quote_id}.json", "payload"),
        "fundamentals_docs": ("fundamentals/{ticker}/{document_id}.json", "body"),
        "workbook_files": (
            "workbooks/{institution}/{investor_id}/{workbook_id}.xls",
            "file_bytes",
        ),
    }
    for table, (path_template, content_col) in layouts.items():
        for i, row in enumerate(
            pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        ):
            if row[content_col]:
                write_landing_file(
                    root / path_template.format(**row), row[content_col], i
                )
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        market.feed_bars_read,
        market.fund_navs_read,
        market.exchange_file_versions,
        market.live_quotes_read,
        companies.earnings_history,
        ledger.workbook_trades_import,
    ],
)
def test_raw_files_and_parquet_tables_give_same_results(
    spark, sample_dir, loose_dir, job
):
    id_cols = ("file_id", "quote_id", "document_id", "workbook_id")
    expected = job(spark, sample_dir).drop(*id_cols).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(job(spark, loose_dir).drop(*id_cols), expected, tolerance=0)


def test_raw_files_get_higher_ids_than_table_rows(spark, make_tables):
    data_dir = make_tables(feed_files=[{**make_eod_file({1: 1}), "file_id": 40}])
    write_landing_file(
        Path(data_dir) / "feeds/eod/KORI X.HE.csv",
        "\ufeff" + make_eod_file({2: 2})["body"],
    )
    bars = values(
        market.feed_bars_read(spark, data_dir), "file_id", "ticker", "price_date"
    )
    assert bars == [(40, "A", day(1)), (RAW_FILE_ID_OFFSET + 1, "KORI X.HE", day(2))]


def test_vault_and_fx_columns_are_mapped_by_header(spark, tmp_path):
    write_landing_file(
        tmp_path / "vault/7/export.csv",
        'Type,Note,Date,"Gold change total (grams)",Fee euro,Currency change total (€),Market price'
        '\r\npurchase,"a ""big"", one",2024-01-02 10:00:00,31.1034768,NA,"-1866.2",60\r\n',
    )
    write_landing_file(
        tmp_path / "fx/pull.csv",
        "date,symbol,value\n2024-01-01,ECB/EURUSD,2\nbad line\n",
    )
    fill = ledger.bullion_trades(spark, str(tmp_path)).first()
    assert (fill.investor_id, fill.row_seq, fill.transaction_date) == (7, 1, day(2))
    assert (fill.quantity, fill.transaction_amount_eur) == (1, -1866.2)
    assert fill.transaction_fee_eur is None
    assert fill.transaction_price == approx(60 * 31.1034768 * 2)


def test_file_ids_are_stable_and_increase_for_new_or_modified_files(
    spark, tmp_path, warehouse
):
    def read_feed_files() -> list:
        landing = LandingZone(spark, str(tmp_path / "in"), TableStore(spark, warehouse))
        return values(landing.read(schemas.FEED_FILES), "file_id", "body")

    write_landing_file(tmp_path / "in/feeds/eod/A.csv", "a", 10)
    write_landing_file(tmp_path / "in/feeds/eod/B+ ä%.csv", "b", 20)
    (id_a, _), (id_b, _) = before = read_feed_files()
    assert read_feed_files() == before
    write_landing_file(tmp_path / "in/feeds/eod/A.csv", "a again", 10)
    write_landing_file(tmp_path / "in/feeds/eod/C.csv", "back-dated", 0)
    assert id_a < id_b and read_feed_files() == [
        (id_b, "b"),
        (id_b + 1, "back-dated"),
        (id_b + 2, "a again"),
    ]


def test_empty_and_misplaced_files_are_reported(spark, tmp_path, warehouse):
    root = tmp_path / "in"
    store = TableStore(spark, warehouse)
    for relative_path in (
        "workbooks/bank/stray.xlsx",
        "vault/stray.csv",
        "vault/7/fine.csv",
    ):
        write_landing_file(root / relative_path, "text")
    write_landing_file(root / "feeds/splits/A B.csv", "")
    problems_df = market.feed_file_problems(spark, str(root))
    assert values(problems_df, "feed", "ticker", "reason") == [
        ("splits", "A B", "empty file")
    ]
    ledger.ledger_upsert(spark, str(root), warehouse, with_workbooks=True)
    assert values(store.published("workbook_problems"), "reason") == [
        (NO_INVESTOR_REASON,)
    ]
    assert values(store.published("misplaced_vault_files")) == [
        ("stray.csv", NO_INVESTOR_REASON)
    ]


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        market.ticker_universe(spark, str(tmp_path / "nowhere"))
