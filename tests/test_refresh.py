"""Tests for the refresh jobs: load order, auxiliary tables, idempotency and restarts."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest

from holdbook import schemas
from holdbook.plans import companies, ledger, market, positions
from holdbook.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.comparison import SqlResults, assert_same_rows
from tests.tables import (
    EOD_HEADER,
    bar,
    day,
    make_eod_file,
    make_feed_file,
    make_fund_order,
    trade,
    make_usd_rate,
    values,
)
from tests.warehouses import commits, run_merges_in_sql

FUNDAMENTALS_TABLES = (
    schemas.COMPANIES,
    schemas.COMPANY_FIGURES,
    schemas.EARNINGS,
    *schemas.STATEMENTS.values(),
)


def snapshot(spark, warehouse: str, tables) -> list[pa.Table]:
    store = TableStore(spark, warehouse)
    return [store.read(table).toArrow() for table in tables]


def assert_same_tables(actual: list[pa.Table], expected: list[pa.Table]) -> None:
    for pair in zip(actual, expected, strict=True):
        assert_same_rows(*pair)


@pytest.mark.parametrize(
    "job",
    [
        ledger.ledger_refresh,
        market.corporate_actions_refresh,
        market.benchmark_bars_refresh,
        market.exchange_export_refresh,
    ],
)
def test_insert_only_merge_is_idempotent(spark, sample_dir, warehouse, job):
    first_df = job(spark, sample_dir, warehouse)
    second_df = job(spark, sample_dir, warehouse)
    assert first_df.filter("is_new").count() > 0
    assert second_df.filter("is_new").count() == 0
    assert_same_rows(second_df.drop("is_new"), first_df.drop("is_new"))


def test_fx_refresh_backfills_without_overwriting_stored_rates(
    spark, make_tables, warehouse
):
    market.fx_rates_refresh(
        spark, make_tables(fx_series=[make_usd_rate(2, 2)]), warehouse
    )
    sek_rate = {**make_usd_rate(1, 10), "symbol": "ECB/EURSEK"}
    batch_dir = make_tables(
        fx_series=[sek_rate, *(make_usd_rate(day_num, 4) for day_num in range(4))]
    )
    rates_df = market.fx_rates_refresh(
        spark,
        batch_dir,
        warehouse,
        start=day(1),
        as_of=day(2),
        symbols=["ECB/EURUSD", "ECB/EURSEK"],
    )
    assert values(rates_df) == [
        ("SEK", day(1), 0.1),
        ("USD", day(1), 0.25),
        ("USD", day(2), 0.5),
    ]


def test_price_refresh_restates_finalizes_and_appends_bars(spark, make_tables):
    data_dir = make_tables(
        trade_ledger=[trade(1, 1), trade(3, 1, ticker="NEW")],
        price_bars=[
            bar(1, 10),
            bar(3, 10),
            bar(4, 10, provisional=True),
            bar(1, 7, "GONE"),
        ],
        feed_files=[
            make_eod_file(dict.fromkeys(range(1, 6), 20)),
            make_eod_file({2: 5, 3: 5}, "NEW"),
        ],
    )
    columns = (*schemas.BAR_KEY, "closing_price", "closing_adjusted_price", "outcome")
    assert values(market.security_prices_refresh(spark, data_dir), *columns) == [
        ("A", day(1), 10, 20, "kept"),
        ("A", day(3), 10, 20, "kept"),
        ("A", day(4), 20, 20, "replaced"),
        ("A", day(5), 20, 20, "added"),
        ("GONE", day(1), 7, 7, "kept"),
        ("NEW", day(3), 5, 5, "added"),
    ]


def test_unparseable_feed_files_are_reported(spark, make_tables):
    # The error pages are synthetic.
    files = [
        make_eod_file({1: 1}),
        make_feed_file("eod", "A", None),
        make_feed_file("div", "A", "<html>Too many requests</html>"),
        make_feed_file("nav", "f", "1.1.2024;1", "f_exc.csv"),
        make_feed_file("nav", "f", "<html>Gone</html>", "f_exc.csv"),
        make_feed_file("exchange", "X", "sep=;\n\n2024-01-01;1", "download.tmp"),
        make_feed_file("news", "A", "text"),
        make_feed_file(
            "splits", "A", 'Date,"Stock Splits"\n2024-01-02,2:1\n2024-01-03,1/0\nend\n'
        ),
        make_feed_file("splits", "A", 'Date,"Stock Splits"\r\n\r\nend\r\n'),
        make_feed_file(
            "splits", "A", 'Date,"Stock Splits"\n2024-01-02,2/1\n2024-01-03,0/1\nend'
        ),
        make_feed_file("div", "A", "Date,Dividends\n2024-01-02,0."),
        make_feed_file("eod", "A", f"{EOD_HEADER}\n2024-01-02,1,1"),
        make_feed_file("eod", "A", f"{EOD_HEADER}\n2.1.2024,1,1,1,1,1,1\nend"),
        make_feed_file("nav", "f", "2024-01-02;1", "f_exc.csv"),
        make_feed_file(
            "exchange", "X", "sep=;\n\n2024-13-01;1", "_SSE1_2024-01-02.csv"
        ),
        make_feed_file("nav", "f", "", "f_exc.csv"),
    ]
    problems_df = market.feed_file_problems(spark, make_tables(feed_files=files))
    assert values(problems_df, "file_id", "reason") == [
        (2, "fetch failed"),
        (3, "unexpected header"),
        (5, "no dated line"),
        (6, "unexpected file name"),
        (7, "unknown feed"),
        (8, "no usable line"),
        (11, "cut off"),
        (12, "cut off"),
        (13, "no dated line"),
        (14, "no dated line"),
        (15, "no dated line"),
        (16, "empty file"),
    ]


def test_rows_with_unparseable_cells_are_published_for_review(
    spark, awkward_dir, warehouse
):
    parsed_df = ledger.export_rows_validate(spark, awkward_dir, warehouse)
    review_df = TableStore(spark, warehouse).published("export_rows_to_review")
    columns = ("export_id", "row_seq", "bad_cells")
    assert values(review_df, *columns) == values(
        parsed_df.filter("bad_cells > 0"), *columns
    )
    raw_df = TableStore(spark, awkward_dir).read(schemas.BROKER_EXPORTS)
    assert set(values(review_df.drop("bad_cells"))) <= set(values(raw_df))


def test_incremental_fundamentals_load_matches_full_load(spark, make_tables, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    documents = [
        {**row, "document_id": i} for i, row in enumerate(tables["fundamentals_docs"])
    ]
    full_dir = str(tmp_path / "at_once")
    incremental_dir = str(tmp_path / "in_turn")
    runs = [
        (full_dir, documents),
        (incremental_dir, documents[:9]),
        (incremental_dir, documents[9:]),
    ]
    for warehouse, batch in runs:
        data_dir = make_tables(**{**tables, "fundamentals_docs": batch})
        companies.fundamentals_refresh(spark, data_dir, warehouse)
    assert_same_tables(
        *(
            snapshot(spark, path, FUNDAMENTALS_TABLES)
            for path in (incremental_dir, full_dir)
        )
    )


def make_quarterly_document(period: str, **items) -> dict:
    statements = {"Cash_Flow": {"quarterly": {period: {"date": period, **items}}}}
    return {
        "ticker": "A",
        "body": json.dumps({"General": {}, "Financials": statements}),
    }


@pytest.mark.parametrize(("extend", "periods"), [(True, 2), (False, 1)])
def test_histories_merge_by_period_or_by_ticker(
    spark, make_tables, warehouse, extend, periods
):
    for period in ("2024-03-31", "2024-06-30"):
        data_dir = make_tables(
            trade_ledger=[trade(1, 1)],
            fundamentals_docs=[make_quarterly_document(period, cash=1)],
        )
        stored_df = companies.fundamentals_refresh(
            spark, data_dir, warehouse, extend_histories=extend
        )
    assert values(stored_df, "cash_flow_periods") == [(periods,)]


def test_schema_evolution_adds_column_per_line_item_regardless_of_load_order(
    spark, make_tables, tmp_path
):
    unchanged_names = [
        "net income",
        "myynti_ä€",
        "a.b`c'",
        "is_new",
        "items",
        *(f"n{n}" for n in range(600)),
    ]
    column_by_item = {name: name for name in unchanged_names} | {
        "cash": "cash~1",
        "cash~1": "cash~1~0",
        "": "~1",
    }
    column_by_item |= {"ticker": "ticker~1", "commit": "commit~1"}
    documents = [
        make_quarterly_document(
            "2024-03-31",
            **{name: i for i, name in enumerate(column_by_item)},
            junk="n/a",
        ),
        {**make_quarterly_document("2024-06-30", Cash=-1), "document_id": 2},
        {**make_quarterly_document("2024-09-30", Assets=-2), "document_id": 3},
    ]
    full_dir = str(tmp_path / "at_once")
    incremental_dir = str(tmp_path / "in_turn")
    runs = [
        (full_dir, documents),
        *((incremental_dir, [doc]) for doc in documents),
        (incremental_dir, documents),
    ]
    for warehouse, batch in runs:
        companies.statement_history(
            spark, make_tables(fundamentals_docs=batch), warehouse
        )

    table = schemas.STATEMENTS["Cash_Flow"]
    full_df, incremental_df = (
        TableStore(spark, path).read(table) for path in (full_dir, incremental_dir)
    )
    first, second, third = (
        row.asDict() for row in full_df.orderBy("period_date").collect()
    )
    assert set(full_df.columns) == {
        *table.columns,
        *column_by_item.values(),
        "Cash",
        "Assets",
    }
    assert [first[column] for column in column_by_item.values()] == list(
        range(len(column_by_item))
    )
    assert (second["Cash"], third["Assets"]) == (-1, -2)
    assert first["Cash"] is None and second["cash~1"] is None
    assert_same_rows(incremental_df, full_df)


def read_latest_commit(spark, warehouse: str, table: schemas.Table):
    commit_dirs = (Path(warehouse) / table.name).glob("commit=*")
    return spark.read.parquet(
        str(max(commit_dirs, key=lambda path: int(path.name.split("=")[1])))
    )


def test_ledger_upsert_writes_only_changed_rows_and_continues_id_sequence(
    spark, make_tables, warehouse
):
    seed_dir = make_tables(trade_ledger=[trade(day_num, 1) for day_num in range(50)])
    ledger.ledger_upsert(spark, seed_dir, warehouse)
    batch_dir = make_tables(
        broker_exports=[make_fund_order(3, 7), make_fund_order(60, 8)]
    )
    merged_df = ledger.ledger_upsert(spark, batch_dir, warehouse)
    outcome_counts_df = merged_df.groupBy("outcome").count()
    assert values(outcome_counts_df) == [("added", 1), ("kept", 49), ("replaced", 1)]
    written_rows = values(
        read_latest_commit(spark, warehouse, schemas.TRADE_LEDGER),
        "quantity",
        "entry_id",
    )
    assert written_rows in ([(7, 4), (8, 51)], [(7, 4), (8, 52)])
    stored_df = TableStore(spark, warehouse).read(schemas.TRADE_LEDGER)
    assert_same_rows(stored_df.drop("entry_id"), merged_df.drop("outcome"))
    commits_before = commits(warehouse)
    ledger.ledger_upsert(spark, batch_dir, warehouse)
    assert {
        commit_dir.parent.name for commit_dir in commits(warehouse) - commits_before
    } == {"unplaced_fills"}


def test_full_price_history_reload_writes_only_changed_bars(
    spark, make_tables, warehouse
):
    closes = dict.fromkeys(range(-9, 30), 10)
    seed_dir = make_tables(
        trade_ledger=[trade(1, 1)],
        price_bars=[bar(day_num, 10) for day_num in [*closes, 5]],
    )
    market.security_prices_refresh(spark, seed_dir, warehouse)
    batch_dir = make_tables(
        trade_ledger=[trade(1, 1)], feed_files=[make_eod_file(closes | {7: 11, 30: 12})]
    )
    merged_df = market.security_prices_refresh(spark, batch_dir, warehouse)
    written_df = read_latest_commit(spark, warehouse, schemas.PRICE_BARS)
    assert values(written_df, "price_date", *schemas.CLOSE_COLUMNS) == [
        (day(7), 10, 11, 11),
        (day(30), 12, 12, 12),
    ]
    stored_df = TableStore(spark, warehouse).read(schemas.PRICE_BARS)
    assert stored_df.count() == 40
    assert_same_rows(stored_df.drop("bar_id"), merged_df.drop("outcome"))


def test_incremental_panel_update_matches_full_rebuild(spark, awkward_dir, warehouse):
    initial_panel = SqlResults(awkward_dir)["position_panel"]
    new_ledger = run_merges_in_sql(awkward_dir, ["ledger_upsert"])
    upserted_results = SqlResults(awkward_dir, before=initial_panel, **new_ledger)
    rebuilt_panel = upserted_results["position_panel"]
    changes = upserted_results.query("""SELECT investor_id, ticker, panel_date,
                  CASE WHEN b.quantity_cum IS NULL THEN 'added'
                       WHEN a.quantity_cum IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
                  b.quantity_cum AS quantity_before, a.quantity_cum AS quantity_after,
                  b.trade_cash_eur AS cash_before, a.trade_cash_eur AS cash_after
           FROM before b FULL JOIN position_panel a USING (investor_id, ticker, panel_date)
           WHERE outcome <> 'changed' OR abs(quantity_after - quantity_before) > 1e-6
              OR abs(cash_after - cash_before) > 1e-6""")
    assert set(changes["outcome"].to_pylist()) == {"added", "removed", "changed"}
    for expected_changes in (changes, changes.slice(0, 0)):
        actual_changes = positions.position_panel_increment(
            spark, awkward_dir, warehouse
        )
        assert_same_rows(actual_changes, expected_changes)
        assert_same_rows(
            TableStore(spark, warehouse).read(schemas.POSITION_PANEL), rebuilt_panel
        )
