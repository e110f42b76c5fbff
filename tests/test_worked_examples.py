"""Small test cases with hand-calculated expected results."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pytest import approx

from holdbook.operators.performance import DividendTreatment
from holdbook.operators.selection import Selection
from holdbook.plans import (
    companies,
    dashboard,
    ledger,
    market,
    performance,
    positions,
    returns,
)
from holdbook.sources.store import TableStore
from tests.comparison import assert_same_rows
from tests.tables import action, bar, day, make_lookup, trade, make_usd_rate, values


@pytest.fixture(scope="module")
def six_days(make_tables) -> str:
    """One EUR security with a fee of 1 per trade, a dividend, and no price bar on day 5."""
    return make_tables(
        trade_ledger=[trade(1, 10, -101), trade(3, -5, 59), trade(4, 10, -121)],
        price_bars=[bar(1, 10), bar(2, 11), bar(3, 12), bar(4, 12), bar(6, 13)],
        corporate_actions=[action(2, "dividend", 0.5)],
    )


def collect_column_by_date(df, column: str) -> list:
    return [value for _, value in values(df, "panel_date", column)]


@pytest.mark.parametrize(
    ("dividends", "levels", "cash", "new_money"),
    [
        (
            "reinvested",
            [113.8614, 122.7723, 121.7822, 121.7822, 131.9307],
            [5, 64],
            -57,
        ),
        ("ignored", [108.9109, 117.8218, 116.8317, 116.8317, 126.5677], [0, 59], -62),
        ("held", [113.8614, 122.7723, 121.7822, 121.7822, 131.6564], [0, 59], -62),
    ],
)
def test_return_index_in_each_dividend_mode(
    spark, six_days, dividends, levels, cash, new_money
):
    index_df = performance.time_weighted_return(
        spark, six_days, as_of=day(6), dividends=DividendTreatment(dividends)
    )
    rows = sorted(index_df.collect())
    assert [row.twr_index for row in rows] == approx([99.0099, *levels], abs=1e-4)
    assert [row.balance for row in rows] == [0, *cash, 0, 0, 0]
    assert [row.external_flow for row in rows] == [-101, 0, 0, new_money, 0, 0]


def test_later_start_date_keeps_holdings_but_rebases_index(spark, six_days):
    index_df = performance.twr_selection(
        spark, six_days, as_of=day(6), selection=Selection(day(3))
    )
    levels = collect_column_by_date(index_df, "twr_index")
    assert (len(levels), levels[0], levels[-1]) == (4, 100, approx(107.4230, abs=1e-4))


def test_returns_and_allocations_use_selected_date_range(spark, six_days):
    job_kwargs = {"as_of": day(6), "selection": Selection(day(2), day(3))}
    returns_df = returns.security_returns(spark, six_days, **job_kwargs)
    growth = values(returns_df, "local_index", "daily_growth")
    assert growth == [(100, None), (approx(1200 / 11), approx(12 / 11))]
    allocation_df = returns.country_allocation(spark, six_days, **job_kwargs)
    assert values(allocation_df, "amount_eur") == [(60,)] * 3


def test_dashboard_writes_every_view(spark, six_days, warehouse):
    overview_df = dashboard.dashboard_overview(
        spark, six_days, warehouse, as_of=day(6), dividends=DividendTreatment.IGNORED
    )
    assert values(overview_df) == [
        (1, day(6), 26.57, 195, 30, 30, 222, 59, "26,57", "195")
    ]
    store = TableStore(spark, warehouse)
    for view in ("index", "benchmarks", "country_returns", "sector_returns"):
        assert store.published(f"dashboard_{view}").count() == 6
    assert store.published("dashboard_sector_allocation").count() == 4
    assert values(store.published("dashboard_country_allocation"), "node_label") == [
        (None,),
        ("A \n 195 \n 100",),
        ("Muut \n 195 \n 100",),
    ]


@pytest.mark.parametrize(
    ("compound", "expected"), [(True, [20, 40, 35]), (False, [20, 30, 40])]
)
def test_split_adjustment_with_and_without_compounding(
    spark, make_tables, compound, expected
):
    data_dir = make_tables(
        trade_ledger=[
            *(trade(1, 10, ticker=t) for t in "ABC"),
            trade(2, 5, ticker="C"),
        ],
        corporate_actions=[
            action(2, "split", 0.5, "A"),
            action(2, "split", 0.5, "B"),
            action(3, "split", 0.5, "B"),
            action(2, "split", 1 / 3, "C"),
        ],
    )
    panel_df = positions.position_panel_legacy(
        spark, data_dir, as_of=day(3), compound_splits=compound
    )
    last_day_df = panel_df.filter(panel_df.panel_date == day(3))
    assert values(last_day_df, "ticker", "quantity_cum") == list(zip("ABC", expected))


@pytest.mark.parametrize(
    ("held_only", "quotes"),
    [
        (False, [(10, 0.5), (11, 0.25), (12, 0.125)]),
        (True, [(None, None), (11, 0.25), (11, 0.25)]),
    ],
)
def test_forward_fill_from_all_days_or_held_days_only(
    spark, make_tables, held_only, quotes
):
    data_dir = make_tables(
        trade_ledger=[
            trade(day_num, quantity, transaction_currency="USD")
            for day_num, quantity in [(2, 1), (3, -1), (6, 1)]
        ],
        price_bars=[bar(1, 10), bar(3, 11), bar(5, 12)],
        fx_series=[make_usd_rate(1, 2), make_usd_rate(3, 4), make_usd_rate(5, 8)],
    )
    panel_df = positions.position_panel_legacy(
        spark, data_dir, as_of=day(6), fill_from_held_days=held_only
    )
    actual = values(panel_df, "panel_date", "closing_price", "market_exchange_rate")
    assert actual == [
        (day(day_num), *quote) for day_num, quote in zip((2, 3, 6), quotes)
    ]


def test_selecting_all_or_no_institutions_returns_full_panel(spark, sample_dir):
    all_institutions = ["broker", "bank", "fund_house", "vault"]
    selected_panel = positions.institution_panel(
        spark, sample_dir, institutions=all_institutions
    ).toArrow()
    assert_same_rows(
        positions.institution_panel(spark, sample_dir, institutions=()), selected_panel
    )
    full_panel_df = positions.position_panel(spark, sample_dir)
    assert_same_rows(full_panel_df.select(selected_panel.column_names), selected_panel)


def test_selection_applies_every_label_filter(spark, make_tables):
    labels = {"A": "NSI", "B": "xSI", "C": "NxI", "D": "NSx"}
    data_dir = make_tables(
        trade_ledger=[trade(1, 1, ticker=ticker) for ticker in labels],
        fundamentals_docs=[
            {
                "ticker": ticker,
                "body": json.dumps(
                    {"General": dict(zip(("Name", "Sector", "Industry"), label_values))}
                ),
            }
            for ticker, label_values in labels.items()
        ],
    )
    selection = Selection(end=day(1), securities=["N"], sectors=["S"], industries=["I"])
    selected_df = positions.position_selection(spark, data_dir, selection=selection)
    assert values(selected_df, "ticker", "panel_date") == [("A", day(1))]


def test_top_movers_include_or_exclude_ties_together(spark, make_tables):
    closes = dict(zip("ABCDEFGHIJ", [1, 2, 3, 3, 5, 6, 7, 8, 9, 9]))
    data_dir = make_tables(
        trade_ledger=[trade(1, 1, ticker=ticker) for ticker in closes],
        price_bars=[
            bar(day_num, c, t)
            for t, last_close in closes.items()
            for day_num, c in [(1, 10), (2, last_close)]
        ],
    )
    movers = values(
        returns.top_movers(spark, data_dir, as_of=day(2)), "ticker", "mean_rank"
    )
    assert movers == [("A", 1), ("B", 2), ("H", 8), ("I", 9.5), ("J", 9.5)]


def test_money_weighted_return_of_single_deposit(spark, make_tables):
    data_dir = make_tables(
        trade_ledger=[trade(1, 1, -100), trade(366, 1, -121, investor_id=2)],
        price_bars=[bar(1, 100), bar(366, 121)],
    )
    rates = values(
        performance.money_weighted_return(spark, data_dir), "investor_id", "annual_rate"
    )
    assert rates == [(1, approx(1.21 ** (365.25 / 365) - 1, abs=1e-8)), (2, None)]


def test_storage_fees_are_booked_monthly(spark, make_tables):
    purchase = {
        "row_seq": 1,
        "investor_id": 1,
        "institution": "vault",
        "date_text": "2021-01-15 10:00:00",
        "event_text": "purchase",
        "quantity_text": "100",
    }
    data_dir = make_tables(broker_exports=[purchase])
    postings_df = ledger.storage_fee_postings(spark, data_dir, as_of=date(2021, 3, 20))
    assert values(
        postings_df, "transaction_date", "posted_grams", "transaction_fee_eur"
    ) == [
        (date(2021, 2, 1), -0.043, None),
        (date(2021, 3, 1), -0.076, None),
    ]


def test_addresses_are_parsed_by_position(spark, make_tables):
    # The addresses are synthetic. The last two show the limitations of positional parsing.
    addresses = {
        "A": "12 Harbour Road, Springfield, IL, United States, 62701",
        "B": "Satamakatu 7, Espoo, Finland, 02610",
        "C": "One Mill Lane, Leeds, United Kingdom, LS1 4AB",
        "D": "5 42nd Street, Floor 3, Albany, NY, United States, 12207",
    }
    data_dir = make_tables(
        fundamentals_docs=[
            {"ticker": ticker, "body": json.dumps({"General": {"Address": address}})}
            for ticker, address in addresses.items()
        ],
        ticker_lookups=[
            make_lookup("country", "B", None),
            make_lookup("country", "B", "Suomi"),
        ],
    )
    assert values(companies.address_parts(spark, data_dir)) == [
        ("A", "Harbour Road", "12", "Springfield", "IL", "United States", "62701"),
        ("B", "Satamakatu", "7", "Espoo", None, "Suomi", "02610"),
        ("C", "One Mill Lane", "1", "Leeds", None, "United Kingdom", "LS1 4AB"),
        ("D", "nd Street", "5", "Floor 3", "NY", "United States", "12207"),
    ]


def test_symbol_map_closure_resolves_long_chains_and_flags_cycles(spark, make_tables):
    chain = [make_lookup("symbol_map", f"s{n}", f"s{n + 1}") for n in range(70)]
    cycles = [
        make_lookup("symbol_map", *pair) for pair in ("ab", "bc", "cb", "zz", "yz")
    ]
    closure_df = ledger.symbol_map_closure(
        spark, make_tables(ticker_lookups=chain + cycles)
    )
    assert set(values(closure_df)) == {
        *((f"s{n}", "s70", 70 - n, False) for n in range(70)),
        *((symbol, None, None, True) for symbol in "abc"),
        ("z", "z", 0, False),
        ("y", "z", 1, False),
    }


def test_splits_are_checked_against_prices(spark, make_tables):
    closes = {1: 80, 3: 40, 4: 20, 5: 20, 6: 20}
    data_dir = make_tables(
        price_bars=[
            bar(day_num, close, closing_adjusted_price=20)
            for day_num, close in closes.items()
        ],
        corporate_actions=[action(day_num, "split", 0.5) for day_num in (2, 5, 9)],
    )
    findings = values(market.split_audit(spark, data_dir), "price_date", "finding")
    assert findings == [
        (day(3), "confirmed"),
        (day(4), "unrecorded"),
        (day(5), "contradicted"),
    ]


def test_macro_view_filters_by_date_range_and_series_name(spark, make_tables):
    data_dir = make_tables(
        benchmark_bars=[
            bar(
                day_num,
                10 * day_num,
                ticker,
                series_kind="index",
                series_name=ticker.lower(),
            )
            for ticker in "AB"
            for day_num in range(1, 5)
        ]
    )
    macro_df = returns.macro_view(
        spark, data_dir, start=day(2), as_of=day(3), series_names=["b"]
    )
    assert values(macro_df, "ticker", "days_elapsed", "index_level") == [
        ("B", 0, 100),
        ("B", 1, 150),
    ]
