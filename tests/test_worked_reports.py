"""Test the reports against hand-calculated results for a small six-day dataset.

Investor 1 buys A, receives a dividend, closes the position and reopens it, and holds the USD stock
U while the dollar halves in value. Investor 2 holds A and B, which tie on every metric. Investor 3
is short N, which has no price or FX rate. Investor 4 holds U and has a duplicate purchase record.
"""

from __future__ import annotations

import inspect
import json
import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import accumulate

import pytest
from pytest import approx

from holdbook.catalog import JOBS
from holdbook.operators.selection import Selection
from tests.tables import (
    action,
    bar,
    day,
    make_eod_file,
    make_lookup,
    trade,
    make_usd_rate,
    values,
)

D1, D2, D3, D4, D5, D6 = map(day, range(1, 7))
MARKET_RETURNS = [0.01, -0.02, 0.03] * 10


def make_company_document(ticker: str, general: dict, **sections: dict) -> dict:
    return {"ticker": ticker, "body": json.dumps({"General": general, **sections})}


def poll(day_num: int, close: float) -> dict:
    quote = {
        "code": "A",
        "timestamp": 1_703_980_800 + 86_400 * day_num,
        "open": 1,
        "close": close,
    }
    return {"polled_ticker": "A", "payload": json.dumps(quote)}


def make_market_tracking_bars(
    ticker: str, beta: float, alpha: float, **labels: str
) -> list[dict]:
    prices = accumulate(
        MARKET_RETURNS, lambda price, x: price * (1 + alpha + beta * x), initial=100
    )
    return [
        bar(day_num, price, ticker, **labels) for day_num, price in enumerate(prices, 1)
    ]


def make_storage_fee_row(row_seq: int, day_num: int, grams: str) -> dict:
    metadata = {
        "export_id": 1,
        "row_seq": row_seq,
        "investor_id": 1,
        "institution": "vault",
    }
    raw_fields = {"date_text": f"{day(day_num)} 12:00:00", "quantity_text": grams}
    return {**metadata, **raw_fields, "event_text": "storage_fee"}


TABLES = {
    "trade_ledger": [
        trade(1, 10, -100),
        trade(3, -10, 120),
        trade(5, 5, -60),
        trade(1, 2, -20, "U", transaction_currency="USD", financial_institution="bank"),
        trade(5, 5, -60, investor_id=2),
        trade(5, 5, -60, "B", investor_id=2),
        trade(2, -1, 5, "N", investor_id=3, transaction_currency="SEK"),
        *[trade(1, 1, -10, "U", investor_id=4, transaction_currency="USD")] * 2,
    ],
    "price_bars": [
        *(
            bar(n, close)
            for n, close in [(1, 10), (2, 11), (2, 99), (3, 12), (5, 12), (6, 15)]
        ),
        *(bar(n, close, "B") for n, close in [(5, 12), (6, 15)]),
        *(bar(n, close, "U") for n, close in [(1, 20), (4, 30), (5, None)]),
        *make_market_tracking_bars("Z", beta=2, alpha=0.001),
    ],
    "benchmark_bars": [
        *make_market_tracking_bars(
            "ATL400.INDX", 1, 0, series_kind="index", series_name="atlas"
        ),
        bar(3, 1, "B.INDX", series_kind="index", series_name="Boreal"),
        bar(-5, 1, "OIL", series_kind="commodity", series_name="Oil"),
    ],
    "corporate_actions": [action(2, "dividend", 0.5)],
    "fx_series": [make_usd_rate(1, 2), make_usd_rate(3, 4)],
    "feed_files": [make_eod_file({3: 12, 4: 13, 5: 6}), make_eod_file({4: 14})],
    "live_quotes": [poll(5, 77), poll(8, 16), poll(8, 17)],
    "fundamentals_docs": [
        make_company_document(
            "A",
            {
                "Name": "Alpha",
                "Sector": "Old",
                "GicSector": "Tech",
                "GicIndustry": "Chips",
            }
            | {"Address": "Road 1, Alby, Finland, 11111"},
            Highlights={"Beta": "1.5", "Note": "n/a", "Gone": None},
            Technicals={"Beta": 9, "ShortRatio": 2},
            SharesStats={"ShortRatio": 3},
        ),
        make_company_document(
            "B", {"Name": "Beta", "Sector": "Tech", "Industry": "Apps"}
        ),
    ],
    "gazetteer": [{"address": "Road, 1, 11111, Alby, Finland", "lon": 25, "lat": 60}],
    "ticker_lookups": [make_lookup("etf", "U")],
    "broker_exports": [
        make_storage_fee_row(1, -40, "-0.5"),
        make_storage_fee_row(2, -5, "-1"),
    ],
}

# Report name -> (filter condition, columns to compare, expected rows).
EXPECTED = {
    "position_events": (
        "investor_id = 1 AND ticker = 'A'",
        "event_date transaction_type trade_quantity trade_cash_eur dividend",
        [
            (D1, "buy", 10, -100, None),
            (D2, None, 0, 0, 0.5),
            (D3, "sell", -10, 120, None),
            (D5, "buy", 5, -60, None),
        ],
    ),
    "daily_prices": (
        "ticker IN ('A', 'B', 'U') AND day(price_date) IN (2, 5)",
        "ticker price_date closing_price close_date",
        [
            ("A", D2, 11, D2),
            ("A", D5, 12, D5),
            ("B", D5, 12, D5),
            ("U", D2, 20, D1),
            ("U", D5, 30, D4),
        ],
    ),
    "daily_fx_rates": (
        "currency = 'USD'",
        "rate_date market_exchange_rate observed_date",
        [
            (D1, 0.5, D1),
            (D2, 0.5, D1),
            *((rate_date, 0.25, D3) for rate_date in (D3, D4, D5, D6)),
        ],
    ),
    "fresh_price_bars": (
        "true",
        "price_date closing_price turnover bar_source",
        [
            (D3, 12, 120, "eod"),
            (D4, 14, 140, "eod"),
            (D5, 6, 60, "eod"),
            (day(8), 17, None, "live"),
        ],
    ),
    "current_financials": (
        "true",
        "figure_name section_name figure_value figure_text",
        [
            ("Beta", "Highlights", 1.5, None),
            ("Note", "Highlights", None, "n/a"),
            ("ShortRatio", "SharesStats", 3, None),
        ],
    ),
    "security_classes": (
        "true",
        "display_name sector industry country",
        [
            ("Alpha", "Tech", "Chips", "Finland"),
            ("Beta", "Tech", "Apps", "Muut"),
            ("N", "Muut", "Muut", "Muut"),
            ("U", "ETF", "ETF", "ETF"),
        ],
    ),
    "filter_facets": (
        "investor_id = 1 AND facet IN ('institution', 'sector')",
        "facet sort_position facet_value first_date last_date",
        [
            ("institution", 1, "bank", D1, D1),
            ("institution", 2, "broker", D1, D5),
            ("sector", 1, "ETF", D1, D6),
            ("sector", 2, "Tech", D1, D6),
        ],
    ),
    "holding_periods": (
        "investor_id IN (1, 3)",
        "ticker start_date end_date days_held is_open end_value_eur profit_eur",
        [
            ("A", D1, D3, 3, False, 0, 25),
            ("A", D5, D6, 2, True, 75, 15),
            ("N", D2, D6, 5, True, None, None),
            ("U", D1, D6, 6, True, 15, -5),
        ],
    ),
    "yearly_statement": (
        "investor_id IN (1, 3)",
        "ticker purchases_eur sales_eur dividends_eur closing_value_eur result_eur",
        [
            ("A", 160, 120, 5, 75, 40),
            ("N", 0, 5, 0, None, None),
            ("U", 20, 0, 0, 15, -5),
        ],
    ),
    "realized_gains": (
        "investor_id IN (1, 3) AND ticker <> 'U'",
        "purchase_date sale_date quantity cost_eur proceeds_eur gain_eur",
        [
            (None, D2, 1, None, 5, None),
            (D1, D3, 10, 100, 120, 20),
            (D5, None, 5, 60, None, None),
        ],
    ),
    "currency_effect": (
        "investor_id IN (1, 3)",
        "transaction_currency position_days gain_eur currency_gain_eur security_gain_eur",
        [("EUR", 3, 40, 0, 40), ("USD", 5, -5, -10, 5)],
    ),
    "total_exposure": (
        "ticker IN ('A', 'N') AND day(panel_date) = 5",
        "long_holders short_holders net_quantity net_value_eur top_investor_id top_share",
        [(0, 1, -1, None, None, None), (2, 0, 10, 120, 1, 0.5)],
    ),
    "distinct_holders": (
        "period_kind = 'all'",
        "ticker period_start position_days holders",
        [("A", D1, 6, 2), ("B", D5, 2, 1), ("U", D1, 12, 2)],
    ),
    "valuation_coverage_audit": (
        "true",
        "ticker issue days_affected first_date last_date",
        [
            ("N", issue, 5, D2, D6)
            for issue in ("negative_holding", "no_price", "no_rate")
        ],
    ),
    "price_gap_audit": (
        "true",
        "ticker bar_before bar_after missing_weekdays fillable_days",
        [("A", D3, D5, 1, 1), ("U", D1, D4, 2, 0)],
    ),
    "price_restatement_audit": (
        "true",
        "ticker compared_days close_changes adjusted_changes first_changed_date min_ratio",
        [("A", 2, 1, 1, D5, 0.5)],
    ),
    "twr_period_returns": (
        "period_kind = 'month'",
        "investor_id first_date end_value_eur return_pct annualized_pct",
        [
            (1, D1, 90, 100 * (155 / 120 - 1), None),
            (2, D5, 150, 25, None),
            (3, D2, 0, None, None),
            (4, D1, 15, -25, None),
        ],
    ),
    "twr_risk_figures": (
        "investor_id > 2",
        "day_count volatility_pct worst_day_pct max_drawdown_pct",
        [(0, None, None, None), (6, 100 * math.sqrt(0.1 * 365.25), -50, 50)],
    ),
    "return_attribution": (
        "investor_id IN (1, 3)",
        "ticker contribution_pct",
        [(None, 0), ("A", 100 * 40 / 120), ("U", -100 * 5 / 120)],
    ),
    "value_at_risk": (
        "investor_id > 2",
        "confidence_pct scenario_days exposure_eur var_eur shortfall_eur",
        [(95, 4, 15, 7.5, 7.5), (99, 4, 15, 7.5, 7.5)],
    ),
    "industry_returns": (
        "investor_id IN (1, 3) AND day(panel_date) = 6",
        "industry positions return_pct",
        [("Chips", 1, 50), ("ETF", 1, -25), ("Muut", 0, None)],
    ),
    "industry_return_ranking": (
        "investor_id IN (2, 3)",
        "investor_id ranking industry return_pct",
        [(2, 1, "Apps", 25), (2, 2, "Chips", 25), (3, 1, "Muut", None)],
    ),
    "security_return_ranking": (
        "investor_id IN (1, 3)",
        "investor_id ranking display_name return_local_pct return_eur_pct",
        [(1, 1, "Alpha", 50, 50), (1, 2, "U", 50, -25), (3, 1, "N", None, None)],
    ),
    "allocation_ranking": (
        "investor_id < 4 AND node_level = 'industry'",
        "investor_id ranking node_name amount_eur",
        [
            (1, 1, "Chips", 75),
            (1, 2, "ETF", 15),
            (2, 1, "Apps", 75),
            (2, 2, "Chips", 75),
        ],
    ),
    "best_and_worst": (
        "investor_id IN (2, 3)",
        "side ticker return_pct",
        [(side, ticker, 25) for side in ("best", "worst") for ticker in "AB"],
    ),
    "geo_returns": (
        "true",
        "investor_id ticker lon return_pct band_floor",
        [(1, "A", 25, 50, 50), (2, "A", 25, 25, 20)],
    ),
    "main_view_publish": (
        "investor_id IN (1, 3)",
        "ticker return_local_pct return_rank industry_rank value_rank share_pct lon is_charted",
        [
            ("A", 25, 2, 2, 1, 83.33, 25, True),
            ("N", None, 1, 1, None, None, None, False),
            ("U", 50, 1, 1, 2, 16.67, None, True),
        ],
    ),
    "benchmark_beta": (
        "true",
        "ticker observations alpha beta r_squared",
        [("Z", 30, 0.001, 2, 1)],
    ),
    "benchmark_choices": (
        "true",
        "series_name sort_position first_date range_min range_max",
        [
            ("Boreal", 1, D3, D1, day(31)),
            ("Oil", 1, day(-5), D1, day(31)),
            ("atlas", 2, D1, D1, day(31)),
        ],
    ),
    "repeated_trade_audit": (
        "true",
        "first_entry_id investor_id bookings excess_quantity excess_cash_eur",
        [(8, 4, 2, 1, -10)],
    ),
    "storage_fee_reconciliation": (
        "true",
        "month_start posted_grams reported_grams gap_grams",
        [(day(-60), None, -0.5, 0.5), (day(-30), 0, -1, 1), (D1, 0, None, 0)],
    ),
}
JOB_OPTIONS = {"main_view_publish": {"selection": Selection(D3, D6)}}


@pytest.fixture(scope="module")
def reports(spark, make_tables) -> Iterator[dict[str, Future[list]]]:
    data_dir = make_tables(**TABLES)

    def run_report(name: str) -> list:
        date_kwargs = (
            {"as_of": D6} if "as_of" in inspect.signature(JOBS[name]).parameters else {}
        )
        condition, columns, _ = EXPECTED[name]
        report_df = JOBS[name](
            spark, data_dir, **date_kwargs, **JOB_OPTIONS.get(name, {})
        )
        return values(report_df.filter(condition), *columns.split())

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_report, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert reports[name].result() == [
        approx(row, abs=1e-9) for row in EXPECTED[name][2]
    ]
