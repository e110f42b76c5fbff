"""Tests of liquidity, cost and look-through metrics against hand-calculated results."""

from __future__ import annotations

import json

from pytest import approx

from holdbook.plans import companies, performance, positions
from tests.tables import bar, day, trade, make_usd_rate, values


def test_average_turnover_uses_latest_bars_with_non_null_turnover(spark, make_tables):
    close_and_volume_by_day = {
        1: (10, 30),
        2: (10, 10),
        3: (None, 7),
        5: (20, 0),
        6: (20, 0),
    }
    data_dir = make_tables(
        trade_ledger=[trade(2, -4, transaction_currency="USD")],
        price_bars=[
            bar(day_num, close, trading_volume=volume)
            for day_num, (close, volume) in close_and_volume_by_day.items()
        ],
        fx_series=[make_usd_rate(1, 2)],
    )
    liquidity_df = positions.position_liquidity(spark, data_dir, as_of=day(6), count=2)
    assert values(liquidity_df.drop("investor_id", "ticker")) == [
        (day(2), -20, 10, 100, 100, 0.2),
        (day(3), -20, 7, 100, 100, 0.2),
        (day(4), -20, 7, 100, 100, 0.2),
        (day(5), -40, 0, 0, 25, 1.6),
        (day(6), -40, 0, 0, 0, None),
    ]


def test_storage_fees_count_as_costs_but_not_trades(spark, make_tables):
    vault_fields = {"ticker": "G", "financial_institution": "vault"}
    data_dir = make_tables(
        trade_ledger=[
            trade(1, 10, -100, transaction_fee_eur=2),
            trade(2, 20, -200, transaction_fee_eur=4),
            trade(1, 2, -50, transaction_fee_eur=1, **vault_fields),
            trade(2, -0.1, transaction_price=0, transaction_fee_eur=-3, **vault_fields),
        ],
        price_bars=[bar(1, 10)],
    )
    assert values(performance.trading_costs(spark, data_dir, as_of=day(2))) == [
        (1, "broker", 2024, 2, 300, 6, 0, 2, 200, 3),
        (1, "vault", 2024, 1, 50, 1, 3, 2, 200, 2),
    ]


def test_look_through_prorates_complete_trailing_years_and_latest_balances(
    spark, make_tables
):
    def make_fundamentals_doc(
        ticker: str, currency: str, quarter_ends: list[int]
    ) -> dict:
        periods = [
            {"date": str(day(end)), "currency_symbol": currency} for end in quarter_ends
        ]
        income = [
            period | {"netIncome": 100, "tax": i or None}
            for i, period in enumerate(periods)
        ]
        balance = [period | {"cash": i} for i, period in enumerate(periods)]
        statements = {"Income_Statement": income, "Balance_Sheet": balance}
        content = {
            "General": {},
            "SharesStats": {"SharesOutstanding": 1000},
            "Financials": {
                name: {"quarterly": dict(enumerate(reports))}
                for name, reports in statements.items()
            },
        }
        return {"ticker": ticker, "body": json.dumps(content)}

    consecutive_quarters = [91, 182, 274, 366, 456]
    quarters_with_gap = [0, 182, 274, 366]
    companies_held = [
        ("A", "GBP", consecutive_quarters),
        ("B", "EUR", quarters_with_gap),
        ("C", "SEK", consecutive_quarters),
    ]
    data_dir = make_tables(
        trade_ledger=[trade(1, 10, ticker=ticker) for ticker in "ABC"],
        price_bars=[bar(1, 12, ticker) for ticker in "ABC"],
        fx_series=[make_usd_rate(1, 0.5) | {"symbol": "ECB/EURGBP"}],
        fundamentals_docs=[
            make_fundamentals_doc(*company) for company in companies_held
        ],
    )
    assert values(companies.look_through_financials(spark, data_dir)) == [
        (1, "Balance_Sheet", "cash", 2, approx(0.09), 240, approx(240 / 0.09)),
        (1, "Income_Statement", "netIncome", 1, approx(8), 120, approx(15)),
    ]
