"""Tests for single-shuffle valuation of full histories, with hot tickers salted into lanes."""

from __future__ import annotations

import pytest

from holdbook.operators import lanes
from holdbook.operators.returns import compute_group_returns, build_panel_with_returns
from holdbook.operators.selection import Selection
from holdbook.plans.book import Book
from holdbook.plans.returns import sector_returns
from holdbook.schemas import ADJUSTED_CLOSE_COLUMNS, POSITION_PANEL
from tests.tables import action, bar, day, trade, values

HOLDERS, DAYS = 60, 70
# Tickers that could collide with the salted keys of the hot ticker.
EDGE_CASE_KEYS = ("0:A", "1:A", ":", "")


@pytest.fixture(scope="module")
def one_popular_share(make_tables) -> str:
    hot_trades = [
        trade(day_num, n + 1, -n, investor_id=n)
        for n in range(HOLDERS)
        for day_num in (1, 1, 40)
    ]
    return make_tables(
        trade_ledger=[
            *hot_trades,
            *(trade(2, 1, -1, ticker) for ticker in EDGE_CASE_KEYS),
        ],
        price_bars=[
            bar(day_num, day_num + n, t)
            for n, t in enumerate(("A", "A", *EDGE_CASE_KEYS))
            for day_num in (3, 31)
        ],
        corporate_actions=[action(20, "split", 0.5), action(40, "dividend", 2)],
    )


def test_selection_applies_to_every_salt_bucket(spark, one_popular_share, monkeypatch):
    monkeypatch.setattr(lanes, "DAYS_PER_LANE", 5 * DAYS)
    [(name,)] = values(
        Book(spark, one_popular_share).classes.filter("ticker = 'A'"), "display_name"
    )
    options = {
        "as_of": day(DAYS),
        "selection": Selection(day(10), day(50), securities=[name]),
    }
    book = Book(spark, one_popular_share, **options)
    panel_df = build_panel_with_returns(
        book.spans, book.market(*ADJUSTED_CLOSE_COLUMNS), book.classes
    )
    actual = values(sector_returns(spark, one_popular_share, **options))
    assert len(actual) == HOLDERS * 41 and actual == values(
        compute_group_returns(panel_df, ["sector"])
    )
