"""Property-based tests comparing closed-form and distributed operators with Python loops."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pytest import approx

from holdbook.operators import performance, positions, timeseries
from holdbook.operators.performance import DividendTreatment
from holdbook.plans.book import Book
from tests.comparison import assert_same_rows
from tests.tables import action, bar, day, trade, values

# Each example runs a Spark job, so use few examples and batch many series into each.
fast_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
amounts = st.integers(-400, 400).map(lambda quarters: quarters / 4)


def series_batches(step_strategy: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(
        st.lists(step_strategy, min_size=1, max_size=25), min_size=15, max_size=15
    )


@fast_settings
@given(
    series_batches(st.tuples(amounts, st.sampled_from([None, None, 0.5, 2.0, 0.25])))
)
def test_cumulative_quantity_matches_recurrence(spark, series):
    rows, expected = [], []
    for investor_id, steps in enumerate(series):
        shares_held = 0.0
        for day_num, (quantity, split_ratio) in enumerate(steps):
            rows.append(
                (investor_id, "A", day(day_num), "buy", "EUR", quantity, split_ratio)
            )
            shares_held = shares_held / (split_ratio or 1) + quantity
            expected.append((investor_id, day(day_num), approx(shares_held, abs=6e-5)))
    events_df = spark.createDataFrame(
        rows,
        "investor_id long, ticker string, event_date date, transaction_type string,"
        " transaction_currency string, trade_quantity double, split_ratio double",
    )
    spans_df = positions.build_holding_spans(events_df, day(30))
    assert values(spans_df, "investor_id", "event_date", "quantity_cum") == expected


@fast_settings
@given(
    series_batches(st.tuples(amounts, amounts, amounts.map(abs))),
    st.sampled_from(DividendTreatment),
)
def test_cash_balance_and_twr_index_match_recurrence(spark, series, mode):
    rows, expected = [], []
    for investor_id, steps in enumerate(series):
        cash = 0.0
        held_dividends = 0.0
        capital = None
        index = 100.0
        for day_num, (value, trade_flow, dividend) in enumerate(steps):
            rows.append((investor_id, day(day_num), value, trade_flow, dividend))
            external_flow = min(0, cash + trade_flow)
            cash = max(
                0,
                cash
                + trade_flow
                + (dividend if mode == DividendTreatment.REINVESTED else 0),
            )
            held_dividends += dividend if mode == DividendTreatment.HELD else 0
            end_value = (
                value
                if capital is None
                else value + cash + held_dividends + external_flow
            )
            start_value = -external_flow if capital is None else capital
            index = (
                index * end_value / start_value
                if start_value and index is not None
                else None
            )
            capital = value + cash + held_dividends
            expected.append(
                (investor_id, day(day_num), cash, external_flow, approx(index))
            )
    daily_df = spark.createDataFrame(
        rows,
        "investor_id long, panel_date date, total_value_eur double, trade_flow double,"
        " dividend_flow double",
    )
    actual_df = performance.compute_time_weighted_index(daily_df, mode)
    columns = ("investor_id", "panel_date", "balance", "external_flow", "twr_index")
    assert values(actual_df, *columns) == expected


@fast_settings
@given(series_batches(st.tuples(st.integers(-20_000, 20), st.none() | amounts)))
def test_sum_by_day_matches_naive_daily_sums(spark, series):
    rows = [
        (key, day(day_num), amount)
        for key, steps in enumerate(series)
        for day_num, amount in steps * 2
    ]
    expected = defaultdict(float)
    for key, row_date, amount in rows:
        expected[key, row_date] += amount or 0
    df = spark.createDataFrame(rows, "key int, day date, amount double")
    totals_df = timeseries.sum_by_day(df, ["key"], "day", {"total": "amount"})
    assert values(totals_df) == sorted(
        (*group_key, total) for group_key, total in expected.items()
    )


@fast_settings
@given(series_batches(st.tuples(st.integers(0, 20), st.booleans())))
def test_asof_join_matches_latest_row_on_or_before_date(spark, series):
    rows = [
        (key, day(day_num), is_left)
        for key, steps in enumerate(series)
        for day_num, is_left in steps
    ]
    left_rows = [(key, row_date) for key, row_date, is_left in rows if is_left]
    right_rows = sorted(
        {(key, row_date) for key, row_date, is_left in rows if not is_left}
    )
    joined_df = timeseries.asof_join(
        spark.createDataFrame(left_rows, "key int, asked date"),
        spark.createDataFrame(right_rows, "key int, known date"),
        ["key"],
        "asked",
        "known",
    )
    assert values(joined_df, "key", "asked", "known") == [
        (
            key,
            row_date,
            max((d for k, d in right_rows if k == key and d <= row_date), default=None),
        )
        for key, row_date in sorted(left_rows)
    ]


def test_split_with_proportional_price_change_preserves_value(spark, make_tables):
    data_dir = make_tables(
        trade_ledger=[trade(30, 10, -300)],
        price_bars=[bar(30, 30), bar(32, 10)],
        corporate_actions=[action(32, "split", 1 / 3)],
    )
    assert (
        values(Book(spark, data_dir, as_of=day(33)).panel(), "value_eur")
        == [(300,)] * 4
    )


def test_panel_is_independent_of_row_order_and_other_investors(spark, awkward_dir):
    full_book = Book(spark, awkward_dir)
    filtered_book = Book(spark, awkward_dir)
    filtered_book.ledger = full_book.ledger.filter("investor_id = 2").repartition(5)
    assert_same_rows(filtered_book.panel(), full_book.panel().filter("investor_id = 2"))
