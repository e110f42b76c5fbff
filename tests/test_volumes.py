"""Tests that jobs shuffle and sort spans, not daily rows, and keep per-task data bounded."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from holdbook.catalog import JOBS
from holdbook.operators import audits
from holdbook.operators.joins import KeySet
from holdbook.schemas import POSITION_KEY, POSITION_PANEL, PRICE_BARS
from tests.comparison import SqlResults, assert_same_rows
from tests.stages import recorded_stages
from tests.tables import action, bar, day, trade, make_usd_rate, values

INVESTORS, DAYS = 40, 366


@pytest.fixture
def plain(spark) -> SparkSession:
    """Return a session with auto-broadcast joins disabled and concurrent file writers unset."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return session


@pytest.fixture(scope="module")
def held_all_year(make_tables) -> str:
    """Every investor holds one security, which pays equal dividends on two consecutive days."""
    return make_tables(
        trade_ledger=[trade(1, n + 1, -n, investor_id=n) for n in range(INVESTORS)],
        price_bars=[bar(day_num, day_num) for day_num in range(1, DAYS, 5)],
        corporate_actions=[action(day_num, "dividend", 2) for day_num in (30, 31, 45)],
    )


def test_panel_diff_does_not_shuffle_unchanged_days(plain):
    def make_panel(first_day: int, last_day: int, quantity_expr: str):
        return plain.range(first_day, last_day + 1, numPartitions=2).selectExpr(
            f"explode(sequence(1L, {INVESTORS})) AS investor_id",
            "'A' AS ticker",
            f"date_add(DATE '{day(0)}', int(id)) AS panel_date",
            f"double({quantity_expr}) AS quantity_cum",
            "0D AS trade_cash_eur",
        )

    before_df = make_panel(1, DAYS - 1, "1")
    after_df = make_panel(2, DAYS, "if(id IN (29, 31, 32), 3, 1 + 1e-9)")
    with recorded_stages(plain) as stages:
        assert len(values(audits.diff_panels(before_df, after_df))) == 5 * INVESTORS
    assert 0 < max(stage.shuffled_rows for stage in stages) < INVESTORS * DAYS / 10
    position_keys = KeySet(before_df.filter("investor_id = 7"), POSITION_KEY)
    assert values(audits.diff_panels(before_df, after_df, position_keys)) == [
        (7, "A", day(1), "removed", 1, None, 0, None),
        *((7, "A", day(day_num), "changed", 1, 3, 0, 0) for day_num in (29, 31, 32)),
        (7, "A", day(DAYS), "added", None, 1 + 1e-9, None, 0),
    ]


def measure_spilled_bytes(session: SparkSession, job: str, *directories: str) -> int:
    """Return a job's spilled bytes under a threshold that only sorting daily panel rows exceeds."""
    spark_conf = session._jvm.org.apache.spark.SparkEnv.get().conf()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf.set(threshold_key, str(INVESTORS * DAYS // 4))
    try:
        with recorded_stages(session) as stages:
            assert JOBS[job](session, *directories).count() > 0
    finally:
        spark_conf.remove(threshold_key)
    return sum(stage.spilled_bytes for stage in stages)


def test_panel_advance_does_not_sort_daily_rows(plain, held_all_year):
    assert measure_spilled_bytes(plain, "position_panel_advance", held_all_year) == 0


def test_panel_is_sorted_only_when_concurrent_writers_are_explicitly_disabled(
    plain, held_all_year
):
    assert measure_spilled_bytes(plain, "position_panel", held_all_year) == 0
    plain.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    assert measure_spilled_bytes(plain, "position_panel", held_all_year) > 0


def assert_aggregation_parallelism_scales(
    session, data_dir: str, monkeypatch, job: str
) -> None:
    ledger_bytes = Path(data_dir, "trade_ledger.parquet").stat().st_size
    min_tasks = 3 * max(8, session.sparkContext.defaultParallelism)
    monkeypatch.setattr(
        "holdbook.plans.book.LEDGER_BYTES_PER_TASK",
        ledger_bytes // min_tasks,
        raising=False,
    )
    with recorded_stages(session) as stages:
        assert_same_rows(JOBS[job](session, data_dir), SqlResults(data_dir)[job])
    assert max(stage.tasks for stage in stages if stage.shuffled_rows) >= min_tasks


def test_industry_aggregation_parallelism_scales_with_ledger_size(
    plain, awkward_dir, monkeypatch
):
    assert_aggregation_parallelism_scales(
        plain, awkward_dir, monkeypatch, "industry_returns"
    )


@pytest.fixture(scope="module")
def traded_often(make_tables) -> str:
    """Short spans, plus a position that changes currency at month start, closes and reopens."""
    rng = Random(0)
    usd_fields = {"transaction_currency": "USD"}
    trades = [
        trade(day_num, 1, -10, ticker, investor_id=n, **usd_fields)
        for n in range(INVESTORS)
        for ticker in "ABC"
        for day_num in rng.sample(range(1, DAYS), 12)
    ]
    mixed_currency_trades = [
        trade(3, 2, -9, "D", **usd_fields),
        trade(32, 1, -9, "D"),
        trade(40, -3, 30, "D"),
    ]
    return make_tables(
        trade_ledger=[*trades, *mixed_currency_trades, trade(130, 1, -9, "D")],
        price_bars=[
            bar(day_num, 9 + rng.random(), t)
            for day_num in range(1, DAYS, 2)
            for t in "ABCD"
        ],
        fx_series=[
            make_usd_rate(day_num, 1 + rng.random()) for day_num in range(1, DAYS)
        ],
    )


def get_shuffle_schemas(df) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle. The plan must not have run yet."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffle_schemas = []
    while nodes:
        node = nodes.pop()
        nodes += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffle_schemas.append(
                {f.name(): f.dataType().typeName() for f in node.schema().fields()}
            )
    return shuffle_schemas


def assert_only_compact_spans_are_shuffled(
    session, data_dir: str, monkeypatch, job: str
) -> None:
    """Assert that no shuffle carries daily position rows or a full month's values per span."""
    dataframe_cls, shuffle_schemas = type(session.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        shuffle_schemas.extend(get_shuffle_schemas(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    result_df = JOBS[job](session, data_dir)
    shuffle_schemas += get_shuffle_schemas(result_df)
    assert_same_rows(result_df, SqlResults(data_dir)[job])
    position_schemas = [
        schema for schema in shuffle_schemas if "quantity_cum" in schema
    ]
    assert position_schemas and not [
        schema
        for schema in position_schemas
        if "map" in schema.values() or "panel_date" in schema
    ]


def test_attribution_shuffles_only_weights_within_each_span(
    plain, traded_often, monkeypatch
):
    assert_only_compact_spans_are_shuffled(
        plain, traded_often, monkeypatch, "return_attribution"
    )


@pytest.mark.parametrize("job", ["sector_returns", "country_returns"])
def test_sector_and_country_parallelism_scales_with_ledger_size(
    plain, awkward_dir, monkeypatch, job
):
    assert_aggregation_parallelism_scales(plain, awkward_dir, monkeypatch, job)


def test_position_weights_shuffle_only_totals_within_each_span(
    plain, traded_often, monkeypatch
):
    assert_only_compact_spans_are_shuffled(
        plain, traded_often, monkeypatch, "position_weights"
    )


def test_legacy_panel_forward_fills_quotes_without_shuffling_daily_rows(
    plain, traded_often, monkeypatch
):
    assert_only_compact_spans_are_shuffled(
        plain, traded_often, monkeypatch, "position_panel_legacy"
    )


@pytest.fixture(scope="module")
def mostly_trades(make_tables) -> str:
    trades = [
        trade(day_num, 1, investor_id=n)
        for n in range(INVESTORS)
        for day_num in range(1, DAYS, 9)
    ]
    return make_tables(trade_ledger=trades, price_bars=[bar(1, 5)])


def count_large_shuffles(session, job: str, data_dir: str, table_name: str) -> int:
    """Count the stages of a job that shuffle more than half the given table's row count."""
    with recorded_stages(session) as stages:
        assert JOBS[job](session, data_dir).count() > 0
    row_count = pq.read_metadata(Path(data_dir, f"{table_name}.parquet")).num_rows
    return sum(stage.shuffled_rows > row_count / 2 for stage in stages)


def test_panel_advance_shuffles_bars_once_per_step(plain, make_tables):
    prior_year_bars = [bar(-3, 7, "D")]
    bars = [
        bar(day_num, day_num, ticker) for day_num in range(1, DAYS) for ticker in "ABC"
    ]
    trades = [trade(1, 1, -1, ticker) for ticker in "ABCD"]
    data_dir = make_tables(trade_ledger=trades, price_bars=bars + prior_year_bars)
    job = "position_panel_advance"
    assert count_large_shuffles(plain, job, data_dir, "price_bars") == 2
    assert_same_rows(JOBS[job](plain, data_dir), SqlResults(data_dir)[job])


def test_panel_write_shuffles_trades_once(plain, mostly_trades):
    assert (
        count_large_shuffles(plain, "position_panel", mostly_trades, "trade_ledger")
        == 1
    )


def test_final_sector_aggregation_parallelism_scales_with_day_count(
    plain, mostly_trades, monkeypatch
):
    min_tasks = 24
    for limit_name in ("DAYS_PER_TASK", "DAYS_PER_LANE"):
        monkeypatch.setattr(
            f"holdbook.operators.lanes.{limit_name}", INVESTORS * DAYS // min_tasks
        )
    result_df = JOBS["sector_returns"](plain, mostly_trades)
    assert result_df.rdd.getNumPartitions() >= min_tasks
    assert_same_rows(result_df, SqlResults(mostly_trades)["sector_returns"])
