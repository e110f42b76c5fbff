"""Tests for the command-line interface."""

from __future__ import annotations

import inspect

from holdbook import cli
from holdbook.catalog import JOBS
from tests.tables import action, bar, day, trade, values


def test_every_job_parameter_has_an_option():
    non_option_params = {"spark", "data_dir", "selection", "fetcher"}
    for job in JOBS.values():
        assert set(inspect.signature(job).parameters) <= {
            *cli._OPTIONS,
            *non_option_params,
        }


def test_options_are_passed_to_job(spark, make_tables, tmp_path):
    data_dir = make_tables(
        trade_ledger=[
            trade(1, 1, -10),
            trade(1, 1, -10, "B", financial_institution="bank"),
        ],
        price_bars=[bar(1, 10), bar(3, 20), bar(1, 10, "B")],
        corporate_actions=[action(3, "dividend", 5)],
    )
    options = (
        f"--as-of {day(3)} --start {day(2)} --institutions broker --dividends ignored"
    )
    cli.main(
        ["twr_selection", data_dir, *options.split(), "--output", str(tmp_path / "out")]
    )
    twr_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(twr_df, "panel_date", "twr_index") == [(day(2), 100), (day(3), 200)]


def test_prints_result_when_output_is_omitted(spark, make_tables, capsys):
    cli.main(
        ["ticker_universe", make_tables(trade_ledger=[trade(1, 1, ticker="GC.COMM")])]
    )
    assert "bullion" in capsys.readouterr().out
