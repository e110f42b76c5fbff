"""Unit tests for column expressions on hand-picked values. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from math import inf, nan

import pytest

from holdbook.functions import cells, dates, finance, numbers
from holdbook.sources.json_text import parse_json


@pytest.fixture
def evaluate(spark):
    def apply(function, inputs, sql_type="string", **options):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {sql_type}")
        return [row[0] for row in df.select(function("x", **options)).collect()]

    return apply


def test_parse_number_is_strict(evaluate):
    valid = {"12": 12, "-1.5": -1.5, "+.5": 0.5, "5.": 5, "1E3": 1000, "1e-999": 0}
    invalid = [
        "",
        ".",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1\n",
        "５",
        None,
    ]
    assert evaluate(cells.parse_number, valid) == list(valid.values())
    assert set(evaluate(cells.parse_number, invalid)) == {None}


def test_space_grouping_accepts_only_ascii_spaces(evaluate):
    inputs = ["1 234,50", "1\u00a0234,50", "1.234,50"]
    assert evaluate(cells.parse_number, inputs, decimal=",", grouping=" ") == [
        1234.5,
        None,
        None,
    ]


def test_clean_cell_trims_whitespace_and_nulls_missing_values(evaluate):
    assert evaluate(cells.clean_cell, ["\t a b ", " NA", "na", " "]) == [
        "a b",
        None,
        "na",
        None,
    ]


@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (cells.parse_iso_date, "2024-02-29", ["2023-02-29", "2024-2-29", "0000-01-01"]),
        (
            cells.parse_day_first_date,
            "29.2.2024",
            ["30.2.2024", "29.2.24", "2024-02-29"],
        ),
        (
            cells.parse_timestamp_date,
            "2024-02-29 23:59:59",
            ["2024-02-29 24:00:00", "2024-02-29"],
        ),
    ],
)
def test_date_parsers_reject_invalid_dates_and_formats(evaluate, reader, good, bad):
    assert evaluate(reader, [good, *bad]) == [date(2024, 2, 29), *[None] * len(bad)]


def test_non_finite_numbers_become_null(evaluate):
    assert evaluate(numbers.finite, [1.0, nan, inf, -inf], "double") == [
        1,
        None,
        None,
        None,
    ]


def test_round_half_even_tolerates_floating_point_error(evaluate):
    inputs = [1.005, 1.015, 2.675, 0.1250000001, 0.125001, -0.004]
    rounded = evaluate(numbers.round_half_even, inputs, "double", places=2)
    assert list(map(str, rounded)) == ["1.0", "1.02", "2.68", "0.12", "0.13", "0.0"]


def test_amount_formats(evaluate):
    inputs = [-1234567.5, 1000.0, 0.05, 0.0, None]
    expected = ["-1 234 567,5", "1 000", "0,05", "0", None]
    assert evaluate(numbers.format_amount, inputs, "double") == expected
    assert evaluate(numbers.plain_decimal, [12345678.9, 100.0], "double") == [
        "12345678.9",
        "100",
    ]


def test_annualized_return_requires_at_least_250_days(evaluate):
    rates = evaluate(
        lambda days: finance.annualized_pct("1.1D", days), [249, 250, 730], "int"
    )
    assert rates == [
        None,
        pytest.approx(14.8772, abs=1e-4),
        pytest.approx(4.8775, abs=1e-4),
    ]
    assert evaluate(finance.annualized_pct, [-0.5], "double", days_elapsed="300") == [
        None
    ]


def test_return_bands_include_lower_bound(evaluate):
    returns = [-100.1, -100.0, -1e-9, 9.99, 10.0, 5000.0, None]
    assert evaluate(finance.return_band, returns, "double") == [
        None,
        -100,
        0,
        0,
        10,
        100,
        None,
    ]


def test_subtract_months_clamps_to_month_end():
    assert dates.subtract_months(date(2024, 12, 31), 3) == date(2024, 9, 30)
    assert dates.subtract_months(date(2024, 5, 31), 3) == date(2024, 2, 29)
    assert dates.subtract_months(date(2024, 1, 15), 3) == date(2023, 10, 15)


def test_weekdays_between_matches_brute_force_count(spark):
    days = [date(1969, 12, 22) + timedelta(n) for n in range(24)]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in days for b in days if a < b], "a date, b date"
    )
    for a, b, actual in pairs_df.select(
        "a", "b", dates.weekdays_between("a", "b")
    ).collect():
        assert actual == sum(a < day < b and day.weekday() < 5 for day in days)


def test_parse_json_rejects_malformed_or_trailing_content(spark):
    valid = ['{"a": 1}', ' {"a": 1}\n', '{"a": 0, "a": 1}']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},0]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        "",
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed = (
        parse_json(df, "text", "parsed", "struct<a: int>").select("parsed.a").collect()
    )
    assert [row.a for row in parsed] == [1] * len(valid) + [None] * len(invalid)
