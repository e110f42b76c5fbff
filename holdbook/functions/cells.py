"""Strict parsers for text cells. Malformed input returns null and never raises.

Spark's casts also accept values such as ``1d``, ``0x1p3`` or ``2024-1``, which indicate corrupt
data in an export. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdbook.functions.columns import ColumnLike, as_column
from holdbook.functions.numbers import finite

_NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"^([+-]?\d+)(?:\.0*)?\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d\z"
_DAY_FIRST_DATE_PATTERN = rf"^(\d\d?)\.(\d\d?)\.({_YEAR_PATTERN})\z"
_TIMESTAMP_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# A decimal or grouping separator, given as a literal or as a per-row column.
Marker = str | Column

# Placeholders that exports use for missing values.
NULL_MARKERS = ("", "NA")


def trim_cell(text: ColumnLike) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(as_column(text), F.lit(" \t"))


def clean_cell(text: ColumnLike) -> Column:
    """Trim a cell and convert missing-value markers to null."""
    return reduce(F.nullif, map(F.lit, NULL_MARKERS), trim_cell(text))


def normalize_whitespace(text: ColumnLike) -> Column:
    """Collapse and trim whitespace, returning null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(as_column(text), r"\s+", " ")), F.lit(""))


def parse_number(
    text: ColumnLike, decimal: Marker | None = None, grouping: Marker | None = None
) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent.

    The ``grouping`` separator is removed first, then ``decimal`` is replaced with a point.
    """
    text = as_column(text)
    if grouping is not None:
        text = F.replace(text, F.lit(grouping))
    if decimal is not None:
        text = F.replace(text, F.lit(decimal), F.lit("."))
    return finite(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def parse_integer(text: ColumnLike) -> Column:
    """Parse a whole number as a bigint."""
    return F.regexp_extract(as_column(text), _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a valid ISO date such as ``2025-01-03``."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: ColumnLike) -> Column:
    """Parse a valid day-first date such as ``3.1.2025`` or ``03.01.2025``."""
    text = as_column(text)
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), year_first.try_cast("date"))


def parse_timestamp_date(text: ColumnLike) -> Column:
    """Extract the date from a valid timestamp such as ``2025-01-03 14:05:09``."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))
