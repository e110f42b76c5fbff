"""Date arithmetic, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdbook.functions.columns import ColumnLike, as_column

_SECONDS_PER_DAY = 86_400
_REFERENCE_MONDAY = date(1970, 1, 5)


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return date(year, month_index + 1, min(day.day, last_day))


def year_start(day: date) -> date:
    return date(day.year, 1, 1)


def in_date_range(day: ColumnLike, start: date | None, end: date | None) -> Column:
    """Check whether ``day`` is in the inclusive range. A bound of ``None`` is open-ended."""
    day = as_column(day)
    condition = day.isNotNull()
    if start is not None:
        condition &= day >= date_literal(start)
    if end is not None:
        condition &= day <= date_literal(end)
    return condition


def epoch_seconds_to_date(seconds: ColumnLike) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / _SECONDS_PER_DAY).try_cast("int")
    )


def _weekdays_before(day: Column) -> Column:
    days = F.datediff(day, date_literal(_REFERENCE_MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def weekdays_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the weekdays (Monday to Friday) strictly between two distinct dates."""
    first_day = F.date_add(as_column(start), 1)
    return (_weekdays_before(as_column(end)) - _weekdays_before(first_day)).cast("int")
