"""Safe arithmetic, rounding and number formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdbook.functions.columns import ColumnLike, as_column

# EUR amounts that net to zero leave a floating-point error below this threshold.
ZERO_TOLERANCE = 1e-6
# Amounts of a tenth of a cent or less are not used as denominators.
MIN_AMOUNT = 0.001


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    value = as_column(value)
    return F.when((value > -math.inf) & (value < math.inf), value)


def safe_divide(
    numerator: ColumnLike, divisor: ColumnLike, tolerance: float = ZERO_TOLERANCE
) -> Column:
    """Divide, returning null when the divisor is within ``tolerance`` of zero."""
    divisor = as_column(divisor)
    return F.when(
        F.abs(divisor) > tolerance, F.try_divide(as_column(numerator), divisor)
    )


def divide_by_amount(value: ColumnLike, amount: ColumnLike) -> Column:
    """Divide ``value`` by a EUR ``amount``, or return null unless ``amount > MIN_AMOUNT``."""
    amount = as_column(amount)
    return F.when(amount > MIN_AMOUNT, F.try_divide(as_column(value), amount))


def to_micro_units(value: ColumnLike) -> Column:
    """Convert ``value`` to whole millionths, the precision used for comparisons."""
    return F.rint(as_column(value) * 1e6)


def to_minor_units(value: ColumnLike, places: int) -> Column:
    """Convert ``value`` to whole minor units, such as cents when ``places`` is 2.

    Rounds to six decimals first so floating-point error cannot decide a tie, then rounds
    half to even. Adding 0.0 normalizes negative zero.
    """
    return F.rint(to_micro_units(value) / 10.0 ** (6 - places)) + 0.0


def round_half_even(value: ColumnLike, places: int) -> Column:
    """Round ``value`` for reporting, using the same rule as :func:`to_minor_units`."""
    return to_minor_units(value, places) / 10.0**places


def plain_decimal(value: ColumnLike) -> Column:
    """Format a number with up to two decimals, e.g. ``-1234567.5``."""
    return F.call_function("format_number", as_column(value), F.lit("0.##"))


def format_amount(value: ColumnLike) -> Column:
    """Format a number with digit grouping and up to two decimals, e.g. ``-1 234 567,5``."""
    formatted = F.call_function("format_number", as_column(value), F.lit("#,##0.##"))
    return F.translate(formatted, ",.", " ,")
