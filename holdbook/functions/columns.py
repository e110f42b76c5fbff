"""Column helpers shared by the other expression modules."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A column, or a SQL expression such as a column name or "quantity * price".
ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def lookup_by_index(values: Iterable[int], index: Column) -> Column:
    """Return ``values[index]``, embedding the values in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")[index]


def case_when(selector: ColumnLike, branches: Mapping[str, ColumnLike]) -> Column:
    """Return the branch whose key equals ``selector``, or null if none matches."""
    selector = as_column(selector)
    case_expr = F
    for key, value in branches.items():
        case_expr = case_expr.when(selector == key, as_column(value))
    return case_expr


def recode(value: ColumnLike, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``value`` in a small static mapping, returning null for unmapped values."""
    return case_when(value, {key: F.lit(result) for key, result in mapping.items()})
