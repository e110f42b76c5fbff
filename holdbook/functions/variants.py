"""Typed accessors for JSON parsed as variants. A field of the wrong type returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdbook.functions.cells import parse_iso_date, parse_number
from holdbook.functions.columns import ColumnLike, as_column


def _get_field(parent: ColumnLike, path: str, sql_type: str) -> Column:
    return F.try_variant_get(as_column(parent), f"$.{path}", sql_type)


def scalar_fields(fields: ColumnLike) -> Column:
    """Convert a map of variants to a map of strings, dropping nulls, objects and arrays."""
    scalars = F.map_filter(
        as_column(fields),
        lambda _, value: ~F.schema_of_variant(value).rlike("^(?:VOID|OBJECT|ARRAY)"),
    )
    return scalars.cast("map<string, string>")


def as_string(value: ColumnLike) -> Column:
    """Return the variant's value if it is a JSON string."""
    value = as_column(value)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_string_field(parent: ColumnLike, path: str) -> Column:
    """Return the field at ``path`` if it is a JSON string."""
    return as_string(_get_field(parent, path, "variant"))


def get_number_field(parent: ColumnLike, path: str) -> Column:
    """Return the field at ``path`` if it is a finite number, quoted or unquoted."""
    return parse_number(_get_field(parent, path, "string"))


def get_date_field(parent: ColumnLike, path: str) -> Column:
    """Return the field at ``path`` if it is a valid ISO date such as ``2025-01-03``."""
    return parse_iso_date(_get_field(parent, path, "string"))
