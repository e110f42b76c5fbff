"""Strict parsing of JSON stored in a string column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdbook.operators.rows import block_filter_pushdown


def struct_type(field_types: Mapping[str, str]) -> str:
    """Build a SQL struct type from a mapping of field names to types."""
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in field_types.items())
    return f"struct<{fields}>"


def parse_json(
    df: DataFrame, input_col: str, output_col: str, sql_type: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, which is null unless it is valid ``sql_type`` JSON.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the
    text is wrapped in an array with its own hash as the second element. The hash is only
    found at that index if the text was exactly one JSON value.

    Objects with duplicate keys are parsed only if the session allows them; see
    :func:`holdbook.session.allow_duplicate_json_keys`.
    """
    wrapped_expr = f"try_parse_json(concat('[', {input_col}, ',', xxhash64({input_col}), ']')) AS sealed"
    hash_matches = f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({input_col})"
    value_expr = f"if({hash_matches}, try_variant_get(sealed, '$[0]', '{sql_type}'), NULL) AS {output_col}"
    return block_filter_pushdown(
        df.selectExpr("*", wrapped_expr).selectExpr(*df.columns, value_expr), output_col
    )
