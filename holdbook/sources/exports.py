"""Parse the text cells of trade exports into typed columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.defaults import BANK, BROKER, FUND_HOUSE, VAULT
from holdbook.functions.cells import (
    clean_cell,
    parse_day_first_date,
    parse_iso_date,
    parse_number,
    parse_timestamp_date,
)
from holdbook.functions.columns import case_when, recode
from holdbook.operators.rows import block_filter_pushdown
from holdbook.schemas import BROKER_EXPORTS, EXPORT_TEXT_COLUMNS


class LocaleFormat(NamedTuple):
    """An institution's date and number format."""

    read_date: Callable[[str], Column]
    decimal: str = "."
    grouping: str = ""


INSTITUTION_FORMATS = {
    BROKER: LocaleFormat(parse_iso_date, decimal=",", grouping=" "),
    BANK: LocaleFormat(parse_day_first_date, decimal=","),
    FUND_HOUSE: LocaleFormat(parse_iso_date),
    VAULT: LocaleFormat(parse_timestamp_date),
}
INSTITUTIONS = tuple(INSTITUTION_FORMATS)
NUMERIC_FIELDS = ("quantity", "price", "rate", "fee", "total")


def parse_export_fields(
    df: DataFrame, institutions: Sequence[str] = INSTITUTIONS
) -> DataFrame:
    """Replace the text cells with typed columns and count parse failures in ``bad_cells``.

    Dates and numbers are parsed using the format of the row's ``institution``, and are null
    if it is not in ``institutions``. Other columns are passed through.
    """
    formats = {name: INSTITUTION_FORMATS[name] for name in institutions}
    separators = {
        "decimal_mark": recode(
            "institution", {name: fmt.decimal for name, fmt in formats.items()}
        ),
        "grouping_mark": recode(
            "institution", {name: fmt.grouping for name, fmt in formats.items()}
        ),
    }
    date_exprs = {name: fmt.read_date("date_text") for name, fmt in formats.items()}
    typed_df = df.withColumns(
        {cell: clean_cell(cell) for cell in EXPORT_TEXT_COLUMNS} | separators
    ).withColumns(
        {
            "transaction_date": case_when("institution", date_exprs),
            **{
                name: parse_number(f"{name}_text", *map(F.expr, separators))
                for name in NUMERIC_FIELDS
            },
        }
    )
    cell_to_field = {
        "date_text": "transaction_date",
        **{f"{f}_text": f for f in NUMERIC_FIELDS},
    }
    failure_exprs = (
        f"int({cell} IS NOT NULL AND {field} IS NULL)"
        for cell, field in cell_to_field.items()
    )
    return block_filter_pushdown(typed_df, "transaction_date", "total").selectExpr(
        *(name for name in df.columns if name not in EXPORT_TEXT_COLUMNS),
        "transaction_date",
        "symbol",
        "event_text AS event_label",
        "currency",
        *NUMERIC_FIELDS,
        f"{' + '.join(failure_exprs)} AS bad_cells",
    )


def parse_export_rows(
    exports_df: DataFrame, institutions: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate and parse export rows, optionally filtered to ``institutions``.

    A redelivered row has the same ``export_id`` and ``row_seq``, so separate fills with
    identical values are both kept.
    """
    if institutions is not None:
        exports_df = exports_df.filter(F.col("institution").isin(*institutions))
    return parse_export_fields(
        exports_df.drop("landed_at").distinct(), institutions or INSTITUTIONS
    )


def get_malformed_rows(exports_df: DataFrame) -> DataFrame:
    """Return the raw rows that have at least one unparseable cell."""
    raw_df = exports_df.withColumn("received", F.struct(*BROKER_EXPORTS.columns))
    return (
        parse_export_fields(raw_df)
        .filter("bad_cells > 0")
        .select("received.*", "bad_cells")
        .distinct()
    )
