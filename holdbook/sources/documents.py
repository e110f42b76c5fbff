"""Readers for nested JSON documents of company fundamentals.

Each document is parsed once. The readers then extract narrow rows from it on the map side,
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.functions.cells import parse_iso_date, parse_number, parse_integer
from holdbook.functions.variants import (
    get_date_field,
    get_number_field,
    scalar_fields,
    get_string_field,
)
from holdbook.schemas import STATEMENT_NAMES
from holdbook.sources.json_text import parse_json, struct_type

# Maps each profile column to its source field in the document's "General" section.
PROFILE_TEXT_FIELDS = {
    "exchange_code": "Exchange",
    "address": "Address",
    "company_name": "Name",
    "exchange_country": "CountryName",
    "exchange_country_iso": "CountryISO",
    "sector": "Sector",
    "industry": "Industry",
    "sector_gic": "GicSector",
    "group_gic": "GicGroup",
    "industry_gic": "GicIndustry",
    "subindustry_gic": "GicSubIndustry",
}

# The sections that hold current metrics, in order of precedence, and the short-interest
# metrics that are read from "SharesStats" only.
METRIC_SECTIONS = ("Highlights", "Valuation", "Technicals", "SharesStats")
IGNORED_TECHNICALS = (
    "SharesShort",
    "SharesShortPriorMonth",
    "ShortRatio",
    "ShortPercent",
)

# Maps each numeric earnings column to its source field.
EARNINGS_NUMERIC_FIELDS = {
    "eps_actual": "epsActual",
    "eps_estimate": "epsEstimate",
    "eps_difference": "epsDifference",
    "surprise_percent": "surprisePercent",
}

# Metadata fields of a statement period; all other fields are line items.
PERIOD_METADATA_FIELDS = ("date", "filing_date", "currency_symbol")

# The schema of each section. A value that is not a JSON object is parsed as null.
_JSON_OBJECT_TYPE = "map<string, variant>"
SECTION_TYPES = {
    **dict.fromkeys(("General", *METRIC_SECTIONS), _JSON_OBJECT_TYPE),
    "Earnings": struct_type({"History": _JSON_OBJECT_TYPE}),
    "Financials": struct_type(
        dict.fromkeys(STATEMENT_NAMES, struct_type({"quarterly": _JSON_OBJECT_TYPE}))
    ),
}


def parse_documents(
    raw_df: DataFrame, sections: Iterable[str] = SECTION_TYPES
) -> DataFrame:
    """Parse each fetched body into a ``document``, with a rejection ``reason`` if it is invalid.

    Only the "General" section and the requested ``sections`` are kept.
    """
    schema = struct_type({name: SECTION_TYPES[name] for name in ("General", *sections)})
    reason_expr = """CASE
        WHEN NOT has_body THEN 'fetch failed'
        WHEN document IS NULL THEN 'not a JSON object'
        WHEN document.General IS NULL THEN 'no general section'
    END AS reason"""
    flagged_df = raw_df.selectExpr("*", "body IS NOT NULL AS has_body")
    parsed_df = parse_json(flagged_df, "body", "document", schema)
    return parsed_df.selectExpr("ticker", "document_id", "document", reason_expr)


def get_rejected_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected documents with their rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "document_id", "ticker", "reason"
    )


def _filter_valid_documents(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL")


def extract_profile_versions(parsed_df: DataFrame) -> DataFrame:
    """Extract the company profile from each valid document."""
    general_df = _filter_valid_documents(parsed_df).select(
        "ticker", "document_id", scalar_fields("document.General").alias("general")
    )
    return general_df.select(
        "ticker",
        "document_id",
        *(
            F.expr(f"general['{field}'] AS {name}")
            for name, field in PROFILE_TEXT_FIELDS.items()
        ),
        parse_integer("general['FullTimeEmployees']").alias("employees"),
        parse_iso_date("general['UpdatedAt']").alias("updated_at"),
    )


def extract_metric_versions(parsed_df: DataFrame) -> DataFrame:
    """Extract each valid document's metric ``sections`` as string maps, in order of precedence."""
    sections = {name: scalar_fields(f"document.{name}") for name in METRIC_SECTIONS}
    sections["Technicals"] = F.map_filter(
        sections["Technicals"], lambda name, _: ~name.isin(*IGNORED_TECHNICALS)
    )
    return _filter_valid_documents(parsed_df).select(
        "ticker", "document_id", F.array(*sections.values()).alias("sections")
    )


def _explode_dated_periods(history_df: DataFrame) -> DataFrame:
    """Explode ``periods``, keeping entries with a date field, since the map key may be wrong."""
    other_columns = [name for name in history_df.columns if name != "periods"]
    return (
        history_df.selectExpr(
            *other_columns, "explode_outer(periods) AS (member_name, period)"
        )
        .withColumn("period_date", get_date_field("period", "date"))
        .filter("period_date IS NOT NULL")
    )


def extract_earnings_versions(parsed_df: DataFrame) -> DataFrame:
    """Extract the earnings periods from each valid document, including those not yet reported."""
    history_df = _filter_valid_documents(parsed_df).selectExpr(
        "ticker", "document_id", "document.Earnings.History AS periods"
    )
    return _explode_dated_periods(history_df).select(
        "ticker",
        "period_date",
        "document_id",
        "member_name",
        get_date_field("period", "reportDate").alias("report_date"),
        get_string_field("period", "currency").alias("currency"),
        *(
            get_number_field("period", field).alias(name)
            for name, field in EARNINGS_NUMERIC_FIELDS.items()
        ),
    )


def extract_statement_versions(parsed_df: DataFrame) -> DataFrame:
    """Extract one row per valid document, statement and quarter, with its numeric ``items``."""
    stack_args = ", ".join(
        f"'{s}', document.Financials.{s}.quarterly" for s in STATEMENT_NAMES
    )
    stack_expr = (
        f"stack({len(STATEMENT_NAMES)}, {stack_args}) AS (statement_name, periods)"
    )
    history_df = _filter_valid_documents(parsed_df).selectExpr(
        "ticker", "document_id", stack_expr
    )
    numeric_values = F.transform_values(
        F.expr("try_cast(period AS map<string, string>)"),
        lambda _, text: parse_number(text),
    )
    line_items = F.map_filter(
        numeric_values,
        lambda name, value: value.isNotNull() & ~name.isin(*PERIOD_METADATA_FIELDS),
    )
    return _explode_dated_periods(history_df).select(
        "ticker",
        "statement_name",
        "period_date",
        "document_id",
        "member_name",
        get_date_field("period", "filing_date").alias("filing_date"),
        get_string_field("period", "currency_symbol").alias("currency_symbol"),
        line_items.alias("items"),
    )
