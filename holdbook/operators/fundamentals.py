"""Extract company profiles, metrics and histories from versioned documents.

Batch deduplication is first-write-wins: later documents can add companies and periods but
never update existing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.functions.cells import parse_number
from holdbook.operators.joins import lookup_join
from holdbook.operators.positions import filter_valid_trades
from holdbook.operators.rows import keep_first, keep_last
from holdbook.operators.timeseries import asof_join
from holdbook.operators.wide import pack_items
from holdbook.schemas import COMPANY_FIGURES, POSITION_KEY
from holdbook.sources import documents

PERIOD_KEY = ("ticker", "period_date")
QUARTER_KEY = ("ticker", "statement_name", "period_date")

# Key ratios reported for each holding, mapped to their source figure names.
KEY_RATIOS = {
    "pe_trailing": "TrailingPE",
    "pe_forward": "ForwardPE",
    "price_to_sales": "PriceSalesTTM",
    "price_to_book": "PriceBookMRQ",
    "ev_sales": "EnterpriseValueRevenue",
    "ev_ebitda": "EnterpriseValueEbitda",
    "beta": "Beta",
    "market_cap": "MarketCapitalizationMln",
    "eps": "EarningsShare",
    "eps_diluted": "DilutedEpsTTM",
    "revenue_growth": "QuarterlyRevenueGrowthYOY",
    "earnings_growth": "QuarterlyEarningsGrowthYOY",
    "dividend_share": "DividendShare",
    "dividend_yield": "DividendYield",
    "insiders_ratio": "PercentInsiders",
    "institutions_ratio": "PercentInstitutions",
    "short_ratio": "ShortRatio",
}
# Key ratios that arrive as fractions and are reported as percentages.
KEY_PERCENTAGES = {
    "roe": "ReturnOnEquityTTM",
    "roa": "ReturnOnAssetsTTM",
    "operating_margin": "OperatingMarginTTM",
}


def extract_profiles(parsed_docs: DataFrame) -> DataFrame:
    """Return each ticker's profile from its first valid document."""
    return keep_first(
        documents.extract_profile_versions(parsed_docs), ["ticker"], "document_id"
    )


def earnings(parsed_docs: DataFrame) -> DataFrame:
    """Return one row per ticker and earnings period, taken entirely from its first document."""
    versions = documents.extract_earnings_versions(parsed_docs)
    return keep_first(versions, PERIOD_KEY, "document_id", "member_name").drop(
        "member_name"
    )


def extract_statement_quarters(
    parsed_docs: DataFrame, *, newest: bool = False
) -> DataFrame:
    """Return one row per statement quarter, taken entirely from one document.

    Uses the first document containing the quarter, or the latest if ``newest`` is true.
    """
    order_by = ("~document_id" if newest else "document_id", "member_name")
    return keep_first(
        documents.extract_statement_versions(parsed_docs), QUARTER_KEY, *order_by
    ).drop("member_name")


def extract_current_figures(parsed_docs: DataFrame) -> DataFrame:
    """Return one row per figure in each ticker's first valid document.

    If a figure appears in several sections, the first section takes precedence.
    """
    companies = keep_first(
        documents.extract_metric_versions(parsed_docs), ["ticker"], "document_id"
    )
    sections = companies.selectExpr(
        "ticker", "posexplode(sections) AS (section_no, section)"
    )
    raw_figures = sections.selectExpr(
        "ticker", "section_no", "explode(section) AS (figure_name, text)"
    )
    return (
        keep_first(raw_figures, ["ticker", "figure_name"], "section_no")
        .withColumn("figure_value", parse_number("text"))
        .select(
            "ticker",
            "figure_name",
            F.get(F.lit(list(documents.METRIC_SECTIONS)), "section_no").alias(
                "section_name"
            ),
            "figure_value",
            F.expr("if(figure_value IS NULL, text, NULL) AS figure_text"),
        )
    )


def pack_figures(figures: DataFrame, tickers: DataFrame) -> DataFrame:
    """Collect figures into maps for each of ``tickers``: numeric ``items`` and ``text_figures``.

    Map sizes are bounded because each company's figures come from a single document.
    """

    def collect_map(value_col: str) -> Column:
        entry = f"if({value_col} IS NULL, NULL, struct(figure_name, {value_col}))"
        return F.expr(f"map_from_entries(array_sort(collect_list({entry})))")

    return (
        tickers.select("ticker")
        .join(figures, "ticker", "left")
        .groupBy("ticker")
        .agg(
            F.expr("count(figure_name) AS figure_count"),
            collect_map("figure_text").alias("text_figures"),
            collect_map("figure_value").alias("items"),
        )
    )


def explode_line_items(quarters: DataFrame) -> DataFrame:
    """Explode statement quarters into long format, with one row per line item."""
    return quarters.selectExpr("*", "explode(items) AS (item_name, item_value)").select(
        *QUARTER_KEY,
        "item_name",
        "document_id",
        "filing_date",
        "currency_symbol",
        "item_value",
    )


def unpivot_figures(wide_df: DataFrame) -> DataFrame:
    """Unpivot stored figures to long format. Text figures get a null ``figure_value``."""
    nulled_text_figures = "transform_values(text_figures, (_, text) -> double(NULL))"
    return pack_items(wide_df, COMPANY_FIGURES.columns).selectExpr(
        "ticker",
        f"explode(map_concat(items, {nulled_text_figures})) AS (figure_name, figure_value)",
    )


def get_key_ratios(figures: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the key ratios for each position, omitting companies that have no figures."""
    scales = {**dict.fromkeys(KEY_RATIOS, 1), **dict.fromkeys(KEY_PERCENTAGES, 100)}
    ratios = figures.groupBy("ticker").agg(
        *(
            F.expr(
                f"max(if(figure_name = '{figure}', figure_value, NULL)) * {scales[c]} AS {c}"
            )
            for c, figure in {**KEY_RATIOS, **KEY_PERCENTAGES}.items()
        )
    )
    position_keys = positions.select(*POSITION_KEY).distinct()
    return lookup_join(position_keys, ratios, ["ticker"], "inner").select(
        *POSITION_KEY, *scales
    )


def join_earnings_asof(ledger: DataFrame, earnings_df: DataFrame) -> DataFrame:
    """As-of join each trade to the latest earnings published strictly before the trade date."""
    published = earnings_df.filter(
        "eps_actual IS NOT NULL AND report_date IS NOT NULL"
    ).select("ticker", "report_date", "period_date", "eps_actual", "surprise_percent")
    reports = keep_last(published, ["ticker", "report_date"], "period_date").selectExpr(
        "*", "date_add(report_date, 1) AS known_from"
    )
    trades = filter_valid_trades(ledger).select(
        "entry_id", *POSITION_KEY, "transaction_date"
    )
    return asof_join(
        trades, reports, ["ticker"], "transaction_date", "known_from"
    ).selectExpr(
        *trades.columns,
        "period_date",
        "report_date",
        "eps_actual",
        "surprise_percent",
        "datediff(transaction_date, report_date) AS days_since_report",
    )
