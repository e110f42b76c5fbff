"""Parsers for market data feed files.

Each parser takes rows of the ``feed_files`` table, one whole file per row, and splits them
inside the JVM. Failed or malformed files produce no rows; :func:`find_invalid_files` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.functions.cells import (
    parse_day_first_date,
    parse_iso_date,
    parse_number,
    trim_cell,
)
from holdbook.functions.columns import case_when, recode
from holdbook.functions.numbers import finite
from holdbook.operators.joins import with_group_totals
from holdbook.operators.rows import keep_last, union_by_name
from holdbook.operators.timeseries import date_ordered_window
from holdbook.schemas import ADJUSTED_CLOSE_COLUMNS, BAR_NUMERIC_COLUMNS, BAR_KEY

EOD = "eod"
DIVIDENDS = "div"
SPLITS = "splits"
NAV = "nav"
EXCHANGE = "exchange"

# The expected header of each CSV feed. The last line of these files is a trailer, not data.
FEED_HEADERS = {
    EOD: "Date,Open,High,Low,Close,Adjusted_close,Volume",
    DIVIDENDS: "Date,Dividends",
    SPLITS: 'Date,"Stock Splits"',
}

# Fund NAV files are named "<ticker>_exc.csv", exchange downloads "_SSE123_2025-01-10 (2).csv".
NAV_FILE_SUFFIX = "_exc.csv"
_EXCHANGE_FILE_NAME_PATTERN = r"^_SSE\d+_(\d{4}-\d\d-\d\d)(?: \((\d{1,9})\))?\.csv\z"

_LINES_EXPR = r"split(body, '\r?\n')"
TURNOVER_EXPR = "trading_volume * closing_price AS turnover"
_CLOSE_AS_ADJUSTED_EXPRS = tuple(
    f"closing_price AS {name}" for name in ADJUSTED_CLOSE_COLUMNS
)


def _get_cell(position: int) -> Column:
    """Return the trimmed cell at a 1-based position, or null if the line has too few cells."""
    return trim_cell(f"get(cells, {position - 1})")


def _split_lines(
    files: DataFrame, lines_expr: str, line_offset: int, separator: str
) -> DataFrame:
    lines_df = files.selectExpr("*", f"posexplode({lines_expr}) AS (at, line)")
    cells_expr = f"split(line, '{separator}') AS cells"
    return lines_df.selectExpr("*", f"at + {line_offset + 1} AS line_no", cells_expr)


def _has_expected_header() -> Column:
    first_line = F.regexp_replace(F.substring_index("body", "\n", 1), r"\r\z", "")
    return first_line == recode("feed", FEED_HEADERS)


def _extract_data_lines(files: DataFrame, *feeds: str) -> DataFrame:
    """Return the lines between the header and trailer, ignoring a trailing newline."""
    valid_df = files.filter(F.col("feed").isin(*feeds) & _has_expected_header())
    line_count_expr = r"greatest(size(lines) - 2 - int(endswith(body, '\n')), 0)"
    return _split_lines(
        valid_df.selectExpr("*", f"{_LINES_EXPR} AS lines"),
        f"slice(lines, 2, {line_count_expr})",
        1,
        ",",
    )


def end_of_day_bars(files: DataFrame) -> DataFrame:
    """Parse end-of-day files into one bar per line with a valid date, keeping duplicates."""
    parsed_df = _extract_data_lines(files, EOD).select(
        "file_id",
        "line_no",
        "ticker",
        parse_iso_date(_get_cell(1)).alias("price_date"),
        parse_number(_get_cell(2)).alias("opening_price"),
        parse_number(_get_cell(3)).alias("highest_price"),
        parse_number(_get_cell(4)).alias("lowest_price"),
        parse_number(_get_cell(5)).alias("closing_price"),
        parse_number(_get_cell(6)).alias("closing_adjusted_price"),
        parse_number(_get_cell(7)).alias("trading_volume"),
    )
    return (
        parsed_df.filter("price_date IS NOT NULL")
        .selectExpr("*", "closing_adjusted_price AS adjusted_dividends_price")
        .selectExpr("file_id", "line_no", *BAR_KEY, *BAR_NUMERIC_COLUMNS, TURNOVER_EXPR)
    )


def announced_actions(files: DataFrame) -> DataFrame:
    """Parse the valid lines of dividend and split files into corporate actions.

    A split is announced as ``new/old`` shares and stored as old shares per new share.
    """
    new_shares, old_shares = (
        parse_number(trim_cell(f"get(shares, {i})")) for i in (0, 1)
    )
    value_by_feed = {
        DIVIDENDS: parse_number(_get_cell(2)),
        SPLITS: F.when(
            F.expr("size(shares) = 2"), finite(F.try_divide(old_shares, new_shares))
        ),
    }
    lines_df = _extract_data_lines(files, DIVIDENDS, SPLITS).withColumn(
        "shares", F.split(_get_cell(2), "/")
    )
    return lines_df.select(
        "file_id",
        "line_no",
        "ticker",
        parse_iso_date(_get_cell(1)).alias("transaction_date"),
        recode("feed", {DIVIDENDS: "dividend", SPLITS: "split"}).alias("action_kind"),
        case_when("feed", value_by_feed).alias("action_value"),
    ).filter("transaction_date IS NOT NULL AND action_value > 0")


def fund_navs(files: DataFrame) -> DataFrame:
    """Parse fund NAV files into one bar per line with a valid date. Funds only have a close."""
    nav_files_df = files.filter(
        (F.col("feed") == NAV) & F.col("file_name").endswith(NAV_FILE_SUFFIX)
    )
    funds_df = nav_files_df.withColumn(
        "ticker", F.expr(f"left(file_name, length(file_name) - {len(NAV_FILE_SUFFIX)})")
    )
    parsed_df = _split_lines(funds_df, _LINES_EXPR, 0, ";").select(
        "file_id",
        "line_no",
        "ticker",
        parse_day_first_date(_get_cell(1)).alias("price_date"),
        parse_number(_get_cell(2), decimal=",").alias("closing_price"),
    )
    return parsed_df.filter("price_date IS NOT NULL").selectExpr(
        "*", *_CLOSE_AS_ADJUSTED_EXPRS
    )


def _parse_download_date() -> Column:
    return parse_iso_date(F.regexp_extract("file_name", _EXCHANGE_FILE_NAME_PATTERN, 1))


def _has_valid_file_name() -> Column:
    """Return whether the file name matches its feed's convention, or null if the feed has none."""
    is_nav_name = F.col("file_name").endswith(NAV_FILE_SUFFIX)
    return case_when(
        "feed", {NAV: is_nav_name, EXCHANGE: _parse_download_date().isNotNull()}
    )


def _get_exchange_downloads(files: DataFrame) -> DataFrame:
    copy_suffix = F.regexp_extract(
        "file_name", _EXCHANGE_FILE_NAME_PATTERN, 2
    ).try_cast("int")
    version_columns = {
        "file_date": _parse_download_date(),
        "copy_number": F.coalesce(copy_suffix + 1, F.lit(1)),
    }
    downloads_df = files.filter(
        f"feed = '{EXCHANGE}' AND body IS NOT NULL"
    ).withColumns(version_columns)
    return downloads_df.filter("file_date IS NOT NULL")


def get_latest_downloads(files: DataFrame) -> DataFrame:
    """Return the latest exchange download for each ticker, with a sortable ``version``.

    The ordering matches :func:`classify_exchange_versions`.
    """
    version = F.expr("array(unix_date(file_date), copy_number, file_id)")
    return keep_last(
        _get_exchange_downloads(files).withColumn("version", version),
        ["ticker"],
        "version",
    )


def classify_exchange_versions(files: DataFrame) -> DataFrame:
    """Flag each exchange download as its ticker's oldest, newest or superseded version.

    Downloads are ordered by file name date, then browser-added copy number, then arrival.
    """
    downloads_df = _get_exchange_downloads(files).select(
        "file_id", "ticker", "file_date", "copy_number"
    )
    version_expr = "struct(file_date, copy_number, file_id)"
    return with_group_totals(
        downloads_df,
        ["ticker"],
        f"min({version_expr}) AS oldest",
        f"max({version_expr}) AS newest",
    ).selectExpr(
        *downloads_df.columns,
        "file_id = oldest.file_id AS is_oldest",
        "file_id = newest.file_id AS is_newest",
        "file_id <> newest.file_id AS is_superseded",
    )


def derive_open_from_previous_close(bars_df: DataFrame) -> DataFrame:
    """Set each bar's open to the ticker's previous close, dropping bars without one."""
    previous_close = F.lag("closing_price").over(
        date_ordered_window(["ticker"], "price_date")
    )
    return bars_df.withColumn("opening_price", previous_close).filter(
        "opening_price IS NOT NULL"
    )


def _parse_exchange_lines(downloads_df: DataFrame, lineage_column: str) -> DataFrame:
    lines_df = _split_lines(downloads_df, _LINES_EXPR, 0, ";")
    parsed_df = lines_df.filter("line_no > 2").select(
        lineage_column,
        "line_no",
        "ticker",
        parse_iso_date(_get_cell(1)).alias("price_date"),
        parse_number(_get_cell(2), decimal=",").alias("highest_price"),
        parse_number(_get_cell(3), decimal=",").alias("lowest_price"),
        parse_number(_get_cell(4), decimal=",").alias("closing_price"),
        parse_number(trim_cell("replace(get(cells, 5), ',')")).alias("trading_volume"),
    )
    return parsed_df.filter("price_date IS NOT NULL")


def parse_exchange_bars(downloads_df: DataFrame) -> DataFrame:
    """Parse :func:`get_latest_downloads` output into one versioned bar per ticker and date.

    The files have no opening price, so it is derived from the previous close.
    """
    parsed_df = _parse_exchange_lines(downloads_df, "version")
    bars_df = derive_open_from_previous_close(keep_last(parsed_df, BAR_KEY, "line_no"))
    return bars_df.selectExpr("*", *_CLOSE_AS_ADJUSTED_EXPRS).select(
        *BAR_KEY, *BAR_NUMERIC_COLUMNS, "version"
    )


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the files that produce no parsed rows, each with a ``reason``.

    A complete dividend or split file without data lines is valid: it means there were no
    corporate actions.
    """
    parsed_df = union_by_name(
        parse(files) for parse in (end_of_day_bars, announced_actions, fund_navs)
    )
    return find_files_without_rows(find_potentially_invalid_files(files), parsed_df)


def find_files_without_rows(files: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the files that have no rows in ``parsed_df``."""
    return files.join(parsed_df.select("file_id").distinct(), "file_id", "left_anti")


def find_potentially_invalid_files(files: DataFrame) -> DataFrame:
    """Return the candidates for :func:`find_invalid_files`.

    End-of-day, NAV and corporate action files are not parsed here and are assumed to have no rows.
    """
    body = F.col("body")
    has_data_line = body.rlike(r"\n[ \t]*[^\s][^\n]*\n(?!\z)")
    lacks_trailer = body.rlike(r"\A[^\n]*\s*\z|\n\d{4}-[^\n]*\s*\z")
    reason = (
        F.when(body.isNull(), "fetch failed")
        .when(~F.col("feed").isin(*FEED_HEADERS, NAV, EXCHANGE), "unknown feed")
        .when(~body.rlike(r"\S"), "empty file")
        .when(~_has_expected_header(), "unexpected header")
        .when(~_has_valid_file_name(), "unexpected file name")
        .when(F.col("feed").isin(NAV, EXCHANGE), "no dated line")
        .when(lacks_trailer & ~has_data_line, "cut off")
        .when(F.col("feed") == EOD, "no dated line")
        .when(has_data_line, "no usable line")
    )
    classified_df = files.select(
        "file_id", "feed", "ticker", "file_name", "fetch_error", reason.alias("reason")
    )
    exchange_lines_df = _parse_exchange_lines(_get_exchange_downloads(files), "file_id")
    return find_files_without_rows(
        classified_df.filter("reason IS NOT NULL"), exchange_lines_df
    )
