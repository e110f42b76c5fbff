"""Round-trip tests for workbooks built from known cells. The corrupt files are synthetic."""

from __future__ import annotations

import io
import zipfile
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape
from holdbook.plans import ledger, market
from holdbook.schemas import LOADED_LOOKUPS
from holdbook.sources.store import TableStore
from tests.tables import make_eod_file, write_landing_file, make_lookup, values

STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="d.m.yyyy"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
    <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def make_xlsx_archive(
    sheet_xml: str, shared_strings_xml: str = "", settings_xml: str = ""
) -> bytes:
    """Build an XLSX archive whose first sheet is stored as sheet2.xml."""
    parts = {
        "xl/workbook.xml": f'{settings_xml}<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>',
        "xl/_rels/workbook.xml.rels": '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/>',
        "xl/worksheets/sheet1.xml": "<sheetData><row><c><v>0</v></c></row></sheetData>",
        "xl/worksheets/sheet2.xml": f"<sheetData>{sheet_xml}</sheetData>",
        "xl/sharedStrings.xml": shared_strings_xml,
        "xl/styles.xml": STYLES_XML,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(
                name, f'<part xmlns="urn:main" xmlns:r="urn:links">{content}</part>'
            )
    return buffer.getvalue()


def make_workbook(*rows: list) -> bytes:
    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'<c s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return make_xlsx_archive(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def make_workbook_upload(
    content: bytes | None, institution: str = "fund_house"
) -> dict:
    return {
        "investor_id": 1,
        "institution": institution,
        "file_name": "x",
        "file_bytes": content,
    }


def test_cells_round_trip_and_corrupt_files_are_reported(spark, make_tables, warehouse):
    valid_file = make_workbook(
        ["A", " ", "B", "B "], ["x", 2, date(2024, 5, 6), " "], [None, None, None, "y"]
    )
    corrupt_files = [
        None,
        b"<html>Session ended</html>",
        valid_file[:200],
        make_xlsx_archive("<row><c><v>1</v></c>"),
    ]
    data_dir = make_tables(
        workbook_files=[
            make_workbook_upload(content) for content in (valid_file, *corrupt_files)
        ]
    )
    assert values(ledger.workbook_cells_read(spark, data_dir, warehouse)) == [
        (1, 1, 1, "A", "text", "x", None, None),
        (1, 1, 2, "...2", "number", None, 2, None),
        (1, 1, 3, "B...3", "date", None, None, date(2024, 5, 6)),
        (1, 2, 4, "B...4", "text", "y", None, None),
    ]
    unreadable_df = TableStore(spark, warehouse).published("unreadable_workbooks")
    assert values(unreadable_df, "workbook_id") == [(2,), (3,), (4,), (5,)]


def test_lookups_are_imported_by_header_and_used_by_refresh_jobs(
    spark, make_tables, warehouse
):
    order = {
        "row_seq": 1,
        "investor_id": 1,
        "institution": "fund_house",
        "symbol": "old",
    }
    data_dir = make_tables(
        ticker_lookups=[
            make_lookup("symbol_map", "old", "stale"),
            make_lookup("etf", "E"),
        ],
        broker_exports=[{**order, "date_text": "2024-01-02", "total_text": "-5"}],
        feed_files=[make_eod_file({1: 7}, "OIL")],
    )
    symbol_map_rows = [
        ["note", "correct", "orig"],
        ["x", None, "old"],
        [],
        [None, " new\t", "old"],
    ]
    symbol_map_rows += [
        [None, "no key"],
        [None, "too late", "old"],
        [None, "7203.T", 7203],
    ]
    write_landing_file(
        Path(data_dir, "lookups/symbol_map.xlsx"), make_workbook(*symbol_map_rows)
    )
    write_landing_file(
        Path(data_dir, "lookups/commodity/1.xlsx"),
        make_workbook(["ticker", "name"], ["GAS", "Gas"]),
        1,
    )
    write_landing_file(
        Path(data_dir, "lookups/commodity/2.xlsx"),
        make_workbook(["ticker", "name"], ["OIL"]),
        2,
    )
    expected_rows = [
        ("commodity", 1, "OIL", None, True),
        ("symbol_map", 1, "old", None, False),
        ("symbol_map", 3, "old", "new", True),
        ("symbol_map", 5, "old", "too late", False),
        ("symbol_map", 6, "7203", "7203.T", True),
    ]
    assert (
        values(ledger.lookup_workbooks_import(spark, data_dir, warehouse))
        == expected_rows
    )
    assert values(ledger.ledger_upsert(spark, data_dir, warehouse), "ticker") == [
        ("new",)
    ]
    assert values(
        market.benchmark_bars_refresh(spark, data_dir, warehouse), "ticker"
    ) == [("OIL",)]

    write_landing_file(
        Path(data_dir, "lookups/symbol_map.xlsx"),
        make_workbook(["orig", "right"], ["a", "b"]),
        3,
    )
    write_landing_file(Path(data_dir, "lookups/commodity/3.xlsx"), "not a workbook", 3)
    assert (
        values(ledger.lookup_workbooks_import(spark, data_dir, warehouse))
        == expected_rows
    )
    store = TableStore(spark, warehouse)
    assert values(store.published("lookup_workbook_problems")) == [
        ("commodity", "BadZipFile: File is not a zip file"),
        ("symbol_map", "missing headers: correct"),
    ]
    assert store.read(LOADED_LOOKUPS).filter("list_name = 'etf'").count() == 1
