"""Small test tables covering every kind of dirty data that the jobs are expected to handle.

All names, addresses and malformed values here are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from math import inf, nan
from random import Random
from typing import Any

from holdbook.schemas import BAR_NUMERIC_COLUMNS, STATEMENT_NAMES
from tests.tables import (
    EOD_HEADER,
    FIRST_ARRIVAL,
    Row,
    make_feed_file,
    make_lookup,
    trade,
)

CURRENCIES = {
    "AAA.HE": "EUR",
    "BBB": "USD",
    "bbb": "USD",
    " BBB": "SEK",
    "CCC.LSE": "GBX",
    "KORI X.HE": "EUR",
    "EXC.HE": "EUR",
    "fund_a": "EUR",
    "GC.COMM": "USD",
    "Ünï😀": "EUR",
    "Ünï～": "EUR",
    "": "EUR",
    "UNPRICED": "EUR",
}
TICKERS = list(CURRENCIES)
BENCHMARKS = ["ATL400.INDX", "KJO20.INDX", "GC.COMM", "ZERO.INDX"]
BAD_DOUBLES = [None, nan, inf, -inf, 0.0, -3.0]
MALFORMED_NUMBERS = [
    "",
    "NA",
    "null",
    "1d",
    "0x1p3",
    "1e999",
    "NaN",
    "1.2.3",
    "５",
    "7\u00a0000",
    "3 €",
]
EDGE_CASE_NUMBERS = ["+.5", "5.", "-2E1", " 4\t", "0", "-0"]
MALFORMED_DATES = [
    "",
    "2024-02-30",
    "2024-1-5",
    "31.4.2024",
    "2024-06-01x",
    "2024-06-01 25:00:00",
]
ADDRESSES = [
    "12 Harbour Road, Springfield, IL, United States, 62701",
    "Satamakatu 7, Espoo, Finland, 02610",
    " One\tMill  Lane , Leeds, United Kingdom, LS1 4AB",
    "5 42nd Street, Floor 3, Albany, NY, United States, 12207",
    "Line one\nline 2, Espoo,\nFinland, 02610\n",
    "Espoo, Finland",
    ",,",
    "",
    None,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(self, default: Any, *edge_cases: Any, share: float = 0.9) -> Any:
        return default if self.random.random() < share else self.pick(edge_cases)

    def day(self, days_back: int = 430) -> date:
        return date(2025, 1, 12) - timedelta(self.random.randrange(days_back))

    def amount(self) -> float:
        return round(self.random.uniform(18, 22), 2)

    def number_text(self, decimal_sep: str = ".") -> str:
        valid_text = str(self.amount()).replace(".", decimal_sep)
        return self.mostly(
            valid_text, *MALFORMED_NUMBERS, *EDGE_CASE_NUMBERS, share=0.8
        )

    def json_number(self) -> Any:
        return self.mostly(
            self.pick([self.amount(), self.number_text()]), None, True, [1], {}, 12
        )

    def trade(self) -> Row:
        ticker = self.pick(TICKERS)
        quantity = self.pick([10.0, 10.0, -10.0, 2.5, 0.0])
        institution = (
            "fund_house"
            if ticker == "fund_a"
            else self.pick(["broker", "bank", "vault"])
        )
        return {
            "investor_id": self.pick([1, 1, 1, 2, 3, 4, 5, -6, 2**62]),
            "transaction_date": self.mostly(self.day(self.pick([20, 430, 430])), None),
            "ticker": self.mostly(ticker, None),
            "financial_institution": self.mostly(institution, "Broker", ""),
            "transaction_type": self.mostly(
                "buy" if quantity > 0 else "sell", None, "BUY"
            ),
            "transaction_currency": self.mostly(
                CURRENCIES[ticker], None, None, "eur", "USD"
            ),
            "quantity": self.mostly(quantity, *BAD_DOUBLES, 0.00001),
            "transaction_amount_eur": self.mostly(
                -quantity * self.amount(), *BAD_DOUBLES
            ),
        }

    def lone_trader(self, investor_id: int) -> list[Row]:
        """Generate trades that open a position, close it and reopen it, possibly much later."""
        opening_trade = {
            **self.trade(),
            "investor_id": investor_id,
            "transaction_date": self.day(),
        }
        return [
            {
                **opening_trade,
                "transaction_date": opening_trade["transaction_date"] + timedelta(days),
                "quantity": quantity,
                "transaction_amount_eur": -quantity * self.amount(),
            }
            for days, quantity in (
                (0, 4.0),
                (self.pick([1, 9]), -4.0),
                (self.pick([10, 380]), 4.0),
            )
        ]

    def bar(self, tickers: list[str]) -> Row:
        return {
            "ticker": self.pick(tickers),
            "price_date": self.mostly(self.day() - timedelta(self.pick([6, 12])), None),
            **{
                name: self.mostly(self.amount(), *BAD_DOUBLES, None, None)
                for name in BAR_NUMERIC_COLUMNS
            },
            "provisional": self.mostly(False, True, share=0.8),
        }

    def benchmark_bar(self) -> Row:
        row = self.bar(BENCHMARKS)
        level = 0.0 if row["ticker"] == "ZERO.INDX" else self.amount()
        return {
            **row,
            "adjusted_dividends_price": self.mostly(level, *BAD_DOUBLES[1:]),
            "series_kind": self.mostly("index", "commodity", "", "a/b"),
            "series_name": self.mostly(row["ticker"].title(), None),
        }

    def action(self) -> Row:
        kind = self.mostly(self.pick(["dividend", "dividend", "split"]), "", "Split")
        return {
            "ticker": self.pick(TICKERS),
            "transaction_date": self.mostly(self.day(self.pick([18, 430])), None),
            "action_kind": kind,
            "action_value": self.mostly(
                self.pick([0.5, 2.0, 1 / 3]), *BAD_DOUBLES, share=0.8
            ),
        }

    def export_row(self, row_seq: int) -> Row:
        trade_date = self.day(self.pick([15, 15, 100]))
        institution, date_text, decimal_sep, events = self.pick(
            [
                (
                    "broker",
                    f"{trade_date}",
                    ",",
                    ["OSTO", "MYYNTI", "YHTIÖIT. IRR JÄTTÖ", "osto"],
                ),
                (
                    "broker",
                    f" {trade_date}\t",
                    ", ",
                    ["PER LUNASTUS OTTO", "DESIM KIRJAUS OTTO"],
                ),
                (
                    "bank",
                    f"{trade_date.day}.{trade_date.month}.{trade_date.year}",
                    ",",
                    ["Osto", " myynti ", "OSINKO"],
                ),
                ("bank", f"{trade_date:%d.%m.%Y}", ".", ["OSTO", "MYYNTI"]),
                ("fund_house", f"{trade_date}", ".", [None]),
                (
                    "vault",
                    f"{trade_date} 23:59:59",
                    ".",
                    ["purchase", "sell", "storage_fee", "gift"],
                ),
                ("stranger", f"{trade_date}", ".", ["OSTO"]),
            ]
        )
        numeric_columns = (
            "quantity_text",
            "price_text",
            "rate_text",
            "fee_text",
            "total_text",
        )
        return {
            "export_id": row_seq % 7,
            "row_seq": row_seq,
            "investor_id": self.pick([1, 1, 2, 99]),
            "institution": institution,
            "landed_at": FIRST_ARRIVAL + timedelta(hours=self.random.randrange(99)),
            "date_text": self.mostly(date_text, None, *MALFORMED_DATES),
            "symbol": self.mostly(
                self.pick(["AAA", "BBB", "OLD", "NEW", "fund_a"]), None, "NA"
            ),
            "event_text": self.mostly(self.pick(events), None, ""),
            "currency": self.pick(["EUR", "EUR", "USD", "GBX", " EUR", "eur", None]),
            **{
                name: self.mostly("", "-", share=0.8) + self.number_text(decimal_sep)
                for name in numeric_columns
            },
        }

    def rate(self) -> Row:
        return {
            "symbol": self.mostly(
                self.pick(["ECB/EURUSD", "ECB/EURGBP"]), "ECB/EURSEK", "EURUSD"
            ),
            "rate_date": self.day(400),
            "fx_value": self.mostly(self.amount() / 20, *BAD_DOUBLES),
        }

    def file(self) -> Row:
        def make_date(date_format: str = "%Y-%m-%d") -> str:
            return self.mostly(
                self.day(25).strftime(date_format), *MALFORMED_DATES, f" {self.day()} "
            )

        def make_cells(count: int, decimal_sep: str = ".") -> list[str]:
            return [
                self.number_text(decimal_sep)
                for _ in range(self.mostly(count, 0, 2, count + 1))
            ]

        ticker = self.pick([*TICKERS, *BENCHMARKS, "NEW.HE"])
        feed = self.pick(["eod", "eod", "div", "splits", "nav", "exchange"])
        file_name = None
        row_range = range(self.random.randrange(14))
        if feed == "eod":
            lines = [
                EOD_HEADER,
                *(",".join([make_date(), *make_cells(6)]) for _ in row_range),
            ]
        elif feed == "div":
            lines = [
                "Date,Dividends",
                *(",".join([make_date(), *make_cells(1)]) for _ in row_range),
            ]
        elif feed == "splits":
            lines = [
                'Date,"Stock Splits"',
                *(f"{make_date()},{'/'.join(make_cells(2))}" for _ in row_range),
            ]
        elif feed == "nav":
            file_name = self.mostly(
                "fund_a_exc.csv", "fund_a.csv", "_exc.csv", share=0.7
            )
            lines = [
                ";".join([make_date("%d.%m.%Y"), *make_cells(1, ",")])
                for _ in row_range
            ]
        else:
            ticker = self.pick(["EXC.HE", "BBB"])
            copy_suffix = self.pick(["", " (2)", " (10)", " (0)", "(1)"])
            file_name = (
                f"_SSE1_{self.mostly(self.day(2), '2025-02-30')}{copy_suffix}.csv"
            )
            lines = [
                "sep=;",
                "header",
                *(";".join([make_date(), *make_cells(6, ",")]) for _ in row_range),
            ]
        line_ending = self.pick(["\n", "\r\n"])
        body = line_ending.join(lines) + line_ending * self.random.randrange(3)
        return make_feed_file(
            feed, ticker, self.mostly(body, None, "", "<html>", f" {body}"), file_name
        )

    def poll(self) -> Row:
        received_at = FIRST_ARRIVAL + timedelta(hours=self.random.randrange(200))
        delay_seconds = self.pick([0, 0, 3600, 3600.5, 86_400, 86_401, -1, 400_000])
        epoch_seconds = received_at.timestamp() - delay_seconds
        quote = {
            "code": self.mostly(self.pick(TICKERS[:5]), None, 5, ["BBB"]),
            "timestamp": self.mostly(
                self.pick([epoch_seconds, str(epoch_seconds)]), "NA", -1, 1e10, 0
            ),
            **{
                name: self.json_number()
                for name in ("open", "high", "low", "close", "volume")
            },
        }
        return {
            "polled_ticker": "BBB",
            "received_at": received_at,
            "payload": self.damaged(quote),
        }

    def damaged(self, value: dict) -> str | None:
        text = json.dumps(value, indent=self.pick([None, 1]))
        malformed = (
            None,
            "",
            "[]",
            text[:-1],
            f"{text} x",
            f"{text}]",
            f"{text},1",
            f"[{text}]",
        )
        return self.mostly(
            text, f" {text}\n", *malformed, text.replace('"', "'"), share=0.75
        )

    def document(self) -> Row:
        def make_section(content: dict) -> Any:
            return self.mostly(content, None, [], {}, "NA", [content])

        def make_metrics(*names: str) -> dict:
            return {
                name: self.json_number() for name in names if self.mostly(True, False)
            }

        def make_periods(*names: str) -> Any:
            field_factories = {
                "date": lambda: self.mostly(
                    f"2024-0{self.pick([3, 6, 9])}-30", None, *MALFORMED_DATES
                ),
                "reportDate": lambda: self.mostly(str(self.day(300)), None, 20240101),
                "filing_date": lambda: self.mostly(
                    str(self.day()), None, *MALFORMED_DATES
                ),
                "currency": lambda: self.mostly("EUR", None, 1),
                "currency_symbol": lambda: self.mostly("USD", 840, ""),
            }
            periods = (
                make_section(
                    {
                        **{key: factory() for key, factory in field_factories.items()},
                        **make_metrics(*names),
                    }
                )
                for _ in range(3)
            )
            return make_section(dict(zip("cab", periods)))

        text_fields = (
            "Exchange",
            "Sector",
            "Industry",
            "GicSector",
            "GicIndustry",
            "CountryName",
        )
        general = {
            **{
                name: self.mostly(self.pick("XYZ"), None, "", 7, False, {}, share=0.6)
                for name in text_fields
            },
            "Name": self.pick(['Same "Name" Oyj', "Ääni 😀", None]),
            "Address": self.pick(ADDRESSES),
            "FullTimeEmployees": self.pick([12, "34", 5.5, "many", {}, None, 10**30]),
            "UpdatedAt": self.pick(["2024-05-06", *MALFORMED_DATES]),
        }
        line_items = ("cash", "Cash", "ticker", "a.b `c`", "")
        content = {
            "General": make_section(general),
            "Highlights": make_section(
                make_metrics("Beta", "beta", "ReturnOnEquityTTM", "ticker", "p/e")
            ),
            "Valuation": make_section(make_metrics("TrailingPE", "Beta")),
            "Technicals": make_section(
                make_metrics("Beta", "ShortRatio", "52WeekHigh")
            ),
            "SharesStats": make_section(make_metrics("ShortRatio")),
            "AnalystRatings": make_metrics("Rating"),
            "Earnings": make_section(
                {"History": make_periods("epsActual", "surprisePercent")}
            ),
            "Financials": {
                name: make_section(
                    {
                        "quarterly": make_periods(*line_items[: self.pick([1, 5])]),
                        "yearly": make_periods(),
                    }
                )
                for name in STATEMENT_NAMES
            },
        }
        return {
            "ticker": self.pick([*TICKERS, "NEW.HE"]),
            "body": self.damaged(content),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    gen = _EdgeCaseGenerator(seed)
    trades = [gen.trade() for _ in range(300)]
    exports = [gen.export_row(row_seq) for row_seq in range(400)]
    # A stored position that is closed by a backdated export.
    trades.append(trade(300, 5, -50, "NEVER.SPLIT", investor_id=98))
    sale = {"date_text": "2024-11-15", "symbol": "NEVER.SPLIT", "event_text": "MYYNTI"}
    export_metadata = {
        "export_id": 9,
        "row_seq": 1,
        "investor_id": 98,
        "institution": "broker",
    }
    exports.append({**export_metadata, **sale, "quantity_text": "5"})
    gazetteer_addresses = [
        "Satamakatu, 7, 02610, Espoo, Finland",
        "02610, Espoo, , Finland",
        "12, Harbour Road, 62701, Springfield, IL, United States",
        "One Mill Lane, LS1 4AB, Leeds, United Kingdom",
    ]
    symbols = ["OLD", "AAA", "P", "Q", "R", "S", "T", "u", "U", None]
    return {
        "trade_ledger": [
            *trades,
            *trades[:20],
            *(
                row
                for investor_id in range(10, 30)
                for row in gen.lone_trader(investor_id)
            ),
        ],
        "price_bars": [gen.bar(TICKERS[:-1]) for _ in range(3000)],
        "benchmark_bars": [gen.benchmark_bar() for _ in range(1500)],
        "corporate_actions": [gen.action() for _ in range(150)],
        "broker_exports": [*exports, *exports[:40]],
        "workbook_files": [
            {"investor_id": 1, "institution": "bank", "file_name": "empty.xls"}
        ],
        "fx_series": [gen.rate() for _ in range(500)],
        "feed_files": [gen.file() for _ in range(200)],
        "live_quotes": [gen.poll() for _ in range(400)],
        "fundamentals_docs": [gen.document() for _ in range(45)],
        "gazetteer": [
            {
                "address": address,
                "lon": gen.mostly(gen.amount(), None, share=0.6),
                "lat": 60.0,
            }
            for address in gazetteer_addresses * 3
        ],
        "ticker_lookups": [
            make_lookup("symbol_map", "OLD", None),
            make_lookup("symbol_map", "OLD", "CCC.LSE"),
            *(
                make_lookup("symbol_map", gen.pick(symbols), gen.pick(symbols))
                for _ in range(14)
            ),
            *(
                make_lookup(gen.pick(["index", "commodity"]), key, key)
                for key in BENCHMARKS * 2
            ),
            *(
                make_lookup(name, key)
                for name in ("index", "etf", "exchange_export")
                for key in [None]
            ),
            *[make_lookup("etf", "KORI X.HE"), make_lookup("exchange_export", "EXC.HE")]
            * 2,
            make_lookup("etf", "fund_a"),
            *(
                make_lookup("country", "BBB", value)
                for value in (None, "Finland", "Sweden")
            ),
            make_lookup("postal_code", "bbb", " 02610"),
        ],
    }
