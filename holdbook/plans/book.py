"""Shared wiring for all plans, connecting source tables to operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from holdbook import schemas
from holdbook.defaults import VALUATION_DATE
from holdbook.operators import addresses, fundamentals, positions, securities
from holdbook.operators.joins import KeySet
from holdbook.operators.lanes import TickerSalting
from holdbook.operators.lookups import replace_lists
from holdbook.operators.market import Market, get_observed_closes, get_observed_rates
from holdbook.operators.panel import build_panel
from holdbook.operators.rows import union_by_name
from holdbook.operators.selection import Selection, select_securities, select_spans
from holdbook.operators.wide import pack_items
from holdbook.session import allow_duplicate_json_keys, materialize, new_scratch_path
from holdbook.sources.documents import METRIC_SECTIONS, parse_documents
from holdbook.sources.landing import RAW_FILE_ID_OFFSET, LandingZone, FetchedDataOverlay
from holdbook.sources.runs import ReadView
from holdbook.sources.store import TableStore

# Aggregating the daily rows derived from this much stored ledger data takes about 100 MB of memory.
LEDGER_BYTES_PER_TASK = 4 * 2**20


class Book:
    """Views over a data directory and warehouse for a given as-of date and selection.

    Derived tables, such as rates or companies, are read from the warehouse if a refresh has
    stored them, and are otherwise computed from the landing zone. Each view is cached, so a
    book reads the same snapshot until it is :meth:`reopened`. Runs published after it was
    opened are not visible, so its ledger, prices and panel all come from the same run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | FetchedDataOverlay,
        warehouse_dir: str | None = None,
        as_of: date = VALUATION_DATE,
        selection: Selection | None = None,
        view: ReadView | None = None,
    ):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.selection = selection or Selection()
        self._view = view
        registry_store = TableStore(spark, warehouse_dir) if warehouse_dir else None
        self.landing = LandingZone(spark, data_dir, registry_store)
        self._stored = self.landing.tables
        self._opening = Lock()
        if warehouse_dir:
            self._stored = TableStore(
                spark, warehouse_dir, self.landing.tables, view
            ).snapshot()

    @property
    def warehouse(self) -> TableStore:
        """The store that jobs write to. Defaults to a scratch directory allocated on first use."""
        with self._opening:
            if self._stored is self.landing.tables:
                root = new_scratch_path(self.spark, "warehouse")
                self._stored = TableStore(
                    self.spark, root, self.landing.tables
                ).snapshot()
        return self._stored

    def reopened(
        self, as_of: date | None = None, selection: Selection | None = None
    ) -> Book:
        """Return a book on a new snapshot, optionally with a different as-of date or selection."""
        dirs = (self.data_dir, self.warehouse.folder.path)
        scope = (as_of or self.as_of, selection or self.selection)
        return Book(self.spark, *dirs, *scope, self._view)

    def through(self, view: ReadView) -> Book:
        """Return a book that reads and writes the warehouse through a run step's ``view``."""
        dirs = (self.data_dir, self.warehouse.folder.path)
        return Book(self.spark, *dirs, self.as_of, self.selection, view)

    @cached_property
    def lookups(self) -> DataFrame:
        """The landed lookup lists, else the stored ones. Workbook imports take precedence."""
        stored = self._stored.read(schemas.LOADED_LOOKUPS)
        if not self.landing.has(schemas.TICKER_LOOKUPS):
            return stored
        landed = self.landing.read(schemas.TICKER_LOOKUPS)
        if not self._stored.has(schemas.LOADED_LOOKUPS):
            return landed
        return replace_lists(landed, stored.filter(f"lookup_id > {RAW_FILE_ID_OFFSET}"))

    @cached_property
    def ledger(self) -> DataFrame:
        return self._stored.read(schemas.TRADE_LEDGER)

    @cached_property
    def actions(self) -> DataFrame:
        return self._stored.read(schemas.CORPORATE_ACTIONS)

    @cached_property
    def bars(self) -> DataFrame:
        return self._stored.read(schemas.PRICE_BARS)

    @cached_property
    def benchmark_bars(self) -> DataFrame:
        return self._stored.read(schemas.BENCHMARK_BARS)

    @cached_property
    def universe(self) -> DataFrame:
        return securities.ticker_universe(self.ledger, self.lookups)

    @cached_property
    def closes(self) -> DataFrame:
        return get_observed_closes(self.bars)

    @cached_property
    def rates(self) -> DataFrame:
        if self._stored.has(schemas.FX_RATES):
            return self._stored.read(schemas.FX_RATES)
        return get_observed_rates(self.landing.read(schemas.FX_SERIES), self.as_of)

    def market(self, *extra_columns: str, held: DataFrame | None = None) -> Market:
        """Return FX rates, raw closes and extra :attr:`closes` columns for the selected range.

        If ``held`` is given, prices are filtered to the tickers it contains.
        """
        closes = self.closes
        if held is not None:
            closes = get_observed_closes(KeySet(held, ["ticker"]).inside(self.bars))
        closes = closes.select(*schemas.BAR_KEY, "closing_price", *extra_columns)
        end = min(self.as_of, self.selection.end or self.as_of)
        return Market(closes, self.rates, end, self.selection.start)

    def _ledger_tasks(self) -> int:
        size_bytes = int(
            self.ledger._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return size_bytes // LEDGER_BYTES_PER_TASK

    def market_for_sums(self, *extra_columns: str) -> Market:
        """Return a :meth:`market` sized for high-cardinality aggregations of daily rows.

        Each task keeps its aggregation state in memory, which is many times larger than its input
        spans. The task count therefore scales with ledger size once it exceeds default parallelism.
        """
        market = self.market(*extra_columns)
        num_tasks = self._ledger_tasks()
        if num_tasks <= self.spark.sparkContext.defaultParallelism:
            return market
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return replace(market, tasks=max(num_tasks, shuffle_partitions))

    @cached_property
    def events(self) -> DataFrame:
        return positions.position_events(self.ledger, self.actions, self.as_of)

    @cached_property
    def lanes(self) -> TickerSalting:
        return TickerSalting(self.ledger, self.bars, self.as_of, self._ledger_tasks())

    @cached_property
    def events_in_lanes(self) -> DataFrame:
        """The :attr:`events`, partitioned by the salted tickers from :attr:`lanes`."""
        ledger = self.lanes.deal(self.ledger)
        actions = self.lanes.copy(self.actions)
        return positions.position_events(ledger, actions, self.as_of, self.lanes.gather)

    def in_lanes(self, market: Market) -> Market:
        """Return a salted :meth:`market` of all tickers, to join with :attr:`spans_in_lanes`."""
        bars = self.lanes.gather(self.lanes.copy(self.bars))
        closes = get_observed_closes(bars).select(*market.closes.columns)
        return replace(market, closes=closes, is_gathered=bool(self.lanes.tasks))

    @cached_property
    def spans(self) -> DataFrame:
        """The holding spans within the book's selection, the input to every investor report."""
        return self._selected(self.events, lambda: self.classes)

    @cached_property
    def spans_in_lanes(self) -> DataFrame:
        """The :attr:`spans` with salted tickers, built from :attr:`events_in_lanes`."""
        return self._selected(
            self.events_in_lanes, lambda: self.lanes.copy(self.classes)
        )

    def _selected(
        self, events: DataFrame, get_classes: Callable[[], DataFrame]
    ) -> DataFrame:
        spans = select_spans(events, self.selection, self.as_of)
        if self.selection.labels:
            return select_securities(spans, get_classes(), self.selection)
        return spans

    def panel(self, *extra_columns: str) -> DataFrame:
        return build_panel(self.spans, self.market(*extra_columns))

    def documents(self, *sections: str) -> DataFrame:
        """Parse the general section and the given ``sections`` of the landed company documents."""
        return parse_documents(
            self.landing.read_spread(schemas.FUNDAMENTALS_DOCS), sections
        )

    @cached_property
    def companies(self) -> DataFrame:
        """Company profiles with parsed address components."""
        if self._stored.has(schemas.COMPANIES):
            return self._stored.read(schemas.COMPANIES)
        return addresses.with_address_parts(
            fundamentals.extract_profiles(self.documents()), self.lookups
        )

    @cached_property
    def located_companies(self) -> DataFrame:
        if self._stored.has(schemas.COMPANIES):
            return self.companies
        return addresses.geocode(self.companies, self.landing.read(schemas.GAZETTEER))

    @cached_property
    def figures(self) -> DataFrame:
        if self._stored.has(schemas.COMPANY_FIGURES):
            return fundamentals.unpivot_figures(
                self._stored.read(schemas.COMPANY_FIGURES)
            )
        return fundamentals.extract_current_figures(self.documents(*METRIC_SECTIONS))

    @cached_property
    def earnings(self) -> DataFrame:
        if self._stored.has(schemas.EARNINGS):
            return self._stored.read(schemas.EARNINGS)
        return fundamentals.earnings(self.documents("Earnings"))

    @cached_property
    def quarters(self) -> DataFrame:
        """One row per company, statement and quarter, with line items in the ``items`` map."""
        if not all(map(self._stored.has, schemas.STATEMENTS.values())):
            return fundamentals.extract_statement_quarters(self.documents("Financials"))
        return union_by_name(
            pack_items(self._stored.read(table), table.columns).selectExpr(
                "*", f"'{n}' statement_name"
            )
            for n, table in schemas.STATEMENTS.items()
        )

    @cached_property
    def classes(self) -> DataFrame:
        """Security classifications, materialized if the selection filters on them.

        Reports also use them as labels, so they would otherwise be computed twice.
        """
        classes = securities.classify_securities(
            self.universe, self.companies, self.lookups
        )
        return materialize(classes) if self.selection.labels else classes
