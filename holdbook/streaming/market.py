"""Streaming jobs over price files and live quotes."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdbook.defaults import VALUATION_DATE
from holdbook.functions.dates import in_date_range
from holdbook.operators import prices
from holdbook.operators.joins import KeySet, lookup_join
from holdbook.operators.rows import keep_last
from holdbook.operators.securities import MARKET
from holdbook.operators.selection import Selection
from holdbook.plans.book import Book
from holdbook.plans.merging import append_unseen_bars
from holdbook.schemas import (
    ACCEPTED_BARS,
    ACCEPTED_MARKS,
    BAR_KEY,
    FEED_FILES,
    INGESTED_BARS,
    LIVE_BARS,
    LIVE_PRICES,
    LIVE_QUOTES,
    LIVE_VALUATIONS,
    POSITION_KEY,
    QUOTES_SET_ASIDE,
    RAW_PRICE_COLUMNS,
)
from holdbook.session import materialize
from holdbook.sources import feeds, quotes
from holdbook.sources.store import TableStore
from holdbook.streaming.runner import (
    REPLAY_BATCHES,
    idempotent_batch_sink,
    batch_sink_with_id,
    replay,
    upsert_sink,
)

MAX_QUOTE_DELAY = timedelta(hours=24)

_RECEIVED_MICROS_EXPR = "unix_micros(received_at)"


def ingest_bars(files: DataFrame, store: TableStore) -> list[DataStreamWriter]:
    """Append end-of-day bars to ``ingested_bars``, skipping dates already stored for a ticker."""

    def append_batch(batch_df: DataFrame) -> None:
        append_unseen_bars(store, INGESTED_BARS, prices.first_delivered_bars(batch_df))

    return [
        idempotent_batch_sink(
            feeds.end_of_day_bars(files), store, INGESTED_BARS, append_batch
        )
    ]


def stream_bar_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Ingest the first delivered version of each ticker's bars. Stored bars are never updated."""
    book = Book(spark, data_dir, warehouse_dir)
    job = partial(ingest_bars, store=book.warehouse)
    replay(book, FEED_FILES, "file_id", INGESTED_BARS, job, batches)
    return book.warehouse.read(INGESTED_BARS)


def extend_prices(
    files: DataFrame, store: TableStore, limits: DataFrame
) -> list[DataStreamWriter]:
    """Append to ``accepted_bars`` the bars newer than both ``limits`` and those already accepted.

    Each series' high-water mark is stored in ``accepted_marks``. The marks advance after the bars
    are written, so a retried batch accepts the same bars and finds them already stored.
    """

    def append_batch(batch_df: DataFrame) -> None:
        current_limits = prices.advance_limits(limits, store.read(ACCEPTED_MARKS))
        accepted_bars = materialize(prices.extending_bars(batch_df, current_limits))
        append_unseen_bars(store, ACCEPTED_BARS, accepted_bars)
        high_water_mark = F.expr("max(price_date) AS newest_accepted")
        store.upsert(
            ACCEPTED_MARKS, accepted_bars.groupBy("ticker").agg(high_water_mark)
        )

    return [
        idempotent_batch_sink(
            feeds.end_of_day_bars(files), store, ACCEPTED_BARS, append_batch
        )
    ]


def stream_prices_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Ingest the bars from landed files that extend the stored price series of traded shares.

    A bar on or before its ticker's latest date is dropped, even if it would fill a gap.
    """
    book = Book(spark, data_dir, warehouse_dir)
    traded_shares = book.universe.filter(F.col("route") == MARKET)
    limits = materialize(prices.series_limits(book.bars, traded_shares))
    job = partial(extend_prices, store=book.warehouse, limits=limits)
    replay(book, FEED_FILES, "file_id", ACCEPTED_BARS, job, batches)
    return book.warehouse.read(ACCEPTED_BARS)


def _merge_latest_per_day(bars: DataFrame) -> DataFrame:
    """Keep the latest quote per ticker and day and sum the counts. The output can be re-merged."""
    quote = F.struct("quote_id", "quoted_at", *RAW_PRICE_COLUMNS, "trading_volume")
    return (
        bars.groupBy(*BAR_KEY)
        .agg(
            F.max_by(quote, F.struct("quoted_at", "quote_id")).alias("newest"),
            F.expr("sum(quote_count) AS quote_count"),
        )
        .select(*BAR_KEY, "newest.*", "quote_count")
    )


def _merge_live_bars(store: TableStore, counted: DataFrame, batch_id: int) -> None:
    """Merge a batch into the stored bars for its days, unless its id is already committed."""
    commit_metadata = {"batch_id": batch_id}
    if store.note(LIVE_BARS) == commit_metadata:
        return
    bars = materialize(_merge_latest_per_day(counted))
    min_date, max_date = bars.selectExpr("min(price_date)", "max(price_date)").first()
    if min_date is not None:
        partition_filter = f"date(price_month) BETWEEN DATE '{min_date.replace(day=1)}' AND DATE '{max_date}'"
        bars_in_range = store.read(LIVE_BARS, partition_filter).filter(
            in_date_range("price_date", min_date, max_date)
        )
        stored_bars = KeySet(bars, BAR_KEY).inside(bars_in_range)
        store.upsert(
            LIVE_BARS,
            _merge_latest_per_day(bars.unionByName(stored_bars)),
            note=commit_metadata,
        )


def track_live_bars(
    polls: DataFrame, store: TableStore, max_delay: timedelta = MAX_QUOTE_DELAY
) -> list[DataStreamWriter]:
    """Maintain each ticker's latest quote per day in ``live_bars`` and quarantine invalid quotes.

    Lateness is determined from a quote's own two timestamps, so the result does not depend on
    batch boundaries. An on-time quote may still land long after newer ones, e.g. from a poller that
    was disconnected, and a watermark would drop it. Each batch's bars are therefore merged into the
    stored bars, once per batch id, and then discarded. The stream is stateless, and a day is only
    read and rewritten when it receives a new quote.
    """
    max_delay_micros = max_delay // timedelta(microseconds=1)
    reason_expr = f"""CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN quoted_at > received_at THEN 'stamped ahead'
        WHEN {_RECEIVED_MICROS_EXPR} - unix_micros(quoted_at) > {max_delay_micros} THEN 'late'
    END"""
    flagged_quotes = quotes.parse_polls(polls).withColumn("reason", F.expr(reason_expr))
    valid_quotes = flagged_quotes.filter("reason IS NULL").withColumn(
        "quote_count", F.lit(1)
    )
    return [
        batch_sink_with_id(
            valid_quotes, store, LIVE_BARS, partial(_merge_live_bars, store)
        ),
        upsert_sink(quotes.rejected_polls(flagged_quotes), store, QUOTES_SET_ASIDE),
    ]


def stream_live_bars(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Build a provisional bar per ticker and UTC day from the latest on-time quote.

    Quotes that are invalid, over a day late or future-dated go to ``quotes_set_aside``.
    """
    book = Book(spark, data_dir, warehouse_dir)
    job = partial(track_live_bars, store=book.warehouse)
    replay(book, LIVE_QUOTES, _RECEIVED_MICROS_EXPR, LIVE_BARS, job, batches)
    return book.warehouse.read(LIVE_BARS)


def _compute_valuations(positions: DataFrame, live_prices: DataFrame) -> DataFrame:
    live_value_expr = (
        "quantity_cum * market_exchange_rate * coalesce(live_price, closing_price)"
    )
    return (
        lookup_join(positions, live_prices, ["ticker"])
        .groupBy("investor_id")
        .agg(
            F.expr("count(*) AS positions"),
            F.expr("count(live_price) AS quoted_positions"),
            F.expr("coalesce(sum(value_eur), 0) AS stored_value_eur"),
            F.expr(f"coalesce(sum({live_value_expr}), 0) AS live_value_eur"),
            F.expr("max(quoted_at) AS newest_quote_at"),
        )
    )


def reset_valuations(store: TableStore, positions: DataFrame) -> None:
    """Recompute the valuations of all ``positions``. Required whenever the positions change."""
    store.replace(
        LIVE_VALUATIONS, _compute_valuations(positions, store.read(LIVE_PRICES))
    )


def track_valuations(
    polls: DataFrame, store: TableStore, positions: DataFrame
) -> list[DataStreamWriter]:
    """Keep ``live_valuations`` up to date for ``positions``, a one-day snapshot of the panel.

    The streaming state is one price per ticker. Each batch is reduced to its changed prices before
    the join with positions, and only the investors holding those tickers are revalued.
    """

    def revalue_holders(batch_df: DataFrame) -> None:
        changed_prices = store.upsert(LIVE_PRICES, batch_df)
        holders = lookup_join(
            positions, changed_prices, ["ticker"], "left_semi"
        ).select("investor_id")
        affected_positions = lookup_join(
            positions, holders.distinct(), ["investor_id"], "left_semi"
        )
        store.upsert(
            LIVE_VALUATIONS,
            _compute_valuations(affected_positions, store.read(LIVE_PRICES)),
        )

    valid_prices = (
        quotes.quoted_bars(quotes.parse_polls(polls))
        .filter("closing_price > 0")
        .selectExpr("ticker", "quote_id", "quoted_at", "closing_price AS live_price")
    )
    latest_prices = keep_last(valid_prices, ["ticker"], "quoted_at", "quote_id")
    return [
        idempotent_batch_sink(latest_prices, store, LIVE_VALUATIONS, revalue_holders)
    ]


def stream_live_valuation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = VALUATION_DATE,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Value each investor's ``as_of`` holdings at that day's closing prices and at live quotes."""
    book = Book(spark, data_dir, warehouse_dir, as_of, Selection(start=as_of))
    required_columns = (
        *POSITION_KEY,
        "quantity_cum",
        "closing_price",
        "market_exchange_rate",
        "value_eur",
    )
    positions = materialize(
        book.panel().filter("quantity_cum <> 0").select(*required_columns)
    )
    reset_valuations(book.warehouse, positions)
    job = partial(track_valuations, store=book.warehouse, positions=positions)
    replay(book, LIVE_QUOTES, "quote_id", LIVE_VALUATIONS, job, batches)
    return book.warehouse.read(LIVE_VALUATIONS)
