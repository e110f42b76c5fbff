"""Streaming ingestion of company documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdbook.operators.fundamentals import (
    QUARTER_KEY,
    explode_line_items,
    extract_statement_quarters,
)
from holdbook.operators.joins import KeySet
from holdbook.plans.book import Book
from holdbook.schemas import FUNDAMENTALS_DOCS, LIVE_STATEMENTS
from holdbook.session import materialize
from holdbook.sources.documents import parse_documents
from holdbook.sources.store import TableStore
from holdbook.streaming.runner import REPLAY_BATCHES, idempotent_batch_sink, replay


def track_statements(fetched: DataFrame, store: TableStore) -> list[DataStreamWriter]:
    """Upsert a quarter into ``live_statements`` whenever a newer document reports it.

    Each quarter is one row with a map of line items, so an upsert also removes items missing
    from the newer document. The table itself holds the state, and only the rows matching the
    micro-batch's quarters are shuffled.
    """

    def upsert_quarters(batch_df: DataFrame) -> None:
        parsed_df = parse_documents(batch_df, ["Financials"])
        incoming_df = materialize(extract_statement_quarters(parsed_df, newest=True))
        existing_df = store.read(LIVE_STATEMENTS).selectExpr(
            *QUARTER_KEY, "document_id AS stored_id"
        )
        existing_df = KeySet(incoming_df, QUARTER_KEY).inside(existing_df)
        updates_df = incoming_df.join(existing_df, list(QUARTER_KEY), "left").filter(
            "stored_id IS NULL OR document_id > stored_id"
        )
        store.upsert(LIVE_STATEMENTS, updates_df)

    return [idempotent_batch_sink(fetched, store, LIVE_STATEMENTS, upsert_quarters)]


def stream_statement_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return one row per company, statement, quarter and line item, with corrections applied."""
    book = Book(spark, data_dir, warehouse_dir)
    job = partial(track_statements, store=book.warehouse)
    replay(book, FUNDAMENTALS_DOCS, "document_id", LIVE_STATEMENTS, job, batches)
    return explode_line_items(book.warehouse.read(LIVE_STATEMENTS))
