"""Streaming sinks, available-now query execution, and in-place replay of landed input."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdbook.operators.rows import union_by_name
from holdbook.plans.book import Book
from holdbook.schemas import Table
from holdbook.session import partitions_for_streams
from holdbook.sources.cursor import Batch, Cursor
from holdbook.sources.landing import repartition_small_input
from holdbook.sources.store import TableStore, empty_table_df

StreamingJob = Callable[[DataFrame], Sequence[DataStreamWriter]]

REPLAY_BATCHES = 3
FILES_PER_BATCH = 10_000


def batch_sink_with_id(
    stream_df: DataFrame,
    store: TableStore,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its id to ``write_batch``.

    The checkpoint is kept next to ``table``. After a failure the last batch is retried with its id.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder.child("_progress", table.name))
        .foreachBatch(write_batch)
    )


def idempotent_batch_sink(
    stream_df: DataFrame,
    store: TableStore,
    table: Table,
    write_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Return a :func:`batch_sink_with_id` for an idempotent ``write_batch`` that needs no id."""
    return batch_sink_with_id(
        stream_df, store, table, lambda batch_df, _: write_batch(batch_df)
    )


def upsert_sink(
    stream_df: DataFrame, store: TableStore, table: Table
) -> DataStreamWriter:
    """Return a writer that upserts only each batch's changed rows into ``table``."""
    return idempotent_batch_sink(
        stream_df, store, table, lambda batch_df: store.upsert(table, batch_df)
    )


def run_available_now(spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
    """Process all data that has arrived since the writers last ran, then stop."""
    queries = []
    try:
        with partitions_for_streams(spark):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    book: Book,
    source: Table,
    arrival_expr: str,
    target: Table,
    job: StreamingJob,
    batches: int,
) -> None:
    """Run ``job`` on all landed input it has not yet processed, without copying the data.

    Spark's file source reads whole files, and each path only once, so it is used for standalone
    files, ``FILES_PER_BATCH`` at a time. Source table rows and overwritten files are tracked by a
    :class:`~holdbook.sources.cursor.Cursor` instead: their ids are appended to a small table that
    is streamed and joined to the input in place. Table rows are processed first, split into
    ``batches`` batches ordered by ``arrival_expr``, an integer SQL expression.

    The job resumes from its checkpoint for each batch, so a later replay picks up newly landed
    input and anything an interrupted replay left unprocessed.
    """
    landing = book.reopened().landing
    store = TableStore(book.spark, book.warehouse.folder.child("_cursors", target.name))
    cursors = [Cursor(store, landing.deliveries(source)[0])]
    if landing.takes_loose_files(source):
        cursors.append(Cursor(store, landing.rewritten(source)))

    def read_cursor_stream(cursor: Cursor, is_active: bool) -> DataFrame:
        id_stream = store.read_stream(cursor.table)
        if not is_active:
            return empty_table_df(id_stream, source)
        listing_df = cursor.listed(Batch(id_stream, **store.note(cursor.table)))
        return cursor.deliveries.read(
            repartition_small_input(listing_df, cursor.deliveries.listed)
        )

    def resume_job(active_cursors: list[Cursor], with_new_files: bool = False) -> None:
        # A checkpoint requires the same sources on every run, even those with no new data.
        streams = [
            read_cursor_stream(cursor, cursor in active_cursors) for cursor in cursors
        ]
        if landing.takes_loose_files(source):
            streams.append(landing.watch(source, FILES_PER_BATCH, with_new_files))
        run_available_now(book.spark, job(union_by_name(streams)))

    def enqueue_batch(cursor: Cursor, batch: Batch) -> None:
        metadata = {"condition": batch.condition, "is_small": batch.is_small}
        cursor.advance(batch.words, metadata, streamed=True)

    if started_cursors := [cursor for cursor in cursors if cursor.has_begun()]:
        resume_job(started_cursors)
    for batch in _iter_pending_batches(cursors[0], arrival_expr, batches):
        enqueue_batch(cursors[0], batch)
        resume_job(cursors[:1])
    if landing.has_loose_files(source):
        if overwritten_batch := cursors[1].waiting():
            enqueue_batch(cursors[1], overwritten_batch)
        resume_job(cursors[1:] if overwritten_batch else [], with_new_files=True)
        landing.register(source)


def _iter_pending_batches(
    cursor: Cursor, arrival_expr: str, batches: int
) -> Iterator[Batch]:
    """Yield the cursor's pending rows in roughly equal batches, ordered by ``arrival_expr``."""
    if not (pending := cursor.waiting()):
        return
    pending_df = (
        cursor.listed(pending) if cursor.has_begun() else cursor.deliveries.listed
    )
    remaining_condition = pending.condition
    for upper_bound in _compute_batch_boundaries(pending_df, arrival_expr, batches):
        condition = f"{remaining_condition} AND {arrival_expr} <= {upper_bound}"
        yield Batch(
            cursor.words(pending_df.filter(condition)), condition, pending.is_small
        )
        remaining_condition = f"{pending.condition} AND {arrival_expr} > {upper_bound}"


def _compute_batch_boundaries(
    df: DataFrame, arrival_expr: str, batches: int
) -> list[int]:
    """Return inclusive upper bounds of ``arrival_expr`` that split ``df`` roughly evenly."""
    min_arrival, max_arrival = df.selectExpr(
        f"min({arrival_expr})", f"max({arrival_expr})"
    ).first()
    if min_arrival is None:
        return []
    # Quantiles use floating point, so offset by the minimum to avoid losing precision on large ids.
    offset = F.expr(f"double({arrival_expr} - CAST({min_arrival} AS decimal(20)))")
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = (
        min_arrival + int(value)
        for value in df.agg(F.percentile_approx(offset, quantiles)).first()[0]
    )
    return sorted({max_arrival, *(bound for bound in bounds if bound < max_arrival)})
