"""SQL reference implementation of warehouse merges, and helpers to inspect warehouse output."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdbook import schemas
from holdbook.defaults import RUN_DATE
from tests.comparison import SqlResults

MERGE_TARGETS = {
    "benchmark_bars_refresh": schemas.BENCHMARK_BARS,
    "ledger_upsert": schemas.TRADE_LEDGER,
    "corporate_actions_refresh": schemas.CORPORATE_ACTIONS,
    "security_prices_refresh": schemas.PRICE_BARS,
}


def _reassign_ids(rows: pa.Table, table: schemas.Table, run_date: date) -> pa.Table:
    start_id = 10**9 * run_date.toordinal()
    new_ids = pa.array(range(start_id, start_id + rows.num_rows), pa.int64())
    return rows.append_column(table.id_column, new_ids).select(table.columns)


def run_merges_in_sql(
    data_dir: str, steps: list[str], run_date: date = RUN_DATE, **tables: pa.Table
) -> dict[str, pa.Table]:
    """Apply ``steps`` in order, each on the output of earlier steps, and return the tables."""
    for step in steps:
        results = SqlResults(data_dir, run_date=run_date, **tables)
        table = MERGE_TARGETS[step]
        columns = results[step].column_names
        if table is schemas.PRICE_BARS:
            write_filter = "true"
            retained_sql = f"{table.name} WHERE false"
        elif "is_new" in columns:
            write_filter, retained_sql = "is_new", table.name
        else:
            write_filter = "outcome <> 'kept'"
            join_key = ", ".join(schemas.TRADE_DAY_KEY)
            retained_sql = (
                f"{table.name} ANTI JOIN trades_consolidate USING ({join_key})"
            )
        new_rows = _reassign_ids(
            results.query(f"FROM {step} WHERE {write_filter}"), table, run_date
        )
        tables[table.name] = pa.concat_tables(
            [results.query(f"FROM {retained_sql}"), new_rows]
        )
    return tables


def commits(warehouse: str) -> set[Path]:
    """Return all commit directories, whether or not they are visible to readers."""
    return set(Path(warehouse).rglob("commit=*"))


def written(commit_dirs: set[Path], table: schemas.Table, *columns: str) -> list[tuple]:
    """Return the sorted rows written to ``table`` in ``commit_dirs``, excluding tombstones."""
    table_dirs = (path for path in commit_dirs if path.parent.name == table.name)
    parts = (
        pq.ParquetFile(file).read()
        for path in table_dirs
        for file in path.rglob("*.parquet")
    )
    rows = (row for part in parts for row in part.to_pylist() if not row.get("removed"))
    return sorted(tuple(row[column] for column in columns) for row in rows)
