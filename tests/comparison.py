"""Helpers for evaluating the SQL definitions in DuckDB and comparing tables row by row."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from holdbook import sql
from holdbook.defaults import RUN_DATE, VALUATION_DATE


class SqlResults:
    """Lazily evaluated, cached results of the SQL definitions over a directory of tables.

    ``tables`` overrides the tables in ``data_dir``, ``valuation_date`` the default valuation date
    and ``run_date`` the default load date.
    """

    def __init__(
        self,
        data_dir: str,
        valuation_date: date = VALUATION_DATE,
        run_date: date = RUN_DATE,
        **tables: pa.Table,
    ):
        self.connection = duckdb.connect()
        stored_tables = {
            path.stem: pq.read_table(path) for path in Path(data_dir).glob("*.parquet")
        }
        for name, table in {**stored_tables, **tables}.items():
            self.connection.from_arrow(table).create(name)
        self._through = valuation_date
        self._run_date = run_date
        self._evaluated: set[str] = set()

    def __getitem__(self, name: str) -> pa.Table:
        for step in sql.resolve_build_order(name):
            if step not in self._evaluated:
                sql_text = sql.definitions()[step].replace(
                    str(RUN_DATE), str(self._run_date)
                )
                sql_text = sql_text.replace(str(VALUATION_DATE), str(self._through))
                self.connection.execute(f"CREATE TABLE {step} AS {sql_text}")
                self._evaluated.add(step)
        return self.query(f"FROM {name}")

    def query(self, sql_text: str) -> pa.Table:
        return self.connection.sql(sql_text).to_arrow_table()


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    table = pa.table(
        [
            c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
            for c in table.columns
        ],
        names=table.column_names,
    )
    scalar_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 5)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    key_table = pa.table(sort_keys, names=[str(i) for i in range(len(sort_keys))])
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-6,
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to ``tolerance``."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = (
            table[name].to_numpy(zero_copy_only=False) for table in (actual, expected)
        )
        left_null, right_null = (
            np.array(table[name].is_null()) for table in (actual, expected)
        )
        if pa.types.is_floating(actual[name].type):
            is_equal = np.isclose(
                left, right, rtol=1e-11, atol=tolerance, equal_nan=True
            )
        else:
            is_equal = left == right
        mismatches = np.flatnonzero((left_null != right_null) | ~(is_equal | left_null))
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}:\n"
            f"got      {actual.take(mismatches[:2]).to_pylist()}\n"
            f"expected {expected.take(mismatches[:2]).to_pylist()}"
        )
