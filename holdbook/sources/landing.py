"""The landing zone, which holds raw input until the next run ingests it.

Each input is a Parquet table, a set of raw files, or both::

    feeds/<feed>/<ticker>.csv                       eod, div and splits
    feeds/nav/<ticker>_exc.csv
    feeds/<feed>/<ticker>/<any name>                multiple files, such as exchange downloads
    quotes/<ticker>.json, quotes/<ticker>/<any name>
    fundamentals/<ticker>.json, fundamentals/<ticker>/<any name>
    workbooks/<institution>/<investor id>/<any name>
    vault/<investor id>/<any name>                  the vault's CSV export, with a header
    fx/<any name>                                   CSV with a symbol, date and value header
    lookups/<list>.xlsx, lookups/<list>/<any name>  symbol_map and commodity

Raw files are read into the same schema as the tables. They get ids in arrival order, starting at
a fixed offset above any table id, so their ids stay stable as a table grows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook import schemas
from holdbook.defaults import VAULT
from holdbook.functions.cells import clean_cell, parse_iso_date, parse_number
from holdbook.operators.rows import union_by_name
from holdbook.schemas import Table
from holdbook.sources.feeds import EXCHANGE
from holdbook.sources.files import (
    get_first_versions,
    assign_arrival_numbers,
    get_registered_files,
    get_overwritten_files,
    scan_files,
    stream_files,
)
from holdbook.sources.store import TableStore, empty_table_df

# Maps each export column to its header in the vault's CSV export.
VAULT_HEADERS = {
    "date_text": "Date",
    "event_text": "Type",
    "quantity_text": "Gold change total (grams)",
    "price_text": "Market price",
    "fee_text": "Fee euro",
    "total_text": "Currency change total (€)",
}

RAW_FILE_ID_OFFSET = 4 * 10**18
NO_INVESTOR_REASON = "outside an investor's folder"

# Matches a comma and the CSV cell after it: quoted (with "" as an escaped quote) or unquoted.
_CSV_CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'


def _decode_content() -> Column:
    """Decode the file content as UTF-8 and strip any byte order mark."""
    return F.regexp_replace(F.expr("make_valid_utf8(string(content))"), r"^\uFEFF", "")


def _ticker_from_path(depth: int) -> Column:
    """Return the directory name at ``depth`` in the file path, falling back to the file stem."""
    stem = F.regexp_replace("file_name", r"(?:_exc)?\.(?:csv|json|xlsx?)\z", "")
    return F.when(F.size("steps") > depth + 1, F.col("steps")[depth]).otherwise(stem)


def _investor_id_from_path(depth: int) -> str:
    """Return SQL that parses the directory name at ``depth`` as an id, or null if there is none."""
    return f"if(size(steps) > {depth + 1}, try_cast(steps[{depth}] AS bigint), NULL)"


def _split_csv_line(line_expr: str) -> Column:
    cells = F.regexp_extract_all(
        F.expr(f"',' || {line_expr}"), F.lit(_CSV_CELL_PATTERN)
    )
    return F.transform(cells, lambda cell: F.regexp_replace(cell, r'^"|"\z|"(")', "$1"))


def _parse_csv_rows(files: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Return one row per data line, with its ``row_seq`` and the requested columns as strings.

    Spark's CSV reader does not expose line numbers, which are needed to preserve the
    order of trades.
    """
    lines_df = (
        files.withColumn("lines", F.split(_decode_content(), r"\r?\n"))
        .withColumn("header", _split_csv_line("lines[0]"))
        .selectExpr("*", "posexplode(lines) AS (row_seq, line)")
        .filter("row_seq > 0 AND line <> ''")
        .withColumn("cells", _split_csv_line("line"))
    )
    cell_cols = (
        F.get("cells", (F.array_position("header", header) - 1).cast("int")).alias(name)
        for name, header in headers.items()
    )
    return lines_df.select("arrival_no", "steps", "arrived_at", "row_seq", *cell_cols)


def read_feed_files(files: DataFrame) -> DataFrame:
    """Read feed files into the ``feed_files`` schema, taking the feed and ticker from the path."""
    return files.select(
        F.expr("arrival_no AS file_id"),
        F.expr("steps[0] AS feed"),
        _ticker_from_path(1).alias("ticker"),
        "file_name",
        F.expr("arrived_at AS fetched_at"),
        _decode_content().alias("body"),
        F.expr("string(NULL) AS fetch_error"),
    )


def read_quote_files(files: DataFrame) -> DataFrame:
    """Read JSON quotes, one per file, into the ``live_quotes`` schema."""
    df = files.select(
        "arrival_no", _ticker_from_path(0), "arrived_at", _decode_content()
    )
    return df.toDF(*schemas.LIVE_QUOTES.columns)


def read_document_files(files: DataFrame) -> DataFrame:
    """Read company documents, one per file, into the ``fundamentals_docs`` schema."""
    df = files.select(
        "arrival_no", _ticker_from_path(0), "arrived_at", _decode_content()
    )
    return df.toDF(*schemas.FUNDAMENTALS_DOCS.columns)


def read_workbook_files(files: DataFrame) -> DataFrame:
    """Read workbooks into the ``workbook_files`` schema.

    ``investor_id`` is null for files outside an investor directory.
    """
    return files.selectExpr(
        "arrival_no AS workbook_id",
        f"{_investor_id_from_path(1)} AS investor_id",
        "steps[0] AS institution",
        "file_name",
        "arrived_at AS landed_at",
        "content AS file_bytes",
    )


def read_lookup_workbooks(files: DataFrame) -> DataFrame:
    """Read manually maintained lookup workbooks, identified by their file or directory name."""
    return files.select("arrival_no", _ticker_from_path(0), "content").toDF(
        *schemas.LOOKUP_WORKBOOKS.columns
    )


def read_vault_files(files: DataFrame) -> DataFrame:
    """Read vault CSV exports into the ``broker_exports`` schema, matching columns by header."""
    df = _parse_csv_rows(files, VAULT_HEADERS).selectExpr(
        "arrival_no AS export_id",
        "row_seq",
        f"{_investor_id_from_path(0)} AS investor_id",
        f"'{VAULT}' AS institution",
        "arrived_at AS landed_at",
        *(
            c if c in VAULT_HEADERS else f"string(NULL) AS {c}"
            for c in schemas.EXPORT_TEXT_COLUMNS
        ),
    )
    return df.filter("investor_id IS NOT NULL")


def read_fx_files(files: DataFrame) -> DataFrame:
    """Read FX rate files into the ``fx_series`` schema, dropping rows without a symbol or date."""
    headers = {"symbol": "symbol", "date_text": "date", "value_text": "value"}
    df = _parse_csv_rows(files, headers).select(
        F.expr("shiftleft(arrival_no, 32) + row_seq AS observation_id"),
        clean_cell("symbol").alias("symbol"),
        parse_iso_date(clean_cell("date_text")).alias("rate_date"),
        parse_number(clean_cell("value_text")).alias("fx_value"),
        F.expr("arrived_at AS fetched_at"),
    )
    return df.filter("symbol IS NOT NULL AND rate_date IS NOT NULL")


_RAW_FILE_READERS = {
    schemas.FEED_FILES.name: ("feeds", read_feed_files),
    schemas.LIVE_QUOTES.name: ("quotes", read_quote_files),
    schemas.FUNDAMENTALS_DOCS.name: ("fundamentals", read_document_files),
    schemas.WORKBOOK_FILES.name: ("workbooks", read_workbook_files),
    schemas.BROKER_EXPORTS.name: ("vault", read_vault_files),
    schemas.FX_SERIES.name: ("fx", read_fx_files),
    schemas.LOOKUP_WORKBOOKS.name: ("lookups", read_lookup_workbooks),
}
# Input tables for which one raw file yields multiple rows.
_MULTI_ROW_FILE_TABLES = (schemas.BROKER_EXPORTS.name, schemas.FX_SERIES.name)


def repartition_small_input(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input with few files across all cores.

    The shuffle is skipped if the input already has a file or a full scan partition per core, or
    if Spark cannot estimate its size. If ``df`` was filtered from ``source_df``, the size and
    file count of ``source_df`` are used instead.
    """
    spark = df.sparkSession
    source_df = df if source_df is None else source_df
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = source_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    scan_partitions = (
        size_bytes / spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_parallel = max(len(source_df.inputFiles()), scan_partitions) >= num_cores
    return df if is_parallel else df.repartition(num_cores)


class FetchedDataOverlay(NamedTuple):
    """A base data directory whose tables are overridden by those fetched into ``landing_dir``."""

    data_dir: str
    landing_dir: str


class InputSource(NamedTuple):
    """One source of an input table, with its unparsed records or files in ``listed``.

    ``identity`` names the integer columns and ``arrival`` the timestamp that identify an entry.
    ``read`` converts any subset of ``listed`` to the table's schema.
    """

    name: str
    listed: DataFrame
    identity: tuple[str, ...]
    arrival: str
    read: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_rows(cls, name: str, table: Table, df: DataFrame) -> InputSource:
        timestamp_cols = (
            column for column, dtype in table.types.items() if dtype == "timestamp"
        )
        return cls(
            name,
            df,
            table.identity,
            next(timestamp_cols, "timestamp(NULL)"),
            lambda x: x,
        )

    @classmethod
    def of_files(cls, name: str, table: Table, files: DataFrame) -> InputSource:
        if table.name in _MULTI_ROW_FILE_TABLES:
            return cls(
                name,
                files,
                ("arrival_no",),
                "arrived_at",
                lambda df: _files_to_rows(table, df),
            )
        return cls.of_rows(name, table, _files_to_rows(table, files))


def _files_to_rows(table: Table, files: DataFrame) -> DataFrame:
    """Convert numbered raw files to the table's schema and apply the id offset."""
    df = _RAW_FILE_READERS[table.name][1](files)
    return df.withColumn(table.id_column, F.col(table.id_column) + RAW_FILE_ID_OFFSET)


class LandingZone:
    """Reader for the raw input under ``root``. Missing inputs read as empty.

    ``registry_store`` persists the arrival numbers of raw files across runs; see
    :func:`.files.assign_arrival_numbers`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | FetchedDataOverlay,
        registry_store: TableStore | None = None,
    ):
        data_dir, landing_dir = (
            root if isinstance(root, FetchedDataOverlay) else (root, None)
        )
        base_store = TableStore(spark, data_dir).snapshot()
        if not base_store.folder.exists():
            raise FileNotFoundError(data_dir)
        self.tables = (
            TableStore(spark, landing_dir, seed=base_store)
            if landing_dir
            else base_store
        )
        self._folder = base_store.folder
        self._register = registry_store
        self._is_fetched = landing_dir is not None
        self._seen: dict[str, list[InputSource]] = {}

    def has(self, table: Table) -> bool:
        return self.tables.has(table) or self.has_loose_files(table)

    def has_loose_files(self, table: Table) -> bool:
        return self.takes_loose_files(table) and self._folder.exists(
            _RAW_FILE_READERS[table.name][0]
        )

    @staticmethod
    def takes_loose_files(table: Table) -> bool:
        return table.name in _RAW_FILE_READERS

    def deliveries(self, table: Table) -> list[InputSource]:
        """Return the table's input sources: its stored rows, followed by any raw files."""
        if table.name not in self._seen:
            self._seen[table.name] = self._list(table)
        return self._seen[table.name]

    def read(self, table: Table) -> DataFrame:
        """Read the input as of its first access. Later files are picked up by the next run."""
        return union_by_name(
            source.read(source.listed) for source in self.deliveries(table)
        )

    def read_spread(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but repartition small inputs. Use when parsing dominates scan cost."""
        return repartition_small_input(self.read(table))

    def watch(
        self, table: Table, files_per_batch: int, accept_new_files: bool = True
    ) -> DataFrame:
        """Stream rows directly from the raw files; see :meth:`rewritten` for overwritten files.

        If ``accept_new_files`` is false, the stream only completes a batch it has already started.
        """
        subfolder = _RAW_FILE_READERS[table.name][0]
        spark = self.tables.spark
        has_files = self.has_loose_files(table)
        stream_df = stream_files(
            spark,
            self._folder.child(subfolder),
            files_per_batch,
            accept_new_files and has_files,
        )
        if not has_files:
            return empty_table_df(stream_df, table)
        return _files_to_rows(
            table, get_first_versions(stream_df, self.register(table))
        )

    def rewritten(self, table: Table) -> InputSource:
        """Return the overwritten raw files, which Spark's file source does not detect."""
        name = f"rewritten_{table.name}"
        if not self.has_loose_files(table):
            return InputSource.of_rows(name, table, self.tables.read(table).limit(0))
        registered_df = self.register(table)
        return InputSource.of_files(
            name, table, get_overwritten_files(self._scan(table), registered_df)
        )

    def register(self, table: Table) -> DataFrame:
        """Register the current raw files and return all files registered so far."""
        return get_registered_files(
            self._scan(table), _RAW_FILE_READERS[table.name][0], self._register
        )

    def misplaced_vault_files(self) -> DataFrame:
        """Return the raw vault exports that cannot be loaded as their path has no investor id."""
        files = self._scan(schemas.BROKER_EXPORTS).filter(
            f"{_investor_id_from_path(0)} IS NULL"
        )
        return files.select("inner_path", F.lit(NO_INVESTOR_REASON).alias("reason"))

    def _scan(self, table: Table) -> DataFrame:
        folder = self._folder.child(_RAW_FILE_READERS[table.name][0])
        underscore_subfolder = EXCHANGE if table is schemas.FEED_FILES else None
        return scan_files(self.tables.spark, folder, underscore_subfolder)

    def _list(self, table: Table) -> list[InputSource]:
        prefix = "fetched_" * (self._is_fetched and self.tables.has_written(table))
        sources = [
            InputSource.of_rows(prefix + table.name, table, self.tables.read(table))
        ]
        if self.has_loose_files(table):
            files = assign_arrival_numbers(
                self._scan(table), _RAW_FILE_READERS[table.name][0], self._register
            )
            sources.append(InputSource.of_files(f"loose_{table.name}", table, files))
        return sources
