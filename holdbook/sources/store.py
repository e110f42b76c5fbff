"""Parquet tables with atomic commits, so readers never see a partial write.

Every write goes to a new directory, ``<root>/<table>/commit=<n>``, and becomes visible only
once an empty marker file is created next to its data. A table's state is its latest full
commit plus later appends and upserts. As a result, a failed job leaves the previous state
intact, a DataFrame read before a write stays valid after it, and small changes are cheap.
Writes made in a run also stay hidden until that run is published; see :mod:`.runs`.

Files are never deleted: :meth:`TableStore.obsolete_paths` lists what a retention job may
remove. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from holdbook.functions.columns import named
from holdbook.schemas import Table
from holdbook.session import enable_concurrent_writers
from holdbook.sources.folders import Folder
from holdbook.sources.runs import RunRecord, ReadView

_FULL = "_COMMITTED_FULL"
_APPEND = "_COMMITTED_APPEND"
_UPSERT = "_COMMITTED_UPSERT"
_COMMIT_PREFIX = "commit="
_ABOUT = "_ABOUT.json"

# Internal columns added by the store. Table schemas must not use these names.
RESERVED_COLUMNS = ("commit", "removed")

# Pending upserts cost readers an anti-join, so compact once this many accumulate.
MAX_PENDING_UPSERTS = 16
# Readers scan every live commit, so also compact after this many commits of any kind.
MAX_LIVE_COMMITS = 64

# Quotes repeat for each holder, and Zstandard still compresses them once they outgrow Parquet's
# dictionaries. A task buffers one row group per output partition, so row groups are kept small.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}

# Filters out rows that a table no longer needs to retain.
RowFilter = Callable[[DataFrame], DataFrame]


def get_max_id(df: DataFrame, table: Table) -> int:
    """Return the maximum value of the table's id column in ``df``, or 0 if it is empty."""
    return df.agg(F.max(table.id_column)).first()[0] or 0


def empty_table_df(df: DataFrame, table: Table) -> DataFrame:
    """Derive an empty DataFrame with the schema of ``table`` from a batch or streaming ``df``."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    return df.filter("false").selectExpr(*null_exprs)


class _Commit(NamedTuple):
    """A table commit. ``about`` is its metadata: the writer's ``note`` and the step ``attempt``.

    A compaction also records the ``version`` it contains and, in ``keeps``, the earlier partitions
    it retains. ``folders`` are the live partitions. An unpartitioned table has one, named ``""``.
    """

    number: int
    kind: str
    about: RunRecord
    folders: frozenset[str]

    def only(self, folders: frozenset[str]) -> _Commit:
        return self._replace(folders=self.folders & folders)

    def without(self, folders: frozenset[str]) -> _Commit:
        return self._replace(folders=self.folders - folders)


class TableStore:
    """Reads and writes the tables under ``root``, limited to the runs visible to ``view``.

    A table without commits is read from a plain ``<table>.parquet`` in ``root``, falling back
    to the ``seed`` store. Neither is modified; the first append or upsert copies their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: TableStore | None = None,
        view: ReadView | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.view = view or ReadView(self.folder)
        self._seed = seed
        self._known: dict[tuple[str, int], _Commit] = {}

    def snapshot(self) -> TableStore:
        """Return a store that ignores runs published later, for consistent reads across tables."""
        return TableStore(self.spark, self.folder.path, self._seed, self.view.pinned())

    def has(self, table: Table) -> bool:
        if self.has_written(table) or self.folder.exists(f"{table.name}.parquet"):
            return True
        return self._seed is not None and self._seed.has(table)

    def has_written(self, table: Table) -> bool:
        """Return whether the table has its own commits, rather than just a plain file or seed."""
        return self.version(table) > 0

    def version(self, table: Table) -> int:
        """Return the table's latest commit number, ignoring compactions, or 0 if there is none."""
        versions = (
            commit.about.get("version", commit.number)
            for commit in self._newest_first(table)
        )
        return next(versions, 0)

    def note(self, table: Table) -> RunRecord:
        """Return the writer-supplied metadata of the latest commit, such as its lineage."""
        return (
            next(
                (commit.about.get("note") for commit in self._newest_first(table)), None
            )
            or {}
        )

    def read(self, table: Table, partition_filter: str | None = None) -> DataFrame:
        """Read the table's current rows with its declared schema. A missing table reads as empty.

        ``partition_filter`` is a SQL predicate on the partition columns.
        """
        commits = self._live_commits(table)
        predicate = partition_filter or "true"
        if commits:
            df = self._resolve(table, commits, predicate)
        elif self.folder.exists(file_name := f"{table.name}.parquet"):
            parquet_df = self._reader(table).parquet(self.folder.child(file_name))
            df = self._with_partitions(table, parquet_df).filter(predicate)
        elif self._seed is not None:
            return self._seed.read(table, partition_filter)
        else:
            df = self._scan(table, [])
        return self._declared(table, df)

    def read_versions(self, table: Table, partition_filter: str = "true") -> DataFrame:
        """Read committed rows with their ``commit`` number, including rows superseded by upserts.

        This requires no join, so callers can pre-aggregate a large table before dropping the
        superseded rows with :meth:`current`.
        """
        df = self._scan(table, self._live_commits(table)).filter(partition_filter)
        return df.filter("removed IS NULL").select(*table.columns, "commit")

    def current(self, table: Table, versions_df: DataFrame) -> DataFrame:
        """Filter ``versions_df`` to rows whose key has not been upserted since their ``commit``."""
        upserts = [
            commit for commit in self._live_commits(table) if commit.kind == _UPSERT
        ]
        return self._unreplaced(table, versions_df, self._scan(table, upserts)).drop(
            "commit"
        )

    def changed_rows(self, table: Table, since: int) -> DataFrame | None:
        """Return rows written after version ``since``, plus deleted keys with other columns null.

        Return None if the changes cannot be determined because the table has been overwritten
        or commits have been removed. Derived tables then need a full rebuild.
        """
        newer_commits = list(
            takewhile(lambda commit: commit.number > since, self._newest_first(table))
        )
        changes = [commit for commit in newer_commits if "keeps" not in commit.about]
        missing_commits = set(range(since + 1, self.version(table))) - set(
            self._commit_numbers(table)
        )
        if (
            not since
            or missing_commits
            or any(commit.kind == _FULL for commit in changes)
        ):
            return None
        return self._declared(table, self._scan(table, changes))

    def read_stream(self, table: Table) -> DataFrame:
        """Read the existing commits of an append-only table as a stream."""
        commit_dirs = ",".join(
            f"{_COMMIT_PREFIX}{commit.number}" for commit in self._live_commits(table)
        )
        reader = self.spark.readStream.schema(table.ddl)
        return reader.parquet(
            self.folder.child(table.name, f"{{{commit_dirs or _COMMIT_PREFIX}}}")
        )

    def replace(
        self, table: Table, df: DataFrame, note: RunRecord | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        Columns outside the declared schema, such as each row's merge action, are also
        written and returned.
        """
        path = self._commit(table, df, _FULL, note=note)
        return self.spark.read.schema(df.schema).parquet(path).drop(*table.partitions)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output that no job reads back and that therefore has no declared schema."""
        return self.replace(Table(name, {}), df)

    def publish_more(self, name: str, df: DataFrame) -> None:
        """Append to an output written by :meth:`publish`, such as an error report."""
        table = Table(name, dict(df.dtypes))
        (self.append if self.has_written(table) else self.replace)(table, df)

    def published(self, name: str) -> DataFrame:
        """Read the latest :meth:`publish` output for ``name``, including rows appended since."""
        table = Table(name, {})
        if not (commits := self._live_commits(table)):
            raise FileNotFoundError(self.folder.child(name))
        return self.spark.read.parquet(
            *self._paths(table, commits), mergeSchema=len(commits) > 1
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        note: RunRecord | None = None,
        *,
        streamed: bool = False,
        retention_filter: RowFilter | None = None,
    ) -> DataFrame:
        """Append ``df`` without rewriting existing data and return the written rows.

        Once too many commits accumulate, they are compacted and ``retention_filter`` is applied.
        A ``streamed`` table is never compacted, because a stream would reprocess the rows.
        """
        df = self._conform(table, df)
        commits = self._live_commits(table)
        if not commits and self.has(table):
            df = self.read(table).unionByName(df, table.wide)
        elif len(self._pending(commits)) >= MAX_LIVE_COMMITS and not streamed:
            self.compact(table, retention_filter)
        self._commit(table, df, _APPEND if commits else _FULL, note=note)
        return self._newest_rows(table)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        cleared: DataFrame | None = None,
        note: RunRecord | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all rows with the same ``table.key``; return the written rows.

        Existing rows for the keys in ``cleared`` are deleted even if ``df`` has no replacement.
        """
        df = self._conform(table, df)
        if not self.has(table):
            return self.replace(table, df, note)
        commits = self._live_commits(table)
        if (
            not commits
            or sum(c.kind == _UPSERT for c in commits) >= MAX_PENDING_UPSERTS
        ):
            self.compact(table)
        if cleared is not None:
            tombstones_df = cleared.selectExpr(
                *table.key_columns, "true AS removed"
            ).distinct()
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(table, df, _UPSERT, note=note)
        return self._newest_rows(table)

    def compact(self, table: Table, retention_filter: RowFilter | None = None) -> None:
        """Compact pending commits, rewriting only the partitions they affect."""
        commits = self._live_commits(table)
        if not commits:
            self._commit(table, self.read(table), _FULL)
            return
        affected = self._touched(table, commits, self._pending(commits))
        df = self._declared(
            table, self._resolve(table, [c.only(affected) for c in commits])
        )
        retained = {
            c.number: sorted(c.folders - affected)
            for c in commits
            if c.folders - affected
        }
        metadata = {
            "note": self.note(table),
            "version": self.version(table),
            "keeps": retained,
        }
        self._commit(
            table, retention_filter(df) if retention_filter else df, _FULL, **metadata
        )

    def obsolete_paths(self, table: Table) -> list[str]:
        """List superseded or abandoned commit and partition paths, which new readers never open."""
        live_commits = {commit.number: commit for commit in self._live_commits(table)}
        paths = []
        for number in self._commit_numbers(table):
            if number in live_commits:
                superseded = self._load(table, number).without(
                    live_commits[number].folders
                )
                paths += self._paths(table, [superseded])
            elif number < max(live_commits, default=0):
                paths.append(self._commit_path(table, number))
        return paths

    def _commit_path(self, table: Table, number: int) -> str:
        return self.folder.child(table.name, f"{_COMMIT_PREFIX}{number}")

    def _paths(self, table: Table, commits: list[_Commit]) -> list[str]:
        partitions = (
            (commit.number, folder)
            for commit in commits
            for folder in sorted(commit.folders)
        )
        return [
            f"{self._commit_path(table, n)}/{folder}".rstrip("/")
            for n, folder in partitions
        ]

    def _commit_numbers(self, table: Table) -> list[int]:
        names = self.folder.entries(table.name)
        return sorted(
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        )

    def _load(self, table: Table, number: int) -> _Commit | None:
        """Load a commit, or return None if it has no marker. Commits are immutable, so cached."""
        if (table.name, number) not in self._known:
            path_parts = (table.name, f"{_COMMIT_PREFIX}{number}")
            names = self.folder.entries(*path_parts)
            kind = next(
                (kind for kind in (_FULL, _APPEND, _UPSERT) if kind in names), None
            )
            if kind is None:
                return None
            metadata = (
                self.folder.read_json(*path_parts, _ABOUT) if _ABOUT in names else {}
            )
            folders = (
                [name for name in names if "=" in name] if table.partitions else [""]
            )
            self._known[table.name, number] = _Commit(
                number, kind, metadata, frozenset(folders)
            )
        return self._known[table.name, number]

    def _newest_first(self, table: Table) -> Iterator[_Commit]:
        for number in reversed(self._commit_numbers(table)):
            commit = self._load(table, number)
            attempt = commit and commit.about.get("attempt")
            if commit and (attempt is None or self.view.sees(attempt)):
                yield commit

    def _live_commits(self, table: Table) -> list[_Commit]:
        commits: list[_Commit] = []
        for commit in self._newest_first(table):
            commits.insert(0, commit)
            if commit.kind == _FULL:
                retained = commit.about.get("keeps", {}).items()
                return [
                    self._load(table, int(n)).only(frozenset(folders))
                    for n, folders in retained
                ] + commits
        return commits

    @staticmethod
    def _pending(commits: list[_Commit]) -> list[_Commit]:
        return [commit for commit in commits if commit.kind != _FULL]

    @staticmethod
    def _touched(
        table: Table, commits: list[_Commit], changes: list[_Commit]
    ) -> frozenset[str]:
        """Return the partitions of ``commits`` in which ``changes`` may add or replace rows."""
        is_partition_local = table.key_fixes_partition or all(
            c.kind != _UPSERT for c in changes
        )
        return frozenset().union(
            *(commit.folders for commit in (changes if is_partition_local else commits))
        )

    def _commit(
        self, table: Table, df: DataFrame, kind: str, **metadata: object
    ) -> str:
        number = max(self._commit_numbers(table), default=0) + 1
        path_parts = (table.name, f"{_COMMIT_PREFIX}{number}")
        path = self._commit_path(table, number)
        df = self._with_partitions(table, df)
        if table.order:
            df = df.sortWithinPartitions(*table.partitions, *table.order)
        elif table.partitions:
            enable_concurrent_writers(df.sparkSession)
        df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
            *table.partitions
        ).parquet(path)
        metadata = {
            k: v
            for k, v in dict(metadata, attempt=self.view.attempt).items()
            if v is not None
        }
        if metadata:
            self.folder.write_json(metadata, *path_parts, _ABOUT)
        self.folder.touch(*path_parts, kind)
        self.view.record(table.name, number)
        return path

    def _reader(self, table: Table, *extra_fields: str) -> DataFrameReader:
        if table.wide:
            return self.spark.read.option("mergeSchema", True)
        return self.spark.read.schema(", ".join((table.ddl, *extra_fields)))

    def _scan(self, table: Table, commits: list[_Commit]) -> DataFrame:
        internal_types = {
            "removed": "boolean",
            "commit": "int",
            **dict.fromkeys(table.partitions, "string"),
        }
        if not (paths := self._paths(table, commits)):
            return empty_table_df(
                self.spark.range(1),
                Table(table.name, {**table.types, **internal_types}),
            )
        reader = self._reader(table, *map(" ".join, internal_types.items()))
        return reader.option("basePath", self.folder.child(table.name)).parquet(*paths)

    def _newest_rows(self, table: Table) -> DataFrame:
        """Read the declared columns of the latest commit, excluding tombstones."""
        declared_table = Table(table.name, table.types, partitions=table.partitions)
        latest_df = self._scan(declared_table, [next(self._newest_first(table))])
        return latest_df.filter("removed IS NULL").select(*table.columns)

    def _resolve(
        self, table: Table, commits: list[_Commit], predicate: str = "true"
    ) -> DataFrame:
        """Return rows not superseded by a later upsert. Unaffected partitions skip the join."""
        upserts = [commit for commit in commits if commit.kind == _UPSERT]
        if not upserts:
            return self._scan(table, commits).filter(predicate)
        upserts_df = self._scan(table, upserts).filter(
            predicate if table.key_fixes_partition else "true"
        )
        affected = self._touched(table, commits, upserts)
        affected_df = self._scan(table, [commit.only(affected) for commit in commits])
        unaffected_df = self._scan(
            table, [commit.without(affected) for commit in commits]
        )
        current_df = self._unreplaced(
            table, affected_df.filter("removed IS NULL"), upserts_df
        )
        return current_df.unionByName(unaffected_df).filter(predicate)

    @staticmethod
    def _unreplaced(table: Table, df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        join_key = F.struct(
            *(F.expr(f"{key_expr} AS key_{i}") for i, key_expr in enumerate(table.key))
        )
        latest_df = upserts_df.groupBy(join_key.alias("upserted_key")).agg(
            F.expr("max(commit) upserted_in")
        )
        is_superseded = (join_key == F.col("upserted_key")) & F.expr(
            "commit < upserted_in"
        )
        return df.join(latest_df, is_superseded, "left_anti")

    @staticmethod
    def _declared(table: Table, df: DataFrame) -> DataFrame:
        if table.wide:
            extra_cols = sorted(name for name in df.columns if name not in table.types)
            df = df.select(*table.columns, *map(named, extra_cols))
        return df.drop(*RESERVED_COLUMNS, *table.partitions)

    @staticmethod
    def _with_partitions(table: Table, df: DataFrame) -> DataFrame:
        partition_exprs = (
            f"{expression} AS {name}" for name, expression in table.partitions.items()
        )
        return df.selectExpr("*", *partition_exprs) if table.partitions else df

    @staticmethod
    def _conform(table: Table, df: DataFrame) -> DataFrame:
        if table.wide:
            return df
        return df.selectExpr(
            *(f"CAST({n} AS {dtype}) AS {n}" for n, dtype in table.types.items())
        )
