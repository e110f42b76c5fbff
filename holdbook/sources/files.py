"""Batch and streaming readers for directories of raw files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from threading import Lock
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdbook.operators.ranking import with_row_number
from holdbook.operators.rows import keep_first
from holdbook.schemas import Table
from holdbook.session import materialize
from holdbook.sources.folders import Folder
from holdbook.sources.store import TableStore, get_max_id

# Overwriting a file creates a new file version.
_FILE_VERSION_TYPES = {
    "inner_path": "string",
    "arrived_at": "timestamp",
    "length": "bigint",
}
_FILE_VERSION_KEY = list(_FILE_VERSION_TYPES)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, Spark's file source skips files that are backdated by more than a week.
_MAX_FILE_AGE = "36500d"
# Streams multiply arrival numbers by this stride to leave gaps for files not yet registered.
_STREAM_ARRIVAL_STRIDE = 2**20

# The steps of a run scan the same directories concurrently, but a registry allows only one writer.
_registry_lock = Lock()


def scan_files(
    spark: SparkSession, folder: str, underscore_subdir: str | None = None
) -> DataFrame:
    """Recursively read all files under ``folder``, including empty ones.

    ``inner_path`` holds the relative path and ``steps`` its segments. Spark treats file names
    that start with an underscore as hidden; under ``underscore_subdir`` they are read anyway.
    """
    root = Folder(spark, folder)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    files_df = files_df.unionByName(_list_empty_files(files_df))
    if underscore_subdir and root.exists(underscore_subdir):
        files_df = files_df.unionByName(
            _read_underscore_prefixed_files(spark, root.child(underscore_subdir))
        )
    return _add_file_metadata(files_df, root)


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int, discover_files: bool = True
) -> DataFrame:
    """Stream files like :func:`scan_files`, but read each path once and skip hidden files.

    The directory need not exist yet. If ``discover_files`` is false, no new files are picked up.
    """
    parent, name = folder.rsplit("/", 1)
    options = {
        "recursiveFileLookup": True,
        "ignoreMissingFiles": True,
        "maxFileAge": _MAX_FILE_AGE,
    }
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    path_glob = f"{parent}/{{{name if discover_files else '_closed'}}}"
    files_df = reader.load(path_glob, maxFilesPerTrigger=files_per_batch, **options)
    return _add_file_metadata(files_df, Folder(spark, folder))


def _add_file_metadata(files_df: DataFrame, root: Folder) -> DataFrame:
    return files_df.selectExpr(
        f"substring(path, {len(root.qualified_path()) + 2}) AS inner_path",
        "split(inner_path, '/') AS steps",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS arrived_at",
        "length",
        "content",
    )


def assign_arrival_numbers(
    files_df: DataFrame, name: str, registry: TableStore | None
) -> DataFrame:
    """Add an ``arrival_no`` to the output of :func:`scan_files`, ordered by modification time.

    If given, ``registry`` persists the numbers under ``name``. Each file version then keeps a
    stable number, and a new version is numbered above all earlier ones, even if it is backdated
    or overwrites another file.
    """
    return files_df.join(
        get_registered_files(files_df, name, registry), _FILE_VERSION_KEY
    )


def get_registered_files(
    files_df: DataFrame, name: str, registry: TableStore | None
) -> DataFrame:
    """Register new file versions and return the arrival numbers of all known versions.

    This includes versions that no longer exist. See :func:`assign_arrival_numbers`.
    """
    table = Table(f"landed_{name}", {"arrival_no": "bigint", **_FILE_VERSION_TYPES})
    versions_df = files_df.select(*_FILE_VERSION_KEY)

    def add_arrival_no(df: DataFrame, offset: int) -> DataFrame:
        numbered_df = with_row_number(
            df, [], ["arrived_at", "inner_path"], "arrival_no", "bigint"
        )
        return numbered_df.withColumn("arrival_no", F.col("arrival_no") + offset)

    if registry is None:
        return add_arrival_no(versions_df, 0)
    with _registry_lock:
        registered_df = registry.read(table)
        new_df = versions_df.join(registered_df, _FILE_VERSION_KEY, "left_anti")
        if not new_df.isEmpty():
            registry.append(
                table, add_arrival_no(new_df, get_max_id(registered_df, table))
            )
        return registry.read(table)


def get_first_versions(stream_df: DataFrame, registered_df: DataFrame) -> DataFrame:
    """Add arrival numbers from :func:`get_registered_files` to :func:`stream_files` output.

    Later versions of a path are excluded; see :func:`get_overwritten_files`. A file that lands
    while the stream is running is not registered yet. It is numbered above all registered files
    and below all files registered later.
    """
    max_arrival_no = registered_df.agg(F.max("arrival_no")).first()[0] or 0
    first_versions_df = keep_first(
        registered_df, ["inner_path"], "arrival_no"
    ).selectExpr(
        "inner_path", "arrival_no", "struct(arrived_at, length) AS first_version"
    )
    hash_offset = (
        F.pmod(F.xxhash64("inner_path"), F.lit(_STREAM_ARRIVAL_STRIDE - 1)) + 1
    )
    arrival_no = F.coalesce(
        F.col("arrival_no") * _STREAM_ARRIVAL_STRIDE,
        hash_offset + max_arrival_no * _STREAM_ARRIVAL_STRIDE,
    )
    return (
        stream_df.join(first_versions_df, "inner_path", "left")
        .where("coalesce(first_version = struct(arrived_at, length), true)")
        .withColumn("arrival_no", arrival_no)
    )


def get_overwritten_files(files_df: DataFrame, registered_df: DataFrame) -> DataFrame:
    """Return files that replaced an earlier version, numbered as in :func:`get_first_versions`."""
    first_versions_df = registered_df.groupBy("inner_path").agg(
        F.expr("min(arrival_no) AS arrival_no")
    )
    later_versions_df = registered_df.join(
        first_versions_df.select("arrival_no"), "arrival_no", "left_anti"
    )
    renumbered_df = later_versions_df.withColumn(
        "arrival_no", F.col("arrival_no") * _STREAM_ARRIVAL_STRIDE
    )
    return files_df.join(renumbered_df, _FILE_VERSION_KEY)


def _list_empty_files(scanned_df: DataFrame) -> DataFrame:
    """Return the files that Spark lists but emits no row for. Their modification time is unknown."""
    spark = scanned_df.sparkSession
    jvm = scanned_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scanned_df._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(paths, jvm.Encoders.STRING()).toDF()
    placeholder_exprs = (
        "timestamp_millis(0) AS modificationTime",
        "0L AS length",
        "X'' AS content",
    )
    return (
        DataFrame(paths_jdf, spark)
        .selectExpr(
            "url_decode(replace(replace(value, '+', '%2B'), ':///', ':/')) AS path"
        )
        .join(scanned_df, "path", "left_anti")
        .selectExpr("path", *placeholder_exprs)
    )


def _read_underscore_prefixed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the underscore-prefixed files that Spark skips in the subdirectories of ``folder``.

    Both listing and reading run on the executors.
    """
    base_folder = Folder(spark, folder)
    base_path = base_folder.qualified_path()
    uri = quote(re.sub("^s3a:", "s3:", base_path), safe="/:@")

    def list_subdirs(_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        entries = filesystem.get_file_info(fs.FileSelector(root))
        yield pd.DataFrame(
            {"name": [e.base_name for e in entries if not e.is_file]}, dtype=object
        )

    def list_hidden_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["name"]):
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{name}", recursive=True)
            )
            hidden_files = [
                file
                for file in entries
                if file.is_file and file.base_name.startswith("_")
            ]
            if hidden_files:
                yield pd.DataFrame(
                    (file.path.removeprefix(root), file.mtime_ns // 10**6, file.size)
                    for file in hidden_files
                )

    @F.pandas_udf("binary")
    def read_content(relative_paths: pd.Series) -> pd.Series:
        filesystem, root = fs.FileSystem.from_uri(uri)
        return relative_paths.map(
            lambda path: filesystem.open_input_file(root + path).read()
        )

    subdirs_df = spark.range(0, 1, numPartitions=1).mapInPandas(
        list_subdirs, "name string"
    )
    hidden_files_df = subdirs_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInPandas(list_hidden_files, "inner_path string, millis bigint, length bigint")
    return materialize(hidden_files_df).select(
        F.concat(F.lit(base_path), "inner_path").alias("path"),
        F.expr("timestamp_millis(millis) AS modificationTime"),
        "length",
        read_content("inner_path").alias("content"),
    )
