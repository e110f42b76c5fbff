"""Spark session configuration, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ALLOW_DUPLICATE_KEYS_KEY = "spark.sql.variant.allowDuplicateKeys"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is used.
    _ALLOW_DUPLICATE_KEYS_KEY: "true",
    # A popular security or a very large investor skews the join key. Splitting the skewed
    # partition is worth an extra shuffle after the join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Date ranges explode about 10x after their last shuffle, so even small partitions are costly.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Concurrent writers avoid a sort when writing the panel's yearly partitions.
    _MAX_CONCURRENT_WRITERS_KEY: "32",
    # Reports share most of their stages, so cache the generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state holds one row per position or fill, which does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_materialized_dfs: WeakSet[DataFrame] = WeakSet()
_scratch_root_lock = Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    builder = SparkSession.builder.appName("holdbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in an externally created session, unless already configured.

    This is the only setting that affects results. Spark reads it at execution time and has no
    per-expression equivalent.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_KEY, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_KEY, "true")


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent file writers in an externally created session, unless already configured.

    Otherwise each task first sorts its rows by output partition, and the panel's daily rows, which
    are only generated in that task, spill to disk. Spark has no per-write equivalent. The setting
    is never reset, because a write planned with it in another thread must also execute with it.
    """
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(
            _MAX_CONCURRENT_WRITERS_KEY, SESSION_SETTINGS[_MAX_CONCURRENT_WRITERS_KEY]
        )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def partitions_for_streams(spark: SparkSession) -> Iterator[None]:
    """Temporarily set a local session's shuffle partitions to its core count, unless configured.

    A streaming query keeps one state store per partition and cannot coalesce small partitions,
    and Spark's default of 200 is far too many for one machine.
    """
    should_override = (
        _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    )
    if should_override:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    with _scratch_root_lock:
        current_dir = spark.sparkContext.getCheckpointDir()
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
        if root is None:
            if not _is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="holdbook-")
        if current_dir is None:
            spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    if df not in _materialized_dfs:
        _checkpoint_root(df.sparkSession)
        df = df.checkpoint()
        _materialized_dfs.add(df)
    return df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the executors that a large write leaves idle. All actions
    finish before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
