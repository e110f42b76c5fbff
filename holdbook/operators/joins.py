"""Join helpers for skewed keys and very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from holdbook.functions.columns import ColumnLike, as_column
from holdbook.session import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 48
_STREAM_SALT_BUCKETS = 64


def _estimate_size_bytes(df: DataFrame) -> int:
    size_exprs = [
        (
            f"coalesce(octet_length(string({field.name})), 0)"
            if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
            else "8"
        )
        for field in df.schema
    ]
    return (
        df.agg(
            F.expr(f"sum({' + '.join(size_exprs)} + {_ROW_OVERHEAD_BYTES})")
        ).first()[0]
        or 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a Spark job."""
    return _estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is within the limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    Spark broadcasts a small dimension. For a larger one, adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle, which a dimension
    just aggregated by the same keys does not. Adding the keys' hash to the join keys forces
    that shuffle. Streaming queries have no AQE, so their facts are salted instead.
    The join keys must have the same types on both sides.
    """
    fact_salt = dimension_salt = F.xxhash64(*keys)
    if facts.isStreaming:
        if fits_broadcast(dimension):
            return facts.join(F.broadcast(dimension), list(keys), how)
        fact_salt = F.pmod(F.hash(*facts.columns), F.lit(_STREAM_SALT_BUCKETS))
        dimension_salt = F.expr(f"explode(sequence(0, {_STREAM_SALT_BUCKETS - 1}))")
    return (
        facts.withColumn("spread", fact_salt)
        .join(dimension.withColumn("spread", dimension_salt), ["spread", *keys], how)
        .drop("spread")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggs: ColumnLike
) -> DataFrame:
    """Add group-level aggregates to every row. The grouping keys must not be null.

    A window would put a whole group into one task; here groups are aggregated map-side
    and skewed keys are split in the join. ``df`` is read twice.
    """
    return lookup_join(df, df.groupBy(*keys).agg(*map(as_column, aggs)), keys, "inner")


class KeySet:
    """The distinct keys of a batch, for null-safe semi and anti joins on much larger tables.

    The keys are materialized and sized once. If they are small enough, they are broadcast and the
    large table is only scanned; otherwise it is shuffled.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows = materialize(df.select(*keys).distinct())
        size_bytes = _estimate_size_bytes(self.rows)
        self.is_empty = size_bytes == 0
        aliased_keys = self.rows.toDF(*(f"wanted_{key}" for key in keys))
        self._wanted = (
            F.broadcast(aliased_keys)
            if size_bytes <= MAX_BROADCAST_BYTES
            else aliased_keys
        )
        self._matches = F.expr(" AND ".join(f"{key} <=> wanted_{key}" for key in keys))

    def inside(self, table: DataFrame) -> DataFrame:
        return table.join(self._wanted, self._matches, "left_semi")

    def outside(self, table: DataFrame) -> DataFrame:
        return table.join(self._wanted, self._matches, "left_anti")


def unseen(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``, using null-safe equality."""
    return flag_new_rows(incoming, existing, keys).filter("is_new").drop("is_new")


def flag_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``incoming`` and add ``is_new``, true for the rows that :func:`unseen` returns."""
    incoming = materialize(incoming)
    matched = KeySet(incoming, keys).inside(existing.select(*keys))
    seen_keys = matched.select(F.struct(*keys).alias("seen_key")).distinct()
    return incoming.join(
        seen_keys, F.struct(*keys) == F.expr("seen_key"), "left"
    ).selectExpr("* EXCEPT (seen_key)", "seen_key IS NULL AS is_new")
