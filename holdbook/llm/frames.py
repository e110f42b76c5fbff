"""DataFrame helpers shared by several corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**48


def text_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on the hash of ``key``.

    The input is first filtered down to a small multiple of ``max_rows``, which bounds what the
    final top-N task reads regardless of the number of partitions.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(bucket < fraction * _HASH_BUCKETS).orderBy(bucket).limit(max_rows)
