"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke ri mo lu sa ten vor ni é ü pa the ing".split()


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each of ``names``, plus one whose name requires quoting."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in ("odd.`name`", *names))
    )
