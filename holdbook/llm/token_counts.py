"""Per-document token counts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.llm.frames import text_bytes
from holdbook.llm.tokenizing import BATCH_BYTES, Encoder, Vocabulary


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of the full ``text``, without a shuffle.

    Texts are encoded in batches of ``batch_bytes`` regardless of row count, and longer texts are
    split at safe boundaries. Only the counts are returned to the JVM. Null and empty texts have
    zero tokens, duplicate rows are preserved, empty input produces an empty result, and an
    existing ``n_tokens`` column is overwritten.
    """

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(vocabulary, batch_bytes)
            yield pa.array(encoder.count(texts))

    return docs.withColumn("n_tokens", count_tokens(text_bytes()))
