"""Pack documents into training sequences by concatenating and chunking.

All documents are concatenated into one token stream and split into fixed-length sequences, so only
the last sequence needs padding. The first pass tokenizes each partition and computes offsets within
it. A prefix sum over the partition totals then gives the second pass each partition's global
offset. No token is shuffled or encoded twice, and the second pass needs no Python workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.functions.columns import lookup_by_index
from holdbook.llm.arrays import (
    batch_ranges,
    sizes_to_bounds,
    to_binary_array,
    byte_view,
)
from holdbook.llm.frames import text_bytes
from holdbook.llm.memory import reclaim_memory
from holdbook.llm.tokenizing import Encoder, Vocabulary
from holdbook.session import materialize

ID_DTYPE = np.dtype("<u4")

# Encoding holds several copies of the ids in memory, so it uses smaller batches than counting.
_BATCH_BYTES = 2**20


def _encode_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = None, 0
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        reclaim_memory()
        for start, end in batch_ranges(byte_view(batch["bytes"])[1], _BATCH_BYTES):
            docs = batch.slice(start, end - start)
            ids, counts = encoder.encode(docs["bytes"])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(ID_DTYPE, copy=False)
            bounds = sizes_to_bounds(counts + 1)
            yield pa.record_batch(
                {
                    "part": np.full(
                        len(docs), TaskContext.get().partitionId(), np.int32
                    ),
                    "before": token_offset + bounds[:-1],
                    "doc_id": docs["doc_id"],
                    "doc_tokens": counts + 1,
                    "ids": to_binary_array(ids, bounds * ID_DTYPE.itemsize).cast(
                        pa.binary()
                    ),
                }
            )
            token_offset += bounds[-1]


def _split_into_sequences(length: int) -> Column:
    """Split a document's ``ids`` at sequence boundaries, given its global offset in ``place``."""
    doc_offset = F.col("place")
    doc_tokens = F.col("doc_tokens")
    sequence_ids = F.expr(
        f"sequence(place div {length}, (place + doc_tokens - 1) div {length})"
    )

    def build_segment(ids: Column, sequence_id: Column) -> Column:
        start = F.greatest(sequence_id * length - doc_offset, F.lit(0))
        size = F.least((sequence_id + 1) * length - doc_offset, doc_tokens) - start
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            doc_tokens,
            sequence_id.alias("sequence_id"),
            ((doc_offset + start) % length).alias("offset"),
            ids.substr(start * ID_DTYPE.itemsize + 1, size * ID_DTYPE.itemsize).alias(
                "ids"
            ),
        )

    # Bind the ids to a lambda variable so they are copied out of the row once, not per segment.
    return F.transform(
        F.array("ids"),
        lambda ids: F.transform(sequence_ids, partial(build_segment, ids)),
    )[0]


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, length: int = 2048
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment within a sequence.

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``, for a total of
    ``doc_tokens``. A segment holds ``length`` of those tokens from position ``start``, stored in
    ``ids`` as little-endian unsigned 32-bit integers, and begins at ``offset`` in sequence
    ``sequence_id``. Sequences are numbered from 0 in input order, and all but the last are full.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null ``doc_id``. A long text spans as many sequences as it needs, an empty input
    produces no segments, and other columns are ignored.
    """
    text_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("bytes")
    )
    # Materialize so that the partition totals match the exact rows that the second pass reads.
    encoded_df = materialize(
        text_df.mapInArrow(
            partial(_encode_partition, vocabulary=vocabulary, end_id=end_id),
            "part int, before bigint, doc_id bigint, doc_tokens bigint, ids binary",
        )
    )
    totals = dict(encoded_df.groupBy("part").sum("doc_tokens").collect())
    offsets = accumulate(
        (totals.get(part, 0) for part in range(max(totals, default=0))), initial=0
    )
    offset_df = encoded_df.withColumn(
        "place", lookup_by_index(offsets, F.col("part")) + F.col("before")
    )
    return offset_df.select("doc_id", F.inline(_split_into_sequences(length)))


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, ``ids`` padded to ``length``, and ``boundaries``.

    ``boundaries`` lists each segment's ``offset``, ``length``, ``doc_id`` and ``start`` in order,
    which a trainer needs to mask attention across documents.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    padding = F.lit(np.array(pad_id, ID_DTYPE).tobytes())
    all_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(segment)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.call_function(
                "rpad", all_ids, F.lit(length * ID_DTYPE.itemsize), padding
            ).alias("ids"),
            F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
        )
    )
