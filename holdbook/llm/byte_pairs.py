"""Byte-level BPE: encode texts to token ids with offsets, and decode ids back to bytes.

Tasks pre-tokenize batches of texts with :mod:`~holdbook.llm.pretokens` and pass the slices to
:mod:`~holdbook.llm.pair_merging`. The ids match those of ``tiktoken`` without special tokens, but
require no tokenizer library and no shuffle.

As in :mod:`~holdbook.llm.packing`, ids and offsets are binary columns of little-endian 32-bit
integers, which a data loader can use without decoding.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.llm.arrays import (
    sizes_to_bounds,
    to_binary_array,
    byte_view,
    split_batches,
    concat_ranges,
    to_struct_array,
)
from holdbook.llm.memory import reclaim_memory
from holdbook.llm.pair_merging import MergeTable, PieceCache
from holdbook.llm.pretokens import PreTokenizer

TOKEN_DTYPE = np.dtype("<u4")
BATCH_BYTES = 2**21

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class RankedVocabulary:
    """Maps token bytes to BPE ranks, with derived lookup tables. Serialized with each task."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.merges = MergeTable(ranks)
        self.splitter = PreTokenizer()
        rank_to_token = {rank: token for token, rank in ranks.items()}
        # The extra final entry is the fallback for out-of-range ids.
        tokens = [
            rank_to_token.get(rank, _REPLACEMENT_BYTES)
            for rank in range(max(rank_to_token) + 2)
        ]
        self.tokens = pa.array(tokens, pa.large_binary())
        self.token_sizes = np.fromiter(map(len, tokens), np.int32)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> RankedVocabulary:
        """Load a ``.tiktoken`` ranks file from ``directory``, by default ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls({b64decode(token): int(rank) for token, rank in entries})


def _pretokenize(
    pretokenizer: PreTokenizer, data: np.ndarray, bounds: np.ndarray, max_bytes: int
) -> Iterator[pa.Array]:
    """Yield pre-tokens as slices of ``data``, in batches of about ``max_bytes``."""
    pending_starts: list[np.ndarray] = []
    for starts in filter(len, pretokenizer.piece_starts(data, bounds)):
        pending_starts.append(starts)
        if starts[-1] - pending_starts[0][0] >= max_bytes:
            yield to_binary_array(data, np.concatenate(pending_starts))
            pending_starts = [starts[-1:]]
    yield to_binary_array(data, np.concatenate([*pending_starts, [len(data)]]))


def _pack_uint32(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data = values.astype(TOKEN_DTYPE).view(np.uint8)
    return to_binary_array(data, bounds * TOKEN_DTYPE.itemsize).cast(pa.binary())


def encode_batches(
    vocabulary: RankedVocabulary,
    batches: Iterator[pa.Array],
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.Array]:
    """Encode valid UTF-8 texts to ``ids`` and ``offsets``, about ``batch_bytes`` at a time."""
    cache = None
    for texts in split_batches(batches, batch_bytes):
        cache = cache or PieceCache(vocabulary.ranks, vocabulary.merges)
        data, bounds = byte_view(texts)
        pretoken_batches = _pretokenize(vocabulary.splitter, data, bounds, batch_bytes)
        ids = np.concatenate(
            [cache.encode(pretokens) for pretokens in pretoken_batches]
        )
        offsets = sizes_to_bounds(vocabulary.token_sizes[ids])
        id_bounds = np.searchsorted(offsets, bounds)
        offsets[:-1] -= np.repeat(bounds[:-1], np.diff(id_bounds))
        yield to_struct_array(
            ids=_pack_uint32(ids, id_bounds),
            offsets=_pack_uint32(offsets[:-1], id_bounds),
        )


def decode_batches(
    tokens: pa.Array, batches: Iterator[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Decode packed ids to bytes with one gather per batch, then split into rows by offset."""
    for rows in split_batches(batches, batch_bytes):
        data, bounds = byte_view(rows)
        counts, trailing_bytes = np.divmod(np.diff(bounds), TOKEN_DTYPE.itemsize)
        if trailing_bytes.any():
            data = np.delete(
                data, concat_ranges(bounds[1:] - trailing_bytes, trailing_bytes)
            )
        ids = np.minimum(data.view(TOKEN_DTYPE), len(tokens) - 1)
        decoded, offsets = byte_view(tokens.take(ids))
        yield to_binary_array(decoded, offsets[sizes_to_bounds(counts)]).cast(
            pa.binary()
        )


def with_token_ids(
    docs: DataFrame, vocabulary: RankedVocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids``, ``offsets`` and ``n_tokens`` columns.

    Each offset is the byte position at which a token starts, so any slice of ids decodes to the
    bytes between its offsets. Special tokens are treated as ordinary text.

    Null or empty texts produce no ids, and invalid UTF-8 is encoded as U+FFFD. Texts, including
    long ones, are processed ``batch_bytes`` at a time, and a long pre-token, such as an unbroken
    run of letters, is merged a few kilobytes at a time. Duplicate rows are each encoded, empty
    input gives an empty DataFrame, and existing columns with the output names are overwritten.
    """

    @F.arrow_udf("ids binary, offsets binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reclaim_memory()
        return encode_batches(vocabulary, batches, batch_bytes)

    # Mark as nondeterministic so Spark does not re-encode for downstream UDFs such as the decoder.
    encode_expr = encode.asNondeterministic()(F.make_valid_utf8("text"))
    encoded = F.col("ids")
    return docs.withColumn("ids", encode_expr).withColumns(
        {
            "ids": encoded["ids"],
            "offsets": encoded["offsets"],
            "n_tokens": (F.length(encoded["ids"]) / TOKEN_DTYPE.itemsize).cast(
                "bigint"
            ),
        }
    )


def decode_token_ids(vocabulary: RankedVocabulary, ids: Column | str = "ids") -> Column:
    """Decode packed ``ids`` to bytes. Cast the result to a string to get the text.

    Null decodes to empty bytes and unknown ids to U+FFFD. A truncated trailing id is ignored.
    A slice of a text's ids may start or end in the middle of a multi-byte character.
    """
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reclaim_memory()
        return decode_batches(tokens, batches)

    return decode(ids)
