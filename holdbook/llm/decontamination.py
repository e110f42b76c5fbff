"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A to Z are lowercased, and a *word* is
a run of ASCII letters, digits and non-ASCII characters. Items are matched by their *n-grams*: any
``ngram_size`` consecutive words, or the whole item if it is shorter. A single
:mod:`~holdbook.llm.automaton` holds every n-gram, so each document is scanned once for all items
and the corpus is never shuffled or copied.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.llm.arrays import (
    byte_view,
    lists,
    segment_ids,
    split_batches,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from holdbook.llm.automaton import UNKNOWN, Automaton
from holdbook.llm.frames import text_bytes
from holdbook.llm.memory import reclaim_memory
from holdbook.llm.words import build_translation_table, split_words

MAX_BENCHMARK_BYTES = 2**27

_ALPHABET = build_translation_table(string.digits)
_BATCH_BYTES = 2**21
_HIT_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "hit_spans": "array<struct<start bigint, end bigint, first_word bigint, words bigint>>",
}


class BenchmarkIndex:
    """An automaton over the benchmark ``texts``, with its vocabulary and item id lookup."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, ngram_size: int):
        self._item_ids = item_ids.drop_null().unique().sort()
        self._id_numbers = (
            pc.index_in(item_ids, self._item_ids).fill_null(-1).to_numpy()
        )
        words, _, _, bounds = split_words(texts, _ALPHABET)
        self._vocabulary = words.dictionary
        self.automaton = Automaton(
            words.indices.to_numpy(), np.diff(bounds), ngram_size
        )

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return one struct per text with the columns described in :func:`with_benchmark_hits`."""
        words, word_starts, word_ends, bounds = split_words(texts, _ALPHABET)
        vocab_ids = (
            pc.index_in(words.dictionary, self._vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        # Append an UNKNOWN sentinel to each text so no match or hit span crosses into the next.
        stream = np.insert(vocab_ids[words.indices.to_numpy()], bounds[1:], UNKNOWN)
        stream_bounds = bounds + np.arange(len(bounds))
        match_last, match_lengths, states = self.automaton.scan(stream)

        is_hit = np.zeros(len(stream), bool)
        is_hit[concat_ranges(match_last - match_lengths + 1, match_lengths)] = True
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        )
        span_bounds = np.searchsorted(span_starts, stream_bounds)
        text_idx = segment_ids(np.diff(span_bounds))
        data, byte_bounds = byte_view(texts)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        offsets = (
            byte_bounds[text_idx],
            word_starts[span_starts - text_idx],
            word_ends[span_ends - 1 - text_idx],
        )
        origin, start, stop = (
            pos - np.searchsorted(continuation_bytes, pos) for pos in offsets
        )
        first_word = span_starts - stream_bounds[text_idx]
        span_lengths = span_ends - span_starts
        spans = to_struct_array(
            start=start - origin,
            end=stop - origin,
            first_word=first_word,
            words=span_lengths,
        )
        match_text_idx = np.searchsorted(stream_bounds, match_last, "right") - 1
        return to_struct_array(
            n_words=np.diff(bounds),
            n_hit=segment_sums(span_lengths, span_bounds),
            item_ids=self._ids_by_text(match_text_idx, states, len(texts)),
            hit_spans=lists(spans, span_bounds),
        )

    def _ids_by_text(
        self, text_idx: np.ndarray, states: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, states = np.unique([text_idx, states], axis=1)
        items, counts = self.automaton.items_of(states)
        id_codes = self._id_numbers[items]
        pairs = np.unique((np.repeat(text_idx, counts) << 32 | id_codes)[id_codes >= 0])
        bounds = np.searchsorted(pairs >> 32, np.arange(n_texts + 1))
        return lists(self._item_ids.take(pairs & 0xFFFFFFFF), bounds)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add columns to ``docs`` describing how ``text`` overlaps the ``fields`` of ``benchmark``.

    * ``n_words``: the number of words in the text;
    * ``n_hit``: the number of words covered by a matching n-gram;
    * ``item_ids``: the ids of the items with a matching n-gram, as sorted strings;
    * ``hit_spans``: the maximal runs of matched words, each with its ``start`` and ``end``
      character offsets in the original text, its ``first_word`` and its number of ``words``.

    Existing columns with these names are overwritten. A null item or document text has no words,
    and texts of any length are scanned in full. An item with a null ``item_id`` still matches but
    is not listed. Duplicate items count once, and duplicate documents each keep their row. An
    empty benchmark matches nothing, and empty ``docs`` returns no rows.

    The automaton is broadcast and takes about six times the size of the items. That size is checked
    first, and a ``ValueError`` is raised if it exceeds ``max_benchmark_bytes``. Either raise the
    limit to what executor memory allows, or split the benchmark and check each part separately.
    """
    texts = F.explode(F.array(*map(text_bytes, fields))).alias("bytes")
    items = benchmark.select(F.col("item_id").cast("string"), texts).distinct()
    [size] = items.selectExpr(
        "sum(length(bytes) + coalesce(length(item_id), 0) + 1)"
    ).first()
    if (size or 0) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {size} bytes, over the limit of {max_benchmark_bytes}"
        )
    columns = (column.combine_chunks() for column in items.toArrow().columns)
    index = BenchmarkIndex(*columns, ngram_size)

    # Spark broadcasts large UDF closures, so each executor fetches the index only once.
    @F.arrow_udf(", ".join(map(" ".join, _HIT_COLUMN_TYPES.items())))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reclaim_memory()
        return map(index.findings, split_batches(batches, _BATCH_BYTES))

    scanned = docs.withColumn("hit_spans", scan(text_bytes()))
    return scanned.withColumns(
        {name: F.col("hit_spans")[name] for name in _HIT_COLUMN_TYPES}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`with_benchmark_hits` finds a match, preserving the schema.

    Null and empty texts, duplicate rows and columns of any name are kept. A single hit drops a
    document regardless of its length. An empty benchmark drops nothing.
    """
    nested = docs.select("text", F.struct("*").alias("row"))
    with_hits = with_benchmark_hits(
        nested, benchmark, fields, ngram_size, max_benchmark_bytes
    )
    return with_hits.filter("n_hit = 0").select("row.*")
