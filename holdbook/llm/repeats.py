"""Find and remove repeated substrings with a distributed suffix array.

Documents are hash-partitioned into *blocks* of a few megabytes and split into overlapping
fragments (see :mod:`~holdbook.llm.fragments`). Suffixes that share ``min_length`` bytes lie in
fragments with the same hash (``mark``), so every interval of the longest-common-prefix (LCP) tree
falls into one hash *bucket*, and each bucket sorts and scans its own suffixes. Blocks and buckets
exchange two rounds of messages:

1. Each block sends its fragment hashes and learns which occur more than once in the corpus. The
   other fragments, usually most of the text, are never sent.
2. Each block deduplicates its remaining fragments and sends them. The bucket finds the maximal
   repeats (see :mod:`~holdbook.llm.suffix_array`) and replies with their occurrences.

A passage that occurs in many documents therefore costs its bucket only one entry per block. To
handle skew, the fragments of a hot hash, such as that of boilerplate in many different contexts,
are expanded into single windows that spread across all buckets. Hashes are used only for routing;
matching always compares the actual bytes.

Repeats within fragments determine which bytes are duplicated, which is enough for removal. To list
repeats across the full texts, :mod:`~holdbook.llm.interval_tree` continues the suffix sort from
their start positions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from holdbook.functions.columns import named
from holdbook.llm.arrays import (
    batch_ranges,
    sizes_to_bounds,
    to_binary_array,
    byte_view,
    lists,
    concat_ranges,
    run_bounds,
    to_struct_array,
    segment_sums,
)
from holdbook.llm.fragments import Fragments, split_fragments, expand_to_windows
from holdbook.llm.frames import text_bytes
from holdbook.llm.interval_tree import RepeatTree, build_interval_tree
from holdbook.llm.memory import reclaim_memory
from holdbook.llm.suffix_array import Occurrences, find_maximal_repeats, substrings

_UNIQUE, _SHARED, _CROWDED = range(3)
# Each bucket is searched in sub-partitions, keyed by eight more bits of the hash.
_NUM_PARTS = 256
_SUFFIX_BATCH_SIZE = 2**15

_MESSAGE_HEADER_SCHEMA = "address bigint, sender bigint"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and partitioning settings for the search.

    Each block holds about ``block_bytes`` of text. A task needs up to fifty times that much memory
    and processes at most about ``blocks_per_task`` blocks. A hash with more than ``crowd``
    fragments is treated as a hot key. These three settings do not affect which bytes are found to
    repeat.
    """

    min_length: int = 50
    block_bytes: int = 4 * 2**20
    crowd: int = 20_000
    blocks_per_task: int = 32


class _DistinctFragments(NamedTuple):
    """A block's distinct fragments in bucket order, with the occurrences (``copies``) of each."""

    texts: pa.Array
    copies: Fragments
    bounds: np.ndarray


def _build_messages(
    addresses: np.ndarray, sender: int, **payload: np.ndarray | pa.Array
) -> pa.Table:
    return pa.table(
        {"address": addresses, "sender": np.full(len(addresses), sender), **payload}
    )


def _build_replies(messages: pa.Table, **payload: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(
        {"address": messages["sender"], "sender": messages["address"], **payload}
    )


def _flatten_payload(messages: pa.Table, column: str) -> np.ndarray:
    return messages[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _payload_bounds(messages: pa.Table, column: str) -> np.ndarray:
    return sizes_to_bounds(messages[column].combine_chunks().value_lengths().to_numpy())


class _Block:
    """A block's documents, sorted deterministically so every pass yields the same fragments."""

    def __init__(self, rows: pa.Table, config: RepeatSearchConfig, num_buckets: int):
        reclaim_memory()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("bytes", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = self.rows["doc_id"].to_numpy()
        self.data, self.bounds = byte_view(self.rows["bytes"])
        self.window = config.min_length
        self.buckets = num_buckets
        self.fragments = self._addressed(
            split_fragments(self.data, self.bounds, self.window)
        )

    def _addressed(self, fragments: Fragments) -> Fragments:
        """Store the bucket id in the upper 32 bits of each hash, so that hashes sort by bucket."""
        upper, lower = (
            half.astype(np.int64) for half in np.divmod(fragments.mark, 2**32)
        )
        return fragments._replace(mark=(upper % self.buckets) << 32 | lower)

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def report_marks(self) -> pa.Table:
        hashes, counts = np.unique(self.fragments.mark, return_counts=True)
        message_bounds = run_bounds(hashes >> 32)
        return _build_messages(
            hashes[message_bounds[:-1]] >> 32,
            self.number,
            marks=lists(hashes.astype(np.int32), message_bounds),
            counts=lists(counts.astype(np.int32), message_bounds),
        )

    def _wording(self, messages: pa.Table) -> _DistinctFragments:
        hash_indices = np.unique(self.fragments.mark, return_inverse=True)[1]
        hash_classes = _flatten_payload(messages.sort_by("sender"), "kinds")[
            hash_indices
        ]
        hot_windows = expand_to_windows(
            self.data, self.fragments.take(hash_classes == _CROWDED), self.window
        )
        field_pairs = zip(
            self.fragments.take(hash_classes == _SHARED), self._addressed(hot_windows)
        )
        candidates = Fragments(*map(np.concatenate, field_pairs))
        candidates = candidates.take(np.argsort(candidates.mark >> 32, kind="stable"))
        encoded = substrings(
            self.data, candidates.start, candidates.windows + self.window - 1
        )
        encoded = encoded.dictionary_encode()
        text_ids = encoded.indices.to_numpy()
        order = np.argsort(text_ids, kind="stable")
        return _DistinctFragments(
            encoded.dictionary, candidates.take(order), run_bounds(text_ids[order])
        )

    def send_fragments(self, messages: pa.Table) -> pa.Table:
        texts, copies, copy_bounds = self._wording(messages)
        first_copies = copies.take(copy_bounds[:-1])
        message_bounds = run_bounds(first_copies.mark >> 32)
        data, bounds = byte_view(texts)
        codec = pa.Codec("zstd", 1)
        offsets = bounds[message_bounds]
        compressed = [
            codec.compress(data[a:b], asbytes=True)
            for a, b in zip(offsets, offsets[1:])
        ]
        return _build_messages(
            first_copies.mark[message_bounds[:-1]] >> 32,
            self.number,
            packed=pa.array(compressed, pa.binary()),
            windows=lists(first_copies.windows.astype(np.int16), message_bounds),
            parts=lists(first_copies.mark.astype(np.int8), message_bounds),
            repeated=lists(pa.array(np.diff(copy_bounds) > 1), message_bounds),
            first_ids=lists(
                self.ids[self._document_at(first_copies.start)], message_bounds
            ),
        )

    def place_starts(self, messages: pa.Table) -> pa.Table:
        """Return the texts that contain a repeat, each with the offsets where repeats start."""
        _, copies, copy_bounds = self._wording(messages)
        flags = _flatten_payload(messages.sort_by("sender"), "opens")
        flag_offsets = sizes_to_bounds(copies.windows[copy_bounds[:-1]])[:-1]
        is_start = flags[
            concat_ranges(np.repeat(flag_offsets, np.diff(copy_bounds)), copies.windows)
        ]
        starts = np.sort(concat_ranges(copies.start, copies.windows)[is_start])
        bounds = np.searchsorted(starts, self.bounds)
        columns = {
            "text_no": (self.number << 32) + np.arange(len(self.ids)),
            "doc_id": self.ids,
            "bytes": self.rows["bytes"],
            "starts": lists(
                starts - np.repeat(self.bounds[:-1], np.diff(bounds)), bounds
            ),
        }
        return pa.table(columns).filter(np.diff(bounds) > 0)

    def _covered_bytes(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal byte spans duplicated from earlier documents."""
        _, copies, copy_bounds = self._wording(messages)
        first_copies = copies.take(copy_bounds[:-1])
        seen = np.zeros(len(self.data), bool)
        flags = _flatten_payload(messages.sort_by("sender"), "seen")
        copy_counts = np.diff(copy_bounds)
        flag_offsets = np.repeat(
            sizes_to_bounds(first_copies.windows)[:-1], copy_counts
        )
        # The flags describe the block's first copy. Copies in later documents are always duplicates.
        doc_ids = self.ids[self._document_at(copies.start)]
        is_duplicate = np.repeat(
            doc_ids > np.repeat(doc_ids[copy_bounds[:-1]], copy_counts), copies.windows
        )
        is_duplicate |= flags[concat_ranges(flag_offsets, copies.windows)]
        seen[concat_ranges(copies.start, copies.windows)] = is_duplicate

        starts = np.flatnonzero(seen)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = np.diff(starts) > self.window
        is_boundary[np.searchsorted(starts, self.bounds)] = True
        return starts[is_boundary[:-1]], starts[is_boundary[1:]] + self.window

    def cut_repeats(self, messages: pa.Table) -> pa.Table:
        starts, ends = self._covered_bytes(messages)
        span_bounds = np.searchsorted(starts, self.bounds)
        doc_starts = np.repeat(self.bounds[:-1], np.diff(span_bounds))
        spans = lists(
            to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
            span_bounds,
        )
        remaining = to_binary_array(
            np.delete(self.data, concat_ranges(starts, ends - starts)),
            self.bounds - sizes_to_bounds(segment_sums(ends - starts, span_bounds)),
        )
        remaining = pc.if_else(
            self.rows["bytes"].is_valid(), remaining.cast(pa.binary()), None
        )
        passthrough = self.rows.drop_columns(["block", "doc_id", "bytes"])
        return passthrough.append_column("spans", spans).append_column(
            "kept", remaining
        )


def _classify_hashes(messages: pa.Table, skew_threshold: int) -> pa.Table:
    hash_indices = np.unique(_flatten_payload(messages, "marks"), return_inverse=True)[
        1
    ]
    totals = np.bincount(hash_indices, _flatten_payload(messages, "counts"))[
        hash_indices
    ]
    hash_classes = np.select(
        [totals == 1, totals <= skew_threshold], [_UNIQUE, _SHARED], _CROWDED
    )
    return _build_replies(
        messages,
        kinds=lists(hash_classes.astype(np.int8), _payload_bounds(messages, "marks")),
    )


class _BucketPart(NamedTuple):
    """A batch of bucket ``entries``, the distinct ``text`` id of each, and the repeats found."""

    entries: np.ndarray
    text: np.ndarray
    found: Occurrences


class _Bucket:
    """The fragments sent to one bucket by all blocks. Each fragment is one *entry* in a message."""

    def __init__(self, messages: pa.Table, window: int):
        self.mail = messages.sort_by("sender")
        self.window = window
        self.letters = _payload_bounds(self.mail, "windows")
        self.windows = _flatten_payload(self.mail, "windows").astype(np.int64)

    def _search(self) -> Iterator[_BucketPart]:
        bounds = sizes_to_bounds(self.windows + self.window - 1)
        codec = pa.Codec("zstd")
        sizes = np.diff(bounds[self.letters]).tolist()
        data = b"".join(map(codec.decompress, self.mail["packed"].to_pylist(), sizes))
        texts = to_binary_array(data, bounds)
        repeated = _flatten_payload(self.mail, "repeated")

        parts = _flatten_payload(self.mail, "parts").view(np.uint8)
        order = np.argsort(parts, kind="stable")
        part_bounds = sizes_to_bounds(np.bincount(parts, minlength=_NUM_PARTS))
        for start, end in batch_ranges(
            sizes_to_bounds(self.windows[order])[part_bounds], _SUFFIX_BATCH_SIZE
        ):
            entries = order[part_bounds[start] : part_bounds[end]]
            encoded = texts.take(entries).dictionary_encode()
            text_ids = encoded.indices.to_numpy()
            has_duplicates = np.bincount(text_ids, 1 + repeated[entries]) > 1
            yield _BucketPart(
                entries,
                text_ids,
                find_maximal_repeats(encoded.dictionary, has_duplicates, self.window),
            )

    def report_starts(self) -> pa.Table:
        """Flag each window of each entry at which a repeat starts."""
        window_bounds = sizes_to_bounds(self.windows)
        stride = self.window // 2 + 1
        is_start = np.zeros(window_bounds[-1], bool)
        for entries, text_ids, repeats in self._search():
            start_mask = np.zeros(len(text_ids) * stride, bool)
            windows = self.windows[entries]
            start_mask[repeats.text * stride + repeats.offset] = True
            is_start[concat_ranges(window_bounds[entries], windows)] = start_mask[
                concat_ranges(text_ids * stride, windows)
            ]
        return _build_replies(
            self.mail, opens=lists(pa.array(is_start), window_bounds[self.letters])
        )

    def report_seen(self) -> pa.Table:
        """Flag each window of each entry that lies in a repeat also found in an earlier document."""
        first_ids = _flatten_payload(self.mail, "first_ids")
        window_bounds = sizes_to_bounds(self.windows)
        seen = np.zeros(window_bounds[-1], bool)
        sentinel_id = np.iinfo(np.int64).max
        for entries, text_ids, repeats in self._search():
            doc_ids = first_ids[entries]
            windows = self.windows[entries]
            min_id_by_text = np.full(text_ids.max(initial=0) + 1, sentinel_id)
            np.minimum.at(min_id_by_text, text_ids, doc_ids)
            min_id_by_group = np.minimum.reduceat(
                min_id_by_text[repeats.text], repeats.bounds[:-1]
            )

            stride = self.window // 2 + 1
            repeat_windows = repeats.length - self.window + 1
            min_id_by_window = np.full(len(min_id_by_text) * stride, sentinel_id)
            np.minimum.at(
                min_id_by_window,
                concat_ranges(repeats.text * stride + repeats.offset, repeat_windows),
                np.repeat(
                    np.repeat(min_id_by_group, np.diff(repeats.bounds)), repeat_windows
                ),
            )
            seen_earlier = min_id_by_window[
                concat_ranges(text_ids * stride, windows)
            ] < np.repeat(doc_ids, windows)
            seen[concat_ranges(window_bounds[entries], windows)] = seen_earlier
        return _build_replies(
            self.mail, seen=lists(pa.array(seen), window_bounds[self.letters])
        )


def block_number(num_blocks: int) -> Column:
    """Return a row's block. ``bytes`` is hashed too, to spread out rows that share a ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id", "bytes"), F.lit(num_blocks))


def _exchange_messages(
    df: DataFrame,
    config: RepeatSearchConfig,
    reply_step: tuple[Callable[[_Bucket], pa.Table], str],
    final_step: tuple[Callable[[_Block, pa.Table], pa.Table], StructType | str],
) -> DataFrame:
    """Run both message rounds over ``df``, which has ``doc_id`` and ``bytes`` columns.

    ``reply_step`` builds a bucket's final reply and ``final_step`` turns the replies into a block's
    output; each is a ``(function, schema)`` pair. Documents are shuffled once, and all three passes
    reuse that shuffle. A corpus too large for the session's shuffle partition count is split into
    more partitions, which bounds both the per-task sort and the work lost when a task fails.
    """
    total_bytes = df.selectExpr("sum(length(bytes) + 64)").first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    num_tasks = math.ceil(num_blocks / config.blocks_per_task)
    needs_repartition = num_tasks > int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def group_by_key(input_df: DataFrame, key: str) -> GroupedData:
        return (
            input_df.repartition(num_tasks, key) if needs_repartition else input_df
        ).groupBy(key)

    blocks = group_by_key(df.withColumn("block", block_number(num_blocks)), "block")

    def apply_to_blocks(
        messages_df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        return blocks.cogroup(group_by_key(messages_df, "address")).applyInArrow(
            lambda block, messages: func(_Block(block, config, num_blocks), messages),
            schema,
        )

    hashes_df = blocks.applyInArrow(
        lambda block: _Block(block, config, num_blocks).report_marks(),
        f"{_MESSAGE_HEADER_SCHEMA}, marks array<int>, counts array<int>",
    )
    hash_classes_df = group_by_key(hashes_df, "address").applyInArrow(
        lambda messages: _classify_hashes(messages, config.crowd),
        f"{_MESSAGE_HEADER_SCHEMA}, kinds array<tinyint>",
    )
    fragments_df = apply_to_blocks(
        hash_classes_df,
        _Block.send_fragments,
        f"{_MESSAGE_HEADER_SCHEMA}, packed binary, windows array<smallint>, parts array<tinyint>, "
        "repeated array<boolean>, first_ids array<bigint>",
    )
    reply_func, reply_schema = reply_step
    replies_df = group_by_key(fragments_df, "address").applyInArrow(
        lambda messages: reply_func(_Bucket(messages, config.min_length)),
        f"{_MESSAGE_HEADER_SCHEMA}, {reply_schema}",
    )
    return apply_to_blocks(
        hash_classes_df.unionByName(replies_df, allowMissingColumns=True), *final_step
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove each repeated substring from every document but the one with the smallest ``doc_id``.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs in an earlier
    document of the original input. All rows and columns are preserved, except that ``text`` is
    replaced by:

    * ``removed_spans``: the maximal removed spans, as ``start`` and ``end`` byte offsets;
    * ``kept``: the remaining bytes, concatenated. A span boundary may split a multi-byte
      character; see :func:`decode_remaining_text`.

    Existing columns with those names are overwritten. A null text has no spans and stays null.
    Substrings that repeat only within one document, or across rows with the same id, are kept.
    Rows with a null id are left intact and do not affect other rows. Texts may be of any length,
    and empty input produces empty output.
    """
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", "removed_spans", "kept")
    ]
    aliases = [f"carried_{i}" for i in range(len(passthrough_cols))]
    input_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("binary").alias("bytes"),
        *(named(name).alias(alias) for name, alias in zip(passthrough_cols, aliases)),
    )
    schema = StructType(
        input_df.select(aliases).schema.fields
        + DataType.fromDDL(f"spans {_SPANS_TYPE}, kept binary").fields
    )
    deduplicated_df = _exchange_messages(
        input_df.filter("doc_id IS NOT NULL"),
        config,
        (_Bucket.report_seen, "seen array<boolean>"),
        (_Block.cut_repeats, schema),
    )
    null_id_df = input_df.filter("doc_id IS NULL").select(
        *aliases, F.array().cast(_SPANS_TYPE), "bytes"
    )
    return deduplicated_df.union(null_id_df).toDF(
        *passthrough_cols, "removed_spans", "kept"
    )


def decode_remaining_text(df: DataFrame) -> DataFrame:
    """Decode the output of :func:`remove_repeats` back to ``text``, dropping partial characters."""
    remaining = F.col("kept").cast("string")
    replacement_char = "\N{REPLACEMENT CHARACTER}"

    def replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
        )

    # Spark turns invalid bytes into replacement characters, so escape any that are already in the
    # text to preserve them.
    repaired = F.make_valid_utf8(
        replace_all(remaining, ("~", "~0"), (replacement_char, "~1"))
    )
    cleaned = replace_all(
        repaired, (replacement_char, ""), ("~1", replacement_char), ("~0", "~")
    )
    return df.withColumn(
        "text", F.coalesce(F.try_validate_utf8(remaining), cleaned)
    ).drop("kept")


def build_repeat_tree(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> RepeatTree:
    """Build the tree of all maximal repeats in the full texts, as intervals of sorted suffixes.

    A repeat is maximal if its occurrences are neither all preceded nor all followed by the same
    byte. If another document shares only part of a passage, that part therefore forms its own
    group. Every maximal repeat starts where a fragment-level repeat does, so only those suffixes
    are sorted. Each is read about as far as its longest repeat, so the cost of a periodic region
    is quadratic in its length.

    Repeats within a single document count, as do duplicate rows. Rows without an id or text are
    skipped, other columns are ignored, and empty input produces no groups.
    """
    input_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("bytes")
    )
    texts_df = _exchange_messages(
        input_df.filter("doc_id IS NOT NULL"),
        config,
        (_Bucket.report_starts, "opens array<boolean>"),
        (
            _Block.place_starts,
            "text_no bigint, doc_id bigint, bytes binary, starts array<bigint>",
        ),
    )
    return build_interval_tree(
        texts_df, config.min_length, config.block_bytes, config.crowd
    )


def find_repeat_groups(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return one row per repeat occurrence: ``group_id``, ``length``, ``doc_id``, byte ``offset``.

    This expands the entire result of :func:`build_repeat_tree`. Groups can nest deeply in periodic
    text or among many near-duplicates, so occurrences can far outnumber the input bytes. For such
    a corpus, filter the tree's groups first.
    """
    return build_repeat_tree(docs, config).occurrences()
