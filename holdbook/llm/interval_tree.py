"""Build the longest-common-prefix (LCP) interval tree of selected suffixes, at any scale.

Suffixes extend to the end of their text and are sorted in rounds. Each round reads more bytes of
the suffixes that are still tied, several times as many as the previous round. Tied suffixes form a
*node*, and those in a node that read the same bytes are deduplicated into one *branch* row. Sorted
branches are assigned consecutive *ranks* and their LCP lengths with the adjacent branches.

The result is an enhanced suffix array, whose intervals are found by a stack-based scan over slices
of ranks. Spans that a slice leaves open, at most two per prefix length, are rescanned with those of
adjacent slices. No task has to hold a whole interval, even one that covers most of the suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdbook.llm.arrays import batch_ranges, sizes_to_bounds, byte_view, segment_ids
from holdbook.operators.joins import lookup_join, with_group_totals
from holdbook.operators.ranking import with_sequential_ids
from holdbook.operators.rows import union_by_name
from holdbook.session import materialize

# Sentinel for left-diverse suffixes: their preceding bytes differ, or one starts its text.
DIVERSE = -1

_PRECEDING_BYTE_SQL = f"if(min(before) = max(before), min(before), {DIVERSE})"
_FIRST_REACH, _REACH_GROWTH = 256, 8
_MERGE_FAN_IN = 16
_BATCH_BYTES = 2**23


class RepeatTree(NamedTuple):
    """Maximal repeats stored as nested intervals, so size does not grow with nesting depth.

    ``groups`` has one row per repeat: ``group_id``, ``length`` in bytes, number of ``occurrences``
    and the ranks ``first`` and ``last``. The repeat occurs at the ``doc_id`` and ``offset`` of
    every row in ``suffixes`` whose ``rank`` is in that inclusive range.
    """

    groups: DataFrame
    suffixes: DataFrame

    def occurrences(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Return ``group_id``, ``length``, ``doc_id`` and ``offset`` for selected or all groups."""
        groups_df = self.groups if selected_df is None else selected_df
        # Explode each interval one page of ranks at a time, so no row holds a large array.
        pages_df = groups_df.selectExpr(
            "*", "explode(sequence(first DIV 4096, last DIV 4096)) AS page"
        )
        ranks_sql = (
            "sequence(greatest(first, page * 4096), least(last, page * 4096 + 4095))"
        )
        members_df = pages_df.repartition("group_id", "page").selectExpr(
            "group_id", "length", f"explode({ranks_sql}) AS rank"
        )
        joined_df = lookup_join(self.suffixes, members_df, ["rank"], "inner")
        return joined_df.select("group_id", "length", "doc_id", "offset")


class Span(NamedTuple):
    """A range of consecutive ranks, with the LCP lengths at its ``left`` and ``right`` edges."""

    first: int
    last: int
    occurrences: int
    before: int
    left: int
    right: int
    group_id: int | None = None
    length: int | None = None


def scan_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Yield the left-diverse intervals closed within sorted ``spans``, then the spans left open.

    Two adjacent spans are merged when neither has a longer LCP on its outer side. They close an
    interval when both outer LCPs are shorter. Only intervals have a ``length`` and a ``group_id``,
    which is always even.
    """
    stack: list[Span] = []
    for current in spans:
        while (
            stack
            and current.left
            and current.left >= max(current.right, stack[-1].left)
        ):
            previous = stack.pop()
            boundary_rank = current.first
            length = current.left
            preceding_byte = (
                current.before if current.before == previous.before else DIVERSE
            )
            count = previous.occurrences + current.occurrences
            current = Span(
                previous.first,
                current.last,
                count,
                preceding_byte,
                previous.left,
                current.right,
            )
            if preceding_byte == DIVERSE and length > max(current.left, current.right):
                yield current._replace(group_id=2 * boundary_rank, length=length)
        if current.left or current.right:
            stack.append(current)
    yield from stack


def _scan_slice(rows: pa.Table) -> pa.Table:
    columns = (
        column.to_pylist()
        for column in rows.drop_columns("slice").sort_by("first").columns
    )
    records = [span._asdict() for span in scan_spans(map(Span, *columns))]
    return pa.Table.from_pylist(
        records, pa.schema((name, pa.int64()) for name in Span._fields)
    )


def _find_intervals(
    spans_df: DataFrame, num_ranks: int, slice_width: int
) -> Iterator[DataFrame]:
    """Scan the open spans in progressively wider slices, until one slice covers all ranks."""
    schema = ", ".join(f"{name} bigint" for name in Span._fields)
    while True:
        slices_df = spans_df.selectExpr(
            *Span._fields[:-2], f"first DIV {slice_width} AS slice"
        )
        spans_df = materialize(
            slices_df.groupBy("slice").applyInArrow(_scan_slice, schema)
        )
        yield spans_df.filter("group_id IS NOT NULL")
        if slice_width > num_ranks:
            return
        spans_df = spans_df.filter("group_id IS NULL")
        slice_width = slice_width * _MERGE_FAN_IN


def _with_suffix_context(
    suffixes_df: DataFrame, texts_df: DataFrame, depth: int, lookahead: int
) -> DataFrame:
    """Add ``before`` (the preceding byte) and ``ahead`` (up to ``lookahead`` bytes from ``depth``)."""

    def extract_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, bounds), suffix_lists = byte_view(batch["bytes"]), batch["suffixes"]
            rows = pa.RecordBatch.from_struct_array(suffix_lists.flatten())
            text_idx = segment_ids(suffix_lists.value_lengths().to_numpy())
            offsets = rows["offset"].to_numpy()
            preceding_bytes = data[bounds[text_idx] + offsets - 1].astype(np.int64)
            rows = rows.append_column(
                "before", pa.array(np.where(offsets, preceding_bytes, DIVERSE))
            )
            starts = bounds[text_idx] + offsets + depth
            ends = np.minimum(starts + lookahead, bounds[text_idx + 1])
            for lo, hi in batch_ranges(sizes_to_bounds(ends - starts), _BATCH_BYTES):
                next_bytes = [
                    data[a:b].tobytes() for a, b in zip(starts[lo:hi], ends[lo:hi])
                ]
                yield rows[lo:hi].append_column(
                    "ahead", pa.array(next_bytes, pa.binary())
                )

    # Group suffixes by text before the join, to avoid copying the text for every suffix.
    grouped_df = suffixes_df.groupBy("text_no").agg(
        F.expr("collect_list(struct(*)) AS suffixes")
    )
    schema = ", ".join(f"{name} bigint" for name in (*suffixes_df.columns, "before"))
    joined_df = texts_df.join(grouped_df, "text_no").select("bytes", "suffixes")
    return joined_df.mapInArrow(extract_context, f"{schema}, ahead binary")


def _find_root_suffixes(texts_df: DataFrame, min_length: int) -> DataFrame:
    """Return the suffixes with a left-diverse prefix, using the prefix hash as their ``node``.

    Sorting restarts from the first byte, so a hash collision adds work but cannot affect results.
    """
    starts_df = texts_df.selectExpr("text_no", "doc_id", "explode(starts) AS offset")
    context_df = _with_suffix_context(starts_df, texts_df, 0, min_length)
    hashed_df = materialize(
        context_df.withColumn("node", F.xxhash64("ahead")).drop("ahead")
    )
    flagged_df = with_group_totals(
        hashed_df, ["node"], f"{_PRECEDING_BYTE_SQL} = {DIVERSE} AS is_diverse"
    )
    return flagged_df.filter("is_diverse").select("node", *starts_df.columns)


def _rank_branches(
    context_df: DataFrame, rank_offset: int, max_node_bytes: int
) -> DataFrame:
    """Rank the distinct branches after ``rank_offset``, splitting large nodes across partitions."""
    branches_df = context_df.groupBy("node", "ahead").agg(
        F.expr("count(*) AS occurrences"), F.expr(f"{_PRECEDING_BYTE_SQL} AS before")
    )
    is_large_sql = f"sum(length(ahead) + 64) > {max_node_bytes} AS large"
    flagged_df = with_group_totals(branches_df, ["node"], is_large_sql)
    # Range partitioning samples keys to the driver, so only large nodes include bytes in the key.
    partitioned_df = flagged_df.repartitionByRange(
        "node", F.expr("if(large, ahead, NULL)")
    )
    return with_sequential_ids(
        partitioned_df.sortWithinPartitions("node", "ahead").drop("large"),
        "rank",
        rank_offset,
    )


def _common_prefix_length(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (diff_bits.bit_length() + 7) // 8


def _branches_to_spans(branches_df: DataFrame, min_length: int) -> DataFrame:
    """Convert each branch to a span, treating LCP lengths below ``min_length`` as zero."""

    @F.arrow_udf("bigint")
    def compute_lcp(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_common_prefix_length, left.to_pylist(), right.to_pylist()), pa.int64()
        )

    next_df = branches_df.selectExpr("node", "rank - 1 AS rank", "ahead AS next")
    lcp_length = F.col("depth") + compute_lcp("ahead", "next")
    pairs_df = branches_df.join(next_df, ["node", "rank"]).select(
        "rank", lcp_length.alias("shared")
    )
    lcp_df = materialize(pairs_df).filter(f"shared >= {min_length}")
    return (
        branches_df.withColumn("length", F.expr("depth + length(ahead)"))
        .drop("ahead")
        .join(lcp_df.selectExpr("rank + 1 AS rank", "shared AS left"), "rank", "left")
        .join(lcp_df.selectExpr("rank", "shared AS right"), "rank", "left")
        .fillna(0, ["left", "right"])
        .selectExpr("*", "rank AS first", "rank AS last")
    )


def build_interval_tree(
    texts_df: DataFrame, min_length: int, max_node_bytes: int, slice_width: int
) -> RepeatTree:
    """Build the tree of maximal repeats of at least ``min_length`` bytes that begin at ``starts``.

    ``texts_df`` has a unique ``text_no``, plus ``doc_id``, ``bytes`` and ``starts``, which must
    include every offset at which such a repeat begins and may include others. A single task sorts
    a node of up to ``max_node_bytes`` bytes, or scans a slice of ``slice_width`` ranks.
    """
    texts_df = materialize(texts_df)
    tied_df = _find_root_suffixes(texts_df, min_length)
    branch_dfs = []
    suffix_dfs = []
    num_ranks = 0
    depth = 0
    lookahead = max(_FIRST_REACH, min_length)
    while True:
        context_df = materialize(
            _with_suffix_context(tied_df, texts_df, depth, lookahead)
        )
        is_repeat_sql = f"occurrences > 1 AND before = {DIVERSE}"
        branches_df = _rank_branches(context_df, num_ranks, max_node_bytes).selectExpr(
            "*",
            f"bigint({depth}) AS depth",
            f"{is_repeat_sql} AND length(ahead) = {lookahead} AS goes_on",
            f"{is_repeat_sql} AND length(ahead) < {lookahead} AS ends_texts",
        )
        ranked_df = lookup_join(
            context_df.drop("before"), branches_df, ["node", "ahead"], "inner"
        )
        ranked_df = materialize(
            ranked_df.select("rank", "goes_on", "text_no", "doc_id", "offset")
        )
        branch_dfs.append(branches_df)
        suffix_dfs.append(ranked_df.select("rank", "doc_id", "offset"))
        num_branches, num_tied = branches_df.selectExpr(
            "count(*)", "count_if(goes_on)"
        ).first()
        num_ranks = num_ranks + num_branches
        depth = depth + lookahead
        lookahead = lookahead * _REACH_GROWTH
        if not num_tied:
            break
        tied_df = ranked_df.filter("goes_on").selectExpr(
            "rank AS node", "text_no", "doc_id", "offset"
        )

    spans_df = materialize(_branches_to_spans(union_by_name(branch_dfs), min_length))
    # Duplicates that reach the end of their texts form an interval, unless the next branch joins it.
    terminal_df = spans_df.filter("ends_texts AND right < length").selectExpr(
        "*", "2 * rank + 1 AS group_id"
    )
    groups_df = union_by_name(
        [
            terminal_df,
            *_find_intervals(
                spans_df.filter("left + right > 0"), num_ranks, slice_width
            ),
        ]
    )
    columns = ("group_id", "length", "occurrences", "first", "last")
    return RepeatTree(groups_df.select(*columns), union_by_name(suffix_dfs))
