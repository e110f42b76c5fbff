"""Tests for repeated-substring detection against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdbook.llm.arrays import byte_view
from holdbook.llm.fragments import split_fragments
from holdbook.llm.interval_tree import Span, scan_spans
from holdbook.llm.repeats import (
    RepeatSearchConfig,
    block_number,
    decode_remaining_text,
    remove_repeats,
    find_repeat_groups,
    build_repeat_tree,
)
from holdbook.llm.suffix_array import find_maximal_repeats
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns


def small_alphabet_bytes(min_size: int) -> st.SearchStrategy[bytes]:
    return st.lists(st.sampled_from(b"\0ab"), min_size=min_size, max_size=14).map(bytes)


def reference_repeat_removal(rows, window_size):
    """Yield the ``doc_id``, removed spans and remaining bytes of each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        data = text.encode()
        for i in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[i : i + window_size], doc_id)
    for doc_id, text in rows:
        data, spans = (text or "").encode(), []
        for i in range(len(data) - window_size + 1):
            if doc_id is not None and first_doc_ids[data[i : i + window_size]] < doc_id:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= i else i,
                        i + window_size,
                    )
                )
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        remaining = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        yield doc_id, tuple(spans), None if text is None else remaining


def reference_repeat_groups(rows, window_size):
    """Yield each maximal repeat's length and occurrences by extending windows byte by byte."""
    candidates, length = defaultdict(list), window_size
    for doc_id, text in (row for row in rows if None not in row):
        data = text.encode()
        for i in range(len(data) - window_size + 1):
            candidates[data[i : i + window_size]].append((doc_id, i, data))
    while candidates:
        groups = candidates.values()
        candidates = defaultdict(list)
        for group_idx, occurrences in enumerate(groups):
            prev_bytes = {data[max(i - 1, 0) : i] for _, i, data in occurrences}
            if len(occurrences) == 1 or (
                len(prev_bytes) == 1 and b"" not in prev_bytes
            ):
                continue
            next_bytes = [
                data[i + length : i + length + 1] for _, i, data in occurrences
            ]
            if len(set(next_bytes)) > 1 or b"" in next_bytes:
                yield length, tuple(
                    sorted(occurrence[:2] for occurrence in occurrences)
                )
            for byte, occurrence in zip(next_bytes, occurrences):
                if byte:
                    candidates[group_idx, byte].append(occurrence)
        length += 1


def collect_repeat_groups(occurrences_df):
    groups = defaultdict(list)
    for group_id, length, doc_id, offset in occurrences_df.collect():
        groups[group_id, length].append((doc_id, offset))
    return Counter(
        (length, tuple(sorted(positions))) for (_, length), positions in groups.items()
    )


def make_overlapping_corpus():
    rng = Random(3)
    passage = generate_prose(rng, 60)
    phrase = generate_prose(rng, 7)
    original = generate_prose(rng, 150)
    texts = [
        f"{generate_prose(rng, 20)} {phrase} {generate_prose(rng, 20)}"
        for _ in range(40)
    ]
    texts += [
        generate_prose(rng, 30) + passage[n : n + 150] + generate_prose(rng, 9)
        for n in range(0, 90, 7)
    ]
    texts += [original[:i] + "#" + original[i + 1 :] for i in range(0, 800, 61)]
    texts += [original] * 5 + [
        None,
        "",
        "short",
        "a" * 400,
        "a" * 70,
        "ab" * 90,
        "ba" * 31,
    ]
    texts += [passage[:49], passage[:50], "é" * 40 + "è", "è" + "é" * 40 + "ê"]
    texts += ["\0" * 60, "\0" * 55, generate_prose(rng, 30_000) + passage]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return rows + [rows[7], (9, passage), (None, original), (None, None)]


@settings(deadline=None, max_examples=150)
@given(st.dictionaries(small_alphabet_bytes(3), st.booleans(), max_size=5))
def test_finds_all_maximal_repeats_and_their_occurrences(duplicate_flags):
    texts = list(duplicate_flags)
    is_duplicated = np.array(list(duplicate_flags.values()), bool)
    repeats = find_maximal_repeats(pa.array(texts, pa.binary()), is_duplicated, 3)
    positions = list(zip(repeats.text.tolist(), repeats.offset.tolist()))
    groups = [
        (repeats.length[a], sorted(positions[a:b])) for a, b in pairwise(repeats.bounds)
    ]

    contexts = defaultdict(list)
    for text_idx, text in enumerate(texts):
        for copy_idx in range(1 + is_duplicated[text_idx]):
            for start in range(len(text)):
                for end in range(start + 3, len(text) + 1):
                    left = text[start - 1 : start]
                    right = text[end : end + 1]
                    sentinel = (text_idx, copy_idx)
                    contexts[text[start:end]].append(
                        ((text_idx, start), left or sentinel, right or sentinel)
                    )
    expected = []
    for substring, occurrences in contexts.items():
        expected_positions, left_contexts, right_contexts = map(set, zip(*occurrences))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected.append((len(substring), sorted(expected_positions)))
    assert sorted(groups) == sorted(expected)


@settings(deadline=None, max_examples=150)
@given(st.lists(small_alphabet_bytes(0), max_size=6), st.integers(1, 7))
def test_fragments_cover_each_window_once_and_equal_windows_share_a_key(
    texts, window_size
):
    data, bounds = byte_view(pa.array(texts, pa.binary()))
    key_by_window, starts = {}, []
    for start, num_windows, key in zip(*split_fragments(data, bounds, window_size)):
        assert 1 <= num_windows <= window_size // 2 + 1
        for i in range(start, start + num_windows):
            assert (
                key_by_window.setdefault(data[i : i + window_size].tobytes(), key)
                == key
            )
            starts.append(i)
    assert starts == [
        i for a, b in pairwise(bounds) for i in range(a, b - window_size + 1)
    ]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(block_bytes=20_000, crowd=6),
        RepeatSearchConfig(11, 50_000, 40),
    ],
    ids=["one block", "many blocks and crowded marks", "short repeats"],
)
def test_remove_repeats_matches_reference(spark, search):
    rows = make_overlapping_corpus()
    results = remove_repeats(documents(spark, rows), search).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept) for row in results
    )
    assert actual == Counter(reference_repeat_removal(rows, search.min_length))


def test_large_corpus_uses_more_partitions_with_a_single_shuffle(spark):
    rows = make_overlapping_corpus()
    deduped_df = remove_repeats(
        documents(spark, rows), RepeatSearchConfig(block_bytes=8_000, blocks_per_task=2)
    )
    deduped_df = deduped_df.select(
        "doc_id", "removed_spans", "kept", F.spark_partition_id().alias("task")
    )
    results = deduped_df.collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept) for row in results
    )
    assert actual == Counter(reference_repeat_removal(rows, 50))

    partition_ids = {row.task for row in results if row.doc_id is not None}
    assert len(partition_ids) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("- Exchange hashpartitioning(block") == 1


def test_rows_sharing_a_doc_id_spread_across_blocks_and_do_not_deduplicate_each_other(
    spark,
):
    rng = Random(4)
    earlier_passage = generate_prose(rng, 20)
    same_id_passage = generate_prose(rng, 20)
    rows = [
        (5, f"{(earlier_passage, same_id_passage)[n % 2]} {generate_prose(rng, 20)}")
        for n in range(200)
    ]
    rows += [(1, earlier_passage), (9, same_id_passage)]
    docs_df = documents(spark, rows)
    block_counts_df = (
        docs_df.selectExpr("doc_id", "binary(text) AS bytes")
        .groupBy(block_number(10))
        .count()
    )
    assert max(size for _, size in block_counts_df.collect()) < len(rows) / 5

    results = remove_repeats(docs_df, RepeatSearchConfig(block_bytes=6_000)).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept) for row in results
    )
    assert actual == Counter(reference_repeat_removal(rows, 50))


def test_group_covers_full_passage_and_all_occurrences(spark):
    rng = Random(1)
    passage = generate_prose(rng, 80)
    texts = [
        f"{generate_prose(rng, 9 * n)}{n}{passage}{n}{generate_prose(rng, 20)}"
        for n in range(5)
    ]
    texts.append(f"<{passage}>[{passage}]")
    groups_df = find_repeat_groups(
        documents(spark, list(enumerate(texts))), RepeatSearchConfig(block_bytes=900)
    )
    results = groups_df.collect()
    passage_bytes = passage.encode()
    assert {(row.group_id, row.length) for row in results} == {
        (results[0].group_id, len(passage_bytes))
    }
    assert sorted((row.doc_id, row.offset) for row in results) == [
        *((n, text.encode().find(passage_bytes)) for n, text in enumerate(texts)),
        (5, len(passage_bytes) + 3),
    ]


def test_nested_repeat_does_not_split_enclosing_group(spark):
    passage = "".join(Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=900))
    texts = [f"<{passage}>", f"[[{passage}", f"({passage[300:600]})"]
    results = find_repeat_groups(documents(spark, list(enumerate(texts)))).collect()
    assert len({row.group_id for row in results}) == 2
    assert sorted(row[1:] for row in results) == [
        *((300, doc_id, offset) for doc_id, offset in enumerate([301, 302, 1])),
        *((900, doc_id, offset) for doc_id, offset in enumerate([1, 2])),
    ]


@pytest.mark.parametrize(
    "search",
    [RepeatSearchConfig(), RepeatSearchConfig(21, block_bytes=20_000, crowd=6)],
    ids=["one slice", "large nodes and many slices"],
)
def test_repeat_tree_matches_reference_maximal_repeats(spark, search):
    passage = "".join(Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    # Every window of the passage also occurs in a third text, but the passage as a whole does not.
    texts = [f"<{passage}>", f"[{passage}]", passage[:260], passage[140:]]
    rows = make_overlapping_corpus() + list(enumerate(texts, 1000))
    tree = build_repeat_tree(
        with_conflicting_columns(documents(spark, rows), "node", "rank", "starts"),
        search,
    )
    expected = Counter(reference_repeat_groups(rows, search.min_length))
    assert (400, ((1000, 1), (1001, 1))) in expected
    assert collect_repeat_groups(tree.occurrences()) == expected

    sizes = Counter(map(tuple, tree.groups.select("length", "occurrences").collect()))
    assert sizes == Counter(
        (length, len(positions)) for length, positions in expected.elements()
    )
    long_groups = collect_repeat_groups(
        tree.occurrences(tree.groups.filter("length >= 400"))
    )
    assert long_groups == {
        group: count for group, count in expected.items() if group[0] >= 400
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(-1, 1)), max_size=60),
    st.integers(1, 25),
)
def test_two_phase_scan_matches_single_scan(suffixes, slice_size):
    lcp = [0, *(length for length, _ in suffixes[1:]), 0]
    spans = [
        Span(i, i, 1, left_context, *lcp[i : i + 2])
        for i, (_, left_context) in enumerate(suffixes)
    ]
    closed_spans, open_spans = [], []
    for i in range(0, len(spans), slice_size):
        scanned = list(scan_spans(spans[i : i + slice_size]))
        closed_spans += [span for span in scanned if span.length]
        open_spans += (open_in_slice := [span for span in scanned if not span.length])
        assert len(open_in_slice) <= 2 * max(lcp)
    actual = [*closed_spans, *scan_spans(open_spans)]
    expected = scan_spans(spans)
    assert len({span.group_id for span in actual}) == len(actual)
    assert sorted((*s[:3], s.length) for s in actual) == sorted(
        (*s[:3], s.length) for s in expected
    )


def test_group_occurrences_are_identical_and_cover_all_removed_bytes(spark):
    texts = {
        doc_id: text for doc_id, text in make_overlapping_corpus() if doc_id is not None
    }
    rows = list(texts.items())
    groups = defaultdict(list)
    config = RepeatSearchConfig(block_bytes=40_000, crowd=15)
    for row in find_repeat_groups(documents(spark, rows), config).collect():
        groups[row.group_id].append(row)
    covered = set()
    for group in groups.values():
        substrings = {
            texts[doc_id].encode()[offset : offset + length]
            for _, length, doc_id, offset in group
        }
        assert len(substrings) == 1 and len(group) > 1 and len(substrings.pop()) >= 50
        occurrences = [
            (texts[doc_id].encode(), offset, offset + length)
            for _, length, doc_id, offset in group
        ]
        for adjacent_bytes in zip(
            *((text[max(a - 1, 0) : a], text[b : b + 1]) for text, a, b in occurrences)
        ):
            assert b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1
        first_doc_id = min(row.doc_id for row in group)
        covered |= {
            (d, b)
            for _, n, d, offset in group
            if d > first_doc_id
            for b in range(offset, offset + n)
        }
    removed = reference_repeat_removal(rows, 50)
    assert covered == {
        (d, b) for d, spans, _ in removed for span in spans for b in range(*span)
    }


def test_preserves_other_columns_and_drops_partial_utf8_characters(spark):
    shared = "x" * 10 + generate_prose(Random(2), 30) + "x"
    docs_df = documents(
        spark, [(1, f"a{shared}é"), (2, f"ok {shared}è ~1\ufffd"), (3, None)]
    )
    deduped_df = decode_remaining_text(
        remove_repeats(
            with_conflicting_columns(docs_df, "block", "bytes", "spans", "kept")
        )
    )
    assert deduped_df.columns[1:] == [
        "odd.`name`",
        "block",
        "bytes",
        "spans",
        "removed_spans",
        "text",
    ]
    actual = {row.doc_id: (row.text, row.block) for row in deduped_df.collect()}
    assert actual == {
        1: (f"a{shared}é", "mine"),
        2: ("ok  ~1\ufffd", "mine"),
        3: (None, "mine"),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, generate_prose(Random(0), 40))]]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    docs_df = documents(spark, rows)
    assert (
        sorted(
            decode_remaining_text(remove_repeats(docs_df))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )
    assert find_repeat_groups(docs_df).isEmpty()
