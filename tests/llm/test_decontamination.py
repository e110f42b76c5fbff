"""Test benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdbook.llm.automaton import UNKNOWN, Automaton
from holdbook.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    with_benchmark_hits,
)
from tests.llm.corpora import documents, generate_prose, table, with_conflicting_columns


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_hits(text, items):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) if size else 0):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, item_ids - {None})))


def test_hits_match_brute_force_search(spark):
    rng = Random(4)
    long_item = generate_prose(rng, 30)
    short_item = generate_prose(rng, 14)
    items = [
        (10, long_item),
        (9, long_item[20:]),
        (2, short_item),
        (2, short_item),
        (3, "Two, WORDS!"),
        (4, "É 7"),
    ]
    items += [(5, None), (6, "?!"), (None, "nameless item"), (8, "ha ha")]
    texts = [
        None,
        "",
        "...",
        "two words",
        "two wordsmith",
        "atwo words",
        "é 7",
        "É_7",
        "ha " * 9,
    ]
    texts += [" ".join(long_item.split()[5:n]) for n in (14, 15, 30)] + [
        "a nameless\nitem"
    ]
    texts += [
        f"{short_item.replace(' ', ' -- ')} {generate_prose(rng, 20_000)} {long_item} two words"
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, short_item)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_hit", "hit_spans", "item_id"
    )
    result_df = with_benchmark_hits(docs_df, make_benchmark_df(spark, items))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in result_df.collect()
    ) == Counter((doc_id, *reference_hits(text, items)) for doc_id, text in rows)


def test_hit_spans_use_original_text_offsets(spark):
    # Synthetic benchmark item.
    items = [("q1", "Où est la gare?", "Près du café")]
    benchmark_df = table(
        spark, items, item_id=pa.string(), question=pa.string(), answer=pa.string()
    )
    text = "🙂 Ünï... Où   EST,\nla (gare) — peut-être près du café"
    row = with_benchmark_hits(
        documents(spark, [(1, text)]), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "Où   EST,\nla (gare",
        "près du café",
    ]
    assert [(span.first_word, span.words) for span in row.hit_spans] == [(2, 4), (9, 3)]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark, [(1, "a secret answer"), (2, "an open question"), (3, None)]
    )
    docs_df = with_conflicting_columns(docs_df, "n_hit", "row")
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "Secret answer")])
    )
    assert sorted(clean_df.collect()) == sorted(docs_df.filter("doc_id > 1").collect())
    assert clean_df.columns == docs_df.columns
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 3
    assert drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(1, "x")])
    ).isEmpty()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6),
    st.lists(st.sampled_from([0, 0, 1, 1, 2, UNKNOWN]), max_size=40),
    st.integers(1, 6),
)
def test_automaton_finds_all_pattern_occurrences(items, fragment, window):
    text = fragment * 4
    item_lengths = np.array([len(item) for item in items], np.int64)
    automaton = Automaton(np.array(sum(items, [])), item_lengths, window)
    match_ends, match_lengths, states = automaton.scan(np.array(text, np.int32))
    item_indices, counts = automaton.items_of(states)
    expected = {
        (end - 1, length, item_index)
        for item_index, item in enumerate(items)
        if (length := min(window, len(item)))
        for start in range(len(item) - length + 1)
        for end in range(length, len(text) + 1)
        if text[end - length : end] == item[start : start + length]
    }
    assert (
        set(
            zip(
                np.repeat(match_ends, counts),
                np.repeat(match_lengths, counts),
                item_indices,
            )
        )
        == expected
    )


def test_large_benchmark_builds_compact_automaton():
    rng = Random(5)
    items = [(str(item_id), generate_prose(rng, 400)) for item_id in range(1_000)]
    ids, texts = map(pa.array, zip(*items))
    index = BenchmarkIndex(ids, texts, 10)
    assert texts.nbytes > 2.5 * 2**20 and index.automaton.nbytes < 6 * texts.nbytes
    text = f"{items[0][1][:200]} {generate_prose(rng, 50)} {items[-1][1][-200:]}"
    [actual] = index.findings(pa.array([text])).to_pylist()
    assert (
        actual["n_words"],
        actual["n_hit"],
        tuple(actual["item_ids"]),
    ) == reference_hits(text, items)


def test_rejects_oversized_benchmark_before_collecting(spark):
    with pytest.raises(ValueError, match="over the limit"):
        drop_contaminated(
            documents(spark, []),
            make_benchmark_df(spark, [(1, "x" * 9)]),
            ["text"],
            10,
            9,
        )
