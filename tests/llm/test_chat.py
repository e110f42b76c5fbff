"""Test branch selection against a tree traversal, and template round trips, on synthetic chats."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random
from statistics import mean

import pyarrow as pa
import pytest

from holdbook.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    format_turns,
    parse_turns,
    unescape,
)
from holdbook.llm.reply_trees import select_best_branches
from holdbook.operators import joins
from tests.llm.corpora import table, with_conflicting_columns


def make_messages_df(spark, rows):
    id_columns = dict.fromkeys(("tree_id", "message_id", "parent_id"), pa.int64())
    return table(
        spark,
        rows,
        **id_columns,
        role=pa.string(),
        text=pa.string(),
        score=pa.float64(),
    )


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def test_best_branches_match_reference_traversal(spark):
    rng, rows, expected = Random(6), [], {}
    for tree_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (33, 1), (60, 3), (40, 40), (25, 6)]
    ):
        parents = [
            None,
            *(rng.randrange(max(0, n - lookback), n) for n in range(1, size)),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = {None: []}
        for n, parent in enumerate(parents):
            paths[n] = [*paths[parent], n]
        ranking = [
            (-mean(scores[n] for n in paths[leaf]), leaf)
            for leaf in {*paths} - {*parents}
        ]
        for rank, (_, leaf) in enumerate(sorted(ranking)[:3], 1):
            expected[tree_id, rank] = dict(enumerate(map(str, paths[leaf])))
    rng.shuffle(rows)

    actual = defaultdict(dict)
    for row in select_best_branches(
        make_messages_df(spark, rows), per_tree=3
    ).collect():
        assert row.turn not in actual[row.tree_id, row.rank]
        actual[row.tree_id, row.rank][row.turn] = row.text
    assert actual == expected


def test_handles_trees_with_nulls_orphans_duplicates_and_cycles(spark):
    rows = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "in the null tree", float("nan")),
        (1, 5, 99, "user", "orphan", 1.0),
        (1, 6, 5, "assistant", "a", 1.0),
        (1, 6, 5, "assistant", "a", 1.0),
        (1, 6, 5, "assistant", "b", 9.0),
        (1, 7, 5, "assistant", "tied", 1.0),
        (1, None, 6, "user", "no id", 1.0),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
        (2, 3, 2, "user", "off the circle", 1.0),
        (3, 1, 1, "user", "answers itself", 1.0),
    ]
    messages_df = with_conflicting_columns(
        make_messages_df(spark, rows), "node", "leaf", "rank", "turn", "written"
    )
    actual = format_conversations(messages_df, per_tree=None).collect()
    assert {
        (row.tree_id, row.rank): (row.score, parse_turns(row.text)) for row in actual
    } == {
        (None, 1): (0, [("", ""), ("assistant", "in the null tree")]),
        (1, 1): (1, [("user", "orphan"), ("assistant", "a")]),
        (1, 2): (1, [("user", "orphan"), ("assistant", "tied")]),
    }


def test_template_round_trips_and_loss_spans_cover_only_assistant_turns(spark):
    rng = Random(7)
    fragments = [*CONTROL_STRINGS, *"\\<[|>\n🙂é s", "<\\/s>", "<|end", "$0"]
    roles = ["user", "assistant", "assistant", "system", "<|text|>"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n)))
            for n in range(n_turns)
        ]
        for n_turns in [*range(1, 9)] * 5
    ]
    chats.append([("user", "?"), ("assistant", "</s> " * 200_000)])
    rows = [
        (tree_id, n, n - 1 if n else None, *turn, 0.0)
        for tree_id, turns in enumerate(chats)
        for n, turn in enumerate(turns)
    ]
    actual = sorted(format_conversations(make_messages_df(spark, rows)).collect())
    for row, turns in zip(actual, chats, strict=True):
        assert parse_turns(row.text) == turns and row.n_turns == len(turns)
        assert sum(map(row.text.count, CONTROL_STRINGS)) == 2 + 3 * len(turns)
        loss_texts = [unescape(row.text[start:end]) for start, end in row.loss_spans]
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_messages_df(spark, [])).isEmpty()
    assert format_turns(make_turns_df(spark, [])).isEmpty()


def test_orders_turns_with_gaps_ties_nulls_and_duplicates(spark):
    rows = [(1, 9, "assistant", "b"), (1, 9, "assistant", "a"), (1, -3, "user", None)]
    rows += [
        (1, None, "user", "last"),
        (None, None, None, "x"),
        (None, None, None, None),
    ]
    rows += [(2, 0, "user", "again")] * 60 + [(2, 1, "assistant", "enough")]
    result_df = format_turns(
        with_conflicting_columns(
            make_turns_df(spark, rows), "key", "tie", "id", "learned"
        )
    )
    assert {row.tree_id: parse_turns(row.text) for row in result_df.collect()} == {
        1: [("user", ""), ("assistant", "a"), ("assistant", "b"), ("user", "last")],
        2: [("user", "again")] * 60 + [("assistant", "enough")],
        None: [("", ""), ("", "x")],
    }


@pytest.mark.parametrize(
    "broadcast_bytes, shuffles", [(joins.MAX_BROADCAST_BYTES, 1), (0, 2)]
)
def test_text_is_shuffled_at_most_twice(
    spark, monkeypatch, capsys, broadcast_bytes, shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    result_df = format_turns(
        make_turns_df(spark, [(1, 0, "user", "?"), (1, 1, "assistant", "!")])
    )
    result_df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        1
        <= sum(bool(re.search("(text|written)#", columns)) for columns in exchanges)
        <= shuffles
    )
    assert parse_turns(result_df.first().text) == [("user", "?"), ("assistant", "!")]
