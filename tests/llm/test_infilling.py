"""Test boundary sets against NumPy arrays, and fill-in-the-middle against a Python reference."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdbook.llm import boundary_sets
from holdbook.llm.boundary_sets import CHUNK_SIZE, BoundarySet
from holdbook.llm.infilling import (
    Sentinels,
    compute_split_offsets,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns

UNIT_PATTERN = re.compile("[A-Za-z]+|[^A-Za-z]")
RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "training_text")


def reference_infilling(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT_PATTERN.findall(text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(
        draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if spm_draw % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_rank_and_select_match_numpy_for_all_container_types():
    rng = np.random.default_rng(0)
    runs = np.repeat(rng.random(CHUNK_SIZE // 64) < 0.5, 64)
    densities = (0, 0.01, 0.4, 0, 0, 1, 0.9)
    chunks = [*(rng.random(CHUNK_SIZE) < density for density in densities), runs, ~runs]
    members = np.flatnonzero(np.concatenate(chunks))
    boundary_set = BoundarySet(chunks)
    assert Counter(map(type, boundary_set.containers)) == {
        boundary_sets.ArrayContainer: 1,
        boundary_sets.BitmapContainer: 2,
        boundary_sets.RunContainer: 3,
    }
    ranks = rng.permutation(len(members))
    offsets = rng.permutation(10 * CHUNK_SIZE)
    assert len(boundary_set) == len(members)
    assert np.array_equal(boundary_set.select(ranks), members[ranks])
    assert np.array_equal(boundary_set.rank(offsets), np.searchsorted(members, offsets))


def test_rank_is_zero_for_empty_set():
    assert BoundarySet([]).rank(np.array([0, CHUNK_SIZE])).tolist() == [0, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aZ@[`{ é東😀\n"), st.integers(0, 99), st.integers(0, 99))
    )
)
def test_split_offsets_match_sampled_unit_boundaries(rows):
    draws = np.array([row[1:] for row in rows], np.int64).reshape(-1, 2)
    counts, split_offsets = compute_split_offsets(
        pa.array([row[0] for row in rows], pa.string()), draws
    )
    for (text, *row_draws), count, offsets in zip(
        rows, counts, split_offsets.tolist(), strict=True
    ):
        units = UNIT_PATTERN.findall(text)
        assert count == len(units)
        assert offsets == sorted(
            len("".join(units[: n % (count + 1)]).encode()) for n in row_draws
        )


def test_infilling_matches_reference_and_round_trips(spark):
    rng = Random(1)
    edge_cases = [
        None,
        "",
        " ",
        "a",
        "<P>",
        "x <M> y",
        "<",
        "<S",
        "P><",
        "<<S<P<M",
        "é東😀",
        "\0\r\n",
    ]
    long_texts = [
        generate_prose(rng, 200_000),
        "7" * 200_000,
        "a" * 200_000,
        ("b" * 99 + " ") * 2_000,
    ]
    texts = [
        *edge_cases * 12,
        *long_texts * 2,
        *(generate_prose(rng, 30) for _ in range(100)),
    ]
    rows = [
        *enumerate(texts, -5),
        (None, "no key at all"),
        (3, "twice over"),
        (3, "twice over"),
    ]
    result_df = fill_in_middle(documents(spark, rows))
    actual = Counter(
        map(
            tuple, result_df.select("doc_id", *RESULT_COLUMNS, restore_text()).collect()
        )
    )
    assert actual == Counter(
        (key, *reference_infilling(key, text), text or "") for key, text in rows
    )
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_respects_form_sentinel_and_seed_options(spark):
    docs_df = documents(
        spark, [(n, generate_prose(Random(n), 40) + " <P>") for n in range(30)]
    )
    sentinels = Sentinels("<|before|>", "<|after|>", "<|gap|>")
    first_epoch, second_epoch = (
        fill_in_middle(
            docs_df, seed=seed, cut_percent=100, spm_percent=100, sentinels=sentinels
        )
        .withColumn("restored", restore_text(sentinels))
        .collect()
        for seed in (1, 2)
    )
    assert all(row.training_text.startswith("<|after|>") for row in first_epoch)
    assert all(row.restored == row.text for row in first_epoch + second_epoch)
    assert not {row.training_text for row in first_epoch} & {
        row.training_text for row in second_epoch
    }


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("a", "a", "c"), ("ab", "bc", "d"), ("|p|",)]
)
def test_rejects_empty_or_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_preserves_other_columns_and_avoids_shuffle(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "one two")]), "start", "end", *RESULT_COLUMNS
    )
    result_df = fill_in_middle(docs_df)
    row = result_df.first()
    assert tuple(row[name] for name in RESULT_COLUMNS) == reference_infilling(
        1, "one two"
    )
    assert (row["odd.`name`"], row.start, row.end, row.text) == ("mine",) * 3 + (
        "one two",
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("find_cuts(") == 1
    assert fill_in_middle(documents(spark, [])).collect() == []
