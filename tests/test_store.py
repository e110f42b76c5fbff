"""Tests for TableStore reads, writes, compaction and atomicity."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from holdbook.schemas import Table
from holdbook.sources import store as stores
from holdbook.sources.runs import Run, get_finished_steps
from holdbook.sources.store import TableStore
from tests.tables import values

NOTES = Table("notes", {"topic": "string", "level": "int"}, key=("topic",))
NOTES_BY_LEVEL = replace(NOTES, partitions={"tens": "level DIV 10"})
NOTES_BY_INITIAL = replace(NOTES, partitions={"initial": "left(topic, 1)"})


@pytest.fixture
def store(spark, warehouse) -> TableStore:
    return TableStore(spark, warehouse)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, NOTES.ddl).coalesce(1)


def test_missing_table_reads_as_empty(store):
    assert not store.has(NOTES)
    assert store.read(NOTES).dtypes == list(NOTES.types.items())
    assert values(store.read(NOTES)) == []


def test_table_can_be_overwritten_from_itself(store, notes):
    store.replace(NOTES, notes(("a", 1)))
    original_df = store.read(NOTES)
    store.replace(NOTES, original_df.selectExpr("topic", "level + 1 AS level"))
    assert values(store.read(NOTES)) == [("a", 2)]
    assert values(original_df) == [("a", 1)]


def test_uncommitted_writes_are_not_visible(store, notes, warehouse):
    store.replace(NOTES, notes(("a", 1)))
    notes(("half", 2)).write.parquet(f"{warehouse}/notes/commit=2")
    with pytest.raises(PySparkException):
        store.replace(NOTES, notes(("b", 3)).filter("raise_error('stop') IS NULL"))
    assert values(store.read(NOTES)) == [("a", 1)]
    store.append(NOTES, notes(("c", 4)))
    assert values(store.read(NOTES)) == [("a", 1), ("c", 4)]
    assert f"{warehouse}/notes/commit=2" in store.obsolete_paths(NOTES)


def test_append_carries_over_seed_rows_without_modifying_seed(
    spark, notes, tmp_path, warehouse
):
    notes(("a", 1)).write.parquet(str(tmp_path / "seed" / "notes.parquet"))
    seed = TableStore(spark, str(tmp_path / "seed"))
    TableStore(spark, warehouse, seed).append(NOTES, notes(("b", 2)))
    assert values(TableStore(spark, warehouse).read(NOTES)) == [("a", 1), ("b", 2)]
    assert values(seed.read(NOTES)) == [("a", 1)]


def test_append_writes_only_new_rows(spark, store, notes, warehouse):
    store.append(NOTES, notes(("a", 1)))
    store.append(NOTES, notes(("b", 2)))
    assert values(spark.read.parquet(f"{warehouse}/notes/commit=2")) == [("b", 2)]


@pytest.mark.parametrize("table", [NOTES, NOTES_BY_LEVEL], ids=["flat", "partitioned"])
def test_upsert_replaces_all_rows_for_each_key(store, notes, table):
    store.replace(table, notes(("a", 1), ("a", 12), ("b", 3), ("c", 4), (None, 5)))
    written_df = store.upsert(
        table, notes(("a", 6), (None, 27)), cleared=notes(("b", 0), ("a", 0))
    )
    store.append(table, notes(("a", 8)))
    store.upsert(table, notes())
    assert values(written_df) == [(None, 27), ("a", 6)]
    assert values(store.read(table)) == [(None, 27), ("a", 6), ("a", 8), ("c", 4)]


def test_partitions_are_pruned(store, notes):
    store.replace(NOTES_BY_LEVEL, notes(("a", 1), ("b", 12)))
    filtered_df = store.read(NOTES_BY_LEVEL, partition_filter="tens = '1'")
    assert values(filtered_df) == [("b", 12)]
    assert (
        "PartitionFilters: [isnotnull(tens"
        in filtered_df._jdf.queryExecution().toString()
    )


def test_pending_upserts_are_compacted_without_deleting_files(
    store, notes, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 2)
    for level in range(4):
        store.upsert(NOTES, notes(("a", level), (f"t{level}", level)))
    assert values(store.read(NOTES)) == [("a", 3), *((f"t{n}", n) for n in range(4))]
    obsolete = store.obsolete_paths(NOTES)
    assert len(obsolete) == 3
    assert all(Path(path).exists() for path in obsolete)


@pytest.mark.parametrize(("streamed", "obsolete"), [(False, 3), (True, 0)])
def test_appends_are_compacted_unless_streamed(
    store, notes, monkeypatch, streamed, obsolete
):
    monkeypatch.setattr(stores, "MAX_LIVE_COMMITS", 2)
    for level in range(4):
        store.append(NOTES, notes(("a", level)), streamed=streamed)
    assert values(store.read(NOTES)) == [("a", level) for level in range(4)]
    assert len(store.obsolete_paths(NOTES)) == obsolete


def test_compaction_rewrites_only_changed_partitions(store, notes, warehouse):
    def list_partitions(commit: int) -> list[str]:
        return sorted(
            path.name for path in Path(warehouse).glob(f"notes/commit={commit}/*=*")
        )

    store.replace(
        NOTES_BY_INITIAL, notes(("a", 1), ("an", 2), ("b", 3), ("c", 4), (None, 5))
    )
    store.upsert(NOTES_BY_INITIAL, notes(("a", 6)), cleared=notes(("c", 0)))
    store.compact(NOTES_BY_INITIAL)
    store.append(NOTES_BY_INITIAL, notes(("be", 7)), {"day": 2})
    store.compact(NOTES_BY_INITIAL)
    assert (list_partitions(3), list_partitions(5)) == (["initial=a"], ["initial=b"])
    assert values(store.read(NOTES_BY_INITIAL)) == [
        (None, 5),
        ("a", 6),
        ("an", 2),
        ("b", 3),
        ("be", 7),
    ]
    assert store.note(NOTES_BY_INITIAL) == {"day": 2}
    obsolete = [
        path.split("commit=")[1] for path in store.obsolete_paths(NOTES_BY_INITIAL)
    ]
    assert obsolete == ["1/initial=a", "1/initial=b", "1/initial=c", "2", "4"]


def test_change_tracking_survives_compaction_but_not_overwrite(store, notes):
    store.replace(NOTES, notes(("a", 1), ("b", 2), ("c", 3)))
    store.upsert(NOTES, notes(("a", 4)), cleared=notes(("b", 0)))
    store.compact(NOTES)
    store.append(NOTES, notes(("d", 5)))
    assert values(store.changed_rows(NOTES, 1)) == [("a", 4), ("b", None), ("d", 5)]
    assert values(store.changed_rows(NOTES, store.version(NOTES))) == []
    store.replace(NOTES, notes())
    assert store.changed_rows(NOTES, 1) is None


def test_run_publishes_writes_atomically(spark, store, notes, warehouse):
    def make_append_step(topic: str):
        return lambda view: TableStore(spark, warehouse, view=view).append(
            NOTES, notes((topic, 0))
        )

    store.replace(NOTES, notes())
    abandoned_run = Run(store.folder, {"day": 1})
    abandoned_run.step("first", make_append_step("never"))
    Run(store.folder, {"day": 2}).step("first", make_append_step("a"))
    resumed_run = Run(store.folder, {"day": 2})
    old_snapshot = store.snapshot()
    resumed_run.step("first", make_append_step("twice"))
    resumed_run.step("second", make_append_step("b"))
    assert values(store.read(NOTES)) == []
    with pytest.raises(RuntimeError, match="another run"):
        abandoned_run.publish({})
    resumed_run.publish({"day": 2})
    assert values(store.read(NOTES), "topic") == [("a",), ("b",)]
    assert values(old_snapshot.read(NOTES)) == []
    assert get_finished_steps(store.folder, 2) == {
        "first": {"notes": [3]},
        "second": {"notes": [4]},
    }
    assert Run(store.folder, {"day": 2}).previous == {"day": 2}
