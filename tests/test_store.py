"""Tests that store commits are atomic and idempotent, regardless of where a job fails."""

import pytest

from tallymark.runtime import files
from tallymark.sources import store as store_module
from tallymark.sources.store import Store, Table
from tests.helpers import make_df, collect_sorted

PRICES = Table("prices", "item string, price int", key=("item",))
JOURNAL = Table("journal", "item string, price int")


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda **settings: Store(spark, str(tmp_path / "store"), **settings)


def apply_batch(store, batch_name, rows, delete=(), size=1):
    def update(commit, _):
        changes = make_df(store.spark, rows, PRICES.schema)
        commit.write(JOURNAL, changes)
        commit.write(
            PRICES, changes, delete=make_df(store.spark, delete, PRICES.schema)
        )

    store.apply_once({batch_name: size}, update)


def test_upserts_deletes_and_time_travel(spark, open_store):
    store = open_store()
    apply_batch(store, "first", [("a", 1), ("b", 2), ("c", 3)])
    apply_batch(store, "second", [("b", 20), ("d", 4)], delete=[("b", 2), ("c", 3)])

    assert collect_sorted(store.read(PRICES)) == [("a", 1), ("b", 20), ("d", 4)]
    assert collect_sorted(store.read(PRICES, as_of=1)) == [("a", 1), ("b", 2), ("c", 3)]
    lookup_keys = make_df(spark, [("b",), ("b",), ("c",)], "item string")
    assert collect_sorted(store.read(PRICES, among=lookup_keys)) == [("b", 20)]
    assert spark.read.parquet(f"{store.path}/journal").count() == 5
    assert open_store().tables() == {"prices": PRICES, "journal": JOURNAL}


@pytest.mark.parametrize("moves_before_failure", range(4))
def test_commit_applies_exactly_once_after_failure_at_any_rename(
    open_store, monkeypatch, moves_before_failure
):
    apply_batch(open_store(), "first", [("a", 1)])
    original_move = files.move
    remaining_moves = iter(range(moves_before_failure))

    def failing_move(*args):
        if next(remaining_moves, None) is None:
            raise OSError("cut off")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(files, "move", failing_move)
        apply_batch(open_store(), "second", [("a", 2)])
    assert (
        collect_sorted(open_store().read(JOURNAL))
        == collect_sorted(open_store().read(PRICES))
        == [("a", 1)]
    )

    for _ in range(2):
        apply_batch(open_store(), "second", [("a", 2)])
    assert collect_sorted(open_store().read(JOURNAL)) == [("a", 1), ("a", 2)]
    assert collect_sorted(open_store().read(PRICES)) == [("a", 2)]


def test_compaction_preserves_rows_and_reduces_commits_read(open_store, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 3)
    store = open_store()
    for n in range(4):
        apply_batch(
            store, f"day {n}", [("a", n), (f"item{n}", n)], delete=[(f"item{n - 2}", 0)]
        )
    assert collect_sorted(store.read(PRICES)) == [("a", 3), ("item2", 2), ("item3", 3)]
    assert len(store.commits_of(PRICES)) == 2
    assert store.read(JOURNAL).count() == 8


def test_rejects_changed_inputs_and_settings(open_store):
    apply_batch(open_store(threshold=0.6), "file", [("a", 1)], size=10)
    with pytest.raises(ValueError, match="has changed"):
        apply_batch(open_store(threshold=0.6), "file", [("a", 2)], size=11)
    with pytest.raises(ValueError, match="settings"):
        apply_batch(open_store(threshold=0.7), "other file", [("a", 2)])


def test_concurrent_write_conflict_rejects_later_commit(spark, open_store):
    def conflicting_update(commit, _):
        commit.write(PRICES, make_df(spark, [("a", 1)], PRICES.schema))
        apply_batch(open_store(), "faster", [("a", 2)])

    with pytest.raises(FileExistsError):
        open_store().apply_once({"slower": 1}, conflicting_update)
    assert collect_sorted(open_store().read(PRICES)) == [("a", 2)]
