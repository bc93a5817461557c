"""Tests for scratch table location and cleanup, and for repartitioning of small inputs."""

from types import SimpleNamespace

import pytest

from tallymark.runtime.files import exists
from tallymark.runtime.scratch import (
    IterationCheckpoints,
    materialize,
    scratch_path,
    scratch_scope,
)
from tallymark.sources import scans
from tallymark.sources.tables import read_table
from tests.helpers import get_physical_plan
from tests.odd_tables import write_tables


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = materialize(spark.range(5)).inputFiles()[0]
        assert exists(spark, scoped_file)
    assert not exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_iteration_checkpoints_keep_only_latest_state(spark):
    checkpoints, state, checkpoint_files = IterationCheckpoints(), spark.range(3), []
    for _ in range(3):
        with scratch_scope():
            state = checkpoints.store(state.withColumn("id", state.id + 1))
        checkpoint_files.append(state.inputFiles()[0])
    assert [exists(spark, file) for file in checkpoint_files] == [False, False, True]
    assert sorted(row.id for row in state.collect()) == [3, 4, 5]


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "table")
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert path.startswith(configured_dir or spark.sparkContext.getCheckpointDir())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_single_file_is_repartitioned_without_losing_pruning_or_pushdown(
    spark, tmp_path
):
    rows = [(n, f"s{n}", "art", n / 7) for n in range(40_000)]
    grades = read_table(spark, write_tables(tmp_path, grades=rows), "grades")
    plan = get_physical_plan(grades.filter("grade > 5").select("seq", "grade"))
    assert "Exchange hashpartitioning(seq" in plan
    assert "GreaterThan(grade,5.0)" in plan
    assert "ReadSchema: struct<seq:bigint,grade:double>" in plan


def test_large_file_is_not_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "total_size", lambda *_: 200 * 2**20)
    grades = read_table(spark, write_tables(tmp_path, grades=[]), "grades")
    assert "Exchange" not in get_physical_plan(grades)
