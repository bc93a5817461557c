"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymark.runtime.files import TemporaryFolder
from tallymark.runtime.workers import is_local

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    What is written there lasts until the enclosing :func:`scratch_scope` or the application ends.
    """
    return f"{_create_temp_folder(spark, _SCOPE.get()).path}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Results must be saved inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a scan of it.

    The table survives executor loss. Downstream plans can prune its columns and use its actual
    size to choose a join strategy.
    """
    return IterationCheckpoints().store(df)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed in the same pass."""
    return IterationCheckpoints().store_measured(df, metric)


class IterationCheckpoints:
    """Rolling checkpoints for an iterative algorithm, retaining only the latest ``keep``.

    Retained checkpoints are deleted on exit from the scope in which this object was created.
    """

    def __init__(self, keep: int = 1):
        self._keep, self._scope = keep, _SCOPE.get()
        self._folders: list[TemporaryFolder] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on retained checkpoints, and return a scan of it."""
        temp_dir = _create_temp_folder(df.sparkSession, self._scope)
        df.write.parquet(f"{temp_dir.path}/table")
        self._folders.append(temp_dir)
        if len(self._folders) > self._keep:
            self._folders.pop(0).close()
        return df.sparkSession.read.schema(df.schema).parquet(f"{temp_dir.path}/table")

    def store_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also return an aggregate metric observed in the same pass."""
        observation = Observation()
        checkpointed = self.store(df.observe(observation, metric.alias("measure")))
        return checkpointed, observation.get["measure"]


def _create_temp_folder(
    spark: SparkSession, scope: ExitStack | None
) -> TemporaryFolder:
    temp_dir = TemporaryFolder(spark, _get_checkpoint_dir(spark), "tallymark")
    if scope:
        scope.callback(temp_dir.close)
    return temp_dir


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    local_dir = TemporaryFolder(spark, f"file://{tempfile.gettempdir()}", "tallymark")
    sc.setCheckpointDir(local_dir.path)
    return sc.getCheckpointDir()
