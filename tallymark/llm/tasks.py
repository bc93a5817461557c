"""Helpers for running NumPy functions inside Spark tasks on batches of bounded size.

A ``step`` is a function that takes Arrow rows and returns a dictionary of output columns.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.llm.arrays import lengths_to_bounds, find_run_bounds
from tallymark.runtime.scratch import materialize
from tallymark.runtime.workers import add_package_to_worker_path

Columns = dict[str, Any]
Slices = Iterator[pa.RecordBatch]
Schema = str | StructType

# Sized so that a slice's text and the arrays derived from it roughly fit in the CPU cache.
SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of empty rows are bounded too.
ROW_BYTES = 32
# Controls whether Spark removes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MERGED_KEYS = 2**19
_VECTOR_PARTS = 256
# Vectors are pre-aggregated in groups of this many tasks, so no reducer reads from every task.
_TEAM_TASKS = 1024
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Slices:
    """Split batches into slices of about ``SLICE_BYTES``. An oversized row is never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in _TEXT_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        slice_bounds = find_run_bounds(lengths_to_bounds(row_sizes)[:-1] // SLICE_BYTES)
        for start, end in zip(slice_bounds, slice_bounds[1:]):
            yield batch.slice(start, end - start)


def to_columns(rows: pa.Table | pa.RecordBatch) -> Columns:
    """Convert Arrow rows to a dictionary of columns."""
    return dict(zip(rows.column_names, rows.columns))


def map_partitions(
    df: DataFrame, step: Callable[[Slices], Iterable[Columns]], schema: Schema
) -> DataFrame:
    """Apply ``step`` to each partition's iterator of slices."""
    build_table = _make_table_builder(df, schema)

    def process_partition(batches: Slices) -> Slices:
        for columns in step(slice_batches(batches)):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: Schema
) -> DataFrame:
    """Apply ``step`` to each slice."""
    return map_partitions(df, lambda batches: map(step, batches), schema)


def map_groups(
    df: DataFrame, key: str, step: Callable[[pa.Table], Columns], schema: Schema
) -> DataFrame:
    """Group by ``key`` and apply ``step`` to each group. The caller must bound the group size."""
    build_table = _make_table_builder(df, schema)
    return df.groupBy(key).applyInArrow(lambda rows: build_table(step(rows)), schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    step: Callable[[pa.Table, pa.Table], Columns],
    schema: Schema,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``key`` and apply ``step`` to each pair of groups."""
    build_table = _make_table_builder(left, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_rows, right_rows: build_table(step(left_rows, right_rows)), schema
    )


def map_small_groups(
    df: DataFrame, key: str, step: Callable[[pa.Table], Columns], schema: Schema
) -> DataFrame:
    """Apply ``step`` to slice-sized batches of whole groups. ``key`` must not be null."""

    def process_partition(batches: Slices) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            last_group_start = find_run_bounds(batch[key].to_numpy())[-2]
            if pending and pending[-1][key][-1] != batch[key][-1] or last_group_start:
                yield step(
                    pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
                )
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield step(pa.Table.from_batches(pending))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


@contextmanager
def shipped(df: DataFrame, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size. Materialize dependent results before the block exits."""
    broadcast = df.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def select_most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` top rows of a materialized table, in whole log buckets of ``n``."""
    bucket = floor(8 * log2("n"))
    histogram = (
        counts.groupBy(bucket.alias("band"))
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    top_buckets = histogram["band"].to_numpy()[
        histogram["count"].to_numpy().cumsum() <= max_rows
    ]
    return counts.where(bucket.isin(top_buckets.tolist())).toArrow()


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[Columns]:
    """Pre-aggregate per-slice keys and counts in a bounded buffer, yielding partial ``key, n``."""

    def aggregate_counts(tables: list[pa.Table]) -> Columns:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return {"key": sums["key"], "n": sums["n_sum"]}

    pending = []
    for keys, counts in partial_counts:
        pending.append(pa.table({"key": keys, "n": counts}))
        if sum(map(len, pending)) >= _MERGED_KEYS:
            yield aggregate_counts(pending)
            pending = []
    if pending:
        yield aggregate_counts(pending)


def sum_vectors(
    df: DataFrame,
    step: Callable[[Slices], np.ndarray],
    size: int,
    dtype: type = np.float64,
    total_dtype: type = np.float64,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``step`` computes for each partition.

    The vectors are shuffled as ``dtype`` and summed as doubles, segment by segment on the
    executors, so only the total is collected, as ``total_dtype``.
    """
    bounds = np.linspace(0, size, _VECTOR_PARTS + 1).astype(int)
    schema = "part int, values binary"

    def split_vector(batches: Slices) -> Iterator[Columns]:
        for part, values in enumerate(np.split(step(batches).ravel(), bounds[1:-1])):
            if values.any():
                yield {"part": [part], "values": [values.astype(dtype).tobytes()]}

    def sum_parts(
        batches: Slices, input_dtype: type, output_dtype: type
    ) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for part, values in zip(
                batch["part"].to_pylist(), batch["values"].to_pylist()
            ):
                sums[part] = sums.get(part, 0) + np.frombuffer(
                    values, input_dtype
                ).astype(np.float64)
        totals = [values.astype(output_dtype).tobytes() for values in sums.values()]
        yield {"part": list(sums), "values": totals}

    task_group = (spark_partition_id() / _TEAM_TASKS).cast("int").alias("team")
    parts_df = (
        map_partitions(df, split_vector, schema)
        .select("*", task_group)
        .repartition("part", "team")
    )
    subtotals = map_partitions(
        parts_df, partial(sum_parts, input_dtype=dtype, output_dtype=np.float64), schema
    )
    sum_subtotals = partial(sum_parts, input_dtype=np.float64, output_dtype=total_dtype)
    total = np.zeros(size)
    for part, values in map_partitions(
        subtotals.repartition("part"), sum_subtotals, schema
    ).collect():
        total[bounds[part] : bounds[part + 1]] = np.frombuffer(values, total_dtype)
    return total


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files.

    An explicit ``FREE_SHUFFLES`` setting on the session is respected. Otherwise it is enabled for
    the duration of this write, which also affects queries that the session starts concurrently.
    """
    conf = df.sparkSession.conf
    if conf.get(FREE_SHUFFLES, None) is not None:
        return materialize(df)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(FREE_SHUFFLES)


def arrow_fields(schema: Schema) -> pa.Schema:
    """Convert a Spark schema or DDL string to the Arrow schema expected of a step's output."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _make_table_builder(df: DataFrame, schema: Schema) -> Callable[[Columns], pa.Table]:
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = arrow_fields(schema)
    return lambda columns: pa.table(columns, arrow_schema)
