"""Ranking and window operations that scale to groups of any size.

A window partitioned by group sorts each group in one task. These operators instead range-partition
by group *and* sort key, splitting a large group into *slices* that are processed in parallel and
then combined using one summary row per slice. ``order_by`` must have no ties within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.validation import require_positive_int

SortOrder = Sequence[Column | str]

# Maximum group size for computing a lag in a single task.
SMALL_GROUP_ROWS = 100_000


def add_row_number(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, name: str = "pos"
) -> DataFrame:
    """Number each group's rows from 1. Without group columns, the whole table is one group."""
    rows = _with_row_ids(_sort_into_slices(df, group, order_by))
    if not group:
        return number_across_blocks(rows, ["_slice"], name).drop("_slice")
    slice_stats = rows.groupBy("_slice", *group).agg(
        count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    rows_before = coalesce(F.sum("_size").over(_preceding_slices_window(group)), lit(0))
    offset = rows_before + 1 - col("_first_row")
    offsets = slice_stats.select("_slice", *group, offset.alias("_shift"))
    with_offsets = join_lookup(rows, offsets, ["_slice", *group])
    return with_offsets.select(*df.columns, (col("_row") + col("_shift")).alias(name))


def running_total(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    total = coalesce("_carry", lit(0)) + coalesce("_within", lit(0))
    return _add_running_aggregate(df, group, order_by, value, F.sum).select(
        *df.columns, total.alias(name)
    )


def running_max(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, value: str, name: str
) -> DataFrame:
    """Add the cumulative maximum of ``value`` within each group, including the current row."""
    maximum = greatest("_carry", "_within")
    return _add_running_aggregate(df, group, order_by, value, F.max).select(
        *df.columns, maximum.alias(name)
    )


def with_previous_row(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``columns`` (null for a group's first row).

    Only large groups incur the cost of range partitioning. ``df`` is read multiple times, so it
    should be cheap to scan.
    """
    if not group:
        return _lag_across_slices(df, group, order_by, columns)
    sizes = df.groupBy(*group).agg(count("*").alias("_size"))
    large_groups, n_large = materialize_with_metric(
        sizes.filter(f"_size > {SMALL_GROUP_ROWS}"), count("*")
    )
    previous_row = lag(struct(*columns)).over(
        Window.partitionBy(*group).orderBy(*order_by)
    )
    if not n_large:
        return df.withColumn("previous", previous_row)
    large_groups = broadcast(large_groups)
    large_lagged = _lag_across_slices(
        join_lookup(df, large_groups, group, "left_semi"), group, order_by, columns
    )
    return (
        join_lookup(df, large_groups, group, "left_anti")
        .withColumn("previous", previous_row)
        .union(large_lagged)
    )


def _lag_across_slices(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    rows = _with_row_ids(_sort_into_slices(df, group, order_by))
    previous_row = lag(struct(*columns))

    # The row before a slice's first row is the last row of an earlier slice.
    row_struct = struct(*rows.columns)
    boundaries = rows.groupBy("_slice").agg(
        array(min_by(row_struct, "_row"), max_by(row_struct, "_row")).alias("_ends")
    )
    boundary_window = Window.partitionBy(*group).orderBy("_row")
    crosses_slices = lag("_slice").over(boundary_window) != col("_slice")
    boundary_lags = (
        boundaries.select(inline("_ends"))
        .select(
            "_row",
            when(crosses_slices, previous_row.over(boundary_window)).alias("_across"),
        )
        .filter(col("_across").isNotNull())
    )

    local_lag = previous_row.over(Window.partitionBy("_slice", *group).orderBy("_row"))
    # Safe to broadcast: there is at most one boundary lag per partition.
    lagged = rows.withColumn("_within", local_lag).join(
        broadcast(boundary_lags), "_row", "left"
    )
    return lagged.select(*df.columns, coalesce("_within", "_across").alias("previous"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so no
    task receives an entire large group. For larger ``k``, the groups are numbered in slices.
    """
    require_positive_int("k", k)
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*group).orderBy(*order_by)
        ranked = df.withColumn(name, F.row_number().over(window))
    else:
        ranked = add_row_number(df, group, order_by, name)
    return ranked.filter(col(name) <= k).withColumn(name, col(name).cast("int"))


def collect_ranked(
    top_k: DataFrame,
    group: Sequence[str],
    item: Column,
    name: str,
    separator: str = ";",
) -> DataFrame:
    """Concatenate ``item`` in ``rank`` order for each group of a :func:`top_k_per_group` result."""
    ranked = sort_array(collect_list(struct("rank", item.alias("item"))))
    return top_k.groupBy(*group).agg(array_join(ranked["item"], separator).alias(name))


def number_across_blocks(rows: DataFrame, block: Sequence[str], name: str) -> DataFrame:
    """Number rows from 1, ordered by ``block`` and then ``_row``, without shuffling them.

    A block is a contiguous range of rows, such as a file split, in which ``_row`` is consecutive
    and stable across scans. One count per block is collected and broadcast, which is no more than
    the metadata Spark already holds to schedule the scan.
    """
    sizes = rows.groupBy(*block).agg(
        count("*").alias("rows"), F.min("_row").alias("first_row")
    )
    blocks = sizes.toArrow().sort_by([(column, "ascending") for column in block])
    counts = blocks["rows"].to_numpy()
    offset = counts.cumsum() - counts + 1 - blocks["first_row"].to_numpy()
    offsets = blocks.select(block).append_column("_shift", [offset])
    with_offsets = rows.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), list(block)
    )
    row_number = (col("_row") + col("_shift")).alias(name)
    return with_offsets.select(*rows.drop("_row").columns, row_number)


def _sort_into_slices(
    df: DataFrame, group: Sequence[str], order_by: SortOrder
) -> DataFrame:
    ordered = df.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    return ordered.withColumn("_slice", spark_partition_id())


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``_row``, consecutive per partition, and materialize it so retries cannot change it."""
    return materialize(df.withColumn("_row", monotonically_increasing_id()))


def _add_running_aggregate(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    value: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add the slice's running aggregate (``_within``) and that of earlier slices (``_carry``)."""
    rows = _with_row_ids(_sort_into_slices(df, group, order_by))
    slice_aggs = rows.groupBy("_slice", *group).agg(agg_func(value).alias("_carry"))
    preceding_aggs = slice_aggs.withColumn(
        "_carry", agg_func("_carry").over(_preceding_slices_window(group))
    )
    local_agg = agg_func(value).over(
        Window.partitionBy("_slice", *group).orderBy("_row")
    )
    return join_lookup(
        rows.withColumn("_within", local_agg), preceding_aggs, ["_slice", *group]
    )


def _preceding_slices_window(group: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding slice summaries (at most one per partition)."""
    return (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
