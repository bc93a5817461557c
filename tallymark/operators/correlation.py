"""Pairwise Pearson correlations between many sparse series, computed over shared members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    percentile_approx,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from tallymark.operators.joins import (
    TILE_ROWS,
    join_lookup,
    add_column_suffix,
    tiled_join,
)
from tallymark.operators.overlap import find_overlapping_sets
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.validation import require_positive_int

# Target magnitude for the largest value in a series. At this scale, sums of squares cannot overflow
# and the squares of values hundreds of orders of magnitude smaller do not underflow.
_SCALE = 1e145


def pairwise_correlations(
    values: DataFrame, min_common: int, busy: int = TILE_ROWS
) -> DataFrame:
    """Correlate every pair of series that shares at least ``min_common`` members.

    ``values`` must be materialized, with one finite ``value`` per ``id`` and ``member``. Members
    that appear in more than ``busy`` series are hot keys: they are excluded from the self-join and
    looked up only for the pairs that have enough members in common.

    Returns ``id1, id2, n, mean1, mean2, correlation``. The correlation is null if either series is
    constant over the shared members.
    """
    require_positive_int("min_common", min_common)
    hot_key_flags = values.groupBy("member").agg((count("*") > busy).alias("is_busy"))
    rows = join_lookup(_center_on_median(values, min_common), hot_key_flags, ["member"])
    rows, n_hot_rows = materialize_with_metric(rows, count_if("is_busy"))

    def build_join_sides(condition: str) -> list[DataFrame]:
        return [
            add_column_suffix(
                rows.filter(condition).drop("is_busy"), suffix, ["member"]
            )
            for suffix in (1, 2)
        ]

    paired_values = tiled_join(*build_join_sides("NOT is_busy"), ["member"]).filter(
        col("id1") < col("id2")
    )
    if n_hot_rows:
        pairs = find_overlapping_sets(rows.select("id", "member"), min_common, busy)
        hot_left, hot_right = build_join_sides("is_busy")
        pairs_with_left = tiled_join(
            materialize(pairs.select("id1", "id2")), hot_left, ["id1"]
        )
        paired_values = paired_values.unionByName(
            pairs_with_left.join(hot_right, ["id2", "member"])
        )

    has_variance = (F.min("value1") < F.max("value1")) & (
        F.min("value2") < F.max("value2")
    )
    stddev_product = stddev_pop("centred1") * stddev_pop("centred2")
    pair_stats = paired_values.groupBy("id1", "id2").agg(
        count("*").alias("n"),
        avg("value1").alias("mean1"),
        avg("value2").alias("mean2"),
        when(
            has_variance, try_divide(covar_pop("centred1", "centred2"), stddev_product)
        ).alias("ratio"),
    )
    correlation = when(F.abs("ratio") > 1, signum("ratio")).otherwise(col("ratio"))
    eligible_pairs = pair_stats.filter(col("n") >= min_common)
    return eligible_pairs.withColumn("correlation", correlation).drop("ratio")


def _center_on_median(values: DataFrame, min_size: int) -> DataFrame:
    """Add a scaled, median-centered ``centred`` column and drop series smaller than ``min_size``.

    Centering on the median avoids losing precision when the values share a large offset.
    """
    series_stats = values.groupBy("id").agg(
        count("*").alias("size"),
        percentile_approx("value", 0.5, 20).alias("median"),
        F.max(F.abs("value")).alias("largest"),
    )
    centered = try_divide(col("value") / 2 - col("median") / 2, col("largest")) * _SCALE
    rows = join_lookup(
        values, series_stats.filter(col("size") >= min_size), ["id"], "inner"
    )
    return rows.select("id", "member", "value", centered.alias("centred"))
