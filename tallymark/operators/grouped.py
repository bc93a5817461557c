"""Grouped counts, shares and means. All use partial aggregation before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, grouping, max_by, try_divide

from tallymark.operators.joins import join_lookup


def count_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the row count ``n`` for each observed pair of values."""
    return df.groupBy(first_col, second_col).agg(count("*").alias("n"))


def marginal_counts(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Compute pair counts and ``first_col`` subtotals (flagged ``is_total``) in one shuffle."""
    return df.groupingSets(
        [[first_col, second_col], [first_col]], first_col, second_col
    ).agg((grouping(second_col) == 1).alias("is_total"), count("*").alias("n"))


def add_group_share(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str = "share"
) -> DataFrame:
    """Add a column with each row's ``value_col`` divided by its group total.

    The totals are joined back because a window function would move each group into a single task.
    """
    totals = df.groupBy(*group_cols).agg(F.sum(value_col).alias("_total"))
    return (
        join_lookup(df, totals, group_cols)
        .withColumn(output_col, try_divide(value_col, "_total"))
        .drop("_total")
    )


def group_average(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str = "avg"
) -> DataFrame:
    """Return the mean of each group's non-null values, or null if it has none."""
    return df.groupBy(*group_cols).agg(avg(value_col).alias(output_col))


def sum_by_key(dfs: Sequence[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Union DataFrames with the same columns and sum by key. Non-key columns must be additive."""
    combined = reduce(DataFrame.unionByName, dfs)
    sums = [
        F.sum(name).alias(name) for name in combined.columns if name not in key_cols
    ]
    return combined.groupBy(*key_cols).agg(*sums)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Distinct rows must not tie."""
    latest_cols = [
        max_by(name, version).alias(name) for name in df.columns if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*latest_cols).select(df.columns)
