"""Test the slice-based ranking operators against standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lag, row_number, struct, when

from tallymark.operators import ranking
from tests.helpers import get_physical_plan, collect_sorted


@pytest.fixture
def rows(spark, many_partitions):
    """Return many small groups and two that span several slices, one of them with a null key."""
    row_id = col("id")
    group = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 200).cast("string")
    )
    score = when(row_id % 11 > 0, row_id * 7 % 5)
    return spark.range(900, numPartitions=3).withColumns(
        {"group": group, "score": score}
    )


def order():
    return [desc_nulls_last("score"), "id"]


def window(*partition_cols):
    return Window.partitionBy(*partition_cols).orderBy(*order())


@pytest.mark.parametrize("group", [["group"], []])
def test_add_row_number_matches_window(rows, group):
    expected = rows.withColumn("pos", row_number().over(window(*group)))
    assert collect_sorted(
        ranking.add_row_number(rows, group, order())
    ) == collect_sorted(expected)


@pytest.mark.parametrize("group", [["group"], []])
@pytest.mark.parametrize(
    "running, aggregate", [(ranking.running_total, F.sum), (ranking.running_max, F.max)]
)
def test_running_aggregates(rows, group, running, aggregate):
    expected = rows.withColumn("so_far", aggregate("id").over(window(*group)))
    assert collect_sorted(
        running(rows, group, order(), "id", "so_far")
    ) == collect_sorted(expected)


@pytest.mark.parametrize("size", [900, 7])
def test_with_previous_row_matches_lag_even_across_single_row_slices(rows, size):
    rows = rows.filter(col("id") < size)
    expected = rows.withColumn(
        "previous", lag(struct("id", "score")).over(window("group"))
    )
    actual = ranking.with_previous_row(rows, ["group"], order(), ["id", "score"])
    assert collect_sorted(actual) == collect_sorted(expected)


@pytest.mark.parametrize("size, small", [(900, 100), (900, 0), (7, 0)])
def test_with_previous_row_matches_lag_above_small_group_threshold(
    rows, size, small, monkeypatch
):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", small)
    rows = rows.filter(col("id") < size)
    expected = rows.withColumn(
        "previous", lag(struct("id", "score")).over(window("group"))
    )
    actual = ranking.with_previous_row(rows, ["group"], order(), ["id", "score"])
    assert collect_sorted(actual) == collect_sorted(expected)


def test_top_k_applies_limit_before_shuffle(rows):
    plan = get_physical_plan(ranking.top_k_per_group(rows, ["group"], order(), 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_top_k_above_limit_pushdown_threshold(rows, configure):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    expected = rows.withColumn("rank", row_number().over(window("group"))).filter(
        "rank <= 150"
    )
    assert collect_sorted(
        ranking.top_k_per_group(rows, ["group"], order(), 150)
    ) == collect_sorted(expected)


@pytest.mark.parametrize("k", [0, -1, 2.5, "3", True])
def test_k_must_be_a_positive_integer(rows, k):
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_k_per_group(rows, ["group"], order(), k)
