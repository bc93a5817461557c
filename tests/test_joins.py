"""Tests for joins and aggregations with skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from tallymark.operators.grouped import latest_per_key, add_group_share
from tallymark.operators.joins import join_lookup, tiled_join
from tests.helpers import make_df, get_physical_plan, collect_sorted


def test_join_lookup_is_null_safe(spark):
    df = make_df(spark, [(None,), ("",), ("unknown",)], "key string")
    lookup = make_df(spark, [(None, 1), ("", 2)], "key string, value int")
    assert collect_sorted(join_lookup(df, lookup, ["key"])) == [
        (None, 1),
        ("", 2),
        ("unknown", None),
    ]


def test_add_group_share_uses_skew_join_for_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    configure("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, rand(1).alias("value"))

    total = add_group_share(df, ["key"], "value").agg(F.round(F.sum("share"), 6))

    assert total.collect()[0][0] == 1001
    assert "skew=true" in get_physical_plan(total)


@pytest.mark.parametrize("most_tiled_keys", [2, 100])
def test_tiled_join_matches_plain_join(spark, monkeypatch, most_tiled_keys):
    monkeypatch.setattr("tallymark.operators.joins._MOST_TILED_KEYS", most_tiled_keys)
    keys = ["hot"] * 23 + ["left only"] * 9 + ["lopsided"] * 12 + ["cold", None]
    left = make_df(
        spark, [(key, n % 20) for n, key in enumerate(keys)], "key string, a int"
    )
    keys = ["hot"] * 17 + ["lopsided", "cold", "cold", None]
    right = make_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, b int"
    )
    assert collect_sorted(
        tiled_join(left, right, ["key"], tile_rows=4)
    ) == collect_sorted(left.join(right, "key"))


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left, right = (spark.range(600).select(lit(1).alias("key"), "id") for _ in range(2))
    joined = tiled_join(
        left, right.withColumnRenamed("id", "other"), ["key"], tile_rows=30
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 * 600
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    versions = [("k", 1, "old", 5), ("k", 2, None, 6)]
    df = make_df(spark, versions, "key string, v int, a string, b int")
    assert collect_sorted(latest_per_key(df, ["key"], "v")) == [("k", 2, None, 6)]
