"""Scan partitioning helpers: higher parallelism for small inputs, and stable file splits."""

from pyspark.sql import DataFrame

from tallymark.runtime.files import total_size

# Typical Parquet row group size. Larger inputs split at row groups, so are not repartitioned.
_ROW_GROUP_BYTES = 128 * 2**20
# Below this size, the shuffle overhead outweighs the gain in parallelism.
_TRIVIAL_BYTES = 256 * 2**10


def repartition_small_scan(df: DataFrame, paths: list[str], key: str) -> DataFrame:
    """Repartition a small Parquet scan by ``key`` if its files would leave most cores idle."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    min_files = parallelism / 2
    if len(paths) >= min_files:
        return df
    total_bytes = sum(total_size(spark, path) for path in paths)
    if (
        _TRIVIAL_BYTES < total_bytes < _ROW_GROUP_BYTES
        and len(df.inputFiles()) < min_files
    ):
        return df.repartition(parallelism, key)
    return df


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits of ``df`` so that every action sees the same partitions.

    Otherwise Spark recomputes the splits for each action, based on the cores available at the time.
    """
    spark = df.sparkSession
    jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(jdf, spark)
