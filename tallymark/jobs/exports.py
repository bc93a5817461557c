"""Export results as plain Parquet for use by external tools."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.runtime.files import publishing
from tallymark.sources.store import Store


def export_table(
    spark: SparkSession, store_path: str, table: str, output_path: str
) -> None:
    """Write the current rows of a store's table to a new Parquet directory."""
    store = Store(spark, store_path)
    tables = store.tables()
    if table not in tables:
        raise ValueError(f"{store_path} has no table {table!r}, only {sorted(tables)}")
    write_parquet(store.read(tables[table]), output_path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a staging directory and publish it atomically."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
