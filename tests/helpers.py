"""Helpers for building test inputs and inspecting results."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.operators.joins import tiled_join

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def spark_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow so that it needs no Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_join_rows(monkeypatch, *modules) -> list[int]:
    """Patch ``tiled_join`` in ``modules`` and return a list that records each join's row count."""
    row_counts = []

    def counting_join(*args):
        joined = tiled_join(*args)
        row_counts.append(joined.count())
        return joined

    for module in modules:
        monkeypatch.setattr(module, "tiled_join", counting_join)
    return row_counts


def write_text_file(path: Path, text: str) -> str:
    """Write ``text`` as UTF-8 without newline translation and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a report's part files in file name order."""
    text = b"".join(
        part.read_bytes() for part in sorted(report_dir.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]
