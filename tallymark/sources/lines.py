"""Readers for raw input lines from text files or Parquet archives.

Text files may be compressed and may use LF or CRLF line endings. A file or directory whose name
ends in ``.parquet`` is treated as an archive: a table of previously ingested lines, with columns
``line_no`` and ``raw_line``. Every batch job that accepts text files also accepts an archive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallymark.operators.ranking import number_across_blocks
from tallymark.sources.scans import repartition_small_scan, with_fixed_splits

Paths = str | Sequence[str]


def read_lines(
    spark: SparkSession,
    paths: Paths,
    *,
    numbered: bool = False,
    after: int | None = None,
) -> DataFrame:
    """Read one row per line, with its text in ``raw_line``.

    If ``numbered`` is set, ``line_no`` runs from 1 across all files in name order. Numbering text
    files takes an extra scan, so only order-dependent jobs request it. Archives keep their stored
    line numbers. In both cases, numbers are offset as needed to exceed ``after``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    archives = [path for path in paths if _is_parquet_path(path)]
    if archives and archives != paths:
        raise ValueError(
            f"text files cannot be read together with the archive {archives[0]}"
        )
    if archives:
        lines = spark.read.parquet(*paths)
        if after is not None:
            min_line_no = lines.agg(F.min("line_no")).first()[0] or 0
            lines = lines.withColumn(
                "line_no", col("line_no") + max(after + 1 - min_line_no, 0)
            )
        return repartition_small_scan(lines, paths, key="line_no")
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    raw_line = col("value").alias("raw_line")
    if not numbered:
        return text_df.select(raw_line)
    row_id = monotonically_increasing_id().alias("_row")
    with_metadata = text_df.select(
        raw_line, "_metadata.file_path", "_metadata.file_block_start", row_id
    )
    lines = number_across_blocks(
        with_fixed_splits(with_metadata), ["file_path", "file_block_start"], "n"
    )
    return lines.select((col("n") + (after or 0)).alias("line_no"), "raw_line")


def read_side_lines(
    spark: SparkSession, paths: Paths, side: int, *, after: int | None = None
) -> DataFrame:
    """Read the numbered lines of one of two collections, tagged with ``side``.

    An archive may contain both collections, in which case its own ``side`` column is filtered on.
    """
    lines = read_lines(spark, paths, numbered=True, after=after)
    if "side" not in lines.columns:
        lines = lines.withColumn("side", lit(side))
    return lines.filter(col("side") == side).select("line_no", "side", "raw_line")


def _is_parquet_path(path: str) -> bool:
    """Return whether ``path`` or its parent directory ends in ``.parquet``."""
    return any(name.endswith(".parquet") for name in path.rstrip("/").split("/")[-2:])
