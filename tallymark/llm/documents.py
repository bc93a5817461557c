"""Read documents, partition them into blocks, and join results back to the original rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallymark.llm.tasks import ROW_BYTES, checkpoint_and_free_shuffles
from tallymark.sources.scans import repartition_small_scan
from tallymark.sources.tables import table_path
from tallymark.validation import require_positive_int

# A task holds one block's text in memory, plus tens of bytes of arrays per byte of text.
BLOCK_BYTES = 4 * 2**20

_KEY_COLUMNS = ["id", "row_key"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (``doc_id, text, lang, source, n_chars``) from ``data_dir``."""
    path = table_path(data_dir, "documents")
    return repartition_small_scan(spark.read.parquet(path), [path], key="doc_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, quality, toxic`` for the labelled subset of documents. Labels are 0 or 1."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id, text``), which must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types all operators use, plus ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def row_key(*extra_cols: Column) -> Column:
    """Hash the id, text and ``extra_cols`` to distinguish rows with the same ``doc_id``."""
    key_cols = [col("doc_id").cast("long"), col("text").cast("string"), *extra_cols]
    return xxhash64(*map(xxhash64, key_cols)).alias("row_key")


def get_hashable_extra_columns(docs: DataFrame) -> list[Column]:
    """Return all columns except ``doc_id`` and ``text``, casting unhashable types to string."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = col("`{}`".format(name.replace("`", "``")))
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return [
        to_hashable(*column)
        for column in docs.dtypes
        if column[0] not in ("doc_id", "text")
    ]


def partition_into_blocks(
    docs: DataFrame, *extra_cols: Column, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Return ``doc_id, text, row_key, block`` plus ``extra_cols``, and the number of blocks.

    Rows are hash-partitioned by row key, which spreads sources and duplicate clusters evenly and
    is deterministic across task retries. If duplicates of a single row would overflow a block, rows
    are partitioned by a generated id instead and checkpointed to keep the assignment stable.
    """
    require_positive_int("block_bytes", block_bytes)
    rows = select_id_and_text(docs, row_key(), *extra_cols)
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    key_sizes = rows.groupBy("row_key").agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = key_sizes.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), parallelism)

    def assign_blocks(key: Column) -> DataFrame:
        return rows.withColumn("block", pmod(key, lit(num_blocks)).cast("int"))

    if (max_duplicate_bytes or 0) > block_bytes:
        return (
            checkpoint_and_free_shuffles(
                assign_blocks(xxhash64(monotonically_increasing_id()))
            ),
            num_blocks,
        )
    return assign_blocks(col("row_key")), num_blocks


def semi_join_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``doc_id, row_key`` appears in ``selected``."""
    rows = docs.select(_id_or_zero(), row_key(), struct("*").alias("row"))
    return rows.join(
        selected.select(_id_or_zero(), "row_key"), _KEY_COLUMNS, "left_semi"
    ).select("row.*")


def attach_document_rows(
    docs: DataFrame, selected: DataFrame, key: Column
) -> DataFrame:
    """Join ``selected`` to ``docs`` on ``doc_id, row_key``, adding the document as a ``row`` struct.

    ``key`` is the expression that computes ``row_key``. Documents with the same join key are
    deduplicated, using a hash of the remaining columns as the tiebreaker.
    """
    tiebreaker = xxhash64(
        lit(0), *map(xxhash64, get_hashable_extra_columns(docs))
    ).alias("rest")
    rows = docs.select(
        _id_or_zero(), key, tiebreaker, struct("*").alias("row")
    ).repartition(*_KEY_COLUMNS)
    deduplicated = rows.groupBy(_KEY_COLUMNS).agg(min_by("row", "rest").alias("row"))
    return deduplicated.join(selected.select("*", _id_or_zero()), _KEY_COLUMNS)


def _id_or_zero() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(0)).alias("id")
