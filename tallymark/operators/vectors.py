"""Dense embeddings for the rows of a sparse matrix.

The matrix and the embeddings stay distributed. Only ``dimensions x dimensions`` matrices are
collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, lit, pandas_udf

from tallymark.operators.joins import join_lookup
from tallymark.runtime.scratch import materialize, materialize_with_metric

# Maximum number of coordinates to broadcast per multiplication (48 MB).
BROADCAST_COORDINATES = 6_000_000


def compute_spectral_embeddings(matrix: DataFrame, dimensions: int = 32) -> DataFrame:
    """Return ``id, vector`` embeddings in the span of a symmetric matrix's leading eigenvectors.

    ``matrix`` has columns ``id, other, value``. Random vectors are multiplied by it four times
    (Halko, Martinsson and Tropp, 2011). It is partitioned by row, so each row is summed in the task
    that reads it. The vectors for a bounded number of the densest columns are broadcast; only the
    remaining entries are shuffled.
    """
    axes = range(dimensions)
    max_broadcast_columns = BROADCAST_COORDINATES // dimensions
    matrix = materialize(matrix.hint("rebalance", "id").sortWithinPartitions("id"))
    column_counts, n_columns = materialize_with_metric(
        matrix.groupBy("id").count(), count("*")
    )
    densest_ids = materialize(
        column_counts.orderBy(desc("count"), "id")
        .limit(max_broadcast_columns)
        .select("id")
    )
    densest_ids = broadcast(densest_ids.toDF("other"))

    def sum_row_products(entries: DataFrame, coordinates: list[Column]) -> DataFrame:
        sums = [F.sum(col("value") * coordinate) for coordinate in coordinates]
        return entries.groupBy("id").agg(array(*sums).alias("vector"))

    def multiply_by_matrix(vectors: DataFrame) -> DataFrame:
        vectors = vectors.withColumnRenamed("id", "other")
        entries = matrix.join(
            broadcast(vectors.join(densest_ids, "other", "left_semi")), "other"
        )
        if n_columns > max_broadcast_columns:
            remaining = [
                df.join(densest_ids, "other", "left_anti") for df in (matrix, vectors)
            ]
            entries = entries.unionByName(join_lookup(*remaining, ["other"]))
        return sum_row_products(entries, [col("vector")[axis] for axis in axes])

    random_projection = sum_row_products(
        matrix, [F.hash(lit(axis), "other") / 2**31 for axis in axes]
    )
    rescaled = _rescale_principal_axes(
        materialize(multiply_by_matrix(materialize(random_projection)))
    )
    return _rescale_principal_axes(
        materialize(multiply_by_matrix(materialize(multiply_by_matrix(rescaled))))
    )


def _rescale_principal_axes(vectors: DataFrame) -> DataFrame:
    """Rotate vectors onto their principal axes and rescale so the leading axes do not dominate."""

    def compute_gram_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.stack(batch["vector"])
            products = (points.T @ points).ravel()
            yield pd.DataFrame({"cell": np.arange(len(products)), "product": products})

    cells = vectors.select("vector").mapInPandas(
        compute_gram_matrices, "cell bigint, product double"
    )
    gram = (
        cells.groupBy("cell")
        .agg(F.sum("product").alias("sum"))
        .toArrow()
        .sort_by("cell")["sum"]
    )
    if not len(gram):
        return vectors
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram.to_numpy().reshape(math.isqrt(len(gram)), -1)
    )
    # An exponent of -1/2 would fully whiten the vectors; this leaves leading axes slightly larger.
    transform = eigenvectors * eigenvalues.clip(min=eigenvalues.max() * 1e-12) ** -0.375

    @pandas_udf("array<double>")
    def apply_transform(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(batch) @ transform))

    return vectors.withColumn("vector", apply_transform("vector"))
