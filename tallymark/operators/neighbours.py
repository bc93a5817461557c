"""Approximate nearest neighbour search by cosine similarity, with a target recall.

Uses an inverted file (IVF) index (Jégou, Douze and Schmid, 2011). Spherical k-means on a sample
partitions the vectors into *cells*. Each vector is indexed in its nearest cell and queries its few
nearest cells. The number of cells to search is calibrated first, on a sample of *probe* vectors
whose exact neighbours are found by a full scan. Each cell is searched exhaustively. Nearby cells
are grouped into *regions*, so a vector is shuffled to a region once, however many of its cells it
searches. Large regions are split into tiles.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallymark.functions.numbers import MILLION, ceil_div
from tallymark.operators.joins import repartition_by_keys
from tallymark.operators.ranking import top_k_per_group
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.runtime.workers import add_package_to_worker_path
from tallymark.validation import require_positive_int

# Number of held-out vectors used to measure recall.
NUM_PROBES = 500

# Minimum number of training vectors per cell, which caps the number of cells.
_SAMPLE_ROWS_PER_CELL = 40
_KMEANS_ITERATIONS = 8
_BATCH_ROWS = 1024
_BLOCKS_PER_TILE = 32
# The negated cosine (in millionths) and row index are packed into one integer that sorts best first.
_ROW_BITS = 32
_NOT_FOUND = np.iinfo(np.int64).max


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float = 0.9,
    *,
    sample_rows: int = 200_000,
    block_rows: int = 2048,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``id, vector`` row, excluding itself.

    At least a fraction ``recall`` of the true neighbours is found, with a margin of three standard
    errors. The centroids are trained on at most ``sample_rows`` vectors, but all vectors are
    indexed. A task compares blocks of up to ``block_rows`` vectors per side, which only affects speed.

    Returns ``id, neighbour, cosine, rank``.
    """
    require_positive_int("k", k)
    if not 0 < recall < 1:
        raise ValueError(f"the recall must lie between 0 and 1, not {recall!r}")
    add_package_to_worker_path(vectors.sparkSession)
    float_vectors = vectors.select("id", col("vector").cast("array<float>"))
    vectors, n_vectors = materialize_with_metric(float_vectors, count("*"))
    if n_vectors < 2:
        return vectors.sparkSession.createDataFrame(
            [], f"{_pair_schema(vectors)}, rank int"
        )

    # Hold the probes out of training; otherwise they would overestimate recall.
    sample = vectors.orderBy(xxhash64("id")).limit(NUM_PROBES + sample_rows).toArrow()
    n_probes = min(NUM_PROBES, len(sample) // 2)
    centroids = _fit_cell_centroids(
        _to_unit_vectors(sample["vector"][n_probes:]), n_vectors
    )
    n_search_cells = _estimate_cells_to_search(
        vectors, sample[:n_probes], centroids, k, recall
    )

    tile_rows = _BLOCKS_PER_TILE * block_rows
    regions = _assign_regions(centroids, math.ceil(2 * n_vectors / tile_rows))

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        queries = tile.filter(tile["seeks"])
        indexed = tile.filter(pc.invert(tile["seeks"]))
        return _search_cells(queries, indexed, k, block_rows)

    tile_keys = ["region", "seeker_block", "filed_block"]
    tiles = _assign_tiles(vectors, centroids, regions, n_search_cells, k, tile_rows)
    tiles = repartition_by_keys(
        tiles, *tile_keys, at_least=n_vectors // tile_rows
    ).groupBy(*tile_keys)
    candidates = tiles.applyInArrow(search_tile, _pair_schema(vectors))
    return top_k_per_group(candidates, ["id"], [desc("cosine"), "neighbour"], k)


def _pair_schema(vectors: DataFrame) -> str:
    id_type = vectors.schema["id"].dataType.simpleString()
    return f"id {id_type}, neighbour {id_type}, cosine double"


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(float)
    )


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True).clip(min=1e-300)


def _fit_cell_centroids(points: np.ndarray, n_vectors: int) -> np.ndarray:
    """Fit the cell centroids, choosing a cell count that balances assignment and search costs."""
    n_cells = min(2 * math.isqrt(n_vectors), len(points) // _SAMPLE_ROWS_PER_CELL)
    return _fit_kmeans(points, max(n_cells, 1))


def _assign_regions(centroids: np.ndarray, n_regions: int) -> np.ndarray:
    """Cluster the centroids into regions and return the region index of each cell."""
    return _find_nearest_cells(centroids, _fit_kmeans(centroids, n_regions), 1).ravel()


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_cells(points, centroids, 1).ravel()
        sums = np.column_stack(
            [np.bincount(labels, coordinates) for coordinates in points.T]
        )
        centroids = _l2_normalize(sums[np.unique(labels)])
    return centroids


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the ``n`` nearest cells for each point, nearest first."""

    def search_batch(batch: np.ndarray) -> np.ndarray:
        cosines = batch @ centroids.T
        if n == 1:
            return cosines.argmax(axis=1, keepdims=True)
        cells = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
        return np.take_along_axis(
            cells, np.argsort(-np.take_along_axis(cosines, cells, 1)), 1
        )

    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(list(map(search_batch, batches)))


def _find_top_k_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's ``k + 1`` nearest candidates, minus itself, and their row indices."""
    cosines = np.zeros((len(queries), len(candidates)))
    if cosines.size:
        cosines = (
            _to_unit_vectors(queries["vector"])
            @ _to_unit_vectors(candidates["vector"]).T
        )
    n_top = min(k + 1, len(candidates))
    rows = np.arange(len(queries)).repeat(n_top)
    columns = np.argpartition(cosines, -n_top, axis=1)[:, -n_top:].ravel()
    pairs = {
        "id": queries["id"].take(rows),
        "neighbour": candidates["id"].take(columns),
        "cosine": cosines[rows, columns].round(6),
    }
    is_not_self = pc.not_equal(pairs["id"], pairs["neighbour"])
    return pa.table(pairs).filter(is_not_self), columns[is_not_self.to_numpy()]


def _search_cells(
    queries: pa.Table, indexed: pa.Table, k: int, block_rows: int
) -> pa.Table:
    """Find each query's ``k`` nearest neighbours in its ``cells``; ties follow ``indexed`` order."""
    top_k = np.full((len(queries), k), _NOT_FOUND)
    if len(queries) and len(indexed):
        query_vectors = _to_unit_vectors(queries["vector"])
        indexed_vectors = _to_unit_vectors(indexed["vector"])
        self_indices = (
            pc.index_in(queries["id"], indexed["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        indexed_blocks = _group_blocks_by_cell(indexed, block_rows)
        for cell, query_blocks in _group_blocks_by_cell(queries, block_rows).items():
            for rows, columns in product(query_blocks, indexed_blocks.get(cell, [])):
                cosines = query_vectors[rows] @ indexed_vectors[columns].T
                n_top = min(k + 1, len(columns))
                top_indices = np.argpartition(cosines, -n_top, axis=1)[:, -n_top:]
                scores = np.rint(np.take_along_axis(cosines, top_indices, 1) * MILLION)
                sort_keys = (-scores.astype(np.int64) << _ROW_BITS) + columns[
                    top_indices
                ]
                sort_keys[columns[top_indices] == self_indices[rows, None]] = _NOT_FOUND
                top_k[rows] = np.sort(np.hstack([top_k[rows], sort_keys]))[:, :k]
    is_found = top_k != _NOT_FOUND
    negated_scores, columns = np.divmod(top_k[is_found], 1 << _ROW_BITS)
    pair_ids = {
        "id": queries["id"].take(is_found.nonzero()[0]),
        "neighbour": indexed["id"].take(columns),
    }
    return pa.table(pair_ids | {"cosine": -negated_scores / MILLION})


def _group_blocks_by_cell(
    vectors: pa.Table, block_rows: int
) -> dict[int, list[np.ndarray]]:
    """Map each cell to the indices of the rows that list it in ``cells``, split into blocks."""
    cells = pc.list_flatten(vectors["cells"]).to_numpy()
    rows = np.arange(len(vectors)).repeat(
        pc.list_value_length(vectors["cells"]).to_numpy()
    )
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return {
        cell: np.split(cell_rows, range(block_rows, len(cell_rows), block_rows))
        for cell, cell_rows in zip(cell_ids, np.split(rows[order], starts[1:]))
    }


def _estimate_cells_to_search(
    vectors: DataFrame, probes: pa.Table, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Return the minimum number of cells the probes must search to reach the target recall."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, rows = _find_top_k_neighbours(probes, pa.table(batch), k)
            yield from pairs.append_column(
                "vector", batch["vector"].take(rows)
            ).to_batches()

    candidates = vectors.mapInArrow(
        scan_partition, f"{_pair_schema(vectors)}, vector array<float>"
    )
    ground_truth = (
        top_k_per_group(candidates, ["id"], [desc("cosine"), "neighbour"], k)
        .toArrow()
        .sort_by("id")
    )
    neighbour_cells = _find_nearest_cells(
        _to_unit_vectors(ground_truth["vector"]), centroids, 1
    ).reshape(len(probes), -1)
    ranked_cells = _find_nearest_cells(
        _to_unit_vectors(probes.sort_by("id")["vector"]), centroids, len(centroids)
    )
    cell_ranks = np.take_along_axis(np.argsort(ranked_cells), neighbour_cells, 1)
    for n_search_cells in range(1, len(centroids)):
        probe_recalls = (cell_ranks < n_search_cells).mean(axis=1)
        if (
            probe_recalls.mean() - 3 * probe_recalls.std() / math.sqrt(len(probes))
            >= recall
        ):
            return n_search_cells
    return len(centroids)


def _assign_tiles(
    vectors: DataFrame,
    centroids: np.ndarray,
    regions: np.ndarray,
    n_search_cells: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Replicate each vector to the tiles of the regions it queries and the region that indexes it.

    The ``seeks`` column marks query rows. Only the first ``k + 1`` copies of a duplicate vector are
    indexed, since later copies can never be in a top-k result.
    """

    @arrow_udf("array<struct<cell: bigint, region: bigint>>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        cells = _find_nearest_cells(
            _to_unit_vectors(batch), centroids, n_search_cells
        ).ravel()
        assignments = pa.StructArray.from_arrays(
            [cells, regions[cells]], ["cell", "region"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * n_search_cells, assignments
        )

    assigned = materialize(vectors.withColumn("places", assign_cells("vector")))
    is_query = col("seeks")
    indexed = assigned.withColumn("places", F.slice("places", 1, 1))
    indexed = top_k_per_group(indexed, ["vector"], ["id"], k + 1).drop("rank")
    entries = assigned.withColumn("seeks", lit(True)).union(
        indexed.withColumn("seeks", lit(False))
    )
    entries = entries.withColumn("region", explode(array_distinct("places.region")))
    region_assignments = F.filter(
        "places", lambda assignment: assignment["region"] == col("region")
    )
    entries = entries.withColumn("cells", region_assignments["cell"]).drop("places")
    side_filters = {"seeker_block": is_query, "filed_block": ~is_query}
    block_counts = [
        ceil_div(count_if(on_side), tile_rows).alias(block_col)
        for block_col, on_side in side_filters.items()
    ]
    grid = entries.groupBy("region").agg(*block_counts).filter(least(*side_filters) > 0)
    tiles = entries.join(broadcast(grid), "region")
    for block_col, on_side in side_filters.items():
        hashed_block = array(pmod(xxhash64("id"), block_col))
        all_blocks = sequence(lit(0), col(block_col) - 1)
        tiles = tiles.withColumn(
            block_col, explode(when(on_side, hashed_block).otherwise(all_blocks))
        )
    return tiles
