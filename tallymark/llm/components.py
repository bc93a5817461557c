"""Compute connected components in few passes using partition-local graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tallymark.llm.arrays import mix64
from tallymark.llm.tasks import (
    Columns,
    Slices,
    map_partitions,
    checkpoint_and_free_shuffles,
)
from tallymark.operators.graphs import relabel_nodes
from tallymark.operators.joins import join_lookup

EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the 64-bit integer ``src, dst`` edges.

    Edges are partitioned evenly, so high-degree nodes cause no skew. Each task labels every node
    with the lowest-hash node reachable within its partition. Edges between different labels form
    the next recursion level, which is smaller by a constant factor even for a path graph.
    """
    edges = checkpoint_and_free_shuffles(edges.select("src", "dst"))
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    schema = "node long, leader long, rank long"
    local_leaders = map_partitions(
        edges.repartition(num_partitions), partial(_contract_edges, level), schema
    )
    if num_partitions == 1:
        return checkpoint_and_free_shuffles(
            local_leaders.select("node", col("leader").alias("component"))
        )
    leaders = checkpoint_and_free_shuffles(
        local_leaders.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
    )
    contracted_edges = (
        relabel_nodes(edges, leaders).filter(col("src") != col("dst")).distinct()
    )
    leader_components = connected_components(
        contracted_edges, edges_per_task, level + 1
    ).toDF("leader", "component")
    joined = join_lookup(leaders, leader_components, ["leader"])
    return joined.select("node", coalesce("component", "leader").alias("component"))


def _contract_edges(level: int, batches: Slices) -> Iterator[Columns]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    ranks = mix64(mix64(nodes.view(np.uint64)) + np.uint64(level)).view(np.int64)
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    endpoints = np.argsort(rank_order)[endpoints]
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
