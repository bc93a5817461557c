"""Iterative graph algorithms on an edge list with columns ``src, dst``.

Every iteration is checkpointed, so query plans stay short and losing an executor costs at most one
iteration. Neighbours are aggregated rather than collected into lists, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymark.functions.numbers import ceil_div
from tallymark.operators.joins import join_lookup, repartition_by_keys
from tallymark.runtime.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)
from tallymark.validation import require_positive_int

# Approximate number of a high-degree node's edges per salt bucket (the ``bundle`` column).
BUNDLE_EDGES = 10_000


def symmetrize_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    forward = struct(src, dst)
    backward = struct(col(dst).alias(src), col(src).alias(dst))
    other_cols = [name for name in edges.columns if name not in (src, dst)]
    return edges.select(inline(array(forward, backward)), *other_cols)


def relabel_nodes(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a two-column ``mapping`` of old to new labels."""
    for endpoint in ("src", "dst"):
        joined = join_lookup(edges, mapping.toDF(endpoint, "_new"), [endpoint])
        edges = joined.withColumn(endpoint, col("_new")).drop("_new")
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge, labelling by a representative node.

    Each round contracts the graph by relabelling every node to its minimum-hash neighbour and
    dropping the resulting self-loops. The graph shrinks by a constant factor per round, even for a
    path graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    checkpoints, mappings = IterationCheckpoints(), []
    edges, n_edges = checkpoints.store_measured(edges.select("src", "dst"), count("*"))
    if not n_edges:
        return edges.toDF("node", "component")
    while n_edges:
        mapping = materialize(_find_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = relabel_nodes(edges, mapping)
        remaining_edges = edges.filter(col("src") != col("dst")).select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        edges, n_edges = checkpoints.store_measured(
            remaining_edges.distinct(), count("*")
        )

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("leader", "component"), ["leader"]
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``, the minimum-hash node among itself and its neighbours."""
    src_hash, dst_hash = (xxhash64(endpoint, lit(seed)) for endpoint in ("src", "dst"))
    min_hash_node = when(src_hash < dst_hash, col("src")).otherwise(col("dst"))
    leader = min_by(min_hash_node, least(src_hash, dst_hash)).alias("leader")
    return symmetrize_edges(edges).groupBy(col("src").alias("node")).agg(leader)


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, score`` after a fixed number of PageRank iterations from uniform scores.

    Each edge's ``share`` is the fraction of its score that ``src`` passes to ``dst``. Only incoming
    edge contributions are stored per node. The mass from teleportation and dangling nodes is the
    same for every node, so it is tracked as a single scalar.
    """
    require_positive_int("iterations", iterations)
    edges = materialize(edges)
    nodes, n_nodes = materialize_with_metric(_assign_node_ids(nodes, edges), count("*"))
    # Persist to reuse the partitioning in every join; materializing first makes cache loss safe.
    edges = repartition_by_keys(
        materialize(_salt_edges(nodes, edges)), "id", "bundle"
    ).persist()
    salts = explode(sequence(lit(0), col("bundles") - 1))
    scored_edges = edges.withColumn("received", lit(0.0))
    base_score = 1 / max(n_nodes, 1)
    link_score = damping * coalesce("received", lit(0.0))
    checkpoints = IterationCheckpoints()
    try:
        for _ in range(iterations):
            contribution = base_score * F.sum("share") + F.sum(
                col("share") * link_score
            )
            sums = scored_edges.groupBy("dst_id", "dst_bundles").agg(contribution)
            sums = sums.toDF("id", "bundles", "received")
            received, total_received = checkpoints.store_measured(
                sums, F.sum("received")
            )
            base_score = (1 - damping * (total_received or 0.0)) / max(n_nodes, 1)
            scored_edges = edges.join(
                received.withColumn("bundle", salts), ["id", "bundle"], "left"
            )
    finally:
        edges.unpersist()
    return nodes.join(received, "id", "left").select(
        "node", (base_score + link_score).alias("score")
    )


def _assign_node_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, id, bundles``: a numeric surrogate key for shuffles and a salt bucket count."""
    occurrences = edges.select(col("src").alias("node")).union(
        nodes.select("node").distinct()
    )
    bucket_counts = occurrences.groupBy("node").agg(
        ceil_div(count("*"), BUNDLE_EDGES).alias("bundles")
    )
    return bucket_counts.select(
        "node", monotonically_increasing_id().alias("id"), "bundles"
    )


def _salt_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace endpoints with node IDs and hash each edge into one of its source's salt buckets."""
    indexed_edges = edges.join(nodes.toDF("src", "id", "bundles"), "src")
    indexed_edges = indexed_edges.join(
        nodes.toDF("dst", "dst_id", "dst_bundles"), "dst"
    )
    salt = pmod(xxhash64("dst"), "bundles").alias("bundle")
    return indexed_edges.select("id", salt, "dst_id", "dst_bundles", "share")


def find_k_core_nodes(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return each ``node`` in the k-core by repeatedly pruning nodes below ``min_degree``.

    ``edges`` must be distinct and undirected. They are scanned once per iteration but never
    rewritten: only the edges of newly pruned nodes are used, to decrement their neighbours' degrees.
    """
    require_positive_int("min_degree", min_degree)
    adjacency = symmetrize_edges(edges.select("src", "dst")).toDF("node", "neighbour")
    is_low_degree = col("degree") < min_degree
    degrees = adjacency.groupBy("node").agg(count("*").alias("degree"))
    checkpoints = IterationCheckpoints()
    while True:
        degrees, n_low_degree = checkpoints.store_measured(
            degrees, count_if(is_low_degree)
        )
        if not n_low_degree:
            return degrees.select("node")
        pruned_edges = adjacency.join(
            degrees.filter(is_low_degree), "node", "left_semi"
        )
        decrements = pruned_edges.groupBy(col("neighbour").alias("node")).agg(
            count("*").alias("lost")
        )
        degree = col("degree") - coalesce("lost", lit(0))
        degrees = degrees.filter(~is_low_degree).join(decrements, "node", "left")
        degrees = degrees.select("node", degree.alias("degree"))
