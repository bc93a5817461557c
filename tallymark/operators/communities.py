"""Louvain community detection on weighted graphs (Blondel et al., 2008).

Modularity is optimized greedily: a node joins the community where its edge weight most exceeds the
weight expected from the community's volume. Unlike plain label propagation, this prevents a single
hub from pulling the whole graph into one community.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymark.functions.numbers import ceil_div
from tallymark.operators.graphs import BUNDLE_EDGES, symmetrize_edges, relabel_nodes
from tallymark.operators.grouped import sum_by_key
from tallymark.operators.joins import join_lookup, repartition_by_keys
from tallymark.operators.ranking import add_row_number
from tallymark.runtime.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
    scratch_scope,
)

# Moves are simultaneous and randomized, so one iteration without a gain need not mean convergence.
_PATIENCE = 2
_ARCS_PER_TASK = 1_000_000


def find_communities(edges: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return ``node, community`` for every node in ``edges`` (``src, dst, weight``).

    Edges are treated as undirected. Nodes move until modularity improves by at most ``tolerance``.
    Communities are then aggregated into the nodes of the next level, until a level yields no gain.
    """
    graph_checkpoints = IterationCheckpoints()
    label_checkpoints = IterationCheckpoints()
    # Shuffle integer ids instead of names. The ids follow name order, so ties break the same way.
    nodes = symmetrize_edges(edges).select(col("src").alias("name")).distinct()
    names = materialize(add_row_number(nodes, [], ["name"], "node"))
    arcs = graph_checkpoints.store(
        sum_by_key([symmetrize_edges(relabel_nodes(edges, names))], ["src", "dst"])
    )
    labels = names.select("node", col("node").alias("community"))
    while True:
        with scratch_scope():
            level_labels = _move_nodes(arcs, names, tolerance)
            if level_labels is None:
                break
            merged = join_lookup(
                labels, level_labels.toDF("community", "merged"), ["community"]
            )
            labels = label_checkpoints.store(
                merged.select("node", col("merged").alias("community"))
            )
            arcs = graph_checkpoints.store(
                sum_by_key([relabel_nodes(arcs, level_labels)], ["src", "dst"])
            )
    named_labels = relabel_nodes(
        labels.toDF("src", "dst"), names.select("node", "name")
    )
    return named_labels.toDF("node", "community")


def _move_nodes(
    arcs: DataFrame, names: DataFrame, tolerance: float
) -> DataFrame | None:
    """Return a level's best ``node, community``, or None if it barely beats singleton communities.

    Edges are partitioned once for all iterations. A hub's edges are salted into ``bundles`` buckets
    to spread them across tasks.
    """
    nodes = arcs.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength"), F.count("*").alias("degree")
    )
    nodes, (total_weight, n_arcs) = materialize_with_metric(
        nodes.join(names, "node"), array(F.sum("strength"), zeroifnull(F.sum("degree")))
    )
    nodes = nodes.withColumn("bundles", ceil_div(col("degree"), BUNDLE_EDGES)).drop(
        "degree"
    )
    hubs = nodes.filter("bundles > 1").select("node", "bundles")
    edges = arcs.filter(col("src") != col("dst"))
    for endpoint in ("src", "dst"):
        edges = edges.join(hubs.toDF(endpoint, f"{endpoint}_bundles"), endpoint, "left")
    edges = edges.fillna(1, ["src_bundles", "dst_bundles"])
    salt = _hash_salt("src", "dst_bundles")
    edges = edges.select(col("dst").alias("node"), salt, "src", "src_bundles", "weight")

    def repartition_salted(df: DataFrame) -> DataFrame:
        return repartition_by_keys(
            df, "node", "bundle", at_least=int(n_arcs) // _ARCS_PER_TASK
        )

    # Caching preserves the partitioning for every join, and is safe as the inputs are materialized.
    edges = repartition_salted(edges).persist()
    salted_nodes = repartition_salted(nodes.select("*", _explode_salts())).persist()
    try:
        return _run_local_moves(
            nodes.drop("name"),
            edges,
            salted_nodes,
            repartition_salted,
            total_weight,
            tolerance,
        )
    finally:
        edges.unpersist()
        salted_nodes.unpersist()


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("bundles") - 1)).alias("bundle")


def _hash_salt(key: str, n_salts_col: str) -> Column:
    return pmod(xxhash64(key), n_salts_col).alias("bundle")


def _run_local_moves(
    nodes: DataFrame,
    edges: DataFrame,
    salted_nodes: DataFrame,
    repartition_salted: Callable[[DataFrame], DataFrame],
    total_weight: float | None,
    tolerance: float,
) -> DataFrame | None:
    """Move nodes to their best neighbouring community until modularity stops improving."""
    checkpoints = IterationCheckpoints(keep=_PATIENCE + 2)
    labels = nodes.withColumn("community", col("node"))
    is_current = col("stays")
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    expected_weight = col("strength") * (volume_without_node / (total_weight or 1))
    gain = (col("weight") - expected_weight) / (total_weight or 1)
    best_community = max_by(
        "option", when(is_current | col("may_move"), struct(gain, is_current, "option"))
    )
    # The gains of the current communities sum to the pre-iteration modularity, up to a constant.
    current_gain = F.max(when(is_current, gain)).alias("held")
    max_gain = F.max(gain).alias("possible")
    metrics = array(*[coalesce(F.sum(name), lit(0.0)) for name in ("held", "possible")])

    join_keys = ["node", "bundle"]
    candidate_cols = ["option", "volume"]
    best_labels = None
    best_quality = None
    last_improvement = 0
    for iteration in count():
        volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
        members = join_lookup(
            labels.select("node", "bundles", "community"), volumes, ["community"]
        )
        members = members.withColumnRenamed("community", "option")
        self_messages = members.select(
            "node", _hash_salt("option", "bundles"), *candidate_cols, lit(0), lit(True)
        )
        senders = members.select("node", _explode_salts(), *candidate_cols).hint(
            "shuffle_hash"
        )
        receiver_keys = col("src").alias("node"), _hash_salt("option", "src_bundles")
        neighbour_messages = edges.join(senders, join_keys).select(
            *receiver_keys, *candidate_cols, "weight"
        )
        # The only edge shuffle: the weight sums and the community selection reuse its partitioning.
        messages = repartition_salted(
            neighbour_messages.withColumn("stays", lit(False)).union(self_messages)
        )
        candidates = messages.groupBy(*join_keys, *candidate_cols).agg(
            F.sum("weight").alias("weight"), bool_or(is_current).alias("stays")
        )
        candidates = candidates.join(salted_nodes.hint("shuffle_hash"), join_keys)
        candidates = candidates.withColumn("may_move", _is_move_allowed(iteration))
        assignments = candidates.groupBy(nodes.columns).agg(
            best_community.alias("community"), current_gain, max_gain
        )
        assignments, (quality, potential_quality) = checkpoints.store_measured(
            assignments, metrics
        )

        if iteration and quality > best_quality + tolerance:
            last_improvement = iteration
        if not iteration or quality > best_quality:
            best_labels, best_quality = labels, quality
        if (
            potential_quality <= quality + tolerance
            or iteration - last_improvement == _PATIENCE
        ):
            return best_labels.select("node", "community") if last_improvement else None
        labels = assignments.select(labels.columns)


def _is_move_allowed(iteration: int) -> Column:
    """Allow only some moves, as simultaneous updates would make neighbours swap communities."""
    if iteration == 0:
        volume_diff = col("volume") - col("strength")
        return (volume_diff > 0) | ((volume_diff == 0) & (col("option") > col("node")))
    return pmod(xxhash64("name", lit(iteration)), 4) > 0
