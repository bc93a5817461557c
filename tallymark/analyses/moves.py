"""Transition counts, PageRank and community detection on user moves between locations.

Check-ins have the schema ``seq, user_id, loc_id, check_in_time``, where the unique ``seq`` breaks
timestamp ties. A *move* is two consecutive check-ins by a user at different locations, at most 24
hours apart.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tallymark.analyses.visits import filter_valid_checkins
from tallymark.operators.communities import find_communities
from tallymark.operators.graphs import pagerank, relabel_nodes
from tallymark.operators.grouped import count_pairs, add_group_share
from tallymark.operators.joins import join_lookup
from tallymark.operators.ranking import with_previous_row
from tallymark.runtime.scratch import materialize

MAX_MOVE_DURATION = timedelta(hours=24)


def count_moves(checkins: DataFrame) -> DataFrame:
    """Count moves per origin and destination across all users, as ``from_loc, to_loc, n``."""
    valid_checkins = filter_valid_checkins(checkins).select(
        "user_id", "check_in_time", "seq", "loc_id"
    )
    with_previous = with_previous_row(
        valid_checkins,
        ["user_id"],
        ["check_in_time", "seq"],
        ["loc_id", "check_in_time"],
    )
    moves = with_previous.filter(
        (col("loc_id") != col("previous.loc_id"))
        & (col("check_in_time") <= col("previous.check_in_time") + MAX_MOVE_DURATION)
    )
    location_pairs = moves.select("previous.loc_id", "loc_id").toDF(
        "from_loc", "to_loc"
    )
    return count_pairs(location_pairs, "from_loc", "to_loc")


def location_transitions(checkins: DataFrame) -> DataFrame:
    """Return :func:`count_moves` with ``prob``, the transition probability from ``from_loc``."""
    return add_group_share(count_moves(checkins), ["from_loc"], "n", "prob")


def compute_location_pagerank(checkins: DataFrame, iterations: int) -> DataFrame:
    """Compute PageRank on the move graph as ``loc_id, score``, including isolated locations."""
    nodes = filter_valid_checkins(checkins).select(col("loc_id").alias("node"))
    edges = location_transitions(checkins).drop("n").toDF("src", "dst", "share")
    return pagerank(nodes, edges, iterations).toDF("loc_id", "score")


def detect_location_communities(checkins: DataFrame) -> DataFrame:
    """Cluster locations into communities within which most moves occur.

    Returns one row per location with its ``community`` (the id of the member with the most moves),
    ``community_size``, ``n_moves`` (inbound plus outbound) and ``inside_share`` (the fraction of
    those moves within the community). A location without moves forms a singleton community.
    """
    edges = materialize(count_moves(checkins).toDF("src", "dst", "weight"))
    labels = find_communities(edges)
    labelled_edges = relabel_nodes(
        edges.withColumn("ends", array("src", "dst")), labels
    )
    endpoints = inline(arrays_zip("ends", array("src", "dst"))).alias("loc_id", "label")
    incident_edges = labelled_edges.select("src", "dst", "weight", endpoints)
    internal_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
    members = materialize(
        incident_edges.groupBy("loc_id", "label").agg(
            F.sum("weight").alias("n_moves"),
            (F.sum(internal_weight) / F.sum("weight")).alias("inside_share"),
        )
    )
    communities = members.groupBy("label").agg(
        min_by("loc_id", struct(-col("n_moves"), "loc_id")).alias("community"),
        count("*").alias("community_size"),
    )
    locations = filter_valid_checkins(checkins).select("loc_id").distinct()
    return locations.join(
        join_lookup(members, communities, ["label"]), "loc_id", "left"
    ).select(
        "loc_id",
        coalesce("community", "loc_id").alias("community"),
        coalesce("community_size", lit(1)).alias("community_size"),
        coalesce("n_moves", lit(0)).alias("n_moves"),
        "inside_share",
    )
