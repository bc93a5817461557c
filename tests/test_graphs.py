"""Tests for graph algorithms on known difficult topologies."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tallymark.analyses.moves import detect_location_communities
from tallymark.operators import communities, graphs
from tallymark.sources.tables import SCHEMAS
from tests.helpers import make_df, collect_sorted

EDGES_SCHEMA = "src bigint, dst bigint"


def group_nodes_by_label(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return sorted(map(sorted, nodes_by_label.values()))


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(5000, 5000), *edges[:5]]
    components = graphs.connected_components(make_df(spark, edges, EDGES_SCHEMA))
    assert group_nodes_by_label(collect_sorted(components)) == [
        list(range(301)),
        list(range(1000, 1200)),
        [5000],
    ]


def test_pagerank_with_hub_adjacency_list_split_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BUNDLE_EDGES", 4)
    edges = [(0, n, 1 / 20) for n in range(1, 21)] + [(n, 0, 1.0) for n in range(1, 10)]
    transition_matrix = np.full((22, 22), 1 / 22)
    transition_matrix[:10] = 0
    for src, dst, share in edges:
        transition_matrix[src, dst] = share
    expected = np.full(22, 1 / 22)
    for _ in range(4):
        expected = 0.15 / 22 + 0.85 * expected @ transition_matrix

    nodes = spark.range(22).toDF("node")
    scores = graphs.pagerank(
        nodes, make_df(spark, edges, f"{EDGES_SCHEMA}, share double"), iterations=4
    )

    assert [score for _, score in collect_sorted(scores)] == pytest.approx(
        expected, rel=1e-12
    )


def test_k_core_iteratively_prunes_dangling_path(spark):
    edges = [*combinations(range(3), 2), *[(n, n + 1) for n in range(2, 9)]]
    assert collect_sorted(
        graphs.find_k_core_nodes(make_df(spark, edges, EDGES_SCHEMA), 2)
    ) == [(0,), (1,), (2,)]


def test_communities_match_towns_despite_shared_hub(spark):
    rng = random.Random(0)
    towns = [[f"{town}{n}" for n in range(8)] for town in "abcd"]
    start = datetime(2023, 1, 1)
    visits = [
        (
            f"u{user}",
            "hub" if rng.random() < 0.15 else rng.choice(towns[user % 4]),
            start + offset,
        )
        for user in range(40)
        for offset in (timedelta(hours=hour) for hour in range(40))
    ]
    visits += [("loner", "island", start), (None, "a1", start)]
    visits += [("u1", None, start), ("u1", "x", None)]
    checkins = make_df(
        spark, [(seq, *row) for seq, row in enumerate(visits)], SCHEMAS["checkins"]
    )

    actual = {
        row.loc_id: row for row in detect_location_communities(checkins).collect()
    }

    assert tuple(actual.pop("island")) == ("island", "island", 1, 0, None)
    hub = actual.pop("hub")
    assert (
        group_nodes_by_label((loc_id, row.community) for loc_id, row in actual.items())
        == towns
    )
    assert (hub.community, hub.community_size) == ("hub", 9)
    assert min(row.inside_share for row in actual.values()) > 0.6


def test_communities_merge_until_modularity_stops_improving(spark, monkeypatch):
    levels, move_nodes = [], communities._move_nodes

    def move_nodes_spy(*args):
        levels.append(move_nodes(*args))
        return levels[-1]

    monkeypatch.setattr(communities, "_move_nodes", move_nodes_spy)
    # Build 60 cube graphs whose edge weights drop sharply from one axis to the next.
    axis_weights = {1: 100, 2: 10, 4: 3}
    edges = [
        (n, n + step, weight)
        for n in range(480)
        for step, weight in axis_weights.items()
        if not n & step
    ]
    actual = communities.find_communities(
        make_df(spark, edges, f"{EDGES_SCHEMA}, weight bigint")
    )
    assert group_nodes_by_label(collect_sorted(actual)) == [
        list(range(n, n + 8)) for n in range(0, 480, 8)
    ]
    assert len(levels) > 3
