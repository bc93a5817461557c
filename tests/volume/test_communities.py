"""Shuffle volume tests for community detection, using long synthetic node names."""

import random
from itertools import combinations

from tallymark.operators import communities
from tests.helpers import make_df, collect_sorted

NAME_BYTES = 4000


def test_iterations_do_not_shuffle_names_and_bundling_preserves_results(
    spark, shuffled, monkeypatch
):
    rng = random.Random(0)
    cliques = [
        [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(30)] for _ in range(2)
    ]
    rows = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)]
    edges_df = make_df(spark, rows, "src string, dst string, weight bigint")
    expected = sorted((name, max(clique)) for clique in cliques for name in clique)

    with shuffled() as metrics:
        assert collect_sorted(communities.find_communities(edges_df)) == expected
    assert metrics.bytes < 4 * len(rows) * NAME_BYTES

    monkeypatch.setattr(communities, "BUNDLE_EDGES", 4)
    assert collect_sorted(communities.find_communities(edges_df)) == expected
