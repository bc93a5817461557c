"""Test that record clusters match brute force and join size grows linearly with cluster size."""

import random
from itertools import combinations

from tallymark.analyses.records import (
    cluster_duplicate_records,
    cluster_matched_records,
)
from tallymark.operators import linkage
from tests.helpers import count_join_rows, make_df, collect_sorted

RECORDS_SCHEMA = "side int, rid bigint, tokens array<string>"


def make_near_duplicates(size, n_edits, prefix="t"):
    """Yield ``size`` lists of 30 tokens, each with ``n_edits`` replaced by one of three variants."""
    rng = random.Random(size)
    for _ in range(size):
        tokens = [f"{prefix}{position}" for position in range(30)]
        for position in rng.sample(range(30), n_edits):
            tokens[position] += rng.choice("abc")
        yield tokens


def brute_force_groups(rows, across=True):
    token_sets = {(side, rid): set(tokens) for side, rid, tokens in rows}
    groups = {key: {key} for key in token_sets}
    pairs = [(a, b) for a, b in combinations(token_sets, 2) if (a[0] != b[0]) == across]
    for left, right in pairs:
        overlap = len(token_sets[left] & token_sets[right])
        if (
            right not in groups[left]
            and 5 * overlap >= 3 * len(token_sets[left] | token_sets[right]) > 0
        ):
            for key in (merged := groups[left] | groups[right]):
                groups[key] = merged
    return sorted((*key, *min(group), len(group)) for key, group in groups.items())


def test_dense_sparse_and_one_sided_clusters_match_brute_force(spark, monkeypatch):
    join_row_counts = count_join_rows(monkeypatch, linkage)
    token_lists = [
        *make_near_duplicates(300, 3, "tight"),
        *make_near_duplicates(600, 7, "loose"),
        [],
        [],
        ["x"],
        ["y"],
        ["x"],
    ]
    rows = [(1 + n % 2, n // 2, tokens) for n, tokens in enumerate(token_lists)]
    rows += [
        (1 + (n == 0), 1000 + n, tokens)
        for n, tokens in enumerate(make_near_duplicates(200, 4, "most"))
    ]
    rows += [
        (2, 2000 + n, tokens)
        for n, tokens in enumerate(make_near_duplicates(50, 1, "all"))
    ]

    assert collect_sorted(
        cluster_matched_records(make_df(spark, rows + rows[:9], RECORDS_SCHEMA), 0.6)
    ) == brute_force_groups(rows)
    assert len(join_row_counts) > 1


def test_pivot_based_clustering_within_each_side_matches_brute_force(
    spark, monkeypatch
):
    join_row_counts = count_join_rows(monkeypatch, linkage)
    rows = [(1, n, tokens) for n, tokens in enumerate(make_near_duplicates(1000, 3))]
    right_token_lists = [*make_near_duplicates(60, 7), [], [], ["x"], ["y"], ["x"]]
    rows += [(2, n, tokens) for n, tokens in enumerate(right_token_lists)] + [
        (1, -1, ["y"])
    ]

    groups = cluster_duplicate_records(
        make_df(spark, rows + rows[-9:], RECORDS_SCHEMA), 0.6
    )

    assert collect_sorted(groups) == [
        (*row[:2], *row[3:]) for row in brute_force_groups(rows, across=False)
    ]
    assert sum(join_row_counts) < 1000**2 / 4


def test_join_size_scales_linearly_with_near_duplicate_count(spark, monkeypatch):
    def measure_join_rows(size):
        join_row_counts = count_join_rows(monkeypatch, linkage)
        rows = [
            (1 + n % 2, n, tokens)
            for n, tokens in enumerate(make_near_duplicates(size, 5))
        ]
        groups = cluster_matched_records(make_df(spark, rows, RECORDS_SCHEMA), 0.6)
        assert collect_sorted(groups.select("group_rid", "group_size").distinct()) == [
            (0, size)
        ]
        return sum(join_row_counts)

    small_count = measure_join_rows(2000)
    large_count = measure_join_rows(8000)
    assert large_count < 6 * small_count and large_count < 4000**2 / 10
