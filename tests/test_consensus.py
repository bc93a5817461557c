"""Tests for each group's consensus token set and representative record."""

import random
from collections import Counter

import pytest

from tallymark.analyses.consensus import profile_groups
from tests.helpers import make_df, collect_sorted

RECORDS_SCHEMA = "side int, rid bigint, tokens array<string>"
GROUPS_SCHEMA = "side int, rid bigint, name string, group_size bigint"


def collect_group_profiles(spark, **groups):
    records = [record for members in groups.values() for record in members]
    memberships = [
        (*record[:2], name, len(groups[name]))
        for name in groups
        for record in groups[name]
    ]
    records_with_duplicates = make_df(spark, records + records[::2], RECORDS_SCHEMA)
    return collect_sorted(
        profile_groups(
            records_with_duplicates, make_df(spark, memberships, GROUPS_SCHEMA)
        )
    )


def test_duplicate_sets_count_toward_majority_and_chain_has_no_consensus(spark):
    assert collect_group_profiles(
        spark,
        chain=[(2, 1, [*"ab"]), (1, 2, [*"bc"]), (2, 3, [*"cd"]), (1, 4, [*"de"])],
        copies=[(1, 5, [*"abx"]), (2, 7, [*"abc"]), (2, 6, [*"cbaa", None])],
        alone=[(1, 8, [*"ab"])],
        empty=[(1, 9, None)],
    ) == [("chain", 4, 4, 0, 1, 2, 0.0, 0.0), ("copies", 3, 2, 3, 2, 6, 1.0, 0.5)]


def test_large_group_matches_brute_force(spark, many_partitions):
    rng = random.Random(0)
    ids = [(1 + n % 2, n) for n in range(3000)]
    token_sets = {
        record_id: {f"t{k}" for k in range(16) if rng.random() * 15 < k}
        for record_id in ids
    }
    token_counts = Counter(token for tokens in token_sets.values() for token in tokens)
    consensus = {token for token, n in token_counts.items() if n > 1500}
    similarities = {
        record_id: len(tokens & consensus) / len(tokens | consensus)
        for record_id, tokens in token_sets.items()
    }
    representative = min(
        similarities, key=lambda record_id: (-similarities[record_id], record_id)
    )

    [profile] = collect_group_profiles(
        spark,
        all=[(*record_id, list(tokens)) for record_id, tokens in token_sets.items()],
    )

    assert profile[:6] == (
        "all",
        3000,
        len(set(map(frozenset, token_sets.values()))),
        len(consensus),
        *representative,
    )
    assert profile[6:] == pytest.approx(
        (similarities[representative], min(similarities.values())), abs=1e-6
    )
