"""Tests comparing the set and text similarity joins with brute-force results."""

import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallymark.analyses import visits
from tallymark.operators import minhash, prefixes, shingles, similarity
from tallymark.operators.overlap import find_overlapping_sets
from tests.helpers import make_df, collect_sorted

RECORDS_SCHEMA = "rid bigint, tokens array<string>"


def jaccard(left, right):
    left, right = (set(tokens or []) - {None} for tokens in (left, right))
    ratio = Decimal(len(left & right)) / max(len(left | right), 1)
    return float(ratio.quantize(Decimal("0.000001"), ROUND_HALF_UP))


def make_random_records(seed, count=70):
    rng = random.Random(seed)
    vocabulary = [str(n) for n in range(25)]
    weights = [1 / (n + 1) for n in range(25)]
    token_lists = [
        rng.choices(vocabulary, weights, k=rng.randrange(1, 16)) for _ in range(count)
    ]
    return list(
        enumerate([*token_lists, None, [], [None], ["0", None, "0"], ["a-b,c;d"]])
    )


@pytest.mark.parametrize("threshold", [0.000001, 0.1, 0.35, 0.5, 0.666667, 0.85, 1.0])
def test_jaccard_join_matches_brute_force(spark, threshold):
    left = make_random_records(1)
    right = make_random_records(2)
    scored_pairs = [(a, b, jaccard(x, y)) for (a, x), (b, y) in product(left, right)]
    left_df = make_df(spark, left, RECORDS_SCHEMA)
    right_df = make_df(spark, right, RECORDS_SCHEMA)
    pairs = similarity.jaccard_join(left_df, right_df, threshold)
    assert collect_sorted(pairs) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]


def test_large_sets_match_at_exact_threshold(spark):
    tokens = [str(n) for n in range(2000)]
    left_df = make_df(spark, [(1, tokens[:100]), (2, tokens)], RECORDS_SCHEMA)
    right_df = make_df(
        spark,
        [(1, tokens[45:100]), (2, tokens[46:100]), (3, tokens[900:])],
        RECORDS_SCHEMA,
    )
    assert collect_sorted(similarity.jaccard_join(left_df, right_df, 0.55)) == [
        (1, 1, 0.55),
        (2, 3, 0.55),
    ]


@pytest.mark.parametrize("threshold", [0, -0.5, 1.01, float("nan")])
def test_jaccard_join_rejects_invalid_threshold(spark, threshold):
    records = make_df(spark, [], RECORDS_SCHEMA)
    with pytest.raises(ValueError, match="threshold"):
        similarity.jaccard_join(records, records, threshold)


def test_skewed_self_join_returns_all_pairs_across_multiple_partitions(spark):
    tokens = when(col("id") < 2100, lit(list("abcd"))).otherwise(lit(list("abc")))
    records = (
        spark.range(2200).select(lit(1), "id", tokens).toDF("side", "rid", "tokens")
    )

    pairs = similarity.jaccard_self_join(records, 0.7)

    checksum = F.sum(col("rid1") * 2200 + col("rid2")).alias("checksum")
    partition_stats = pairs.groupBy(spark_partition_id()).agg(
        F.count("*").alias("n"), checksum
    )
    partition_stats = partition_stats.collect()
    assert sum(row.n for row in partition_stats) == 2200 * 2199 // 2
    assert sum(row.checksum for row in partition_stats) == sum(
        a * 2200 + b for a, b in combinations(range(2200), 2)
    )
    assert len(partition_stats) > 3


def test_jaccard_join_deduplicates_input_rows(spark):
    left_df = make_df(spark, [(1, ["a", "b"])] * 5000, RECORDS_SCHEMA)
    right_df = make_df(spark, [(1, ["a", "b"]), (2, ["b", "a"])] * 2000, RECORDS_SCHEMA)
    assert collect_sorted(similarity.jaccard_join(left_df, right_df, 0.5)) == [
        (1, 1, 1.0),
        (1, 2, 1.0),
    ]


def test_near_duplicates_below_threshold_produce_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_tiled_join = prefixes.tiled_join

    def counting_join(*args):
        joined = original_tiled_join(*args)
        candidate_counts.append(joined.filter("rid1 != rid2").count())
        return joined

    monkeypatch.setattr(prefixes, "tiled_join", counting_join)
    rows = [(n, ["daily", "market", "report", "no", str(n)], 1) for n in range(500)]
    assert similarity.jaccard_self_join(
        make_df(spark, rows, f"{RECORDS_SCHEMA}, side int"), 0.8
    ).isEmpty()
    assert candidate_counts == [0]


def test_minhash_has_high_recall_and_no_false_positives(spark):
    left = make_random_records(3, 300)
    right = make_random_records(4, 300)
    scored_pairs = [(a, b, jaccard(x, y)) for (a, x), (b, y) in product(left, right)]
    true_pairs = {pair for pair in scored_pairs if pair[2] >= 0.6}
    left_df = make_df(spark, left, RECORDS_SCHEMA)
    right_df = make_df(spark, right, RECORDS_SCHEMA)

    actual = collect_sorted(minhash.approx_jaccard_join(left_df, right_df, 0.6))

    assert len(actual) == len(set(actual)) >= 0.95 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[2] == 1} <= set(actual) <= true_pairs
    assert (
        collect_sorted(
            minhash.approx_jaccard_join(left_df.repartition(5), right_df, 0.6)
        )
        == actual
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 0.9, 1.0])
def test_lsh_bands_meet_target_false_negative_rate(threshold):
    for max_hashes in (1, 48, 3000):
        num_bands, rows_per_band = minhash.choose_lsh_bands(threshold, 0.02, max_hashes)
        assert (1 - threshold**rows_per_band) ** num_bands <= 0.02


@pytest.mark.parametrize("min_common, busy", [(1, 5), (3, 1000), (3, 20), (4, 1)])
def test_overlaps_match_brute_force_for_any_hot_key_threshold(spark, min_common, busy):
    sets = {
        rid: set(tokens) | {"in all"} for rid, tokens in make_random_records(5, 50)[:50]
    }
    rows = [(rid, member) for rid, members in sets.items() for member in members]
    pairs = find_overlapping_sets(
        make_df(spark, rows, "id int, member string"), min_common, busy
    )
    assert collect_sorted(pairs) == [
        (a, b, len(x), len(y), len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if len(x & y) >= min_common
    ]


def test_users_exceeding_array_size_limit_are_still_matched(spark, monkeypatch):
    monkeypatch.setattr(visits, "LARGEST_ARRAY", 6)
    users = sorted(
        (f"u{rid}", set(locations)) for rid, locations in make_random_records(6)[:70]
    )
    rows = [(user, location) for user, locations in users for location in locations]
    checkins = make_df(
        spark, [*rows, (None, "0"), ("u1", None)], "user_id string, loc_id string"
    )
    assert collect_sorted(
        visits.find_similar_users(checkins, 0.5, min_locations=3)
    ) == [
        (a, b, len(x & y), jaccard(x, y))
        for (a, x), (b, y) in combinations(users, 2)
        if jaccard(x, y) >= 0.5 and min(len(x), len(y)) >= 3
    ]


TEXTS = [
    None,
    "",
    "a",
    "aaa",
    "aaaa",
    "the tide is in",
    "In the tide",
    "\U0001f3c6" * 3,
    "xyz",
]


def compare_positions(left, right, k):
    left, right = (
        [text[i : i + k] for i in range(len(text or "") - k + 1)]
        for text in (left, right)
    )
    num_matches = sum(a == b for a, b in product(left, right))
    return num_matches, len(left) * len(right) - num_matches


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_shingle_match_with_and_without_broadcast(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(shingles, "BROADCAST_SHINGLES", broadcast_limit)
    texts = make_df(spark, enumerate(TEXTS), "id int, text string")
    match_counts = [
        (a, b, *compare_positions(x, y, 2))
        for (a, x), (b, y) in product(enumerate(TEXTS), repeat=2)
    ]
    assert collect_sorted(shingles.shingle_match(texts, texts)) == [
        row for row in match_counts if row[2]
    ]


def test_shingle_match_pairs_with_trigrams(spark):
    texts = make_df(spark, enumerate(TEXTS), "id int, text string")
    id_pairs = list(product(range(len(TEXTS)), repeat=2))
    pairs = make_df(spark, id_pairs, "id1 int, id2 int")
    expected = [(a, b, *compare_positions(TEXTS[a], TEXTS[b], 3)) for a, b in id_pairs]
    assert (
        collect_sorted(shingles.shingle_match_pairs(pairs, texts, texts, k=3))
        == expected
    )
