"""Shuffle volume tests for incremental updates to stored pairs, using synthetic records."""

import random
from itertools import product

import pytest

from tallymark.incremental import pairs
from tallymark.operators import joins
from tallymark.sources.store import Store
from tests.helpers import make_df, collect_sorted
from tests.test_similarity import jaccard


@pytest.fixture
def upsert(spark, tmp_path):
    """Return a helper that upserts a ``{(side, rid): tokens}`` batch and returns the store."""
    store = Store(spark, str(tmp_path / "store"))

    def upsert_batch(batch_name, records):
        rows = [(*key, tokens) for key, tokens in records.items()]
        batch_df = make_df(spark, rows, "side int, rid bigint, tokens array<string>")
        store.apply_once(
            {batch_name: 0},
            lambda commit, _: pairs.upsert_records(commit, batch_df, 0.6),
        )
        return store

    return upsert_batch


def test_upsert_does_not_shuffle_stored_tables(upsert, shuffled):
    token_sets = [[f"t{rid}-{i}" for i in range(10)] for rid in range(8000)]
    upsert("history", {(1, rid): tokens for rid, tokens in enumerate(token_sets)})
    with shuffled() as metrics:
        store = upsert("delivery", {(2, rid): token_sets[rid][1:] for rid in range(40)})
    assert collect_sorted(store.read(pairs.SIMILAR_PAIRS)) == [
        (rid, rid, 0.9) for rid in range(40)
    ]
    assert metrics.rows < len(token_sets)


def test_pairs_are_exact_with_saturated_bloom_filter(upsert, monkeypatch):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    monkeypatch.setattr(pairs, "OUTGROWN", 1)
    monkeypatch.setattr(pairs, "_BULK_RECORDS_PER_BUCKET", 1)
    rng, records = random.Random(0), {}
    for day in range(3):
        vocabulary = [f"t{i}" for i in range(3 * day, 3 * day + 10)]
        keys = rng.sample(list(product((1, 2), range(120))), 120)
        batch = {key: rng.sample(vocabulary, rng.randrange(7)) for key in keys}
        store = upsert(f"day {day}", batch)
        records |= batch
    scored_pairs = [
        (left_key[1], right_key[1], jaccard(records[left_key], records[right_key]))
        for left_key, right_key in product(sorted(records), repeat=2)
        if left_key[0] < right_key[0]
    ]
    assert collect_sorted(store.read(pairs.SIMILAR_PAIRS)) == [
        row for row in scored_pairs if row[2] >= 0.6
    ]
    active_sets = {
        (side, frozenset(tokens)) for (side, _), tokens in records.items() if tokens
    }
    assert store.read(pairs.POSTINGS).filter("pos = 1").count() == len(active_sets)


def test_recurring_rare_token_does_not_trigger_reindexing(spark, upsert):
    upsert("history", {(1, 0): ["rare"]})
    store = upsert("delivery", {(2, rid): ["rare", f"t{rid}"] for rid in range(12)})
    postings_df = spark.read.parquet(f"{store.path}/{pairs.POSTINGS.name}")
    assert collect_sorted(postings_df.filter("side = 1").select("token", "commit")) == [
        ("rare", 1)
    ]


def test_pairs_are_exact_with_tag_collisions_and_broadcast_disabled(
    upsert, monkeypatch
):
    overrides = {
        "_TAG_BITS": 4,
        "_MOST_BROADCAST_PLACES": 0,
        "_CROWDED": 40,
        "OUTGROWN": 1,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(pairs, name, value)
    rng, records = random.Random(0), {}
    for day, batch_size in enumerate([120, 120, 20]):
        vocabulary = [f"t{i}" for i in range(3 * day, 3 * day + 12)]
        keys = rng.sample(list(product((1, 2), range(100))), batch_size)
        batch = {
            key: rng.choices(vocabulary, range(12, 0, -1), k=rng.randrange(8))
            for key in keys
        }
        store = upsert(f"day {day}", batch)
        records |= batch
    scored_pairs = [
        (
            left_key[1],
            right_key[1],
            jaccard(set(records[left_key]), set(records[right_key])),
        )
        for left_key, right_key in product(sorted(records), repeat=2)
        if left_key[0] < right_key[0]
    ]
    assert collect_sorted(store.read(pairs.SIMILAR_PAIRS)) == [
        row for row in scored_pairs if row[2] >= 0.6
    ]
    active_sets = {(side, frozenset(tokens)) for (side, _), tokens in records.items()}
    assert store.read(pairs.SETS).count() == len(active_sets)
    assert store.read(pairs.POSTINGS).filter("pos = 1").count() == sum(
        bool(tokens) for _, tokens in active_sets
    )
