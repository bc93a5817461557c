"""Tests that budgets respect weights and available tokens, and each leaf fills its own exactly."""

import random
import struct
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, when

from tallymark.llm.mixing import Recipe, allocate_budgets, mix_documents, plan_mixture
from tallymark.llm.tokens import load_encoder, resolve_vocabulary_path
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import TEXTS_SCHEMA, make_edge_case_df, prose

LEAVES = [
    ("web", "en", "crawl", 10_000),
    ("web", "en", "forum", 50),
    ("web", "de", "crawl", 10_000),
    ("books", "en", "novels", 300),
    ("books", None, "novels", 1000),
]
SOURCED_TEXTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string"


@pytest.mark.parametrize(
    "recipe, budgets",
    [
        # The forum's 75-token shortfall is reallocated to its sibling. No other leaf is affected.
        (Recipe(tokens=1000, max_epochs=1), [200, 50, 250, 250, 250]),
        # The 200-token shortfall in English books is reallocated within the books domain.
        (Recipe(tokens=2000, max_epochs=1), [450, 50, 500, 300, 700]),
        # The web domain exceeds its 50% share only once the books domain is exhausted.
        (Recipe(tokens=4000, max_epochs=1), [1300, 50, 1350, 300, 1000]),
        (Recipe(tokens=4000, max_epochs=2.5), [875, 125, 1000, 750, 1250]),
        (Recipe(tokens=10**13, max_epochs=2), [20_000, 100, 20_000, 600, 2000]),
        (Recipe(max_epochs=1), [10_000, 50, 10_000, 300, 1000]),
        (
            Recipe(weights={"domain": {"web": 3}, "lang": {"de": 0}}, tokens=800),
            [500, 100, 0, 100, 100],
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, recipe, budgets):
    leaves = make_df(
        spark, LEAVES, "domain string, lang string, source string, tokens bigint"
    )
    budget_by_leaf = {
        row[:4]: row.budget for row in allocate_budgets(leaves, recipe).collect()
    }
    assert [budget_by_leaf[leaf] for leaf in LEAVES] == budgets


def test_each_leaf_samples_a_prefix_of_deterministically_shuffled_epochs(
    spark, many_partitions
):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, n % 30), "en", "hot" if n % 9 else f"s{n % 2}")
        for n in range(900)
    ]
    docs = make_df(spark, rows, SOURCED_TEXTS_SCHEMA)
    recipe = Recipe(tokens=10_000, max_epochs=4)

    samples = plan_mixture(docs, recipe).collect()

    assert sum(sample.n_taken for sample in samples) == 10_000
    streams = defaultdict(list)
    for sample in sorted(samples, key=lambda sample: sample.start):
        assert sample.start == sum(
            previous.n_tokens for previous in streams[sample.source]
        )
        assert sample.n_tokens == len(plain.token_ids(rows[sample.doc_id][1], 0))
        streams[sample.source].append(sample)
    for source, stream in streams.items():
        assert (
            sum(sample.n_taken for sample in stream) == stream[0].budget in (3333, 3334)
        )
        n_docs = sum(row[3] == source for row in rows)
        assert [sample.epoch for sample in stream] == [
            n // n_docs for n in range(len(stream))
        ]
        assert len({(sample.epoch, sample.doc_id) for sample in stream}) == len(stream)
    upsampled_ids = [sample.doc_id for sample in streams["s0"]]
    assert len(upsampled_ids) > 60 and upsampled_ids[:10] != upsampled_ids[50:60]
    assert collect_sorted(plan_mixture(docs.repartition(3), recipe)) == sorted(samples)
    assert collect_sorted(plan_mixture(docs, replace(recipe, seed=1))) != sorted(
        samples
    )


def test_edge_case_rows_are_upsampled_unchanged(spark):
    lang = when(col("doc_id") % 2 == 0, "en")
    docs = make_edge_case_df(spark).withColumns(
        {"lang": lang, "source": lit(None).cast("string")}
    )
    mixed = mix_documents(
        docs, Recipe(domains={"crawl": "web"}, tokens=10**9, max_epochs=2)
    )
    assert mixed.dtypes == docs.dtypes
    assert Counter(mixed.collect()) == Counter(docs.collect() * 2)


def spark_hash(*parts):
    """Return Spark's ``xxhash64`` of byte-encoded values, packed as a little-endian long."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return struct.pack("<Q", seed)


def reference_samples(rows, budget, seed):
    """Yield the expected ``(doc_id, epoch, start, n_taken)`` samples for one leaf."""
    start = epoch = 0

    def shuffle_key(row):
        row_hash = spark_hash(
            spark_hash(struct.pack("<q", row[0])), spark_hash(row[1].encode())
        )
        epoch_hash = spark_hash(
            row_hash, struct.pack("<i", epoch), struct.pack("<i", seed)
        )
        return struct.unpack("<q", epoch_hash)

    while start < budget:
        for doc_id, text, *_ in sorted(rows, key=shuffle_key):
            n_tokens = len(plain.token_ids(text, 0))
            if start < budget:
                yield doc_id, epoch, start, min(n_tokens, budget - start)
            start += n_tokens
        epoch += 1


def test_samples_match_reference_and_fill_each_leaf_budget(spark, many_partitions):
    rng = random.Random(1)
    recipe = Recipe(tokens=6000, max_epochs=9, seed=5)
    rows = [(n, prose(rng, 10 + 15 * (n % 4)), "en", f"s{n % 4}") for n in range(60)]
    docs = make_df(spark, rows, SOURCED_TEXTS_SCHEMA).withColumn(
        "n_chars", F.length("text")
    )

    expected = sorted(
        sample
        for leaf in range(4)
        for sample in reference_samples(rows[leaf::4], 1500, 5)
    )
    assert (
        collect_sorted(
            plan_mixture(docs, recipe).select("doc_id", "epoch", "start", "n_taken")
        )
        == expected
    )

    tokens_by_source = Counter()
    for row in mix_documents(docs, recipe).collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.n_chars == len(row.text)
        tokens_by_source[row.source] += len(plain.token_ids(row.text, 0))
    assert list(tokens_by_source.values()) == [1500] * 4


def test_truncation_respects_character_boundaries():
    encoder = load_encoder(resolve_vocabulary_path())
    text = "a \U0001f3c6\U0001f3c6  b"
    lengths = [encoder.prefix_length(text, n) for n in range(12)]
    assert lengths == sorted(lengths) and (lengths[0], lengths[-1]) == (0, len(text))
    assert all(
        len(plain.token_ids(text[:length], 0)) <= n + 1
        for n, length in enumerate(lengths)
    )


def test_preserves_rows_that_differ_only_in_an_extra_column(spark):
    rows = [(1, "same text", "en", "crawl", url) for url in ("first", "second", None)]
    docs = make_df(spark, rows, f"{SOURCED_TEXTS_SCHEMA}, url string")
    docs = docs.withColumn("headers", create_map(lit("from"), "url")).drop("url")
    mixed = mix_documents(docs, Recipe(max_epochs=1))
    assert collect_sorted(mixed.select("headers.from")) == [
        (None,),
        ("first",),
        ("second",),
    ]


def test_empty_input(spark):
    assert (
        mix_documents(make_df(spark, [], SOURCED_TEXTS_SCHEMA), Recipe()).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{"lang": {"en": -1}}, {"language": {"en": 1}}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Recipe(weights=weights)
