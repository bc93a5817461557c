"""Tests for mapping misspelled terms to their standard form. All misspellings are synthetic."""

import random
from itertools import product

import pytest

from tallymark.analyses.vocabulary import standardize_terms, find_spelling_variants
from tallymark.sources.tables import SCHEMAS
from tests.helpers import make_df, collect_sorted

COUNTS_SCHEMA = "term string, n bigint"


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_standardize_terms_matches_brute_force_on_dense_vocabulary(spark):
    rng = random.Random(0)
    terms = [
        "".join(t) for n in range(1, 7) for t in product("a\uff21\U0001f3c6", repeat=n)
    ]
    counts = {
        term: rng.choice([1, 1, 1, 2, 9, 10, 10, 20, 100])
        for term in rng.sample(terms, 500)
    }
    expected = []
    for term, n in sorted(counts.items()):
        candidates = [
            t for t in counts if counts[t] >= 10 * n and is_one_edit_apart(term, t)
        ]
        best_match = min(
            candidates, key=lambda other: (-counts[other], other), default=term
        )
        expected.append((term, n, best_match if len(term) >= 5 else term))
    assert (
        collect_sorted(
            standardize_terms(make_df(spark, counts.items(), COUNTS_SCHEMA), 5, 10)
        )
        == expected
    )


def test_spelling_variants_are_not_transitive_and_count_each_headline_once(spark):
    long_term = "z" * 200_000
    texts = ["flood"] * 99 + [
        "flood floods Flood",
        "floodsy",
        "flod",
        "flood!",
        long_term,
        None,
    ]
    texts += ["floods floods"] * 9
    headlines = make_df(
        spark, [(n, None, t) for n, t in enumerate(texts)], SCHEMAS["headlines"]
    )
    stopwords = make_df(spark, [("flood!",)], "term string")
    assert collect_sorted(find_spelling_variants(headlines, stopwords, 5, 10)) == [
        ("Flood", 1, "flood", 109),
        ("flod", 1, "flod", 1),
        ("flood", 100, "flood", 109),
        ("floods", 10, "flood", 109),
        ("floodsy", 1, "floods", 1),
        (long_term, 1, long_term, 1),
    ]


def test_standardize_terms_rejects_frequency_ratio_below_two(spark):
    with pytest.raises(ValueError, match="twice"):
        standardize_terms(make_df(spark, [], COUNTS_SCHEMA), 5, 1)
