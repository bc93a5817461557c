"""Tests that the grouped prefix join finds the exact similar pairs and connected components."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallymark.llm import near_duplicates
from tallymark.llm.components import connected_components
from tallymark.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
    find_near_duplicate_links,
)
from tallymark.operators import linkage
from tests.helpers import count_join_rows, make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
    apply_random_edits,
    with_conflicting_columns,
)


def assert_equals_brute_force(docs, rows, shingle_size, threshold, **options):
    result = find_near_duplicate_components(docs, shingle_size, threshold, **options)
    expected = sort_rows(plain.find_components(rows, shingle_size, threshold))
    assert (
        collect_sorted(result.select("doc_id", "n_shingles", "component_id"))
        == expected
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs and confirmed links in each verification pass."""
    counts, verify = [], near_duplicates._verified

    def counting_verify(pairs, *args):
        links = verify(pairs, *args)
        counts.append((pairs.count(), links.count()))
        return links

    monkeypatch.setattr(near_duplicates, "_verified", counting_verify)
    return counts


def test_edge_case_rows_match_brute_force(spark):
    assert_equals_brute_force(make_edge_case_df(spark), make_edge_case_rows(), 4, 0.85)


@pytest.mark.parametrize("words, threshold", [(4, 0.85), (5, 0.8), (1, 0.7)])
def test_transitive_near_duplicates_require_both_passes(
    spark, verified, words, threshold
):
    rng = random.Random(words)
    texts = [prose(rng, rng.randrange(3, 150)) for _ in range(15)]
    while len(texts) < 400:
        texts.append(
            apply_random_edits(rng, rng.choice(texts) or "lone", rng.randrange(5))
        )
    # Add two near-duplicates whose pivot document quotes them but matches neither.
    quoted, footer = (
        " ".join(f"{c}{k}" for k in range(n)) for c, n in (("q", 40), ("f", 100))
    )
    texts += [quoted, f"{quoted} more", f"{quoted} {footer}", *[footer] * 30]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    assert_equals_brute_force(
        make_df(spark, rows, TEXTS_SCHEMA), rows, words, threshold, block_bytes=9000
    )
    assert all(n_links for _, n_links in verified)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        (n, " ".join(f"{c}{k}" for k in range(n)))
        for c, n in zip("aabb", (17, 20, 84, 99))
    ]
    result = find_near_duplicate_components(
        make_df(spark, texts, TEXTS_SCHEMA), 1, 0.85
    )
    assert [row.component_id for row in sorted(result.collect())] == [17, 17, 84, 99]


def test_candidate_count_is_linear_for_large_clusters_and_templates(spark, verified):
    rng = random.Random(0)
    original = prose(rng, 150)
    template = " ".join(f"t{n}" for n in range(90))
    texts = [original] * 300 + [
        apply_random_edits(rng, original, 1 + n % 12) for n in range(600)
    ]
    texts += [
        " ".join([template, *[f"own{n}-{k}" for k in range(12)]]) for n in range(300)
    ]
    rows = list(enumerate(texts))
    assert_equals_brute_force(make_df(spark, rows, TEXTS_SCHEMA), rows, 4, 0.85)
    assert sum(n_pairs for n_pairs, _ in verified) < 3 * len(rows)


def make_templated_docs(n_docs):
    """Yield copies of a 300-word template with five of its 29 slots set to one of three values."""
    rng = random.Random(n_docs)
    for doc_id in range(n_docs):
        words = [f"w{n}" for n in range(300)]
        for slot in rng.sample(range(5, 295, 10), 5):
            words[slot] += rng.choice("abc")
        yield doc_id, " ".join(words)


def test_cluster_without_hub_matches_brute_force(spark, verified):
    rows = list(make_templated_docs(400))
    assert_equals_brute_force(make_df(spark, rows, TEXTS_SCHEMA), rows, 4, 0.85)
    assert len(verified) > 2


def test_join_rows_scale_near_linearly_for_cluster_without_hub(spark, monkeypatch):
    def measure_join_rows(n_docs):
        join_rows = count_join_rows(monkeypatch, linkage, near_duplicates)
        result = find_near_duplicate_components(
            make_df(spark, make_templated_docs(n_docs), TEXTS_SCHEMA), 4, 0.85
        )
        assert result.filter("component_id = 0").count() > 0.99 * n_docs
        return sum(join_rows)

    small = measure_join_rows(4000)
    large = measure_join_rows(16_000)
    assert large < 6 * small and large < 200 * 16_000


def test_links_and_link_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(60, 150)) for _ in range(8)]
    while len(texts) < 200:
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(3)))
    # These documents have the same size and prefix, so they are linked within one group.
    texts += [f"{texts[0]} end{n}" for n in range(5)]
    extra_rows = list(enumerate(texts, start=1000))
    docs = make_edge_case_df(spark).unionByName(
        with_conflicting_columns(make_df(spark, extra_rows, TEXTS_SCHEMA))
    )
    rows = [
        (doc_id, frozenset(plain.shingles(text, 5)))
        for doc_id, text in make_edge_case_rows() + extra_rows
    ]

    def is_similar(first, second):
        return bool(first) and 9 * len(first & second) >= 4 * (len(first) + len(second))

    representatives = {}
    for doc_id, shingles in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        representatives.setdefault(shingles, doc_id)
    pairs, members = find_near_duplicate_links(docs)
    assert collect_sorted(pairs.drop("row_key1", "row_key2")) == sort_rows(
        (
            representatives[a],
            representatives[b],
            len(a & b),
            len(a | b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(representatives, 2)
        if is_similar(a, b)
    )
    assert collect_sorted(
        members.select("doc_id", "representative_id", "n_links")
    ) == sort_rows(
        (
            (
                doc_id,
                representatives[shingles],
                sum(is_similar(shingles, other) for _, other in rows) - 1,
            )
            if shingles
            else (doc_id, doc_id, 0)
        )
        for doc_id, shingles in rows
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    docs = make_edge_case_df(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    ids = [row[0] for row in collect_sorted(deduplicated)]
    assert ids == [
        None,
        None,
        -5,
        3,
        4,
        5,
        6,
        *range(8, 16),
        18,
        19,
        40,
        40,
        41,
        2**62 + 1,
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [], TEXTS_SCHEMA)).collect() == []
    assert [
        df.count() for df in find_near_duplicate_links(make_df(spark, [], TEXTS_SCHEMA))
    ] == [0, 0]


@pytest.mark.parametrize("edges_per_task", [60, 1000])
def test_connected_components_of_path_star_and_self_loop(spark, edges_per_task):
    edges = [(n, n + 1) for n in range(-150, 150)] + [
        (1000, n) for n in range(1001, 1200)
    ]
    edges = make_df(spark, [*edges, (5000, 5000), *edges[:5]], "src bigint, dst bigint")
    component_ids = dict(connected_components(edges, edges_per_task).collect())
    assert Counter(component_ids.values()) == {
        component_ids[0]: 301,
        component_ids[1000]: 200,
        5000: 1,
    }
    assert {component_ids[n] for n in range(1000, 1200)} == {component_ids[1000]}
