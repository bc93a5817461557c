"""Tests that decontamination is exact and joins few candidates. Benchmark items are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tallymark.llm import bloom, decontamination
from tallymark.llm.bloom import BloomFilter
from tallymark.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_leaked_items,
    mask_contamination,
)
from tests.helpers import make_df, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_equals_brute_force(docs, rows, items, window_words, containment=1):
    benchmark = with_conflicting_columns(
        make_df(docs.sparkSession, items, ITEMS_SCHEMA)
    )
    actual = []
    for row in find_contamination(
        docs, benchmark, window_words, containment=containment
    ).collect():
        positions = [
            pos for start, length in row.spans for pos in range(start, start + length)
        ]
        assert all(
            sum(first) < second.start for first, second in zip(row.spans, row.spans[1:])
        )
        actual.append((row.doc_id, row.n_words, row.n_hit, positions, row["items"]))
    expected = []
    for doc_id, text in rows:
        n_words, positions, item_ids = plain.contamination(
            text, items, window_words, containment
        )
        expected.append((doc_id, n_words, len(positions), sorted(positions), item_ids))
    assert sort_rows(actual) == sort_rows(expected)


def test_spans_match_hand_computed_example(spark):
    items = [
        (10, "One two three four five"),
        (9, "five, SIX!"),
        (8, "two three four five"),
    ]
    texts = [
        "x one two-three four FIVE six y five six",
        "one two three",
        "four five one two three",
    ]
    docs = make_df(spark, enumerate(texts), TEXTS_SCHEMA)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    assert collect_sorted(find_contamination(docs, benchmark, 4).drop("row_key")) == [
        (0, 10, 8, [(1, 6), (8, 2)], [8, 9, 10]),
        (1, 3, 0, [], []),
        (2, 5, 0, [], []),
    ]
    clean_df = drop_contaminated(docs, benchmark, window_words=4)
    assert collect_sorted(clean_df) == list(enumerate(texts))[1:]


@pytest.mark.parametrize(
    "containment, filter_words", [(1, 2**16), (1, 1), (0.5, 2**16)]
)
def test_small_vocabulary_matches_brute_force(
    spark, monkeypatch, containment, filter_words
):
    monkeypatch.setattr(bloom, "MOST_WORDS", filter_words)
    rng = random.Random(0)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B", "é", "7"], [8, 4, 2, 1], k=n_words))

    rows = [(n, make_text(n % 50)) for n in range(200)]
    items = [(n, make_text(4 + n)) for n in range(12)] + [
        (20, "7 7"),
        (21, "z"),
        (22, "é 7 é"),
    ]
    assert_equals_brute_force(
        make_df(spark, rows, TEXTS_SCHEMA), rows, items, 8, containment
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    source_text = dict(make_edge_case_rows())[15]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ONE"),
        (5, "ha " * 30),
        (None, "école é"),
    ]
    items += [
        (6, source_text[100:300]),
        (6, "two words"),
        (7, source_text[100:300]),
        (None, "x" * 5000),
    ]
    assert_equals_brute_force(
        make_edge_case_df(spark), make_edge_case_rows(), items + items[3:5], 10
    )


def test_common_prefix_is_not_used_as_join_key(spark, monkeypatch):
    join_row_counts = []
    tiled_join = decontamination.tiled_join

    def counting_join(*args):
        joined = tiled_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(decontamination, "tiled_join", counting_join)
    rng = random.Random(1)
    prefix = "which of the following statements about it is true"
    items = [(n, f"{prefix} answer{n}") for n in range(500)]
    rows = [(n, f"{prefix} {prose(rng, 20)}") for n in range(2000)] + [
        (-1, items[7][1])
    ]
    result = find_contamination(
        make_df(spark, rows, TEXTS_SCHEMA), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted(result.filter("n_hit > 0").select("doc_id", "items")) == [
        (-1, [7])
    ]
    assert join_row_counts == [1, 1]


def test_masking_replaces_only_contaminated_spans(spark):
    items = make_df(spark, [(1, "one two three four"), (2, "é 字")], ITEMS_SCHEMA)
    contaminated = "\U0001f3c6 Say: One two-three\nFOUR. Then é, 字! one two"
    masked = "\U0001f3c6 Say: #. Then #! one two"
    clean = [(1, None), (2, ""), (3, "one two four"), (5, " shares its id ")]
    rows = [
        *clean,
        (4, "two three four"),
        (5, contaminated),
        (5, contaminated),
        (None, contaminated),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA))

    result = mask_contamination(docs, items, "#", window_words=3)

    assert result.dtypes == docs.dtypes
    expected = [*clean, (4, "#"), (5, masked), (5, masked), (None, masked)]
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(expected)


def test_leaked_items_report_document_with_largest_overlap(spark):
    items = [
        (1, "a b c d e f"),
        (2, "x y"),
        (2, "d e f"),
        (3, "p q r s"),
        (4, None),
        (None, "a"),
    ]
    rows = [
        (None, "a b c d"),
        (9, "A b, c d"),
        (9, "A b, c d"),
        (2, "a b c a b c a b c"),
    ]
    rows += [(7, "d e f"), (8, "x y d e f"), (5, None), (6, "")]
    docs = make_df(spark, rows, TEXTS_SCHEMA)
    benchmark = make_df(spark, items + items[:1], ITEMS_SCHEMA)

    leaked = find_leaked_items(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark), 3
    )

    assert collect_sorted(leaked) == [
        (1, 4, 3, 5, 9, 2),
        (2, 2, 2, 2, 8, 2),
        (3, 2, 0, 0, None, 0),
        (4, 0, 0, 0, None, 0),
    ]


def test_empty_inputs(spark):
    docs = make_df(spark, [(1, "a b")], TEXTS_SCHEMA)
    items = make_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), items).collect() == []
    assert collect_sorted(find_contamination(docs, items.limit(0)).drop("row_key")) == [
        (1, 2, 0, [], [])
    ]
    assert collect_sorted(find_leaked_items(docs.limit(0), items)) == [
        (1, 1, 0, 0, None, 0)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed = spark.range(200_000).select("id", xxhash64("id").alias("key"))
    keys = hashed.toArrow().sort_by("id")["key"].to_numpy()
    accepted = BloomFilter.of(hashed.filter("id < 50000"), "key").accepted(keys)
    assert (
        np.array_equal(accepted[:50_000], np.arange(50_000)) and len(accepted) < 50_200
    )
