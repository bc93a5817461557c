"""Test suffix sorting against ``sorted`` and substring deduplication against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from tallymark.llm import repeats, suffix_array
from tallymark.llm.documents import partition_into_blocks, row_key
from tallymark.llm.repeats import find_repeats, remove_repeats
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    sort_rows,
    make_edge_case_df,
    prose,
    apply_random_edits,
    with_conflicting_columns,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"ab" * 9, b"a" * 17]), max_size=40
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    REPETITIVE_CHUNKS.map(b"".join), st.integers(8, 70), st.sampled_from([1, 7, 2**15])
)
def test_suffix_order_and_repeated_windows_match_brute_force(text, width, batch_size):
    data = np.frombuffer(text, np.uint8)
    positions = range(len(text))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SORTED_AT_ONCE", batch_size)
        order, _ = suffix_array.sort_suffixes(data, len(text) + 1)
        is_window_start = np.arange(len(text)) + width <= len(text)
        repeated = suffix_array.find_repeated_windows(data, is_window_start, width)
    assert order.tolist() == sorted(positions, key=lambda pos: text[pos:])
    expected = [
        is_window_start[pos] and text.find(text[pos : pos + width]) < pos
        for pos in positions
    ]
    assert repeated.tolist() == expected


def assert_equals_brute_force(docs, width, **options):
    ordered = (
        docs.select("doc_id", "text")
        .orderBy(asc_nulls_last("doc_id"), row_key())
        .collect()
    )
    results = plain.find_repeated_spans([text for _, text in ordered], width)
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(ordered, results)
    ]
    assert collect_sorted(find_repeats(docs, width, **options)) == sort_rows(expected)


def test_edge_case_rows_match_brute_force(spark):
    assert_equals_brute_force(make_edge_case_df(spark), 100)


@pytest.mark.parametrize("width", [8, 21, 100])
def test_near_duplicates_and_shared_passages_across_blocks(
    spark, many_partitions, width
):
    rng = random.Random(width)
    passages = [prose(rng, rng.randrange(5, 60), "de") for _ in range(30)]
    texts = [
        apply_random_edits(rng, " ".join(rng.choices(passages, k=3)), n % 4)
        for n in range(150)
    ]
    texts += [prose(rng, 100) for _ in range(50)]
    docs = make_df(spark, zip(rng.sample(range(10**6), 200), texts), TEXTS_SCHEMA)
    assert_equals_brute_force(docs, width, block_bytes=5000)


def test_matches_require_full_window_and_never_span_documents(spark):
    text = prose(random.Random(1), 60)
    rows = [
        (1, text[:60]),
        (2, text[60:160]),
        (3, text[:159]),
        (4, f"#{text[60:160]}#"),
    ]
    result = find_repeats(make_df(spark, rows, TEXTS_SCHEMA)).select("doc_id", "spans")
    assert collect_sorted(result) == [(1, []), (2, []), (3, []), (4, [(1, 100)])]


@pytest.mark.parametrize(
    "page", ["{} the same line on all pages {}", "a page copied all over"]
)
def test_text_shared_by_all_documents_does_not_skew_routes(spark, monkeypatch, page):
    route_counts = []
    original_map_groups = repeats.map_small_groups

    def record_route_counts(segments, *args):
        route_counts.append(
            segments.filter("length(text) > 0").groupBy("route").count()
        )
        return original_map_groups(segments, *args)

    monkeypatch.setattr(repeats, "map_small_groups", record_route_counts)
    monkeypatch.setattr(repeats, "MANY_OCCURRENCES", 100)
    rows = [(n, page.format(n * 7919 % 997, n)) for n in range(3000)]
    assert_equals_brute_force(
        make_df(spark, [*rows, (-1, "ha " * 900)], TEXTS_SCHEMA), 20
    )
    assert all(
        counts_df.agg(F.max("count")).first()[0] < 200 for counts_df in route_counts
    )


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    rng = random.Random(2)
    rows = [(7, prose(rng, 30))] * 300 + [(n, prose(rng, 30)) for n in range(300)]
    docs = make_df(spark, rows, TEXTS_SCHEMA)
    blocks, _ = partition_into_blocks(docs, block_bytes=10_000)
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 100
    assert_equals_brute_force(docs, 100, block_bytes=10_000)


def test_anchor_counting_avoids_window_function_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FEW_BLOCKS", 4)
    rng = random.Random(3)
    footer = prose(rng, 40)
    docs = make_df(
        spark, [(n, f"{prose(rng, 30)} {footer}") for n in range(100)], TEXTS_SCHEMA
    )
    assert "Window" not in get_physical_plan(find_repeats(docs, block_bytes=5000))
    assert_equals_brute_force(docs, 100, block_bytes=5000)


def test_texts_are_shuffled_once(spark):
    result = find_repeats(
        make_df(spark, [(n, "copied " * 30) for n in range(9)], TEXTS_SCHEMA)
    )
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("ReusedExchange")
        == 2
    )


def test_removal_preserves_columns_and_character_boundaries(spark):
    shared = "0123456789" * 2
    rows = [
        (1, f"é{shared[:9]}é", 11),
        (2, f"a©{shared[:9]}üb", 13),
        (3, shared[:9], 9),
    ]
    rows += [(4, None, None), (5, "", 7)]
    docs = with_conflicting_columns(
        make_df(spark, rows, f"{TEXTS_SCHEMA}, n_chars int")
    )
    cleaned = remove_repeats(docs, 8)
    assert cleaned.dtypes == docs.dtypes
    assert [row[:3] for row in collect_sorted(cleaned)] == [
        rows[0],
        (2, "ab", 2),
        *rows[3:],
    ]
    assert {value for row in cleaned.collect() for value in row[3:]} == {"other"}


def test_handles_empty_table_and_rejects_invalid_width(spark):
    empty_df = make_df(spark, [], TEXTS_SCHEMA)
    assert find_repeats(empty_df).collect() == remove_repeats(empty_df).collect() == []
    with pytest.raises(ValueError, match="window"):
        find_repeats(empty_df, 7)
