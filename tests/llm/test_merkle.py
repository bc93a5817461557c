"""Tests that Merkle root hashes identify equal texts and tree diffs locate edits."""

import random

import pytest

from tallymark.llm.merkle import (
    LEVELS,
    compare_trees,
    fingerprint_documents,
    locate_edits,
    build_merkle_tree,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    make_edge_case_df,
    make_edge_case_rows,
    prose,
)


def compare_text_pairs(spark, pairs):
    texts = make_df(spark, pairs, "old string, new string")
    comparison = compare_trees(
        build_merkle_tree("old"), build_merkle_tree("new")
    ).alias("c")
    return texts.select(comparison).select("c.*").collect()


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [text or "" for _, text in make_edge_case_rows()]
    trees = [
        row.tree for row in fingerprint_documents(make_edge_case_df(spark)).collect()
    ]
    roots = [tree.root for tree in trees]
    assert (
        len(set(zip(texts, roots, strict=True))) == len(set(texts)) == len(set(roots))
    )
    for text, tree in zip(texts, trees):
        assert {sum(node.size for node in tree[level]) for level in LEVELS} == {
            len(text.encode())
        }


def test_tree_is_independent_of_adjacent_rows(spark):
    texts = ["a.", " b", "\n", "\nc", "d\n\n", "\n\ne. f\n", ""]
    rows = enumerate(
        text for first in texts for second in texts for text in (first, second)
    )
    trees = (
        fingerprint_documents(make_df(spark, rows, TEXTS_SCHEMA))
        .select("tree")
        .distinct()
    )
    assert trees.count() == len(texts)


def test_similarity_and_spans_for_simple_edits(spark):
    pairs = [
        ("One. Two. Three.\nFour.", "One. Twö! Three.\nFour."),
        ("A.\nB.\n", "B.\nA.\n"),
        ("Same.\n" * 4, "Same.\n" * 3),
        ("This", "That"),
        (None, ""),
        (None, "New"),
    ]
    assert compare_text_pairs(spark, pairs) == [
        (pytest.approx(34 / 45), [(4, 5)], [(4, 6)]),
        (1, [], []),
        (pytest.approx(36 / 42), [(18, 6)], []),
        (0, [(0, 4)], [(0, 4)]),
        (1, [], []),
        (0, [], [(0, 3)]),
    ]


def test_diff_contains_only_the_inserted_paragraph(spark):
    rng = random.Random(0)
    lines = [
        f"{n} {prose(rng, 6).replace('.', '')} {n}".replace("\n", " ")
        for n in range(200)
    ]
    positions = range(0, 200, 7)
    pairs = [
        ("\n".join(lines), "\n".join([*lines[:i], "Inserted", *lines[i:]]))
        for i in positions
    ]
    for (_, new), diff in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        assert (diff.removed, diff.added) == ([], [(new.index("Inserted"), 9)])


def test_diffs_stored_snapshots_without_source_text(spark, tmp_path):
    def round_trip_snapshot(name, rows):
        fingerprint_documents(make_df(spark, rows, TEXTS_SCHEMA)).write.parquet(
            str(tmp_path / name)
        )
        return spark.read.parquet(str(tmp_path / name))

    old = round_trip_snapshot(
        "old", [(1, "Kept."), (1, "Kept."), (2, "A. B."), (3, "Gone."), (None, "x")]
    )
    new = round_trip_snapshot("new", [(1, "Kept."), (2, "A. C."), (4, "New.")])
    assert collect_sorted(locate_edits(old, new)) == [
        (2, 0.4, [(2, 3)], [(2, 3)]),
        (3, 0, [(0, 5)], []),
        (4, 0, [], [(0, 4)]),
    ]


def test_empty_input(spark):
    empty_df = fingerprint_documents(make_df(spark, [], TEXTS_SCHEMA))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
