"""Cluster near-duplicate documents using an exact Jaccard join with grouped prefix filtering.

Two sets that meet the threshold share a shingle within their *prefixes*, their few rarest
shingles. Sets with the same size and prefix form a *group* and are filtered together; only pairs
of groups that pass are expanded to their members and verified (Bouros, Ge and Mamoulis, 2012).

To avoid all-pairs comparison within large clusters of near duplicates, the join runs in passes:

1. For each prefix shingle, every group is compared with a single *pivot*, the set with the most
   frequent shingles. It is the centre of a cluster and links most of it with one comparison per
   member.
2. For clusters without such a centre, :mod:`tallymark.operators.linkage` samples more and more
   pivots until few sets remain unconnected, then compares those with all other sets that share
   their prefix shingles.

A pair is skipped only if a bound rules it out or its sets are already connected, so the components
are exactly those of the full join. Use :func:`find_near_duplicate_links` to get every link.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallymark.functions.numbers import ceil_div, floor_div
from tallymark.llm.components import connected_components
from tallymark.llm.documents import BLOCK_BYTES, row_key, attach_document_rows
from tallymark.llm.shingle_sets import BITMAP_WORDS, build_shingle_sets
from tallymark.llm.tasks import checkpoint_and_free_shuffles
from tallymark.operators.joins import join_lookup, add_column_suffix, tiled_join
from tallymark.operators.linkage import merge_linked_components, join_postings
from tallymark.validation import require_positive_int, require_threshold

# The posting kinds that each kind can match. Two late postings cannot match, and the join key
# excludes such pairs; otherwise all pages that share a template would join with each other.
_EARLY, _LATE = 0, 1
_MEETS = ((_EARLY, _LATE), (_EARLY,))


class NearDuplicateLinks(NamedTuple):
    """Similarity join result. The row with the lowest id represents all rows with the same set.

    ``pairs`` has ``doc_id1, row_key1, doc_id2, row_key2, n_common, n_union, jaccard`` for each
    linked pair of representatives, lower id first. ``members`` has ``doc_id, row_key,
    representative_id, representative_key, n_links`` for every row. ``n_links`` counts links to all
    rows, not just representatives.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, row_key, n_shingles, component_id, is_first`` for every row.

    A document's shingle set holds its distinct lowercased n-grams of ``words`` words; a shorter
    document has all its words as one shingle. Two documents are linked if the Jaccard similarity of
    their sets is at least ``threshold``. ``component_id`` is the lowest ``doc_id`` in the connected
    component, and ``is_first`` flags that row and its exact duplicates.

    A text that is null or has no words has no links. Rows with a null id are linked normally and
    sort last. Rows that share an id are linked only through their texts. Texts are never
    truncated, and task memory is tens of bytes per byte of the longest text.
    """
    rows, sets, least = _build_shingle_sets(docs, words, threshold, block_bytes)
    members = _find_components(sets, least).join(
        sets.select("node", "digest", "first"), "node"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    by_digest = join_lookup(
        members.drop("first"), representatives, ["component"]
    ).select("digest", "first")
    representative = coalesce("first", _row_identity())
    return join_lookup(rows.drop("shared"), by_digest, ["digest"]).select(
        "doc_id",
        "row_key",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative == _row_identity()).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each component of :func:`find_near_duplicate_components`."""
    representatives = find_near_duplicate_components(docs, words, threshold).filter(
        "is_first"
    )
    keys = representatives.select("doc_id", "row_key").distinct()
    return attach_document_rows(docs, keys, row_key()).select("row.*")


def find_near_duplicate_links(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> NearDuplicateLinks:
    """Return all links behind :func:`find_near_duplicate_components`, to explain its clusters.

    Exact duplicates add no pairs, but distinct texts that all link produce quadratically many;
    large clusters are expanded with a tiled join. A text that is null or has no words represents
    itself and has no links. Duplicate rows link to each other, and rows with a null id sort last.
    """
    rows, sets, least = _build_shingle_sets(docs, words, threshold, block_bytes)
    verified = _verified(_find_candidate_pairs(sets, least), sets, least)
    links = checkpoint_and_free_shuffles(
        verified.withColumn("n_common", _intersection_size()).drop("shared1", "shared2")
    )
    sides = {1: F.least("first1", "first2"), 2: greatest("first1", "first2")}
    n_union = col("size1") + col("size2") - col("n_common")
    pairs = links.select(
        *[
            sides[side][name].alias(f"{name}{side}")
            for side in sides
            for name in ("doc_id", "row_key")
        ],
        col("n_common").cast("long"),
        n_union.alias("n_union"),
        (col("n_common") / n_union).alias("jaccard"),
    )

    partial_counts = sets.select("node", (col("copies") - 1).alias("n_links"))
    partial_counts = partial_counts.union(links.select("node1", "copies2"))
    partial_counts = partial_counts.union(links.select("node2", "copies1"))
    link_counts = partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    by_digest = link_counts.join(sets, "node").select("digest", "first", "n_links")
    representative = coalesce("first", _row_identity())
    members = join_lookup(rows, by_digest, ["digest"]).select(
        "doc_id",
        "row_key",
        representative["doc_id"].alias("representative_id"),
        representative["row_key"].alias("representative_key"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return NearDuplicateLinks(pairs, members)


def _build_shingle_sets(
    docs: DataFrame, words: int, threshold: float, block_bytes: int
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return each row's shingle set, the distinct candidate sets and the threshold as a fraction."""
    require_positive_int("words", words)
    least = Fraction(require_threshold(threshold)).limit_denominator(10**6)
    rows = checkpoint_and_free_shuffles(
        build_shingle_sets(docs, words, least, block_bytes)
    )
    return (
        rows,
        _deduplicate_sets(rows.withColumn("first", _row_identity()), least),
        least,
    )


def _row_identity() -> Column:
    """Return a struct that identifies and orders rows, with null ids last."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")


def _deduplicate_sets(rows: DataFrame, least: Fraction) -> DataFrame:
    """Assign a ``node`` id, prefix and group to each distinct set that may have a link.

    Shingles unique to one document come first in its prefix. They cannot match, so only their count
    matters.
    """
    candidates = rows.filter(size("shared") > 0)
    set_attributes = [
        first(name).alias(name) for name in ("shared", "bitmap", "commonness")
    ]
    sets = candidates.groupBy("digest", "size").agg(
        F.min("first").alias("first"), count("*").alias("copies"), *set_attributes
    )
    min_overlap = ceil_div(col("size") * least.numerator, least.denominator)
    sets = sets.select(
        "*",
        monotonically_increasing_id().alias("node"),
        size("shared").alias("n_shared"),
        F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int")).alias(
            "prefix"
        ),
    )
    return checkpoint_and_free_shuffles(
        sets.withColumn("group", xxhash64("size", "n_shared", "prefix"))
    )


def _find_components(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return ``node, component`` for every set."""
    postings = _build_prefix_postings(sets, least)
    nodes = sets.select("node", "group", "size", "n_shared", "bitmap")
    links = _verified(_find_pivot_pairs(postings, nodes, least), sets, least)
    pivot_components = connected_components(
        links.select("node1", "node2").toDF("src", "dst")
    )
    members = nodes.join(pivot_components, "node", "left")
    members = checkpoint_and_free_shuffles(
        members.withColumn("component", coalesce("component", "node"))
    )

    def find_component_links(entry_pairs: DataFrame, members: DataFrame) -> DataFrame:
        pairs = _expand_to_member_pairs(
            _filter_group_pairs(entry_pairs, least), members, least
        )
        return (
            _verified(pairs, sets, least)
            .select("component1", "component2")
            .toDF("src", "dst")
        )

    build_entries = partial(_entries, postings, least)
    members = merge_linked_components(
        members, build_entries, _MEETS, find_component_links, connected_components
    )
    return members.select("node", "component")


def _find_candidate_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return ``node1, node2`` once for each pair of sets that passes the filters."""
    group_as_component = col("group").alias("component")
    members = sets.select(
        "node", "group", group_as_component, "size", "n_shared", "bitmap"
    )
    entries = checkpoint_and_free_shuffles(
        _entries(_build_prefix_postings(sets, least), least, members)
    )
    entry_pairs = join_postings(entries, entries, _MEETS).filter(
        col("group1") < col("group2")
    )
    cross_group = _filter_group_pairs(entry_pairs, least)
    within_group = (
        sets.groupBy("group").count().filter(col("count") > 1).select(["group"] * 4)
    )
    pairs = _expand_to_member_pairs(cross_group.union(within_group), members, least)
    is_canonical = (col("component1") != col("component2")) | (
        col("node1") < col("node2")
    )
    return pairs.filter(is_canonical).select("node1", "node2")


def _build_prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return ``shingle, group, size, n_shared, rest, pivot`` for each group and prefix shingle.

    ``rest`` is the number of shingles in the set from this one onward. If this is the first shingle
    two sets share, their intersection is at most the smaller ``rest`` (positional filter, Xiao et
    al., 2008). A posting is dropped up front if its ``rest`` is too small to match even the
    smallest set in the shingle's posting list.
    """
    groups = sets.groupBy("group", "size", "n_shared", "prefix").agg(
        max_by("node", "commonness").alias("node"),
        F.max("commonness").alias("commonness"),
    )
    postings = groups.select("*", posexplode("prefix").alias("place", "shingle")).drop(
        "prefix"
    )
    postings = postings.withColumn("rest", col("n_shared") - col("place"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.max(struct("commonness", "node", "size", "rest")).alias("pivot"),
        F.min("size").alias("smallest"),
    )
    can_match = _meets_threshold(col("rest"), col("size"), col("smallest"), least)
    filtered = join_lookup(postings, shingle_stats, ["shingle"]).filter(can_match)
    return checkpoint_and_free_shuffles(
        filtered.select("shingle", "group", "size", "n_shared", "rest", "pivot")
    )


def _find_pivot_pairs(
    postings: DataFrame, nodes: DataFrame, least: Fraction
) -> DataFrame:
    """Pair each group member (``node1``) with the pivots (``node2``) that its group may match."""
    can_match = _meets_threshold(
        F.least("rest", "pivot.rest"), col("size"), col("pivot.size"), least
    )
    groups = (
        postings.filter(can_match)
        .select("group", col("pivot.node").alias("node2"))
        .distinct()
    )
    pairs = groups.join(nodes, "group").select(col("node").alias("node1"), "node2")
    return pairs.filter(col("node1") != col("node2"))


def _entries(postings: DataFrame, least: Fraction, members: DataFrame) -> DataFrame:
    """Return one index entry for each posting and ``component`` of its group.

    ``always`` and ``ever`` are the bitwise AND and OR of the members' bitmaps. ``kind`` is late if
    the posting's ``rest`` is too small to match a set of its own size.
    """
    bitmap_words = [col("bitmap")[i] for i in range(BITMAP_WORDS)]
    bitmaps = members.groupBy("group", "component").agg(
        array(*map(bit_and, bitmap_words)).alias("always"),
        array(*map(bit_or, bitmap_words)).alias("ever"),
    )
    is_early = _meets_threshold(col("rest"), col("size"), col("size"), least)
    with_kind = postings.drop("pivot").withColumn(
        "kind", when(is_early, _EARLY).otherwise(_LATE)
    )
    return with_kind.withColumnRenamed("shingle", "key").join(bitmaps, "group")


def _filter_group_pairs(entry_pairs: DataFrame, least: Fraction) -> DataFrame:
    """Return ``group1, component1, group2, component2`` for entry pairs that pass the filters."""
    max_overlap = F.least("rest1", "rest2", _bitmap_overlap_bound("always", "ever"))
    candidates = entry_pairs.filter(
        _meets_threshold(max_overlap, col("size1"), col("size2"), least)
    )
    return candidates.select("group1", "component1", "group2", "component2").distinct()


def _expand_to_member_pairs(
    groups: DataFrame, members: DataFrame, least: Fraction
) -> DataFrame:
    """Expand group pairs to the member pairs that pass the bitmap filter."""
    left_expanded = checkpoint_and_free_shuffles(
        groups.join(add_column_suffix(members, 1), ["group1", "component1"])
    )
    pairs = tiled_join(
        left_expanded, add_column_suffix(members, 2), ["group2", "component2"]
    )
    can_match = _meets_threshold(
        _bitmap_overlap_bound("bitmap", "bitmap"), col("size1"), col("size2"), least
    )
    return pairs.filter(can_match).select("node1", "component1", "node2", "component2")


def _bitmap_overlap_bound(and_bitmap: str, or_bitmap: str) -> Column:
    """Return an upper bound on the intersection size from the AND and OR bitmaps of both sides.

    Common shingles flip the same bits on both sides, so a bit that is always set on one side and
    never on the other implies a shingle that only one side has (Sandes, Teodoro and Melo, 2020).
    """
    differing_bits = sum(
        bit_count(col(and_col)[i].bitwiseAND(bitwise_not(col(or_col)[i])))
        for and_col, or_col in (
            (f"{and_bitmap}1", f"{or_bitmap}2"),
            (f"{and_bitmap}2", f"{or_bitmap}1"),
        )
        for i in range(BITMAP_WORDS)
    )
    return floor_div(col("n_shared1") + col("n_shared2") - differing_bits, 2)


def _verified(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Keep the ``node1, node2`` pairs whose exact Jaccard similarity meets the threshold."""
    full_sets = sets.select("node", "first", "copies", "size", "shared")
    for side in (1, 2):
        pairs = pairs.join(add_column_suffix(full_sets, side), f"node{side}")
    return pairs.filter(
        _meets_threshold(_intersection_size(), col("size1"), col("size2"), least)
    )


def _intersection_size() -> Column:
    return size(array_intersect("shared1", "shared2"))


def _meets_threshold(
    overlap: Column, size1: Column, size2: Column, least: Fraction
) -> Column:
    """Check whether sets with these sizes and overlap have Jaccard similarity of at least ``least``."""
    overlap = overlap.cast("long")
    return overlap * least.denominator >= (size1 + size2 - overlap) * least.numerator
