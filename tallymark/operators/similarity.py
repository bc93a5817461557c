"""Exact Jaccard similarity joins of token sets.

*Records* have columns ``side, rid, tokens``, where ``side`` identifies the collection. A join has
four steps:

1. Deduplicate records by token set, so each distinct set is searched only once.
2. Generate candidates with the prefix filter, pruning most of them in the join with cheap bounds.
3. Join the remaining pairs to their tokens and compute the exact similarity.
4. Expand the matching sets back to record pairs, including all duplicates.

Callers that only count matches stop after step 3.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallymark.functions.numbers import ceil_div, floor_div, rounded_ratio
from tallymark.functions.sets import to_sorted_set, set_digest
from tallymark.operators import prefixes
from tallymark.operators.joins import TILE_ROWS, repartition_by_keys, add_column_suffix
from tallymark.operators.linkage import KindPairings, merge_linked_components
from tallymark.runtime.scratch import materialize
from tallymark.validation import require_threshold


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return ``rid1, rid2, sim`` for all matches between two ``rid, tokens`` DataFrames.

    ``sim`` is rounded half up to six decimals before it is compared. Empty sets match nothing.
    """
    return jaccard_join_sides(union_sides(left, right), threshold)


def jaccard_join_sides(records: DataFrame, threshold: float) -> DataFrame:
    """Compute :func:`jaccard_join` on the two sides of ``records``, reading the input only once."""
    require_threshold(threshold)
    sets, members = build_sets_and_members(records)
    pairs = expand_cross_side_pairs(
        find_similar_sets_across(sets, threshold), members, sets
    )
    return pairs.select("rid1", "rid2", "sim")


def jaccard_self_join(records: DataFrame, threshold: float) -> DataFrame:
    """Return ``side, rid1, rid2, n_common, sim`` for matches within a side, smaller id first."""
    require_threshold(threshold)
    sets = materialize_distinct_sets(records)
    near_matches = find_similar_sets_within(sets, threshold).select(
        "side", "rid1", "rid2", "copies1", "copies2", "n_common", "n_union", "sim"
    )
    size = F.size("tokens")
    duplicate_sets = sets.filter((col("copies") > 1) & (size > 0))
    exact_matches = duplicate_sets.select(
        "side", "rid", "rid", "copies", "copies", size, size, lit(1.0)
    )
    blocks = build_duplicate_blocks(records, sets)
    pairs = expand_to_record_pairs(
        near_matches.union(exact_matches), blocks, blocks, ["side"]
    )
    # Expanding a set paired with itself yields each record pair in both directions; keep one.
    unique_pairs = pairs.filter(
        (col("n_common") < col("n_union")) | (col("rid1") < col("rid2"))
    )
    min_rid = least("rid1", "rid2")
    max_rid = greatest("rid1", "rid2")
    return unique_pairs.select(
        "side", min_rid.alias("rid1"), max_rid.alias("rid2"), "n_common", "sim"
    )


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two collections, tagged by ``side``. The same id may occur on both sides."""
    left_records = left.select(lit(1).alias("side"), "rid", "tokens")
    return left_records.union(right.select(lit(2), "rid", "tokens"))


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into side 1 and side 2, dropping the ``side`` column."""
    return df.filter(col("side") == 1).drop("side"), df.filter(col("side") == 2).drop(
        "side"
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Deduplicate each record's tokens, drop null tokens and sort the rest in ascending order."""
    return records.select("side", "rid", to_sorted_set(col("tokens")).alias("tokens"))


def with_set_digest(records: DataFrame) -> DataFrame:
    """Apply :func:`normalize_records` and add the set's ``digest``, unless that column exists."""
    if "digest" in records.columns:
        return records
    return normalize_records(records).withColumn("digest", set_digest(col("tokens")))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Apply :func:`normalize_records` and drop duplicate rows."""
    return normalize_records(records).distinct()


def materialize_distinct_sets(
    records: DataFrame, *, drop_repeats: bool = False
) -> DataFrame:
    """Materialize each side's distinct sets, with their minimum ``rid`` and number of ``copies``.

    Duplicate rows inflate ``copies``, which is harmless when expanding to record pairs. If the
    count itself matters, ``drop_repeats`` makes it exact at the cost of an extra shuffle.
    """
    return materialize(aggregate_distinct_sets(records, drop_repeats=drop_repeats))


def aggregate_distinct_sets(
    records: DataFrame, *, drop_repeats: bool = False
) -> DataFrame:
    """Return the result of :func:`materialize_distinct_sets` without materializing it."""
    rows = with_set_digest(records).drop("digest")
    by_set = (rows.distinct() if drop_repeats else rows).groupBy("side", "tokens")
    return by_set.agg(F.min("rid").alias("rid"), count("*").alias("copies"))


def build_sets_and_members(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets and each record's ``side, rid, digest`` in a single pass.

    The sets are as in :func:`materialize_distinct_sets`. Both results are grouping sets of one
    aggregation, so each set's tokens are stored only once, and the ids of a heavily duplicated set
    are never collected in a single task.
    """
    rows = with_set_digest(records).withColumn("member", col("rid"))
    grouping_sets = [["side", "tokens"], ["side", "digest", "member"]]
    grouped = rows.groupingSets(grouping_sets, "side", "tokens", "digest", "member")
    counts = grouped.agg(F.min("rid").alias("rid"), count("*").alias("copies"))
    combined = materialize(counts.drop("member"))
    is_set = col("digest").isNull()
    return combined.filter(is_set).drop("digest"), combined.filter(~is_set).select(
        "side", "rid", "digest"
    )


def build_duplicate_blocks(records: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``side, rid, block, members``, listing the record ids of each duplicated set.

    The ids are hashed into numbered blocks of about ``TILE_ROWS``, regardless of their total count.
    """
    digest = set_digest(col("tokens")).alias("digest")
    duplicate_sets = sets.filter(col("copies") > 1).select(
        "side", digest, "rid", "copies"
    )
    members = with_set_digest(records).select(
        "side", "digest", col("rid").alias("member")
    )
    block = pmod(xxhash64("member"), ceil_div(col("copies"), TILE_ROWS)).alias("block")
    blocks = members.join(duplicate_sets, ["side", "digest"]).groupBy(
        "side", "rid", block
    )
    return blocks.agg(collect_set("member").alias("members"))


def map_records_to_sets(records: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``side, rid, member``, mapping each record (``member``) to its distinct set."""
    singletons = sets.filter(col("copies") == 1).select(
        "side", "rid", col("rid").alias("member")
    )
    return singletons.union(
        build_duplicate_blocks(records, sets).select("side", "rid", explode("members"))
    )


def build_prefix_postings(
    sets: DataFrame, threshold: float, *, across: bool = True
) -> DataFrame:
    """Materialize the prefix postings of distinct sets, counting token frequency in records.

    Prefixes consist of the rarest tokens, many of which cannot produce a pair. Tokens that occur in
    only one record or, when joining ``across`` sides, on only one side are not stored.
    """
    frequency = prefixes.token_frequency(sets, col("copies"))
    ordered_tokens = prefixes.order_tokens_by_frequency(sets, frequency)
    is_shared = least("freq1", "freq2") > 0 if across else col("freq") > 1
    return materialize(
        prefixes.select_prefix_tokens(ordered_tokens.filter(is_shared), threshold)
    )


def find_similar_sets_across(sets: DataFrame, threshold: float) -> DataFrame:
    """Find matches between the two sides' distinct sets, scored by :func:`verify_candidates`."""
    candidates = prefixes.generate_pruned_pairs(
        *split_sides(build_prefix_postings(sets, threshold)), threshold
    )
    return verify_candidates(candidates, *split_sides(sets), threshold)


def find_similar_sets_within(sets: DataFrame, threshold: float) -> DataFrame:
    """Find matches among each side's distinct sets, with ``rid1 < rid2``."""
    postings = build_prefix_postings(sets, threshold, across=False)
    candidates = prefixes.generate_pruned_pairs(postings, postings, threshold, ["side"])
    return verify_candidates(
        candidates.filter(col("rid1") < col("rid2")), sets, sets, threshold, ["side"]
    )


def find_components_across(sets: DataFrame, threshold: float) -> DataFrame:
    """Find the connected components of the :func:`find_similar_sets_across` match graph.

    Returns ``side, rid, component``. Only enough matches to connect the components are computed.
    An unmatched set is either omitted or forms a singleton component.
    """
    kind = 2 * (col("side") - 1) + prefixes.is_past_index_prefix(threshold).cast("int")
    # Kinds 0 and 1 are early and late (past the index prefix) on side 1; 2 and 3 are the same on
    # side 2. Two late postings are never paired.
    kind_pairings = [[2, 3], [2], [0, 1], [0]]
    postings = build_prefix_postings(sets, threshold).withColumn("kind", kind)
    postings = postings.withColumnRenamed("token", "key")
    right_sets = sets.filter(col("side") == 2).withColumn("side", lit(1))
    return _find_set_components(
        postings, kind_pairings, sets.filter(col("side") == 1), right_sets, threshold
    )


def find_components_within(sets: DataFrame, threshold: float) -> DataFrame:
    """Like :func:`find_components_across`, but for matches from :func:`find_similar_sets_within`.

    A non-empty set with multiple copies is always included.
    """
    key = concat_ws(" ", "side", "token")
    kind = prefixes.is_past_index_prefix(threshold).cast("int")
    postings = build_prefix_postings(sets, threshold, across=False).withColumns(
        {"key": key, "kind": kind}
    )
    return _find_set_components(
        postings.drop("token"), [[0, 1], [0]], sets, sets, threshold
    )


def _find_set_components(
    postings: DataFrame,
    kind_pairings: KindPairings,
    left: DataFrame,
    right: DataFrame,
    threshold: float,
) -> DataFrame:
    """Find the connected components of the sets in ``postings``, using their matches as edges.

    Each pair is ordered by side and id. Its first ``side`` value is used to look up both sets, in
    ``left`` and in ``right``.
    """

    def find_edges(pairs: DataFrame, _: DataFrame) -> DataFrame:
        candidates = prefixes.prune_by_bitmap(
            prefixes.prune_by_position(pairs, threshold), threshold
        )
        same_side = col("side1") == col("side2")
        is_ordered = (col("side1") < col("side2")) | same_side & (
            col("rid1") < col("rid2")
        )
        ids = when(is_ordered, array("rid1", "rid2")).otherwise(array("rid2", "rid1"))
        endpoints = least("component1", "component2"), greatest(
            "component1", "component2"
        )
        ordered_pairs = candidates.select(
            least("side1", "side2"), ids[0], ids[1], *endpoints
        )
        unique_pairs = ordered_pairs.toDF(
            "side", "rid1", "rid2", "src", "dst"
        ).distinct()
        return filter_similar(
            add_jaccard_scores(add_set_overlap(unique_pairs, left, right, ["side"])),
            threshold,
        )

    nodes = postings.select("side", "rid").distinct()
    initial_components = materialize(
        nodes.withColumn("component", monotonically_increasing_id())
    )
    return merge_linked_components(
        initial_components,
        partial(postings.join, on=["side", "rid"]),
        kind_pairings,
        find_edges,
    )


def verify_candidates(
    candidates: DataFrame,
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct pairs meeting the threshold, with ``n_common, n_union, sim``."""
    pairs = prefixes.deduplicate_pairs(
        prefixes.prune_by_bitmap(candidates, threshold), group_cols
    )
    return filter_similar(
        add_jaccard_scores(add_set_overlap(pairs, left, right, group_cols)), threshold
    )


def add_set_overlap(
    pairs: DataFrame, left: DataFrame, right: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_common`` and ``n_union`` of the two sets, and their other columns with a suffix."""
    for suffix, sets in ((1, left), (2, right)):
        pairs = pairs.join(
            add_column_suffix(sets, suffix, group_cols), [*group_cols, f"rid{suffix}"]
        )
    # Use a generator to compute the intersection once; filter pushdown would duplicate a plain
    # expression.
    n_common = explode(array(F.size(array_intersect("tokens1", "tokens2"))))
    return (
        pairs.withColumn("n_common", n_common)
        .withColumn("n_union", F.size("tokens1") + F.size("tokens2") - col("n_common"))
        .drop("tokens1", "tokens2")
    )


def add_jaccard_scores(overlaps: DataFrame) -> DataFrame:
    """Add ``sim = n_common / n_union``, rounded half up to six decimals."""
    return overlaps.withColumn("sim", rounded_ratio(col("n_common"), col("n_union")))


def filter_similar(scored: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose rounded ``sim`` is at least the threshold."""
    return scored.filter(col("sim") >= require_threshold(threshold))


def expand_cross_side_pairs(
    pairs: DataFrame, records: DataFrame, sets: DataFrame
) -> DataFrame:
    """Apply :func:`expand_to_record_pairs` to set pairs between side 1 and side 2."""
    return expand_to_record_pairs(
        pairs, *split_sides(materialize(build_duplicate_blocks(records, sets)))
    )


def expand_to_record_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand pairs of distinct sets into record pairs, using their duplicate blocks.

    Block pairs are repartitioned before they are exploded, to avoid skew when both sets are
    heavily duplicated.
    """
    for suffix, blocks in ((1, left), (2, right)):
        last_block = floor_div(col(f"copies{suffix}") - 1, TILE_ROWS)
        pairs = pairs.withColumn(
            f"block{suffix}", explode(sequence(lit(0), last_block))
        )
        keys = [*group_cols, f"rid{suffix}", f"block{suffix}"]
        pairs = pairs.join(add_column_suffix(blocks, suffix, group_cols), keys, "left")
    pairs = repartition_by_keys(pairs, "rid1", "block1", "rid2", "block2")
    for suffix in (1, 2):
        is_singleton = col(f"copies{suffix}") == 1
        members = when(is_singleton, array(f"rid{suffix}")).otherwise(
            col(f"members{suffix}")
        )
        pairs = pairs.withColumn(f"rid{suffix}", explode(members))
    return pairs.drop("block1", "block2", "members1", "members2", "copies1", "copies2")
