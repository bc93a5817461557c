"""Record linkage between two collections with the schema ``side, rid, tokens``.

The aggregations here run on distinct token sets weighted by their duplicate counts, so that
identical records are never expanded into pairs only to be aggregated again.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from tallymark.operators import prefixes, similarity
from tallymark.operators.itemsets import find_frequent_itemsets
from tallymark.operators.joins import join_lookup
from tallymark.operators.ranking import add_row_number
from tallymark.runtime.scratch import materialize


def rank_vocabulary(records: DataFrame) -> DataFrame:
    """Return each token's record count per side and its ``token_rank``, rarest first."""
    frequency = prefixes.token_frequency(similarity.deduplicate_records(records))
    return add_row_number(frequency, [], ["freq", "token"], "token_rank")


def tokens_rarest_first(records: DataFrame) -> DataFrame:
    """Return one row per record and token, with ``pos`` following the global frequency order."""
    sets = materialize(similarity.deduplicate_records(records))
    return prefixes.order_tokens_by_frequency(sets, prefixes.token_frequency(sets))


def build_shared_prefix_index(records: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of the prefix tokens shared by two or more records."""
    postings = prefixes.select_prefix_tokens(tokens_rarest_first(records), threshold)
    return prefixes.prefix_index(materialize(postings.drop("pos", "bitmap")))


def candidate_overlaps(records: DataFrame, threshold: float) -> DataFrame:
    """Score every cross-side pair that passes the prefix and size filters, even non-matches."""
    sets = similarity.materialize_distinct_sets(records, drop_repeats=True)
    postings = similarity.split_sides(similarity.build_prefix_postings(sets, threshold))
    pairs = prefixes.deduplicate_pairs(
        prefixes.generate_candidate_pairs(*postings, threshold)
    )
    scored = similarity.add_jaccard_scores(
        similarity.add_set_overlap(pairs, *similarity.split_sides(sets))
    )
    record_pairs = similarity.expand_cross_side_pairs(scored, records, sets)
    return record_pairs.select("rid1", "rid2", "n_common", "n_union", "sim")


def find_best_matches(records: DataFrame, threshold: float) -> DataFrame:
    """Return ``rid1, rid2, sim, n_matches`` for the best match of each side-1 record.

    Ties are broken by the lowest id.
    """
    sets = similarity.materialize_distinct_sets(records, drop_repeats=True)
    by_set = similarity.find_similar_sets_across(sets, threshold).groupBy(
        col("rid1").alias("rid")
    )
    best_matches = by_set.agg(
        min_by("rid2", struct(-col("sim"), "rid2")).alias("rid2"),
        F.max("sim").alias("sim"),
        F.sum("copies2").alias("n_matches"),
    )
    side1_records = similarity.map_records_to_sets(records, sets).filter(
        col("side") == 1
    )
    joined = join_lookup(side1_records, best_matches, ["rid"]).fillna(0, "n_matches")
    return joined.select(col("member").alias("rid1"), "rid2", "sim", "n_matches")


def profile_thresholds(records: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Count pairs and matched records per side at each threshold, using one similarity join."""
    sets = similarity.materialize_distinct_sets(records, drop_repeats=True)
    matches = similarity.find_similar_sets_across(sets, min(percentages) / 100)
    thresholds = explode(lit(sorted(set(percentages)))).alias("threshold_pct")
    stacked_sides = stack(lit(2), lit(1), "rid1", "copies1", lit(2), "rid2", "copies2")
    matched_sets = (
        matches.select("*", thresholds)
        .filter(col("sim") >= col("threshold_pct") / 100)
        .select(
            "threshold_pct",
            "copies1",
            "copies2",
            stacked_sides.alias("side", "rid", "copies"),
        )
        .groupBy("threshold_pct", "side", "rid", "copies")
        .agg(F.sum(col("copies1") * col("copies2")).alias("pairs"))
    )
    is_side1 = col("side") == 1
    counts = matched_sets.groupBy("threshold_pct").agg(
        F.sum(when(is_side1, col("pairs"))).alias("n_pairs"),
        F.sum(when(is_side1, col("copies"))).alias("n_matched1"),
        F.sum(when(~is_side1, col("copies"))).alias("n_matched2"),
    )
    all_thresholds = records.sparkSession.range(1).select(thresholds)
    return all_thresholds.join(counts, "threshold_pct", "left").fillna(0)


def cluster_matched_records(records: DataFrame, threshold: float) -> DataFrame:
    """Cluster records into connected components of cross-side matches.

    Each group is identified by its lowest ``side, rid``.
    """
    sets = similarity.materialize_distinct_sets(records, drop_repeats=True)
    # Duplicates of an unmatched set are not linked to each other, so each is a singleton group.
    return _assign_group_ids(
        records, sets, similarity.find_components_across(sets, threshold), min_sets=2
    )


def cluster_duplicate_records(records: DataFrame, threshold: float) -> DataFrame:
    """Cluster near duplicates within each side, returning ``side, rid, group_rid, group_size``.

    Each group is identified by its lowest record id, so filtering on ``rid = group_rid``
    deduplicates the collection. Records without tokens are singletons; duplicate rows count once.
    """
    sets = similarity.materialize_distinct_sets(records, drop_repeats=True)
    components = similarity.find_components_within(sets, threshold)
    return _assign_group_ids(records, sets, components, min_sets=1).drop("group_side")


def _assign_group_ids(
    records: DataFrame, sets: DataFrame, components: DataFrame, min_sets: int
) -> DataFrame:
    """Assign each record to the connected component of its token set.

    Records that are not in a component of at least ``min_sets`` sets become singleton groups.
    """
    components = materialize(components.join(sets.drop("tokens"), ["side", "rid"]))
    groups = components.groupBy("component").agg(
        F.min(struct("side", "rid")).alias("least"),
        F.sum("copies").alias("size"),
        count("*").alias("n_sets"),
    )
    grouped = join_lookup(
        components, groups.filter(col("n_sets") >= min_sets), ["component"], "inner"
    )
    return join_lookup(
        similarity.map_records_to_sets(records, sets), grouped, ["side", "rid"]
    ).select(
        "side",
        col("member").alias("rid"),
        coalesce("least.side", "side").alias("group_side"),
        coalesce("least.rid", "member").alias("group_rid"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def frequent_token_sets(
    records: DataFrame, min_records: int, min_share: Fraction
) -> DataFrame:
    """Find itemsets of up to three tokens whose support meets ``min_records`` and ``min_share``."""
    sets = similarity.materialize_distinct_sets(records, drop_repeats=True)
    n_records = sets.agg(F.sum("copies")).first()[0] or 0
    return find_frequent_itemsets(
        sets, max(min_records, math.ceil(n_records * min_share))
    )
