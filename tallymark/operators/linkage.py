"""Connected components of a similarity join, computed without enumerating every match.

A cluster of near-duplicates has a quadratic number of matches, but one edge per member is enough to
connect it. The join therefore runs in passes that skip pairs that are already connected. For each
join key, the largest component is the *dominant* one (``home``), and postings outside it are
*probes* (``is_stray``). Only probes search for matches, initially against a few *pivots* sampled
from the key's postings. Each pass samples several times more pivots and leaves far fewer probes.
Once the remaining join is cheap enough, the probes are compared with all postings, so the resulting
components are exactly those of the full join.

A cluster of any size in which one pair in ``m`` matches costs about ``m`` comparisons per member.
Members with no match still need an exhaustive comparison; the sampled passes add less than that.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallymark.operators.graphs import connected_components
from tallymark.operators.joins import join_lookup, add_column_suffix, tiled_join
from tallymark.runtime.scratch import IterationCheckpoints, materialize, scratch_scope

# Factor by which the number of pivots grows on each pass.
GROWTH = 8
# The remaining join is cheap enough to run in full once it is down to this many rows per posting.
ROWS_PER_POSTING = 8

KindPairings = Sequence[Sequence[int]]


def merge_linked_components(
    members: DataFrame,
    build_postings: Callable[[DataFrame], DataFrame],
    kind_pairings: KindPairings,
    find_edges: Callable[[DataFrame, DataFrame], DataFrame],
    find_components: Callable[[DataFrame], DataFrame] = connected_components,
) -> DataFrame:
    """Return ``members`` with one ``component`` label for all components linked by the join.

    ``build_postings(members)`` returns ``key, kind, component`` plus any columns the filters need. A
    posting of kind ``i`` can only match postings with the same key and a kind in
    ``kind_pairings[i]``; this relation must be symmetric. ``find_edges(pairs, members)`` receives
    pairs of postings, with column suffixes 1 and 2, and returns the components of the matching
    pairs as ``src, dst``.
    """
    member_checkpoints = IterationCheckpoints()
    key_checkpoints = IterationCheckpoints(keep=2)
    keys = None
    n_postings = None
    for iteration in count():
        n_pivots = GROWTH**iteration
        postings = build_postings(members)
        active_postings = (
            postings if keys is None else postings.join(keys, "key", "left_semi")
        )
        keys, cost = key_checkpoints.store_measured(
            _find_home_components(active_postings, kind_pairings),
            _estimate_join_cost(kind_pairings, n_pivots),
        )
        if not cost.whole:
            return members
        n_postings = n_postings or cost.postings
        is_last_pass = (
            cost.whole <= ROWS_PER_POSTING * n_postings + GROWTH * cost.sampled
        )
        keys = keys.filter(_count_join_pairs(kind_pairings) > 0)
        with scratch_scope():
            pairs = _join_to_pivots(
                postings, keys, kind_pairings, None if is_last_pass else n_pivots
            )
            component_mapping = find_components(find_edges(pairs, members)).toDF(
                "component", "_merged"
            )
            joined = join_lookup(members, component_mapping, ["component"])
            component = coalesce("_merged", "component")
            members = member_checkpoints.store(
                joined.withColumn("component", component).drop("_merged")
            )
        if is_last_pass:
            return members
        # Drop keys that are fully processed because every posting has already been a pivot.
        keys = keys.filter(array_max("sizes") > n_pivots)


def join_postings(
    left: DataFrame, right: DataFrame, kind_pairings: KindPairings
) -> DataFrame:
    """Join postings with the same ``key`` and compatible kinds. Other columns get suffix 1 or 2."""
    join_keys = ["key", "kind"]
    target_kind = explode(
        array(*[lit(list(paired_kinds)) for paired_kinds in kind_pairings])[col("kind")]
    )
    return tiled_join(
        add_column_suffix(left.withColumn("kind", target_kind), 1, join_keys),
        add_column_suffix(right, 2, join_keys),
        join_keys,
    )


def _find_home_components(
    postings: DataFrame, kind_pairings: KindPairings
) -> DataFrame:
    """Find the dominant component (``home``) of each ``key``.

    Also returns posting counts by kind, for the whole key (``sizes``) and for the dominant
    component (``at_home``).
    """
    kinds = range(len(kind_pairings))
    counts_by_kind = array(
        *[count_if(col("kind") == kind).cast("double") for kind in kinds]
    )
    component_counts = postings.groupBy("key", "component").agg(
        F.count("*").alias("n"), counts_by_kind.alias("own")
    )
    largest = F.max(struct("n", "component", "own"))
    return component_counts.groupBy("key").agg(
        array(*[F.sum(col("own")[kind]) for kind in kinds]).alias("sizes"),
        largest["component"].alias("home"),
        largest["own"].alias("at_home"),
    )


def _count_join_pairs(
    kind_pairings: KindPairings, n_pivots: float = float("inf")
) -> Column:
    """Count the probe-pivot pairs for a key, given up to ``n_pivots`` pivots of each kind."""
    sizes = col("sizes")
    dominant_sizes = col("at_home")
    return sum(
        (sizes[kind] - dominant_sizes[kind])
        * least(sizes[paired_kind], lit(float(n_pivots)))
        for kind, paired_kinds in enumerate(kind_pairings)
        for paired_kind in paired_kinds
    )


def _estimate_join_cost(kind_pairings: KindPairings, n_pivots: int) -> Column:
    return struct(
        F.sum(sum(col("sizes")[kind] for kind in range(len(kind_pairings)))).alias(
            "postings"
        ),
        F.sum(_count_join_pairs(kind_pairings)).alias("whole"),
        F.sum(_count_join_pairs(kind_pairings, n_pivots)).alias("sampled"),
    )


def _join_to_pivots(
    postings: DataFrame,
    keys: DataFrame,
    kind_pairings: KindPairings,
    n_pivots: int | None,
) -> DataFrame:
    """Join probes to pivots in other components. If ``n_pivots`` is None, all postings are pivots."""
    is_pivot = lit(True)
    if n_pivots is not None:
        sample_hash = xxhash64(*postings.columns, lit(n_pivots))
        is_pivot = pmod(sample_hash, col("sizes")[col("kind")].cast("long")) < n_pivots
    flag_cols = (col("component") != col("home")).alias("is_stray"), is_pivot.alias(
        "is_pivot"
    )
    flagged = join_lookup(postings, keys, ["key"], "inner").select(
        *postings.columns, *flag_cols
    )
    flagged = materialize(flagged.filter("is_stray OR is_pivot"))
    pairs = join_postings(
        flagged.filter("is_stray"), flagged.filter("is_pivot"), kind_pairings
    )
    component1 = col("component1")
    component2 = col("component2")
    has_reverse_pair = col("is_pivot1") & col("is_stray2")
    return pairs.filter(
        (component1 < component2) | ((component1 > component2) & ~has_reverse_pair)
    )
