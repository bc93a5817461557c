"""Prefix filtering, which generates candidate pairs for set similarity joins.

If all sets sort their tokens in the same global order, two sets that meet a Jaccard threshold must
share a token in their prefixes (Chaudhuri, Ganti and Kaushik, 2006). Sorting by ascending frequency
keeps common tokens out of the prefixes, and therefore out of the join.

*Sets* have columns ``side, rid, tokens``, with distinct tokens and one row per ``side, rid``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    size,
    when,
)

from tallymark.functions.numbers import floor_div
from tallymark.functions.sets import (
    bitmap_distance,
    could_match,
    coalesce_to_empty_array,
    prefix_length,
    build_set_bitmap,
)
from tallymark.operators.joins import join_lookup, add_column_suffix, tiled_join
from tallymark.operators.ranking import SortOrder


def token_frequency(sets: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Sum ``weight`` over the sets containing each token, as ``token, freq1, freq2, freq``."""
    token = explode(coalesce_to_empty_array("tokens")).alias("token")
    tokens = sets.select("side", lit(weight).alias("weight"), token)
    side_frequencies = [
        F.sum(when(col("side") == side, col("weight")).otherwise(0)).alias(
            f"freq{side}"
        )
        for side in (1, 2)
    ]
    return tokens.groupBy("token").agg(*side_frequencies, F.sum("weight").alias("freq"))


def order_tokens_by_frequency(
    sets: DataFrame, frequency: DataFrame, order_by: SortOrder = ("freq", "token")
) -> DataFrame:
    """Explode sets to ``token`` rows with position ``pos``, set size ``n`` and set ``bitmap``."""
    tokens = sets.select("side", "rid", explode("tokens").alias("token"))
    set_window = Window.partitionBy("side", "rid").orderBy(*order_by)
    ranked = join_lookup(tokens, frequency, ["token"])
    ranked = ranked.withColumn("pos", row_number().over(set_window))
    # Join the summary last, on the window's partition keys, to shuffle it per set, not per token.
    summary = size("tokens").alias("n"), build_set_bitmap("tokens").alias("bitmap")
    return ranked.join(sets.select("side", "rid", *summary), ["side", "rid"])


def select_prefix_tokens(ordered_tokens: DataFrame, threshold: float) -> DataFrame:
    """Keep each set's prefix tokens. Any matching pair shares at least one of them."""
    prefix_tokens = ordered_tokens.filter(
        col("pos") <= prefix_length(col("n"), threshold)
    )
    return prefix_tokens.select("token", "side", "rid", "n", "pos", "bitmap")


def prefix_index(prefixes: DataFrame, min_size: int = 2) -> DataFrame:
    """Return the postings of tokens in at least ``min_size`` prefixes, with ``n_postings``.

    Postings are kept as rows rather than arrays because their number per token is unbounded.
    """
    sizes = prefixes.groupBy("token").agg(count("*").alias("n_postings"))
    postings = join_lookup(prefixes, sizes, ["token"]).filter(
        col("n_postings") >= min_size
    )
    return postings.select("token", "side", "rid", "n", "n_postings")


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join left and right postings on ``token``, keeping sets close enough in size to match.

    ``group_cols`` are additional join keys. All non-key columns get the suffix 1 or 2.
    """
    keys = [*group_cols, "token"]
    pairs = tiled_join(
        add_column_suffix(left, 1, keys), add_column_suffix(right, 2, keys), keys
    )
    return pairs.filter(could_match(col("n1"), col("n2"), least("n1", "n2"), threshold))


def generate_pruned_pairs(
    left: DataFrame, right: DataFrame, threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs from :func:`generate_candidate_pairs` that pass the positional filter.

    A true match always passes on the first token its sets share (Xiao et al., 2008).
    A posting is *late* if it is past the index prefix, so it can only match a smaller set.
    The join key excludes pairs of two late postings. Otherwise, templated records that fall just
    below the threshold would all be joined to each other and then filtered out.
    """
    is_late = is_past_index_prefix(threshold)
    allowed_left_flags = when(is_late, lit([False])).otherwise(lit([False, True]))
    left = left.withColumn("left_late", is_late)
    right = right.withColumn("left_late", explode(allowed_left_flags))
    pairs = generate_candidate_pairs(
        left, right, threshold, [*group_cols, "left_late"]
    ).drop("left_late")
    return prune_by_position(pairs, threshold)


def is_past_index_prefix(threshold: float) -> Column:
    """Return whether a posting has too few remaining tokens to match a set of the same size."""
    return ~could_match(col("n"), col("n"), col("n") - col("pos") + 1, threshold)


def prune_by_position(candidates: DataFrame, threshold: float) -> DataFrame:
    """Drop candidates that cannot match, assuming the join token is their first shared token."""
    max_overlap = least(
        *[col(f"n{suffix}") - col(f"pos{suffix}") + 1 for suffix in (1, 2)]
    )
    return candidates.filter(could_match(col("n1"), col("n2"), max_overlap, threshold))


def prune_by_bitmap(candidates: DataFrame, threshold: float) -> DataFrame:
    """Drop candidates whose bitmaps prove that they differ in too many tokens."""
    n1, n2 = col("n1"), col("n2")
    distance = bitmap_distance(col("bitmap1"), col("bitmap2"))
    return candidates.filter(
        could_match(n1, n2, floor_div(n1 + n2 - distance, 2), threshold)
    )


def deduplicate_pairs(
    candidates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct candidate id pairs, since several tokens can generate the same pair."""
    return candidates.select(*group_cols, "rid1", "rid2").distinct()
