"""Overlap join for sets too large for an array column, such as the visitors of a location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from tallymark.operators.joins import (
    TILE_ROWS,
    join_lookup,
    add_column_suffix,
    tiled_join,
)
from tallymark.operators.ranking import add_row_number, top_k_per_group
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.validation import require_positive_int

_PAIR = ["id1", "id2"]


def find_overlapping_sets(
    memberships: DataFrame, min_common: int, busy: int = TILE_ROWS
) -> DataFrame:
    """Find all pairs of sets that share at least ``min_common`` members.

    ``memberships`` holds distinct ``id, member`` rows. A member of more than ``busy`` sets is a hot
    key: it would pair all of those sets, although it cannot make a pair qualify on its own. Each set
    therefore defers its ``min_common - 1`` most frequent hot members (prefix filtering). A
    qualifying pair still joins on its least frequent common member, and the deferred members are
    looked up afterwards.

    Returns ``id1, id2, n1, n2, n_common, n_union``.
    """
    require_positive_int("min_common", min_common)
    sizes = memberships.groupBy("id").agg(count("*").alias("n"))
    # Candidates far outnumber qualifying pairs, so join on integer keys that preserve the id order.
    eligible_sets = sizes.filter((col("n") >= min_common) & col("id").isNotNull())
    sets = materialize(add_row_number(eligible_sets, [], ["id"], "number"))
    numbered = join_lookup(memberships, sets.drop("n"), ["id"], "inner")
    member_counts = memberships.groupBy("member").agg(count("*").alias("reach"))
    shared_members = join_lookup(
        numbered.select(col("number").alias("id"), "member"), member_counts, ["member"]
    )
    shared_members = shared_members.filter(col("reach") > 1)
    is_hot = col("reach") > busy
    rows, n_hot_rows = materialize_with_metric(shared_members, count_if(is_hot))

    if n_hot_rows and min_common > 1:
        frequency_order = [desc("reach"), "member"]
        deferred = top_k_per_group(
            rows.filter(is_hot), ["id"], frequency_order, min_common - 1
        )
        pairs = _count_common_with_deferred(
            rows, materialize(deferred.select("id", "member"))
        )
    else:
        pairs = _count_common_members(rows)
    pairs = pairs.filter(col("n_common") >= min_common).toDF(
        "number1", "number2", "n_common"
    )
    for suffix in (1, 2):
        pairs = join_lookup(
            pairs, add_column_suffix(sets, suffix), [f"number{suffix}"], "inner"
        )
    n_union = col("n1") + col("n2") - col("n_common")
    return pairs.select(*_PAIR, "n1", "n2", "n_common", n_union.alias("n_union"))


def _count_common_members(rows: DataFrame) -> DataFrame:
    join_sides = [
        add_column_suffix(rows.select("member", "id"), suffix, ["member"])
        for suffix in (1, 2)
    ]
    cooccurrences = tiled_join(*join_sides, ["member"]).filter(col("id1") < col("id2"))
    return cooccurrences.groupBy(*_PAIR).agg(count("*").alias("n_common"))


def _count_common_with_deferred(rows: DataFrame, deferred: DataFrame) -> DataFrame:
    prefix_rows = materialize(rows.join(deferred, ["id", "member"], "left_anti"))
    pairs = materialize(_count_common_members(prefix_rows))

    def match_deferred(
        deferred_side: int, lookup_side: int, members: DataFrame
    ) -> DataFrame:
        candidates = pairs.join(
            add_column_suffix(deferred, deferred_side, ["member"]), f"id{deferred_side}"
        )
        lookup = add_column_suffix(
            members.select("id", "member"), lookup_side, ["member"]
        )
        matches = candidates.join(lookup, [f"id{lookup_side}", "member"], "left_semi")
        return matches.select(*_PAIR, lit(1))

    # A member deferred by both sets matches only in the first lookup, so it is not double-counted.
    counts = pairs.union(match_deferred(1, 2, rows)).union(
        match_deferred(2, 1, prefix_rows)
    )
    return counts.groupBy(*_PAIR).agg(F.sum("n_common").alias("n_common"))
