"""Analyses of check-in frequency by user and location.

Check-ins have the columns ``user_id, loc_id``, plus ``check_in_time`` for time-based analyses. Ids
are compared exactly and duplicate rows are counted. Rows with a null in a column that an analysis
requires are ignored.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from tallymark.functions.dates import month_start
from tallymark.functions.numbers import MILLION
from tallymark.functions.sets import similarity_lower_bound
from tallymark.operators import similarity
from tallymark.operators.graphs import find_k_core_nodes
from tallymark.operators.grouped import count_pairs, add_group_share
from tallymark.operators.joins import join_lookup
from tallymark.operators.overlap import find_overlapping_sets
from tallymark.operators.ranking import top_k_per_group
from tallymark.runtime.scratch import materialize, materialize_with_metric

# Maximum number of locations per user to collect into an array.
LARGEST_ARRAY = 50_000


def visit_counts(checkins: DataFrame) -> DataFrame:
    """Count check-ins per user and location, returning ``user_id, loc_id, n``."""
    has_ids = col("user_id").isNotNull() & col("loc_id").isNotNull()
    return count_pairs(checkins.filter(has_ids), "user_id", "loc_id")


def filter_valid_checkins(checkins: DataFrame) -> DataFrame:
    """Drop check-ins with a null user, location or time."""
    for col_name in ("user_id", "loc_id", "check_in_time"):
        checkins = checkins.filter(col(col_name).isNotNull())
    return checkins


def checkin_probability(checkins: DataFrame) -> DataFrame:
    """Return ``user_id, loc_id, n, prob``: each location's share of a user's check-ins."""
    return add_group_share(visit_counts(checkins), ["user_id"], "n", "prob")


def top_users_per_location(checkins: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` users per location by check-in probability."""
    probabilities = checkin_probability(checkins).select(
        "loc_id", "user_id", "n", "prob"
    )
    return top_k_per_group(probabilities, ["loc_id"], [desc("prob"), "user_id"], k)


def monthly_checkin_probability(checkins: DataFrame) -> DataFrame:
    """Compute each user's monthly location probabilities along with the previous month's.

    ``prev_prob`` is 0 if the user only checked in at other locations in the previous month, and
    null if the user had no check-ins in that month.
    """

    def lag_one_month(value_col: str, *partition_cols: str) -> Column:
        # Each window partition has at most one row per month, so active users cause no skew.
        window = Window.partitionBy(*partition_cols).orderBy("month_start")
        is_consecutive = lag("month_start").over(window) == add_months(
            "month_start", -1
        )
        return when(is_consecutive, lag(value_col).over(window))

    month = month_start(col("check_in_time")).alias("month_start")
    by_month = filter_valid_checkins(checkins).groupBy("user_id", "loc_id", month)
    counts = by_month.agg(count("*").alias("n"))
    totals = counts.groupBy("user_id", "month_start").agg(F.sum("n").alias("total"))
    monthly_counts = join_lookup(
        counts.withColumn("prev_n", lag_one_month("n", "user_id", "loc_id")),
        totals.withColumn("prev_total", lag_one_month("total", "user_id")),
        ["user_id", "month_start"],
    )
    return monthly_counts.select(
        *counts.columns,
        (col("n") / col("total")).alias("prob"),
        (coalesce("prev_n", lit(0)) / col("prev_total")).alias("prev_prob"),
    )


def returning_visitors(checkins: DataFrame) -> DataFrame:
    """Count distinct visitors per location and month: total, new and retained from last month."""
    month = col("month_start")
    with_month = filter_valid_checkins(checkins).withColumn(
        "month_start", month_start(col("check_in_time"))
    )
    # Each array has at most one entry per calendar month, regardless of the number of check-ins.
    active_months = with_month.groupBy("loc_id", "user_id").agg(
        collect_set(month).alias("months")
    )
    by_month = active_months.withColumn("month_start", explode("months")).groupBy(
        "loc_id", month
    )
    return by_month.agg(
        count("*").alias("n_visitors"),
        count_if(month == array_min("months")).alias("n_new"),
        count_if(array_contains("months", add_months(month, -1))).alias("n_retained"),
    )


def user_visit_profiles(checkins: DataFrame) -> DataFrame:
    """Compute each user's activity counts, most visited location and visit entropy in bits."""
    n, total = col("n"), col("n_checkins")
    by_user = visit_counts(checkins).groupBy("user_id")
    user_stats = by_user.agg(
        F.sum(n).alias("n_checkins"),
        count("*").alias("n_locations"),
        min_by("loc_id", struct(-n, "loc_id")).alias("top_loc_id"),
        (F.max(n) / F.sum(n)).alias("top_prob"),
        F.sum(n * log2(n)).alias("n_log_n"),
    )
    # This formula avoids a second pass for the probabilities; clamping absorbs float error.
    entropy = log2(total) - col("n_log_n") / total
    clamped = least(greatest(entropy, lit(0.0)), log2("n_locations"))
    return user_stats.withColumn("entropy", clamped).drop("n_log_n")


def compute_location_covisits(checkins: DataFrame, min_common: int) -> DataFrame:
    """Compute the Jaccard similarity of location pairs sharing at least ``min_common`` visitors."""
    visitors = materialize(
        visit_counts(checkins).select("loc_id", "user_id").toDF("id", "member")
    )
    pairs = similarity.add_jaccard_scores(find_overlapping_sets(visitors, min_common))
    renamed = pairs.withColumnsRenamed({"id1": "loc1", "id2": "loc2"})
    return renamed.select("loc1", "loc2", "n_common", "n_union", "sim")


def find_similar_users(
    checkins: DataFrame, threshold: float, min_locations: int
) -> DataFrame:
    """Return ``user1, user2, n_common, sim`` for location sets that meet the Jaccard threshold.

    Pairs involving a user with more than ``LARGEST_ARRAY`` locations are computed from individual
    rows instead of arrays.
    """
    visits = visit_counts(checkins).select("user_id", "loc_id").toDF("id", "member")
    size = col("size")
    with_size = join_lookup(
        visits, visits.groupBy("id").agg(count("*").alias("size")), ["id"]
    )
    visits, n_oversized = materialize_with_metric(
        with_size.filter(size >= min_locations), count_if(size > LARGEST_ARRAY)
    )

    records = visits.filter(size <= LARGEST_ARRAY).groupBy(col("id").alias("rid"))
    records = records.agg(collect_list("member").alias("tokens")).withColumn(
        "side", lit(1)
    )
    pairs = similarity.jaccard_self_join(records, threshold)
    pairs = pairs.select("rid1", "rid2", "n_common", "sim")

    if n_oversized:
        min_overlap = max(
            1, math.ceil(LARGEST_ARRAY * similarity_lower_bound(threshold) / MILLION)
        )
        overlaps = find_overlapping_sets(
            visits.filter(size >= min_overlap).drop("size"), min_overlap
        )
        oversized_pairs = similarity.add_jaccard_scores(
            overlaps.filter(greatest("n1", "n2") > LARGEST_ARRAY)
        )
        matches = similarity.filter_similar(oversized_pairs, threshold)
        pairs = pairs.union(matches.select("id1", "id2", "n_common", "sim"))
    pairs = pairs.toDF("user1", "user2", "n_common", "sim")
    return pairs.withColumn("n_common", col("n_common").cast("int"))


def compute_checkin_k_core(checkins: DataFrame, min_degree: int) -> DataFrame:
    """Return the visit counts in the k-core of the user-location graph, for k = ``min_degree``."""
    visits = materialize(visit_counts(checkins))
    # Prefix the node ids so that a user and a location with the same id do not collide.
    user_node = concat(lit("u"), "user_id")
    location_node = concat(lit("l"), "loc_id")
    core = find_k_core_nodes(
        visits.select(user_node.alias("src"), location_node.alias("dst")), min_degree
    )
    for endpoint in (user_node, location_node):
        visits = visits.join(core, endpoint == col("node"), "left_semi")
    return visits
