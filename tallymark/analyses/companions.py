"""Encounter statistics per check-in and location, and companion group detection.

As in :mod:`tallymark.analyses.encounters`, an *encounter* is two check-ins by different users at
the same location, at most ``within`` apart. Rows with nulls are ignored and duplicates count once.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest

from tallymark.analyses.encounters import find_user_encounters
from tallymark.analyses.visits import filter_valid_checkins
from tallymark.functions.numbers import floor_div
from tallymark.operators.bands import count_close_rows
from tallymark.operators.graphs import symmetrize_edges, connected_components
from tallymark.operators.joins import join_lookup, add_column_suffix
from tallymark.runtime.scratch import materialize


def count_encounters_per_checkin(checkins: DataFrame, within: timedelta) -> DataFrame:
    """Return ``user_id, loc_id, check_in_time, n_encounters`` for each distinct check-in.

    Subtracts the user's own check-ins in the time window from the count over all users, which
    avoids generating pairs at busy locations.
    """
    time_col = "check_in_time"
    deduped = materialize(
        filter_valid_checkins(checkins).select("user_id", "loc_id", time_col).distinct()
    )
    own_counts = count_close_rows(
        deduped, ["user_id", "loc_id"], time_col, within
    ).withColumnRenamed("n_close", "own")
    counts = join_lookup(
        own_counts,
        count_close_rows(deduped, ["loc_id"], time_col, within),
        ["loc_id", time_col],
    )
    return counts.select(
        *deduped.columns, (col("n_close") - col("own")).alias("n_encounters")
    )


def count_encounters_per_location(checkins: DataFrame, within: timedelta) -> DataFrame:
    """Return ``loc_id, n_checkins, n_encounters, n_alone, most_encounters`` for each location.

    ``n_alone`` is the number of check-ins with no encounters, and ``most_encounters`` is the
    maximum encounter count of any single check-in.
    """
    n = col("n")
    checkin_counts = count_encounters_per_checkin(checkins, within).withColumnRenamed(
        "n_encounters", "n"
    )
    return checkin_counts.groupBy("loc_id").agg(
        count("*").alias("n_checkins"),
        floor_div(F.sum(n), 2).alias("n_encounters"),
        count_if(n == 0).alias("n_alone"),
        F.max(n).alias("most_encounters"),
    )


def find_companion_groups(
    checkins: DataFrame, within: timedelta, min_locations: int, min_share: Fraction
) -> DataFrame:
    """Return ``user_id, group_id, group_size, n_companions`` for each user with a companion.

    Two users are *companions* if they have encounters at ``min_locations`` or more locations, and
    these make up at least ``min_share`` of each user's locations. The share threshold prevents an
    account that checks in everywhere from merging unrelated groups through chance encounters. A
    group is a connected component of the companion graph, identified by its smallest user id.
    """
    by_user = filter_valid_checkins(checkins).groupBy(col("user_id").alias("user"))
    location_counts = materialize(by_user.agg(count_distinct("loc_id").alias("places")))
    pairs = find_user_encounters(checkins, within, min_locations)
    for suffix in (1, 2):
        pairs = join_lookup(
            pairs, add_column_suffix(location_counts, suffix), [f"user{suffix}"]
        )
    scaled_threshold = greatest("places1", "places2") * min_share.numerator
    companion_pairs = pairs.filter(
        col("n_locations") * min_share.denominator >= scaled_threshold
    )
    edges = materialize(companion_pairs.select("user1", "user2").toDF("src", "dst"))

    by_node = symmetrize_edges(edges).groupBy(col("src").alias("node"))
    degrees = by_node.agg(count("*").alias("n_companions"))
    members = materialize(connected_components(edges).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    user_groups = join_lookup(members, groups, ["component"]).withColumnRenamed(
        "node", "user_id"
    )
    return user_groups.select("user_id", "group_id", "group_size", "n_companions")
