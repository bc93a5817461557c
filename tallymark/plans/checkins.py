"""Queries over the ``checkins`` table."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallymark.analyses import companions, encounters, feed, moves, visits
from tallymark.operators import grouped
from tallymark.sources.tables import read_table

# Maximum time between two check-ins at the same location for them to count as an encounter.
ENCOUNTER_GAP = timedelta(minutes=60)


def marginal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per user and location, with each user's total. Null ids form groups too."""
    return grouped.marginal_counts(
        read_table(spark, data_dir, "checkins"), "user_id", "loc_id"
    )


def top_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top ten users, ranked by the share of their check-ins made there."""
    return visits.top_users_per_location(read_table(spark, data_dir, "checkins"), k=10)


def monthly_checkin_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's monthly location probabilities alongside the previous month's."""
    return visits.monthly_checkin_probability(read_table(spark, data_dir, "checkins"))


def user_visit_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, most visited location and visit diversity."""
    return visits.user_visit_profiles(read_table(spark, data_dir, "checkins"))


def location_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location pairs with at least three shared visitors, and their visitor similarity."""
    return visits.compute_location_covisits(
        read_table(spark, data_dir, "checkins"), min_common=3
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with five or more locations each and a Jaccard similarity of at least 0.6."""
    checkins = read_table(spark, data_dir, "checkins")
    return visits.find_similar_users(checkins, threshold=0.6, min_locations=5)


def user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who checked in at most an hour apart at two or more locations."""
    checkins = read_table(spark, data_dir, "checkins")
    return encounters.find_user_encounters(checkins, ENCOUNTER_GAP, min_locations=2)


def location_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's encounters and its check-ins that have no encounter."""
    return companions.count_encounters_per_location(
        read_table(spark, data_dir, "checkins"), ENCOUNTER_GAP
    )


def companion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by encounters at two or more locations and at least 10% of each user's."""
    checkins = read_table(spark, data_dir, "checkins")
    min_share = Fraction(1, 10)
    return companions.find_companion_groups(
        checkins, ENCOUNTER_GAP, min_locations=2, min_share=min_share
    )


def checkin_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core with at least five locations per user and five users per location."""
    return visits.compute_checkin_k_core(
        read_table(spark, data_dir, "checkins"), min_degree=5
    )


def location_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probabilities from a user's current location to the next."""
    return moves.location_transitions(read_table(spark, data_dir, "checkins"))


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank in the transition graph, using 20 iterations."""
    return moves.compute_location_pagerank(
        read_table(spark, data_dir, "checkins"), iterations=20
    )


def location_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign locations to communities so that most transitions stay within a community."""
    return moves.detect_location_communities(read_table(spark, data_dir, "checkins"))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's monthly visitors: total, new and retained from the previous month."""
    return visits.returning_visitors(read_table(spark, data_dir, "checkins"))


def checkin_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins by arrival delay in days."""
    return feed.compute_checkin_lateness(read_table(spark, data_dir, "checkins"))


def sleepless_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots: 100 or more check-ins, at least 15% in their least active six hours."""
    checkins = read_table(spark, data_dir, "checkins")
    return feed.detect_automated_users(checkins, min_checkins=100, min_share=0.15)
