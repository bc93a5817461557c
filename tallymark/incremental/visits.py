"""Incrementally maintained check-in tables.

Late data is never dropped. Anything a late row could change is kept in tables rather than in
streaming state, and a batch reads only the month partitions or user buckets that it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
)

from tallymark.analyses.visits import filter_valid_checkins, visit_counts
from tallymark.functions.dates import hour_start, to_year_month
from tallymark.operators.grouped import add_group_share, sum_by_key
from tallymark.runtime.scratch import materialize_with_metric
from tallymark.sources.store import Commit, Table

# Session gap. Must be at least an hour, so that a user's check-ins within one clock hour always
# belong to the same session (outing).
LONGEST_PAUSE = timedelta(minutes=60)

VISIT_COUNTS = Table(
    "visit_counts",
    "user_id string, loc_id string, old_n bigint, n bigint, prob double",
    key=("user_id", "loc_id"),
    bucket_by="user_id",
)
DISTINCT_CHECKINS = Table(
    "distinct_checkins",
    "seq bigint, user_id string, loc_id string, check_in_time timestamp_ntz, month int",
    partition_by=("month",),
)
HOURLY_VISITS = Table(
    "hourly_visits",
    "loc_id string, hour_start timestamp_ntz, n_checkins bigint, n_users bigint, month int",
    key=("month", "loc_id", "hour_start"),
    partition_by=("month",),
)
# User, location and clock hour combinations, used to count distinct users and locations.
PRESENCE = Table(
    "presence",
    "user_id string, loc_id string, hour_start timestamp_ntz, month int",
    partition_by=("month",),
)
OUTINGS = Table(
    "outings",
    "user_id string, start_time timestamp_ntz, end_time timestamp_ntz,"
    " n_checkins bigint, n_locations bigint",
    key=("user_id", "start_time"),
)


def add_visits(commit: Commit, checkins: DataFrame, *, history: bool = False) -> None:
    """Add check-ins to the visit counts and recompute all probabilities for the affected users.

    ``old_n`` is the part of a count that came from the ``history`` used to bootstrap the table.
    """
    batch_counts = visit_counts(checkins).withColumn(
        "old_n", col("n") if history else lit(0)
    )
    stored = commit.read(VISIT_COUNTS, among=checkins.select("user_id"))
    counts = sum_by_key([stored.drop("prob"), batch_counts], VISIT_COUNTS.key)
    commit.write(VISIT_COUNTS, add_group_share(counts, ["user_id"], "n", "prob"))


def add_unseen_checkins(commit: Commit, checkins: DataFrame) -> None:
    """Deduplicate check-ins, keeping the lowest ``seq``, and append those not already stored."""
    dedup_keys = ["month", "user_id", "loc_id", "check_in_time"]
    batch = _with_hour_and_month(filter_valid_checkins(checkins))
    stored = commit.read(DISTINCT_CHECKINS, where=_build_month_filter(batch))
    deduplicated = batch.groupBy(dedup_keys).agg(F.min("seq").alias("seq"))
    commit.write(DISTINCT_CHECKINS, deduplicated.join(stored, dedup_keys, "left_anti"))


def add_hourly_visits(commit: Commit, checkins: DataFrame) -> None:
    """Increment the check-in and distinct user counts for each location and hour in the batch."""
    batch = _with_hour_and_month(checkins.dropna(subset=["loc_id", "check_in_time"]))
    month_filter = _build_month_filter(batch)
    batch_presence = (
        batch.filter(col("user_id").isNotNull()).select(PRESENCE.columns).distinct()
    )
    stored_presence = commit.read(PRESENCE, where=month_filter)
    new_presence = commit.write(
        PRESENCE, batch_presence.join(stored_presence, PRESENCE.columns, "left_anti")
    )

    key_cols = HOURLY_VISITS.key
    partial_counts = [
        commit.read(HOURLY_VISITS, among=batch.select(*key_cols), where=month_filter),
        batch.select(*key_cols).withColumns({"n_checkins": lit(1), "n_users": lit(0)}),
        new_presence.select(*key_cols).withColumns(
            {"n_checkins": lit(0), "n_users": lit(1)}
        ),
    ]
    commit.write(HOURLY_VISITS, sum_by_key(partial_counts, key_cols))


def add_to_outings(commit: Commit, checkins: DataFrame) -> None:
    """Insert new sessions (outings), and replace stored ones that the batch extends or merges."""
    batch = _with_hour_and_month(filter_valid_checkins(checkins))
    commit.write(PRESENCE, batch.select(PRESENCE.columns).distinct())

    new_spans = batch.groupBy("user_id", "hour_start").agg(
        F.min("check_in_time").alias("start_time"),
        F.max("check_in_time").alias("end_time"),
        count("*").alias("n_checkins"),
    )
    earliest_time = batch.agg(F.min("check_in_time").cast("string")).first()[0]
    may_be_affected = (
        col("end_time") >= lit(earliest_time).cast("timestamp_ntz") - LONGEST_PAUSE
    )
    stored = commit.read(OUTINGS, among=batch.select("user_id"), where=may_be_affected)
    spans, first_month = materialize_with_metric(
        _sessionize_changed_spans(stored, new_spans.drop("hour_start")),
        F.min(to_year_month(col("start_time"))),
    )

    sessions = spans.groupBy("user_id", "outing").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_checkins").alias("n_checkins"),
    )
    hours = sequence(hour_start(col("start_time")), "end_time", lit(timedelta(hours=1)))
    updated_sessions = (
        commit.read(PRESENCE, where=col("month") >= first_month)
        .join(
            sessions.withColumn("hour_start", explode(hours)), ["user_id", "hour_start"]
        )
        .groupBy(sessions.columns)
        .agg(count_distinct("loc_id").alias("n_locations"))
    )
    commit.write(OUTINGS, updated_sessions, delete=spans.filter(~col("is_new")))


def _sessionize_changed_spans(stored: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Assign each user's time spans a session ID (``outing``); keep sessions with a new span.

    A window partition holds at most two rows per clock hour, however active the user is.
    """
    spans = stored.withColumn("is_new", lit(False)).unionByName(
        new_spans.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id").orderBy("start_time", "is_new")
    max_previous_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("start_time") > max_previous_end + LONGEST_PAUSE
        )
        .withColumn("outing", count_if("after_pause").over(user_window))
        .withColumn(
            "changed", bool_or("is_new").over(Window.partitionBy("user_id", "outing"))
        )
        .filter("changed")
        .drop("after_pause", "changed")
    )


def _with_hour_and_month(checkins: DataFrame) -> DataFrame:
    time = col("check_in_time")
    return checkins.withColumns(
        {"hour_start": hour_start(time), "month": to_year_month(time)}
    )


def _build_month_filter(rows: DataFrame) -> Column:
    """Build a partition filter for the calendar months in ``rows``."""
    return col("month").isin(rows.agg(collect_set("month")).first()[0])
