"""Queries that backfill each streaming job from a data directory into a temporary store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallymark.incremental import grades, pairs, visits
from tallymark.plans.token_sets import THRESHOLD
from tallymark.runtime.scratch import scratch_path
from tallymark.sources.store import Store
from tallymark.sources.tables import read_table, table_path
from tallymark.streaming import counts, streams
from tallymark.streaming.backfill import backfill

INSTALMENTS = 3

# Arrival order expression per table. Token sets have no such order, so a hash mixes both sides.
_ARRIVAL = {
    "checkins": "seq",
    "checkin_lines": "line_no",
    "headlines": "headline_id",
    "token_sets": "hash(side, rid)",
    "grades": "seq",
    "transcript_lines": "line_no",
}


def stream_checkin_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's location probabilities from a stream of check-in lines."""
    store = _run_backfill(spark, data_dir, "checkin_lines", streams.checkin_probability)
    return counts.read_visit_probabilities(store)


def stream_checkin_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed check-ins, keeping the ``seq`` of the first occurrence."""
    store = _run_backfill(spark, data_dir, "checkins", streams.checkin_dedup)
    return store.read(visits.DISTINCT_CHECKINS).drop("month")


def stream_hourly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins and distinct visitors per location and hour, including late-arriving rows."""
    store = _run_backfill(spark, data_dir, "checkins", streams.hourly_visits)
    return store.read(visits.HOURLY_VISITS).drop("month")


def stream_user_outings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's check-ins into outings, splitting on gaps longer than an hour."""
    return _run_backfill(spark, data_dir, "checkins", streams.user_outings).read(
        visits.OUTINGS
    )


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 most characteristic terms per year from a stream of headlines."""
    job = partial(
        streams.top_terms, stopword_path=table_path(data_dir, "stopword_lines"), k=20
    )
    return _run_backfill(spark, data_dir, "headlines", job).read(counts.TOP_TERMS)


def stream_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matching cross-collection pairs, emitting each when its second record arrives."""
    job = partial(streams.jaccard_join, threshold=THRESHOLD)
    return _run_backfill(spark, data_dir, "token_sets", job).read(pairs.SIMILAR_PAIRS)


def stream_course_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean grade per course from a stream of transcript lines."""
    store = _run_backfill(spark, data_dir, "transcript_lines", streams.course_averages)
    return store.read(grades.COURSE_AVERAGES).drop("grade_sum")


def stream_course_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten students per course from a stream of grades and regrades."""
    job = partial(streams.course_leaders, k=10)
    leaders = _run_backfill(spark, data_dir, "grades", job).read(
        grades.COURSE_TOP_GRADES
    )
    return leaders.drop("seq", "latest_seq")


def _run_backfill(
    spark: SparkSession, data_dir: str, table: str, job: Callable[..., StreamingQuery]
) -> Store:
    input_dir = scratch_path(spark, "inbox")
    store_dir = scratch_path(spark, "store")
    df = read_table(spark, data_dir, table)
    backfill(
        df,
        expr(_ARRIVAL[table]),
        input_dir,
        lambda: job(spark, input_dir, store_dir),
        INSTALMENTS,
    )
    return Store(spark, store_dir)
