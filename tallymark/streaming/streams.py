"""Entry points for the streaming jobs.

Each job watches the ``inbox`` directory and incrementally updates tables in the store at
``store_path``. ``every`` is the trigger interval; if omitted, the job processes all available data
and stops. A restarted job resumes from its checkpoint. Results do not depend on batch boundaries
or on how late a row arrives.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymark.incremental import grades, pairs, terms, visits
from tallymark.incremental.quarantine import parse_or_quarantine
from tallymark.runtime.scratch import materialize
from tallymark.sources import layouts
from tallymark.sources.readers import read_stopwords
from tallymark.sources.store import Commit, Store
from tallymark.streaming import counts
from tallymark.streaming.runner import (
    read_line_stream,
    read_parquet_stream,
    start_update_stream,
    start_aggregation_stream,
    create_stateful_session,
)
from tallymark.validation import require_positive_int, require_threshold


def checkin_probability(
    spark: SparkSession, inbox: str, store_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's location probabilities as check-in text files arrive.

    Read the results with :func:`tallymark.streaming.counts.read_visit_probabilities`.
    """
    totals = counts.aggregate_visit_totals(
        read_line_stream(create_stateful_session(spark), inbox)
    )
    store = Store(spark, store_path, keyed_state=True)
    return start_aggregation_stream(totals, store, counts.save_visit_totals, every)


def checkin_dedup(
    spark: SparkSession, inbox: str, store_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate check-ins, regardless of how late a duplicate arrives."""
    checkins = read_parquet_stream(spark, inbox, "checkins")
    return start_update_stream(
        checkins, Store(spark, store_path), visits.add_unseen_checkins, every
    )


def hourly_visits(
    spark: SparkSession, inbox: str, store_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain check-in and distinct visitor counts per location and hour, including late data."""
    checkins = read_parquet_stream(spark, inbox, "checkins")
    return start_update_stream(
        checkins, Store(spark, store_path), visits.add_hourly_visits, every
    )


def user_outings(
    spark: SparkSession, inbox: str, store_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Sessionize each user's check-ins into outings, merging outings that a late row connects."""
    checkins = read_parquet_stream(spark, inbox, "checkins")
    return start_update_stream(
        checkins, Store(spark, store_path), visits.add_to_outings, every
    )


def top_terms(
    spark: SparkSession,
    inbox: str,
    store_path: str,
    stopword_path: str,
    k: int,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top k terms per year by weight, reranking past years as weights change."""
    require_positive_int("k", k)
    # Snapshot the stopwords so that editing the file cannot affect a running stream.
    stopwords = materialize(read_stopwords(spark, stopword_path))
    headlines = read_parquet_stream(create_stateful_session(spark), inbox, "headlines")
    digest = terms.compute_stopword_digest(stopwords)
    store = Store(spark, store_path, k=k, stopwords=digest, keyed_state=True)
    update_fn = partial(counts.save_top_terms, k=k)
    return start_aggregation_stream(
        counts.aggregate_term_totals(headlines, stopwords), store, update_fn, every
    )


def jaccard_join(
    spark: SparkSession,
    inbox: str,
    store_path: str,
    threshold: float,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Similarity-join new records to all earlier ones in the other collection, once per pair."""
    store = Store(spark, store_path, threshold=require_threshold(threshold))
    update_fn = partial(pairs.upsert_records, threshold=threshold)
    return start_update_stream(
        read_parquet_stream(spark, inbox, "token_sets"), store, update_fn, every
    )


def course_averages(
    spark: SparkSession, inbox: str, store_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the mean grade per course as transcript text files arrive."""

    def update_averages(commit: Commit, lines: DataFrame) -> None:
        grades.add_transcripts(
            commit, parse_or_quarantine(commit, lines, layouts.TRANSCRIPT)
        )

    return start_update_stream(
        read_line_stream(spark, inbox), Store(spark, store_path), update_averages, every
    )


def course_leaders(
    spark: SparkSession,
    inbox: str,
    store_path: str,
    k: int,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top k students per course as results and regrades arrive."""
    store = Store(spark, store_path, k=require_positive_int("k", k))
    update_fn = partial(grades.update_leaders, k=k)
    return start_update_stream(
        read_parquet_stream(spark, inbox, "grades"), store, update_fn, every
    )
