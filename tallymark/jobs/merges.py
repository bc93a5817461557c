"""Merge new files into stored results without reprocessing earlier input.

A store can be bootstrapped from a ``history`` table. The history and each input file are applied
exactly once, no matter how often a job is rerun or where it was interrupted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymark.incremental import grades, pairs, terms, visits
from tallymark.jobs.deliveries import UpdateFn, ingest_files, ingest_token_sets
from tallymark.operators.grouped import latest_per_key
from tallymark.runtime.scratch import materialize
from tallymark.sources import layouts
from tallymark.sources.readers import read_stopwords
from tallymark.sources.store import Commit, Store
from tallymark.validation import require_threshold

# Commit number of the batch that bootstraps a store from its history.
HISTORY_BATCH = 1


def merge_checkin_counts(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    *,
    history: DataFrame | None = None,
) -> Store:
    """Add check-in files to the stored visit counts and refresh the probabilities."""
    store = Store(spark, store_path)
    _bootstrap_from_history(store, history, partial(visits.add_visits, history=True))
    return ingest_files(store, input_path, layouts.CHECKIN, visits.add_visits)


def merge_term_counts(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    stopword_path: str,
    *,
    history: DataFrame | None = None,
) -> Store:
    """Add headline files to the stored yearly term counts and refresh the weights.

    The counts depend on the stop words, so a store rejects any set but the one it was created with.
    """
    stopwords = read_stopwords(spark, stopword_path)
    store = Store(spark, store_path, stopwords=terms.compute_stopword_digest(stopwords))
    add_headlines = partial(terms.add_headlines, stopwords=stopwords)
    _bootstrap_from_history(store, history, partial(add_headlines, history=True))
    return ingest_files(store, input_path, layouts.HEADLINE, add_headlines)


def refresh_similar_pairs(
    spark: SparkSession,
    first_path: str,
    second_path: str,
    threshold: float,
    store_path: str,
    *,
    history: DataFrame | None = None,
) -> Store:
    """Upsert token-set files into two stored collections and update their similar pairs."""
    store = Store(spark, store_path, threshold=require_threshold(threshold))
    upsert = partial(pairs.upsert_records, threshold=threshold)

    def upsert_latest_records(commit: Commit, records: DataFrame) -> None:
        latest = latest_per_key(records, ["side", "rid"], "line_no")
        upsert(commit, materialize(latest.select("side", "rid", "tokens")))

    _bootstrap_from_history(store, history, upsert)
    return ingest_token_sets(store, first_path, second_path, upsert_latest_records)


def upsert_grades(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    *,
    history: DataFrame | None = None,
) -> Store:
    """Upsert files of results and regrades into the stored current grades.

    A line without a numeric grade is quarantined and leaves the stored grade unchanged.
    """

    def upsert_latest_grades(commit: Commit, results: DataFrame) -> None:
        latest = latest_per_key(results, grades.CURRENT_GRADES.key, "line_no")
        commit.write(grades.CURRENT_GRADES, latest.withColumnRenamed("line_no", "seq"))

    store = Store(spark, store_path)
    _bootstrap_from_history(store, history, grades.upsert_grades)
    return ingest_files(store, input_path, layouts.NUMERIC_GRADE, upsert_latest_grades)


def _bootstrap_from_history(
    store: Store, history: DataFrame | None, update_fn: UpdateFn
) -> None:
    def apply_history(commit: Commit, _: list[str]) -> None:
        if commit.number != HISTORY_BATCH:
            raise ValueError(
                f"{store.path} has taken deliveries, so it is too late for a history"
            )
        update_fn(commit, history)

    if history is not None:
        store.apply_once({"history": 0}, apply_history)
