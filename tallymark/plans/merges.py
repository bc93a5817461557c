"""Run the merge jobs with a table as the history and its archived raw lines as the new batch."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.incremental.grades import get_grade_changes
from tallymark.incremental.pairs import get_pair_changes
from tallymark.incremental.terms import TERM_COUNTS
from tallymark.incremental.visits import VISIT_COUNTS
from tallymark.jobs import merges
from tallymark.plans.token_sets import THRESHOLD
from tallymark.runtime.scratch import scratch_path
from tallymark.sources.tables import read_table, table_path


def merge_checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of check-ins and return the stored visit counts and probabilities."""
    history_df = read_table(spark, data_dir, "checkins")
    input_path = table_path(data_dir, "checkin_lines")
    store_dir = scratch_path(spark, "store")
    return merges.merge_checkin_counts(
        spark, input_path, store_dir, history=history_df
    ).read(VISIT_COUNTS)


def merge_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of headlines and return the stored yearly term counts and weights."""
    history_df = read_table(spark, data_dir, "headlines")
    input_path = table_path(data_dir, "headline_lines")
    store_dir = scratch_path(spark, "store")
    stopwords_path = table_path(data_dir, "stopword_lines")
    store = merges.merge_term_counts(
        spark, input_path, store_dir, stopwords_path, history=history_df
    )
    return store.read(TERM_COUNTS)


def refresh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of records and return the stored similar pairs before and after."""
    history_df = read_table(spark, data_dir, "token_sets")
    input_path = table_path(data_dir, "token_set_lines")
    store_dir = scratch_path(spark, "store")
    store = merges.refresh_similar_pairs(
        spark, input_path, input_path, THRESHOLD, store_dir, history=history_df
    )
    return get_pair_changes(store, since=merges.HISTORY_BATCH)


def upsert_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of new and revised grades and return the stored grades before and after."""
    history_df = read_table(spark, data_dir, "grades")
    input_path = table_path(data_dir, "grade_lines")
    store_dir = scratch_path(spark, "store")
    store = merges.upsert_grades(spark, input_path, store_dir, history=history_df)
    return get_grade_changes(store, since=merges.HISTORY_BATCH)
