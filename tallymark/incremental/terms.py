"""Incrementally maintained yearly term counts and TF-IDF weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tallymark.analyses.headlines import build_dated_corpus
from tallymark.operators.grouped import sum_by_key
from tallymark.operators.terms import term_counts, tfidf_weights
from tallymark.sources.store import Commit, Table

TERM_COUNTS = Table(
    "term_counts",
    "period string, term string, old_tf bigint, tf bigint, weight double",
    key=("period", "term"),
    bucket_by="term",
)
# Stored separately from the counts, because a year with no terms still counts toward the IDF.
PERIODS = Table("periods", "period string")


def compute_stopword_digest(stopwords: DataFrame) -> int:
    """Hash a set of stop words so that a store can reject a different set."""
    return stopwords.distinct().agg(bit_xor(xxhash64("term"))).first()[0] or 0


def add_headlines(
    commit: Commit, headlines: DataFrame, stopwords: DataFrame, *, history: bool = False
) -> None:
    """Add headlines to the term counts and recompute the affected weights.

    The weights of the batch's terms are recomputed across all years. If the batch introduces a new
    year, every weight is recomputed. ``old_tf`` is the part of a count that came from the
    ``history`` used to bootstrap the table.
    """
    batch_counts, periods = term_counts(build_dated_corpus(headlines), stopwords)
    new_periods = periods.join(commit.read(PERIODS), "period", "left_anti")
    has_new_period = not commit.write(PERIODS, new_periods).isEmpty()

    batch_counts = batch_counts.withColumn("old_tf", col("tf") if history else lit(0))
    stored = commit.read(
        TERM_COUNTS, among=None if has_new_period else batch_counts.select("term")
    )
    counts = sum_by_key([stored.drop("weight"), batch_counts], TERM_COUNTS.key)
    write_fn = commit.replace if has_new_period else commit.write
    write_fn(TERM_COUNTS, tfidf_weights(counts, commit.read(PERIODS)))
