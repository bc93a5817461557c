"""Approximate queries that trade bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.analyses import estimates
from tallymark.operators import minhash
from tallymark.plans.headlines import read_headlines_and_stopwords
from tallymark.plans.token_sets import THRESHOLD
from tallymark.sources.tables import read_table


def approx_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all similar cross-collection pairs using MinHash, with no false positives."""
    return minhash.approx_jaccard_join_sides(
        read_table(spark, data_dir, "token_sets"), THRESHOLD
    )


def approx_location_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's distinct visitor count, per year and overall."""
    return estimates.estimate_location_visitors(read_table(spark, data_dir, "checkins"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequent terms without counting the whole vocabulary."""
    return estimates.estimate_frequent_terms(
        *read_headlines_and_stopwords(spark, data_dir)
    )


def approx_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity between the vocabularies of each pair of years."""
    return estimates.estimate_vocabulary_overlap(
        *read_headlines_and_stopwords(spark, data_dir)
    )


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 25th, 50th, 75th and 90th grade percentiles for each course."""
    return estimates.estimate_grade_quantiles(
        read_table(spark, data_dir, "grades"), [10, 25, 50, 75, 90]
    )


def approx_course_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grade's rank within its course without a per-course sort."""
    return estimates.course_ranks(read_table(spark, data_dir, "grades"))
