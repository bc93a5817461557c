"""Jobs that read raw files and write a report directory.

Every job fails if the output path already exists, fails on a malformed line unless
``drop_malformed`` is set, and returns the report's rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymark.analyses import grades, headlines, visits
from tallymark.operators import similarity
from tallymark.runtime.files import require_absent
from tallymark.runtime.scratch import materialize
from tallymark.sources import readers, writers
from tallymark.validation import require_positive_int, require_threshold


def checkin_probability(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Report the fraction of each user's check-ins made at each location."""
    require_absent(spark, output_path)
    checkins = readers.read_checkins(spark, input_path, drop_malformed=drop_malformed)
    probabilities = visits.checkin_probability(checkins).select(
        "loc_id", "user_id", "prob"
    )
    return _write_report(probabilities, writers.write_probabilities, output_path)


def top_terms(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stopword_path: str,
    k: int,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Report the top k terms in each year's headlines, ranked by TF-IDF across years."""
    require_positive_int("k", k)
    require_absent(spark, output_path)
    headlines_df = readers.read_headlines(
        spark, input_path, drop_malformed=drop_malformed
    )
    top_terms_df = headlines.top_terms(
        headlines_df, readers.read_stopwords(spark, stopword_path), k
    )
    return _write_report(top_terms_df, writers.write_top_terms, output_path)


def term_count_maps(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stopword_path: str,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Report one JSON map per year, from each term to the number of headlines containing it."""
    require_absent(spark, output_path)
    headlines_df = readers.read_headlines(
        spark, input_path, drop_malformed=drop_malformed
    )
    count_maps = headlines.term_count_maps(
        headlines_df, readers.read_stopwords(spark, stopword_path)
    )
    writers.write_term_counts(count_maps, output_path)
    return spark.read.json(output_path, schema=count_maps.schema, mode="FAILFAST")


def jaccard_join(
    spark: SparkSession,
    first_path: str,
    second_path: str,
    threshold: float,
    output_path: str,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Report all record pairs from two collections whose Jaccard similarity meets the threshold."""
    require_threshold(threshold)
    require_absent(spark, output_path)
    paths = first_path, second_path
    records = readers.read_collections(spark, *paths, drop_malformed=drop_malformed)
    pairs = similarity.jaccard_join_sides(records, threshold)
    return _write_report(pairs, writers.write_similar_pairs, output_path)


def course_ranks(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Report each result's rank within its course (by descending grade), in input order."""
    require_absent(spark, output_path)
    results = readers.read_grades(spark, input_path, drop_malformed=drop_malformed)
    return _write_report(grades.course_ranks(results), writers.write_ranks, output_path)


def course_averages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    drop_malformed: bool = False,
) -> DataFrame:
    """Report each course's mean grade from per-student transcripts, as CSV."""
    require_absent(spark, output_path)
    transcripts = readers.read_nested_grades(
        spark, input_path, drop_malformed=drop_malformed
    )
    return _write_report(
        grades.course_averages(transcripts), writers.write_averages, output_path
    )


def _write_report(
    df: DataFrame, write_fn: Callable[[DataFrame, str], None], path: str
) -> DataFrame:
    # Materialize to avoid recomputation: a global sort reads its input twice (first to sample the
    # range boundaries), and the caller reads it a third time.
    materialized = materialize(df)
    write_fn(materialized, path)
    return materialized
