"""Run the report jobs on a data directory's archived raw lines, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tallymark.jobs import all_reports, reports
from tallymark.plans.token_sets import THRESHOLD
from tallymark.runtime.scratch import scratch_path
from tallymark.sources import writers
from tallymark.sources.tables import table_path


def checkin_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each user's check-ins at each location."""
    input_path = table_path(data_dir, "checkin_lines")
    output_path = scratch_path(spark, "report")
    return reports.checkin_probability(
        spark, input_path, output_path, drop_malformed=True
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 terms per year by TF-IDF."""
    input_path = table_path(data_dir, "headline_lines")
    output_path = scratch_path(spark, "report")
    stopwords_path = table_path(data_dir, "stopword_lines")
    return reports.top_terms(
        spark, input_path, output_path, stopwords_path, k=20, drop_malformed=True
    )


def term_count_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly maps of term to headline count and return one row per map entry."""
    input_path = table_path(data_dir, "headline_lines")
    output_path = scratch_path(spark, "report")
    stopwords_path = table_path(data_dir, "stopword_lines")
    maps_df = reports.term_count_maps(
        spark, input_path, output_path, stopwords_path, drop_malformed=True
    )
    return maps_df.select("period", explode("counts").alias("term", "tf"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all cross-collection pairs with a Jaccard similarity of at least 0.6."""
    input_path = table_path(data_dir, "token_set_lines")
    output_path = scratch_path(spark, "report")
    pairs_df = reports.jaccard_join(
        spark, input_path, input_path, THRESHOLD, output_path, drop_malformed=True
    )
    return pairs_df.withColumn("out_line", writers.format_pair_line())


def course_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grade's rank within its course, in input order."""
    input_path = table_path(data_dir, "grade_lines")
    output_path = scratch_path(spark, "report")
    ranks_df = reports.course_ranks(spark, input_path, output_path, drop_malformed=True)
    return ranks_df.withColumn("out_line", writers.format_rank_line())


def course_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each course's mean grade across all transcripts."""
    input_path = table_path(data_dir, "transcript_lines")
    output_path = scratch_path(spark, "report")
    return reports.course_averages(spark, input_path, output_path, drop_malformed=True)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six reports, stopping after three and resuming, and return their line counts."""
    inputs = all_reports.ReportInputs(
        checkins=table_path(data_dir, "checkin_lines"),
        headlines=table_path(data_dir, "headline_lines"),
        stopwords=table_path(data_dir, "stopword_lines"),
        first_token_sets=table_path(data_dir, "token_set_lines"),
        second_token_sets=table_path(data_dir, "token_set_lines"),
        grades=table_path(data_dir, "grade_lines"),
        transcripts=table_path(data_dir, "transcript_lines"),
    )
    output_path = scratch_path(spark, "reports")
    all_reports.run_all_reports(spark, inputs, output_path, stop_after=3)
    return all_reports.run_all_reports(spark, inputs, output_path)
