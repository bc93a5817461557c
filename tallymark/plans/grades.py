"""Queries over the ``grades`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.analyses import grades
from tallymark.sources.readers import read_nested_grades
from tallymark.sources.tables import read_table, table_path


def top_grades_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 grades per course, regardless of course size."""
    return grades.top_grades_per_course(read_table(spark, data_dir, "grades"), k=10)


def course_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles per course."""
    return grades.course_grade_summary(read_table(spark, data_dir, "grades"))


def student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate course ranks and course means into one row per student."""
    return grades.student_standing(read_table(spark, data_dir, "grades"))


def adjusted_course_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's mean grade, adjusted for student ability over 10 iterations."""
    return grades.adjusted_course_averages(
        read_table(spark, data_dir, "grades"), iterations=10
    )


def reconcile_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between the flat ``grades`` table and ``transcript_lines``."""
    path = table_path(data_dir, "transcript_lines")
    transcripts_df = read_nested_grades(spark, path, drop_malformed=True)
    return grades.reconcile_grades(
        read_table(spark, data_dir, "grades"), transcripts_df
    )


def course_regrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count, direction and size of changes from the initial grade, per course."""
    return grades.course_regrades(read_table(spark, data_dir, "grades"))


def course_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade correlations for course pairs with at least 10 students in common."""
    return grades.compute_course_correlations(
        read_table(spark, data_dir, "grades"), min_students=10
    )
