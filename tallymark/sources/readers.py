"""Typed input file readers. Malformed lines fail the job unless ``drop_malformed`` is set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallymark.functions.text import fields
from tallymark.operators.grouped import latest_per_key
from tallymark.sources import layouts
from tallymark.sources.lines import Paths, read_lines, read_side_lines


def read_checkins(
    spark: SparkSession, paths: Paths, *, drop_malformed: bool = False
) -> DataFrame:
    """Read check-ins as ``user_id, loc_id, check_in_time``. Unparseable timestamps become null."""
    checkins = layouts.CHECKIN.parse(
        read_lines(spark, paths), drop_malformed=drop_malformed
    )
    return checkins.select("user_id", "loc_id", "check_in_time")


def read_headlines(
    spark: SparkSession, paths: Paths, *, drop_malformed: bool = False
) -> DataFrame:
    """Read headlines as ``pub_date, headline``, splitting on the first comma only."""
    headlines = layouts.HEADLINE.parse(
        read_lines(spark, paths), drop_malformed=drop_malformed
    )
    return headlines.select("pub_date", "headline")


def read_stopwords(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one ``term`` row per whitespace-separated word, keeping duplicates."""
    return read_lines(spark, paths).select(
        explode(fields(col("raw_line"))).alias("term")
    )


def read_token_sets(
    spark: SparkSession, paths: Paths, side: int = 1, *, drop_malformed: bool = False
) -> DataFrame:
    """Read one collection as ``rid, tokens``, keeping the last line for each record ID."""
    return _parse_latest_records(
        read_side_lines(spark, paths, side), drop_malformed
    ).drop("side")


def read_collections(
    spark: SparkSession,
    left_paths: Paths,
    right_paths: Paths,
    *,
    drop_malformed: bool = False
) -> DataFrame:
    """Like :func:`read_token_sets`, but read both sides as ``side, rid, tokens`` in one shuffle."""
    lines = read_side_lines(spark, left_paths, 1).union(
        read_side_lines(spark, right_paths, 2)
    )
    return _parse_latest_records(lines, drop_malformed)


def read_grades(
    spark: SparkSession, paths: Paths, *, drop_malformed: bool = False
) -> DataFrame:
    """Read grades as ``seq, student, course, grade``, where ``seq`` is the line number."""
    lines = read_lines(spark, paths, numbered=True)
    grades = layouts.GRADE.parse(lines, drop_malformed=drop_malformed)
    return grades.select(col("line_no").alias("seq"), "student", "course", "grade")


def read_nested_grades(
    spark: SparkSession, paths: Paths, *, drop_malformed: bool = False
) -> DataFrame:
    """Read transcripts as ``student`` and a ``grades`` array of ``(course, grade)`` structs."""
    lines = read_lines(spark, paths)
    transcripts = layouts.TRANSCRIPT.parse(lines, drop_malformed=drop_malformed)
    return transcripts.select("student", "grades")


def _parse_latest_records(lines: DataFrame, drop_malformed: bool) -> DataFrame:
    records = layouts.TOKEN_SET.parse(lines, drop_malformed=drop_malformed).drop(
        "raw_line"
    )
    return latest_per_key(records, ["side", "rid"], "line_no").drop("line_no")
