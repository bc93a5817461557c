"""Incrementally maintained tables of current grades, course averages and course leaders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, try_divide, when

from tallymark.analyses.grades import (
    grade_ranking_order,
    current_grades,
    explode_grades,
)
from tallymark.operators.grouped import sum_by_key
from tallymark.operators.joins import join_lookup
from tallymark.operators.ranking import top_k_per_group
from tallymark.runtime.scratch import materialize, materialize_with_metric
from tallymark.sources.store import Commit, Store, Table

CURRENT_GRADES = Table(
    "current_grades",
    "student string, course string, grade double, seq bigint",
    key=("student", "course"),
)
COURSE_AVERAGES = Table(
    "course_averages",
    "course string, n_grades bigint, grade_sum double, avg_grade double",
    key=("course",),
)
# ``latest_seq`` is the course's high-water mark for ``seq``.
COURSE_TOP_GRADES = Table(
    "course_leaders",
    "course string, student string, grade double, rank int, seq bigint, latest_seq bigint",
    key=("course", "student"),
    bucket_by="course",
)
# History of all results that may still be current, used to recompute a course's leaders.
COURSE_RESULTS = Table("results", CURRENT_GRADES.schema, bucket_by="course")


def upsert_grades(commit: Commit, grades: DataFrame) -> DataFrame:
    """Upsert the batch's latest valid grade per student and course, and return those rows."""
    return commit.write(CURRENT_GRADES, current_grades(grades))


def get_grade_changes(store: Store, since: int) -> DataFrame:
    """Return each current grade with its ``old_grade`` as of commit ``since`` and an ``action``."""
    key_cols = list(CURRENT_GRADES.key)
    previous = store.read(CURRENT_GRADES, as_of=since).select(
        *key_cols, col("grade").alias("old_grade")
    )
    action = (
        when(col("old_grade").isNull(), "inserted")
        .when(col("old_grade") != col("grade"), "updated")
        .otherwise("unchanged")
    )
    joined = store.read(CURRENT_GRADES).join(previous, key_cols, "left")
    return joined.select(*key_cols, "old_grade", "grade", action.alias("action"))


def add_transcripts(commit: Commit, transcripts: DataFrame) -> None:
    """Merge the transcripts into the per-course grade counts, sums and averages."""
    by_course = explode_grades(transcripts).groupBy("course")
    batch_totals = by_course.agg(
        count("grade").alias("n_grades"), F.sum("grade").alias("grade_sum")
    )
    stored_totals = commit.read(COURSE_AVERAGES, among=batch_totals.select("course"))
    totals = sum_by_key([stored_totals.drop("avg_grade"), batch_totals], ["course"])
    averages = totals.withColumn("avg_grade", try_divide("grade_sum", "n_grades"))
    commit.write(COURSE_AVERAGES, averages)


def update_leaders(commit: Commit, grades: DataFrame, k: int) -> None:
    """Apply results in ``seq`` order and update the top ``k`` students of each affected course.

    The batch is normally ranked against the stored leaders only. A course is recomputed from its
    history in two cases: a leader's grade was updated to an equal or lower value, so any student
    may move up, or a late-arriving result would enter the top ``k`` but may already be superseded.
    """
    batch = commit.write(COURSE_RESULTS, current_grades(grades))
    stored_leaders = commit.read(COURSE_TOP_GRADES, among=batch.select("course"))
    candidates = batch.withColumn("latest_seq", col("seq")).unionByName(
        stored_leaders.withColumns(
            {"old": struct("grade", "seq"), "old_latest": col("latest_seq")}
        ),
        allowMissingColumns=True,
    )
    merged = candidates.groupBy("student", "course").agg(
        max_by("grade", "seq").alias("grade"),
        *[
            F.max(name).alias(name)
            for name in ("seq", "latest_seq", "old", "old_latest")
        ],
    )
    merged = materialize(merged)
    course_seqs = merged.groupBy("course").agg(
        F.max("latest_seq").alias("latest_seq"), F.max("old_latest").alias("old_latest")
    )
    leaders = top_k_per_group(
        merged.select(*COURSE_RESULTS.columns, "old"),
        ["course"],
        grade_ranking_order(),
        k,
    )
    leaders = materialize(join_lookup(leaders, course_seqs, ["course"]))

    is_new = ~col("seq").eqNullSafe(col("old.seq"))
    not_improved = merged.filter(is_new & (col("grade") <= col("old.grade")))
    late_arrivals = leaders.filter(is_new & (col("seq") < col("old_latest")))
    stale_courses = course_seqs.join(
        not_improved.select("course").union(late_arrivals.select("course")),
        "course",
        "semi",
    )
    stale_courses, n_stale = materialize_with_metric(stale_courses, count("*"))
    if n_stale:
        results = current_grades(
            commit.read(COURSE_RESULTS, among=stale_courses.select("course"))
        )
        recomputed = top_k_per_group(
            results, ["course"], grade_ranking_order(), k
        ).join(stale_courses, "course")
        leaders = (
            leaders.drop("old")
            .join(stale_courses, "course", "left_anti")
            .unionByName(recomputed)
        )
    commit.write(COURSE_TOP_GRADES, leaders, delete=stored_leaders)
