"""Rankings, summary statistics and reconciliation for course grades.

*Grades* have the schema ``seq, student, course, grade``, where ``seq`` is the unique input order.
*Transcripts* have the schema ``student, grades``, where ``grades`` is an array of
``(course, grade)`` structs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tallymark.functions.numbers import finite_or_null
from tallymark.functions.sets import coalesce_to_empty_array
from tallymark.operators.correlation import pairwise_correlations
from tallymark.operators.effects import fit_additive_effects
from tallymark.operators.grouped import group_average, latest_per_key
from tallymark.operators.joins import join_lookup
from tallymark.operators.ranking import (
    SortOrder,
    add_row_number,
    running_total,
    top_k_per_group,
)
from tallymark.runtime.scratch import materialize


def grade_ranking_order() -> SortOrder:
    """Return the ranking sort order: grade descending, nulls last, ties broken by input order."""
    return [desc_nulls_last("grade"), "seq"]


def filter_valid_grades(grades: DataFrame) -> DataFrame:
    """Keep rows with a non-null course and a finite grade."""
    return grades.filter(
        col("course").isNotNull() & finite_or_null(col("grade")).isNotNull()
    )


def current_grades(grades: DataFrame) -> DataFrame:
    """Return the latest valid grade for each student and course."""
    valid_grades = filter_valid_grades(grades).filter(col("student").isNotNull())
    return latest_per_key(valid_grades, ["student", "course"], "seq")


def explode_grades(transcripts: DataFrame) -> DataFrame:
    """Explode transcripts to one row per entry, with ``course``, ``grade`` and 1-based ``pos``."""
    entries = transcripts.select(
        "*", posexplode(coalesce_to_empty_array("grades")).alias("pos", "entry")
    )
    numbered = entries.withColumn("pos", col("pos") + 1)
    return numbered.select("*", "entry.*").drop("grades", "entry")


def course_averages(transcripts: DataFrame) -> DataFrame:
    """Return ``course, avg_grade`` over all entries; the mean is null if a course has no grades."""
    return group_average(explode_grades(transcripts), ["course"], "grade", "avg_grade")


def course_ranks(grades: DataFrame) -> DataFrame:
    """Rank each row within its course, returning ``seq, student, course, rank``.

    Rows with the same student, course and grade all get the rank of the first occurrence.
    """
    key_cols = ["student", "course", "grade"]
    positions = add_row_number(grades, ["course"], grade_ranking_order())
    first_positions = positions.groupBy(*key_cols).agg(
        F.min("pos").alias("first"), F.count("*").alias("n")
    )
    ranked = join_lookup(positions, first_positions.filter(col("n") > 1), key_cols)
    rank = coalesce("first", "pos").cast("int")
    return ranked.select("seq", "student", "course", rank.alias("rank"))


def top_grades_per_course(grades: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per course. NaN and infinite grades are treated as null."""
    cleaned = grades.withColumn("grade", finite_or_null(col("grade")))
    top_k = top_k_per_group(cleaned, ["course"], grade_ranking_order(), k)
    return top_k.select("seq", "course", "rank", "student", "grade")


def course_grade_summary(grades: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per course.

    All statistics come from a grade histogram, so a course's rows are never sorted or collected.
    """
    grade = col("grade")
    count = col("count")
    cumulative_count = col("upto")
    histogram = materialize(
        filter_valid_grades(grades).groupBy("course", "grade").count()
    )
    # If all grades are equal, use that value as the mean so floating-point error cannot add variance.
    mean = when(F.count("*") == 1, F.min(grade)).otherwise(
        F.sum(count * grade) / F.sum(count)
    )
    course_stats = histogram.groupBy("course").agg(
        F.sum(count).alias("n"), mean.alias("avg_grade")
    )
    cumulative = running_total(histogram, ["course"], ["grade"], "count", "upto")

    def quantile(q: float) -> Column:
        position = (col("n") - 1) * q
        lower = F.min(when(cumulative_count > floor(position), grade))
        upper = F.min(when(cumulative_count > ceil(position), grade))
        return lower + (upper - lower) * (position - floor(position))

    sum_of_squares = F.sum(count * F.pow(grade - col("avg_grade"), 2))
    by_course = join_lookup(cumulative, course_stats, ["course"]).groupBy(
        "course", "n", "avg_grade"
    )
    return by_course.agg(
        sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("stddev_grade"),
        F.min(grade).alias("min_grade"),
        quantile(0.25).alias("p25"),
        quantile(0.5).alias("p50"),
        quantile(0.75).alias("p75"),
        F.max(grade).alias("max_grade"),
    )


def student_standing(grades: DataFrame) -> DataFrame:
    """Compute each student's mean grade, mean of course means, best rank and mean relative rank."""
    ranked = add_row_number(current_grades(grades), ["course"], grade_ranking_order())
    course_stats = ranked.groupBy("course").agg(
        F.count("*").alias("course_size"), avg("grade").alias("course_mean")
    )
    by_student = join_lookup(ranked, course_stats, ["course"]).groupBy("student")
    return by_student.agg(
        F.count("*").alias("n_courses"),
        avg("grade").alias("avg_grade"),
        avg("course_mean").alias("peer_avg"),
        F.min("pos").cast("int").alias("best_rank"),
        avg(col("pos") / col("course_size")).alias("avg_rank_share"),
    )


def adjusted_course_averages(grades: DataFrame, iterations: int) -> DataFrame:
    """Compute each course's raw mean and its mean adjusted for student effects."""
    latest_grades = materialize(current_grades(grades).drop("seq"))
    course_effects, _ = fit_additive_effects(
        latest_grades, "course", "student", "grade", iterations
    )
    by_course = latest_grades.groupBy("course")
    raw_averages = by_course.agg(
        F.count("*").alias("n"), avg("grade").alias("avg_grade")
    )
    return raw_averages.join(
        course_effects.withColumnRenamed("effect", "adjusted_avg"), "course"
    )


def compute_course_correlations(grades: DataFrame, min_students: int) -> DataFrame:
    """Correlate grades for each pair of courses with at least ``min_students`` shared students.

    Returns ``course1, course2, n, avg_grade1, avg_grade2, correlation``, with
    ``course1 < course2``. The Pearson correlation is rounded to six decimals, and is null if the
    shared students' grades have zero variance in either course.
    """
    latest_grades = current_grades(grades).select("course", "student", "grade")
    pairs = pairwise_correlations(
        materialize(latest_grades.toDF("id", "member", "value")), min_students
    )
    rounded = pairs.withColumn("correlation", F.round("correlation", 6))
    return rounded.toDF(
        "course1", "course2", "n", "avg_grade1", "avg_grade2", "correlation"
    )


def course_regrades(grades: DataFrame) -> DataFrame:
    """Count raised and lowered grades (first vs. latest) per course, with the mean nonzero change."""
    valid_grades = filter_valid_grades(grades).filter(col("student").isNotNull())
    grade_changes = valid_grades.groupBy("student", "course").agg(
        (max_by("grade", "seq") - min_by("grade", "seq")).alias("change")
    )
    change = col("change")
    return grade_changes.groupBy("course").agg(
        F.count("*").alias("n_students"),
        count_if(change > 0).alias("n_raised"),
        count_if(change < 0).alias("n_lowered"),
        avg(when(change != 0, change)).alias("avg_change"),
    )


def reconcile_grades(grades: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return the grades that appear in only one of the flat table and the transcripts.

    ``conflict`` is true if the other source has a different grade for the same student and course,
    and false if it has none.
    """
    key_cols = ["student", "course", "grade"]
    flat = filter_valid_grades(grades).filter(col("student").isNotNull())
    nested = explode_grades(transcripts).filter(col("grade").isNotNull())
    tagged = flat.select(*key_cols, lit(True).alias("is_flat")).union(
        nested.select(*key_cols, lit(False))
    )
    counts = materialize(
        tagged.groupBy(*key_cols).agg(
            count_if("is_flat").alias("flat"), count_if(~col("is_flat")).alias("nested")
        )
    )
    in_both_sources = (F.sum("flat") > 0) & (F.sum("nested") > 0)
    enrolments = counts.groupBy("student", "course").agg(
        in_both_sources.alias("conflict")
    )
    unmatched = counts.filter(least("flat", "nested") == 0)
    return join_lookup(unmatched, enrolments, ["student", "course"], "inner").select(
        *key_cols,
        when(col("flat") > 0, "flat").otherwise("nested").alias("only_in"),
        greatest("flat", "nested").alias("n"),
        "conflict",
    )
