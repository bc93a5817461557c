"""DuckDB SQL equivalents of the queries in :mod:`tallymark.plans.grades`."""

from tallymark.plans.common_sql import CURRENT_GRADES, TRANSCRIPT_ENTRIES, VALID_GRADES

TOP_GRADES_PER_COURSE = """
SELECT seq, course,
       row_number() OVER (PARTITION BY course ORDER BY grade DESC NULLS LAST, seq)::INT AS rank,
       student, grade
FROM (SELECT * REPLACE (if(isfinite(grade), grade, NULL) AS grade) FROM grades)
QUALIFY rank <= 10"""

COURSE_GRADE_SUMMARY = f"""
SELECT course, count(*) AS n, avg(grade) AS avg_grade, stddev_samp(grade) AS stddev_grade,
       min(grade) AS min_grade, quantile_cont(grade, 0.25) AS p25, quantile_cont(grade, 0.5) AS p50,
       quantile_cont(grade, 0.75) AS p75, max(grade) AS max_grade
FROM {VALID_GRADES} GROUP BY course"""

STUDENT_STANDING = f"""
SELECT student, count(*) AS n_courses, avg(grade) AS avg_grade, avg(course_mean) AS peer_avg,
       min(pos)::INT AS best_rank, avg(pos / course_size) AS avg_rank_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY course ORDER BY grade DESC, seq) AS pos,
           count(*) OVER (PARTITION BY course) AS course_size,
           avg(grade) OVER (PARTITION BY course) AS course_mean
    FROM {CURRENT_GRADES})
GROUP BY student"""

ADJUSTED_COURSE_AVERAGES = f"""
WITH RECURSIVE fit AS (
    SELECT 0 AS step, student, course, grade, 0e0 AS level, 0e0 AS strength FROM {CURRENT_GRADES}
    UNION ALL
    SELECT step + 1, student, course, grade, new_level,
           avg(grade - new_level) OVER (PARTITION BY student)
    FROM (SELECT *, avg(grade - strength) OVER (PARTITION BY course) AS new_level FROM fit)
    WHERE step < 10)
SELECT course, count(*) AS n, avg(grade) AS avg_grade, min(level) AS adjusted_avg
FROM fit WHERE step = 10 GROUP BY course"""

RECONCILE_GRADES = f"""
WITH results AS (
    SELECT student, course, grade, 'flat' AS source FROM {VALID_GRADES} WHERE student IS NOT NULL
    UNION ALL
    SELECT student, course, grade, 'nested' FROM {TRANSCRIPT_ENTRIES} WHERE grade IS NOT NULL),
enrolments AS (
    SELECT student, course, count(DISTINCT source) = 2 AS conflict FROM results GROUP BY ALL)
SELECT student, course, grade, min(source) AS only_in, count(*) AS n, conflict
FROM results JOIN enrolments USING (student, course)
GROUP BY student, course, grade, conflict HAVING count(DISTINCT source) = 1"""

COURSE_REGRADES = f"""
SELECT course, count(*) AS n_students, count(*) FILTER (change > 0) AS n_raised,
       count(*) FILTER (change < 0) AS n_lowered, avg(nullif(change, 0)) AS avg_change
FROM (
    SELECT course, last(grade ORDER BY seq) - first(grade ORDER BY seq) AS change
    FROM {VALID_GRADES} WHERE student IS NOT NULL GROUP BY student, course)
GROUP BY course"""

COURSE_CORRELATIONS = f"""
SELECT a.course AS course1, b.course AS course2, count(*) AS n,
       avg(a.grade) AS avg_grade1, avg(b.grade) AS avg_grade2,
       CASE WHEN min(a.grade) < max(a.grade) AND min(b.grade) < max(b.grade)
            THEN round(corr(a.grade, b.grade), 6) END AS correlation
FROM {CURRENT_GRADES} a JOIN {CURRENT_GRADES} b ON a.student = b.student AND a.course < b.course
GROUP BY a.course, b.course HAVING n >= 10"""
