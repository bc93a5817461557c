"""DuckDB SQL equivalents of the queries in :mod:`tallymark.plans.reports`."""

from tallymark.plans import common_sql as common

CHECKIN_PROBABILITY = f"""
SELECT loc_id, user_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS prob
FROM {common.DELIVERED_CHECKINS} GROUP BY loc_id, user_id"""

TOP_TERMS = common.top_terms_sql(common.DELIVERED_HEADLINES)

TERM_COUNT_MAPS = f"""
SELECT period, term, count(*) AS tf
FROM {common.terms_sql(common.DELIVERED_HEADLINES)} GROUP BY period, term"""

JACCARD_JOIN = f"""
SELECT rid1, rid2, sim, concat('(', rid1, ',', rid2, ')', chr(9), sim) AS out_line
FROM {common.cross_side_overlaps(common.DELIVERED_RECORDS)} WHERE sim >= 0.6"""

COURSE_RANKS = f"""
SELECT line_no AS seq, student, course,
       min(pos) OVER (PARTITION BY student, course, grade)::INT AS rank,
       concat(student, ': ', course, ',', rank) AS out_line
FROM (
    SELECT *, row_number() OVER (PARTITION BY course ORDER BY grade DESC NULLS LAST, line_no) AS pos
    FROM {common.DELIVERED_GRADES})"""

COURSE_AVERAGES = f"""
SELECT course, avg(grade) AS avg_grade FROM {common.TRANSCRIPT_ENTRIES} GROUP BY course"""


def _job_summary_sql(
    job_name: str, input_table: str, valid_rows_sql: str, output_sql: str
) -> str:
    return f"""
SELECT '{job_name}' AS job, count(*) AS lines_read,
       count(*) - (SELECT count(*) FROM {valid_rows_sql}) AS lines_dropped,
       (SELECT count(*) FROM ({output_sql})) AS lines_written
FROM {input_table}"""


_YEARS = f"SELECT DISTINCT period FROM {common.DELIVERED_HEADLINES}"
_YEARS_WITH_TERMS = f"SELECT DISTINCT period FROM ({TERM_COUNT_MAPS})"
_TRANSCRIPTS = "(SELECT * FROM transcript_lines WHERE contains(raw_line, ':'))"

RUN_ALL_REPORTS = " UNION ALL ".join(
    [
        _job_summary_sql(
            "checkin_probability",
            "checkin_lines",
            common.DELIVERED_CHECKINS,
            CHECKIN_PROBABILITY,
        ),
        _job_summary_sql(
            "top_terms", "headline_lines", common.DELIVERED_HEADLINES, _YEARS_WITH_TERMS
        ),
        _job_summary_sql(
            "term_count_maps", "headline_lines", common.DELIVERED_HEADLINES, _YEARS
        ),
        _job_summary_sql(
            "jaccard_join", "token_set_lines", common.TOKEN_SET_LINES, JACCARD_JOIN
        ),
        _job_summary_sql(
            "course_ranks", "grade_lines", common.DELIVERED_GRADES, COURSE_RANKS
        ),
        _job_summary_sql(
            "course_averages", "transcript_lines", _TRANSCRIPTS, COURSE_AVERAGES
        ),
    ]
)
